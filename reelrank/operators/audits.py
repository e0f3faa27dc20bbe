"""Data-quality audits: null counts, duplicate keys and referential integrity."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.skew import union_all
from reelrank.sources.tables import constant_table


class ForeignKey(NamedTuple):
    """A constraint that every ``key`` value in ``from_table`` exists in ``to_table``."""

    from_table: str
    to_table: str
    key: str


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with the table's ``row_count`` and the column's ``null_count``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select("row_count", F.inline("columns"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct ``versions``.

    One version means exact duplicates; more than one means conflicting records.
    """
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        versions.groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .where(F.col("row_count") > 1)
    )


def orphan_counts(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count orphan rows and distinct orphan keys, returning one row per foreign key.

    Both sides of every foreign key are unioned and aggregated by key. This combines hot keys
    map-side, whereas a join would shuffle all of their rows.
    """

    def select_keys(fk: ForeignKey, table: str, is_target: bool) -> DataFrame:
        return tables[table].select(
            F.lit(foreign_keys.index(fk)).alias("lookup"),
            F.col(fk.key).alias("key"),
            F.lit(is_target).alias("is_target"),
        )

    keys = union_all(
        select_keys(fk, table, is_target)
        for fk in foreign_keys
        for table, is_target in ((fk.from_table, False), (fk.to_table, True))
    )
    key_stats = keys.groupBy("lookup", "key").agg(
        F.count_if(~F.col("is_target")).alias("rows"),
        F.bool_or("is_target").alias("found"),
    )
    is_orphan = F.isnull("key") | ~F.col("found")
    counts = key_stats.groupBy("lookup").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count(F.when(is_orphan, F.col("key"))).alias("orphan_keys"),
    )
    table_names = constant_table(
        keys.sparkSession,
        [(index, fk.from_table, fk.to_table) for index, fk in enumerate(foreign_keys)],
        "lookup int, from_table string, to_table string",
    )
    return table_names.join(counts, "lookup", "left").drop("lookup").fillna(0)
