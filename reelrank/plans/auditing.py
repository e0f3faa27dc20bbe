"""Data quality audits of the input tables, to review before relying on any report or model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.catalogue import release_year
from reelrank.operators.audits import (
    ForeignKey,
    null_counts,
    orphan_counts,
    find_duplicate_keys,
)
from reelrank.operators.skew import union_all
from reelrank.sources.tables import read_table

KEYS = {
    "raters": ["user_id"],
    "movies": ["movie_id"],
    "ratings": ["user_id", "movie_id"],
}

LOOKUPS = [
    ForeignKey("ratings", "raters", "user_id"),
    ForeignKey("raters", "occupations", "occupation"),
    ForeignKey("ratings", "movies", "movie_id"),
    ForeignKey("movies", "movie_links", "movie_id"),
    ForeignKey("movies", "enriched_movies", "movie_id"),
    ForeignKey("movies", "overview_embeddings", "movie_id"),
    ForeignKey("overview_embeddings", "movies", "movie_id"),
]


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of users, movies and ratings, and titles without a year."""
    tables = {name: read_table(spark, data_dir, name) for name in KEYS}
    tables["movies"] = tables["movies"].withColumn(
        "release_year", release_year("title")
    )
    return union_all(null_counts(df, name) for name, df in tables.items())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in users, movies and ratings.

    The ``versions`` column distinguishes exact duplicates from conflicting records.
    """

    def audit_table(name: str, key_cols: list[str]) -> DataFrame:
        id_cols = [
            (
                F.col(column)
                if column in key_cols
                else F.lit(None).cast("long").alias(column)
            )
            for column in ("user_id", "movie_id")
        ]
        duplicates = find_duplicate_keys(read_table(spark, data_dir, name), key_cols)
        return duplicates.select(
            F.lit(name).alias("table_name"), *id_cols, "row_count", "versions"
        )

    return union_all(audit_table(name, key_cols) for name, key_cols in KEYS.items())


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key that reports and models depend on."""
    names = {name for fk in LOOKUPS for name in (fk.from_table, fk.to_table)}
    return orphan_counts(
        {name: read_table(spark, data_dir, name) for name in names}, LOOKUPS
    )
