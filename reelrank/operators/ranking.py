"""Ranking and row numbering that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import (
    HOT_KEY_MIN_ROWS,
    NARROW_ROW_BYTES,
    broadcast_if_small,
    find_hot_keys,
    join_skewed,
    get_compute_heavy_partition_count,
)
from reelrank.sources.scratch import materialize

type Order = Sequence[Column | str]

NUM_SALT_BUCKETS = 256

# monotonically_increasing_id() stores the partition id above this many bits of row position.
_POSITION_BITS = 33


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``.

    Spark's window group limit keeps ``k`` rows per group and task before the shuffle, which limits
    skew. If ``k`` is too large for that optimisation, a salted first pass prunes the rows instead.
    """

    def filter_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_k(df, *keys, F.pmod(F.xxhash64(*df.columns), NUM_SALT_BUCKETS))
    return filter_top_k(df, *keys)


def number_rows(df: DataFrame, order: Order, output_col: str = "rank") -> DataFrame:
    """Add a global 1-based row number according to the total ordering ``order``."""
    return (
        _number_by_ranges(df, [], order)
        .drop("group_size")
        .withColumnRenamed("position", output_col)
    )


def number_within_groups(
    df: DataFrame, key: str, order: Order, heavy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Regular keys use a window function. Hot keys use a distributed sort instead.
    """
    window = Window.partitionBy(key).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": F.row_number().over(window).cast("long"),
        "group_size": F.count("*").over(unbounded_window),
    }
    hot_keys = find_hot_keys(df, key, heavy_rows)
    if hot_keys.isEmpty():
        return df.withColumns(window_cols)

    # Materialize so that the semi and anti joins use the same sampled keys.
    hot_keys = materialize(hot_keys, "heavy-keys")
    num_hot_keys = hot_keys.count()
    hot_keys = broadcast_if_small(hot_keys, num_hot_keys * NARROW_ROW_BYTES)
    hot_df, regular_df = (
        join_skewed(df, hot_keys, key, how).select(*df.columns)
        for how in ("semi", "anti")
    )
    # Break ties by source partition so that many identical rows still span multiple ranges.
    hot_df = hot_df.withColumn("_source", F.spark_partition_id())
    numbered = _number_by_ranges(hot_df, [key], [*order, "_source"], num_hot_keys)
    return regular_df.withColumns(window_cols).unionByName(numbered.drop("_source"))


def _number_by_ranges(
    df: DataFrame, keys: list[str], order: Order, num_groups: int = 1
) -> DataFrame:
    """Add ``position`` and ``group_size`` for ``num_groups`` groups of any size.

    After a distributed sort, rows are numbered within each range partition. Offsets come from one
    summary row per partition and group, which is at most partitions plus groups rows in total.
    The sorted rows are materialized because a second sort could sample different range bounds.
    """
    sorted_df = df.orderBy(*keys, *order).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df, "sorted").withColumn(
        "_range", F.shiftright("_place", _POSITION_BITS)
    )
    range_stats = indexed_df.groupBy("_range", *keys).agg(
        F.max("_place").alias("_last"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*keys)
    offsets = range_stats.select(
        "_range",
        *keys,
        (F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    offsets = materialize(offsets, "shifts")
    offsets = broadcast_if_small(
        offsets, (get_compute_heavy_partition_count(df) + num_groups) * NARROW_ROW_BYTES
    )
    position = (F.col("_place") + F.col("_shift")).alias("position")
    return indexed_df.join(offsets, ["_range", *keys]).select(
        *df.columns, position, "group_size"
    )
