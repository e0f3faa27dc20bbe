"""Data skew utilities: hot key detection, salting, broadcast hints and partition sizing."""

import functools
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.settings import SEED
from reelrank.sources.scratch import materialize

# Row count above which a key is hot and worth splitting across tasks.
HOT_KEY_MIN_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLES_PER_HOT_KEY = 1000

# Salt values per task for each hot key, so that hash partitioning balances the load.
SALTS_PER_TASK = 8

# With proportional salting, the number of salt values for a key at the hot key threshold.
MIN_SALTS = 4

# Broadcast size limits, in bytes and as a fraction of the driver heap where the table is built.
MAX_BROADCAST_BYTES = 256 * 2**20
BROADCAST_HEAP_FRACTION = 1 / 8

# Estimated broadcast size of a row with a few numeric columns.
NARROW_ROW_BYTES = 64

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def find_hot_keys(
    df: DataFrame, key: str, heavy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Return the non-null keys with approximately ``heavy_rows`` rows or more.

    Counts are estimated from a sample. The result only selects between two exact processing
    strategies for a key, so sampling error does not affect correctness.
    """
    return _estimate_hot_key_sizes(df, key, heavy_rows).select(key)


def _estimate_hot_key_sizes(df: DataFrame, key: str, heavy_rows: int) -> DataFrame:
    """Return each hot key with its estimated row count in ``_rows``."""
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / heavy_rows)
    sample_counts = (
        df.select(key).dropna().sample(fraction, seed=SEED).groupBy(key).count()
    )
    hot_keys = sample_counts.where(F.col("count") >= heavy_rows * fraction)
    return hot_keys.select(key, (F.col("count") / fraction).alias("_rows"))


def join_skewed(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a ``key`` that may be skewed in ``facts``, allowing AQE to split large partitions.

    AQE splits a skewed partition only if the join has its own shuffles, which is not the case if
    one side was just aggregated on the key or the next step groups by it. Adding the key's hash
    as a second join key avoids both cases without changing the result.
    """
    facts, lookup = (
        side.withColumn("_key_hash", F.hash(key)) for side in (facts, lookup)
    )
    return facts.join(lookup, [key, "_key_hash"], how).drop("_key_hash")


def fits_broadcast(df: DataFrame, size_in_bytes: int) -> bool:
    """Return whether ``df``, at the given measured size, is small enough to broadcast."""
    max_heap_bytes = (
        getattr(df.sparkSession._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    )
    return size_in_bytes <= min(
        MAX_BROADCAST_BYTES, max_heap_bytes * BROADCAST_HEAP_FRACTION
    )


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, size_in_bytes) else df


def materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow numeric lookup table and add a broadcast hint if it is small enough."""
    materialized = materialize(df, label)
    return broadcast_if_small(
        materialized, materialized.count() * (NARROW_ROW_BYTES + 8 * len(df.columns))
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small table scan across all cores before expensive per-row work.

    A large scan already has enough partitions and is not shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    plan_leaves = scan._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_in_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    return (
        scan
        if size_in_bytes >= num_cores * MIN_SPLIT_BYTES
        else scan.repartition(num_cores)
    )


def get_compute_heavy_partition_count(df: DataFrame) -> int:
    """Return a partition count for a stage that is expensive relative to its input size.

    AQE considers only input bytes and would coalesce such a stage into too few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def estimate_partition_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return a partition count that uses all cores and keeps tasks within ``work_per_task``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(total_work / (work_per_task * num_cores)))


def salt_hot_keys(
    df: DataFrame,
    key: str,
    salt_by: str,
    num_partitions: int,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Add a ``part`` salt column, hashed from ``salt_by`` for hot keys and null for other keys."""
    hot_keys = find_hot_keys(df, key, heavy_rows).withColumn("part", F.lit(True))
    joined = join_skewed(df, materialize_lookup(hot_keys, "heavy-keys"), key, "left")
    salt = F.when(
        F.col("part"), F.pmod(F.hash(salt_by), F.lit(SALTS_PER_TASK * num_partitions))
    )
    return joined.withColumn("part", salt)


def repartition_with_salt(
    df: DataFrame,
    key: str,
    salt_by: str,
    num_partitions: int,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Salt hot keys and repartition so that grouping by ``key`` and ``part`` needs no shuffle."""
    return salt_hot_keys(df, key, salt_by, num_partitions, heavy_rows).repartition(
        num_partitions, key, "part"
    )


def repartition_with_proportional_salt(
    df: DataFrame,
    key: str,
    salt_by: str,
    num_partitions: int,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Like :func:`repartition_with_salt`, but scale each hot key's salt count by its row count.

    Use this for operations with a large partial result per key and task. If every hot key were
    spread over every task, those results would grow quadratically with the table size.
    """
    num_salts = F.ceil(F.col("_rows") * MIN_SALTS / heavy_rows).cast("int")
    salt_counts = _estimate_hot_key_sizes(df, key, heavy_rows).select(
        key, num_salts.alias("_parts")
    )
    joined = join_skewed(df, materialize_lookup(salt_counts, "heavy-keys"), key, "left")
    salted = joined.withColumn("part", F.pmod(F.hash(salt_by), F.col("_parts"))).drop(
        "_parts"
    )
    return salted.repartition(num_partitions, key, "part")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)
