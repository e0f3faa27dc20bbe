"""Approximate distinct counts in fixed memory.

A sketch is a table with one row per register, built and merged with ``max``. The same expressions
therefore work for batch and streaming, and are unaffected by duplicates or arrival order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import stable_hash, trailing_zeros
from reelrank.functions.numbers import total
from reelrank.functions.time import MAX_EPOCH_SECONDS, utc_date

RELATIVE_STDDEV = 0.02


def approx_distinct(col: Column | str) -> Column:
    """Return Spark's HyperLogLog++ aggregate, which unlike LogLog also suits low cardinalities."""
    return F.approx_count_distinct(col, RELATIVE_STDDEV)


@dataclass(frozen=True)
class LogLog:
    """A LogLog sketch (Durand and Flajolet, 2003) with a Flajolet-Martin (1985) estimate as well.

    Empty registers count as 0, so the estimate never falls below ``size * correction``. Choose
    ``bits`` so that there are many more distinct values than registers.
    """

    bits: int = 10
    correction: float = 0.77351

    @property
    def size(self) -> int:
        """The number of registers."""
        return 1 << self.bits

    def sketch(
        self, df: DataFrame, value_col: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build a sketch of ``value_col`` per group, returning only the populated registers.

        ``max_zeros`` is the LogLog register. ``hash_zeros`` counts trailing zeros in the full hash,
        as required by Flajolet-Martin.
        """
        hashed = F.col("hashed")
        register_updates = df.select(
            *by, stable_hash(F.col(value_col)).alias("hashed")
        ).select(
            *by,
            (hashed % self.size).cast("int").alias("bucket"),
            trailing_zeros(F.shiftright(hashed, self.bits)).alias("max_zeros"),
            trailing_zeros(hashed).alias("hash_zeros"),
        )
        return self.merge(register_updates, by)

    def merge(self, registers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Merge each group's sketches into one that represents the union of their values."""
        return registers.groupBy(*by, "bucket").agg(
            F.max("max_zeros").alias("max_zeros"),
            F.max("hash_zeros").alias("hash_zeros"),
        )

    def with_empty_registers(self, registers: DataFrame) -> DataFrame:
        """Merge ``registers`` into one sketch, filling missing registers with zeros."""
        empty_registers = registers.sparkSession.range(
            self.size, numPartitions=1
        ).selectExpr("int(id) AS bucket", "0 AS max_zeros", "0 AS hash_zeros")
        return self.merge(registers.unionByName(empty_registers))

    def estimates(self, registers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``fm_estimate`` and ``loglog_estimate`` for each merged sketch."""
        max_hash_zeros = F.coalesce(F.max("hash_zeros"), F.lit(0))
        mean_register = total("max_zeros") / self.size
        loglog_estimate = F.floor(
            self.size * F.pow(2.0, mean_register) * self.correction
        )
        return registers.groupBy(*by).agg(
            F.pow(2.0, max_hash_zeros).cast("long").alias("fm_estimate"),
            loglog_estimate.alias("loglog_estimate"),
        )


def get_distinct_user_months(ratings: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and UTC ``month`` (``yyyy-MM``) pairs for years 1970 to 9999."""
    epoch = F.col("rated_epoch")
    return (
        ratings.where(epoch.between(0, MAX_EPOCH_SECONDS))
        .select("user_id", F.trunc(utc_date(epoch), "month").alias("month"))
        .distinct()
        .withColumn("month", F.substring(F.col("month").cast("string"), 1, 7))
    )


def compare_period_estimates(
    monthly_registers: DataFrame, user_months: DataFrame, loglog: LogLog = LogLog()
) -> DataFrame:
    """Compare estimated and exact distinct user counts for each month, each year and ``'all'``.

    Estimates use only ``monthly_registers``. Exact counts use :func:`get_distinct_user_months`.
    """
    period = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    period_registers = loglog.merge(
        monthly_registers.withColumn("period", period), ["period"]
    )
    exact_counts = (
        user_months.withColumn("period", period)
        .groupBy("period")
        .agg(F.count_distinct("user_id").alias("exact_users"))
    )
    relative_error = (F.col("loglog_estimate") - F.col("exact_users")) / F.col(
        "exact_users"
    )
    return exact_counts.join(
        loglog.estimates(period_registers, ["period"]), "period"
    ).select(
        "period",
        "exact_users",
        "loglog_estimate",
        relative_error.alias("relative_error"),
    )
