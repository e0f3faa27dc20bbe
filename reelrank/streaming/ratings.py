"""Streaming transformations and aggregations over the rating feed.

Functions that return a DataFrame also work on batch input. None sets a watermark: late data is
always counted, and state grows with the number of keys rather than the number of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import in_key_sample
from reelrank.functions.numbers import popularity_score
from reelrank.functions.time import utc_date
from reelrank.operators.sketches import LogLog, approx_distinct
from reelrank.settings import SAMPLE_ONE_IN
from reelrank.sources.lines import RATING_LINES, parse_ratings
from reelrank.streaming.runner import StreamJob


def sample_by_movie(lines: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Sample about one in ``one_in`` movies and split all their four-field lines, unvalidated."""
    return (
        RATING_LINES.split(lines)
        .where(in_key_sample(F.col("movie_id"), one_in))
        .select("line_id", *RATING_LINES.fields)
        .toDF("line_id", "user_text", "movie_text", "rating_text", "time_text")
    )


def extract_user_ids(lines: DataFrame) -> DataFrame:
    """Return the unvalidated ``user_id`` string from every four-field line."""
    return RATING_LINES.split(lines).select("user_id")


def compute_movie_statistics(lines: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean rating, popularity score and latest timestamp."""
    return (
        parse_ratings(lines)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("num_ratings"),
            F.avg("rating").alias("avg_rating"),
            popularity_score(F.avg("rating"), F.count("*")).alias("score"),
            F.max("rated_epoch").alias("last_epoch"),
        )
    )


def count_daily_users(lines: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users per UTC day, by event time."""
    return (
        parse_ratings(lines)
        .groupBy(utc_date(F.col("rated_epoch")).alias("rated_on"))
        .agg(
            F.count("*").alias("num_ratings"),
            approx_distinct("user_id").alias("approx_users"),
        )
    )


def update_user_sketch(
    job: StreamJob,
    lines: DataFrame,
    history: DataFrame | None = None,
    loglog: LogLog = LogLog(),
) -> DataFrame:
    """Merge each micro-batch's users into the stored sketch and return its registers.

    The first run is seeded with the ``user_id`` values in ``history``. The registers are the only
    state and are merged with ``max``, so replaying a batch is idempotent.
    """
    if history is None:
        history = job.spark.range(0).toDF("user_id")
    initial_sketch = loglog.with_empty_registers(loglog.sketch(history, "user_id"))
    registers = job.table(initial_sketch.schema, ["bucket"])
    if not registers.exists():
        registers.replace(initial_sketch)

    def merge_batch(users: DataFrame, _: int) -> None:
        batch_sketch = loglog.sketch(users, "user_id")
        registers.replace(loglog.merge(batch_sketch.unionByName(registers.read())))

    job.for_each_batch(extract_user_ids(lines), merge_batch)
    return registers.read()
