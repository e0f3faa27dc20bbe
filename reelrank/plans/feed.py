"""Streaming jobs over the rating feed.

Each run processes the lines that have arrived since the last run with the same ``output_dir``,
and returns the cumulative result.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.sketches import LogLog
from reelrank.plans import candidates
from reelrank.plans.common import load_movie_vectors, resolve_output_dir
from reelrank.settings import SHORT_LIST_SIZE
from reelrank.sources.tables import read_table, table_path
from reelrank.streaming import ratings, users
from reelrank.streaming.runner import StreamJob
from reelrank.streaming.source import RatingFeed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSettings:
    """A streaming job's state and output directory, source path and trigger interval.

    ``feed_path`` points to '::'-delimited text files to stream instead of the data directory's
    ``rating_lines``. With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped.
    """

    output_dir: str | None = None
    feed_path: str | None = None
    interval: str | None = None

    def open(
        self, spark: SparkSession, data_dir: str, name: str
    ) -> tuple[StreamJob, RatingFeed]:
        """Create the streaming job called ``name`` and its source feed."""
        stream_dir = resolve_output_dir(spark, self.output_dir, "stream")
        feed = RatingFeed(spark, self.feed_path or table_path(data_dir, "rating_lines"))
        return StreamJob(spark, f"{stream_dir}/{name}", self.interval), feed


def stream_movie_sample(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Sample about 10% of movies, keeping all feed lines for each sampled movie."""
    job, feed = settings.open(spark, data_dir, "movie_sample")
    sample_df = job.append(ratings.sample_by_movie(feed.stream()))
    log.info("the sample holds %d lines", sample_df.count())
    return sample_df


def stream_distinct_users(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Return the feed's exact distinct user count with Flajolet-Martin and LogLog estimates.

    The exact count is a batch query over the same files, so the streaming state has a fixed size.
    """
    job, feed = settings.open(spark, data_dir, "distinct_users")
    estimates_df = LogLog().estimates(ratings.update_user_sketch(job, feed.stream()))
    exact_count_df = ratings.extract_user_ids(feed.so_far()).agg(
        F.count_distinct("user_id")
    )
    return estimates_df.select(exact_count_df.scalar().alias("exact_users"), "*")


def stream_sketch_registers(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Maintain a mergeable user sketch, initialised from history and updated from the feed."""
    job, feed = settings.open(spark, data_dir, "sketch_registers")
    history_df = read_table(spark, data_dir, "ratings")
    return ratings.update_user_sketch(job, feed.stream(), history_df).select(
        "bucket", "max_zeros"
    )


def stream_movie_stats(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and popularity score."""
    job, feed = settings.open(spark, data_dir, "movie_stats")
    return job.upsert(ratings.compute_movie_statistics(feed.stream()), ["movie_id"])


def stream_daily_users(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Estimate distinct users per day, assigning late-arriving ratings to their event date."""
    job, feed = settings.open(spark, data_dir, "daily_users")
    return job.upsert(ratings.count_daily_users(feed.stream()), ["rated_on"])


def stream_user_profiles(
    spark: SparkSession, data_dir: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Incrementally update each user's recent preference vector as positive ratings arrive.

    The first run snapshots the movie vectors with the stream, because running sums are only valid
    within one feature space. To pick up catalogue changes, start with a new ``output_dir``.
    """
    job, feed = settings.open(spark, data_dir, "user_profiles")
    return users.update_user_profiles(
        job, feed.stream(), lambda: load_movie_vectors(spark, data_dir)
    )


def stream_served_lists(
    spark: SparkSession,
    data_dir: str,
    settings: StreamSettings = StreamSettings(),
    k: int = SHORT_LIST_SIZE,
) -> DataFrame:
    """Update each user's served list, replacing rated movies with the next-ranked candidates.

    The first run stores the fused logged candidates that are not in a user's history.
    """

    def load_unseen_candidates() -> DataFrame:
        seen_df = (
            read_table(spark, data_dir, "ratings")
            .select("user_id", "movie_id")
            .distinct()
        )
        fused_df = candidates.fuse_candidates(spark, data_dir).withColumnRenamed(
            "rank", "fused_rank"
        )
        return fused_df.join(seen_df, seen_df.columns, "left_anti")

    job, feed = settings.open(spark, data_dir, "served_lists")
    return users.update_unseen_candidates(job, feed.stream(), load_unseen_candidates, k)
