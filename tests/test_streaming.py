import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.plans import feed, feed_sql
from reelrank.plans.feed import StreamSettings
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.tables import table_path
from reelrank.streaming.ratings import compute_movie_statistics
from reelrank.streaming.runner import StreamJob
from reelrank.streaming.source import RatingFeed
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_rows,
    write_tables,
)

STATEFUL_JOBS = [
    feed.stream_distinct_users,
    feed.stream_sketch_registers,
    feed.stream_movie_stats,
    feed.stream_daily_users,
    feed.stream_user_profiles,
    feed.stream_served_lists,
]


@pytest.fixture
def landing(tmp_path):
    """Return a data directory with an empty feed and a writer for its three shuffled batches."""
    tables = make_edge_case_tables()
    lines = tables.pop("rating_lines")
    random.Random(9).shuffle(lines)
    data_dir = write_tables(tmp_path / "data", **tables)

    def write_batch(batch_index: int) -> None:
        staged_file = tmp_path / f"third-{batch_index}.parquet"
        write_rows(staged_file, "rating_lines", lines[batch_index::3])
        staged_file.rename(f"{table_path(data_dir, 'rating_lines')}/{staged_file.name}")

    return data_dir, write_batch


@pytest.mark.parametrize("job", [feed.stream_movie_sample, *STATEFUL_JOBS])
def test_restarts_and_batch_replay_are_idempotent(
    spark, awkward_dir, landing, tmp_path, job
):
    data_dir, write_batch = landing
    output_dir = tmp_path / "output"
    settings = StreamSettings(str(output_dir))
    for batch_index in range(2):
        write_batch(batch_index)
        job(spark, data_dir, settings)
    # Simulate a crash between writing the second batch's output and its checkpoint commit.
    for commit_file in output_dir.glob("*/checkpoint/commits/*1*"):
        commit_file.unlink()
    write_batch(2)
    assert_same_rows(job(spark, data_dir, settings), job(spark, awkward_dir).toArrow())


def test_failed_write_is_retried_on_restart(spark, awkward_dir, tmp_path, monkeypatch):
    def compute_then_fail(table, df):
        df.collect()
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(KeyedTable, "upsert", compute_then_fail)
        feed.stream_movie_stats(spark, awkward_dir, StreamSettings(str(tmp_path)))
    resumed_df = feed.stream_movie_stats(
        spark, awkward_dir, StreamSettings(str(tmp_path))
    )
    assert_same_rows(resumed_df, run_sql(awkward_dir, feed_sql.MOVIE_STATISTICS))


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, awkward_dir, landing, tmp_path
):
    data_dir, write_batch = landing
    for batch_index in range(3):
        write_batch(batch_index)
    lines_df = RatingFeed(spark, table_path(data_dir, "rating_lines")).stream(
        max_batch_bytes=1
    )
    stats_df = StreamJob(spark, str(tmp_path / "job")).upsert(
        compute_movie_statistics(lines_df), ["movie_id"]
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 4
    assert_same_rows(stats_df, run_sql(awkward_dir, feed_sql.MOVIE_STATISTICS))


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, awkward_dir, landing
):
    data_dir, write_batch = landing
    settings = StreamSettings(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(feed.stream_movie_stats, spark, data_dir, settings)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_index in range(3):
                write_batch(batch_index)
                # Wait twice: the first call may return on a directory listing that predates the file.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(awkward_dir, feed_sql.MOVIE_STATISTICS))


def test_user_profiles_preserve_feature_space_across_restarts(
    spark, awkward_dir, landing, tmp_path
):
    data_dir, write_batch = landing
    write_batch(0)
    feed.stream_user_profiles(spark, data_dir, StreamSettings(str(tmp_path / "output")))
    new_movie = (600, "N (2030)", "New")
    write_rows(f"{table_path(data_dir, 'movies')}/new.parquet", "movies", [new_movie])
    write_batch(1)
    write_batch(2)
    resumed_df = feed.stream_user_profiles(
        spark, data_dir, StreamSettings(str(tmp_path / "output"))
    )
    assert_same_rows(resumed_df, run_sql(awkward_dir, feed_sql.RECENT_TASTE_PROFILES))


def test_feed_supports_plain_text_source(spark, empty_dir, tmp_path):
    # Synthetic rating lines, including malformed input.
    lines = [f"{n % 7}::{n}::4::100" for n in range(60)] + ["broken", "é::1::1::1"]
    (tmp_path / "ratings.dat").write_text("\n".join(lines), encoding="latin-1")
    feed_rows = [(n, datetime(2025, 1, 1), line) for n, line in enumerate(lines)]
    reference_dir = write_tables(tmp_path / "data", rating_lines=feed_rows)

    settings = StreamSettings(feed_path=str(tmp_path / "ratings.dat"))
    users_df = feed.stream_distinct_users(spark, empty_dir, settings)
    assert_same_rows(users_df, run_sql(reference_dir, feed_sql.DISTINCT_USERS))
    sample = collect_tuples(
        feed.stream_movie_sample(spark, empty_dir, settings).drop("line_id")
    )
    assert (
        sample
        == collect_tuples(
            run_sql(reference_dir, feed_sql.SAMPLED_LINES).drop("line_id")
        )
        != []
    )
