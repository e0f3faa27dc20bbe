"""Tests for approximate aggregations, which accept a bounded error to limit memory use."""

import bisect
import statistics

import pytest

from reelrank.operators.audience import genre_audience
from reelrank.operators.sketches import LogLog
from reelrank.operators.summaries import QUARTILES, describe_integer_columns
from reelrank.plans import exploration, feed, feed_sql, sketching, sketching_sql
from reelrank.sources.tables import read_tables
from tests.support import run_sql, collect_tuples

EXACT_COUNTS = {
    sketching.approx_users_per_genre: sketching_sql.EXACT_USERS_PER_GENRE,
    feed.stream_daily_users: feed_sql.EXACT_DAILY_USERS,
}


def assert_summary_matches(summary, values: list[int]) -> None:
    values, count = sorted(values), len(values)
    assert summary.value_count == count
    if not values:
        assert set(summary[2:]) == {None}
        return
    assert (summary.min_value, summary.max_value) == (values[0], values[-1])
    expected_stddev = statistics.stdev(values)
    assert summary.stddev == pytest.approx(expected_stddev)
    assert summary.mean == pytest.approx(statistics.mean(values))
    for name, quantile in QUARTILES.items():
        min_rank = bisect.bisect_left(values, summary[name]) + 1
        max_rank = bisect.bisect_right(values, summary[name])
        assert min_rank <= max_rank
        assert (
            min_rank - (0.001 * count + 1)
            <= quantile * count
            <= max_rank + (0.001 * count + 1)
        )


def test_rating_columns_are_summarised(spark, data_dir):
    ratings = run_sql(data_dir, "FROM ratings")
    summaries = exploration.rating_column_summary(spark, data_dir).collect()
    assert sorted(summary.column_name for summary in summaries) == sorted(
        ratings.column_names
    )
    for summary in summaries:
        assert_summary_matches(
            summary, ratings[summary.column_name].drop_null().to_pylist()
        )


def test_quartiles_of_large_ids_preserve_integer_precision(spark):
    ids = range(10**18 + 1, 10**18 + 10**14, 500_000_004)
    summary = describe_integer_columns(
        spark.range(ids.start, ids.stop, ids.step, 7)
    ).first()
    assert_summary_matches(summary, list(ids))


@pytest.mark.parametrize("job", EXACT_COUNTS)
def test_rating_counts_are_exact_and_user_counts_within_tolerance(
    result_of, data_dir, job
):
    estimated = collect_tuples(result_of(job))
    exact = collect_tuples(run_sql(data_dir, EXACT_COUNTS[job]))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, num_users) in zip(estimated, exact):
        assert abs(estimate - num_users) <= max(2, 0.1 * num_users)


def test_genre_audience_ignores_duplicates_and_row_order(spark, sample_dir):
    ratings, movies = read_tables(spark, sample_dir, "ratings", "movies")
    baseline, with_duplicates = (
        collect_tuples(genre_audience(df, movies).drop("num_ratings"))
        for df in (ratings, ratings.union(ratings).repartition(5))
    )
    assert baseline == with_duplicates


def test_loglog_is_accurate_when_cardinality_exceeds_register_count(spark):
    loglog = LogLog()
    estimate = (
        loglog.estimates(loglog.sketch(spark.range(200_000), "id"))
        .first()
        .loglog_estimate
    )
    assert estimate == pytest.approx(200_000, rel=0.12)
