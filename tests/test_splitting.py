import logging

import pytest

from reelrank.operators.holdout import hold_out_newest
from reelrank.plans import splitting_sql
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.tables import constant_table, read_table
from tests.support import assert_same_rows, run_sql, collect_tuples


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


@pytest.mark.parametrize(
    ("ratio", "expected"),
    [
        (0.2, [(5, 1), (14, 2), (15, 3), (100, 20)]),
        (0.29, [(4, 1), (5, 1), (14, 4), (15, 4), (100, 29)]),
    ],
)
def test_holdout_size_per_user_rounds_down_without_float_error(spark, ratio, expected):
    rows = [
        (size, movie_id, 3, movie_id)
        for size in (4, 5, 14, 15, 100)
        for movie_id in range(size)
    ]
    holdout = hold_out_newest(constant_table(spark, rows, SCHEMAS["ratings"]), ratio)
    assert collect_tuples(holdout.test.groupBy("user_id").count()) == expected


@pytest.mark.parametrize("heavy_rows", [10, 300])
def test_skew_handling_preserves_holdout_split(spark, awkward_dir, heavy_rows):
    ratings_df = read_table(spark, awkward_dir, "ratings").repartition(5)
    holdout = hold_out_newest(ratings_df, heavy_rows=heavy_rows)
    assert_same_rows(
        holdout.rows, run_sql(awkward_dir, splitting_sql.RATINGS_WITH_SIDE)
    )
