"""Tests for popularity lists, rank fusion, ranking metrics and reranking."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelrank.operators.logged import rank_scored_rows
from reelrank.plans import candidates, candidates_sql
from reelrank.plans.common_sql import SPLIT
from reelrank.recommenders.reranking import rerank
from reelrank.sources.tables import constant_table
from tests.support import assert_same_rows, run_sql, collect_tuples


def make_ranked_lists_df(spark, movie_ids_by_user: dict[int, list[int]]):
    return constant_table(
        spark, movie_ids_by_user.items(), "user_id long, movie_ids array<long>"
    )


@pytest.mark.parametrize(("column", "second"), [("score", 11), ("distance", 13)])
def test_ranks_scores_descending_and_distances_ascending(spark, column, second):
    rows = [(1, 10, 0.0), (1, 10, 9.0), (1, 12, 5.0), (1, 11, 5.0), (1, 13, 1.0)]
    rows += [(1, 14, math.inf), (1, 15, math.nan), (2, 10, None)]
    scored_df = constant_table(
        spark, rows, f"user_id long, movie_id long, {column} double"
    )
    assert collect_tuples(rank_scored_rows(scored_df, 2)) == [
        (1, 10, 1),
        (1, second, 2),
    ]


@pytest.mark.parametrize("job", [candidates.rerank_candidates])
def test_reranking_orders_all_fused_candidates_by_probability(
    result_of, data_dir, follows_tastes, job
):
    reranked = result_of(job)
    expected = run_sql(
        data_dir, candidates_sql.CANDIDATES_BY_PROBABILITY, reranked=reranked
    )
    assert_same_rows(reranked, expected)
    pdf = reranked.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if follows_tastes:
        positives, negatives = (
            pdf.probability[pdf.label == label].to_numpy() for label in (1, 0)
        )
        assert (positives[:, None] > negatives).mean() >= 0.65


@pytest.mark.parametrize("job", [candidates.rerank_metrics])
def test_rerank_metrics_compare_reranked_and_fused_lists(result_of, data_dir, job):
    reranked = result_of(candidates.rerank_candidates)
    expected = run_sql(
        data_dir, candidates_sql.QUALITY_AFTER_RERANKING, reranked=reranked
    )
    assert_same_rows(result_of(job), expected)


def test_user_labels_do_not_leak_into_own_predictions(spark, awkward_dir):
    features_df = spark.createDataFrame(
        run_sql(awkward_dir, candidates_sql.RERANKER_FEATURES)
    )
    is_target_user = F.col("user_id") == 9
    flipped_df = features_df.withColumn(
        "label", F.abs(F.col("label") - is_target_user.cast("int"))
    )
    before, after = (
        collect_tuples(
            rerank(df).where(is_target_user).select("movie_id", "probability")
        )
        for df in (features_df, flipped_df)
    )
    assert before
    np.testing.assert_allclose(before, after, rtol=1e-6)


def test_boosted_trees_learn_nonlinear_decision_boundary(spark, awkward_dir):
    features_df = spark.createDataFrame(
        run_sql(awkward_dir, candidates_sql.RERANKER_FEATURES)
    )
    nonlinear_df = features_df.withColumn(
        "label", F.col("movie_rows").between(1, 20).cast("int")
    )
    reranked_pdf = rerank(nonlinear_df, "boosted_trees", folds=2).toPandas()
    assert (reranked_pdf.probability.round() == reranked_pdf.label).mean() > 0.95
