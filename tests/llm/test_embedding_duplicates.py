import math

import numpy as np
import pytest

from reelrank.llm import jobs, jobs_sql
from reelrank.llm.embedding_duplicates import IndexSettings, find_near_duplicate_vectors
from reelrank.llm.tables import read_corpus_table
from reelrank.sources.tables import constant_table
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import run_sql, collect_tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate near-threshold pairs, a dense cluster with a third of the rows, and exact duplicates."""
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(800, 64))
    near_duplicates = originals + rng.normal(size=(800, 64)) * 0.19
    dense_cluster = originals[0] + rng.normal(size=(800, 64)) * 0.14
    vectors = np.concatenate(
        [originals, near_duplicates, dense_cluster, originals[:40]]
    ).astype(np.float32)
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_connected_components(ids.tolist(), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_default_index_has_high_recall_and_no_false_positives(spark, rows):
    actual = collect_tuples(
        find_near_duplicate_vectors(constant_table(spark, rows, SCHEMA))
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_duplicates(rows))
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.98 * expected_degrees.sum()
    assert (expected_degrees == 1).sum() > 500 and degrees[
        expected_degrees == 1
    ].mean() >= 0.98


def test_full_probing_matches_brute_force_with_lists_split_into_blocks(spark, rows):
    settings = IndexSettings(
        lists=8, training_rows=300, probe_deviations=8, block_rows=100
    )
    result_df = find_near_duplicate_vectors(
        constant_table(spark, rows, SCHEMA), settings=settings
    )
    assert collect_tuples(result_df) == brute_force_duplicates(rows)


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        (n, vector, 1) for n, vector in enumerate([*invalid_vectors, [1.0, 2.0, 0.0]])
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (None, [1.0, 2.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        constant_table(spark, unmatched_rows + duplicate_rows, SCHEMA)
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [(30, 2, 30, True)] * 2
    assert collect_tuples(find_near_duplicate_vectors(vectors_df)) == [
        *expected,
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(constant_table(spark, [], SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    vectors = read_corpus_table(spark, sample_dir, "embeddings").toArrow()
    expected = run_sql(
        sample_dir, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, embeddings=vectors
    )
    assert collect_tuples(
        jobs.near_duplicate_embeddings(spark, sample_dir)
    ) == collect_tuples(expected)
