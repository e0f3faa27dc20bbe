import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators.lists import explode_lists
from reelrank.search import tiles
from reelrank.search.base import TopKSpec
from reelrank.search.clustered import ClusteredIndex, build_index
from reelrank.search.exact import ExactIndex
from reelrank.search.measures import DotProduct, NegativeDistance
from reelrank.search.selection import Shard, merge_sorted
from reelrank.search.tiles import Matcher
from reelrank.sources.tables import constant_table
from tests.support import session_settings, collect_tuples

MEASURES = [DotProduct, NegativeDistance]


def make_vectors_df(spark, id_col: str, matrix: np.ndarray):
    table = pa.table({id_col: np.arange(len(matrix)), "vector": list(matrix)})
    return spark.createDataFrame(table)


def make_pairs_df(spark, pairs):
    return constant_table(spark, pairs, "query_id long, item_id long")


def brute_force_search(
    queries, items, measure, spec: TopKSpec, excluded=frozenset()
) -> list[tuple]:
    matches = []
    for query_id, query in enumerate(queries):
        is_distance = measure is NegativeDistance
        scores = (
            -np.linalg.norm(items - query, axis=1) if is_distance else items @ query
        )
        sort_keys = scores if spec.decimals is None else scores.round(spec.decimals)
        ranked_ids = [
            item
            for item in np.argsort(-sort_keys, kind="stable")
            if scores[item] > spec.above and (query_id, item) not in excluded
        ]
        matches += [
            (query_id, i, scores[i], rank)
            for rank, i in enumerate(ranked_ids[: spec.k], 1)
        ]
    return sorted(matches)


def random_integer_vectors(rng, count: int) -> np.ndarray:
    """Generate small integer-valued vectors so that scores are exact and ties are common."""
    return rng.integers(-3, 4, (count, 4)).astype(float)


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 2500),
    measure=st.sampled_from(MEASURES),
    wanted=st.builds(
        TopKSpec,
        st.integers(1, 80),
        st.sampled_from([None, 6]),
        st.sampled_from([-math.inf, -3.0]),
    ),
)
def test_shard_top_k_equals_brute_force(seed, count, measure, wanted):
    rng = np.random.default_rng(seed)
    queries = random_integer_vectors(rng, 3)
    items = random_integer_vectors(rng, count)
    excluded = [[], list(range(0, count, 3)), list(range(count))]
    items_table = pa.table({"item_id": np.arange(count), "vector": list(items)})
    requests = {"query_id": [0, 1, 2], "vector": list(queries), "excluded": excluded}
    batches = Shard(items_table.take(rng.permutation(count)), measure, wanted).matches(
        pa.table(requests | {"floor": [-math.inf] * 3})
    )
    excluded_pairs = {
        (query, item) for query, ids in enumerate(excluded) for item in ids
    }
    actual = [
        (query, item, score, rank)
        for query, item_ids, scores in collect_tuples(pa.Table.from_batches(batches))
        for rank, (item, score) in enumerate(zip(item_ids, scores), 1)
    ]
    assert sorted(actual) == brute_force_search(
        queries, items, measure, wanted, excluded_pairs
    )


def test_merges_lists_across_batches_and_deduplicates_items():
    partial_lists = [(1, [item, 1000], [item % 100.0, -1.0]) for item in range(300)]
    partial_lists += [(2, [7], [0.5]), (3, [9, 8], [2.0, 1.0]), (3, [9], [2.0])]
    table = pa.table(dict(zip(["query_id", "item_ids", "scores"], zip(*partial_lists))))
    merged = merge_sorted(iter(table.to_batches(max_chunksize=7)), TopKSpec(4))
    assert collect_tuples(pa.Table.from_batches(merged)) == [
        (1, [99, 199, 299, 98], [99, 99, 99, 98]),
        (2, [7], [0.5]),
        (3, [9, 8], [2, 1]),
    ]


@pytest.mark.parametrize("shard_bytes", [8, 2**20], ids=["sharded", "broadcast"])
def test_scores_equal_after_rounding_are_tied(spark, shard_bytes):
    items_df = make_vectors_df(
        spark, "item_id", np.array([[0.5], [0.99996], [1.00004], [1.0]])
    )
    result_df = ExactIndex(items_df, DotProduct, shard_bytes).search(
        make_vectors_df(spark, "query_id", np.ones((1, 1))), TopKSpec(2, decimals=4)
    )
    assert collect_tuples(explode_lists(result_df)) == [
        (0, 1, 0.99996, 1),
        (0, 2, 1.00004, 2),
    ]


@pytest.mark.parametrize("shard_bytes", [2000, 2**20], ids=["sharded", "broadcast"])
@pytest.mark.parametrize(
    ("measure", "wanted"),
    [
        (DotProduct, TopKSpec(7)),
        (NegativeDistance, TopKSpec(90, 6, above=-4.0)),
    ],
    ids=["dot", "distance"],
)
def test_exact_search_equals_brute_force(spark, measure, wanted, shard_bytes):
    rng = np.random.default_rng(2)
    queries = random_integer_vectors(rng, 60)
    items = random_integer_vectors(rng, 300)
    items[:100] = items[0]
    excluded = {(0, item) for item in range(298)} | set(
        map(tuple, rng.integers(0, 320, (900, 2)))
    )
    index = ExactIndex(make_vectors_df(spark, "item_id", items), measure, shard_bytes)
    result_df = index.search(
        make_vectors_df(spark, "query_id", queries),
        wanted,
        make_pairs_df(spark, [*excluded] * 2),
    )
    assert collect_tuples(explode_lists(result_df)) == brute_force_search(
        queries, items, measure, wanted, excluded
    )


def test_oversized_cells_are_fully_searched_across_tiles_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MIN_BLOCK_QUERIES", 1)
    rng = np.random.default_rng(5)
    queries = random_integer_vectors(rng, 50)
    items = random_integer_vectors(rng, 40)
    excluded = set(map(tuple, rng.integers(0, 40, (300, 2))))
    queries_df = make_vectors_df(spark, "query_id", queries)
    probes_df = queries_df.select(
        "query_id",
        F.explode(F.lit([0, 1, 2])).alias("cell"),
        tiles.no_score_threshold(),
    )
    items_df = make_vectors_df(spark, "item_id", items).withColumn(
        "cell", F.col("item_id") % 2
    )

    # A target of two items per shard leaves some shards empty. Cell 2 has no items at all.
    matcher = Matcher(DotProduct, TopKSpec(6), make_pairs_df(spark, excluded))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_tuples(
            explode_lists(
                matcher.merge(matcher.in_cells(queries_df, probes_df, items_df, 2))
            )
        )
    assert actual == brute_force_search(
        queries, items, DotProduct, TopKSpec(6), excluded
    )


def test_exact_search_prunes_low_norm_shards(spark, monkeypatch):
    rng = np.random.default_rng(3)
    queries = rng.random((40, 4))
    items = rng.random((500, 4)) * rng.lognormal(size=(500, 1))
    probe_counts = []
    original_in_cells = Matcher.in_cells

    def count_probes(matcher, queries_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_in_cells(matcher, queries_df, probes_df, *args)

    monkeypatch.setattr(Matcher, "in_cells", count_probes)
    index = ExactIndex(
        make_vectors_df(spark, "item_id", items), DotProduct, shard_bytes=10 * 4 * 8
    )
    result_df = index.search(make_vectors_df(spark, "query_id", queries), TopKSpec(8))
    expected = brute_force_search(queries, items, DotProduct, TopKSpec(8))
    np.testing.assert_allclose(collect_tuples(explode_lists(result_df)), expected)
    assert 0 < probe_counts[0] < 0.1 * len(queries) * 49


@pytest.mark.parametrize(
    ("measure", "noise", "most_visited"),
    [*((measure, 0.6, 40) for measure in MEASURES), *((m, 100, 100) for m in MEASURES)],
)
def test_clustered_search_meets_recall_target(
    spark, caplog, measure, noise, most_visited
):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(30, 12))
    vectors = centroids[rng.integers(30, size=3700)] + noise * rng.normal(
        size=(3700, 12)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:700]
    items = vectors[700:]
    spec = TopKSpec(10, 9)
    items[:1000] = items[0]
    excluded = {(0, item) for item in range(2900)}

    # The 1,000 duplicate vectors exceed the capacity of a single shard.
    exact_index = ExactIndex(
        make_vectors_df(spark, "item_id", items), measure, 800 * 12 * 8
    )
    queries_df = make_vectors_df(spark, "query_id", queries)
    with caplog.at_level("INFO", "reelrank"):
        result_df = ClusteredIndex(exact_index, 40).search(
            queries_df, spec, make_pairs_df(spark, excluded)
        )

    actual = collect_tuples(explode_lists(result_df))
    actual_scores = {(query, item): score for query, item, score, _ in actual}
    expected = brute_force_search(queries, items, measure, spec, excluded)
    expected_scores = {(query, item): score for query, item, score, _ in expected}
    common_pairs = actual_scores.keys() & expected_scores.keys()
    assert len(common_pairs) >= 0.95 * len(expected_scores)
    assert all(
        math.isclose(actual_scores[pair], expected_scores[pair])
        for pair in common_pairs
    )
    assert not actual_scores.keys() & excluded
    assert Counter(rank for *_, rank in actual) == dict.fromkeys(
        range(1, 11), len(queries)
    )
    assert float(re.search(r"visits ([\d.]+)%", caplog.text)[1]) < most_visited


def test_broadcast_and_shuffled_clusters_return_same_results(spark):
    rng = np.random.default_rng(6)
    queries_df, items_df = (
        make_vectors_df(spark, id_col, random_integer_vectors(rng, 700))
        for id_col in ("query_id", "item_id")
    )
    index = ClusteredIndex(ExactIndex(items_df, NegativeDistance), 20, recall=0.8)
    broadcast_results = collect_tuples(index.search(queries_df, TopKSpec(10, 6)))
    index.exact = ExactIndex(items_df, NegativeDistance, shard_bytes=8000)
    assert (
        collect_tuples(index.search(queries_df, TopKSpec(10, 6))) == broadcast_results
    )


@pytest.mark.parametrize("count", [1, 40, 40_000])
def test_index_type_depends_on_recall_not_item_count(spark, count):
    items_df = spark.range(count).selectExpr(
        "id AS item_id", "array(sin(id), cos(id)) AS vector"
    )
    assert isinstance(build_index(items_df, DotProduct, k=10), ClusteredIndex)
    assert isinstance(build_index(items_df, DotProduct, k=10, recall=1.0), ExactIndex)


def test_shard_prunes_low_norm_vectors(monkeypatch):
    rng = np.random.default_rng(7)
    queries = rng.random((500, 6))
    items = rng.random((9000, 6)) * rng.lognormal(size=(9000, 1))
    pair_counts, original_down_to = [], Shard._down_to

    def count_pairs(shard, requests, depth):
        pair_counts.append(len(requests) * depth)
        return original_down_to(shard, requests, depth)

    monkeypatch.setattr(Shard, "_down_to", count_pairs)
    shard = Shard(
        pa.table({"item_id": range(9000), "vector": list(items)}),
        DotProduct,
        TopKSpec(10),
    )
    filter_columns = {"excluded": [[0]] * 500, "floor": [-math.inf] * 500}
    batches = shard.matches(
        pa.table({"query_id": range(500), "vector": list(queries)} | filter_columns)
    )
    top_item_ids = [
        item_ids for _, item_ids, _ in collect_tuples(pa.Table.from_batches(batches))
    ]
    assert top_item_ids == (1 + np.argsort(-queries @ items[1:].T)[:, :10]).tolist()
    assert sum(pair_counts) < 0.1 * len(queries) * len(items)
