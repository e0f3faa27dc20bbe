import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.search import tiles
from reelrank.search.base import TopKSpec
from reelrank.search.clustered import ClusteredIndex
from reelrank.search.exact import ExactIndex
from reelrank.search.measures import NegativeDistance
from reelrank.search.shortlists import CandidateBuffers
from tests.support import measure_shuffle_bytes, collect_tuples
from tests.test_search import (
    MEASURES,
    brute_force_search,
    make_vectors_df,
    make_pairs_df,
    random_integer_vectors,
)

QUERIES, K = 400, 100
LIST_BYTES = QUERIES * K * 16


def measure_search_shuffle_bytes(spark, index_factory) -> int:
    """Return the bytes shuffled by a search over 2,000 items in 20 shards."""
    vectors = np.random.default_rng(1).normal(size=(2000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = index_factory(
        ExactIndex(
            make_vectors_df(spark, "item_id", vectors), NegativeDistance, 100 * 8 * 8
        )
    )
    queries_df = make_vectors_df(spark, "query_id", vectors[:QUERIES])
    return measure_shuffle_bytes(
        spark, lambda: index.search(queries_df, TopKSpec(K, 6)).toArrow()
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 2500),
    measure=st.sampled_from(MEASURES),
    wanted=st.builds(
        TopKSpec,
        st.integers(1, 400),
        st.sampled_from([None, 6]),
        st.sampled_from([-math.inf, -3.0]),
    ),
)
def test_candidate_buffers_top_k_equals_brute_force(seed, count, measure, wanted):
    rng = np.random.default_rng(seed)
    queries = random_integer_vectors(rng, 3)
    items = random_integer_vectors(rng, count)
    excluded = [[], list(range(0, count + 9, 3)), list(range(count))]
    requests = {"query_id": [0, 1, 2], "vector": list(queries), "excluded": excluded}
    filter_columns = {"floor": [-math.inf] * 3, "cells": [[0, 1]] * 3}
    buffers = CandidateBuffers(pa.table(requests | filter_columns), measure, wanted)
    for ids in np.array_split(rng.permutation(count), min(count, 4)):
        buffers.offer(np.sort(ids % 2), ids, items[ids])
    actual = [
        (query, item, score, rank)
        for batch in buffers.lists()
        for query, item_ids, scores in collect_tuples(pa.Table.from_batches([batch]))
        for rank, (item, score) in enumerate(zip(item_ids, scores), 1)
    ]
    excluded_pairs = {
        (query, item) for query, ids in enumerate(excluded) for item in ids
    }
    assert sorted(actual) == brute_force_search(
        queries, items, measure, wanted, excluded_pairs
    )


def test_clustered_search_does_not_shuffle_per_cluster_results(spark):
    assert (
        measure_search_shuffle_bytes(spark, lambda index: ClusteredIndex(index, 30))
        < 2 * LIST_BYTES
    )


def test_search_limits_queries_per_task(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TASK_PLACES", 10_000)
    vectors = random_integer_vectors(np.random.default_rng(1), QUERIES)
    index = ExactIndex(
        make_vectors_df(spark, "item_id", vectors), NegativeDistance, 4000
    )
    result_df = index.search(
        make_vectors_df(spark, "query_id", vectors),
        TopKSpec(K),
        make_pairs_df(spark, [(0, 0)]),
    )
    assert (
        max(
            count
            for _, count in collect_tuples(
                result_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 50
    )


def test_exact_search_does_not_shuffle_per_shard_results(spark):
    assert measure_search_shuffle_bytes(spark, lambda index: index) < LIST_BYTES
