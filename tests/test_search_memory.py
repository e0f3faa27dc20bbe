import math
import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.functions.arrow import from_matrix
from reelrank.search.base import TopKSpec
from reelrank.search.measures import DotProduct
from reelrank.search.selection import Shard
from reelrank.search.tiles import SHARD_BYTES


def test_search_peak_memory_is_bounded_for_largest_broadcast_shard():
    vectors = np.random.default_rng(1).choice(
        np.float32([-1, 1]), (SHARD_BYTES // (8 * 15), 15)
    )
    items = pa.table(
        {"item_id": np.arange(len(vectors)), "vector": from_matrix(vectors)}
    )
    requests = {"query_id": range(200), "vector": from_matrix(vectors[:200])}
    requests = pa.table(
        requests | {"excluded": [[0]] * 200, "floor": [-math.inf] * 200}
    )
    tracemalloc.start()
    try:
        result_count = sum(
            map(len, Shard(items, DotProduct, TopKSpec(10)).matches(requests))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result_count == 200 and peak_bytes < 128 * 2**20
