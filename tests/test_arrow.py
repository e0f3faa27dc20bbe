import numpy as np
import pyarrow as pa

from reelrank.functions import arrow


def test_reads_lists_across_chunks_slices_and_null_rows():
    lists = pa.chunked_array(
        [pa.array([[9], [1, 2], None]).slice(1), pa.array([[], [3]])]
    )
    assert [row.tolist() for row in arrow.to_rows(lists)] == [[1, 2], [], [], [3]]
    assert [part.tolist() for part in arrow.flatten(lists)] == [[1, 2, 3], [0, 0, 3]]


def test_sentinel_value_is_written_as_null():
    rows = [np.array([1, 0]), np.array([], int), np.array([0])]
    assert arrow.from_rows(rows, null=0).to_pylist() == [[1, None], [], [None]]


def test_matrix_round_trip():
    matrix = np.arange(6, dtype=np.float32).reshape(3, 2)
    assert arrow.from_matrix(matrix).type == pa.list_(pa.float32())
    np.testing.assert_array_equal(
        arrow.to_matrix(arrow.from_matrix(matrix).slice(1)), matrix[1:]
    )


def test_groups_can_span_batches():
    table = pa.table({"a": [1, 1, 1, 1, 2], "b": [5, 6, 6, 6, 6], "row": range(5)})
    groups = arrow.group_sorted(table.to_batches(max_chunksize=2), ["a", "b"])
    actual = {
        key: [batch["row"].to_pylist() for batch in batches] for key, batches in groups
    }
    assert actual == {(1, 5): [[0]], (1, 6): [[1], [2, 3]], (2, 6): [[4]]}
