"""Distributed BPE encoding using a tree merge of chunks, and decoding.

Long texts are recursively halved into chunks, ignoring word boundaries since a text may have none.
The chunks are encoded in separate tasks. Tokens next to a chunk boundary are unreliable, so each
merge re-encodes a window around the boundary. The window doubles until its tokens match those of
both halves, and is then spliced in. The result is identical to encoding the text in a single pass.
"""

import functools
import itertools
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrow import group_sorted
from reelrank.llm.batches import slice_bounds, split_batches
from reelrank.llm.tokenizer import ENCODING_BATCH_BYTES, TOKEN_ID_DTYPE, Tokenizer
from reelrank.operators.skew import (
    repartition_small_scan,
    get_compute_heavy_partition_count,
)
from reelrank.session import broadcast_with_code

MAX_CHUNK_CHARS = 2**15

# Initial number of characters to re-encode on each side of a chunk boundary.
INITIAL_WINDOW_RADIUS = 128

# One matching token is enough to align the BPE merges. Require more to cover other boundary
# effects, such as a special token split across two chunks.
MIN_MATCHING_TOKENS = 16


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    decode_again: bool = False,
    piece_chars: int = MAX_CHUNK_CHARS,
) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) into doc_id, n_tokens and token_ids.

    Token ids are packed as little-endian uint32. ``decode_again`` adds a ``decoded`` column in the
    same pass. Null text is treated as empty and has no tokens. Each input row produces one output
    row, even if its doc_id is null or duplicated. Other columns are ignored.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_field = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    schema = (
        f"{id_field}, n_tokens long, token_ids binary"
        + ", decoded string" * decode_again
    )

    def build_output(
        batches: Iterator[pa.RecordBatch], step: Callable
    ) -> Iterator[pa.RecordBatch]:
        for batch in step(batches, tokenizer_bc):
            ids = batch["token_ids"]
            counts = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), TOKEN_ID_DTYPE.itemsize
            )
            columns = {"doc_id": batch["doc_id"], "n_tokens": counts, "token_ids": ids}
            if decode_again:
                columns["decoded"] = tokenizer_bc.value.decode(ids)
            yield pa.record_batch(columns)

    # Check the byte length first: it is free and lets most rows skip the character count.
    is_long = (F.octet_length("text") > piece_chars) & (F.length("text") > piece_chars)
    short_texts = repartition_small_scan(texts.where(~is_long))
    chunks = _encode_chunks(texts.where(is_long), id_field, tokenizer_bc, piece_chars)
    return short_texts.mapInArrow(
        functools.partial(build_output, step=_append_token_ids), schema
    ).unionByName(
        chunks.mapInArrow(
            functools.partial(build_output, step=_reassemble_rows), schema
        )
    )


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode packed ids, including special tokens. Null or empty input gives an empty string."""
    tokenizer_bc = broadcast_with_code(SparkSession.active(), tokenizer)

    @F.arrow_udf("string")
    def decode_udf(packed: pa.Array) -> pa.Array:
        parts = [
            tokenizer_bc.value.decode(packed[row_slice])
            for row_slice in slice_bounds(packed)
        ]
        return pa.concat_arrays(parts)

    return decode_udf(token_ids)


def split_into_chunks(text: str, piece_chars: int) -> list[str]:
    """Recursively halve a text into chunks of at most ``piece_chars`` characters.

    A run of combining marks is never split, because normalisation may reorder the entire run.
    """
    split_index = len(text) // 2
    while split_index < len(text) and unicodedata.category(
        text[split_index]
    ).startswith("M"):
        split_index += 1
    if len(text) <= piece_chars or not 0 < split_index < len(text):
        return [text]
    return split_into_chunks(text[:split_index], piece_chars) + split_into_chunks(
        text[split_index:], piece_chars
    )


def merge_encoded_chunks(
    chunks: Sequence[EncodedText], encode_text: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge encoded chunks pairwise in a balanced tree to get the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_encoded_chunks(chunks[:middle], encode_text)
    right = merge_encoded_chunks(chunks[middle:], encode_text)
    radius = INITIAL_WINDOW_RADIUS
    while (ids := _splice(left, right, radius, encode_text)) is None:
        radius *= 2
    return EncodedText(left.text + right.text, ids)


def _splice(
    left: EncodedText, right: EncodedText, radius: int, encode_text: Callable
) -> np.ndarray | None:
    """Return the ids of the concatenated texts, or None if the window fails to match both sides."""
    before = left.text[-radius:]
    after = right.text[:radius]
    window_ids = encode_text(before + after)
    left_splice = (
        (0, 0)
        if len(before) == len(left.text)
        else _find_splice_point(left.ids, encode_text(before), window_ids)
    )
    right_splice = (0, 0)
    if len(after) < len(right.text):
        right_splice = _find_splice_point(
            right.ids[::-1], encode_text(after)[::-1], window_ids[::-1]
        )
    if left_splice is None or right_splice is None:
        return None
    (keep_left, trim_start), (keep_right, trim_end) = left_splice, right_splice
    middle = window_ids[trim_start : len(window_ids) - trim_end]
    return np.concatenate(
        [left.ids[:keep_left], middle, right.ids[len(right.ids) - keep_right :]]
    )


def _find_splice_point(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the start indices of a matching run in ``chunk_ids`` and ``window_ids``, or None.

    ``overlap_ids`` encodes their overlapping text, which starts at the start of the window and
    ends at the end of the chunk. This aligns the two without character offsets.
    """
    suffix_length = _common_prefix_length(chunk_ids[::-1], overlap_ids[::-1])
    start = len(overlap_ids) - suffix_length
    if _common_prefix_length(overlap_ids, window_ids) - start < MIN_MATCHING_TOKENS:
        return None
    return len(chunk_ids) - suffix_length, start


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.flatnonzero(left[:length] != right[:length]).min(initial=length))


def _encode_chunks(
    texts: DataFrame, id_field: str, tokenizer: Broadcast, piece_chars: int
) -> DataFrame:
    """Split long texts into chunks, encode them in parallel and regroup them by source row.

    Rows are keyed by a content hash, so partitioning is deterministic across task retries.
    """

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            chunks_by_row = [
                split_into_chunks(text, piece_chars)
                for text in batch["text"].to_pylist()
            ]
            counts = [len(row_chunks) for row_chunks in chunks_by_row]
            rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(counts)), counts)
            )
            positions = np.concatenate([np.arange(count) for count in counts])
            flattened = pa.array(
                itertools.chain.from_iterable(chunks_by_row), pa.string()
            )
            yield rows.append_column("place", pa.array(positions)).append_column(
                "text", flattened
            )

    keys = {
        "key": F.xxhash64("doc_id", "text"),
        "second_key": F.xxhash64("text", "doc_id"),
    }
    schema = f"{id_field}, key long, second_key long, place long, text string"
    num_partitions = get_compute_heavy_partition_count(texts)
    chunks = (
        texts.withColumns(keys)
        .mapInArrow(explode_chunks, schema)
        .repartition(num_partitions, "key", "place")
    )
    append_ids = functools.partial(_append_token_ids, tokenizer=tokenizer)
    encoded = chunks.mapInArrow(append_ids, f"{schema}, token_ids binary")
    return encoded.repartition(num_partitions, "key").sortWithinPartitions(
        *keys, "place"
    )


def _append_token_ids(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", ENCODING_BATCH_BYTES):
        yield batch.append_column("token_ids", tokenizer.value.encode(batch["text"]))


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Merge each row's chunks. Duplicate rows each supply a copy of every chunk and are kept."""
    for _, group in group_sorted(batches, ["key", "second_key"]):
        chunks, num_received = {}, 0
        for batch in group:
            num_received += len(batch)
            for row in batch.to_pylist():
                ids = np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
                chunks[row["place"]] = EncodedText(row["text"], ids)
        ids = merge_encoded_chunks(list(chunks.values()), tokenizer.value.ids_of).ids
        merged = pa.record_batch(
            {"doc_id": batch["doc_id"][:1], "token_ids": [ids.tobytes()]}
        )
        yield from itertools.repeat(merged, num_received // len(chunks))
