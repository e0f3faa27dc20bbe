"""Document fingerprints for computing paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011): each
paragraph's digest is added to three cells. Subtracting two tables cancels all shared paragraphs,
and the remainder is decoded by peeling pure cells (those containing a single digest). The required
table size therefore depends on the size of the diff, not of the documents.

Each digest is stored with a short MinHash signature of its paragraph. The signature is recovered
with the digest and distinguishes an edited paragraph from an unrelated one.

A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped. Duplicates are
counted, order is ignored, and a null text has no paragraphs. The fingerprint and comparison
functions take and return columns.
"""

import collections
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    lengths_to_offsets,
    pack_rows,
    run_start_mask,
    splitmix64,
    slice_bounds,
    unpack_rows,
)

# Each digest is hashed to one cell in every subtable.
NUM_SUBTABLES = 3
DEFAULT_CELLS = 24
GROWTH_FACTOR = 4

# Cell fields, each summed modulo 2**64. The last two pack eight 16-bit MinHash values ("marks").
FIELDS = range(5)
COUNT, DIGEST, CHECK, VALUE = 0, 1, 2, slice(3, 5)
MARK_BITS, SLOT_BITS = 16, 3
MARKS, NO_MARK = 2**SLOT_BITS, 0

# MinHash uses every byte shingle of this length, so a shorter paragraph has an empty signature.
SHINGLE_BYTES = 12
SHINGLES_PER_BATCH = 2**16

DIFFERENCE_TYPE = "struct<removed array<long>, added array<long>, likeness double, resemblance double, cells int>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Build the text's IBLT, at 40 bytes per cell. It decodes about ``cells / 2`` differences."""
    _validate_cell_count(cells)

    @F.arrow_udf("binary")
    def build(texts: pa.Array) -> pa.Array:
        chunks = (
            _Entries.of(texts[rows]).tables(cells) for rows in slice_bounds(texts)
        )
        return pa.concat_arrays(
            [pack_rows(chunk.reshape(len(chunk), -1)) for chunk in chunks]
        )

    return build(text)


def compare_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints of ``cells`` cells, without needing the original texts.

    Returns a struct of removed and added (paragraph digests, ascending), likeness (Jaccard
    similarity of the paragraphs; 1 if neither has any), resemblance and cells. Resemblance also
    gives partial credit for edited paragraphs, based on their estimated text overlap, so it lies
    between likeness and 1. The struct is null if either fingerprint is null or the diff is too
    large to decode; use ``compare_texts`` for those cases.
    """

    @F.arrow_udf(DIFFERENCE_TYPE)
    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        empty = bytes(8 * cells * len(FIELDS))
        old_tables, new_tables = (
            unpack_rows(packed.fill_null(empty), np.uint64).reshape(
                len(packed), cells, len(FIELDS)
            )
            for packed in (old_batch, new_batch)
        )
        differences, is_decoded = _subtract_and_peel(old_tables, new_tables)
        is_valid = (
            is_decoded & np.array(old_batch.is_valid()) & np.array(new_batch.is_valid())
        )
        return differences.take(pa.array(np.arange(len(old_batch)), mask=~is_valid))

    return compare(old, new)


def compare_texts(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts. Like ``compare_fingerprints`` on their fingerprints, but never null.

    If decoding fails, both tables are rebuilt at four times the size until it succeeds.
    """
    _validate_cell_count(cells)

    @F.arrow_udf(DIFFERENCE_TYPE)
    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pairs = (
            (_Entries.of(old_batch[rows]), _Entries.of(new_batch[rows]))
            for rows in slice_bounds(old_batch)
        )
        return pa.concat_arrays([_reconcile(*pair, cells) for pair in pairs])

    return compare(old, new)


def paragraph_digests(text: bytes) -> list[int]:
    """Return an unsigned digest per paragraph of a UTF-8 text; duplicates get distinct digests."""
    return _hash_paragraphs(_split_paragraphs(text))


def _split_paragraphs(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _hash_paragraphs(paragraphs: list[bytes]) -> list[int]:
    occurrences = collections.defaultdict(int)
    digests = []
    for paragraph in paragraphs:
        digests.append(xxhash.xxh3_64_intdigest(paragraph, occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def _minhash_signatures(paragraphs: list[bytes]) -> np.ndarray:
    """Compute a signature per paragraph: bin shingle hashes into slots and keep each minimum."""
    data = b"".join(paragraphs)
    lengths = np.fromiter(map(len, paragraphs), np.int64)
    paragraph_ids = np.repeat(np.arange(len(paragraphs), dtype=np.int32), lengths)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(paragraphs) * MARKS, sentinel, np.uint64)
    n_shingles = len(data) - SHINGLE_BYTES + 1
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        count = min(SHINGLES_PER_BATCH, n_shingles - start)
        head, tail = (
            np.ndarray(count, "<u8", data, start + n, 1) for n in (0, SHINGLE_BYTES - 8)
        )
        hashes = (head * _HASH_MULTIPLIER >> np.uint64(8) ^ tail) * _HASH_MULTIPLIER
        batch_paragraph_ids = paragraph_ids[start:][:count]
        hashes[
            batch_paragraph_ids != paragraph_ids[start + SHINGLE_BYTES - 1 :][:count]
        ] = sentinel
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        np.minimum.at(min_hashes, batch_paragraph_ids * np.int64(MARKS) + slots, hashes)
    signatures = np.where(min_hashes == sentinel, NO_MARK, splitmix64(min_hashes))
    return signatures.astype("<u2").reshape(-1, MARKS)


@dataclass(frozen=True)
class _Entries:
    """IBLT entries for a batch of texts, one per paragraph, and each text's paragraph count."""

    fields: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Entries":
        docs = [
            _split_paragraphs(text or b"")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        digests = np.array(
            [digest for doc in docs for digest in _hash_paragraphs(doc)], np.uint64
        )
        signatures = _minhash_signatures(
            [paragraph for doc in docs for paragraph in doc]
        ).view("<u8")
        fields = np.column_stack(
            [np.ones_like(digests), digests, splitmix64(digests), signatures]
        )
        return cls(fields, np.array([len(doc) for doc in docs]))

    def where(self, mask: np.ndarray) -> "_Entries":
        return _Entries(self.fields[np.repeat(mask, self.counts)], self.counts[mask])

    def tables(self, cells: int) -> np.ndarray:
        tables = np.zeros((len(self.counts), cells, len(FIELDS)), np.uint64)
        _add(tables, np.repeat(np.arange(len(tables)), self.counts), self.fields)
        return tables


def _validate_cell_count(cells: int) -> None:
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {NUM_SUBTABLES}"
        )


def _add(tables: np.ndarray, rows: np.ndarray, entries: np.ndarray) -> None:
    """Insert each entry into its row's table in place. A negated entry deletes its paragraph."""
    width = tables.shape[1] // NUM_SUBTABLES
    digests = entries[:, COUNT] * entries[:, DIGEST]
    for subtable in range(NUM_SUBTABLES):
        cells = splitmix64(digests ^ np.uint64(subtable + 1)) % np.uint64(
            width
        ) + np.uint64(subtable * width)
        np.add.at(tables, (rows, cells), entries)


def _reconcile(old: _Entries, new: _Entries, cells: int) -> pa.StructArray:
    differences, is_decoded = _subtract_and_peel(old.tables(cells), new.tables(cells))
    if is_decoded.all():
        return differences
    retried = _reconcile(
        old.where(~is_decoded), new.where(~is_decoded), cells * GROWTH_FACTOR
    )
    indices = np.arange(len(differences))
    indices[~is_decoded] = len(differences) + np.arange(len(retried))
    return pa.concat_arrays([differences, retried]).take(indices)


def _subtract_and_peel(
    old: np.ndarray, new: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the diff of each pair of tables, and whether it was fully decoded."""
    n_pairs, cells, _ = old.shape
    residual = old - new
    rows, entries = _peel(residual)
    is_removed = entries[:, COUNT] == 1
    entries = entries * entries[:, [COUNT]]
    digests = entries[:, DIGEST].view(np.int64)
    removed, added = (
        _to_sorted_lists(rows[mask], digests[mask], n_pairs)
        for mask in (is_removed, ~is_removed)
    )
    n_removed, n_added = (
        arr.value_lengths().to_numpy().astype(float) for arr in (removed, added)
    )
    n_old = old[:, :, COUNT].sum(axis=1) / NUM_SUBTABLES
    n_shared = n_old - n_removed
    n_union = n_old + n_added
    collision_bias = n_removed * n_added / 2**MARK_BITS
    edit_overlap = np.maximum(
        _count_shared_minhashes(rows, entries, is_removed, n_pairs) / MARKS
        - collision_bias,
        0,
    )
    jaccard, fuzzy_jaccard = (
        np.divide(
            n_shared + overlap,
            n_union - overlap,
            out=np.ones(n_pairs),
            where=n_union > 0,
        )
        for overlap in (0, edit_overlap)
    )
    differences = pa.StructArray.from_arrays(
        [removed, added, jaccard, fuzzy_jaccard, np.full(n_pairs, cells, np.int32)],
        ["removed", "added", "likeness", "resemblance", "cells"],
    )
    return differences, ~residual.any(axis=(1, 2))


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Peel pure cells in place until none remain; return the decoded rows and signed entries."""
    decoded = []
    while not decoded or decoded[-1][0].size:
        rows, cells = np.nonzero(np.abs(tables[:, :, COUNT].view(np.int64)) == 1)
        entries = tables[rows, cells]
        digests = entries[:, COUNT] * entries[:, DIGEST]
        pure = np.flatnonzero(
            entries[:, COUNT] * entries[:, CHECK] == splitmix64(digests)
        )
        # Deduplicate: a digest can appear in several pure cells but must be removed only once.
        pure = pure[np.lexsort((digests[pure], rows[pure]))]
        pure = pure[run_start_mask(rows[pure], digests[pure])]
        _add(tables, rows[pure], -entries[pure])
        decoded.append((rows[pure], entries[pure]))
    return tuple(np.concatenate(column) for column in zip(*decoded))


def _count_shared_minhashes(
    rows: np.ndarray, entries: np.ndarray, is_removed: np.ndarray, n_pairs: int
) -> np.ndarray:
    """Count MinHash values shared by each row's removed and added paragraphs, using each once."""
    signatures = np.ascontiguousarray(entries[:, VALUE], "<u8").view("<u2")
    entry_ids, slots = np.nonzero(signatures != NO_MARK)
    keys = (rows[entry_ids] << SLOT_BITS | slots) << MARK_BITS | signatures[
        entry_ids, slots
    ]
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    removed_counts = np.bincount(inverse, is_removed[entry_ids], len(unique_keys))
    shared_counts = np.minimum(removed_counts, counts - removed_counts)
    return np.bincount(unique_keys >> (SLOT_BITS + MARK_BITS), shared_counts, n_pairs)


def _to_sorted_lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.lexsort((values, rows))])
