"""Word shingling and HyperMinHash sketches (Yu and Weber, 2017) for batches of texts.

The leading bits of a shingle's 64-bit hash select a bucket. Each bucket's minimum hash is stored in
a 16-bit register as its leading-zero count and the ten bits after the first set bit. This takes a
quarter of the space of a MinHash value, at the cost of collisions, which the estimate corrects for.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

# A fixed pseudorandom probe sequence per bucket, used to fill its register if empty.
_DENSIFICATION_PROBES = (
    splitmix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(axis=0)
)
_DENSIFICATION_PROBES = _DENSIFICATION_PROBES.astype(
    np.min_scalar_type(NUM_BUCKETS - 1)
)

# Bounds of the hash ranges with 0, 1, 2, ... leading zeros, as fractions of a bucket.
_INVERSE_POWERS_OF_TWO = 0.5 ** np.arange(32)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and their counts.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words yields one shingle; a text with no words yields none.
    """
    word_hashes, word_counts = _word_hashes(texts)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes ^ padded[offset : offset + padded_offsets[-1]])
    hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    for start, end in itertools.pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct_mask = run_start_mask(rows, hashes)
    return hashes[distinct_mask], np.bincount(rows[distinct_mask], minlength=len(texts))


def hash_shingle_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set."""
    bounds = itertools.pairwise(lengths_to_offsets(sizes).tolist())
    return [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in bounds]


def sketch(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of HyperMinHash registers for each set returned by ``shingle_sets``."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    buckets = shingles >> np.uint64(64 - BUCKET_BITS)
    is_min = run_start_mask(rows, buckets)
    # The 53 bits after the bucket prefix fit a double exactly, so its exponent gives the number of
    # leading zeros.
    suffix = (shingles[is_min] << np.uint64(BUCKET_BITS)) >> np.uint64(11) | np.uint64(
        1
    )
    fraction, exponent = np.frexp(suffix.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full((len(sizes), NUM_BUCKETS), EMPTY_REGISTER, np.uint16)
    registers[rows[is_min], buckets[is_min]] = (
        53 - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, band_length: int) -> np.ndarray:
    """Hash each LSH band of ``band_length`` registers. The sketched sets must be non-empty.

    Sketches are densified first (Shrivastava, 2017) by filling empty registers from non-empty
    ones, because short texts would otherwise all collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for probes in _DENSIFICATION_PROBES:
        fill_values = densified[rows, buckets] = registers[rows, probes[buckets]]
        rows = rows[fill_values == EMPTY_REGISTER]
        buckets = buckets[fill_values == EMPTY_REGISTER]
    n_bands = NUM_BUCKETS // band_length
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for offset in range(band_length):
        keys = splitmix64(
            keys ^ densified[:, offset : n_bands * band_length : band_length]
        )
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. The mantissa splits each
    power-of-two range into equal-width bins, and two minima collide if they fall in the same bin.
    """
    unique_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    load = size / NUM_BUCKETS
    other_load = unique_sizes / NUM_BUCKETS
    range_probs = np.diff(
        np.exp(-np.outer(load + other_load, _INVERSE_POWERS_OF_TWO)), axis=1
    )
    mean_bin_width = range_probs @ (_INVERSE_POWERS_OF_TWO[1:] / 2**MANTISSA_BITS)
    return (NUM_BUCKETS * load * other_load / (load + other_load) * mean_bin_width)[
        inverse
    ]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity of one set to several others.

    Also returns the number of buckets used for each estimate.
    """
    is_filled = registers != EMPTY_REGISTER
    n_used = np.count_nonzero(is_filled | (other_registers != EMPTY_REGISTER), axis=1)
    n_matches = np.count_nonzero(is_filled & (other_registers == registers), axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_used, n_used


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(words.dictionary)), np.uint64
    )
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return hashes[word_ids[is_word]], np.bincount(rows[is_word], minlength=len(texts))
