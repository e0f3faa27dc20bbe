"""MinHash signatures of sets (Broder, 1997).

Under a random permutation of all terms, the probability that two sets have the same minimum equals
their Jaccard similarity. Each permutation multiplies the term hashes by a random odd number.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten, from_matrix
from reelrank.settings import SEED

# False negative rate for pairs exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 0.02

# Unrelated texts share up to 10% of their words, so at this band length 1 in 10,000 pairs collide
# in a bucket. Each additional hash reduces collisions tenfold but requires more bands.
BAND_LENGTH = 4

FINGERPRINT_WORDS = 4

# Hamming distance tolerance in standard deviations. Fewer than 1 in 1000 true matches exceed it.
FINGERPRINT_DEVIATIONS = 3.5


@dataclass(frozen=True)
class MinHasher:
    """Two cheap prefilters applied to a pair of sets before computing their exact similarity.

    Sets share an LSH *bucket* if all MinHashes in one of the ``bands`` match. Their *fingerprints*
    hold many additional 1-bit MinHashes (Li and König, 2010) and must be close in Hamming distance.
    """

    min_jaccard: float
    hashes_per_band: int = BAND_LENGTH

    @property
    def bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``MISS_RATE``."""
        return math.ceil(-math.log(MISS_RATE) / self.min_jaccard**self.hashes_per_band)

    def signature(self, terms: Column | str) -> Column:
        """Compute the ``buckets`` (one per band) and ``fingerprint`` of a non-empty set."""
        rng = np.random.default_rng(SEED)
        band_multipliers, bit_multipliers = (
            rng.integers(2**64, size=shape, dtype=np.uint64) | 1
            for shape in ((self.bands, self.hashes_per_band), (FINGERPRINT_WORDS, 64))
        )

        @F.arrow_udf("buckets array<long>, fingerprint array<long>")
        def compute_signatures(sets: pa.Array) -> pa.Array:
            values, row_indices = flatten(sets)
            hashes = values.view(np.uint64)
            offsets = np.searchsorted(row_indices, np.arange(len(sets)))

            def compute_minhash(multiplier: np.uint64) -> np.ndarray:
                return np.minimum.reduceat(hashes * multiplier, offsets)

            # Use a middle bit because the high bits of a minimum are biased towards 0.
            fingerprint = [
                sum(
                    (compute_minhash(multiplier) >> 24 & 1) << bit
                    for bit, multiplier in enumerate(multipliers)
                )
                for multipliers in bit_multipliers
            ]
            buckets = [
                sum(map(compute_minhash, multipliers))
                for multipliers in band_multipliers
            ]
            fields = [_as_longs(buckets), _as_longs(fingerprint)]
            return pa.StructArray.from_arrays(fields, ["buckets", "fingerprint"])

        return compute_signatures(F.transform(terms, lambda term: F.xxhash64(term)))

    def may_be_similar(self, left: str, right: str) -> Column:
        """Check whether the Hamming distance between two fingerprints is within tolerance."""
        num_bits = 64 * FINGERPRINT_WORDS
        mismatch_prob = (1 - self.min_jaccard) / 2
        max_distance = num_bits * mismatch_prob + FINGERPRINT_DEVIATIONS * math.sqrt(
            num_bits * mismatch_prob * (1 - mismatch_prob)
        )
        xor_words = (
            F.col(left)[i].bitwiseXOR(F.col(right)[i]) for i in range(FINGERPRINT_WORDS)
        )
        return sum(map(F.bit_count, xor_words)) <= math.floor(max_distance)


def _as_longs(columns: list[np.ndarray]) -> pa.ListArray:
    return from_matrix(np.column_stack(columns).view(np.int64))
