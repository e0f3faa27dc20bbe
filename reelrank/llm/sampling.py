"""Deterministic, bounded-size sampling for fitting small models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.settings import SEED

# Extra rows allowed through the prefilter, in standard deviations.
OVERSAMPLING_MARGIN = 8


def hash_sample(
    df: DataFrame, keys: Sequence[str], size: int, total_rows: int
) -> DataFrame:
    """Return the ``size`` rows, out of ``total_rows``, with the lowest key hashes, in hash order.

    A plain sort and limit would send ``size`` rows from every partition to one task, which is most
    of the table when rows are wide. Hashes are uniform, so a prefilter first reduces the input to
    slightly more than ``size`` rows. The sample may be smaller if many rows have duplicate keys.
    """
    key_hash = F.xxhash64(*keys, F.lit(SEED))
    fraction = (
        size + OVERSAMPLING_MARGIN * (math.sqrt(size) + OVERSAMPLING_MARGIN)
    ) / max(total_rows, 1)
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.where(key_hash <= max_hash).orderBy(key_hash).limit(size)
