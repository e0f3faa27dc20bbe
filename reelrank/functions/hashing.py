"""Hashing that is reproducible across engines, so stored samples and sketches stay comparable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_HASH_ZERO_BITS = 32


def stable_hash(value: Column) -> Column:
    """Return the first 60 bits of the MD5 of the value cast to string, as a non-negative long."""
    return F.conv(F.substring(F.md5(value.cast("string")), 1, 15), 16, 10).cast("long")


def trailing_zeros(number: Column) -> Column:
    """Count trailing zero bits, returning 32 for 0."""
    trailing_mask = F.bitwise_not(number).bitwiseAND(number - 1)
    return F.when(number == 0, ZERO_HASH_ZERO_BITS).otherwise(
        F.bit_count(trailing_mask)
    )


def in_key_sample(key: Column, modulus: int) -> Column:
    """Return true for about one in ``modulus`` keys. Rows sharing a key are sampled together."""
    return stable_hash(key) % modulus == 0
