"""Jaccard similarity self-join on term sets using MinHash LSH."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.minhash import BAND_LENGTH, MinHasher
from reelrank.operators.skew import (
    join_skewed,
    repartition_small_scan,
    materialize_lookup,
    get_compute_heavy_partition_count,
)
from reelrank.settings import SEED
from reelrank.sources.scratch import materialize

MIN_JACCARD = 0.5

# Larger groups are split into blocks of about this many members.
BLOCK_SIZE = 512

# Expected number of sampled rows per full block when detecting hot buckets.
SAMPLES_PER_BLOCK = 16


def find_similar_pairs(
    rows: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    band_length: int = BAND_LENGTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``id`` pairs (``id_a < id_b``) with similar ``terms`` and their exact ``jaccard``.

    Identical sets are deduplicated before candidate generation and verification, and their pairs
    are always returned. Other pairs at or above ``min_jaccard`` are found by :class:`MinHasher`,
    which has a small false-negative rate.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must lie above 0 and at most at 1, not {min_jaccard}"
        )
    documents = materialize(_to_hashed_sets(rows), "term-sets").where(
        F.size("terms") > 0
    )
    distinct_sets = materialize(
        documents.groupBy("digest").agg(
            F.min("id").alias("group"),
            F.count("*").alias("size"),
            F.first("terms").alias("terms"),
        ),
        "distinct-sets",
    )
    members = (
        documents.select("id", "digest")
        .join(distinct_sets.drop("terms"), "digest")
        .drop("digest")
    )
    members = _assign_blocks(members, block_size)

    candidates = _generate_candidate_pairs(
        distinct_sets, MinHasher(min_jaccard, band_length), block_size
    )
    similar_pairs = _verify_candidate_pairs(candidates, distinct_sets, min_jaccard)
    for side in "ab":
        similar_pairs = _expand_set_members(similar_pairs, side, members, block_size)
    identical_pairs = _self_join_within_groups(
        members.where(F.col("size") > 1)
    ).withColumn("jaccard", F.lit(1.0))
    return identical_pairs.select(*_canonical_pair_columns(), "jaccard").unionByName(
        similar_pairs.select(*_canonical_pair_columns(), "jaccard")
    )


def group_identical_sets(rows: DataFrame) -> DataFrame:
    """Map each ``id`` to the ``group_id`` (lowest id) and ``group_size`` of its set of ``terms``.

    A row without terms forms its own group. Only digests of the sets are shuffled.
    """
    group_key = F.when(F.size("terms") > 0, F.col("digest")).otherwise(
        F.unhex(F.hex("id"))
    )
    digests = materialize(
        _to_hashed_sets(rows).select("id", group_key.alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(digests, groups, "digest").drop("digest")


def _to_hashed_sets(rows: DataFrame) -> DataFrame:
    term_sets = rows.select(
        "id", F.sort_array(F.array_distinct("terms")).alias("terms")
    )
    return term_sets.withColumn("digest", F.unhex(F.sha2(F.to_json("terms"), 256)))


def _generate_candidate_pairs(
    distinct_sets: DataFrame, hasher: MinHasher, block_size: int
) -> DataFrame:
    """Return pairs of sets that share an LSH bucket and have similar fingerprints.

    Fingerprints are compared inside the join, so dissimilar members of a bucket emit no rows.
    Hot buckets are detected from a sample, which affects only partitioning and not the result.
    """
    with_signatures = repartition_small_scan(distinct_sets).withColumn(
        "signature", hasher.signature("terms")
    )
    signatures = materialize(
        with_signatures.selectExpr("group AS id", "signature.*"), "signatures"
    )

    bucket = F.explode("buckets").alias("group")
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_size)
    hot_buckets = (
        signatures.sample(fraction, seed=SEED)
        .select(bucket)
        .groupBy("group")
        .agg((F.count("*") / fraction).alias("size"))
        .where(F.col("size") > block_size)
    )
    members = (
        signatures.select("id", "fingerprint", bucket)
        .join(materialize_lookup(hot_buckets, "crowded-buckets"), "group", "left")
        .fillna(block_size, "size")
    )
    pairs = _self_join_within_groups(_assign_blocks(members, block_size), "fingerprint")
    candidates = pairs.where(hasher.may_be_similar("fingerprint_a", "fingerprint_b"))
    return candidates.select(*_canonical_pair_columns()).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, distinct_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Keep pairs whose exact ``jaccard`` meets the threshold, with the row count of each set."""
    for side in "ab":
        columns = [
            f"group AS id_{side}",
            f"size AS size_{side}",
            f"terms AS terms_{side}",
        ]
        candidates = candidates.join(distinct_sets.selectExpr(*columns), f"id_{side}")
    intersection_size = F.size(F.array_intersect("terms_a", "terms_b"))
    jaccard = intersection_size / (
        F.size("terms_a") + F.size("terms_b") - intersection_size
    )
    scored = candidates.withColumn("jaccard", jaccard).drop("terms_a", "terms_b")
    return scored.where(F.col("jaccard") >= min_jaccard)


def _last_block_index(size_col: str, block_size: int) -> Column:
    return F.ceil(F.col(size_col) / block_size) - 1


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash the ``id`` values of each ``group`` of known ``size`` into blocks of bounded size."""
    last_block = _last_block_index("size", block_size)
    return members.withColumns(
        {"last_block": last_block, "block": F.pmod(F.xxhash64("id"), last_block + 1)}
    )


def _canonical_pair_columns() -> list[Column]:
    return [
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
    ]


def _self_join_within_groups(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each pair in a group once, suffixing ``id`` and ``extra_cols`` with ``_a``/``_b``.

    Each pair of blocks has its own join key, so a task holds at most two blocks of a group at a
    time and no pairs are dropped.
    """
    join_keys = ["group", "low", "high"]

    def build_join_side(suffix: str, low_expr: str, high_expr: str) -> DataFrame:
        aliased_cols = [
            f"{column} AS {column}_{suffix}" for column in ("id", *extra_cols)
        ]
        replicated = members.selectExpr(
            "group", *aliased_cols, f"{low_expr} AS low", f"{high_expr} AS high"
        )
        return replicated.repartition(
            get_compute_heavy_partition_count(members), *join_keys
        )

    left = build_join_side("a", "block", "explode(sequence(block, last_block))")
    right = build_join_side("b", "explode(sequence(0, block))", "block")
    # Force a sort-merge join: Spark's estimates ignore exploded rows, so it might broadcast a side.
    joined = left.join(right.hint("merge"), join_keys)
    return joined.where(
        (F.col("low") < F.col("high")) | (F.col("id_a") < F.col("id_b"))
    )


def _expand_set_members(
    pairs: DataFrame, side: str, members: DataFrame, block_size: int
) -> DataFrame:
    """Expand the set on one ``side`` of each pair to all of its member rows, block by block."""
    block_indices = F.explode(
        F.sequence(F.lit(0), _last_block_index(f"size_{side}", block_size))
    )
    return (
        pairs.withColumnRenamed(f"id_{side}", "group")
        .withColumn("block", block_indices)
        .repartition(get_compute_heavy_partition_count(pairs), "group", "block")
        .join(
            members.select("group", "block", F.col("id").alias(f"id_{side}")),
            ["group", "block"],
        )
        .drop("group", "block")
    )
