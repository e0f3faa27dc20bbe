"""Near-duplicate document detection with HyperMinHash.

1. Sketch every text map-side and deduplicate identical shingle sets.
2. Bucket the sketches by LSH band, and cluster those whose corrected Jaccard estimate is close
   enough to the threshold as candidates.
3. Re-read only the candidates' texts. Within each cluster, verify the pairs that pass the estimate
   against the full shingle sets.

Pairs are never materialized as rows, so large duplicate groups cost no more per document than
small ones. The same holds for large groups of texts that only share a template: the shingles
unique to each text rule out a match without an all-pairs comparison.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import from_matrix
from reelrank.llm import hyperminhash
from reelrank.llm.batches import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    to_bytes_and_offsets,
    split_batches,
    unpack_rows,
)
from reelrank.llm.components import with_component
from reelrank.llm.linking import BLOCK_BYTES, Test, components_within_groups
from reelrank.operators.skew import (
    join_skewed,
    repartition_small_scan,
    materialize_lookup,
)
from reelrank.sources.scratch import materialize


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate matching and candidate generation.

    With the defaults, banding and the estimate together miss fewer than one in 50,000 of the
    pairs right at the threshold, and far fewer above it. Shorten the bands for a lower threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_length: int = 6
    # How many standard errors an estimate may lie below the threshold and still be verified.
    tolerance: float = 4.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not 1 <= self.band_length <= hyperminhash.NUM_BUCKETS:
            raise ValueError(f"a band holds 1 to {hyperminhash.NUM_BUCKETS} registers")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the Jaccard similarity of their shingle sets.

    Returns one row per doc_id: n_shingles, component_id (the smallest doc_id in its connected
    component), kept (whether doc_id equals component_id) and n_rows. Null and blank texts never
    match. Rows that share a doc_id count as one document, which can match through any of their
    texts and takes the largest shingle count. Rows with a null doc_id and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    sketches = materialize(
        _compute_sketches(
            repartition_small_scan(texts), similarity, with_shingles=False
        ),
        "sketches",
    )
    distinct_sets = _deduplicate_sets(sketches, similarity)
    duplicate_edges = join_skewed(
        sketches.select("id", "digest"),
        distinct_sets.select("digest", F.col("id").alias("other")),
        "digest",
    ).where(F.col("id") != F.col("other"))

    prefilter = functools.partial(
        _find_low_overlap_ids, texts=texts, sketches=sketches, similarity=similarity
    )
    clusters = components_within_groups(
        _find_candidate_buckets(distinct_sets),
        distinct_sets.select("id", "size", "registers"),
        functools.partial(_build_sketch_test, similarity=similarity),
        prefilter,
        block_bytes=block_bytes,
    )
    candidates = clusters.select(
        F.col("component").alias("group"),
        F.explode(F.array("id", "component")).alias("id"),
    )
    candidates = materialize_lookup(candidates.distinct(), "candidates")
    candidate_texts = join_skewed(texts, candidates, "id").distinct()
    shingle_sets = materialize(
        _compute_sketches(candidate_texts, similarity, with_shingles=True), "shingles"
    )
    components = components_within_groups(
        shingle_sets.select("group", "id", (F.col("size") * 8).alias("bytes")),
        shingle_sets.select("id", "size", "registers", "shingles"),
        functools.partial(_build_exact_test, similarity=similarity),
        prefilter,
        duplicate_edges.select("id", "other"),
        block_bytes,
    )

    sizes = sketches.groupBy("id").agg(
        F.max("size").alias("size"), F.count("*").alias("n_rows")
    )
    return with_component(sizes, components).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group, preserving all columns.

    Among rows that share a doc_id, the one whose text sorts last is kept. Rows with a null doc_id
    are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    duplicate_ids = groups.where(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicate_ids = materialize_lookup(duplicate_ids, "duplicates")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.where("kept")
    if not repeated_ids.isEmpty():
        max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
        representatives = (
            rows.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(max_row)
        )
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def _compute_sketches(
    texts: DataFrame, similarity: SimilaritySettings, with_shingles: bool
) -> DataFrame:
    """Replace text with its shingle count, sketch registers, and either shingles or a digest."""
    content_col = "shingles" if with_shingles else "digest"

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, sizes = hyperminhash.shingle_sets(
                batch["text"], similarity.shingle_words
            )
            if with_shingles:
                values = from_bytes_and_offsets(shingles, lengths_to_offsets(sizes))
            else:
                values = pa.array(hyperminhash.hash_shingle_sets(shingles, sizes))
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(sizes))
                .append_column(
                    "registers", pack_rows(hyperminhash.sketch(shingles, sizes))
                )
                .append_column(content_col, values)
            )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        sketch_batches,
        f"{passthrough_ddl}, size long, registers binary, {content_col} binary",
    )


def _deduplicate_sets(sketches: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest id and band keys."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        matrix = unpack_rows(registers, np.uint16)
        return from_matrix(hyperminhash.band_keys(matrix, similarity.band_length))

    distinct_sets = (
        sketches.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("id").alias("id"), F.any_value("registers").alias("registers"))
    )
    return materialize(
        distinct_sets.withColumn("bands", compute_band_keys("registers")), "sets"
    )


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket that contains at least two sets.

    Near-duplicates collide in most bands, so each bucket is keyed by a hash of its member ids to
    deduplicate buckets with identical members.
    """
    entries = distinct_sets.select("id", F.explode("bands").alias("band"))
    shared_bands = (
        entries.groupBy("band").count().where(F.col("count") > 1).select("band")
    )
    collisions = materialize(
        join_skewed(entries, materialize_lookup(shared_bands, "bands"), "band"), "mates"
    )
    bucket_keys = collisions.groupBy("band").agg(
        F.bit_xor(F.xxhash64("id")).alias("group")
    )
    members = (
        join_skewed(collisions, bucket_keys, "band").select("group", "id").distinct()
    )
    return materialize(members, "buckets").withColumn(
        "bytes", F.lit(2 * hyperminhash.NUM_BUCKETS)
    )


def _find_low_overlap_ids(
    ids: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the ``ids`` sharing too few shingles with the rest to match an equal or larger set.

    In any pair, one set is no larger than the other, so no two returned ids match. is_isolated
    marks those that cannot match a smaller set either. Ids with multiple sets are never returned.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, sizes = hyperminhash.shingle_sets(
                batch["text"], similarity.shingle_words
            )
            doc_ids = np.repeat(batch["id"].to_numpy(), sizes)
            yield pa.record_batch({"id": doc_ids, "shingle": shingles.view(np.int64)})

    def has_single_value(value: Column) -> Column:
        return (F.min(value) == F.max(value)).alias("is_single")

    ids = materialize_lookup(ids, "crowd")
    doc_shingles = join_skewed(texts, ids, "id").mapInArrow(
        explode_shingles, "id long, shingle long"
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), has_single_value(F.col("id"))
    )
    unique_counts = shingle_stats.where("is_single").groupBy("id").count()
    set_stats = join_skewed(sketches, unique_counts, "id").groupBy("id", "count")
    set_stats = set_stats.agg(
        F.max("size").alias("size"), has_single_value(F.xxhash64("digest"))
    )
    size = F.col("size")
    threshold = similarity.threshold
    num_shared = size - F.col("count")
    low_overlap = set_stats.where("is_single").where(
        F.try_divide(num_shared, 2 * size - num_shared) < threshold
    )
    return low_overlap.select(
        "id", (num_shared / size < threshold).alias("is_isolated")
    )


def _build_sketch_test(tile: pa.RecordBatch, similarity: SimilaritySettings) -> Test:
    """Build a test that keeps sets that could meet the threshold, given their size and sketch."""
    registers = unpack_rows(tile["registers"], np.uint16)
    sizes = tile["size"].to_numpy()
    threshold = similarity.threshold

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        size = sizes[row]
        candidate_sizes = sizes[candidates]
        has_similar_size = _meets_threshold(
            np.minimum(size, candidate_sizes),
            np.maximum(size, candidate_sizes),
            threshold,
        )
        candidates = candidates[has_similar_size]
        estimate, used_registers = hyperminhash.estimate_jaccard(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        # Allow one extra register so a margin remains at a threshold of 1, where the error is zero.
        margin = (
            similarity.tolerance * np.sqrt(threshold * (1 - threshold) / used_registers)
            + 1 / used_registers
        )
        return candidates[estimate >= threshold - margin]

    return find_matches


def _build_exact_test(tile: pa.RecordBatch, similarity: SimilaritySettings) -> Test:
    """Build a test that keeps sketch matches whose exact Jaccard similarity meets the threshold."""
    sketch_test = _build_sketch_test(tile, similarity)
    sizes = tile["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    encoded = pa.array(
        to_bytes_and_offsets(tile["shingles"])[0].view(np.uint64)
    ).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = sketch_test(row, candidates)
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        num_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            _meets_threshold(
                num_shared,
                sizes[row] + sizes[candidates] - num_shared,
                similarity.threshold,
            )
        ]

    return find_matches


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: float
) -> np.ndarray:
    """Check if the ratio meets the threshold. Uses division so 4 / 5 compares equal to 0.8."""
    return numerator / denominator >= threshold
