"""Near-duplicate detection for embeddings, using an IVF index with product quantisation (IVF-PQ).

Each distinct vector is assigned to the inverted list of its nearest coarse centroid, and its
residual is encoded as one byte per subspace. It then probes its own list and the neighbouring ones.
Lookup tables give its approximate distance to each code, and the candidates are reranked by exact
cosine similarity. Each code is stored with its quantisation error, so the distance filter has no
false negatives; only the choice of probed lists affects recall. Lists are split into blocks, and
each task returns link counts and components rather than pairs.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import to_matrix, to_rows
from reelrank.llm.batches import map_tiles, lengths_to_offsets, pack_rows, unpack_rows
from reelrank.llm.components import connected_components, merge_labels, with_component
from reelrank.llm.quantiser import (
    CODES_PER_SUBSPACE,
    ProductQuantiser,
    pad_or_truncate,
    row_blocks,
)
from reelrank.llm.sampling import hash_sample
from reelrank.operators.skew import join_skewed, materialize_lookup
from reelrank.session import broadcast_with_code
from reelrank.sources.scratch import materialize

# Allows for rounding error in single-precision distances.
_ROUNDING_TOLERANCE = 2e-3

_INVERTED_LIST_KEY = ["group", "list"]


@dataclass(frozen=True)
class IndexSettings:
    """IVF-PQ index parameters. Cost per vector is lowest when ``lists`` is near the rows per list.

    The quantiser is trained on a hash sample of at most ``training_rows`` rows, with at most one
    list per 16 distinct sampled vectors. A near-duplicate is offset in an arbitrary direction, so
    its displacement towards any one list boundary has a standard deviation of about
    distance / sqrt(dimension). A list is probed if its boundary is within ``probe_deviations``
    standard deviations: 3 gives over 99% recall, and sqrt(dimension) gives full recall.
    """

    lists: int = 1024
    subspaces: int = 8
    training_rows: int = 32_768
    probe_deviations: float = 3.0
    block_rows: int = 4096


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link same-label ``vectors`` (vec_id, embedding, label) with cosine at least ``threshold``.

    Returns, for each row, vec_id, n_links (number of other directly linked rows), component_id (the
    smallest vec_id in its connected component) and kept (whether vec_id equals component_id). Only
    vectors of the same dimension are compared. A row has no links if its label or vector is null,
    or if the vector is zero or contains a null or non-finite value. Duplicate rows link to each
    other, and rows with the same vec_id share a component. Rows with a null vec_id, and any other
    columns, are ignored.
    """
    keyed = _with_dedup_key(vectors)
    keys = materialize(keyed.select("id", "key"), "keys")
    valid = keyed.dropna(subset="key")
    sample = hash_sample(valid, ["id"], settings.training_rows, keys.dropna().count())
    quantiser = broadcast_with_code(vectors.sparkSession, _fit(sample, settings))
    deduplicated = valid.groupBy("key", "group").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("embedding").alias("embedding"),
    )
    index = materialize(
        _build_index(deduplicated, quantiser, threshold, settings), "index"
    )
    search_fn = functools.partial(
        _search_tile, quantiser=quantiser, threshold=threshold
    )
    neighbours = map_tiles(
        _assign_tiles(index, settings.block_rows),
        [*_INVERTED_LIST_KEY, "query_block", "filed_block"],
        search_fn,
        "key binary, id long, other long, links long",
    )
    neighbours = materialize(neighbours, "neighbours")

    link_counts = neighbours.groupBy("key").agg(F.sum("links").alias("links"))
    canonical = index.selectExpr("key", "id AS other", "copies").join(
        link_counts, "key", "left"
    )
    members = join_skewed(keys, canonical, "key", "left")
    members = materialize(members.drop("key"), "members")
    edges = neighbours.select("id", "other").unionByName(members.select("id", "other"))
    components = connected_components(edges.where(F.col("id") != F.col("other")))
    return with_component(members.fillna({"copies": 1, "links": 0}), components).select(
        F.col("id").alias("vec_id"),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def _with_dedup_key(vectors: DataFrame) -> DataFrame:
    """Add a deduplication key hashed from the label and vector; it is null for invalid rows."""
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", vector)), 16, "0")
        for salt in (0, 1)
    )
    return vectors.dropna(subset="vec_id").select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, F.unhex(F.concat(*hashes))).alias("key"),
        F.xxhash64("label", F.size(vector)).alias("group"),
        vector,
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def _fit(sample: DataFrame, settings: IndexSettings) -> ProductQuantiser:
    """Train the quantiser on a bounded sample's distinct vectors of the most common dimension."""
    table = sample.select("key", "embedding").toArrow()
    _, unique_indices = np.unique(table["key"].to_numpy(), return_index=True)
    vectors = to_rows(table["embedding"].take(unique_indices)) or [np.ones(1)]
    dims, counts = np.unique([len(vector) for vector in vectors], return_counts=True)
    dim = dims[counts.argmax()]
    matrix = _l2_normalise(
        np.stack([vector for vector in vectors if len(vector) == dim])
    )
    return ProductQuantiser.fit(
        pad_or_truncate(matrix, dim), settings.lists, settings.subspaces
    )


def _build_index(
    deduplicated: DataFrame,
    quantiser: Broadcast,
    threshold: float,
    settings: IndexSettings,
) -> DataFrame:
    """Add each vector's assigned list (home), PQ codes, quantisation error and lists to probe.

    Each pair of lists only needs comparing once, so a vector skips lists numbered below its own.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_ids = np.arange(len(quantiser.value.centres))
        radius_scale = settings.probe_deviations / math.sqrt(
            quantiser.value.centres.shape[1]
        )
        radius = (
            min(1.0, radius_scale) * _cosine_to_distance(threshold)
            + _ROUNDING_TOLERANCE
        )
        for batch in (
            b[rows] for b in batches for rows in row_blocks(len(b), len(list_ids))
        ):
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                sub_batch = batch.filter(dims == dim)
                vectors = _l2_normalise(to_matrix(sub_batch["embedding"]))
                assigned, codes, errors = quantiser.value.encode(vectors)
                nearby = quantiser.value.probes(vectors, assigned, radius)
                probed = nearby & (list_ids > assigned[:, None]) | (
                    list_ids == assigned[:, None]
                )
                offsets = lengths_to_offsets(probed.sum(axis=1)).astype(np.int32)
                yield (
                    sub_batch.append_column("home", pa.array(assigned))
                    .append_column("codes", pack_rows(codes))
                    .append_column("error", pa.array(errors))
                    .append_column(
                        "probes", pa.ListArray.from_arrays(offsets, probed.nonzero()[1])
                    )
                )

    index_fields = "home long, codes binary, error float, probes array<long>"
    return deduplicated.mapInArrow(
        encode_batches, f"{deduplicated.schema.toDDL()}, {index_fields}"
    )


def _assign_tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Replicate vectors into tiles, one per (query block, member block) pair of each list."""
    probes = index.withColumn("list", F.explode("probes")).drop("probes")
    probes = probes.withColumn("place", F.struct(*_INVERTED_LIST_KEY))
    is_member = F.col("list") == F.col("home")
    block_counts = probes.groupBy("place").agg(
        F.ceil(F.count("*") / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(is_member) / block_rows).alias("filed_blocks"),
    )
    block_counts = materialize_lookup(
        block_counts.where(F.col("filed_blocks") > 0), "lists"
    )
    joined = join_skewed(probes, block_counts, "place")
    query_block, member_block = (
        F.pmod(F.xxhash64("key"), count_col)
        for count_col in ("query_blocks", "filed_blocks")
    )

    def block_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    def make_tile(query_block_id: Column, member_block_id: Column) -> Column:
        return F.struct(
            query_block_id.alias("query_block"), member_block_id.alias("filed_block")
        )

    query_tiles = F.transform(
        block_ids("filed_blocks"), lambda i: make_tile(query_block, i)
    )
    member_tiles = F.transform(
        block_ids("query_blocks"), lambda i: make_tile(i, member_block)
    )
    tiles = F.when(is_member, F.array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    role_flags = {
        "is_query": F.col("query_block") == query_block,
        "is_filed": is_member & (F.col("filed_block") == member_block),
    }
    tiled = joined.select("*", F.inline(tiles)).withColumns(role_flags)
    return tiled.drop("place", "query_blocks", "filed_blocks")


def _search_tile(tile: pa.RecordBatch, quantiser: Broadcast, threshold: float) -> dict:
    """Return the linked row count and a component representative for a tile's linked vectors."""
    queries, members = (np.flatnonzero(tile[flag]) for flag in ("is_query", "is_filed"))
    vectors = _l2_normalise(to_matrix(tile["embedding"]))
    copies = tile["copies"].to_numpy()
    list_id = tile["list"][0].as_py()
    is_non_member = tile["home"].to_numpy() != list_id
    codes = unpack_rows(tile["codes"], np.uint8)[members]
    max_distances = (
        _cosine_to_distance(threshold)
        + tile["error"].to_numpy()[members]
        + _ROUNDING_TOLERANCE
    )

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for block in row_blocks(
        len(queries), max(len(members), codes.shape[1] * CODES_PER_SUBSPACE)
    ):
        rows = queries[block]
        is_candidate = (
            quantiser.value.distances(vectors[rows], list_id, codes) <= max_distances
        )
        is_candidate &= rows[:, None] != members
        if not is_candidate.any():
            continue
        is_linked = is_candidate[is_candidate.any(axis=1)][:, is_candidate.any(axis=0)]
        rows = rows[is_candidate.any(axis=1)]
        columns = members[is_candidate.any(axis=0)]
        is_linked &= vectors[rows] @ vectors[columns].T >= threshold
        link_counts[rows] += is_linked @ copies[columns]
        # Pairs within a list are found in both directions. Pairs with a query from another list
        # are found only once, so count the reverse direction here.
        link_counts[columns] += (copies[rows] * is_non_member[rows]) @ is_linked
        left, right = is_linked.nonzero()
        labels = merge_labels(labels, rows[left], columns[right])
    ids = tile["id"].to_numpy()
    linked_rows = np.flatnonzero(link_counts)
    return {
        "key": tile["key"].take(linked_rows),
        "id": ids[linked_rows],
        "other": ids[labels[linked_rows]],
        "links": link_counts[linked_rows],
    }
