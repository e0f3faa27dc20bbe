"""Connected components within groups under a pairwise test, without materializing the pairs.

Groups are split into blocks of bounded size, and a task processes one tile (at most two blocks) at
a time. It compares only members not yet known to be connected and emits fewer edges than it has
members, so a group of a million duplicates costs about a million comparisons. When many members
remain unconnected, a prefilter identifies those that need not be compared with each other.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_tiles
from reelrank.llm.components import EDGE_SCHEMA, connected_components, with_component
from reelrank.operators.skew import join_skewed, materialize_lookup
from reelrank.sources.scratch import materialize

BLOCK_BYTES = 8 * 2**20

# Minimum size assumed per member, which also bounds the number of comparisons in a tile.
MIN_MEMBER_BYTES = 4096

# Above this many blocks outside a group's main component, prefiltering is cheaper than comparing.
LARGE_GROUP_BLOCKS = 8

# LONER: returned by the prefilter. MAIN: in the group's largest component. STRAY: all others.
# STRAY members are compared with their whole group, MAIN and LONER members only with other tiers.
STRAY, MAIN, LONER = TIERS = range(3)

# Takes a row index and candidate row indices within a tile, and returns the matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]

# Takes ids and returns a subset with no relevant edges between them. Its is_isolated column marks
# those with no such edge to any of the input ids.
Prefilter = Callable[[DataFrame], DataFrame]


def components_within_groups(
    members: DataFrame,
    features: DataFrame,
    prepare_test: Callable[[pa.RecordBatch], Test],
    prefilter: Prefilter,
    known_edges: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (id, component), equivalent to testing all pairs within each group.

    ``members`` has group, id and bytes, the size of that id's ``features``. ``prepare_test``
    receives a tile with the columns of ``features``. ``known_edges`` are treated as matches.

    The first pass finds edges within each block, replicating the group's smallest id to every
    block to connect them. The second compares members outside a multi-block group's main component
    with the whole group, skipping only pairs that ``prefilter`` rules out, so no edge is missed.
    """
    members = members.withColumn("bytes", F.greatest("bytes", F.lit(MIN_MEMBER_BYTES)))
    num_blocks = F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    groups = materialize_lookup(
        members.groupBy("group").agg(num_blocks, F.min("id").alias("tie")), "groups"
    )
    members = join_skewed(members, groups, "group")

    edges = _find_edges(_assign_diagonal_tiles(members), features, prepare_test)
    if known_edges is not None:
        edges = edges.unionByName(known_edges)
    components = connected_components(edges)
    if groups.where(F.col("blocks") > 1).isEmpty():
        return components

    multi_block_members = with_component(members.where(F.col("blocks") > 1), components)
    tiered = _with_tier(
        materialize(multi_block_members, "large-groups"), prefilter, block_bytes
    )
    edges = materialize(
        _find_edges(
            _assign_block_pair_tiles(tiered, block_bytes), features, prepare_test
        ),
        "links",
    )
    if edges.isEmpty():
        return components
    return connected_components(edges.unionByName(components.toDF("id", "other")))


def _hash_id_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.col("blocks")
    min_id_blocks = F.when(F.col("id") == F.col("tie"), _index_sequence(num_blocks))
    block = F.explode(min_id_blocks.otherwise(F.array(_hash_id_to_block(num_blocks))))
    assignments = members.select(
        "group", "id", F.col("id").alias("component"), block.alias("block")
    )
    return assignments.withColumns({"left": F.col("block"), "right": F.col("block")})


def _with_tier(members: DataFrame, prefilter: Prefilter, block_bytes: int) -> DataFrame:
    """Add each member's tier and drop members known to be isolated."""
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    groups = component_sizes.groupBy("group").agg(
        F.max(F.struct("bytes", "component")).component.alias("main"),
        (F.sum("bytes") - F.max("bytes") > LARGE_GROUP_BLOCKS * block_bytes).alias(
            "is_crowded"
        ),
    )
    groups = materialize_lookup(groups, "mains")
    members = join_skewed(members, groups, "group")
    tier = F.when(F.col("component") == F.col("main"), MAIN).otherwise(STRAY)
    if groups.where("is_crowded").isEmpty():
        return members.withColumn("tier", tier)

    independent_ids = materialize_lookup(
        prefilter(members.where("is_crowded").select("id").distinct()), "loners"
    )
    is_isolated = F.col("is_isolated")
    # An isolated id may still have an edge in a group whose other members were not prefiltered.
    can_prune = F.col("is_crowded") & is_isolated.eqNullSafe(True)
    filtered = join_skewed(members, independent_ids, "id", "left").where(~can_prune)
    return filtered.withColumn(
        "tier", F.when(is_isolated.isNull(), tier).otherwise(LONER)
    )


def _assign_block_pair_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign members to one tile per block pair to compare. Blocks are numbered in tier order."""
    tier = F.col("tier")
    layout = F.col("layout")
    step = F.col("step")
    tier_sizes = (F.sum(F.when(tier == t, F.col("bytes")).otherwise(0)) for t in TIERS)
    blocks_per_tier = F.array(*(F.ceil(size / block_bytes) for size in tier_sizes))
    layouts = members.groupBy("group").agg(blocks_per_tier.alias("layout"))

    tier_offset = sum(F.when(tier > t, layout[t]).otherwise(0) for t in TIERS)
    num_skipped = F.when(tier == STRAY, 0).otherwise(layout[tier])
    num_tiles = sum(layout[t] for t in TIERS) - num_skipped
    block = tier_offset + _hash_id_to_block(layout[tier])
    other_block = step + F.when(step >= tier_offset, num_skipped).otherwise(0)
    assignments = (
        join_skewed(members, layouts, "group")
        .where(num_tiles > 0)
        .withColumn("step", F.explode(_index_sequence(num_tiles)))
        .select(
            "group",
            "id",
            "component",
            block.alias("block"),
            other_block.alias("partner"),
        )
    )
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return assignments.withColumns(tile_keys).drop("partner")


def _find_edges(
    assignments: DataFrame, features: DataFrame, prepare_test: Callable
) -> DataFrame:
    rows = join_skewed(features, materialize_lookup(assignments, "tiles"), "id")
    process_tile = functools.partial(_find_spanning_edges, prepare_test=prepare_test)
    return map_tiles(rows, ["group", "left", "right"], process_tile, EDGE_SCHEMA)


def _find_spanning_edges(tile: pa.RecordBatch, prepare_test: Callable) -> dict:
    find_matches = prepare_test(tile)
    block = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    untested = block == tile["right"].to_numpy()
    edges = []
    for row in np.flatnonzero(block == tile["left"].to_numpy()):
        untested[row] = False
        candidates = np.flatnonzero(untested & (labels != labels[row]))
        if len(candidates) and len(matches := find_matches(row, candidates)):
            matched_labels = np.unique(labels[matches])
            edges.extend((labels[row], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return {"id": endpoints[:, 0], "other": endpoints[:, 1]}
