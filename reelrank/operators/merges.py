"""Upserts of incoming batches into keyed tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.control import first_matching_condition
from reelrank.operators.skew import NARROW_ROW_BYTES, broadcast_if_small
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.scratch import materialize

RATING_KEY = ["user_id", "movie_id"]
MOVIE_KEY = ["movie_id"]

# Deduplication order: latest timestamp, then highest rating. Nulls sort lowest in both.
RATING_PRECEDENCE = ["rated_epoch", "rating"]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, breaking ties by highest rating."""
    latest = ratings.groupBy(*RATING_KEY).agg(
        F.max(F.struct(*RATING_PRECEDENCE)).alias("winner")
    )
    return latest.select(*RATING_KEY, "winner.rating", "winner.rated_epoch")


def merge_ratings(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert into the current ratings table. Late-arriving rows never overwrite newer ratings."""
    return _merge(
        table,
        get_latest_ratings(updates),
        RATING_PRECEDENCE,
        lambda new, old: new > old,
    )


def merge_movies(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert movies into the catalogue, keeping the row with the highest ``line_id`` per movie."""
    value_cols = ["title", "genres"]
    latest = updates.groupBy(*MOVIE_KEY).agg(
        F.max_by(F.struct(*value_cols), "line_id").alias("last")
    )
    source = latest.select(*MOVIE_KEY, "last.*")
    return _merge(table, source, value_cols, lambda new, old: ~new.eqNullSafe(old))


def _merge(
    table: KeyedTable,
    source: DataFrame,
    value_cols: list[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Upsert only new or changed source rows, and return the full merged table.

    Each row has an ``outcome``: ``'inserted'``, ``'updated'`` or ``'unchanged'``. As long as the
    source keys are small enough to broadcast, the target table is scanned but never shuffled.
    """
    key_cols, target = list(table.key), table.read()
    source = materialize(source, "incoming")
    key_bytes = source.count() * NARROW_ROW_BYTES

    def select_join_keys(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select(*key_cols), key_bytes)

    matched = target.join(select_join_keys(source), key_cols, "left_semi")
    existing = matched.select(*key_cols, F.struct(*value_cols).alias("stored"))
    outcome = first_matching_condition(
        {
            "inserted": F.isnull("stored"),
            "updated": should_update(F.struct(*value_cols), F.col("stored")),
        }
    )
    classified = source.join(existing, key_cols, "left").select(
        *key_cols, *value_cols, outcome.alias("outcome")
    )
    changes = materialize(classified.dropna(subset="outcome"), "changes")
    if not changes.isEmpty():
        table.upsert(changes)
    unchanged = target.join(select_join_keys(changes), key_cols, "left_anti")
    return unchanged.withColumn("outcome", F.lit("unchanged")).unionByName(changes)
