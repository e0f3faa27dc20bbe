"""Per-user tables that are updated incrementally from the rating feed.

Each micro-batch is joined as a static DataFrame, so adaptive query execution can split partitions
skewed by popular movies. Large stored tables are filtered to the batch's keys before any shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions.numbers import is_liked
from reelrank.functions.vectors import unit_length
from reelrank.operators.profiles import MovieProfiles
from reelrank.operators.skew import materialize_lookup
from reelrank.sources.lines import parse_ratings
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.streaming.runner import StreamJob

_VECTORS_SCHEMA = "movie_id long, features array<double>"
_PROFILE_SUMS_SCHEMA = (
    "user_id long, liked_lines long, sums array<double>, last_batch long"
)
_CANDIDATES_SCHEMA = (
    "user_id long, unseen array<struct<fused_rank int, movie_id long, score double>>"
)


def update_user_profiles(
    job: StreamJob, lines_df: DataFrame, get_movie_vectors: Callable[[], DataFrame]
) -> DataFrame:
    """Add each batch's liked movie vectors to per-user sums, and return the L2-normalised sums.

    Each user's row records the last batch ID applied, so a replayed batch is not counted twice.
    """
    vectors_table = job.table(
        StructType.fromDDL(_VECTORS_SCHEMA), ["movie_id"], "movie_vectors"
    )
    if not vectors_table.exists():
        vectors_table.replace(get_movie_vectors())
    profiles_table = job.table(StructType.fromDDL(_PROFILE_SUMS_SCHEMA), ["user_id"])

    def upsert_profile_sums(ratings_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(job.spark):
            liked_df = materialize(ratings_df.where(is_liked()), "liked")
            movies_df = materialize(
                _filter_by_batch_keys(liked_df, vectors_table.read(), "movie_id"),
                "movies",
            )
            existing_df = _filter_by_batch_keys(
                liked_df, profiles_table.read(), "user_id"
            )
            joined_df = (
                MovieProfiles.of(movies_df)
                .liked_sums(liked_df)
                .join(existing_df, "user_id", "left")
            )
            updated_columns = {
                "liked_lines": F.col("liked_rows")
                + F.coalesce("liked_lines", F.lit(0)),
                "sums": F.coalesce(
                    F.zip_with("features", "sums", F.try_add), "features"
                ),
                "last_batch": F.lit(batch_id).cast("long"),
            }
            profiles_table.upsert(
                joined_df.where(~F.col("last_batch").eqNullSafe(batch_id)).withColumns(
                    updated_columns
                )
            )

    job.for_each_batch(parse_ratings(lines_df), upsert_profile_sums)
    features = unit_length(F.col("sums")).alias("features")
    return profiles_table.read().select("user_id", "liked_lines", features)


def update_unseen_candidates(
    job: StreamJob, lines_df: DataFrame, get_candidates: Callable[[], DataFrame], k: int
) -> DataFrame:
    """Remove rated movies from each user's stored candidates, and return the top ``k`` remaining.

    The first run initialises the table from ``get_candidates``, which returns ``user_id``,
    ``movie_id``, ``fused_rank`` and ``score``. Each user's candidates are stored in a single row,
    so an upsert leaves no stale entries, and removing a movie is idempotent.
    """
    candidates_table = job.table(StructType.fromDDL(_CANDIDATES_SCHEMA), ["user_id"])
    if not candidates_table.exists():
        ranked_candidates = F.sort_array(
            F.collect_list(F.struct("fused_rank", "movie_id", "score"))
        )
        candidates_table.replace(
            get_candidates().groupBy("user_id").agg(ranked_candidates.alias("unseen"))
        )

    def remove_rated_movies(ratings_df: DataFrame, _: int) -> None:
        with scratch_scope(job.spark):
            rated_df = materialize(
                ratings_df.select("user_id", "movie_id").distinct(), "rated"
            )
            existing_df = materialize(
                _filter_by_batch_keys(rated_df, candidates_table.read(), "user_id"),
                "lists",
            )
            exploded_df = existing_df.select(
                "user_id", F.explode("unseen.movie_id").alias("movie_id")
            )
            seen_by_user = exploded_df.join(
                rated_df, rated_df.columns, "left_semi"
            ).groupBy("user_id")
            changed_df = existing_df.join(
                seen_by_user.agg(F.collect_set("movie_id").alias("seen")), "user_id"
            )
            remaining = F.filter(
                "unseen",
                lambda candidate: ~F.array_contains("seen", candidate.movie_id),
            )
            candidates_table.upsert(changed_df.withColumn("unseen", remaining))

    job.for_each_batch(parse_ratings(lines_df), remove_rated_movies)
    top_k_df = candidates_table.read().select(
        "user_id", F.posexplode(F.slice("unseen", 1, k))
    )
    rank = (F.col("pos") + 1).alias("rank")
    return top_k_df.select(
        "user_id", rank, "col.movie_id", "col.fused_rank", "col.score"
    )


def _filter_by_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, join_key: str
) -> DataFrame:
    return stored_df.join(
        materialize_lookup(batch_df.select(join_key).distinct(), "keys"),
        join_key,
        "left_semi",
    )
