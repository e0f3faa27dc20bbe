"""Movie content vectors and user profile vectors in a shared feature space."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrow import (
    flatten,
    from_matrix,
    concat_ranges,
    run_boundaries,
    to_matrix,
)
from reelrank.functions.catalogue import (
    split_list_distinct,
    split_list,
    release_year,
    title_without_year,
)
from reelrank.functions.numbers import is_liked
from reelrank.functions.vectors import (
    all_finite,
    membership_flags,
    unit_length,
    weighted_sum,
)
from reelrank.operators.embeddings import drop_invalid_embeddings, from_wide
from reelrank.operators.ranking import top_n
from reelrank.operators.skew import (
    broadcast_if_small,
    repartition_with_salt,
    fits_broadcast,
    join_skewed,
    estimate_partition_count,
)
from reelrank.operators.sweeps import (
    CHUNK_SCHEMA,
    Chunks,
    materialize_chunks,
    map_partitions_with_chunks,
    serialize_chunk,
)
from reelrank.session import run_concurrently
from reelrank.settings import EMBEDDING_WIDTH, MIN_LIKED_RATING

TOP_ACTORS = 30

# Per-task memory budget for profile aggregation: one vector per user and a few scalars per rating.
TASK_BYTES = 64 * 2**20
RATING_BYTES = 32
VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FeatureSizes:
    """Content vector dimensions: the number of most frequent genres (all by default), leading
    plot embedding dimensions and most frequent actors to include.
    """

    num_genres: int | None = None
    embedding_width: int = EMBEDDING_WIDTH
    num_actors: int = TOP_ACTORS


def get_top_actors(enriched: DataFrame, n: int = TOP_ACTORS) -> DataFrame:
    """Return the ``n`` actors with the most ``listings``, each with a sanitised ``column_name``.

    Spark column names are case-insensitive, so names that would collide get a rank suffix.
    """
    actor_counts = (
        enriched.select(F.explode(split_list("actors")).alias("actor"))
        .groupBy("actor")
        .agg(F.count("*").alias("listings"))
    )
    name = F.concat(F.lit("actor_"), F.regexp_replace("actor", "[^A-Za-z0-9_]", "_"))
    is_first = (
        F.row_number().over(Window.partitionBy(F.lower(name)).orderBy("rank")) == 1
    )
    unique_name = F.when(is_first, name).otherwise(F.concat_ws("_", name, "rank"))
    ranked = top_n(actor_counts, [F.desc("listings"), F.asc("actor")], n)
    return ranked.withColumn("column_name", unique_name)


def _build_genre_vocabulary(movies: DataFrame, num_genres: int | None) -> list[str]:
    """Return the sorted genres to encode. The collected list is bounded by the vector width."""
    by_genre = movies.select(
        F.explode(split_list_distinct("genres")).alias("genre")
    ).groupBy("genre")
    genre_counts = by_genre.count()
    if num_genres is not None:
        genre_counts = genre_counts.orderBy(F.desc("count"), "genre").limit(num_genres)
    return sorted(row.genre for row in genre_counts.collect())


@dataclass(frozen=True)
class AttributeEncoder:
    """Encodes movie attributes as numeric features using fitted vocabularies and a year range."""

    genres: list[str]
    actors: list[str]
    first_year: int | None
    last_year: int | None

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        enriched: DataFrame,
        sizes: FeatureSizes = FeatureSizes(),
    ) -> Self:
        """Fit the vocabularies and year range on the full tables."""
        year = release_year("title")
        genres, actors, year_range = run_concurrently(
            movies.sparkSession,
            [
                lambda: _build_genre_vocabulary(movies, sizes.num_genres),
                get_top_actors(enriched, sizes.num_actors)
                .select("rank", "actor")
                .collect,
                movies.agg(F.min(year), F.max(year)).first,
            ],
        )
        return cls(genres, [actor for _, actor in sorted(actors)], *year_range)

    def transform(self, movies: DataFrame, enriched: DataFrame) -> DataFrame:
        """Split title and year, min-max scale the year, and multi-hot encode genres and actors."""
        year = release_year("title")
        year_span = (
            1 if self.first_year == self.last_year else self.last_year - self.first_year
        )
        known_actors = F.array_intersect(
            split_list("actors"), F.lit(self.actors).cast("array<string>")
        )
        movie_actors = enriched.select("movie_id", known_actors.alias("actors"))
        return movies.join(movie_actors, "movie_id", "left").select(
            "movie_id",
            title_without_year(F.col("title")).alias("title"),
            year.alias("release_year"),
            ((year - self.first_year) / year_span).alias("year_norm"),
            membership_flags(split_list("genres"), self.genres).alias("genre_flags"),
            membership_flags(F.coalesce("actors", F.array()), self.actors).alias(
                "actor_flags"
            ),
        )


def build_movie_vectors(
    movies: DataFrame,
    embeddings: DataFrame,
    enriched: DataFrame,
    sizes: FeatureSizes = FeatureSizes(),
) -> DataFrame:
    """Build L2-normalised ``features`` from genre flags, scaled year, embedding and actor flags.

    Movies without a year or a valid embedding are dropped; see :func:`find_movies_without_profile`.
    """
    encoder = AttributeEncoder.fit(movies, enriched, sizes)
    feature_cols = [
        F.col("genre_flags"),
        F.array("year_norm"),
        F.col("embedding"),
        F.col("actor_flags"),
    ]
    # Force a sort-merge join: Spark assumes one element per array and might broadcast embeddings.
    valid_embeddings = drop_invalid_embeddings(
        from_wide(embeddings, sizes.embedding_width)
    ).hint("merge")
    return (
        encoder.transform(movies, enriched)
        .dropna(subset="release_year")
        .join(valid_embeddings, "movie_id")
        .withColumn(
            "joined", F.concat(*(col.cast("array<double>") for col in feature_cols))
        )
        .select("movie_id", unit_length(F.col("joined")).alias("features"))
    )


@dataclass(frozen=True)
class MovieProfiles:
    """Materialized :func:`build_movie_vectors` output, with its row count and vector width."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, movie_vectors: DataFrame) -> Self:
        """Create an instance from a materialized table of ``movie_id`` and ``features``."""
        count, width = movie_vectors.agg(
            F.count("*"), F.max(F.size("features"))
        ).first()
        return cls(movie_vectors, count, width or 0)

    @property
    def lookup(self) -> DataFrame:
        """The movie vectors, with a broadcast hint if they are small enough."""
        return broadcast_if_small(self.rows, self.count * self.width * 8)

    def chunks(self) -> DataFrame:
        """Materialize the ids and vectors as chunks for :func:`map_partitions_with_chunks`."""
        return materialize_chunks(
            self.rows.mapInArrow(_serialize_movie_vectors, CHUNK_SCHEMA), "movie-chunks"
        )

    def liked_sums(
        self, ratings: DataFrame, min_rating: int = MIN_LIKED_RATING
    ) -> DataFrame:
        """Count each user's ``liked_rows`` and sum those movies' ``features``, weighted by rating.

        Map-side aggregation means even a very active user shuffles only one vector per task.
        """
        liked_vectors = join_skewed(
            ratings.where(is_liked(min_rating)), self.lookup, "movie_id"
        )
        return liked_vectors.groupBy("user_id").agg(
            F.count("*").alias("liked_rows"),
            weighted_sum("features", "rating", self.width).alias("features"),
        )

    def user_profiles(
        self, ratings: DataFrame, min_rating: int = MIN_LIKED_RATING
    ) -> DataFrame:
        """Return the L2-normalised :meth:`liked_sums` of a full rating history.

        A shuffle join would move one vector per rating, so if the movie vectors are too large to
        broadcast, each partition of users streams them in chunks instead.
        """
        if fits_broadcast(self.rows, self.count * self.width * 8):
            sums = self.liked_sums(ratings, min_rating)
        else:
            sums = self._swept_sums(ratings.where(is_liked(min_rating)))
        return sums.withColumn("features", unit_length(F.col("features")))

    def _swept_sums(self, liked_ratings: DataFrame) -> DataFrame:
        num_ratings, num_users = liked_ratings.agg(
            F.count("*"), F.approx_count_distinct("user_id")
        ).first()
        num_partitions = estimate_partition_count(
            liked_ratings,
            num_ratings * RATING_BYTES + num_users * self.width * 8,
            TASK_BYTES,
        )
        valid_ratings = liked_ratings.select("user_id", "movie_id", "rating").dropna(
            subset="movie_id"
        )
        user_blocks = (
            repartition_with_salt(valid_ratings, "user_id", "movie_id", num_partitions)
            .groupBy("user_id", "part")
            .agg(F.collect_list(F.struct("movie_id", "rating")).alias("liked"))
            .select("user_id", "liked.movie_id", "liked.rating")
        )
        schema = "user_id long, rows long, features array<double>"
        return (
            map_partitions_with_chunks(
                user_blocks, self.chunks(), _sum_liked_vectors, schema
            )
            .withColumn("weight", F.lit(1))
            .groupBy("user_id")
            .agg(
                F.sum("rows").alias("liked_rows"),
                weighted_sum("features", "weight", self.width).alias("features"),
            )
        )


def _serialize_movie_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        serialize_chunk(batch["movie_id"].to_numpy(), to_matrix(batch["features"]))
        for batch in batches
    )


def _sum_liked_vectors(users: pa.Table, movies: Chunks) -> Iterator[pa.RecordBatch]:
    """Accumulate rating-weighted sums of liked movie vectors for the users in one partition."""
    (liked_ids, user_indices), (ratings, _) = flatten(users["movie_id"]), flatten(
        users["rating"]
    )
    movie_order = np.argsort(liked_ids)
    liked_ids = liked_ids[movie_order]
    row_counts = np.zeros(len(users), np.int64)
    sums = None
    for movie_ids, vectors in movies:
        if sums is None:
            sums = np.zeros((len(users), vectors.shape[1]))
        starts = liked_ids.searchsorted(movie_ids)
        counts = liked_ids.searchsorted(movie_ids, "right") - starts
        rating_indices = movie_order[concat_ranges(starts, counts)]
        vector_indices = np.arange(len(counts)).repeat(counts)
        user_order = np.argsort(rating_indices)
        for start in range(0, len(user_order), VECTOR_BATCH_SIZE):
            batch_indices = user_order[start : start + VECTOR_BATCH_SIZE]
            batch_users = user_indices[rating_indices[batch_indices]]
            weighted = vectors[vector_indices[batch_indices]]
            weighted *= ratings[rating_indices[batch_indices], None]
            bounds = run_boundaries(batch_users)
            sums[batch_users[bounds[:-1]]] += np.add.reduceat(weighted, bounds[:-1])
            row_counts[batch_users[bounds[:-1]]] += np.diff(bounds)
    partial_sums = pa.table(
        {"user_id": users["user_id"], "rows": row_counts, "features": from_matrix(sums)}
    )
    for batch in partial_sums.to_batches(VECTOR_BATCH_SIZE):
        yield batch.filter(batch["rows"].to_numpy() > 0)


def find_movies_without_profile(movies: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return the catalogue movies that :func:`build_movie_vectors` drops, with the ``reason``."""
    embedding_validity = from_wide(embeddings).select(
        "movie_id", all_finite("embedding").alias("usable")
    )
    reason = (
        F.when(release_year("title").isNull(), "no_year")
        .when(F.isnull("usable"), "no_embedding")
        .when(~F.col("usable"), "bad_embedding")
    )
    joined = movies.join(embedding_validity, "movie_id", "left")
    return joined.select("movie_id", "title", reason.alias("reason")).dropna(
        subset="reason"
    )
