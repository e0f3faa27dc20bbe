"""Loading and setup helpers shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.factorisation import AlsSettings
from reelrank.operators.holdout import TEST, TRAIN, Holdout, hold_out_newest
from reelrank.operators.profiles import FeatureSizes, MovieProfiles, build_movie_vectors
from reelrank.recommenders.collaborative import CollaborativeRecommender
from reelrank.session import run_concurrently
from reelrank.sources.lines import read_rating_folder
from reelrank.sources.scratch import materialize, new_scratch_path
from reelrank.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# The minimum columns that any job requires of a metadata file.
ESSENTIAL_METADATA = ("movie_id", "overview")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, label)


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Load the ratings and apply the default train/test split."""
    return hold_out_newest(read_table(spark, data_dir, "ratings"))


def load_split_folders(spark: SparkSession, split_dir: str) -> Holdout:
    """Load a saved split from the ``train`` and ``test`` folders of ``split_dir``."""
    splits = (
        read_rating_folder(spark, f"{split_dir}/{name}") for name in (TRAIN, TEST)
    )
    return Holdout.of_sides(*splits)


def load_materialized_holdout(
    spark: SparkSession, data_dir: str, split_dir: str | None = None
) -> Holdout:
    """Load the split in ``split_dir``, or the default split, and materialize it for reuse."""
    holdout = (
        load_split_folders(spark, split_dir)
        if split_dir
        else load_holdout(spark, data_dir)
    )
    return holdout.stored()


def load_or_fit_collaborative_model(
    train: DataFrame,
    model_path: str | None,
    als: AlsSettings = AlsSettings(),
    recall: float = 1.0,
) -> CollaborativeRecommender:
    """Load the model from ``model_path`` if given, otherwise fit a new one on ``train``."""
    if model_path:
        return CollaborativeRecommender.load(model_path, train, recall)
    return CollaborativeRecommender(als, recall).fit(train)


def load_movie_vectors(
    spark: SparkSession, data_dir: str, sizes: FeatureSizes = FeatureSizes()
) -> DataFrame:
    """Return the movie content vectors as a lazily evaluated DataFrame."""
    tables = read_tables(
        spark, data_dir, "movies", "overview_embeddings", "enriched_movies"
    )
    return build_movie_vectors(*tables, sizes)


def load_movie_profiles(
    spark: SparkSession, data_dir: str, sizes: FeatureSizes = FeatureSizes()
) -> MovieProfiles:
    """Materialize the movie content vectors and log how many movies were kept and dropped."""

    def build() -> MovieProfiles:
        vectors = load_movie_vectors(spark, data_dir, sizes)
        return MovieProfiles.of(materialize(vectors, "movie-profiles"))

    profiles, movie_count = run_concurrently(
        spark, [build, read_table(spark, data_dir, "movies").count]
    )
    log.info(
        "movie profiles: %d kept, %d dropped",
        profiles.count,
        movie_count - profiles.count,
    )
    return profiles


def load_holdout_and_profiles(
    spark: SparkSession,
    data_dir: str,
    sizes: FeatureSizes = FeatureSizes(),
    split_dir: str | None = None,
) -> tuple[Holdout, MovieProfiles]:
    """Run :func:`load_materialized_holdout` and :func:`load_movie_profiles` concurrently."""
    loaders = [
        lambda: load_materialized_holdout(spark, data_dir, split_dir),
        lambda: load_movie_profiles(spark, data_dir, sizes),
    ]
    return tuple(run_concurrently(spark, loaders))
