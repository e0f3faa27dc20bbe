"""Jobs that enrich the catalogue with plots, casts and directors from the metadata provider.

The provider's responses must already be ingested into a table; nothing is fetched here.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import metadata
from reelrank.operators.skew import repartition_small_scan
from reelrank.plans.common import resolve_output_dir
from reelrank.session import run_concurrently
from reelrank.sources.csv_files import append_csv, read_csv
from reelrank.sources.filesystem import make_timestamped_name, exists
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import (
    constant_table,
    read_parquet,
    read_table,
    read_tables,
    table_path,
)

log = logging.getLogger(__name__)

METADATA_FILE = "enriched_movies.csv"

_INPUTS = ("movies", "movie_links", "metadata_responses")


def _read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = SCHEMAS["enriched_movies"]
    if not exists(spark, path):
        return constant_table(spark, [], schema)
    return read_csv(spark, path, schema, required=schema.names)


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.attempt_enrichment(
        *read_tables(spark, data_dir, *_INPUTS, "enriched_movies")
    )


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid JSON response into title, plot, genres, full cast and directors."""
    return metadata.get_valid_responses(
        repartition_small_scan(read_table(spark, data_dir, "metadata_responses"))
    )


def enrichment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that an enrichment run would process, skip and fail on."""
    movies = read_table(spark, data_dir, "movies")
    return metadata.count_outcomes(_attempts(spark, data_dir), movies)


def enrichment_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies that fail enrichment, with the failure reason, so they can be refetched."""
    return metadata.get_failed_attempts(_attempts(spark, data_dir))


def enrich_metadata_file(
    spark: SparkSession,
    movies_path: str,
    links_path: str,
    responses_path: str,
    output_path: str,
    max_actors: int = metadata.MAX_ACTORS,
) -> DataFrame:
    """Append metadata for the movies missing from a CSV directory and return the new rows.

    The output itself serves as the checkpoint, so rerunning or restarting after a crash writes no
    duplicates. Failed movies do not stop the run; they are logged under ``_failures``.
    """
    paths = (movies_path, links_path, responses_path)
    movies, links, responses = (
        read_parquet(spark, *source) for source in zip(paths, _INPUTS)
    )
    existing = _read_metadata_csv(spark, output_path)
    attempts = metadata.attempt_enrichment(movies, links, responses, existing)
    attempts = materialize(attempts, "attempts")
    new_rows = metadata.to_metadata_rows(attempts, max_actors)
    counts = metadata.count_outcomes(attempts, movies).first()

    failure_log = (
        f"{output_path.rstrip('/')}/_failures/{make_timestamped_name('batch')}"
    )
    writes = []
    if counts.processed:
        writes.append(lambda: append_csv(new_rows, output_path))
    if counts.failed:
        writes.append(
            lambda: metadata.get_failed_attempts(attempts).write.parquet(failure_log)
        )
        log.warning(
            "enrichment failed for %d movies, listed in %s", counts.failed, failure_log
        )
    run_concurrently(spark, writes)
    log.info("enrichment: %d processed, %d skipped, %d failed, %d in total", *counts)
    return new_rows


def enrich_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_actors: int = metadata.MAX_ACTORS,
) -> DataFrame:
    """Append catalogue movies not yet enriched to the metadata file and return the new rows.

    If the file does not exist, it is seeded from the ``enriched_movies`` table in ``data_dir``.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'enrichment')}/{METADATA_FILE}"
    seed = read_table(spark, data_dir, "enriched_movies")
    missing_seed_rows = seed.join(
        _read_metadata_csv(spark, path), "movie_id", "left_anti"
    )
    if not missing_seed_rows.isEmpty():
        append_csv(missing_seed_rows, path)
    input_paths = (table_path(data_dir, name) for name in _INPUTS)
    return enrich_metadata_file(spark, *input_paths, path, max_actors)


def finish_enrichment(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Resume an ``enrich_movies`` run interrupted at any point and return the full output.

    Each movie appears exactly once; ``is_new`` flags those absent from the ``enriched_movies``
    table in ``data_dir``.
    """
    enrich_movies(spark, data_dir, output_dir)
    seed = read_table(spark, data_dir, "enriched_movies").selectExpr(
        "movie_id", "false AS is_new"
    )
    enriched = _read_metadata_csv(spark, f"{output_dir.rstrip('/')}/{METADATA_FILE}")
    return enriched.join(seed, "movie_id", "left").fillna(True, "is_new")
