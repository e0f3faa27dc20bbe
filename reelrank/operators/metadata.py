"""Parsing of the metadata provider's raw JSON responses into metadata rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.catalogue import LIST_SEPARATOR
from reelrank.functions.control import prevent_filter_pushdown
from reelrank.functions.text import parse_json_object, null_if_empty
from reelrank.operators.skew import join_skewed, get_compute_heavy_partition_count

MAX_ACTORS = 10
HTTP_OK = 200
DIRECTOR_JOB = "Director"

TEXT_FIELDS = ["title", "release_date", "overview"]
LIST_FIELDS = ["genres", "actors", "directors"]

# Parse lists as variants to distinguish a type mismatch from a missing field.
_RESPONSE_SCHEMA = "title string, release_date string, overview string, genres variant, credits variant"


def _is_missing(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _get_string_field(entry: Column, field: str) -> Column:
    return F.try_variant_get(entry, f"$.{field}", "string")


def _extract_names(
    entries: Column, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Extract names from a JSON array. Any other non-null value yields a single null name."""
    entry_array = entries.try_cast("array<variant>")
    filtered = F.filter(entry_array, predicate) if predicate else entry_array
    fallback = F.array_repeat(
        F.lit(None).cast("string"), (~_is_missing(entries)).cast("int")
    )
    return F.coalesce(
        F.transform(filtered, lambda entry: _get_string_field(entry, "name")), fallback
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed text and list fields, and add a failure ``reason``.

    The reason is ``'http_error'``, ``'bad_json'``, ``'missing_name'``, or null if valid. Missing
    and null lists become empty. Lists or credits of the wrong JSON type count as missing names.
    """
    parsed = prevent_filter_pushdown(parse_json_object(F.col("body"), _RESPONSE_SCHEMA))
    response = F.col("reply")
    credits = response["credits"].try_cast("struct<`cast` variant, crew variant>")
    fields = {name: response[name] for name in TEXT_FIELDS} | {
        "genres": _extract_names(response["genres"]),
        "actors": _extract_names(credits["cast"]),
        "directors": _extract_names(
            credits["crew"],
            lambda entry: _get_string_field(entry, "job") == DIRECTOR_JOB,
        ),
    }
    has_malformed_credits = credits.isNull() & ~_is_missing(response["credits"])
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(response.isNull(), "bad_json")
        .when(
            has_malformed_credits | F.exists(F.concat(*LIST_FIELDS), F.isnull),
            "missing_name",
        )
    )
    flattened = responses.withColumn("reply", parsed).withColumns(fields)
    return flattened.withColumn("reason", reason).drop("body", "reply")


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return one flattened row per valid response, including the full cast."""
    valid_responses = parse_responses(responses).where(F.isnull("reason"))
    return valid_responses.select(
        "response_id", "provider_id", *TEXT_FIELDS, *LIST_FIELDS
    )


def attempt_enrichment(
    movies: DataFrame, links: DataFrame, responses: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return one row per pending movie, with the latest response for its provider id parsed.

    A movie is pending if it has a provider id and is not in ``enriched``. ``attempts`` counts the
    responses for that id; ``reason`` is null if the latest one is valid. Other responses are not
    parsed.
    """
    pending = (
        links.dropna(subset="provider_id")
        .select("movie_id", "provider_id")
        .join(movies, "movie_id", "left_semi")
        .join(enriched, "movie_id", "left_anti")
    )
    latest = F.max_by(
        F.struct("http_status", "body"), F.struct("fetched_at", "response_id")
    )
    latest_responses = (
        responses.groupBy("provider_id")
        .agg(F.count("*").alias("attempts"), latest.alias("latest"))
        .select("provider_id", "attempts", "latest.*")
    )
    # Repartition for parallelism: pending rows are small, but each requires parsing a response.
    pending = pending.repartition(
        get_compute_heavy_partition_count(pending), "provider_id", "movie_id"
    )
    attempts = parse_responses(
        join_skewed(pending, latest_responses, "provider_id", "left")
    )
    reason = F.when(F.isnull("attempts"), "no_response").otherwise(F.col("reason"))
    return attempts.withColumn("reason", reason).fillna(0, "attempts")


def to_metadata_rows(attempts: DataFrame, max_actors: int = MAX_ACTORS) -> DataFrame:
    """Convert successful attempts to the metadata file schema, replacing empty values with null."""
    fields = {
        "title": F.col("title"),
        "release_date": F.col("release_date"),
        "genres": F.array_join("genres", LIST_SEPARATOR),
        "overview": F.col("overview"),
        "actors": F.array_join(F.slice("actors", 1, max_actors), LIST_SEPARATOR),
        "directors": F.array_join("directors", LIST_SEPARATOR),
    }
    text_cols = [null_if_empty(value).alias(name) for name, value in fields.items()]
    return attempts.where(F.isnull("reason")).select(
        "movie_id", "provider_id", *text_cols
    )


def get_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the movies to retry, each with its failure reason."""
    failed = attempts.dropna(subset="reason")
    return failed.select("movie_id", "provider_id", "attempts", "http_status", "reason")


def count_outcomes(attempts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of ``processed``, ``skipped``, ``failed`` and ``total`` movie counts."""
    catalogue_size = movies.agg(F.count("*")).scalar()
    counts = attempts.agg(F.count("*").alias("due"), F.count("reason").alias("failed"))
    return counts.withColumn("total", catalogue_size).select(
        (F.col("due") - F.col("failed")).alias("processed"),
        (F.col("total") - F.col("due")).alias("skipped"),
        "failed",
        "total",
    )
