"""Embedding validation and conversion between array and wide formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.control import prevent_filter_pushdown, first_matching_condition
from reelrank.functions.numbers import total
from reelrank.functions.vectors import all_finite
from reelrank.operators.skew import materialize_lookup
from reelrank.settings import EMBEDDING_WIDTH
from reelrank.sources.schemas import embedding_columns


def from_wide(wide_df: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Return ``movie_id`` and an ``embedding`` array built from ``emb_0``, ``emb_1``, etc."""
    return wide_df.selectExpr(
        "movie_id", f"array({', '.join(embedding_columns(width))}) AS embedding"
    )


def to_wide(embeddings: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Expand ``embedding`` into one column per dimension. Inverse of :func:`from_wide`."""
    exprs = [
        f"embedding[{i}] AS {name}" for i, name in enumerate(embedding_columns(width))
    ]
    return embeddings.selectExpr("movie_id", *exprs)


def nullify_invalid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Set ``embedding`` to null if it contains a null, NaN or infinite value."""
    return embeddings.withColumn(
        "embedding", F.when(all_finite("embedding"), F.col("embedding"))
    )


def drop_invalid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop rows whose ``embedding`` contains a null, NaN or infinite value."""
    projected = embeddings.withColumn(
        "embedding", prevent_filter_pushdown(F.col("embedding"))
    )
    return projected.where(all_finite("embedding"))


def _vector_faults(width: int) -> dict[str, Column]:
    return {
        "null_vectors": F.isnull("embedding"),
        "wrong_length": F.array_size("embedding") != width,
        "bad_values": ~all_finite("embedding"),
    }


def with_faults(embeddings: DataFrame, width: int) -> DataFrame:
    """Add a ``fault`` column naming the first failed :func:`quality_report` check, or null.

    All rows with a duplicate id are flagged, since the correct one cannot be determined. Duplicate
    detection aggregates only ids, so embeddings are not shuffled as long as duplicates are few.
    """
    id_counts = embeddings.groupBy("movie_id").count()
    duplicate_ids = materialize_lookup(
        id_counts.where(F.col("count") > 1), "repeated-ids"
    )
    failed_check = first_matching_condition(
        {"repeated_ids": F.isnotnull("count")} | _vector_faults(width)
    )
    return (
        embeddings.join(duplicate_ids, "movie_id", "left")
        .withColumn("fault", failed_check)
        .drop("count")
    )


def quality_report(embeddings: DataFrame, width: int) -> DataFrame:
    """Return a single row with failure counts per check and an overall ``passed`` flag."""
    checks = _vector_faults(width)
    per_movie = embeddings.groupBy("movie_id").agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    counts = per_movie.agg(
        total("rows").alias("row_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_ids"),
        *(total(name).alias(name) for name in checks),
    )
    return counts.withColumn("passed", F.greatest("repeated_ids", *checks) == 0)


def require_quality(embeddings: DataFrame, width: int) -> int:
    """Return the row count, or raise ``ValueError`` if any embedding fails validation."""
    report = quality_report(embeddings, width).first()
    if not report.passed:
        raise ValueError(
            f"expected one finite vector of {width} values per movie: {report}"
        )
    return report.row_count
