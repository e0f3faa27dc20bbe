"""Explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelrank.settings import EMBEDDING_WIDTH

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def embedding_columns(width: int = EMBEDDING_WIDTH) -> list[str]:
    """Return the value column names of a wide embedding table, in numeric order."""
    return [f"emb_{position}" for position in range(width)]


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "ratings": _build_schema(
        user_id=_LONG, movie_id=_LONG, rating=_INT, rated_epoch=_LONG
    ),
    "movies": _build_schema(movie_id=_LONG, title=_TEXT, genres=_TEXT),
    "raters": _build_schema(
        user_id=_LONG, gender=_TEXT, age=_TEXT, occupation=_LONG, zip_code=_TEXT
    ),
    "occupations": _build_schema(occupation=_LONG, occupation_name=_TEXT),
    "rating_lines": _build_schema(line_id=_LONG, received_at=_TIME, line=_TEXT),
    "delivery_lines": _build_schema(
        line_id=_LONG, file_name=_TEXT, line_bytes=BinaryType()
    ),
    "movie_links": _build_schema(movie_id=_LONG, archive_code=_TEXT, provider_id=_LONG),
    "metadata_responses": _build_schema(
        response_id=_LONG,
        provider_id=_LONG,
        fetched_at=_TIME,
        http_status=_INT,
        body=_TEXT,
    ),
    "enriched_movies": _build_schema(
        movie_id=_LONG,
        provider_id=_LONG,
        title=_TEXT,
        release_date=_TEXT,
        genres=_TEXT,
        overview=_TEXT,
        actors=_TEXT,
        directors=_TEXT,
    ),
    "overview_embeddings": _build_schema(
        movie_id=_LONG, **dict.fromkeys(embedding_columns(), FloatType())
    ),
    "encoder_vectors": _build_schema(movie_id=_LONG, embedding=ArrayType(FloatType())),
    "candidate_scores": _build_schema(
        user_id=_LONG,
        movie_id=_LONG,
        recommender=_TEXT,
        score=DoubleType(),
        distance=DoubleType(),
    ),
}


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{source} lacks the required columns: {', '.join(missing)}")
