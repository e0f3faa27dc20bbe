"""Jobs that load raw files into typed tables and upsert them into stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.catalogue import (
    split_list_distinct,
    release_year,
    title_without_year,
)
from reelrank.functions.text import null_if_empty
from reelrank.operators import merges
from reelrank.operators.audience import gender_code
from reelrank.operators.skew import union_all
from reelrank.plans.common import resolve_output_dir
from reelrank.session import run_concurrently
from reelrank.sources import lines
from reelrank.sources.csv_files import read_csv
from reelrank.sources.filesystem import exists, require_disjoint_paths
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.lines import MOVIE_LINES, RATING_LINES, USER_LINES, LineFormat
from reelrank.sources.occupations import build_default_occupations
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

_LINE_TABLES = {
    "ratings": (RATING_LINES, lines.parse_ratings),
    "movies": (MOVIE_LINES, lines.parse_movies),
    "raters": (USER_LINES, lines.parse_users),
}


def _read_raw_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Read ``line_id`` and ``line`` for the given line format from its landing table."""
    if line_format is RATING_LINES:
        return read_table(spark, data_dir, "rating_lines").select("line_id", "line")
    return line_format.delivered(read_table(spark, data_dir, "delivery_lines"))


def _write_valid_and_rejected(
    valid_df: DataFrame, rejected_df: DataFrame, target_dir: str, name: str
) -> DataFrame:
    """Write valid rows and rejected lines to separate tables, and log both counts."""

    def write_and_count(df: DataFrame, table: str) -> tuple[DataFrame, int]:
        written_df = write_table(df, table_path(target_dir, table))
        return written_df, written_df.count()

    write_tasks = [
        lambda: write_and_count(valid_df, name),
        lambda: write_and_count(rejected_df, f"{name}_rejected"),
    ]
    (loaded_df, loaded_count), (_, rejected_count) = run_concurrently(
        valid_df.sparkSession, write_tasks
    )
    log.info("%s: %d lines loaded, %d set aside", name, loaded_count, rejected_count)
    return loaded_df


def load_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's '::'-delimited lines into a typed table with a timestamp column.

    Invalid lines go to a sibling table with the rejection reason, so all input is accounted for.
    """
    raw_df = _read_raw_lines(spark, data_dir, RATING_LINES)
    valid_df = lines.parse_ratings(raw_df).select(
        *RATING_LINES.fields, F.timestamp_seconds("rated_epoch").alias("rated_at")
    )
    target_dir = resolve_output_dir(spark, output_dir, "load")
    return _write_valid_and_rejected(
        valid_df, RATING_LINES.rejected(raw_df), target_dir, "loaded_ratings"
    )


def load_movie_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw movie file, splitting the year from the title and genres into an array."""
    raw_df = _read_raw_lines(spark, data_dir, MOVIE_LINES)
    valid_df = lines.parse_movies(raw_df).select(
        "movie_id",
        null_if_empty(title_without_year(F.col("title"))).alias("title"),
        release_year("title").alias("release_year"),
        split_list_distinct("genres").alias("genres"),
    )
    target_dir = resolve_output_dir(spark, output_dir, "load")
    return _write_valid_and_rejected(
        valid_df, MOVIE_LINES.rejected(raw_df), target_dir, "loaded_movies"
    )


def load_user_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw user file, encoding gender as 0/1."""
    raw_df = _read_raw_lines(spark, data_dir, USER_LINES)
    gender_col = gender_code(F.col("gender")).alias("gender_code")
    valid_df = lines.parse_users(raw_df).select(
        "user_id", gender_col, "age", "occupation", "zip_code"
    )
    target_dir = resolve_output_dir(spark, output_dir, "load")
    return _write_valid_and_rejected(
        valid_df, USER_LINES.rejected(raw_df), target_dir, "loaded_users"
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed rating, movie and user lines with their rejection reason."""
    rejected_df = union_all(
        line_format.rejected(_read_raw_lines(spark, data_dir, line_format))
        for line_format in (RATING_LINES, MOVIE_LINES, USER_LINES)
    ).select("file_name", "line_id", "reason", "line")
    return write_table(
        rejected_df,
        table_path(resolve_output_dir(spark, output_dir, "load"), "quarantine"),
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored table holding the latest rating per user and movie.

    The first run initialises the table from the rating history. Reruns with the same feed are
    idempotent. Returns the table with the ``outcome`` of this run for each row.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'merge')}/current_ratings"
    table = KeyedTable(spark, path, SCHEMAS["ratings"], merges.RATING_KEY)
    if not table.exists():
        table.replace(merges.get_latest_ratings(read_table(spark, data_dir, "ratings")))
    return merges.merge_ratings(
        table, lines.parse_ratings(_read_raw_lines(spark, data_dir, RATING_LINES))
    )


def merge_movie_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming movie file into a stored copy of the catalogue; nothing is deleted.

    Reruns with the same file are idempotent. Returns the catalogue with the
    ``outcome`` of this run for each movie.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'merge')}/catalogue"
    table = KeyedTable(spark, path, SCHEMAS["movies"], merges.MOVIE_KEY)
    if not table.exists():
        table.replace(read_table(spark, data_dir, "movies"))
    return merges.merge_movies(
        table, lines.parse_movies(_read_raw_lines(spark, data_dir, MOVIE_LINES))
    )


def import_file(
    spark: SparkSession,
    data_dir: str,
    table: str,
    path: str,
    rename: Sequence[str] = (),
) -> DataFrame:
    """Create a table in ``data_dir`` from a raw file or a directory of raw files.

    ``ratings``, ``movies`` and ``raters`` are read as '::'-delimited lines. Importing ``raters``
    also writes the default ``occupations`` table if none exists. Other tables are read as CSV with
    a header; map column names with ``rename`` entries such as ``movieId=movie_id``.
    """
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table}; choose from {', '.join(SCHEMAS)}")
    require_disjoint_paths(spark, path, table_path(data_dir, table))
    if table not in _LINE_TABLES:
        renames = dict(entry.split("=", 1) for entry in rename)
        non_string_cols = [
            field.name
            for field in SCHEMAS[table]
            if field.dataType.typeName() != "string"
        ]
        df = read_csv(
            spark, path, SCHEMAS[table], required=non_string_cols, renames=renames
        )
        return write_table(df, table_path(data_dir, table))

    if table == "raters" and not exists(spark, table_path(data_dir, "occupations")):
        write_table(
            build_default_occupations(spark), table_path(data_dir, "occupations")
        )
    line_format, parse = _LINE_TABLES[table]
    raw_df = lines.read_lines(spark.read, path)
    return _write_valid_and_rejected(
        parse(raw_df), line_format.rejected(raw_df), data_dir, table
    )
