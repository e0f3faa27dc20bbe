"""Parsing, validation and I/O for the '::'-delimited rating, movie and user files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelrank.functions.text import digits_to_number, null_if_empty
from reelrank.sources.filesystem import replacing
from reelrank.sources.schemas import SCHEMAS

SEPARATOR = "::"
ID_DIGITS = 18

_ID = ("bad_id", f"[0-9]{{1,{ID_DIGITS}}}")


@dataclass(frozen=True)
class LineFormat:
    """The record layout of one file type. Methods work on DataFrames with a string column ``line``.

    ``rules`` maps each validated field to an error code and a regex the whole field must match.
    Lines are split from left to right, with no trimming or quote handling.
    """

    file_name: str
    fields: tuple[str, ...]
    rules: Mapping[str, tuple[str, str]]

    def fault(self) -> Column:
        """Return the line's first validation error, or null if it is valid."""
        parts = F.split("line", SEPARATOR)
        error = F.when(F.col("line").isNull() | (F.col("line") == ""), "empty")
        error = error.when(F.size(parts) != len(self.fields), "field_count")
        for field, (error_code, pattern) in self.rules.items():
            value = F.get(parts, self.fields.index(field))
            error = error.when(~value.rlike(rf"^{pattern}\z"), error_code)
        return error

    def is_valid(self) -> Column:
        """Return whether the line is valid, using one regex in a single pass."""
        free_text = "(?:[^:]++|:(?!:))*+"
        patterns = [
            self.rules[f][1] if f in self.rules else free_text for f in self.fields
        ]
        return F.col("line").isNotNull() & F.col("line").rlike(
            rf"^{SEPARATOR.join(patterns)}\z"
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Return the lines with the expected field count, split into unvalidated string columns."""
        field_count = F.size(F.split("line", SEPARATOR))
        return self._with_fields(lines.where(field_count == len(self.fields)))

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines, split into string columns."""
        return self._with_fields(lines.where(self.is_valid()))

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines with their file name and rejection ``reason``."""
        error_columns = {"file_name": F.lit(self.file_name), "reason": self.fault()}
        return lines.where(~self.is_valid()).withColumns(error_columns)

    def delivered(self, delivery_lines: DataFrame) -> DataFrame:
        """Extract this file's ``line_id`` and decoded ``line`` from a raw delivery."""
        file_lines = delivery_lines.where(F.col("file_name") == self.file_name)
        return file_lines.select(
            "line_id", _decode_latin1(F.col("line_bytes")).alias("line")
        )

    def _with_fields(self, lines: DataFrame) -> DataFrame:
        parts = F.split("line", SEPARATOR)
        fields = {
            field: F.get(parts, position) for position, field in enumerate(self.fields)
        }
        return lines.withColumns(fields).drop("line")


RATING_LINES = LineFormat(
    "ratings.dat",
    ("user_id", "movie_id", "rating", "rated_epoch"),
    {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": ("bad_rating", "[1-5]"),
        "rated_epoch": ("bad_time", "[0-9]{1,10}"),
    },
)
MOVIE_LINES = LineFormat(
    "movies.dat", ("movie_id", "title", "genres"), {"movie_id": _ID}
)
USER_LINES = LineFormat(
    "users.dat",
    ("user_id", "gender", "age", "occupation", "zip_code"),
    {"user_id": _ID},
)


def _decode_latin1(data: Column) -> Column:
    return F.decode(data, "ISO-8859-1")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read Latin-1 text files into the ``line`` column of a batch or streaming DataFrame."""
    return reader.text(path).select(
        _decode_latin1(F.col("value").cast("binary")).alias("line")
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the ``ratings`` schema. Other input columns pass through."""
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in SCHEMAS["ratings"]
    }
    return RATING_LINES.accepted(lines).withColumns(typed_columns)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the ``movies`` schema. Other input columns pass through."""
    string_columns = {name: null_if_empty(F.col(name)) for name in ("title", "genres")}
    numeric_columns = {"movie_id": F.col("movie_id").try_cast("long")}
    return MOVIE_LINES.accepted(lines).withColumns(string_columns | numeric_columns)


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the ``raters`` schema. Other input columns pass through."""
    string_columns = {
        name: null_if_empty(F.col(name)) for name in ("gender", "age", "zip_code")
    }
    numeric_columns = {
        name: digits_to_number(F.col(name), ID_DIGITS)
        for name in ("user_id", "occupation")
    }
    return USER_LINES.accepted(lines).withColumns(string_columns | numeric_columns)


def write_rating_folder(ratings: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with headerless rating lines, with nulls as empty fields."""
    with replacing(ratings.sparkSession, path) as target:
        ratings.select(*SCHEMAS["ratings"].names).write.csv(target, sep=SEPARATOR)


def read_rating_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_rating_folder`. A malformed line fails the read."""
    return spark.read.csv(
        path, schema=SCHEMAS["ratings"], sep=SEPARATOR, mode="FAILFAST"
    )
