"""UTF-8 CSV with a header, for exchanging metadata and embeddings with other tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelrank.sources.filesystem import make_timestamped_name, replacing
from reelrank.sources.schemas import require_columns

# Quotes are escaped by doubling. An explicit line separator preserves carriage returns in fields.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Python's spellings of NaN and infinity. Java's, which Spark itself writes, are always accepted.
_SPECIAL_NUMBERS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
MAX_ROWS_PER_FILE = 250_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``, preserving text and writing nulls as empty fields."""
    writer = rows.write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )
    with replacing(rows.sparkSession, path) as target:
        writer.csv(target)


def append_csv(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to a CSV folder as a new subfolder.

    Appending directly to the folder would also commit any files that a crashed write left in
    ``_temporary``, duplicating those rows.
    """
    write_csv(rows, f"{path.rstrip('/')}/{make_timestamped_name('batch')}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or folder by column name, with the types that ``schema`` declares.

    ``renames`` maps header names to schema names. A column missing from the header is read as
    null, unless it is ``required``. Inconsistent headers across files and values that cannot be
    parsed as their type fail the read. Empty strings are read as null.
    """
    renames = renames or {}
    column_types = {field.name: field.dataType for field in schema}
    options = _DIALECT | {
        "recursiveFileLookup": True,
        "multiLine": StringType() in column_types.values(),
    }
    source_df = spark.read.options(**options).schema(schema).csv(path)
    if not source_df.inputFiles():
        return source_df

    header = spark.read.options(**options).csv(path).columns
    if header[-1].endswith("\r"):
        options["lineSep"] = "\r\n"
        header = spark.read.options(**options).csv(path).columns
    names = [renames.get(name, name) for name in header]
    require_columns(names, required, path)

    file_fields = [
        StructField(old, column_types.get(new, StringType()))
        for old, new in zip(header, names)
    ]
    reader = spark.read.options(
        **options, **_SPECIAL_NUMBERS, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.schema(StructType(file_fields)).csv(path).toDF(*names)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in names
    }
    return df.withColumns(missing_columns).selectExpr(*schema.names)
