"""Parquet tables: the inputs in a data folder, job outputs, and small constant tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.filesystem import replacing
from reelrank.sources.schemas import SCHEMAS, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the path's extension indicates a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession, path: str, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read ``path`` with the declared schema of the table ``name``.

    Fails on a missing column or the empty folder of a failed write, which Spark would otherwise
    read as nulls or as no rows. If only some columns are ``required``, the others may be missing.
    """
    schema = SCHEMAS[name]
    require_columns(spark.read.parquet(path).columns, required or schema.names, path)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] | None = None
) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name, required)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, replacing any existing output, and return the stored table."""
    with replacing(rows.sparkSession, path) as target:
        rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
