"""Test helpers for building input folders and comparing results against DuckDB."""

import contextlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.scratch import get_checkpoint_folder
from reelrank.sources.tables import table_path


def write_rows(path: Path | str, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write tuples to a single Parquet file using the schema of ``table_name``."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Create a data folder and return its path. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_rows(
            f"{table_path(str(folder), name)}/part-0.parquet",
            name,
            tables.get(name, []),
        )
    return str(folder)


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_double_type(dtype: pa.DataType) -> bool:
    return pa.types.is_float64(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(table.schema, key=lambda field: _is_double_type(field.type))
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    with duckdb.connect() as connection:
        return connection.from_arrow(table).order(order_by).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by ``tolerance``."""
    actual = _to_arrow(result)
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in actual.schema
    ]
    actual, expected = _sort_table(
        actual.cast(pa.schema(tz_naive_fields))
    ), _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for field in actual.schema:
        actual_col = actual[field.name].combine_chunks()
        expected_col = expected[field.name].combine_chunks()
        if not _is_double_type(field.type):
            if not actual_col.equals(expected_col):
                pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
                raise AssertionError(
                    f"{field.name}: {[(a, b) for a, b in pairs if a != b][:3]}"
                )
            continue
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{field.name}: nulls differ"
        if pa.types.is_list(field.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"{field.name}: sizes differ"
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        np.testing.assert_allclose(
            actual_col, expected_col, tolerance, tolerance, err_msg=field.name
        )


def assert_close(actual: Sequence, expected: Sequence, rtol: float) -> None:
    """Assert that values match within relative tolerance ``rtol`` and null positions agree."""
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=rtol
    )


@contextlib.contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes its tasks wrote."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_scratch_bytes(spark: SparkSession) -> int:
    """Return the total size in bytes of all existing scratch tables."""
    folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    return sum(file.stat().st_size for file in folder.rglob("part-*.parquet"))


def measure_disk_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return its shuffle writes plus net scratch table growth, in bytes."""
    bytes_before = measure_scratch_bytes(spark)
    return (
        measure_shuffle_bytes(spark, action)
        + measure_scratch_bytes(spark)
        - bytes_before
    )
