import csv
import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources import scratch
from reelrank.sources.csv_files import read_csv, write_csv
from reelrank.sources.filesystem import count_sequential_paths
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.lines import MOVIE_LINES, RATING_LINES, USER_LINES
from reelrank.sources.tables import constant_table, read_table
from tests.support import collect_tuples

# Synthetic strings that commonly break CSV quoting and parsing.
EDGE_CASE_TEXTS = [
    "a\rb",
    "a\r\nb",
    "\n",
    " a ",
    "\\",
    '\\"',
    '"',
    '""',
    "﻿a",
    "a\0b",
    "#a",
    "NULL",
]


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL("id long, text string")


@pytest.mark.parametrize(
    "line_format",
    [RATING_LINES, MOVIE_LINES, USER_LINES],
    ids=lambda fmt: fmt.file_name,
)
def test_line_is_valid_iff_it_has_no_validation_error(spark, line_format):
    parts = itertools.product(["", "1", "1::", ":", "\n"], repeat=6)
    lines_df = constant_table(
        spark, [[line] for line in {"".join(p) for p in parts}], "line string"
    )
    validation_df = lines_df.select(
        line_format.is_valid(), line_format.fault().isNull()
    ).distinct()
    assert collect_tuples(validation_df) == [(False, False), (True, True)]


def test_csv_round_trip_preserves_text_across_part_files(spark, schema, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "x" * 200_000, None]))
    write_csv(constant_table(spark, rows, schema).repartition(3), str(tmp_path / "out"))
    assert collect_tuples(read_csv(spark, str(tmp_path / "out"), schema)) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_columns_are_resolved_by_name(spark, schema, tmp_path, line_end):
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        rows = [(text, "unused", key) for key, text in enumerate(EDGE_CASE_TEXTS)]
        csv.writer(file, lineterminator=line_end).writerows(
            [("text", "extra", "movieId"), *rows]
        )
    loaded_df = read_csv(
        spark, str(tmp_path / "in.csv"), schema, renames={"movieId": "id"}
    )
    assert collect_tuples(loaded_df) == list(enumerate(EDGE_CASE_TEXTS))


def test_read_csv_allows_missing_columns_unless_required(spark, schema, tmp_path):
    (tmp_path / "in.csv").write_text("id\n1\n")
    assert collect_tuples(read_csv(spark, str(tmp_path / "in.csv"), schema)) == [
        (1, None)
    ]
    with pytest.raises(ValueError, match="required columns: text"):
        read_csv(spark, str(tmp_path / "in.csv"), schema, required=["id", "text"])


def test_read_csv_parses_python_and_java_nan_and_infinity(spark, tmp_path):
    (tmp_path / "in.csv").write_text("x\nnan\nNaN\ninf\n-inf\n-Infinity\n")
    loaded_df = read_csv(spark, str(tmp_path / "in.csv"), StructType.fromDDL("x float"))
    assert [str(row.x) for row in loaded_df.collect()] == [
        "nan",
        "nan",
        "inf",
        "-inf",
        "-inf",
    ]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"movie_id": [1], "name": ["A"]}), tmp_path / "movies.parquet"
    )
    with pytest.raises(ValueError, match="required columns: genres, title"):
        read_table(spark, str(tmp_path), "movies")


def test_read_table_raises_on_empty_directory_from_failed_write(spark, tmp_path):
    (tmp_path / "movies.parquet").mkdir()
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "movies")


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_changes=2)
    expected = {}
    assert not table.exists() and collect_tuples(table.read()) == []
    for step in range(6):
        rows = {
            step: f"first {step}",
            step // 2: None if step == 3 else f"again {step}",
        }
        table.upsert(constant_table(spark, rows.items(), schema))
        expected |= rows
        assert collect_tuples(table.read()) == sorted(expected.items())
        assert len(table.live_paths()) <= 3
    assert len(list(tmp_path.glob("*/kind=snapshot"))) > 1


def test_small_upserts_never_rewrite_a_large_table(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], max_changes=2)
    table.replace(spark.range(20_000).selectExpr("id", "md5(string(id)) AS text"))
    for step in range(7):
        table.upsert(constant_table(spark, [(step % 5, str(step))], schema))
    assert (
        len(list(tmp_path.glob("*/kind=snapshot"))) == 1
        and len(table.live_paths()) <= 3
    )
    assert collect_tuples(table.read().where("id < 5")) == list(enumerate("56234"))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 1000])
def test_count_sequential_paths_uses_logarithmic_lookups(spark, tmp_path, count):
    for index in range(count):
        (tmp_path / str(index)).touch()
    lookups = []

    def get_path(index: int) -> str:
        lookups.append(index)
        return f"{tmp_path}/{index}"

    assert (
        count_sequential_paths(spark, get_path) == count
        and len(lookups) <= 2 * count.bit_length() + 1
    )


def test_read_ignores_uncommitted_upsert(spark, schema, tmp_path):
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.upsert(constant_table(spark, [(1, "kept")], schema))
    table.upsert(constant_table(spark, [(1, "cut short")], schema))
    next(tmp_path.glob("*/kind=changes/_SUCCESS")).unlink()
    table.upsert(constant_table(spark, [(2, "later")], schema))
    assert collect_tuples(table.read()) == [(1, "kept"), (2, "later")]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    outer_df = scratch.materialize(spark.range(3), "outer")
    with scratch.scratch_scope(spark):
        inner_df = scratch.materialize(spark.range(3), "inner")
        inner_file = Path(inner_df.inputFiles()[0].removeprefix("file://"))
        assert inner_file.exists() and inner_file.is_relative_to(checkpoint_dir)
    assert not inner_file.exists()
    assert outer_df.agg(F.sum("id")).first()[0] == 3


def test_cluster_requires_configured_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
