"""Tests for idempotency and crash recovery of jobs that modify stored tables."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.plans import enrichment, enrichment_sql, ingestion
from reelrank.sources.csv_files import append_csv, write_csv
from reelrank.sources.lines import write_rating_folder
from reelrank.sources.tables import read_table, table_path, write_table
from tests.support import run_sql, collect_tuples


def snapshot_files(directory) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.mark.parametrize(
    "job", [ingestion.merge_rating_feed, ingestion.merge_movie_delivery]
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run = collect_tuples(job(spark, awkward_dir, str(tmp_path)))
    snapshot = snapshot_files(tmp_path)
    second_run = collect_tuples(job(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]
    assert snapshot_files(tmp_path) == snapshot


def test_reload_replaces_table_and_keeps_backup(spark, awkward_dir, tmp_path):
    first_run = collect_tuples(
        ingestion.load_user_lines(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_tuples(ingestion.load_user_lines(spark, awkward_dir, str(tmp_path)))
        == first_run
    )
    (backup_path,) = tmp_path.glob("_replaced/loaded_users.parquet-*")
    assert collect_tuples(pq.read_table(backup_path)) == first_run


def inject_task_failure(df):
    """Return a single-partition DataFrame whose task fails after processing the first row."""
    return df.coalesce(1).where(
        F.assert_true(F.monotonically_increasing_id() < 1).isNull()
    )


@pytest.mark.parametrize("write", [write_table, write_csv, write_rating_folder])
def test_failed_overwrite_preserves_previous_output(
    spark, awkward_dir, tmp_path, write
):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    output_dir = tmp_path / "output"
    write(ratings_df, str(output_dir))
    snapshot = snapshot_files(output_dir)
    with pytest.raises(Exception, match="is not true"):
        write(inject_task_failure(ratings_df), str(output_dir))
    assert snapshot_files(output_dir) == snapshot


def test_enrichment_resumes_after_write_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    writers = iter(
        [append_csv, lambda df, path: append_csv(inject_task_failure(df), path)]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(enrichment, "append_csv", lambda *args: next(writers)(*args))
        enrichment.enrich_movies(spark, awkward_dir, str(tmp_path / "stopped"))
    committed_files = {
        path: data
        for path, data in snapshot_files(tmp_path).items()
        if path.suffix == ".csv"
    }
    resumed, expected = (
        collect_tuples(
            enrichment.finish_enrichment(spark, awkward_dir, str(tmp_path / name))
        )
        for name in ("stopped", "undisturbed")
    )
    assert (
        resumed == expected
        and committed_files
        and committed_files.items() <= snapshot_files(tmp_path).items()
    )


def test_enrichment_is_idempotent(spark, awkward_dir, tmp_path, caplog):
    counters = run_sql(awkward_dir, enrichment_sql.ENRICHMENT_COUNTERS)
    [(processed, skipped, failed, total)] = collect_tuples(counters)
    with caplog.at_level(logging.INFO, "reelrank"):
        assert (
            enrichment.enrich_movies(spark, awkward_dir, str(tmp_path)).count()
            == processed
            > 0
        )
        assert enrichment.enrich_movies(spark, awkward_dir, str(tmp_path)).count() == 0
    assert (
        f"{processed} processed, {skipped} skipped, {failed} failed, {total} in"
        in caplog.text
    )
    assert f"0 processed, {skipped + processed} skipped, {failed} failed" in caplog.text
    failure_log = pq.read_table(
        next((tmp_path / enrichment.METADATA_FILE).glob("_failures/*"))
    )
    assert collect_tuples(failure_log) == collect_tuples(
        run_sql(awkward_dir, enrichment_sql.RETRY_LIST)
    )


def test_enrichment_ignores_uncommitted_files(spark, awkward_dir, tmp_path):
    expected = collect_tuples(
        enrichment.finish_enrichment(spark, awkward_dir, str(tmp_path))
    )
    # Simulate a crash before job commit by moving each part file back to a task staging directory.
    for part_file in list((tmp_path / enrichment.METADATA_FILE).glob("batch-*/part-*")):
        staging_dir = (
            part_file.parent / "_temporary" / "0" / "task_202501010000_0001_m_000000"
        )
        staging_dir.mkdir(parents=True, exist_ok=True)
        part_file.rename(staging_dir / part_file.name)
    assert (
        collect_tuples(enrichment.finish_enrichment(spark, awkward_dir, str(tmp_path)))
        == expected
    )


def test_enrichment_applies_max_actors_to_new_file(spark, awkward_dir, tmp_path):
    table_names = ("movies", "movie_links", "metadata_responses")
    input_paths = (table_path(awkward_dir, name) for name in table_names)
    added_df = enrichment.enrich_metadata_file(
        spark, *input_paths, str(tmp_path / "new.csv"), max_actors=2
    )
    assert added_df.where("movie_id = 1").first().actors == "Actor é 0|Actor é 1"
