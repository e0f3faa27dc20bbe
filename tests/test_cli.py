import pyarrow.parquet as pq
import pytest

from reelrank import cli
from tests.support import collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(spark, cli.build_parser().parse_args(map(str, args)))


@pytest.mark.parametrize("job", list(cli.discover_jobs()))
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__, "--help"])
    assert "--save" in capsys.readouterr().out


def test_raw_files_can_be_imported_and_explored(run, tmp_path):
    # Synthetic input files with one malformed rating line.
    raw_files = {
        "ratings": "1::1::5::10\n2::1::4::20\n2::2::1::30\nbroken\n",
        "movies": "1::Café (1990)::Saga\r\n2::Other (2000)::Saga|Farce\r\n",
        "raters": "1::F::25::20::00501\n2::M::1::0::10001\n",
    }
    data_dir = tmp_path / "data"
    report_dir = tmp_path / "report"
    summary_dir = tmp_path / "facts"
    for table, text in raw_files.items():
        (tmp_path / table).write_bytes(text.encode("latin-1"))
        run(
            "import_file",
            "--data-dir",
            data_dir,
            "--table",
            table,
            "--path",
            tmp_path / table,
        )
    run(
        "exploration_report",
        "--data-dir",
        data_dir,
        "--output-dir",
        report_dir,
        "--save",
        summary_dir,
    )

    assert pq.read_table(data_dir / "ratings_rejected.parquet")["line"].to_pylist() == [
        "broken"
    ]
    assert collect_tuples(pq.read_table(summary_dir)) == [
        (2, 2, 3, 1990, 2000, 10 / 3, 2, 2, 1, 2, "Saga|Farce", "Saga|Farce")
    ]
    top_movies = pq.read_table(report_dir / "top_movies_by_count.parquet")
    assert collect_tuples(top_movies)[0] == (1, 1, "Café (1990)", 2, 4.5)
    users = pq.read_table(report_dir / "user_demographic_counts.parquet")
    assert set(users["occupation_name"].to_pylist()) == {None, "other", "writer"}


def test_csv_headers_can_be_renamed_on_import(run, tmp_path):
    (tmp_path / "links.csv").write_bytes(
        b"movieId,other,providerId\r\n1,007,5\r\n2,008,\r\n"
    )
    source_args = ["--table", "movie_links", "--path", tmp_path / "links.csv"]
    rename_args = ["--rename", "movieId=movie_id", "providerId=provider_id"]
    run("import_file", "--data-dir", tmp_path, *source_args, *rename_args)
    links = pq.read_table(tmp_path / "movie_links.parquet")
    assert collect_tuples(links) == [(1, None, 5), (2, None, None)]


def test_parses_typed_list_options_and_prints_results(run, awkward_dir, capsys):
    run("fusion_constant_sweep", "--data-dir", awkward_dir, "--constants", "3", "777")
    stdout = capsys.readouterr().out
    assert "ndcg_at_10" in stdout and " 777|" in stdout


def test_rejects_existing_save_path_before_running_job(run, tmp_path):
    with pytest.raises(FileExistsError):
        run("null_audit", "--data-dir", tmp_path / "missing", "--save", tmp_path)


@pytest.mark.parametrize("job", ["stream_movie_stats"])
def test_job_that_writes_requires_output_dir(run, awkward_dir, capsys, job):
    with pytest.raises(SystemExit):
        run(job, "--data-dir", awkward_dir)
    assert "required: --output-dir" in capsys.readouterr().err
