"""End-to-end tests for the command-line interface."""

import pytest

from keyfold import KeyedTable
from keyfold.cli import main
from keyfold.workforce.catalog import JOBS
from tests.support import reopen_table, rows, read_table_state


@pytest.fixture
def run(table):
    """Provide a function that runs a CLI command on ``table`` and returns its exit code."""
    return lambda command, *args: main(
        [command, table.root, table.name, *map(str, args)]
    )


@pytest.fixture
def csv(tmp_path):
    """Provide a function that writes a CSV batch and returns the CLI arguments to read it."""

    def write_batch(*lines):
        (tmp_path / "batch.csv").write_text("\n".join(["id,name", *lines]))
        return [
            tmp_path / "batch.csv",
            "--format",
            "csv",
            "--schema",
            "id bigint, name string",
        ]

    return write_batch


def test_load_modify_compact_and_query_table(spark, tmp_path, run, csv, ids):
    ids(2).write.parquet(str(tmp_path / "keys"))
    assert run("upsert", *csv("1,a", "2,b", '3,"c ""3"""'), "--keys", "id") == 0
    assert run("delete", tmp_path / "keys") == 0
    assert run("append", *csv("9,x")) == 0
    assert run("audit", "--output", tmp_path / "audit") == 0
    assert run("merge-files") == run("compact") == run("rebuild-index") == 0
    assert (
        run("read", "--sql", "SELECT id, name FROM items", "--output", tmp_path / "out")
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "audit")), "id", "finding") == [
        (9, "unstamped")
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, "a"), (3, 'c "3"')]


def test_export_round_trip_is_lossless(spark, tmp_path, table, items, run):
    table.upsert(items((1, None), (2, ""), (3, "two\nlines"), (-4, r"\N")))
    assert run("export", tmp_path / "out") == 0
    source_args = [
        str(tmp_path / "out"),
        "--format",
        "export",
        "--schema",
        "id bigint, name string",
    ]
    assert main(["upsert", table.root, "copy", *source_args, "--keys", "id"]) == 0
    assert read_table_state(KeyedTable(spark, table.root, "copy")) == read_table_state(
        table
    )


def test_load_csv_parses_signed_numbers_and_stored_lists_all_rows(
    tmp_path, table, run, capsys
):
    (tmp_path / "hours.csv").write_text("id,hours\n1,-1.50\n-2,+8\n3,--1\n")
    assert (
        run(
            "load-csv",
            tmp_path / "hours.csv",
            "--schema",
            "id bigint, hours decimal(5,2)",
            "--keys",
            "id",
        )
        == 0
    )
    assert "bad_value" in capsys.readouterr().out
    assert rows(reopen_table(table).snapshot(), "id", "hours") == [(-2, 8), (1, -1.5)]
    assert run("keep-versions", 1) == run("batches") == run("stored") == 0
    assert capsys.readouterr().out.count(" live|") == 2


def test_restores_listed_version(table, items, run, capsys):
    table.upsert(items((1, "right")))
    table.upsert(items((1, "wrong")))
    run("versions")
    assert run("restore", capsys.readouterr().out.split()[-2]) == 0
    assert read_table_state(table) == [(1, "right")]


def test_rejected_batch_returns_dedicated_exit_code(run, csv, capsys):
    assert run("upsert", *csv("1,a", "1,b"), "--keys", "id") == 3
    assert "Duplicates in Primary Key" in capsys.readouterr().err


def test_fails_on_missing_table_or_schema(run, csv):
    assert run("read") == 1
    assert run("upsert", *csv("1,a")[:3], "--keys", "id") == 1


def test_runs_workforce_job_by_name(spark, sample_dir, capsys):
    assert main(["job", "snapshot_max_key", sample_dir]) == 0
    assert "max_emp_id" in capsys.readouterr().out


def test_lists_all_jobs_with_summaries(capsys):
    assert main(["jobs"]) == 0
    job_summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_summaries.keys() == JOBS.keys()
    assert all(summary.endswith(".") for summary in job_summaries.values())
