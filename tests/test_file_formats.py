"""Tests for CSV ingestion, CSV export and legacy table migration. All malformed lines are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from keyfold import KeyedTable
from keyfold.cli import main
from keyfold.plans.csv_load import load_csv
from keyfold.sources.csv_files import read_export, read_lines, write_export
from keyfold.sources.dataset import Dataset
from tests.support import make_df, rows, settings, read_table_state


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {number}" * (number % 4) for number in range(400)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = [
            (file.rpartition("/")[2], *rest)
            for file, *rest in rows(read_lines(spark, str(tmp_path)))
        ]
    assert actual == [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]


def test_load_csv_loads_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, table
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'id,name\n1,"Bo, ""Al"""\n2,twice\nx,bad key\n3,"open\n4, spaced \n'
    )
    (input_dir / "b.csv").write_text("ID, Name\r\n002,again\r\n5,\r\n")
    (input_dir / "c.csv").write_text("name,id\n6,6\n")
    quarantine = Dataset(spark, str(tmp_path / "quarantine"))

    load_csv(
        table,
        read_lines(spark, str(input_dir)),
        StructType.fromDDL("id bigint, name string"),
        quarantine,
    )
    assert read_table_state(table) == [(1, 'Bo, "Al"'), (4, " spaced "), (5, None)]
    assert rows(quarantine.read(), "line_no", "reason", "raw_line") == [
        (1, "bad_header", "name,id"),
        (2, "duplicate_key", "002,again"),
        (3, "duplicate_key", "2,twice"),
        (4, "bad_key", "x,bad key"),
        (5, "malformed", '3,"open'),
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        r"\N",
        r"\\N",
        "N",
        '"',
        '""',
        ",",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "#",
        "﻿a",
        "\0",
    ]
    source_df = make_df(
        spark,
        "first string, last string",
        *((first, last) for first in strings for last in strings),
    )
    write_export(source_df, str(tmp_path / "out"))
    assert rows(read_export(spark, str(tmp_path / "out"), source_df.schema)) == rows(
        source_df
    )


def test_read_export_rejects_mismatched_header(spark, tmp_path, items):
    write_export(items((1, "a")), str(tmp_path / "out"))
    with pytest.raises(Py4JJavaError):
        read_export(spark, str(tmp_path / "out"), "id bigint, title string").collect()


def test_legacy_migration_casts_keys_and_skips_leftover_directories(spark, tmp_path):
    legacy_root = tmp_path / "old"
    day = date(2020, 2, 29)
    ddl = "ID int, DAY date, EVENT_TIMESTAMP string"
    make_df(spark, ddl, (1, day, "999"), (2, day, "999")).write.parquet(
        str(legacy_root / "DATA/T/20240101")
    )
    make_df(spark, ddl, (1, day, "999")).write.parquet(
        str(legacy_root / "DATA/T/20240101_1704067200000")
    )
    make_df(spark, f"{ddl}, NOTE string", (2, day, "1000", "added")).write.parquet(
        str(legacy_root / "DATA/T/20240102")
    )
    index_entries = [
        ("1", "2020-02-29", "999", "20240101"),
        ("2", "2020-02-29", "1000", "20240102"),
    ]
    index_df = make_df(
        spark,
        "ID string, DAY string, EVENT_TIMESTAMP string, PARTITION_DATE_FOLDER string",
        *index_entries,
    )
    index_df.write.parquet(str(legacy_root / "INDEX/T"))

    assert (
        main(
            [
                "migrate",
                str(tmp_path / "new"),
                "T",
                str(legacy_root),
                "--keys",
                "ID,DAY",
            ]
        )
        == 0
    )
    table = KeyedTable(spark, str(tmp_path / "new"), "T")
    assert rows(table.snapshot()) == [
        (1, day, None, "20240101"),
        (2, day, "added", "20240102"),
    ]
    assert (table.history().count(), table.history_store.last_stamp()) == (3, 1000)
