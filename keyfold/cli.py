"""Command-line interface with one command per table operation, plus the built-in workforce jobs.

The exit status is 0 on success, 3 if a batch was rejected and 1 for any other library error.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfold.errors import BatchRefused, KeyfoldError
from keyfold.functions.columns import PARTITION_COL
from keyfold.operators.audit import find_integrity_issues, classify_stored_rows
from keyfold.plans.batch_log import BatchLog
from keyfold.plans.csv_load import load_csv
from keyfold.plans.recovery import rebuild_index, restore_version
from keyfold.plans.retention import merge_small_files
from keyfold.session import build_session
from keyfold.sources.csv_files import read_export, read_lines, write_export
from keyfold.sources.legacy import read_legacy_table
from keyfold.sources.scratch import clear_scratch
from keyfold.table import KeyedTable
from keyfold.workforce.catalog import JOBS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        _print_lines(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in sorted(JOBS.items())
        )
        return 0
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        result = args.run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show()
    except KeyfoldError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 3 if isinstance(error, BatchRefused) else 1
    finally:
        clear_scratch(spark)
    return 0


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Insert or replace the rows of a batch."""
    row_count = _table(spark, args).upsert(
        _read_source(spark, args), args.stamp, args.folder
    )
    print(f"{row_count} rows upserted")


def _delete(spark: SparkSession, args: Arguments) -> None:
    """Delete the rows whose keys appear in a batch."""
    _table(spark, args).delete(_read_source(spark, args))


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a batch to the history without making it live."""
    _table(spark, args).append(_read_source(spark, args), args.folder)


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert the valid records from CSV files and list the quarantined lines."""
    table = _table(spark, args)
    quarantine = table.companion("QUARANTINE")
    load_csv(
        table,
        read_lines(spark, args.source),
        StructType.fromDDL(args.schema),
        quarantine,
    )
    return quarantine.read()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the current snapshot as CSV files that can be reloaded losslessly with --format export."""
    write_export(_table(spark, args).snapshot().drop(PARTITION_COL), args.target)


def _stored(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show every history row with its key's index entry, plus any dangling index entries."""
    table = _table(spark, args)
    return classify_stored_rows(table.history(), table.index(), table.keys)


def _show_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the outcome of each batch in the table's queue."""
    return BatchLog(_table(spark, args)).read()


def _set_version_retention(spark: SparkSession, args: Arguments) -> None:
    """Set the number of table versions to retain."""
    _table(spark, args).keep_versions(args.count)


def _read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the current snapshot, or run a SQL query against a view named after the table."""
    view = _table(spark, args).publish(args.table)
    return spark.sql(args.sql) if args.sql else view


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Drop the rows that aren't live, and list the paths that can now be removed."""
    _print_lines(_table(spark, args).compact(args.folders, args.min_stale_share))


def _merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge the history's small files, and list the paths that can now be removed."""
    _print_lines(merge_small_files(_table(spark, args).history_store))


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List inconsistencies between the history and the index."""
    table = _table(spark, args)
    return find_integrity_issues(table.history(), table.index(), table.keys)


def _list_versions(spark: SparkSession, args: Arguments) -> None:
    """List the versions that can still be restored."""
    _print_lines(_table(spark, args).versions())


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Roll back all upserts and deletes made after a version."""
    restore_version(_table(spark, args), args.version)


def _rebuild_index(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a lost index from the latest version of each key."""
    rebuild_index(_table(spark, args))


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Migrate a table from the legacy untyped layout."""
    _table(spark, args).load(*read_legacy_table(spark, args.old_root, args.table))


def _run_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the workforce jobs."""
    return JOBS[args.name](spark, args.data_dir)


def _table(spark: SparkSession, args: Arguments) -> KeyedTable:
    return KeyedTable(spark, args.root, args.table, args.keys)


def _read_source(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.format == "table":
        return spark.table(args.source)
    if args.format in ("csv", "export", "json") and not args.schema:
        raise KeyfoldError(
            f"Give the --schema of {args.format} files; guessed types would differ between batches"
        )
    if args.format == "export":
        return read_export(spark, args.source, args.schema)
    strict_options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    }
    return spark.read.load(args.source, args.format, args.schema, **strict_options)


def _print_lines(lines: Iterable[object]) -> None:
    for line in lines:
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    table, source, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    table.add_argument("root", help="the folder that holds DATA and INDEX")
    table.add_argument("table", help="the table's name")
    table.add_argument(
        "--keys", help="comma-separated key columns; needed only to create the table"
    )
    source.add_argument(
        "source", help="the path of the batch, or its name with --format table"
    )
    source.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv", "export", "json", "table"],
    )
    source.add_argument(
        "--schema",
        help="the columns of CSV or JSON files, such as 'id bigint, name string'",
    )
    output.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )

    parser = argparse.ArgumentParser(prog="keyfold", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(run),
            description=inspect.getdoc(run),
            parents=parents,
        )
        subparser.set_defaults(run=run)
        return subparser

    upsert = add_command("upsert", _upsert, table, source)
    upsert.add_argument(
        "--stamp",
        type=int,
        help="the batch's epoch milliseconds; by default the present",
    )
    upsert.add_argument(
        "--folder", help="its date folder; by default the stamp's UTC day"
    )
    add_command("delete", _delete, table, source)
    add_command("append", _append, table, source).add_argument(
        "--folder", help="the date folder; by default today's"
    )
    add_command("read", _read, table, output).add_argument(
        "--sql", help="a query on the table"
    )
    load = add_command("load-csv", _load_csv, table, output)
    load.add_argument("source", help="the folder with the delivered files")
    load.add_argument(
        "--schema",
        required=True,
        help="their columns, such as 'id bigint, name string'",
    )
    add_command("export", _export, table).add_argument(
        "target", help="a new folder for the files"
    )
    add_command("stored", _stored, table, output)
    add_command("batches", _show_batches, table, output)
    add_command("keep-versions", _set_version_retention, table).add_argument(
        "count", type=int
    )
    compact = add_command("compact", _compact, table)
    compact.add_argument(
        "--folders", nargs="+", help="the date folders to compact; by default all"
    )
    compact.add_argument(
        "--min-stale-share",
        type=float,
        default=0.0,
        help="spare folders with no more stale rows",
    )
    add_command("merge-files", _merge_files, table)
    add_command("audit", _audit, table, output)
    add_command("versions", _list_versions, table)
    add_command("restore", _restore, table).add_argument("version", type=int)
    add_command("rebuild-index", _rebuild_index, table)
    add_command("migrate", _migrate, table).add_argument(
        "old_root", help="the folder with the old DATA and INDEX"
    )
    subparsers.add_parser(
        "jobs", help="List the workforce jobs and what they do."
    ).set_defaults(run=None)
    job = add_command("job", _run_job, output)
    job.add_argument(
        "name",
        choices=sorted(JOBS),
        metavar="name",
        help="a name from the list of 'jobs'",
    )
    job.add_argument("data_dir", help="the folder with the workforce tables")
    return parser
