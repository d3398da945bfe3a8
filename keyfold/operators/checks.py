"""Pre-write batch validation and reports on primary key violations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when
from pyspark.sql.types import StructType

from keyfold.errors import BatchRefused
from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    WRITE_ID_COL,
    all_not_null,
    columns,
    total,
)

RESERVED_NAMES = (TIMESTAMP_COL, PARTITION_COL, WRITE_ID_COL)


class KeyCounts(NamedTuple):
    """Counts used to validate a batch's primary key."""

    row_count: int = 0
    null_key_rows: int = 0
    repeated_keys: int = 0


def count_keys(
    df: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``KeyCounts`` columns in a single pass, optionally grouped by the ``per`` columns."""
    key_not_null = all_not_null(keys)
    return (
        _rows_per_key(df, [*per, *keys])
        .groupBy(columns(per))
        .agg(
            total("_rows").alias("row_count"),
            total(when(~key_not_null, col("_rows"))).alias("null_key_rows"),
            count_if(key_not_null & (col("_rows") > 1)).alias("repeated_keys"),
        )
    )


def check_keys(counts: KeyCounts) -> None:
    """Reject a batch with nulls in a key column or with duplicate keys, even if the duplicate rows are identical."""
    violations = {}
    if counts.null_key_rows:
        violations["null_key"] = f"Nulls in Primary Key: {counts.null_key_rows} rows"
    if counts.repeated_keys:
        violations["duplicate_key"] = (
            f"Duplicates in Primary Key: {counts.repeated_keys} keys"
        )
    if violations:
        raise BatchRefused(next(iter(violations)), "; ".join(violations.values()))


def check_unique(entries: DataFrame, keys: Sequence[str]) -> None:
    """Reject index entries with duplicate keys (null-safe comparison), which could give a key two live versions."""
    check_keys(
        KeyCounts(repeated_keys=key_uniqueness(entries, keys).first().repeated_keys)
    )


def check_timestamp(timestamp: int, last_timestamp: int | None) -> None:
    """Reject a non-increasing timestamp: a reused one could duplicate rows, an older one could revert later changes."""
    if last_timestamp is not None and timestamp <= last_timestamp:
        raise BatchRefused(
            "stale_stamp",
            f"Stamp {timestamp} does not exceed {last_timestamp}, the greatest in the history",
        )


def check_columns(
    batch_schema: StructType,
    keys: Sequence[str],
    table_schema: StructType | None = None,
) -> None:
    """Reject reserved or duplicate column names, missing key columns and schema drift, ignoring case and order."""
    batch_types = _types_by_name(batch_schema)
    if reserved := [name for name in batch_types if name in RESERVED_NAMES]:
        raise BatchRefused("reserved_column", f"Reserved column names: {reserved}")
    if missing := [key for key in keys if key.lower() not in batch_types]:
        raise BatchRefused("missing_key", f"Key columns are missing: {missing}")
    if len(batch_types) < len(batch_schema.fields):
        raise BatchRefused(
            "schema_drift", f"A column name is used twice: {batch_schema.names}"
        )
    if table_schema is not None and (
        drift := batch_types.items() ^ _types_by_name(table_schema).items()
    ):
        raise BatchRefused(
            "schema_drift", f"Columns differ from the table's: {sorted(drift)}"
        )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more than one row, treating nulls as equal. ``distinct_rows`` is 1 for exact duplicates."""
    return (
        _rows_per_key(df, df.columns)
        .groupBy(columns(keys))
        .agg(F.sum("_rows").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of whether ``keys`` uniquely identify the rows, treating null as a key value."""
    duplicate_key_count = count_if(col("_rows") > 1)
    return _rows_per_key(df, keys).agg(
        total("_rows").alias("row_count"),
        count("*").alias("distinct_keys"),
        duplicate_key_count.alias("repeated_keys"),
        (duplicate_key_count == 0).alias("is_unique"),
    )


def batch_validation_report(
    batches: DataFrame, feed: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the validation result each update batch would get if the batches were upserted in ``batch_id`` order.

    ``batches`` has one row per batch with its timestamp, and ``feed`` contains the rows of all batches.
    """
    counts = count_keys(feed, keys, per=["batch_id"])
    violation = (
        when(col("row_count") == 0, "empty")
        .when(col("null_key_rows") > 0, "null_key")
        .when(col("repeated_keys") > 0, "duplicate_key")
    )
    # Stale timestamps never raise the max, so it is the same over prior violation-free batches as over accepted ones.
    preceding = (
        Window.partitionBy("target_table")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_timestamp = greatest(
        F.max(when(violation.isNull(), col(TIMESTAMP_COL))).over(preceding),
        col("stored_stamp"),
    )
    status = coalesce(
        violation,
        when(col(TIMESTAMP_COL) <= last_timestamp, "stale_stamp"),
        lit("accepted"),
    )
    return (
        batches.join(counts, "batch_id", "left")
        .fillna(0, list(KeyCounts._fields))
        .withColumn("stored_stamp", history.agg(F.max(TIMESTAMP_COL)).scalar())
        .select("batch_id", *KeyCounts._fields, status.alias("verdict"))
    )


def _rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(columns(keys)).agg(count("*").alias("_rows"))


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {
        field.name.lower(): field.dataType.simpleString() for field in schema.fields
    }
