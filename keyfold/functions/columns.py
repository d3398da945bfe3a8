"""Names of the version columns, and expressions over lists of column names."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Version columns added to every history row: the batch timestamp in epoch milliseconds and its date partition.
TIMESTAMP_COL = "event_timestamp"
PARTITION_COL = "partition_date_folder"
# Each write goes to a ``keyfold_write=<id>`` subdirectory, which Spark reads as an extra partition column.
WRITE_ID_COL = "keyfold_write"

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_key_columns(keys: str | Sequence[str]) -> list[str]:
    """Parse key column names from a list or a comma-separated string such as ``"emp_id, work_date"``."""
    names = (
        [part.strip() for part in keys.split(",")]
        if isinstance(keys, str)
        else list(keys)
    )
    if (
        not names
        or not all(names)
        or len({name.lower() for name in names}) < len(names)
    ):
        raise ValueError(
            f"A key needs one or more different column names, got {keys!r}"
        )
    return names


def index_entry_columns(keys: Sequence[str]) -> list[str]:
    """Return the columns of an index entry, which together identify one version of a key."""
    return [*keys, TIMESTAMP_COL, PARTITION_COL]


def with_version_columns(schema: StructType) -> StructType:
    """Return the storage schema: the data columns, made nullable, followed by the timestamp and partition columns."""
    return StructType(
        [
            *schema.toNullable(),
            StructField(TIMESTAMP_COL, LongType()),
            StructField(PARTITION_COL, StringType()),
        ]
    )


def without_version_columns(schema: StructType) -> StructType:
    """Drop the timestamp and partition columns from a storage schema."""
    return StructType(
        [
            field
            for field in schema
            if field.name.lower() not in (TIMESTAMP_COL, PARTITION_COL)
        ]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Select schema fields by case-insensitive name, in the order of ``names``."""
    return StructType(
        [
            field
            for name in names
            for field in schema
            if field.name.lower() == name.lower()
        ]
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Apply ``quoted_col`` to each name."""
    return [quoted_col(name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine all conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(quoted_col(name).isNotNull() for name in names)


def max_aggregates(names: Iterable[str]) -> list[Column]:
    """Build aggregates that resolve conflicting rows deterministically using each column's maximum non-null value."""
    return [F.max(quoted_col(name)).alias(name) for name in names]


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)


def serialize_row(names: Iterable[str]) -> Column:
    """Serialize the named columns to JSON, distinguishing null from empty at any nesting depth."""
    return to_json(struct(*columns(names)), _LOSSLESS_JSON)


def row_digest(names: Iterable[str]) -> Column:
    """Return the 32-byte SHA-256 digest of ``serialize_row``, used to compare wide rows."""
    return unhex(sha2(serialize_row(names), 256))


def fingerprint(*values: Column) -> Column:
    """Compute a fast 128-bit hash of non-null values, as a struct of ``low`` and ``high``."""
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("low", "high"))
    )


def comparable_row(schema: StructType, names: Iterable[str]) -> Column:
    """Combine the named columns into a struct that supports null-safe comparison and ordering.

    Spark cannot compare maps, so columns that contain one are serialized to JSON.
    """
    fields = [
        (
            serialize_row([name])
            if "map<" in schema[name].dataType.simpleString()
            else quoted_col(name)
        )
        for name in names
    ]
    return struct(
        *(field.alias(f"field_{index}") for index, field in enumerate(fields))
    )
