"""Load incoming CSV files into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keyfold.sources.csv_files import check_records, find_invalid_headers
from keyfold.sources.dataset import Dataset
from keyfold.sources.scratch import release
from keyfold.table import KeyedTable


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the lines that failed ``check_records``, with their location and rejection reason."""
    return records.filter(col("reason").isNotNull()).drop("record")


def load_csv(
    table: KeyedTable,
    lines: DataFrame,
    schema: StructType,
    quarantine: Dataset,
    timestamp: int | None = None,
    partition: str | None = None,
    signed: bool = True,
) -> None:
    """Upsert the valid CSV records from ``read_lines`` output as one batch, and quarantine the invalid ones.

    If a file's header doesn't match the columns of ``schema``, the whole file is rejected and its header quarantined.
    """
    records = check_records(lines, schema, table.keys, signed)
    quarantine.replace(
        get_rejected_lines(records).unionByName(find_invalid_headers(lines, schema))
    )
    table.commit(
        table.stage(
            records.filter(col("reason").isNull()).select("record.*"),
            timestamp,
            partition,
        )
    )
    release(records)
