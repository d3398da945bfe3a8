"""Migrate a table to corrected key values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    quoted_col,
    columns,
    index_entry_columns,
)
from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import get_live_entries
from keyfold.sources.dataset import Dataset
from keyfold.sources.scratch import materialize, release
from keyfold.table import KeyedTable


def rekey(
    table: KeyedTable,
    corrections: Mapping[str, Column],
    target: KeyedTable,
    quarantine: Dataset,
) -> None:
    """Create ``target`` from a table's live keys, applying corrections to key columns. The source is unchanged.

    If corrected keys collide, the latest timestamp wins, then the smallest original key. The winner's full history is
    copied, and the live rows of the other keys are quarantined. Deleted keys are not copied. Original values are
    preserved as ``old_<column>``.
    """
    keys = table.keys
    if invalid_cols := corrections.keys() - set(keys):
        raise ValueError(f"Not key columns of {table.name}: {sorted(invalid_cols)}")

    def apply_corrections(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {**{f"old_{key}": quoted_col(key) for key in corrections}, **corrections}
        )

    live_entries = materialize(get_live_entries(table.history(), table.index(), keys))
    new_key = struct(
        *(corrections.get(key, quoted_col(key)).alias(key) for key in keys)
    )
    # Bitwise NOT reverses the timestamp order, so a single min() picks the latest timestamp and breaks ties by key.
    best_entry = F.min(
        struct(
            bitwise_not(TIMESTAMP_COL).alias("_age"),
            *columns(keys),
            TIMESTAMP_COL,
            PARTITION_COL,
        )
    ).alias("_best")
    retained_entries = materialize(
        live_entries.groupBy(new_key).agg(best_entry).select("_best.*").drop("_age")
    )
    quarantine.replace(
        apply_corrections(
            table.fetch(
                live_entries.join(
                    retained_entries, index_entry_columns(keys), "left_anti"
                )
            )
        )
    )
    target.load(
        apply_corrections(lookup(table.history(), retained_entries, keys, "left_semi")),
        apply_corrections(retained_entries),
    )
    release(live_entries, retained_entries)
