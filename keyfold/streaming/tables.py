"""Streaming jobs that keep a keyed table or an index up to date.

Each micro-batch shuffles only its own rows, and map-side aggregation first reduces a hot key to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, columns
from keyfold.functions.dates import is_date_partition
from keyfold.operators.change_log import ChangeLogSpec, get_latest_changes
from keyfold.operators.index import get_latest_entries
from keyfold.sources.dataset import Dataset
from keyfold.streaming.deciding import REPLACED, for_each_latest_change
from keyfold.streaming.runner import for_each_update
from keyfold.table import KeyedTable


def apply_changes(
    changes_df: DataFrame, spec: ChangeLogSpec, table: KeyedTable
) -> DataStreamWriter:
    """Apply a change log's upserts and deletes to a table, using each key's latest change regardless of arrival order.

    The timestamp and id of that change are stored in ``<root>/ORDER/<name>``, including for deleted keys. This prevents
    a late-arriving change from overwriting a newer row or undoing a delete, even if the stream restarts from scratch.
    """

    def write_batch(latest_df: DataFrame, **marks: Any) -> None:
        updates_df = latest_df.filter(spec.has_mode("update"))
        deletes_df = latest_df.filter(spec.has_mode("delete"))
        table.commit(
            table.stage(updates_df.drop(REPLACED).hint("rebalance")),
            deleted=deletes_df,
            **marks,
        )

    table.create_if_missing(changes_df.schema)
    order_store = table.companion("ORDER")
    if not order_store.exists:
        order_store.replace(
            get_latest_changes(
                table.live().select(columns([*spec.keys, spec.changed_at, spec.id])),
                spec,
            )
        )
    return for_each_latest_change(
        changes_df,
        spec,
        order_store,
        write_batch,
        table.index_store,
        table.history_store,
    )


def maintain_replica_index(
    history_df: DataFrame, keys: Sequence[str], index_store: Dataset
) -> DataStreamWriter:
    """Maintain a replica's index of each key's latest version and ``first_stamp`` from a stream of history rows."""
    entries_df = get_latest_entries(
        history_df.filter(is_date_partition(col(PARTITION_COL))),
        keys,
        first_stamp=F.min(TIMESTAMP_COL),
    )
    return upsert_aggregate(entries_df, keys, index_store)


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], target: Dataset
) -> DataStreamWriter:
    """Upsert the results of a streaming aggregation into a dataset by key."""
    target.create_if_missing(aggregate_df.schema)
    return for_each_update(
        aggregate_df, lambda batch_df: target.update(keys, batch_df), target
    )
