"""Persistent log of each batch's effect on a table, used to resume processing in later runs."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from keyfold.operators.checks import KeyCounts
from keyfold.operators.index import upsert_entries
from keyfold.table import KeyedTable

_COLUMNS = (
    "batch_id bigint, batch_mode string, verdict string, message string, row_count bigint, null_key_rows bigint, "
    "repeated_keys bigint, keys_added bigint, keys_replaced bigint, keys_removed bigint, history_rows bigint"
)
# Flush threshold. Until it is reached, new entries are buffered in the log's commit metadata, which needs no Spark job.
_RECENT_LINES = 64


class BatchLogEntry(NamedTuple):
    """Log entry for one batch. The last four metrics are null unless the run measured them."""

    batch_id: int
    batch_mode: str
    verdict: str
    message: str
    row_count: int
    null_key_rows: int
    repeated_keys: int
    keys_added: int | None = None
    keys_replaced: int | None = None
    keys_removed: int | None = None
    history_rows: int | None = None

    @property
    def is_final(self) -> bool:
        """Whether the batch was applied or rejected. Skipped and empty batches can still be retried."""
        return self.verdict not in ("skipped", "empty")

    @property
    def counts(self) -> KeyCounts:
        return KeyCounts(self.row_count, self.null_key_rows, self.repeated_keys)


class BatchLog:
    """Batch log stored in ``<root>/LOG/<table>``, which survives the loss or rebuild of the index.

    An applied batch's entry is first committed as table metadata together with the change itself, then copied here.
    If a run is interrupted in between, the next run recovers the entry from the metadata, so no batch is applied twice.
    """

    def __init__(self, table: KeyedTable):
        self._table = table
        self._store = table.companion("LOG")

    @property
    def last_applied(self) -> int | None:
        """The ID of the latest batch applied to the table."""
        return self._store.mark("last_applied")

    @staticmethod
    def marks(entry: BatchLogEntry) -> dict[str, Any]:
        """Return the metadata that the table must commit together with a batch's changes."""
        return {"applied_batch": entry}

    def catch_up(self) -> None:
        """Recover any entry that an interrupted run committed to the table but did not ``add`` to the log."""
        marks = (
            store.mark("applied_batch")
            for store in (self._table.index_store, self._table.history_store)
        )
        for entry in sorted(BatchLogEntry(*mark) for mark in marks if mark):
            if self.last_applied is None or entry.batch_id > self.last_applied:
                self.add(entry)

    def add(self, entry: BatchLogEntry) -> None:
        """Upsert a log entry by batch ID."""
        self._store.create_if_missing(StructType.fromDDL(_COLUMNS))
        recent = [
            *(other for other in self._recent() if other.batch_id != entry.batch_id),
            entry,
        ]
        last_applied = (
            entry.batch_id if entry.verdict == "accepted" else self.last_applied
        )
        self._store.set_marks(recent=recent, last_applied=last_applied)
        if len(recent) >= _RECENT_LINES:
            self._store.update(
                ["batch_id"], self._as_rows(recent), recent=[], has_rows=True
            )

    def lines_of(self, schedule: DataFrame) -> dict[int, BatchLogEntry]:
        """Return the scheduled batches' log entries by batch ID. May include buffered entries of other batches."""
        flushed = (
            self._store.read().join(schedule, "batch_id", "left_semi")
            if self._store.mark("has_rows")
            else None
        )
        return {
            entry[0]: BatchLogEntry(*entry)
            for entry in [*(flushed.collect() if flushed else []), *self._recent()]
        }

    def read(self) -> DataFrame:
        """Return one row per batch, with the fields of ``BatchLogEntry`` as columns."""
        recent = self._as_rows(self._recent())
        return (
            upsert_entries(self._store.read(), recent, ["batch_id"])
            if self._store.exists
            else recent
        )

    def _recent(self) -> list[BatchLogEntry]:
        return [BatchLogEntry(*entry) for entry in self._store.mark("recent", [])]

    def _as_rows(self, entries: list[BatchLogEntry]) -> DataFrame:
        entries_json = lit(json.dumps([entry._asdict() for entry in entries]))
        one_row = self._table.spark.range(1, numPartitions=1)
        return one_row.select(
            inline(from_json(entries_json, ArrayType(StructType.fromDDL(_COLUMNS))))
        )
