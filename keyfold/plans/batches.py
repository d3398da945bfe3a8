"""Apply a queue of pending batches in arrival order. See ``schedule`` for the input format."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from keyfold.errors import BatchRefused
from keyfold.functions.columns import columns
from keyfold.operators.checks import check_keys
from keyfold.operators.index import index_entries, replay_on_index
from keyfold.operators.screening import among
from keyfold.plans.batch_log import BatchLog, BatchLogEntry
from keyfold.plans.schedule import (
    Batch,
    BatchOutcome,
    try_apply_batch,
    is_accepted,
    read_schedule,
    stamp_feed,
)
from keyfold.sources.dataset import Dataset
from keyfold.table import KeyedTable


class TableRunResult(NamedTuple):
    """The outcome of each batch, and the obsolete files from earlier runs that the table's owner still has to delete."""

    outcomes: list[BatchOutcome]
    paths_left: list[str]


def apply_batches(
    table: KeyedTable,
    schedule: DataFrame,
    feeds: Mapping[str, DataFrame],
    measure: bool = False,
) -> list[BatchOutcome]:
    """Apply batches sequentially, each in its own commit, continuing after any rejected batch.

    ``feeds`` maps each mode to be applied (``update``, ``delete`` or ``append``) to its feed. Each batch filters its
    feed on ``batch_id``, so large feeds should be partitioned by batch.

    Outcomes are written to the table's ``BatchLog``, with changed-key counts if ``measure`` is set. The whole queue can
    safely be replayed: applied batches are reported as ``seen_before``, and rejected ones keep their verdict. A batch
    first submitted after a later one was applied is rejected as ``passed_over``, since it could undo the later batch.
    """
    return list(iter_apply_batches(table, schedule, feeds, measure))


def iter_apply_batches(
    table: KeyedTable,
    schedule: DataFrame,
    feeds: Mapping[str, DataFrame],
    measure: bool = False,
) -> Iterator[BatchOutcome]:
    """Like ``apply_batches``, but apply each batch lazily as its outcome is requested, so callers can stop early."""
    if "update" in feeds:
        table.create_if_missing(feeds["update"].drop("batch_id").schema)
    runner = _BatchRunner(table, feeds, measure)
    log_entries = runner.log.lines_of(schedule)
    final_entries = {
        batch_id: entry for batch_id, entry in log_entries.items() if entry.is_final
    }
    handlers = dict.fromkeys(
        feeds.keys() & {"update", "delete", "append"}, runner.apply
    )
    for batch in read_schedule(
        schedule,
        feeds,
        table.keys,
        {id: entry.counts for id, entry in final_entries.items()},
    ):
        if entry := final_entries.get(batch.batch_id):
            yield BatchOutcome(
                batch,
                "seen_before" if entry.verdict == "accepted" else entry.verdict,
                entry.message,
            )
            continue
        outcome = try_apply_batch(batch, handlers)
        previous_entry = log_entries.get(batch.batch_id)
        if outcome.verdict not in (
            "accepted",
            previous_entry and previous_entry.verdict,
        ):
            runner.log.add(runner.line(outcome))
        yield outcome


def run_table_lifecycle(
    table: KeyedTable, schedule: DataFrame, feeds: Mapping[str, DataFrame], view: str
) -> TableRunResult:
    """Apply pending batches, compact the history and publish the table's current state as a view."""
    result = TableRunResult(apply_batches(table, schedule, feeds), table.compact())
    table.publish(view)
    return result


def maintain_index(
    index: Dataset,
    keys: Sequence[str],
    schedule: DataFrame,
    feeds: Mapping[str, DataFrame],
) -> list[BatchOutcome]:
    """Apply ``update`` and ``delete`` batches in one commit to an index whose rows are stored externally.

    Late updates are accepted, and the latest timestamp wins for each key. Deletes leave no tombstone, so any later
    update reinserts the key. Entries with a null key column are dropped.
    """
    checks = {
        "update": lambda batch: check_keys(batch.counts),
        "delete": lambda batch: None,
    }
    outcomes = [
        try_apply_batch(batch, checks) for batch in read_schedule(schedule, feeds, keys)
    ]
    updates, deletes = (
        feeds[mode].filter(is_accepted(outcomes, mode)) for mode in ("update", "delete")
    )
    candidate_entries = stamp_feed(updates.select("batch_id", *columns(keys)), schedule)
    index.create_if_missing(index_entries(candidate_entries, keys).schema)
    index.replace(replay_on_index(index.read(), candidate_entries, deletes, keys))
    return outcomes


class _BatchRunner:
    """Applies individual batches to a table and logs their outcomes."""

    def __init__(
        self, table: KeyedTable, feeds: Mapping[str, DataFrame], measure: bool
    ):
        self._table = table
        self._feeds = feeds
        self._measure = measure
        self.log = BatchLog(table)
        self.log.catch_up()

    def apply(self, batch: Batch) -> None:
        table = self._table
        feed = self._feeds[batch.mode]
        last_applied = self.log.last_applied
        if last_applied is not None and batch.batch_id < last_applied:
            raise BatchRefused(
                "passed_over",
                f"The later batch {last_applied} has already been applied",
            )
        rows = feed.filter(feed["batch_id"] == batch.batch_id).drop("batch_id")
        outcome = BatchOutcome(batch, "accepted")
        if batch.mode == "update":
            check_keys(batch.counts)
            staged_entries = _find_staged_entries(table, batch)
            if staged_entries is None:
                staged_entries = table.stage(
                    rows, batch.stamp, batch.folder, staged_batch=batch.batch_id
                )
            replaced = self._indexed(staged_entries)
            log_entry = self.line(
                outcome, added=batch.counts.row_count - replaced, replaced=replaced
            )
            table.commit(staged_entries, **BatchLog.marks(log_entry))
        elif batch.mode == "delete":
            log_entry = self.line(outcome, removed=self._indexed(rows))
            table.delete(rows, **BatchLog.marks(log_entry))
        else:
            log_entry = self.line(outcome, unwritten_rows=batch.counts.row_count)
            table.append(rows, batch.folder, **BatchLog.marks(log_entry))
        self.log.add(log_entry)

    def line(
        self,
        outcome: BatchOutcome,
        added: int = 0,
        replaced: int = 0,
        removed: int = 0,
        unwritten_rows: int = 0,
    ) -> BatchLogEntry:
        batch, metrics = outcome.batch, ()
        if self._measure:
            stored_rows = self._table.history().count() if self._table.exists else 0
            metrics = (added, replaced, removed, stored_rows + unwritten_rows)
        return BatchLogEntry(
            batch.batch_id,
            batch.mode,
            outcome.verdict,
            outcome.message,
            *batch.counts,
            *metrics,
        )

    def _indexed(self, rows: DataFrame) -> int:
        """Count the keys in ``rows`` that are already indexed, or return 0 if metrics are disabled."""
        table = self._table
        return (
            among(table.index(), rows, table.keys).count()
            if self._measure and table.exists
            else 0
        )


def _find_staged_entries(table: KeyedTable, batch: Batch) -> DataFrame | None:
    """Return the entries staged by an interrupted run, if the batch is still complete and the latest in the history."""
    history = table.history_store
    if (
        history.mark("staged_batch") != batch.batch_id
        or history.last_stamp() != batch.stamp
    ):
        return None
    entries = index_entries(
        history.read([batch.folder], after=batch.stamp - 1), table.keys
    )
    return entries if entries.count() == batch.counts.row_count else None
