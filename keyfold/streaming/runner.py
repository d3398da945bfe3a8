"""Utilities for starting streaming jobs and replaying a stored log as a stream.

A streaming job is a function that takes a streaming DataFrame and its target stores, and returns a ``DataStreamWriter``
to pass to ``start``. Spark reprocesses the last micro-batch after an interruption, so every job is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lpad, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyfold.errors import KeyfoldError
from keyfold.sources.commits import CommittedFolder
from keyfold.sources.files import FileSystem
from keyfold.sources.scratch import materialized, remove_scratch, scratch_path

# Every N micro-batches, a job removes old versions from its stores, retaining a few for concurrent readers.
_RECLAIM_EVERY = 20
_KEPT_COMMITS = 5

_INCREMENT = "replay_increment"


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_path`` on shared storage.

    With a trigger ``interval`` such as ``"5 minutes"``, the query keeps running; otherwise it stops once caught up.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def for_each_increment(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    *stores: CommittedFolder,
    mode: str = "append",
) -> DataStreamWriter:
    """Return a stream writer that passes each micro-batch to ``write_batch``, which commits to ``stores``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows)
        if (batch_id + 1) % _RECLAIM_EVERY == 0:
            for store in stores:
                store.reclaim(_KEPT_COMMITS)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)


def for_each_update(
    aggregate_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    *stores: CommittedFolder,
) -> DataStreamWriter:
    """Like ``for_each_increment``, but for the rows of a streaming aggregation updated in each micro-batch.

    The rows are materialized to scratch files so that ``write_batch`` can read them repeatedly and use adaptive query
    execution, which Spark disables in stateful queries.
    """

    def write_materialized(rows: DataFrame) -> None:
        with materialized(rows, aggregate_df.sparkSession) as materialized_df:
            write_batch(materialized_df)

    return for_each_increment(aggregate_df, write_materialized, *stores, mode="update")


class StreamReplay:
    """Replays a stored log unchanged as a file stream, in roughly equal batches ordered by ``arrival_col``.

    Use it to backfill a new streaming job or to test one against historical data.
    """

    def __init__(self, rows: DataFrame, arrival_col: Column, increments: int = 3):
        self._spark = rows.sparkSession
        self._scratch = scratch_path(self._spark, "replay")
        self._files = FileSystem(self._spark, self._scratch)
        self._waiting = f"{self._files.root}/waiting"
        self.inbox = f"{self._files.root}/inbox"
        self.progress = f"{self._files.root}/progress"
        percentiles = [i / increments for i in range(1, increments + 1)]
        bounds = rows.agg(percentile_approx(arrival_col, percentiles, 100)).first()[0]
        batch_id = sum(
            (
                when(arrival_col > bound, 1).otherwise(0)
                for bound in (bounds or [])[:-1]
            ),
            lit(0),
        )
        batched_df = rows.withColumn(_INCREMENT, lpad(batch_id.cast("string"), 6, "0"))
        batched_df.write.partitionBy(_INCREMENT).parquet(self._waiting)
        self._files.make_folder(self.inbox)
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def deliveries(self) -> Iterator[str]:
        """Move the batches into the stream's input directory one at a time, yielding each destination path."""
        for name in self._files.names_in(self._waiting):
            if name.startswith(_INCREMENT):
                if not self._files.move(
                    f"{self._waiting}/{name}", f"{self.inbox}/{name}"
                ):
                    raise KeyfoldError(f"Could not deliver {name} to {self.inbox}")
                yield f"{self.inbox}/{name}"

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Resume a job on ``stream`` from its checkpoint and run it until all delivered batches are processed."""
        start(writer, self.progress).awaitTermination()

    def run(self, writer: DataStreamWriter) -> None:
        """Call ``catch_up`` after each batch is delivered, and ``close`` after the last one."""
        for _ in self.deliveries():
            self.catch_up(writer)
        self.close()

    def close(self) -> None:
        """Delete the temporary copy of the log and the checkpoint."""
        remove_scratch(self._spark, self._scratch)
