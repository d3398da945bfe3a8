"""Exactly-once stream ingestion that deduplicates redelivered rows however late they arrive.

A duplicate has the same date partition as the original, so each micro-batch is checked only against the stored ids
in the partitions it touches. This avoids keeping every id in a state store or dropping late rows with a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, quoted_col
from keyfold.functions.dates import date_partition
from keyfold.sources.commits import CommittedFolder
from keyfold.sources.history import History
from keyfold.streaming.runner import for_each_increment

Transform = Callable[[DataFrame], DataFrame]


class LandingSink:
    """Writes ``stream`` to a history table, deduplicated on ``id`` and partitioned by the date of ``date_col``.

    Ids must not be null. ``enrich`` may add columns to the new rows. It runs on each micro-batch in batch mode, where
    joins can split skewed keys. The timestamp column holds a batch sequence number, so ``history.read(after=...)``
    can be used for incremental reads.
    """

    def __init__(
        self,
        stream: DataFrame,
        id: str,
        date_col: str,
        history: History,
        enrich: Transform = lambda df: df,
    ):
        self._stream, self._history = stream, history
        self._id = id
        self._dated_by = date_col
        self._enrich = enrich
        self._folder = coalesce(date_partition(quoted_col(date_col)), lit("undated"))
        history.create_if_missing(
            enrich(history.spark.createDataFrame([], stream.schema)).schema, [id]
        )

    def writer(self) -> DataStreamWriter:
        """Return a writer that ingests each micro-batch."""
        return for_each_increment(self._stream, self._land, self._history)

    def feeding(
        self, report: CommittedFolder, update_report: Callable[..., None]
    ) -> DataStreamWriter:
        """Return a writer that ingests each micro-batch and incrementally updates ``report``.

        ``update_report(df, **marks)`` receives the rows not yet included in the report. It must commit the marks
        atomically with the report, so that no row is applied twice regardless of where the job stops.
        """

        def process_batch(batch_df: DataFrame) -> None:
            self._land(batch_df)
            last_applied = report.mark("includes")
            last_ingested = self._history.last_stamp()
            if last_applied != last_ingested:
                update_report(
                    self._history.read(after=last_applied), includes=last_ingested
                )

        return for_each_increment(self._stream, process_batch, self._history, report)

    def _land(self, batch_df: DataFrame) -> None:
        grouped_by_day = batch_df.groupBy(
            quoted_col(self._dated_by).cast("date").alias(self._dated_by)
        )
        id_ranges_df = grouped_by_day.agg(
            F.min(quoted_col(self._id)).alias("low"),
            F.max(quoted_col(self._id)).alias("high"),
        )
        id_ranges = id_ranges_df.withColumn(PARTITION_COL, self._folder).collect()
        if not id_ranges:
            return
        # If ids increase over time, the range filter lets the scan skip all but the newest files in these partitions.
        in_range = quoted_col(self._id).between(
            min(row.low for row in id_ranges), max(row.high for row in id_ranges)
        )
        existing_df = self._history.read(
            {row[PARTITION_COL] for row in id_ranges}
        ).filter(in_range)
        new_df = batch_df.dropDuplicates([self._id]).join(
            existing_df, self._id, "left_anti"
        )
        sequence_number = (self._history.last_stamp() or 0) + 1
        version_cols = {
            TIMESTAMP_COL: lit(sequence_number).cast("bigint"),
            PARTITION_COL: self._folder,
        }
        self._history.append(
            self._enrich(new_df).withColumns(version_cols), sequence_number
        )
