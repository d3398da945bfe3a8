"""A keyed table: an append-only history of timestamped rows, plus an index that identifies the live ones."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfold.errors import BatchRefused, DamagedStore, KeyfoldError, MissingTable
from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
    select_fields,
    parse_key_columns,
    without_version_columns,
    with_version_columns,
)
from keyfold.functions.dates import timestamp_to_partition
from keyfold.operators.checks import (
    KeyCounts,
    check_columns,
    check_keys,
    check_timestamp,
    check_unique,
    count_keys,
)
from keyfold.operators.folders import (
    repartition_for_write,
    checksum_entry_count,
    partition_checksums,
    count_rows_by_partition,
    filter_partitions,
)
from keyfold.operators.index import diff_indexes, index_entries, add_version_columns
from keyfold.operators.screening import PREFILTER_MAX_KEYS
from keyfold.operators.skew import fits_broadcast
from keyfold.operators.snapshot import (
    live_rows,
    exclude_stale_versions,
    get_stale_versions,
)
from keyfold.sources.dataset import Dataset
from keyfold.sources.history import History
from keyfold.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Up to this ratio of stale rows, filtering them out is cheaper than looking up the live rows.
_MAX_STALE_RATIO = 0.2


class KeyedTable:
    """A table stored in ``<root>/DATA/<name>`` and ``<root>/INDEX/<name>``, created on first write.

    ``keys`` is a list of column names or a comma-separated string, and is optional once the table exists.
    Methods that take input rows accept either a DataFrame or the name of a table or view.

    Changes become visible only when the index is committed, so a job that fails earlier does not affect readers and
    is safe to retry. A table supports one writer at a time; create a new instance to see other writers' commits.
    ``marks`` are metadata committed together with a change, which a job can use to track its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        keys: str | Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.name = name
        # Open the index first to guarantee that the history contains every row the index references.
        self.index_store = Dataset(spark, f"{root}/INDEX/{name}")
        self.history_store = History(spark, f"{root}/DATA/{name}")
        self.keys = (
            self.history_store.keys
            if self.exists or keys is None
            else parse_key_columns(keys)
        )
        if keys is not None and {key.lower() for key in parse_key_columns(keys)} != {
            key.lower() for key in self.keys
        }:
            raise KeyfoldError(
                f"Table {name} is keyed by {self.keys}, not by {parse_key_columns(keys)}"
            )
        self._checksums_at: dict[int, dict[str, str]] = {}
        self._staged: WeakSet[DataFrame] = WeakSet()

    @property
    def exists(self) -> bool:
        return self.history_store.exists

    @property
    def schema(self) -> StructType:
        """The table schema, excluding the timestamp and partition columns."""
        return without_version_columns(self.history_store.schema)

    @property
    def version(self) -> int:
        """The latest index commit number, which increases with every upsert and delete."""
        return self.index_store.version

    def has_version(self, version: int) -> bool:
        """Return whether a version is still readable. Compaction and ``keep_versions`` expire old versions."""
        is_complete = version >= self.history_store.mark("complete_since", 0)
        is_retained = self.version - version < (
            self.history_store.mark("kept_versions") or self.version
        )
        return version == self.version or (
            is_complete and is_retained and self.index_store.has_commit(version)
        )

    def versions(self) -> list[int]:
        """Return the versions that are still readable, oldest first."""
        return list(filter(self.has_version, self.index_store.versions()))

    def keep_versions(self, num_versions: int | None) -> None:
        """Make future writes ``reclaim`` all but the latest ``num_versions`` index versions. None retains all."""
        if num_versions is not None and num_versions < 1:
            raise ValueError("The newest version is always kept")
        self.history_store.set_marks(kept_versions=num_versions)

    def history(
        self, partitions: Collection[str] | None = None, after: int | None = None
    ) -> DataFrame:
        """Return all stored rows, live or not, with their timestamp and partition, optionally filtered on either."""
        return self.history_store.read(partitions, after)

    def index(self, version: int | None = None) -> DataFrame:
        """Return one entry per key with the timestamp and partition of its live rows, optionally as of ``version``."""
        self._require_index()
        if version is not None and not self.has_version(version):
            raise MissingTable(f"Table {self.name} cannot be read at version {version}")
        return self.index_store.read(version)

    def live(self, version: int | None = None) -> DataFrame:
        """Return the history rows referenced by the index, with their timestamp and partition.

        Partitions unchanged since compaction contain only live rows, so they skip the join. For those that have since
        lost just a few index entries, only the key and version columns are joined.
        """
        index_df = self.index(version)
        clean = self._clean_folders() if version is None else set()
        mostly_live = (
            self._thinned_folders()
            if version is None and not fits_broadcast(index_df)
            else set()
        )
        live_dfs = [self.history(clean)] if clean else []
        if mostly_live:
            df = self.history(mostly_live)
            live_dfs.append(
                exclude_stale_versions(
                    df,
                    get_stale_versions(
                        df, filter_partitions(index_df, mostly_live), self.keys
                    ),
                    self.keys,
                )
            )
        remaining_df = self.history_store.read(without=clean | mostly_live)
        live_dfs.append(
            live_rows(
                remaining_df,
                filter_partitions(index_df, without=clean | mostly_live),
                self.keys,
            )
        )
        return reduce(DataFrame.unionByName, live_dfs)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the live rows with their partition but without their timestamp, optionally as of ``version``."""
        return self.live(version).drop(TIMESTAMP_COL)

    def publish(self, view_name: str) -> DataFrame:
        """Register the current snapshot as a temporary view and return that view."""
        self.snapshot().createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    def get(self, keys: DataFrame | str) -> DataFrame:
        """Return the live rows for the given keys, with their timestamp and partition."""
        return self.fetch(
            self.index().join(self._key_rows(keys).distinct(), self.keys, "left_semi")
        )

    def changes(self, since: int) -> DataFrame:
        """Return the net changes to the live rows since a version, each with its ``change_type``.

        The type is ``insert``, ``delete``, ``update_before`` or ``update_after``. Intermediate states are omitted.
        """
        return self.fetch(diff_indexes(self.index(since), self.index(), self.keys))

    def fetch(self, entries_df: DataFrame) -> DataFrame:
        """Return the history rows referenced by distinct index entries, appending any extra columns of the entries.

        Only the date partitions that appear in the entries are read.
        """
        entries_df = materialize(entries_df)
        history_df = self.history(count_rows_by_partition(entries_df))
        extra_cols = [
            name for name in entries_df.columns if name not in history_df.columns
        ]
        return history_df.join(entries_df, index_entry_columns(self.keys)).select(
            columns(history_df.columns + extra_cols)
        )

    def upsert(
        self,
        batch: DataFrame | str,
        timestamp: int | None = None,
        folder: str | None = None,
    ) -> int:
        """Insert rows for new keys and fully replace rows for existing keys. Return the number of rows written.

        ``timestamp`` defaults to the current time, and the partition ``folder`` to its UTC date. An invalid batch
        raises ``BatchRefused`` before anything is written. The batch is read once to validate its keys and again to
        write its rows, so it must not change between the two reads.
        """
        df = self.conform(batch)
        key_counts = KeyCounts(*count_keys(df, self.keys).first())
        check_keys(key_counts)
        self.create_if_missing(df.schema)
        if key_counts.row_count:
            self.commit(self.stage(df, timestamp, folder))
        return key_counts.row_count

    def delete(self, keys: DataFrame | str, **marks: Any) -> None:
        """Remove keys from the index. Their rows remain in the history until it is compacted."""
        if self.exists:
            self.commit(deleted=self._key_rows(keys), **marks)

    def append(
        self, batch: DataFrame | str, folder: str | None = None, **marks: Any
    ) -> None:
        """Append rows to the history with no timestamp, key validation or index entry, so they are never live."""
        df = self.conform(batch)
        self.create_if_missing(df.schema)
        append_df = add_version_columns(
            df,
            None,
            timestamp_to_partition(_now_millis()) if folder is None else folder,
        )
        self.history_store.append(append_df, last_stamp=None, **marks)

    def compact(
        self, partitions: Collection[str] | None = None, min_stale_share: float = 0.0
    ) -> list[str]:
        """Drop stale rows from the given partitions (all by default) in one job, then ``reclaim`` the space.

        A partition is rewritten only if its ratio of stale rows exceeds ``min_stale_share``. Readers see the same rows
        before and after, but existing DataFrames and views must be recreated.
        """
        clean = self._clean_folders()
        history_df = self.history_store.read(partitions, without=clean)
        index_df = filter_partitions(self.index(), partitions, clean)
        row_counts = count_rows_by_partition(history_df)
        with materialized(
            get_stale_versions(history_df, index_df, self.keys), self.spark
        ) as stale_df:
            stale_counts = dict(
                stale_df.groupBy(PARTITION_COL).sum("stale_rows").collect()
            )
            live_counts = {
                p: row_counts[p] - n
                for p, n in stale_counts.items()
                if n > min_stale_share * row_counts[p]
            }
            to_rewrite = {p for p in live_counts if live_counts[p]}
            # Partitions with few stale rows are filtered in their existing file layout; the rest are repartitioned.
            to_filter = _select_low_staleness_folders(
                {p: stale_counts[p] for p in to_rewrite}, row_counts
            )
            to_repartition = {p: live_counts[p] for p in to_rewrite - to_filter}
            live_df = repartition_for_write(
                live_rows(
                    filter_partitions(history_df, to_repartition),
                    filter_partitions(index_df, to_repartition),
                    self.keys,
                ),
                to_repartition,
            )
            if to_filter:
                live_df = live_df.unionByName(
                    exclude_stale_versions(
                        self.history(to_filter),
                        filter_partitions(stale_df, to_filter),
                        self.keys,
                    )
                )
            if live_counts:
                is_full_rewrite = (
                    partitions is None
                    and not clean
                    and len(live_counts) == len(row_counts)
                )
                self.keep_only(live_df, None if is_full_rewrite else live_counts)
        if newly_clean := to_rewrite | (row_counts.keys() - stale_counts.keys()):
            self.history_store.settle({p: self._checksums()[p] for p in newly_clean})
        return self.reclaim()

    def keep_only(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the history, or the given partitions, with ``df``.

        ``df`` must include their live rows. Earlier table versions become unreadable.
        """
        self.index_store.check_current()
        self.history_store.replace(df, partitions, complete_since=self.version)

    def reclaim(self, keep: int = 1) -> list[str]:
        """Delete files written by this run that the latest ``keep`` commits do not reference.

        Unreferenced paths from earlier runs are never deleted. They are returned for the table's owner to clean up.
        """
        orphan_paths = self.index_store.reclaim(keep) + self.history_store.reclaim(keep)
        if orphan_paths:
            log.warning(
                "Table %s still holds %d unneeded paths that earlier runs wrote",
                self.name,
                len(orphan_paths),
            )
        return orphan_paths

    def add_columns(self, new_fields: StructType | str) -> None:
        """Add columns from a schema or DDL string like ``"site string, floor int"``. They are null in existing rows."""
        new_fields = (
            StructType.fromDDL(new_fields)
            if isinstance(new_fields, str)
            else new_fields
        )
        check_columns(StructType([*self.schema, *new_fields]), self.keys)
        self.history_store.add_columns(new_fields)

    def stage(
        self,
        df: DataFrame,
        timestamp: int | None = None,
        folder: str | None = None,
        **marks: Any,
    ) -> DataFrame:
        """Write rows to the history as the first phase of an upsert. Keys are assumed to be non-null and unique.

        Return their index entries, read from the written files. The rows are not visible until those are committed.
        """
        df = self.conform(df)
        self.create_if_missing(df.schema)
        self._require_index()
        last_timestamp = self.history_store.last_stamp()
        if timestamp is None:
            timestamp = (
                _now_millis()
                if last_timestamp is None
                else max(_now_millis(), last_timestamp + 1)
            )
        check_timestamp(timestamp, last_timestamp)
        versioned_df = add_version_columns(
            df,
            timestamp,
            timestamp_to_partition(timestamp) if folder is None else folder,
        )
        entries_df = index_entries(
            self.history_store.append(versioned_df, timestamp, **marks), self.keys
        )
        self._staged.add(entries_df)
        return entries_df

    def commit(
        self,
        entries_df: DataFrame | None = None,
        deleted: DataFrame | None = None,
        **marks: Any,
    ) -> None:
        """Remove the ``deleted`` keys from the index and upsert ``entries_df``, as a single new version.

        Entries that do not come directly from ``stage`` are rejected if they contain duplicate keys.
        """
        self._require_index()
        if entries_df is not None and entries_df not in self._staged:
            check_unique(entries_df, self.keys)
        self.history_store.check_current()
        self.index_store.update(self.keys, entries_df, deleted, in_use=True, **marks)
        self._drop_old_versions()

    def import_index(self, index: DataFrame | str) -> None:
        """Replace the entire index with an external one, rejecting schema mismatches and duplicate keys."""
        entries_df = index_entries(self._rows(index), self.keys)
        if entries_df.dtypes != index_entries(self.history(), self.keys).dtypes:
            raise BatchRefused(
                "schema_drift",
                f"The index's types differ from the table's: {entries_df.dtypes}",
            )
        check_unique(entries_df, self.keys)
        self.history_store.check_current()
        self.index_store.replace(entries_df, in_use=True)
        self._drop_old_versions()

    def conform(self, batch: DataFrame | str) -> DataFrame:
        """Align the batch's column order and casing with the table's, rejecting an incompatible schema."""
        df = self._rows(batch)
        check_columns(df.schema, self.keys, self.schema if self.exists else None)
        if self.exists and df.columns != self.schema.names:
            return df.select(
                [quoted_col(name).alias(name) for name in self.schema.names]
            )
        return df

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty, readable table if it does not exist."""
        if not self.exists:
            self._create(schema)

    def attach(
        self,
        history_path: str,
        index_path: str | None,
        schema: StructType | None = None,
        check: bool = True,
    ) -> KeyedTable:
        """Create the table on top of an existing Parquet history and index, which are read in place.

        The source files are never copied or modified: all later writes go under ``root``. Without an index, no row
        is live until the index is rebuilt. An index with duplicate non-null keys is rejected; disable ``check`` to
        skip that shuffle when the keys are known to be unique.
        """
        schema = schema or self.spark.read.parquet(history_path).schema
        if index_path and check:
            check_unique(
                self.spark.read.parquet(index_path).filter(all_not_null(self.keys)),
                self.keys,
            )
        self._create(without_version_columns(schema), history_path, index_path)
        return self

    def load(self, history: DataFrame, index: DataFrame) -> KeyedTable:
        """Create the table by copying a history and its index. The table exists only once both are fully written.

        An index with duplicate non-null keys is rejected before anything is written.
        """
        schema = without_version_columns(history.schema)
        self._adopt_keys(schema)
        check_unique(index.filter(all_not_null(self.keys)), self.keys)
        self.index_store.replace(index_entries(index, self.keys))
        self.history_store.create(schema, self.keys, rows=history)
        return self

    def companion(self, kind: str) -> Dataset:
        """Return an auxiliary dataset stored alongside the table, in ``<root>/<kind>/<name>``."""
        return Dataset(self.spark, f"{self.root}/{kind}/{self.name}")

    def _create(
        self,
        schema: StructType,
        history_path: str | None = None,
        index_path: str | None = None,
    ) -> None:
        self._adopt_keys(schema)
        # Create the index first, so that a history without an index always means the index was lost.
        self.index_store.create(
            with_version_columns(select_fields(schema, self.keys)), index_path
        )
        self.history_store.create(schema, self.keys, history_path)

    def _adopt_keys(self, schema: StructType) -> None:
        """Validate the schema of a new table and match the key names to its casing."""
        if self.exists:
            raise KeyfoldError(f"Table {self.name} already exists under {self.root}")
        if self.index_store.mark("in_use"):
            raise DamagedStore(
                f"Table {self.name} has an index, but the commits of its history are lost"
            )
        check_columns(schema, self.keys)
        self.keys = select_fields(schema, self.keys).names

    def _clean_folders(self) -> set[str]:
        """Return the partitions that are fully live: no rows added or index entries removed since compaction."""
        compacted_checksums = self.history_store.settled
        return {
            p
            for p in compacted_checksums
            if compacted_checksums[p] == self._checksums().get(p)
        }

    def _thinned_folders(self) -> set[str]:
        """Return the partitions with no rows added and only a few index entries removed since compaction."""
        row_counts = {
            p: checksum_entry_count(checksum)
            for p, checksum in self.history_store.settled.items()
        }
        changed = row_counts.keys() - self._clean_folders()
        stale_counts = {
            p: row_counts[p] - checksum_entry_count(self._checksums().get(p))
            for p in changed
        }
        return _select_low_staleness_folders(stale_counts, row_counts)

    def _drop_old_versions(self) -> None:
        if num_versions := self.history_store.mark("kept_versions"):
            self.index_store.reclaim(num_versions)

    def _checksums(self) -> dict[str, str]:
        """Return the ``partition_checksums`` of the current index, cached so they cost one Spark job per version."""
        if self.version not in self._checksums_at:
            self._checksums_at = {
                self.version: partition_checksums(self.index(), self.keys)
            }
        return self._checksums_at[self.version]

    def _require_index(self) -> None:
        if self.exists and not self.index_store.exists:
            raise DamagedStore(
                f"Table {self.name} has a history but no index; rebuild the index"
            )

    def _key_rows(self, source: DataFrame | str) -> DataFrame:
        df = self._rows(source)
        check_columns(
            select_fields(df.schema, self.keys),
            self.keys,
            select_fields(self.schema, self.keys),
        )
        return df.select([quoted_col(key).alias(key) for key in self.keys])

    def _rows(self, source: DataFrame | str) -> DataFrame:
        return self.spark.table(source) if isinstance(source, str) else source


def _select_low_staleness_folders(
    stale_counts: dict[str, int], row_counts: dict[str, int]
) -> set[str]:
    """Select partitions with low stale ratios, lowest first, while their total stale rows fit the prefilter limit."""
    candidates = [
        p for p in stale_counts if stale_counts[p] <= _MAX_STALE_RATIO * row_counts[p]
    ]
    candidates.sort(key=lambda p: stale_counts[p] / row_counts[p])
    return {
        p
        for p, total in zip(candidates, accumulate(map(stale_counts.get, candidates)))
        if total <= PREFILTER_MAX_KEYS
    }


def _now_millis() -> int:
    return time.time_ns() // 1_000_000
