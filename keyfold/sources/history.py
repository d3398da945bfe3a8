"""A date-partitioned history table of timestamped rows, supporting appends and partition overwrites."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    WRITE_ID_COL,
    columns,
    without_version_columns,
    with_version_columns,
)
from keyfold.operators.folders import (
    repartition_for_write,
    count_rows_by_partition,
    filter_partitions,
)
from keyfold.sources.commits import CommittedFolder
from keyfold.sources.files import FileSystem

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Duplicate rows compress very well and Spark splits scans by bytes, so cap rows per file to spread them across tasks.
_MAX_ROWS_PER_FILE = 5_000_000


class History(CommittedFolder):
    """A history table stored as ``<path>/keyfold_write=<id>/partition_date_folder=<day>/*.parquet``.

    Each commit lists these directories (parts) with an upper bound on their timestamps, if known. Reads filtered by
    partition or timestamp prune the other parts without listing or opening their files. ``append`` and ``replace``
    don't shuffle, so call ``repartition_for_write`` first if the input mixes rows from many date partitions.
    """

    def create(
        self,
        schema: StructType,
        keys: Sequence[str],
        attached: str | None = None,
        rows: DataFrame | None = None,
    ) -> None:
        """Create a history table with this schema plus the timestamp and partition columns.

        It initially contains a copy of ``rows``, or the Parquet data at ``attached``, which is read in place and
        never modified.
        """
        full_schema = with_version_columns(schema)
        parts = (
            []
            if rows is None
            else self._write(
                _sort_within_partitions(
                    repartition_for_write(rows, count_rows_by_partition(rows)), keys
                ),
                full_schema,
            )
        )
        self._commit(
            {
                "schema": full_schema.jsonValue(),
                "keys": list(keys),
                "parts": dict.fromkeys(parts),
                "attached": attached and FileSystem(self.spark, attached).root,
                "replaced_in_attached": [],
                "last_stamp": None,
                "settled": {},
                "marks": {},
            }
        )

    def create_if_missing(self, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty history table if it does not exist."""
        if not self.exists:
            self.create(schema, keys)

    @property
    def keys(self) -> list[str]:
        return self._record["keys"]

    @property
    def attached(self) -> str | None:
        """The external location that still backs part of the table, if any."""
        return self._record["attached"]

    @property
    def folders(self) -> set[str]:
        """The non-empty date partitions, excluding those in an attached location."""
        return set(map(_parse_partition_folder, self._record["parts"]))

    @property
    def settled(self) -> Mapping[str, str]:
        """The checksums recorded by ``settle``, for partitions that have not been appended to since."""
        return self._record["settled"]

    def settle(self, checksums: Mapping[str, str]) -> None:
        """Record that all rows in the given partitions are referenced by index entries with these checksums."""
        self._commit({**self._record, "settled": {**self.settled, **checksums}})

    def last_stamp(self) -> int | None:
        """Return the maximum timestamp written so far. Commits carry it forward, so at most one scan is needed."""
        if self._record["last_stamp"] is None and (
            self._record["parts"] or self.attached
        ):
            self._record["last_stamp"] = (
                self.read().agg(F.max(TIMESTAMP_COL)).first()[0]
            )
        return self._record["last_stamp"]

    def read(
        self,
        folders: Collection[str] | None = None,
        after: int | None = None,
        without: Collection[str] = (),
    ) -> DataFrame:
        """Read the table, optionally filtered by partition and timestamp.

        ``folders`` and ``without`` are the date partitions to include and exclude. ``after`` is an exclusive lower
        bound on the timestamp.
        """
        _check_not_string(folders)

        def should_read(partition: str, max_timestamp: int | None) -> bool:
            is_too_old = (
                after is not None
                and max_timestamp is not None
                and max_timestamp <= after
            )
            return (
                (folders is None or partition in folders)
                and partition not in without
                and not is_too_old
            )

        upper_bounds = self._record["parts"]
        df = self._read_parts(
            [
                part
                for part in upper_bounds
                if should_read(_parse_partition_folder(part), upper_bounds[part])
            ]
        )
        if self.attached:
            df = df.unionByName(self._read_attached(folders, without))
        return df if after is None else df.filter(col(TIMESTAMP_COL) > after)

    def append(
        self, rows: DataFrame, last_stamp: int | None, **marks: Any
    ) -> DataFrame:
        """Append rows to their date partitions and return them as read back from storage.

        ``last_stamp`` is their maximum timestamp, or None if they have no timestamps.
        """
        record = self._marked(marks)
        if last_stamp is not None:
            previous_max = self.last_stamp()
            record["last_stamp"] = (
                last_stamp if previous_max is None else max(previous_max, last_stamp)
            )
        parts = self._write(rows, self.schema)
        affected_partitions = set(map(_parse_partition_folder, parts))
        record["parts"] = {**record["parts"], **dict.fromkeys(parts, last_stamp)}
        record["settled"] = {
            name: checksum
            for name, checksum in self.settled.items()
            if name not in affected_partitions
        }
        self._commit(record)
        return self._read_parts(parts)

    def replace(
        self, rows: DataFrame, folders: Collection[str] | None = None, **marks: Any
    ) -> None:
        """Atomically overwrite the given date partitions, or the whole table, with ``rows``.

        An overwritten partition that ends up empty is dropped.
        """
        _check_not_string(folders)
        record = self._marked(marks)
        if folders is None:
            record |= {"parts": {}, "attached": None, "replaced_in_attached": []}
        else:
            upper_bounds = record["parts"]
            record["parts"] = {
                part: upper_bounds[part]
                for part in upper_bounds
                if _parse_partition_folder(part) not in folders
            }
            if self.attached:
                record["replaced_in_attached"] = sorted(
                    {*record["replaced_in_attached"], *folders}
                )
        parts = self._write(_sort_within_partitions(rows, self.keys), self.schema)
        self._commit(
            {
                **record,
                "parts": {
                    **record["parts"],
                    **dict.fromkeys(parts, record["last_stamp"]),
                },
            }
        )

    def add_columns(self, new_fields: StructType) -> None:
        """Add columns to the schema without rewriting any files. Existing rows read as null in the new columns."""
        new_schema = with_version_columns(
            StructType([*without_version_columns(self.schema), *new_fields])
        )
        self._commit({**self._record, "schema": new_schema.jsonValue()})

    def fragmented_folders(self, min_file_size: int) -> set[str]:
        """Return the date partitions with multiple writes and an average file size below ``min_file_size`` bytes."""
        paths_by_partition = defaultdict(list)
        for part in self._record["parts"]:
            paths_by_partition[_parse_partition_folder(part)].append(
                f"{self.path}/{part}"
            )

        def is_fragmented(paths: list[str]) -> bool:
            usages = [self._files.usage(path) for path in paths]
            return sum(usage.size for usage in usages) < min_file_size * sum(
                usage.files for usage in usages
            )

        return {
            partition
            for partition, paths in paths_by_partition.items()
            if len(paths) > 1 and is_fragmented(paths)
        }

    def _write(self, rows: DataFrame, schema: StructType) -> list[str]:
        write_dir = self._new_write()
        writer = rows.select(columns(schema.names)).write.option(
            "maxRecordsPerFile", _MAX_ROWS_PER_FILE
        )
        writer.partitionBy(PARTITION_COL).parquet(f"{self.path}/{write_dir}")
        parts = [f"{write_dir}/{name}" for name in self._subfolders(write_dir)]
        for part in parts:
            self._files.claim(f"{self.path}/{part}")
        return parts

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self._no_rows(self.schema)
        reader = self._reader(self.schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{part}" for part in parts)).drop(
            WRITE_ID_COL
        )
        return (
            df
            if all(map(_parse_partition_folder, parts))
            else df.fillna({PARTITION_COL: ""})
        )

    def _read_attached(
        self, folders: Collection[str] | None, without: Collection[str]
    ) -> DataFrame:
        df = self._reader(self.schema).parquet(self.attached)
        return filter_partitions(
            df, folders, without=[*without, *self._record["replaced_in_attached"]]
        )


def _check_not_string(folders: Collection[str] | None) -> None:
    # A string is also a collection (of characters) and would silently select the wrong rows.
    if isinstance(folders, str):
        raise TypeError(f"Give folders as a list, such as [{folders!r}]")


def _sort_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The writer sorts by partition column anyway. Also sorting by key lets key lookups skip most Parquet pages.
    return rows.sortWithinPartitions(PARTITION_COL, *columns(keys))


def _parse_partition_folder(part: str) -> str:
    partition_value = unquote(part.rpartition("=")[2])
    return "" if partition_value == _HIVE_DEFAULT_PARTITION else partition_value
