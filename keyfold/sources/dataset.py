"""An unpartitioned Parquet dataset, such as a key index, a summary or a report maintained by a stream."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from keyfold.errors import DamagedStore
from keyfold.functions.columns import all_not_null, columns
from keyfold.operators.index import upsert_entries, remove_keys
from keyfold.operators.screening import PREFILTER_MAX_KEYS, without
from keyfold.operators.skew import estimated_bytes, lookup
from keyfold.settings import MAX_REWRITE_BYTES
from keyfold.sources.commits import CommittedFolder, Record
from keyfold.sources.files import FileSystem

# Tombstone column that distinguishes deleted keys from upserted rows in an overlay.
_REMOVED = "_removed"
# Write amplification limit: even a small dataset is rewritten only if it is at most this many times the change size.
_REWRITE_FACTOR = 10
# Size of an empty Parquet file.
_FILE_BYTES = 1024
# Overlays up to this size (assuming a few bytes per key) are merged on read without shuffling the base.
_MAX_PREFILTER_OVERLAY_BYTES = 4 * PREFILTER_MAX_KEYS


class Dataset(CommittedFolder):
    """A dataset with atomic commits: readers never see a partial change.

    Data is stored in a ``base`` part or an external ``attached`` location, with an optional ``overlay`` part holding
    recent changes. Each commit records its parts and their sizes so that missing files are detected.
    """

    def create(self, schema: StructType, attached: str | None = None) -> None:
        """Create an empty dataset, or one backed by the Parquet data at ``attached`` (read in place, never modified)."""
        attached_uri = attached and FileSystem(self.spark, attached).root
        self._commit(
            {
                "schema": schema.jsonValue(),
                "parts": {},
                "attached": attached_uri,
                "marks": {},
            }
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty dataset if it does not exist."""
        if not self.exists:
            self.create(schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or an earlier version. Missing files raise an error rather than returning partial data."""
        return self._read(self._record_at(version))

    def replace(self, rows: DataFrame, **marks: Any) -> None:
        """Atomically overwrite the dataset with ``rows``, which may be derived from its current contents."""
        self.start_over(
            rows, **(self._marked(marks)["marks"] if self.exists else marks)
        )

    def start_over(self, rows: DataFrame, **marks: Any) -> None:
        """Like ``replace``, but discard the previous marks, so it works even if the last commit is unreadable."""
        part, size = self._write(rows)
        self._commit(
            {
                "schema": rows.schema.jsonValue(),
                "parts": {part: size},
                "base": part,
                "marks": marks,
            }
        )

    def update(
        self,
        keys: Sequence[str],
        rows: DataFrame | None = None,
        removed: DataFrame | None = None,
        **marks: Any,
    ) -> None:
        """Delete the ``removed`` keys, then upsert ``rows``, in a single commit. Requires one row per key.

        A dataset that is large, or much larger than the change, is not rewritten. Changes go to a small merge-on-read
        overlay instead, which is compacted into the base once total overlay writes exceed the cost of one rewrite.
        """
        base_size = self._base_size()
        change_size = _FILE_BYTES + sum(
            estimated_bytes(df) for df in (rows, removed) if df is not None
        )
        if base_size <= min(
            MAX_REWRITE_BYTES.of(self.spark), _REWRITE_FACTOR * change_size
        ):
            remaining_df = (
                self.read()
                if removed is None
                else remove_keys(self.read(), removed, keys)
            )
            updated_df = (
                remaining_df
                if rows is None
                else upsert_entries(remaining_df, rows, keys)
            )
            self.replace(updated_df.select(columns(self.schema.names)), **marks)
            return
        record = self._with_changes(self._marked(marks), keys, rows, removed)
        if record["overlay_cost"] <= base_size:
            self._commit(record)
        else:
            self.replace(self._read(record), **marks)
            self._files.discard(f"{self.path}/{record['overlay']}")

    def _read(self, record: Record) -> DataFrame:
        base_df = self._read_base(record)
        if "overlay" not in record:
            return base_df
        overlay_df = self._read_overlay(record)
        if record["parts"][record["overlay"]] <= _MAX_PREFILTER_OVERLAY_BYTES:
            unchanged_df = without(base_df, overlay_df, record["keys"])
        else:
            unchanged_df = lookup(base_df, overlay_df, record["keys"], "left_anti")
        return unchanged_df.unionByName(
            overlay_df.filter(~col(_REMOVED)).drop(_REMOVED)
        )

    def _with_changes(
        self,
        record: Record,
        keys: Sequence[str],
        rows: DataFrame | None,
        removed: DataFrame | None,
    ) -> Record:
        """Write a new overlay that includes these changes and return its commit record, without committing it."""
        overlay_df = self._read_overlay(record)
        if removed is not None:
            deleted_keys_df = (
                removed.select(columns(keys)).filter(all_not_null(keys)).distinct()
            )
            tombstones_df = deleted_keys_df.withColumn(_REMOVED, lit(True)).to(
                overlay_df.schema.toNullable()
            )
            overlay_df = upsert_entries(overlay_df, tombstones_df, keys)
        if rows is not None:
            overlay_df = upsert_entries(
                overlay_df, rows.withColumn(_REMOVED, lit(False)), keys
            )
        part, size = self._write(overlay_df.hint("rebalance"))
        base_parts = {
            name: part_size
            for name, part_size in record["parts"].items()
            if name == record.get("base")
        }
        overlay_metadata = {
            "overlay": part,
            "overlay_cost": record.get("overlay_cost", 0) + size,
            "keys": list(keys),
        }
        return {**record, **overlay_metadata, "parts": {**base_parts, part: size}}

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        part = self._new_write()
        rows.write.parquet(f"{self.path}/{part}")
        return part, self._files.usage(f"{self.path}/{part}").size

    def _base_size(self) -> int:
        if attached := self._record.get("attached"):
            return FileSystem(self.spark, attached).usage(attached).size
        return self._record["parts"].get(self._record.get("base"), 0)

    def _read_base(self, record: Record) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        if record.get("attached"):
            return self._reader(schema).parquet(record["attached"])
        return self._read_part(record, "base", schema)

    def _read_overlay(self, record: Record) -> DataFrame:
        return self._read_part(
            record,
            "overlay",
            StructType.fromJson(record["schema"]).add(_REMOVED, BooleanType()),
        )

    def _read_part(
        self, record: Record, part_type: str, schema: StructType
    ) -> DataFrame:
        if part_type not in record:
            return self._no_rows(schema)
        part_path = f"{self.path}/{record[part_type]}"
        if self._files.usage(part_path).size != record["parts"][record[part_type]]:
            raise DamagedStore(
                f"{part_path} no longer holds the files that were committed"
            )
        return self._reader(schema).parquet(part_path)
