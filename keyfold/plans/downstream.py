"""Derived datasets for a table's downstream consumers: summaries, extracts and secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from keyfold.functions.columns import (
    TIMESTAMP_COL,
    quoted_col,
    columns,
    index_entry_columns,
)
from keyfold.operators.sketches import (
    bloom_block_count,
    build_bloom_filter,
    probe_bloom,
)
from keyfold.operators.skew import lookup
from keyfold.operators.snapshot import live_rows
from keyfold.sources.dataset import Dataset
from keyfold.sources.scratch import materialize
from keyfold.table import KeyedTable


def refresh_summary(
    table: KeyedTable, summary: Dataset, groups: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Incrementally refresh a stored summary of each group's ``row_count`` and totals of the ``sums`` columns.

    The summary records which table version it reflects, so only rows added or removed since then are aggregated. It
    is fully recomputed on the first run, or when that version can no longer be read.
    """

    def get_source_metadata(version: int) -> dict[str, object]:
        return {
            "commit": table.index_store.commit_id(version),
            "columns": [*groups, *sums],
        }

    def compute_deltas(rows: DataFrame, is_added: Column) -> DataFrame:
        metrics = {"row_count": lit(1), **{name: quoted_col(name) for name in sums}}
        deltas = [
            when(is_added, value).otherwise(-value).alias(name)
            for name, value in metrics.items()
        ]
        return rows.select(*columns(groups), *deltas)

    last_version = summary.mark("version")
    if (
        last_version is None
        or not table.has_version(last_version)
        or summary.mark("source") != get_source_metadata(last_version)
    ):
        partial_sums = compute_deltas(table.live(), lit(True))
    elif last_version < table.version:
        is_added = col("change_type").isin("insert", "update_after")
        partial_sums = compute_deltas(
            table.changes(last_version), is_added
        ).unionByName(summary.read())
    else:
        return summary.read()
    totals = [
        coalesce(F.sum(quoted_col(name)), lit(0)).alias(name)
        for name in ["row_count", *sums]
    ]
    refreshed = (
        partial_sums.groupBy(columns(groups)).agg(*totals).filter(col("row_count") > 0)
    )
    summary.replace(
        refreshed, source=get_source_metadata(table.version), version=table.version
    )
    return summary.read()


def pull_new_rows(table: KeyedTable, outbox: Dataset, first_bookmark: int) -> DataFrame:
    """Write the live rows newer than a consumer's bookmark to its outbox, then advance the bookmark.

    If a pull is interrupted before the bookmark advances, its rows are redelivered. Deletes are not included, nor are
    batches backfilled with timestamps before the bookmark.
    """
    bookmark = outbox.mark("bookmark", first_bookmark)
    outbox.replace(
        live_rows(table.history(after=bookmark), table.index(), table.keys),
        bookmark=bookmark,
    )
    new_rows = outbox.read()
    if (max_timestamp := new_rows.agg(F.max(TIMESTAMP_COL)).first()[0]) is not None:
        outbox.set_marks(bookmark=max_timestamp)
    return new_rows


def build_secondary_index(
    table: KeyedTable, target: Dataset, name: str, value: Column
) -> DataFrame:
    """Index live rows by the non-null values of an expression, with each value's key count in ``sharing_keys``.

    Files are sorted by value so that lookups skip nearly all of them. A very common value spans several files.
    """
    entries = materialize(
        table.live()
        .select(
            struct(value.alias(name), *columns(index_entry_columns(table.keys))).alias(
                "entry"
            )
        )
        .filter(col("entry")[name].isNotNull())
        .distinct()
        .select("entry.*")
    )
    counts = entries.groupBy(quoted_col(name)).agg(count("*").alias("sharing_keys"))
    duplicate_values = materialize(counts.filter(col("sharing_keys") > 1))
    entries_with_counts = lookup(entries, duplicate_values, [name]).fillna(
        {"sharing_keys": 1}
    )
    target.replace(entries_with_counts.orderBy(columns([name, *table.keys])))
    return target.read()


def build_key_filter(index: DataFrame, keys: Sequence[str], target: Dataset) -> None:
    """Build and store a Bloom filter of an index's keys. The filter is a small fraction of the index's size."""
    block_count = bloom_block_count(index.count())
    key_types = {key: index.schema[key].dataType.simpleString() for key in keys}
    target.replace(
        build_bloom_filter(index, keys, block_count),
        block_count=block_count,
        key_types=key_types,
    )


def probe_key_filter(rows: DataFrame, key_filter: Dataset) -> DataFrame:
    """Add a ``maybe_indexed`` column using only the stored Bloom filter. False means the key is definitely new."""
    key_types = key_filter.mark("key_types")
    typed_rows = rows.withColumns(
        {key: quoted_col(key).cast(data_type) for key, data_type in key_types.items()}
    )
    return probe_bloom(
        typed_rows,
        key_filter.read(),
        list(key_types),
        key_filter.mark("block_count"),
        "maybe_indexed",
    )
