"""Incremental exact deduplication of a corpus, with each batch persisted as an immutable snapshot.

A snapshot indexes its distinct texts by digest, in buckets with one binary fuse filter each. The filters prefilter the
digests of a new batch; only the positives are joined with the buckets, and their texts are compared byte for byte.
Duplicates within the batch are grouped separately. A text without duplicates is hashed but never shuffled.

Texts are equal if they are identical after removing all whitespace; null is treated as empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from keyfold.llm.documents import (
    WHITE_SPACE,
    keep_only,
    compute_partition_count,
    row_key,
    text_or_empty,
    join_texts,
)
from keyfold.llm.fuse_filter import FuseFilter
from keyfold.operators.screening import among
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, release, scratch_path

# Approximate number of digests per filter. A task builds or probes one filter at a time.
BUCKET_DIGESTS = 500_000
_FILTERS = "bucket bigint, buckets bigint, seed int, segment_length int, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """The digest index and filters stored under ``path``, and the documents that the index references."""

    path: str
    docs: DataFrame

    @classmethod
    def seal(cls, deduplicated: DataFrame, docs: DataFrame, path: str) -> Snapshot:
        """Write a snapshot of the texts that ``deduplicate_batch`` marked as new. ``path`` must not exist yet."""
        spark = docs.sparkSession
        entries = (
            deduplicated.filter("is_new")
            .select("digest", col("origin").alias("row_key"))
            .distinct()
        )
        entries.write.parquet(f"{path}/entries")
        entries = spark.read.schema(entries.schema).parquet(f"{path}/entries")
        buckets = compute_partition_count(spark, entries.count(), BUCKET_DIGESTS)

        def build_filter(rows: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(rows["key"].to_numpy().view(np.uint64))
            return pa.table(
                {
                    "bucket": rows["bucket"][:1],
                    "buckets": [buckets],
                    "seed": pa.array([fuse_filter.seed], pa.int32()),
                    "segment_length": pa.array(
                        [fuse_filter.segment_length], pa.int32()
                    ),
                    "slots": [fuse_filter.slots],
                }
            )

        filters = (
            _assign_buckets(entries, buckets)
            .drop("digest")
            .groupBy("bucket")
            .applyInArrow(build_filter, _FILTERS)
        )
        filters.write.parquet(f"{path}/filters")
        return cls(path, docs)

    def positives(self, digests: DataFrame) -> DataFrame:
        """Filter distinct ``digest`` values to those that may be in the snapshot, with a 1/256 false positive rate.

        Filters are never broadcast. Each is cogrouped with its bucket's digests, salted by ``lane`` if the batch is the
        larger side.
        """
        filters = self.docs.sparkSession.read.schema(_FILTERS).parquet(
            f"{self.path}/filters"
        )
        buckets = (filters.select("buckets").first() or [1])[0]
        num_salts = max(1, math.ceil(digests.count() / buckets / BUCKET_DIGESTS))
        probes = _assign_buckets(digests, buckets).withColumn(
            "lane", pmod(F.hash("digest"), lit(num_salts))
        )
        filters = filters.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )

        def probe_filter(rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not rows.num_rows or not filter_rows.num_rows:
                return rows.select(["digest"])[:0]
            fuse_filter = FuseFilter(
                *(filter_rows[name][0].as_py() for name in FuseFilter._fields)
            )
            return rows.select(["digest"]).filter(
                fuse_filter.may_hold(rows["key"].to_numpy().view(np.uint64))
            )

        cogrouped = probes.groupBy("bucket", "lane").cogroup(
            filters.groupBy("bucket", "lane")
        )
        return cogrouped.applyInArrow(probe_filter, "digest binary")

    def find(self, digests: DataFrame) -> DataFrame:
        """Return the ``digest``, ``row_key`` and normalized text (``normal``) of the entries matching ``digests``."""
        positives = materialize(self.positives(digests))
        matches = materialize(
            among(
                self.docs.sparkSession.read.parquet(f"{self.path}/entries"),
                positives,
                ["digest"],
            )
        )
        release(positives)
        return _with_normalized_texts(matches, self.docs)


def digest_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, ``length`` in code points, and SHA-256 ``digest`` of its normalized text."""
    digest = unhex(sha2(_normalize_text(text_or_empty()), 256))
    return docs.select(
        row_key(), length(text_or_empty()).alias("length"), digest.alias("digest")
    )


def deduplicate_batch(
    batch: DataFrame, docs: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Match ``batch``, a materialized result of ``digest_documents``, against itself and earlier snapshots.

    Adds ``is_new``, true if no snapshot contains the text, and ``origin``, the text's canonical ``row_key``: the stored
    one if any, otherwise the smallest in the batch. Different texts with colliding digests are not merged.
    """
    digests = materialize(batch.groupBy("digest").count())
    matches = [snapshot.find(digests) for snapshot in snapshots]
    empty_matches = batch.select("digest", "row_key", lit("").alias("normal")).limit(0)
    stored = materialize(reduce(DataFrame.unionByName, matches, empty_matches))

    shared_digests = (
        digests.filter(col("count") > 1).select("digest").union(stored.select("digest"))
    )
    candidates = materialize(
        lookup(batch, shared_digests, ["digest"], "left_semi")
        .select("digest", "row_key")
        .distinct()
    )
    texts = materialize(_with_normalized_texts(candidates, docs))

    join_keys = ["digest", "normal"]
    snapshot_origins = stored.groupBy(join_keys).agg(F.min("row_key").alias("stored"))
    batch_origins = texts.groupBy(join_keys).agg(F.min("row_key").alias("first"))
    verified = lookup(
        texts, batch_origins.join(snapshot_origins, join_keys, "left"), join_keys
    )
    origins = materialize(verified.select("row_key", "stored", "first").distinct())
    release(digests, stored, candidates, texts)
    return lookup(batch, origins, ["row_key"]).select(
        *batch.columns,
        coalesce("stored", "first", "row_key").alias("origin"),
        col("stored").isNull().alias("is_new"),
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key``.

    The corpus is processed in ``batches`` parts, which bounds the size of each shuffle without affecting the result.
    Each duplicate group keeps the text with the most code points, breaking ties by smallest ``doc_id``, nulls last.
    Null, empty and blank texts form one group. Repeated rows count as duplicates, and only one is ``kept``. Texts may
    have any length, other columns are ignored, and empty input returns no rows.
    """
    hashed_docs = materialize(
        digest_documents(docs).withColumn("serial", monotonically_increasing_id())
    )
    snapshots, results = [], []
    for batch in range(batches):
        if results:
            snapshots.append(
                Snapshot.seal(
                    results[-1], docs, scratch_path(docs.sparkSession, "snapshot")
                )
            )
        results.append(
            deduplicate_batch(
                hashed_docs.filter(pmod(F.hash("row_key"), lit(batches)) == batch),
                docs,
                snapshots,
            )
        )
    rows = materialize(
        reduce(DataFrame.unionByName, results).withColumn(
            "doc_id", col("row_key.doc_id")
        )
    )
    release(hashed_docs)

    sort_key = struct(
        -col("length"), col("doc_id").isNull(), "doc_id", "row_key", "serial"
    )
    groups = rows.groupBy("origin").agg(
        count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return lookup(rows, groups.filter(col("group_size") > 1), ["origin"]).select(
        "doc_id",
        when(col("best").isNull(), col("doc_id"))
        .otherwise(col("best.doc_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("best.serial") == col("serial"), lit(True)).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return keep_only(docs, find_exact_duplicates(docs, batches))


def _normalize_text(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def _with_normalized_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return join_texts(rows, docs).select(
        "digest", "row_key", _normalize_text(col("text")).alias("normal")
    )


def _assign_buckets(digests: DataFrame, buckets: int) -> DataFrame:
    key = xxhash64("digest")
    return digests.select(
        "digest", key.alias("key"), pmod(key, lit(buckets)).alias("bucket")
    )
