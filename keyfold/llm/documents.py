"""Shared helpers for operators on documents, which are rows with an integer ``doc_id`` and a ``text``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from keyfold.functions.columns import columns, serialize_row
from keyfold.operators.screening import prefilter_by_keys
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize

# Whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def row_key() -> Column:
    """Build the ``row_key`` struct of id and text hash, which identifies a document even with null or duplicate ids."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    ).alias("row_key")


def seeded_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / 2**53


def compute_partition_count(
    spark: SparkSession, row_count: int, rows_per_partition: int
) -> int:
    """Return a logical partition count that bounds partition size and allows several per shuffle partition."""
    return max(
        3 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / rows_per_partition),
    )


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to its document's ``text`` on ``row_key``.

    Documents are prefiltered and deduplicated, so only the requested texts are shuffled, and only once.
    """
    texts = prefilter_by_keys(
        docs.select("doc_id", "text"), keys_df.select("row_key.doc_id"), ["doc_id"]
    )
    # A stored key has nullable fields. Cast up front, since a cast in the join would shuffle the texts a second time.
    join_key = row_key().cast(keys_df.schema["row_key"].dataType).alias("row_key")
    return keys_df.join(
        texts.select(join_key, text_or_empty().alias("text")).dropDuplicates(
            ["row_key"]
        ),
        "row_key",
    )


def sample_ids(
    docs: DataFrame, sample_size: int, seed: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``sample_size`` distinct non-null ids by seeded hash, returning ``doc_id`` and ``label``.

    No text is read. If ``labels`` (``doc_id``, ``label``) is given, only labelled documents are sampled. Null labels
    are ignored, and multiple labels for a document are averaged.
    """
    ids = docs.select("doc_id").filter(col("doc_id").isNotNull()).distinct()
    if labels is None:
        labelled = ids.withColumn("label", lit(None).cast("double"))
    else:
        labelled = ids.join(
            labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna(), "doc_id"
        )
    return labelled.orderBy(seeded_uniform(seed, "doc_id"), "doc_id").limit(sample_size)


def join_sample_texts(sampled_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row from ``sample_ids`` to the lexicographically smallest ``text`` with its id."""
    texts = prefilter_by_keys(docs.select("doc_id", "text"), sampled_ids, ["doc_id"])
    return sampled_ids.join(
        texts.groupBy("doc_id").agg(F.min(text_or_empty()).alias("text")), "doc_id"
    )


def keep_only(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter to documents whose ``row_key`` is marked ``kept`` in ``keep_flags``, which has one row per input row.

    Keeps one row per retained key, with all its columns. Only documents that might be dropped are shuffled.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_keys = materialize(key_stats.filter((col("rows") > 1) | ~col("kept")))
    keyed_docs = docs.select(
        row_key(), struct(*columns(docs.columns)).alias("document")
    )
    dropped_keys = affected_keys.filter(~col("kept")).select("row_key")
    retained = lookup(
        prefilter_by_keys(keyed_docs, affected_keys, ["row_key"]),
        dropped_keys,
        ["row_key"],
        "left_anti",
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(xxhash64(serialize_row(["document"])))
    )
    deduplicated = (
        retained.withColumn("place", row_number).filter(col("place") == 1).drop("place")
    )
    return (
        prefilter_by_keys(keyed_docs, affected_keys, ["row_key"], passing=False)
        .unionByName(deduplicated)
        .select("document.*")
    )
