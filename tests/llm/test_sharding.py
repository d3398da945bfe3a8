"""Tests that shard order matches a global sort and that each shard preserves the corpus's source distribution."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, row_number, struct

from keyfold.llm import jobs
from keyfold.llm.documents import seeded_uniform
from keyfold.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_edge_case_documents
from tests.support import rows, settings


@pytest.fixture
def mixed(spark):
    """Build a skewed corpus with a hot source, a null source, several medium sources and many single-row sources."""
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN string(id) ELSE nullif(string(id % 7), '0') END"
    return spark.range(10_007).selectExpr("id AS doc_id", f"{source_expr} AS source")


def get_validated_shard_sizes(assigned):
    """Return the row count of each shard, asserting that its slots are consecutive from 0."""
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(assigned, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_order_matches_global_sort_by_fractional_rank(mixed, at_either_size):
    source_window = Window.partitionBy("source")
    rank = row_number().over(source_window.orderBy(seeded_uniform(5, "doc_id"))) - 1
    fractional_rank = (
        rank + seeded_uniform(5, lit("phase"), struct("source"))
    ) / F.count("*").over(source_window)
    ordered_ids = [
        doc_id
        for _, _, doc_id in rows(
            assign_shards(mixed, 24, seed=5), "shard", "slot", "document.doc_id"
        )
    ]
    assert ordered_ids == [
        doc_id for _, doc_id in rows(mixed, fractional_rank, "doc_id")
    ]


def test_shards_are_balanced_and_stratified_by_source(mixed):
    assigned = assign_shards(mixed, 24)
    sizes = get_validated_shard_sizes(assigned)
    source_counts = Counter(rows(assigned, "document.source", "shard"))
    assert (set(sizes), set(sizes.values())) == (set(range(24)), {416, 417})
    for source, count in rows(mixed.groupBy("source").count()):
        assert all(
            abs(source_counts[source, shard] - count / 24) <= 2 + 0.02 * count / 24
            for shard in range(24)
        )


def test_edge_case_rows_are_assigned_once_and_independently_of_partitioning(spark, odd):
    columns = ["shard", "slot", "document.doc_id", "document.text", "document.source"]
    assigned = assign_shards(odd, 4)
    assert sorted(get_validated_shard_sizes(assigned).values()) == [3, 4, 4, 4]
    assigned_rows = rows(assigned, *columns)
    assert Counter(row[2:] for row in assigned_rows) == Counter(
        make_edge_case_documents()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(assign_shards(odd.orderBy(rand(1)), 4), *columns) == assigned_rows


def test_handles_fewer_rows_than_shards_and_empty_input(odd, no_documents):
    assert list(get_validated_shard_sizes(assign_shards(odd, 100)).values()) == [
        1
    ] * len(make_edge_case_documents())
    assert rows(assign_shards(no_documents, 24)) == []


def test_shards_round_trip_through_parquet(spark, mixed, tmp_path):
    assigned = assign_shards(mixed, 3)
    write_shards(assigned, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *assigned.columns
    ) == rows(assigned)


def test_sample_corpus_has_expected_metadata_and_balanced_shards(spark, sample_dir):
    assigned = jobs.document_shards(spark, sample_dir)
    texts = rows(
        jobs.read(spark, sample_dir, "documents"), "doc_id", col("text").cast("binary")
    )
    expected = [
        (id, len(text) + 8, zlib.crc32(text), "rows", None) for id, text in texts
    ]
    assert rows(assigned.drop("shard", "slot")) == expected
    assert set(get_validated_shard_sizes(assigned).values()) <= {
        len(texts) // 24,
        len(texts) // 24 + 1,
    }
