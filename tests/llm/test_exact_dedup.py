"""Test fuse filters and snapshots, and compare exact deduplication with a pure-Python reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keyfold.llm import exact_dedup, jobs
from keyfold.llm.exact_dedup import (
    Snapshot,
    deduplicate_batch,
    digest_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from keyfold.llm.fuse_filter import FuseFilter
from tests.llm.corpus import query_corpus, make_documents_df, make_edge_case_documents
from tests.support import assert_same_tables, rows


def brute_force(records):
    groups = defaultdict(list)
    for doc_id, text, _ in records:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).digest(),
        )
        for normalized_text, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(
            2**64, size=size + 100_000, dtype=np.uint64
        ),
        [size],
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() == pytest.approx(1 / 256, rel=0.25)
    assert len(fuse_filter.slots) <= 1.2 * size + 300


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_case_duplicates_match_brute_force(odd, batches, at_either_size):
    assert Counter(
        rows(find_exact_duplicates(odd, batches).drop("row_key"))
    ) == brute_force(make_edge_case_documents())


def test_skewed_duplicate_group_is_not_split(spark, at_either_size):
    rng = random.Random(1)
    records = [
        (id, f"text {id % 700}" if id % 3 else "hot" + " " * rng.randrange(4), "web")
        for id in range(3000)
    ]
    assert Counter(
        rows(find_exact_duplicates(make_documents_df(spark, records)).drop("row_key"))
    ) == brute_force(records)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_tables(
        jobs.exact_copies(spark, sample_dir).toArrow(),
        query_corpus(sample_dir, jobs.EXACT_COPIES_SQL),
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(odd, at_either_size):
    deduplicated = drop_exact_duplicates(odd.union(odd))
    assert deduplicated.dtypes == odd.dtypes
    assert rows(deduplicated, "doc_id", "row_key") == [
        (id, "extra") for id in (-(2**63), 3, 6, 7, 8, 9, 9, 2**63 - 1)
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert (
        rows(find_exact_duplicates(no_documents))
        == rows(drop_exact_duplicates(no_documents))
        == []
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    def deduplicate_with_collisions(docs, *snapshots):
        return deduplicate_batch(
            digest_documents(docs).withColumn("digest", lit(b"all the same")),
            docs,
            snapshots,
        )

    first_batch = make_documents_df(
        spark, [(1, "a", None), (2, "b", None), (3, " b", None)]
    )
    Snapshot.seal(
        deduplicate_with_collisions(first_batch), first_batch, str(tmp_path / "monday")
    )
    second_batch = make_documents_df(
        spark, [(4, "b ", None), (5, "c", None), (6, "c", None), (7, "d", None)]
    )
    actual = deduplicate_with_collisions(
        second_batch, Snapshot(str(tmp_path / "monday"), first_batch)
    )
    assert rows(actual, "row_key.doc_id", "origin.doc_id", "is_new") == [
        (4, 2, False),
        (5, 5, True),
        (6, 5, True),
        (7, 7, True),
    ]


def test_small_snapshot_prefilters_large_batch_in_parallel(
    spark, tmp_path, monkeypatch
):
    def make_docs(count):
        return spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")

    snapshot = Snapshot.seal(
        deduplicate_batch(digest_documents(make_docs(500)), make_docs(500), []),
        make_docs(500),
        str(tmp_path / "s"),
    )
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 300)
    positives = set(rows(snapshot.positives(digest_documents(make_docs(20_000)))))
    assert set(rows(digest_documents(make_docs(500)), "digest")) <= positives
    assert len(positives) < 500 + 2 * 19_500 / 256
