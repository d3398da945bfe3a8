"""Tests that source targets match iterative redistribution of excess budget, and that the mixture meets them."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keyfold.llm import jobs
from keyfold.llm.mixing import mix_sources, plan_mixture, word_count
from tests.llm.corpus import assert_native_plan, make_edge_case_documents
from tests.support import executed_plan, make_df, rows


def compute_expected_targets(sizes, weights=(5, 2, 1), budget=1.5, max_repeats=2):
    remaining_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while remaining_weights:
        share = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            source
            for source, weight in remaining_weights.items()
            if share * weight > max_repeats * sizes[source]
        ]
        for source in capped or list(remaining_weights):
            targets[source] = min(
                share * remaining_weights.pop(source), max_repeats * sizes[source]
            )
    return targets


@pytest.mark.parametrize("budget", [0.1, 1.5, 1.99, 3])
def test_targets_match_iterative_redistribution(spark, budget):
    rng = random.Random(budget)
    sources = [
        None,
        "",
        "Z",
        "a",
        "é",
        "～",
        "\U0001f600",
        *(f"s{i}" for i in range(25)),
    ]
    sizes = {
        source: rng.choice([0, 50, 50, int(10 ** rng.uniform(1, 5))])
        for source in sources
    }
    plan = plan_mixture(
        make_df(spark, "source string, n bigint", *sizes.items()),
        col("n"),
        (5, 2, 1),
        budget,
        2,
    )
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        compute_expected_targets(sizes, budget=budget)
    )


def test_mixture_approximates_targets_with_full_repeats_and_fractional_sampling(
    spark, at_either_size
):
    source_expr = "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'spam' ELSE 'web' END AS source"
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('word ', int(1 + id % 7)) AS text", source_expr
    )
    mixed = mix_sources(docs, {None: 1, "web": 3}, budget=1, max_repeats=4)
    assert dict(
        rows(mixed.groupBy("source").agg(F.sum(word_count())))
    ) == pytest.approx({None: 20_000, "web": 60_000}, rel=0.02)
    repeats = rows(
        mixed.groupBy("doc_id", "source").count().select("source", "count").distinct()
    )
    assert repeats == [(None, 2), (None, 3), ("web", 1)]
    assert rows(mix_sources(docs.repartition(3), {None: 1, "web": 3}, 1, 4)) == rows(
        mixed
    )
    assert rows(mix_sources(docs, {None: 1, "web": 3}, 1, 4, seed=1)) != rows(mixed)
    assert_native_plan(mixed)


def test_edge_case_rows_are_resampled_intact_at_source_rate_without_shuffle(odd):
    sizes = Counter()
    for _, text, source in make_edge_case_documents():
        sizes[source] += len((text or "").encode().split())
    rates = {
        source: target / sizes[source]
        for source, target in compute_expected_targets(sizes).items()
    }
    mixed = mix_sources(odd, **jobs.MIXTURE)
    output_counts = Counter(rows(mixed, "doc_id", "text", "source"))
    for record, input_count in Counter(make_edge_case_documents()).items():
        assert output_counts[record] / input_count in (
            math.floor(rates[record[2]]),
            math.ceil(rates[record[2]]),
        )
    assert mixed.dtypes == odd.dtypes and set(rows(mixed, "copies", "document")) == {
        ("extra", "extra")
    }
    assert "Exchange hashpartitioning" not in executed_plan(mixed)


def test_sample_corpus_report_matches_mixture(spark, sample_dir):
    docs = jobs.read(spark, sample_dir, "documents")
    source_sizes = Counter()
    doc_sizes = [
        (id, len(text.encode().split()), source)
        for id, text, source in rows(docs, "doc_id", "text", "source")
    ]
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes)
    copies = Counter(rows(mix_sources(docs, **jobs.MIXTURE), "doc_id"))
    assert rows(jobs.source_mixture(spark, sample_dir)) == [
        (
            id,
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
            size * copies[id,],
        )
        for id, size, source in doc_sizes
    ]


def test_empty_input_or_zero_words_returns_no_rows(odd, no_documents):
    for docs in (no_documents, odd.filter("text IS NULL")):
        assert rows(mix_sources(docs, **jobs.MIXTURE)) == []
