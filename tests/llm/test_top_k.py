"""Tests for the pruned top-k inner product search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from keyfold.llm import jobs
from keyfold.llm.top_k import Rotation, quantize, scan_top_k, top_inner_products
from tests.llm.corpus import query_corpus
from tests.support import assert_same_tables, make_df, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, items, k):
    results = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, item)), id)
            for id, item in items
            if id != query_id
        )
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scored[:k], 1)
        ]
    return results


def make_anisotropic_vectors(count, dim, seed=0):
    """Generate vectors with widely varying norms and most variance along a few non-axis-aligned directions."""
    rng = np.random.default_rng(seed)
    correlated = (
        rng.normal(size=(count, dim))
        * 0.7 ** np.arange(dim)
        @ rng.normal(size=(dim, dim))
    )
    return (correlated * rng.lognormal(3, 0.7, (count, 1))).astype(np.int64)


@pytest.mark.parametrize(
    "matrix",
    [
        pytest.param(make_anisotropic_vectors(600, 12), id="lopsided"),
        pytest.param(
            np.random.default_rng(1).integers(-1, 2, (600, 3)), id="full_of_ties"
        ),
        pytest.param(
            np.random.default_rng(2).integers(-3, 3, (600, 4)) + 2**30,
            id="beyond_double_precision",
        ),
    ],
)
@pytest.mark.parametrize(
    "blocks",
    [{}, {"item_block": 40, "query_block": 16}],
    ids=["one_block", "many_blocks"],
)
def test_results_match_brute_force(spark, matrix, blocks):
    items = [(id - 300, vector) for id, vector in enumerate(matrix.tolist())]
    queries = [
        *items[::13],
        (1000, [0] * matrix.shape[1]),
        (1001, (-matrix[0]).tolist()),
    ]
    result = top_inner_products(
        make_df(spark, VECTORS_SCHEMA, *queries),
        make_df(spark, VECTORS_SCHEMA, *items),
        5,
        **blocks,
    )
    assert rows(result) == brute_force(queries, items, 5)


def test_bounds_prune_nearly_all_exact_inner_products():
    items = make_anisotropic_vectors(20_000, 32)
    ids = np.arange(20_000)
    result = scan_top_k(
        items[:100],
        items,
        ids[:100],
        ids,
        np.full(100, -(2**63)),
        5,
        Rotation.fit(items),
    )
    assert len(result.score) == 500 and result.products < 0.02 * 100 * 20_000


def test_edge_case_vectors_have_defined_results(spark):
    valid = [(1, [2, 1]), (2, [-3]), (3, []), (4, [1, 1, 5])]
    edge_cases = [
        *valid,
        (1, [2, 1]),
        (4, [0, 9]),
        (5, None),
        (6, [7, None]),
        (None, [9, 9]),
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, *edge_cases).selectExpr(
        "*", "'extra' AS length", "'extra' AS block", "'extra' AS rank"
    )
    assert rows(top_inner_products(vectors, vectors, 5, item_block=1)) == brute_force(
        valid, valid, 5
    )


def test_empty_queries_or_items_return_no_rows(spark):
    single = make_df(spark, VECTORS_SCHEMA, (1, [1]))
    empty = make_df(spark, VECTORS_SCHEMA)
    assert [
        rows(top_inner_products(*inputs, 5))
        for inputs in [(single, empty), (empty, single), (single, single)]
    ] == [[]] * 3


def test_rejects_vectors_whose_scores_could_overflow(spark):
    large_vectors = make_df(spark, VECTORS_SCHEMA, (1, [2**32]), (2, [2**32]))
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(large_vectors, large_vectors, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors = make_df(spark, "id int, embedding array<float>", *enumerate(embeddings))
    assert [row[1] for row in rows(vectors, "id", quantize(col("embedding")))] == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, jobs.NEAREST_EMBEDDINGS_SQL)
    assert_same_tables(jobs.nearest_embeddings(spark, sample_dir).toArrow(), expected)
