"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from keyfold.llm import jaccard_join, jobs
from keyfold.llm.documents import row_key, join_texts
from keyfold.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from keyfold.llm.minhash import JaccardSimilarity, posterior_tail_probability
from keyfold.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_documents, words
from tests.support import LARGE_TABLE_SETTINGS, rows, settings, measure_shuffle_write


def brute_force(records):
    """Return the expected ``doc_id``, ``class_id`` and ``n_links`` of each record by comparing all pairs."""
    tokenized = [(text or "").encode().split() for _, text, *_ in records]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for tokens in tokenized
    ]
    links = Counter()
    clusters = [{row} for row in range(len(records))]
    for left, right in combinations(range(len(records)), 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            links.update([left, right])
            merged = clusters[left] | clusters[right]
            for row in merged:
                clusters[row] = merged
    roots = [
        min((records[row][0] is None, records[row][0] or 0, row) for row in cluster)[2]
        for cluster in clusters
    ]
    return Counter(
        (record[0], records[roots[row]][0], links[row])
        for row, record in enumerate(records)
    )


def run_similarity_join(docs, **options):
    return Counter(
        rows(find_near_duplicates(docs, **options), "doc_id", "class_id", "n_links")
    )


def apply_random_edits(rng, text, num_edits):
    edited = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        edited[position] = f"edit{rng.randrange(10**9)}"
    return edited


def assign_random_doc_ids(rng, texts):
    return [
        (id, " ".join(text), "web")
        for id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]


@pytest.fixture(scope="module")
def families():
    """Build clusters of varying similarity, an edit chain, pairs around the threshold and texts sharing a passage."""
    rng = random.Random(5)
    base_text = words(rng, 200)
    passage = words(rng, 60)
    chain = [words(rng, 100)]
    variants = [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 1, 2, 3, 4, 6, 9]))
        for _ in range(150)
    ]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # 104 words produce 100 shingles, of which the first 84 words contain exactly 80.
    borderline = [
        text[:length]
        for text in (words(rng, 104) for _ in range(20))
        for length in (104, 84, 83)
    ]
    overlapping = [passage + words(rng, rng.randrange(4, 30)) for _ in range(60)]
    # Add a second cluster that is similar enough to the first to share LSH buckets with it.
    neighbour = apply_random_edits(rng, base_text, 8)
    variants += [
        apply_random_edits(rng, neighbour, rng.choice([1, 1, 3])) for _ in range(60)
    ]
    return assign_random_doc_ids(
        rng, variants + variants[:20] + chain + borderline + overlapping
    )


@pytest.mark.parametrize("block_nodes", [8, 512])
def test_clusters_and_link_counts_match_brute_force(
    spark, families, block_nodes, at_either_size
):
    assert run_similarity_join(
        make_documents_df(spark, families), block_nodes=block_nodes
    ) == brute_force(families)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    records = rows(jobs.read(spark, sample_dir, "documents"), "doc_id", "text")
    assert Counter(rows(jobs.near_copies(spark, sample_dir))) == brute_force(records)


def test_edge_case_rows_match_brute_force(odd, at_either_size):
    assert run_similarity_join(odd) == brute_force(make_edge_case_documents())


def test_deduplication_keeps_one_full_row_per_cluster(odd):
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.dtypes == odd.dtypes
    assert rows(deduplicated, "doc_id", "node") == [
        (id, "extra") for id in (-(2**63), 1, 4, 7, 9, 9, 2**63 - 1)
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert rows(drop_near_duplicates(no_documents)) == []


def test_signatures_of_unrelated_texts_are_shuffled_once(spark):
    rng = random.Random(3)
    similarity = JaccardSimilarity()
    docs = make_documents_df(
        spark, assign_random_doc_ids(rng, [words(rng, 30) for _ in range(1000)])
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        shuffle_write = measure_shuffle_write(
            spark, lambda: find_near_duplicates(docs, similarity).collect()
        )
    # Each text shuffles one narrow row per band and one for the result, in addition to its signature row.
    assert shuffle_write.rows < 1000 * (similarity.bands + 2.5)


def test_texts_are_joined_to_materialized_keys_in_one_shuffle(spark):
    docs = make_documents_df(spark, [(id, f"text {id}", "web") for id in range(500)])
    keys = materialize(docs.select(row_key()))
    with settings(spark, LARGE_TABLE_SETTINGS):
        # Each document shuffles one row for the prefilter, one for the key and one for the text.
        assert (
            measure_shuffle_write(spark, join_texts(keys, docs).collect).rows <= 3 * 500
        )


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    tile_counts = []
    prune = jaccard_join._prune
    base_text = words(rng, 150)
    cluster = [
        (id, " ".join(apply_random_edits(rng, base_text, 1)), "web")
        for id in range(2000)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_prune",
        lambda tiles, similarity: tile_counts.append(tiles.count())
        or prune(tiles, similarity),
    )
    assert run_similarity_join(
        make_documents_df(spark, cluster), block_nodes=100
    ) == Counter((id, 0, 1999) for id in range(2000))
    assert tile_counts == [0]


def make_star_cluster(num_copies):
    """Build synthetic near-duplicates that are similar to the original (the last record) but rarely to each other."""
    rng = random.Random(7)
    base_text = words(rng, 120)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(num_copies)] + [
        base_text
    ]
    return [(id, " ".join(text), "web") for id, text in enumerate(texts)]


@pytest.fixture
def tile_rows(monkeypatch):
    """Count the rows sent to tiles for pairwise comparison, per band."""
    counts, prune = Counter(), jaccard_join._prune

    def prune_spy(tiles, similarity):
        counts.update(dict(rows(tiles.groupBy("band").count())))
        return prune(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_prune", prune_spy)
    return counts


def test_star_cluster_is_compared_in_one_bucket_instead_of_every_band(spark, tile_rows):
    cluster = make_star_cluster(400)
    assert run_similarity_join(
        make_documents_df(spark, cluster), block_nodes=50
    ) == brute_force(cluster)
    assert tile_rows.keys() == {jaccard_join._GATHERED}


def test_small_clusters_send_each_text_to_one_tile(spark, tile_rows):
    rng = random.Random(11)
    originals = {num_copies: words(rng, 200) for num_copies in (2, 3, 10, 40)}
    texts = [
        apply_random_edits(rng, text, rng.randint(1, 3))
        for num_copies, text in originals.items()
        for _ in range(num_copies)
    ]
    records = assign_random_doc_ids(rng, texts)
    assert run_similarity_join(make_documents_df(spark, records)) == brute_force(
        records
    )
    assert tile_rows.total() == len(records)


def test_candidate_pairs_have_exactly_one_first_matching_band():
    similarity = JaccardSimilarity()
    indices = np.arange(40)
    signatures = np.random.default_rng(1).integers(
        2, size=(40, similarity.bands * similarity.band_values), dtype="<u2"
    )
    first_matches = sum(
        similarity.first_met_in(band, signatures, indices, indices)
        for band in range(similarity.bands)
    )
    assert 0 < first_matches.mean() < 1
    assert np.array_equal(
        similarity.ever_met(signatures, indices, indices), first_matches
    )


def test_star_cluster_is_deduplicated_without_pairwise_comparisons(spark, tile_rows):
    assert rows(
        drop_near_duplicates(make_documents_df(spark, make_star_cluster(1500))),
        "doc_id",
    ) == [(0,)]
    assert tile_rows.total() == 0


def test_clusters_match_brute_force_without_link_counts(spark, families):
    clusters = find_near_duplicates(
        make_documents_df(spark, families), block_nodes=8, count_links=False
    )
    assert "n_links" not in clusters.columns
    assert rows(clusters, "doc_id", "class_id") == sorted(
        row[:2] for row in brute_force(families)
    )


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-4
    )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1000), (50, 0), (20, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_those_far_below(shared, surviving):
    similarity = JaccardSimilarity()
    num_unique = (100 - shared) // 2
    unions = np.random.default_rng(0).integers(2**64, size=(1000, 100), dtype=np.uint64)
    signatures = np.array(
        [
            similarity.signature(subset)
            for union in unions
            for subset in (union[:-num_unique], union[num_unique:])
        ]
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        len(similarity.prune(signatures, np.arange(2000).reshape(-1, 2))) == surviving
    )
