"""Cluster exact and near duplicates in a training sample, and weight the rows so that each cluster counts once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lower, transform, xxhash64

from keyfold.llm.arrays import texts_to_buffer
from keyfold.llm.documents import split_words
from keyfold.llm.minhash import JaccardSimilarity, connected_component_roots


def with_similarity_clusters(sample: DataFrame) -> DataFrame:
    """Add sample weights and ``family``, the smallest ``doc_id`` in each row's similarity cluster.

    ``sample`` must be bounded in size and have a unique ``doc_id``, a ``label`` and a ``text``. No rows are dropped.
    Within a cluster, ``weight`` sums to 1 over all rows and ``labelled_weight`` sums to 1 over the labelled rows.
    """
    similarity = JaccardSimilarity()

    @arrow_udf("binary")
    def compute_signatures(word_hashes: pa.Array) -> pa.Array:
        shingle_sets = (
            similarity.shingles(hashes.values.to_numpy().view(np.uint64))
            for hashes in word_hashes
        )
        return pa.array(
            [similarity.signature(shingles).tobytes() for shingles in shingle_sets],
            pa.binary(),
        )

    signature = compute_signatures(
        transform(split_words(col("text")), lambda word: xxhash64(lower(word)))
    )
    signatures = (
        sample.select("doc_id", "label", signature.alias("signature"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = texts_to_buffer(signatures["signature"].combine_chunks())[0].view("<u2")
    roots = _cluster_representatives(
        values.reshape(-1, similarity.bands * similarity.band_values), similarity
    )
    is_labelled = signatures["label"].is_valid().to_numpy()
    clusters = {
        "doc_id": signatures["doc_id"],
        "family": signatures["doc_id"].take(roots),
        "weight": 1 / np.bincount(roots)[roots],
        "labelled_weight": is_labelled
        / np.maximum(1, np.bincount(roots, is_labelled))[roots],
    }
    return sample.join(
        broadcast(sample.sparkSession.createDataFrame(pa.table(clusters))), "doc_id"
    )


def _cluster_representatives(
    signatures: np.ndarray, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return the index of the first row in each row's cluster.

    In each band, a row is linked to the first row of its LSH bucket if their signatures are similar.
    """
    row_indices = np.arange(len(signatures))
    edges = []
    for band in np.hsplit(signatures, similarity.bands):
        _, first_indices, bucket = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        pairs = np.column_stack([row_indices, first_indices[bucket]])
        edges.append(similarity.prune(signatures, pairs[pairs[:, 0] != pairs[:, 1]]))
    return connected_component_roots(np.concatenate(edges), len(row_indices))
