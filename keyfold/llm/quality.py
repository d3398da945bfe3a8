"""Score document quality with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from keyfold.llm.arrays import texts_to_buffer
from keyfold.llm.byte_cnn import CHUNK_BYTES, ByteCnn, evenly_spaced_chunks
from keyfold.llm.documents import sample_ids, join_sample_texts
from keyfold.llm.workers import configure_arrow_batch_size
from keyfold.sources.scratch import materialize, release

# Limits on labelled documents and evenly spaced chunks per document, which cap the training set at 16 MB.
TRAINING_DOCUMENTS = 8192
TRAINING_CHUNKS = 8
TRAINING_STEPS = 400

_MAX_LOG_ODDS = 20.0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = TRAINING_DOCUMENTS,
    seed: int = 0,
) -> ByteCnn:
    """Fit the network to ``labels`` (``doc_id``, ``label`` of 0 or 1) on at most ``sample_size`` labelled documents.

    Null labels and labels of unknown documents are ignored, and duplicate rows count once. If there is only one class,
    the model always predicts it; if there are no labels, every text passes.
    """

    @arrow_udf("binary")
    def extract_chunks(texts: pa.Array) -> pa.Array:
        batches = (
            evenly_spaced_chunks(texts[i : i + 256], TRAINING_CHUNKS)
            for i in range(0, len(texts), 256)
        )
        return pa.array(
            [doc_chunks.tobytes() for batch in batches for doc_chunks in batch],
            pa.binary(),
        )

    configure_arrow_batch_size(docs.sparkSession)
    sampled_ids = materialize(sample_ids(docs, sample_size, seed, labels))
    examples = join_sample_texts(sampled_ids, docs).select(
        "doc_id", "label", extract_chunks("text").alias("chunks")
    )
    sample = examples.toArrow().sort_by("doc_id")
    release(sampled_ids)
    targets = sample["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        accept_all = not len(targets) or targets[0] >= 0.5
        return ByteCnn.untrained()._replace(
            output_bias=np.array([_MAX_LOG_ODDS if accept_all else -_MAX_LOG_ODDS])
        )
    chunks = texts_to_buffer(sample["chunks"].combine_chunks())[0].reshape(
        -1, TRAINING_CHUNKS, CHUNK_BYTES
    )
    return ByteCnn.fit(chunks, targets, TRAINING_STEPS, seed)


def quality_score(text: Column, model: ByteCnn) -> Column:
    """Return the probability that a text is high quality.

    The score depends only on the full text, which may have any length. Null is treated as empty.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(text)


def drop_low_quality(docs: DataFrame, model: ByteCnn, threshold: float) -> DataFrame:
    """Keep documents that score at least ``threshold``, with all their columns, in a single pass without a shuffle.

    Each row is scored on its text alone, so duplicates are kept or dropped together. Empty input returns no rows.
    """
    return docs.filter(quality_score(col("text"), model) >= threshold)
