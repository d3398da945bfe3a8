"""Document toxicity scoring with weak supervision.

1. Learn lexicons of words and stems from labelled documents and add them to the predefined voters.
2. Apply the voters to every document in the corpus and count each combination of votes in Spark.
3. Fit a generative label model to these counts to estimate the probability that each combination is toxic.
4. Train a linear classifier over words and stems on these posterior labels.
5. Score each text as a whole and in overlapping passages, and take the maximum score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
)

from keyfold.llm.arrays import buffer_to_array, texts_to_buffer
from keyfold.llm.descent import adam_optimize, sigmoid
from keyfold.llm.documents import sample_ids, join_sample_texts, text_or_empty
from keyfold.llm.families import with_similarity_clusters
from keyfold.llm.label_model import LabelModel
from keyfold.llm.terms import (
    Features,
    collect_features,
    build_lexicons,
    count_terms,
    select_toxic_terms,
)
from keyfold.llm.voters import COMMON_VOTERS, TextBatch, Voter
from keyfold.llm.workers import configure_arrow_batch_size
from keyfold.session import run_in_parallel
from keyfold.sources.scratch import materialize, release

# Sample size limit for fitting the lexicons and classifier, applied separately to labelled documents and the corpus.
TRAINING_DOCUMENTS = 8192

_FOLDS = 4
_REGULARIZATION = 0.01
_TRAINING_STEPS = 400


class ToxicityModel(NamedTuple):
    """A logistic regression over ``TextBatch.features``, with the voters and label model used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being toxic, taking the maximum over its ``TextBatch.passages``."""
        log_odds = np.full(len(texts), -np.inf)
        for batch_slice, batch in TextBatch.in_slices(texts):
            text_idx, passages = batch.passages()
            passage_idx, term_idx, values = passages.features(self.terms)
            np.maximum.at(
                log_odds[batch_slice],
                text_idx,
                self.bias
                + np.bincount(
                    passage_idx, self.weights[term_idx] * values, len(text_idx)
                ),
            )
        return sigmoid(log_odds)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = COMMON_VOTERS,
    sample_size: int = TRAINING_DOCUMENTS,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model from voters and ``labels`` (``doc_id``, ``label`` of 0 or 1), which may have few or no rows.

    Null labels, labels for unknown documents and extra columns are ignored. Exact and near-duplicate texts share the
    weight of a single document. With no evidence of toxicity, as in an empty table, every text scores near 0.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled_ids, corpus_ids = (
        sample_ids(docs, sample_size, seed, label_source)
        for label_source in (labels, None)
    )
    training_ids = materialize(
        labelled_ids.union(corpus_ids)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = materialize(
        join_sample_texts(training_ids, docs).withColumn(
            "text", make_valid_utf8("text")
        )
    )
    sample = materialize(with_similarity_clusters(texts))
    release(texts)

    examples = sample.filter(col("label").isNotNull()).withColumn(
        "weight", col("labelled_weight")
    )
    voters, labelled_votes = _with_learned_lexicons(voters, examples)
    label_model = _fit_label_model(
        _count_corpus_votes(docs, sample, voters), labelled_votes, len(voters)
    )

    @arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posteriors(
                texts_to_buffer(votes)[0].reshape(len(votes), len(voters))
            )
        )

    training_df = materialize(
        sample.select(
            "text",
            "weight",
            coalesce("label", posterior(_encode_votes(voters))).alias("label"),
        )
    )
    terms = select_toxic_terms(count_terms(training_df))
    weights, bias = _fit_classifier(collect_features(training_df, terms), len(terms))
    release(training_ids, sample, training_df)
    return ToxicityModel(terms, weights, bias, voters, label_model)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the maximum toxicity probability over a text and its passages.

    Each row is scored independently, and null is treated as an empty string.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(make_valid_utf8(text))


def _with_learned_lexicons(
    voters: Sequence[Voter], labelled: DataFrame
) -> tuple[tuple[Voter, ...], DataFrame]:
    """Return the voters extended with learned lexicons, and the labelled examples' ``votes``, label and weight.

    Lexicons overfit their training examples, so each fold's votes come from lexicons learned on the other folds.
    """
    labelled = labelled.withColumn("fold", pmod(F.hash("family"), lit(_FOLDS)))
    folds = [labelled.filter(col("fold") == fold_id) for fold_id in range(_FOLDS)]
    fold_counts = (
        count_terms(fold).withColumn("fold", lit(fold_id))
        for fold_id, fold in enumerate(folds)
    )
    term_counts = materialize(reduce(DataFrame.union, fold_counts))

    def build_voters(held_out_fold: int | None) -> tuple[Voter, ...]:
        is_training = ~col("fold").eqNullSafe(held_out_fold)
        return (
            *voters,
            *build_lexicons(
                labelled.filter(is_training), term_counts.filter(is_training)
            ),
        )

    final_voters, *voters_by_fold = run_in_parallel(
        labelled.sparkSession, build_voters, [None, *range(_FOLDS)]
    )
    release(term_counts)
    out_of_fold_votes = (
        fold.select(_encode_votes(fold_voters).alias("votes"), "label", "weight")
        for fold, fold_voters in zip(folds, voters_by_fold)
    )
    return final_voters, reduce(DataFrame.union, out_of_fold_votes)


def _encode_votes(voters: Sequence[Voter]) -> Column:
    """Encode the votes on ``text`` as a binary column with one byte per voter."""

    @arrow_udf("binary")
    def vote(texts: pa.Array) -> pa.Array:
        batch_votes = [
            np.column_stack([voter.vote(batch) for voter in voters])
            for _, batch in TextBatch.in_slices(texts)
        ]
        votes = np.vstack(batch_votes).astype(np.uint8)
        return buffer_to_array(
            votes.ravel(), np.arange(len(texts) + 1) * len(voters)
        ).cast(pa.binary())

    return vote(make_valid_utf8(text_or_empty()))


def _count_corpus_votes(
    docs: DataFrame, sample: DataFrame, voters: Sequence[Voter]
) -> DataFrame:
    """Compute a ``weight`` per combination of ``votes``: its document count, discounted by its sample duplicate rate."""
    votes = _encode_votes(voters).alias("votes")
    unique_fractions = (
        sample.select(votes, "weight")
        .groupBy("votes")
        .agg(avg("weight").alias("share"))
    )
    counts = (
        docs.select(votes)
        .groupBy("votes")
        .count()
        .join(unique_fractions, "votes", "left")
    )
    return counts.select(
        "votes", (col("count") * coalesce("share", lit(1.0))).alias("weight")
    )


def _fit_label_model(
    corpus_votes: DataFrame, labelled_votes: DataFrame, voter_count: int
) -> LabelModel:
    """Fit the label model, collecting only the counts of at most ``3 ** voter_count`` vote combinations."""
    all_votes = corpus_votes.unionByName(
        labelled_votes.withColumn("label", F.round("label")), allowMissingColumns=True
    )
    counts_df = all_votes.groupBy("votes", "label").agg(F.sum("weight").alias("count"))
    counts_table = counts_df.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = texts_to_buffer(counts_table["votes"].combine_chunks())[0].reshape(
        -1, voter_count
    )
    labels = counts_table["label"].to_numpy()
    counts = counts_table["count"].to_numpy().astype(float)
    # Rescale the labelled documents so that their total weight matches that of the corpus, regardless of its size.
    is_labelled = ~np.isnan(labels)
    counts[is_labelled] *= counts[~is_labelled].sum() / max(
        1, counts[is_labelled].sum()
    )
    return LabelModel.fit(votes, counts, labels)


def _fit_classifier(features: Features, term_count: int) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression on soft labels and return the term weights and bias."""
    labels, sample_weights, example_idx, term_idx, values = features
    # Add a synthetic non-toxic example with no terms so that the result is defined for an empty training set.
    labels, sample_weights = np.append(labels, 0.0), np.append(sample_weights, 1.0)
    weights, bias = np.zeros(term_count), np.zeros(1)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors = sample_weights * (
            sigmoid(
                bias + np.bincount(example_idx, weights[term_idx] * values, len(labels))
            )
            - labels
        )
        return np.bincount(
            term_idx, errors[example_idx] * values, term_count
        ) + _REGULARIZATION * weights, errors.sum(keepdims=True)

    adam_optimize((weights, bias), compute_gradients, _TRAINING_STEPS, rate=1.0)
    return weights, float(bias[0])
