"""Extract the words and stems that distinguish toxic from non-toxic examples.

Each example has a ``text``, a ``label`` from 0 to 1, and a ``weight`` that sums to 1 across duplicates of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, left, length, lit, when

from keyfold.llm.arrays import expand_run_lengths
from keyfold.llm.voters import LexiconVoter, TextBatch

# Terms are whole words and stems of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Non-toxic pseudocount added to every term, so that rare terms are not selected by chance.
_SMOOTHING = 2
_TERMS_PER_TEXT = 10


class Features(NamedTuple):
    """Per-example ``labels`` and ``weights``, plus a sparse COO matrix of ``example``, ``term`` and ``value``."""

    labels: np.ndarray
    weights: np.ndarray
    example: np.ndarray
    term: np.ndarray
    value: np.ndarray


def count_terms(examples: DataFrame) -> DataFrame:
    """Sum example weights over the words matching each ``term``, in total (``seen``) and label-weighted (``toxic``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in TextBatch.in_slices(batch["text"]):
                text_ids, word_ids, _ = texts.occurrences()
                label, weight = (
                    batch[name][row_slice].to_numpy()[text_ids]
                    for name in ("label", "weight")
                )
                toxic, seen = (
                    np.bincount(word_ids, values).astype(float)
                    for values in (label * weight, weight)
                )
                yield pa.record_batch(
                    {
                        "word": texts.words.cast(pa.string()),
                        "toxic": toxic,
                        "seen": seen,
                    }
                )

    sums = [F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")]
    counts = examples.select("text", "label", "weight").mapInArrow(
        count_words, "word string, toxic double, seen double"
    )
    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    ]
    words = (
        counts.groupBy("word")
        .agg(*sums)
        .withColumn("term", explode(F.array("word", *stems)))
    )
    return words.filter(col("term").isNotNull()).groupBy("term").agg(*sums)


def select_toxic_terms(counts: DataFrame) -> tuple[str, ...]:
    """Return terms whose smoothed toxicity exceeds 0.5 across one or more ``count_terms`` results, highest first."""
    toxicity = F.round(F.sum("toxic") / (F.sum("seen") + _SMOOTHING), 6).alias(
        "sureness"
    )
    ranked = (
        counts.groupBy("term")
        .agg(toxicity)
        .filter(col("sureness") > 0.5)
        .orderBy(desc("sureness"), "term")
    )
    return tuple(row.term for row in ranked.collect())


def build_lexicons(examples: DataFrame, counts: DataFrame) -> list[LexiconVoter]:
    """Build one lexicon voter for whole words and one for each stem length.

    Rare words in a toxic text can look toxic by chance, so each text contributes only its top-scoring terms.
    """
    candidates = select_toxic_terms(counts)
    features = collect_features(examples.filter(col("label") >= 0.5), candidates)
    example_ids, term_ids = np.unique([features.example, features.term], axis=1)
    _, rank = expand_run_lengths(np.bincount(example_ids))
    terms = [
        candidates[term_id] for term_id in np.unique(term_ids[rank < _TERMS_PER_TEXT])
    ]
    stems = (
        LexiconVoter(
            f"drawn_stems_{n}", tuple(term for term in terms if term[n:] == "*")
        )
        for n in STEM_LENGTHS
    )
    return [
        LexiconVoter(
            "drawn_words", tuple(term for term in terms if not term.endswith("*"))
        ),
        *stems,
    ]


def collect_features(examples: DataFrame, terms: Sequence[str]) -> Features:
    """Collect ``TextBatch.features`` to the driver. The number of examples must be bounded."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in TextBatch.in_slices(batch["text"]):
                text_ids, term_ids, values = texts.features(terms)
                order = np.argsort(text_ids, kind="stable")
                offsets = np.searchsorted(
                    text_ids[order], np.arange(len(texts.lengths) + 1)
                ).astype(np.int32)
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, array[order])
                    for array in (term_ids, values)
                ]
                columns = [
                    batch["label"][row_slice],
                    batch["weight"][row_slice],
                    *list_arrays,
                ]
                yield pa.record_batch(columns, ["label", "weight", "term", "value"])

    schema = "label double, weight double, term array<bigint>, value array<double>"
    table = (
        examples.select("text", "label", "weight")
        .mapInArrow(extract_features, schema)
        .toArrow()
    )
    example_ids = pc.list_parent_indices(table["term"].combine_chunks()).to_numpy()
    term_ids, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("term", "value")
    )
    return Features(
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
        example_ids,
        term_ids,
        values,
    )
