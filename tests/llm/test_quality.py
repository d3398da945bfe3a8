"""Tests for the byte-level CNN quality classifier: gradients, full-text coverage and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from keyfold.llm import jobs
from keyfold.llm.byte_cnn import CHUNK_BYTES, ByteCnn
from keyfold.llm.quality import drop_low_quality, quality_score, train_quality_model
from tests.llm.corpus import make_documents_df, prose
from tests.support import executed_plan, make_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"


def junk(chance, count):
    """Generate low-quality text by deliberately corrupting prose."""
    return prose(chance, count).replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    records = [
        (id, (prose if id % 5 else junk)(rng, rng.randrange(20, 200)), None)
        for id in range(300)
    ]
    return make_documents_df(spark, records), make_df(
        spark, LABELS_SCHEMA, *((id, int(id % 5 > 0)) for id in range(300))
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, sample_size=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteCnn(
        *(param + rng.normal(0, 0.1, param.shape) for param in ByteCnn.untrained())
    )
    chunks = rng.integers(256, size=(6, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0, 1, 1])

    def loss(name, delta):
        log_odds = model._replace(**{name: getattr(model, name) + delta}).log_odds(
            chunks
        )
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum()

    for name, gradient in model.gradients(chunks, labels, np.ones(6))._asdict().items():
        epsilon = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, epsilon) - loss(name, -epsilon)) / 2 == pytest.approx(
            (gradient * epsilon).sum(), rel=1e-3
        )


def test_byte_pattern_is_detected_at_any_offset():
    model = ByteCnn(*map(np.zeros_like, ByteCnn.untrained()))
    model.filters[range(4), list(b"spam"), 0] = 1
    model.hidden[0, 0], model.hidden_bias[0], model.output[0] = 1, -2, 1
    texts = ["." * offset + "spam" + "." * (1000 - offset) for offset in range(1001)]
    *spam_scores, clean_score = model.probabilities(
        pa.array([*texts, "." * 500 + "spa.pam" + "." * 500])
    )
    assert min(spam_scores) > clean_score == 0.5


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = jobs.quality_scores(spark, sample_dir).join(
        jobs.read(spark, sample_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        rows(scored.filter("held_out"), "predicted", "quality")
    ).T
    assert (
        predicted[actual == 1].mean() >= 0.97 and predicted[actual == 0].mean() <= 0.1
    )


def test_filter_scores_full_texts_and_preserves_schema_without_shuffle(spark, model):
    rng = random.Random(2)
    texts = [
        prose(rng, 9000),
        junk(rng, 50),
        prose(rng, 500) + junk(rng, 9000),
        "Bace.",
    ]
    docs = make_documents_df(
        spark, [(id, text, None) for id, text in enumerate(texts)] * 2
    )
    filtered = drop_low_quality(docs, model, 0.7)
    assert (filtered.dtypes, rows(filtered, "doc_id")) == (
        docs.dtypes,
        [(0,), (0,), (3,), (3,)],
    )
    assert "Exchange" not in executed_plan(filtered)


def test_training_is_independent_of_partitioning_and_duplicate_rows(examples, model):
    docs, labels = (df.union(df).repartition(5) for df in examples)
    assert all(
        map(np.array_equal, train_quality_model(docs, labels, sample_size=150), model)
    )


def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, odd):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        (1, 1),
        (1, 0),
        (4, 0),
        (5, None),
        (7, 1),
        (9, 1),
        (None, 0),
        (77, 0),
    )
    scores = rows(
        odd,
        coalesce("text", lit("")),
        quality_score(col("text"), train_quality_model(odd, labels)),
    )
    assert all(
        0 <= score <= 1 and score == pytest.approx(dict(scores)[text])
        for text, score in scores
    )


@pytest.mark.parametrize(
    ("labels", "passing"), [([], True), ([(1, 1), (2, 1)], True), ([(1, 0)], False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, odd, labels, passing
):
    model = train_quality_model(odd, make_df(spark, LABELS_SCHEMA, *labels))
    assert drop_low_quality(odd, model, 0.7).count() == passing * odd.count()


def test_empty_input_returns_no_rows(no_documents, examples):
    assert (
        rows(
            drop_low_quality(
                no_documents, train_quality_model(no_documents, examples[1]), 0.7
            )
        )
        == []
    )
