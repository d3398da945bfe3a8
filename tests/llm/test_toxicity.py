"""Tests for voters, the label model against ground truth, and held-out accuracy. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from keyfold.llm import jobs
from keyfold.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel
from keyfold.llm.terms import select_toxic_terms
from keyfold.llm.toxicity import toxicity_score, train_toxicity_model
from keyfold.llm.voters import LexiconVoter, RegexVoter, TextBatch
from tests.llm.corpus import make_documents_df, prose, words
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, label int"


def make_text_with_abuse(rng, toxic_terms):
    tokens = words(rng, rng.randrange(40, 160)) + toxic_terms
    return " ".join(rng.sample(tokens, len(tokens)))


def test_voters_match_words_ignoring_case_and_punctuation():
    texts = TextBatch(
        pa.array(
            [
                "IDIOTS,“Ärger”!",
                "one idiot",
                None,
                "",
                "idiom, ärgerlich",
                "idiot " * 2 + "a " * 999,
            ]
        )
    )
    lexicon = LexiconVoter("test", ("idiot*", "ärger"))
    assert lexicon.vote(texts).tolist() == [
        FOR,
        ABSTAIN,
        AGAINST,
        AGAINST,
        AGAINST,
        ABSTAIN,
    ]
    assert RegexVoter("test", "^one").vote(texts).tolist() == [
        ABSTAIN,
        FOR,
        *[ABSTAIN] * 4,
    ]


def test_lexicon_voter_detects_dense_passage_in_long_text():
    filler = "a " * 2000
    texts = [
        filler + "idiot " * 3 + filler,
        ("idiot " + filler) * 3,
        filler + "idiot " * 2,
        "idiot " + filler,
    ]
    assert LexiconVoter("test", ("idiot*",)).vote(
        TextBatch(pa.array(texts))
    ).tolist() == [FOR, *[ABSTAIN] * 3]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(30_000) < 0.3
    accuracies = [0.9, 0.85, 0.8, 0.8, 0.75, 0.6]
    predictions = [
        np.where(rng.random(len(truth)) < accuracy, truth, ~truth)
        for accuracy in accuracies
    ]
    votes = np.column_stack(
        [
            np.where(rng.random(len(truth)) < 0.2, ABSTAIN, predicted)
            for predicted in predictions
        ]
    )
    # Duplicate the least accurate voter twice, which would let it outvote better ones in a majority vote.
    votes = votes[:, [0, 1, 2, 3, 4, 5, 5, 5]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies() == pytest.approx([*accuracies, 0.6, 0.6], abs=0.03)
    assert model.correlations()[5, 6] > 0.95 and abs(model.correlations()[0, 1]) < 0.1
    majority = (votes == FOR).sum(axis=1) > (votes == AGAINST).sum(axis=1)
    assert ((model.posteriors(votes) >= 0.5) == truth).mean() > (
        majority == truth
    ).mean() + 0.05


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    rng = random.Random(1)
    toxic_terms = ["idiot", "moron", "scum", "worthless", "zorgle", "blarp"]
    docs = make_documents_df(
        spark,
        [
            (id, make_text_with_abuse(rng, [] if id % 8 else toxic_terms), None)
            for id in range(400)
        ],
    )
    model = train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA))
    toxic_score, clean_score = model.probabilities(
        pa.array(["you zorgle, you blarp", prose(rng, 100)])
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_classifier_learns_toxicity_in_unknown_language_from_few_labels(spark):
    rng = random.Random(2)
    texts = [
        make_text_with_abuse(
            rng, [] if id % 6 else ["xyzzy" + suffix for suffix in words(rng, 3)]
        )
        for id in range(900)
    ]
    docs = make_documents_df(
        spark, [(id, text, None) for id, text in enumerate(texts[:600])]
    )
    model = train_toxicity_model(
        docs,
        make_df(spark, LABELS_SCHEMA, *((id, int(id % 6 == 0)) for id in range(60))),
    )
    assert (model.probabilities(pa.array(texts[600:])) >= 0.5).tolist() == [
        id % 6 == 0 for id in range(600, 900)
    ]


def test_selects_all_predominantly_toxic_terms(spark):
    term_counts = spark.range(10_000).selectExpr(
        "string(id) AS term", "id % 2 * 9 AS toxic", "9 AS seen"
    )
    assert set(select_toxic_terms(term_counts)) == {
        str(id) for id in range(1, 10_000, 2)
    }


def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_terms(spark):
    rng = random.Random(4)
    texts = [
        make_text_with_abuse(rng, [] if id % 6 else ["zorgle", "blarp", "xyzzy"])
        for id in range(700)
    ]
    long_text = words(rng, 8000) + ["idiot", "moron"] * 70
    rng.shuffle(long_text)
    near_duplicates = [
        [word if rng.random() > 0.005 else "edited" for word in long_text]
        for _ in range(100)
    ]
    duplicates = [" ".join(text) for text in [*[long_text] * 100, *near_duplicates]]
    docs = make_documents_df(
        spark, [(id, text, None) for id, text in enumerate(texts[:400] + duplicates)]
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((id, int(id % 6 == 0 or id >= 400)) for id in range(600)),
    )
    model = train_toxicity_model(docs, labels)
    assert (model.probabilities(pa.array(texts[400:])) >= 0.5).tolist() == [
        id % 6 == 0 for id in range(400, 700)
    ]
    assert not set(model.terms) & (set(long_text) - set(" ".join(texts[:400]).split()))


def test_detects_toxic_passage_anywhere_in_long_text_without_false_positives(spark):
    rng = random.Random(5)
    toxic_terms = ["idiot", "moron", "scum", "worthless"]
    docs = make_documents_df(
        spark,
        [
            (id, make_text_with_abuse(rng, [] if id % 8 else toxic_terms), None)
            for id in range(400)
        ],
    )
    model = train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA))
    clean_words = words(rng, 20_000)
    texts = [
        " ".join([*clean_words[:i], *toxic_terms, *clean_words[i:]])
        for i in (0, 254, 10_000, 20_000)
    ]
    assert model.probabilities(pa.array(texts)).min() >= 0.5
    assert (
        model.probabilities(
            pa.array([" ".join(clean_words), prose(rng, 100_000)])
        ).max()
        < 0.1
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = jobs.toxicity_scores(spark, sample_dir).join(
        jobs.read(spark, sample_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        rows(scored.filter("held_out"), "predicted", "toxic")
    ).T
    assert (
        predicted[actual == 1].mean() >= 0.8 and predicted[actual == 0].mean() <= 0.03
    )


def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, odd):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        (1, 1),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, None),
        (7, 0),
        (None, 1),
        (77, 0),
    )
    scores = rows(
        odd,
        coalesce("text", lit("")),
        toxicity_score(col("text"), train_toxicity_model(odd, labels)),
    )
    assert all(
        0 <= score <= 1 and score == pytest.approx(dict(scores)[text])
        for text, score in scores
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark, no_documents):
    model = train_toxicity_model(no_documents, make_df(spark, LABELS_SCHEMA))
    assert rows(no_documents, toxicity_score(col("text"), model)) == []
    assert model.probabilities(pa.array(["anything", None])).max() < 0.01
