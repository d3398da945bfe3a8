"""Tests for token counts and token ids against the ``tokenizers`` library."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keyfold.llm import jobs
from keyfold.llm.token_counts import TokenCounter, compose_prefixes, count_tokens
from keyfold.llm.token_ids import Encoder
from keyfold.llm.vocabulary import Vocabulary, read_tokenizer_definition, tokenizer_file
from tests.llm.corpus import make_edge_case_documents
from tests.support import executed_plan, rows

# Edge cases for pre-tokenization and BPE merges: whitespace, contractions, repeated characters, partial special tokens.
EDGE_CASE_STRINGS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "​",
        "\0",
    ),
    *(
        "'",
        "'s",
        "'S",
        "'re",
        "'l",
        "l",
        "e",
        "a",
        "aa",
        "the",
        "ing",
        "1",
        "00",
        "½",
        "!",
        "...",
        "-",
        "=",
    ),
    *("é", "́", "я", "中", "😀", "<|endoftext|>", "<|endof", "text|>", "<"),
]


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    return read_tokenizer_definition(tokenizer_path)


@pytest.fixture(scope="module")
def texts(definition):
    rng = random.Random(8)
    tokens = [token.decode(errors="ignore") for token in Vocabulary(definition).ids]
    characters = [
        chr(code_point)
        for code_point in [
            *range(0x800),
            *range(0x800, 0xD800, 13),
            *range(0xE000, 0x32000, 61),
        ]
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(60)))
        for parts in (EDGE_CASE_STRINGS, tokens, [token.strip() for token in tokens])
        for _ in range(200)
    ]
    periodic = [
        "b" + "a" * 600_000,
        " " * 50_000 + "x",
        "x" + "abc" * 20_000,
        "=" * 10_001,
        "中文" * 5000,
        "7" * 9999,
    ]
    return [
        "",
        *random_texts,
        *periodic,
        "".join(f" a{char}'s 1{char}" for char in characters),
        "",
    ]


@pytest.mark.parametrize(("chunk_bytes", "max_states"), [(128, 250_000), (7, 5000)])
def test_counts_match_library_across_chunk_and_state_table_sizes(
    definition, texts, library_ids, chunk_bytes, max_states
):
    counts = TokenCounter(definition, chunk_bytes, max_states).count(pa.array(texts))
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


def test_ids_match_library(definition, texts, library_ids):
    encoder = Encoder(definition)
    for batch in (texts, [""], [" plain words"], ["中"]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            library_ids(text) for text in batch
        ]


def test_prefix_scan_matches_sequential_state_transitions():
    transitions, emitted = np.random.default_rng(1).integers(4, size=(2, 37, 4))
    states, counts = np.arange(4), np.zeros(4)
    for chunk, (scanned_states, scanned_counts) in enumerate(
        zip(*compose_prefixes(transitions, emitted))
    ):
        states, counts = transitions[chunk, states], counts + emitted[chunk, states]
        assert (scanned_states.tolist(), scanned_counts.tolist()) == (
            states.tolist(),
            counts.tolist(),
        )


def test_counts_tokens_for_each_edge_case_row_without_shuffle(
    odd, tokenizer_path, library_ids
):
    token_counts = count_tokens(odd, tokenizer_path)
    expected = [
        (id, len((text or "").encode()), len(library_ids(text)))
        for id, text, _ in make_edge_case_documents()
    ]
    assert sorted(rows(token_counts), key=repr) == sorted(expected, key=repr)
    assert "Exchange" not in executed_plan(token_counts)


def test_invalid_bytes_count_as_replacement_character(
    spark, tokenizer_path, library_ids
):
    # The input is deliberately invalid UTF-8.
    malformed = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows(count_tokens(malformed, tokenizer_path)) == [
        (1, 3, len(library_ids("a�b")))
    ]


def test_empty_input_returns_no_rows(no_documents, tokenizer_path):
    assert rows(count_tokens(no_documents, tokenizer_path)) == []


def test_sample_corpus_counts_match_library(spark, sample_dir, library_ids):
    texts = rows(jobs.read(spark, sample_dir, "documents"), "doc_id", "text")
    counts = [(id, len(text.encode()), len(library_ids(text))) for id, text in texts]
    assert rows(jobs.document_tokens(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in counts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(tokenizer_file("word_bpe_49k.json"))
