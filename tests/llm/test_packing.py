"""Tests for Karmarkar-Karp differencing against a reference implementation, and round-trip tests for packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import rand

from keyfold.llm import jobs
from keyfold.llm.differencing import pack_windows, partition
from keyfold.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import make_documents_df, make_edge_case_documents, prose
from tests.support import executed_plan, rows


def compute_reference_loads(sizes, num_windows):
    partials = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: loads[-1] - loads[0])
        partials.append(
            sorted(
                left + right
                for left, right in zip(partials.pop(), reversed(partials.pop()))
            )
        )
    return [load for load in partials[0] if load]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def get_validated_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(pieces, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id] and 0 < length <= capacity - offset
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("count", [1, 2, 3, 10, 50])
def test_differencing_matches_reference_loads(count):
    sizes = random.Random(count).sample(range(1, 10**12), 40)
    windows = partition(sizes, count)
    assert sorted(load for load, _ in windows) == compute_reference_loads(sizes, count)
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)
    assert sorted(item for _, items in windows for item in items) == list(range(40))


def test_window_count_increases_until_none_exceeds_capacity():
    assert sorted(pack_windows([6, 6, 6], 10)) == [[0], [1], [2]]
    assert sorted(pack_windows([6, 6, 4, 4], 10), key=len) in (
        [[0, 2], [1, 3]],
        [[0, 3], [1, 2]],
    )
    assert pack_windows([], 10) == []
    with pytest.raises(ValueError, match="capacity"):
        pack_windows([11], 10)


def test_each_token_of_edge_case_rows_is_packed_exactly_once(
    odd, tokenizer_path, library_ids
):
    pieces = pack_documents(odd, tokenizer_path, end_id=1, capacity=100)
    expected = Counter()
    actual = Counter()
    for doc_id, text, _ in make_edge_case_documents():
        ids = [*library_ids(text), 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for doc_id, doc_tokens, start, ids in rows(
        pieces, "doc_id", "doc_tokens", "start", "ids"
    ):
        actual.update(
            (doc_id, doc_tokens, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
    assert actual == expected
    assert sum(get_validated_sequence_lengths(pieces, 100)) == expected.total()
    assert pieces.filter("doc_tokens <= 100 AND start > 0").isEmpty()
    assert "Exchange" not in executed_plan(pieces)


def test_sample_corpus_is_fully_packed_with_little_padding(
    spark, sample_dir, library_ids
):
    pieces = jobs.packed_pieces(spark, sample_dir)
    packed_counts = Counter()
    texts = rows(jobs.read(spark, sample_dir, "documents"), "doc_id", "text")
    ids = {doc_id: [*library_ids(text), 1] for doc_id, text in texts}
    for doc_id, start, length, checksum in rows(
        pieces, "doc_id", "start", "length", "ids_crc32"
    ):
        assert (start, checksum) == (
            packed_counts[doc_id],
            zlib.crc32(as_bytes(ids[doc_id][start : start + length])),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert np.mean(get_validated_sequence_lengths(pieces, 2048)) > 0.97 * 2048


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_path):
    rng = random.Random(1)
    docs = make_documents_df(
        spark, [(id, prose(rng, rng.randrange(8)), None) for id in range(6000)]
    ).coalesce(1)
    first, second = (
        pack_documents(docs.sortWithinPartitions(rand(seed)), tokenizer_path, 1, 32)
        for seed in (1, 2)
    )
    assert rows(first) == rows(second)
    assert len(get_validated_sequence_lengths(first, 32)) > 1024


def test_assembled_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_path
):
    docs = make_documents_df(spark, [(1, " a" * 7, None), (2, " a" * 8, None)])
    sequences = assemble_sequences(
        pack_documents(docs, tokenizer_path, 1, capacity=12), capacity=12, pad_id=9
    )
    assert rows(sequences, "tokens", "offsets", "ids") == [
        (8, [0], as_bytes([257] * 7 + [1])),
        (9, [0], as_bytes([257] * 8 + [1, 9, 9, 9])),
    ]


def test_empty_input_returns_no_rows(no_documents, tokenizer_path):
    assert (
        rows(assemble_sequences(pack_documents(no_documents, tokenizer_path, 1))) == []
    )
