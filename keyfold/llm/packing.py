"""Pack tokenized documents into training sequences of near-equal length using Karmarkar-Karp differencing.

Each task tokenizes its documents and packs them in bounded pools, so texts and token ids are never shuffled or stored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keyfold.llm.arrays import to_record_batches, slice_by_bytes
from keyfold.llm.differencing import pack_windows
from keyfold.llm.documents import text_or_empty
from keyfold.llm.token_ids import Encoder
from keyfold.llm.vocabulary import read_tokenizer_definition
from keyfold.llm.workers import (
    cache_per_worker,
    configure_arrow_batch_size,
    return_unused_memory,
)

# Flush the pool once its pieces would fill this many sequences, to bound task memory.
POOL_SEQUENCES = 1024
ID_BYTES = 4

_SLICE_BYTES = 2**21
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
        **dict.fromkeys(["sequence_id", "offset"], pa.int64()),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.
    Each document is terminated with ``end_id``, and ``ids`` holds a piece's token ids as little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split, into full sequences and up to four shorter pieces. Offsets are
    contiguous from 0. Sequence ids are unique but not consecutive. They depend only on how rows are partitioned, so
    task retries are deterministic.

    A null or empty text yields only ``end_id``, a null ``doc_id`` stays null, and duplicate rows are each packed.
    Texts may have any length, other columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer_definition(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        pieces = _iter_pieces(
            itertools.chain([first_batch], batches), get_encoder(), end_id, capacity
        )
        sequences = enumerate(
            _pack_sequences(pieces, capacity), first_batch["partition"][0].as_py() << 32
        )
        yield from to_record_batches(
            (row for seq_id, seq in sequences for row in _sequence_rows(seq_id, seq)),
            _PIECE_SCHEMA,
            1024,
        )
        return_unused_memory()

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``tokens`` (unpadded length), piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            documents = np.split(ids, offsets[1:-1] + np.arange(1, len(offsets) - 1))
            for doc_id, document in zip(
                batch["doc_id"][row_slice].to_pylist(), documents
            ):
                for start, end in itertools.pairwise(
                    _split_points(len(document), capacity)
                ):
                    yield Piece(
                        doc_id,
                        start,
                        end - start,
                        len(document),
                        document[start:end].tobytes(),
                    )


def _split_points(length: int, capacity: int) -> list[int]:
    """Return the piece boundaries of a document.

    Differencing needs small items to balance sequences, so the remainder of an already split document is subdivided.
    """
    remainder = length % capacity if length > capacity else 0
    return sorted(
        {
            *range(0, length, capacity),
            *(length - remainder // divisor for divisor in (2, 4, 8)),
            length,
        }
    )


def _pack_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    def pack_pool() -> list[list[Piece]]:
        return [
            [pool[i] for i in indices]
            for indices in pack_windows([item.length for item in pool], capacity)
        ]

    pool, pool_tokens = [], 0
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        # Apply a minimum size per piece so that the number of pieces in the pool is also bounded.
        pool_tokens += max(piece.length, capacity // 32)
        if pool_tokens >= POOL_SEQUENCES * capacity:
            yield from pack_pool()
            pool, pool_tokens = [], 0
    yield from pack_pool()


def _sequence_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
    return ((*piece, sequence_id, offset) for piece, offset in zip(pieces, offsets))
