"""NumPy views of Arrow batches, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer in an Arrow binary array without copying it; the inverse of ``texts_to_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive slices of whole texts, about ``target_bytes`` each, to bound a task's working memory."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    return _equal_value_slices(lengths_to_offsets(lengths)[:-1] // target_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[dict[str, list]]:
    """Yield each group as a dict of columns. The partition must be sorted by the integer column ``key``."""

    def iter_fragments() -> Iterator[tuple[int, dict[str, list]]]:
        for batch in batches:
            keys, named_columns = batch[key].to_numpy(), list(
                zip(batch.schema.names, batch.columns)
            )
            for run in _equal_value_slices(keys):
                yield keys[run.start], {
                    name: _as_list(values[run]) for name, values in named_columns
                }

    for _, fragments in groupby(iter_fragments(), itemgetter(0)):
        group, *rest = (fragment for _, fragment in fragments)
        for fragment in rest:
            for name, values in fragment.items():
                group[name] += values
        yield group


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most ``batch_size`` rows."""
    for _, indexed_rows in groupby(enumerate(rows), lambda pair: pair[0] // batch_size):
        yield pa.record_batch(
            [list(values) for values in zip(*(row for _, row in indexed_rows))],
            schema=schema,
        )


def _as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list, with numeric list elements as NumPy arrays."""
    return (
        [item.values.to_numpy() for item in values]
        if pa.types.is_list(values.type)
        else values.to_pylist()
    )


def _equal_value_slices(values: np.ndarray) -> list[slice]:
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]
