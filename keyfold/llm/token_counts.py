"""Compute exact token counts from a tokenizer compiled into a transition table, without materializing the tokens.

Texts are split into short chunks, and thousands of chunks run through the table in lockstep. Each chunk yields a state
map from every possible entry state to its exit state and the number of tokens emitted. A parallel prefix scan composes
these maps to get the actual state and cumulative count at the end of every chunk.

Each text is one row, so all its chunks are in the same task. The scan is vectorized within the task, with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from keyfold.llm.arrays import lengths_to_offsets, expand_run_lengths, texts_to_buffer
from keyfold.llm.documents import text_or_empty
from keyfold.llm.transducer import END_SYMBOL, NUM_SYMBOLS, Transducer
from keyfold.llm.vocabulary import Vocabulary, read_tokenizer_definition
from keyfold.llm.workers import cache_per_worker, configure_arrow_batch_size

CHUNK_BYTES = 128
# Reset a worker's table once it exceeds this many states. This bounds memory and does not affect the counts.
MAX_STATES = 250_000

_CHUNK_BATCH_SIZE = 4096
_LOOK_BACK = 24
_MAX_SPECULATION_DISTANCE = 256
# Each transition is bit-packed into one integer: the (state, symbol) key, the target state, then the token count.
_TARGET_BITS, _COUNT_BITS = 22, 10
_KEY_SHIFT = _TARGET_BITS + _COUNT_BITS
_STATES = 2**_TARGET_BITS


class TransitionTable:
    """A transducer with integer state ids, whose transitions are compiled lazily on first use.

    The full table for a real vocabulary would take gigabytes, but a corpus uses only a small fraction of it.
    Transitions are cached in a linear-probing hash table, with lookups vectorized across chunks.
    """

    def __init__(self, transducer: Transducer):
        self._transducer = transducer
        self.states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._slots = np.full(2**16, -1, np.int64)
        self._used = 0
        self.number(Transducer.START)

    def number(self, state: tuple) -> int:
        """Return the id of a state, assigning one if it is new. The start state has id 0."""
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of symbols from its entry state, and return the exit states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for row in symbols:
            transitions = self._transitions(states * NUM_SYMBOLS + row)
            counts += transitions & (2**_COUNT_BITS - 1)
            states = (transitions >> _COUNT_BITS) & (_STATES - 1)
        return states, counts

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        indices = self._home(keys)
        entries = self._slots[indices]
        unresolved = np.flatnonzero(entries >> _KEY_SHIFT != keys)
        probing = unresolved[entries[unresolved] >= 0]
        distance = 1
        while len(probing):
            entries[probing] = candidates = self._slots.take(
                indices[probing] + distance, mode="wrap"
            )
            probing = probing[
                (candidates >= 0) & (candidates >> _KEY_SHIFT != keys[probing])
            ]
            distance += 1
        missing = unresolved[entries[unresolved] < 0]
        if len(missing):
            missing_keys = keys[missing].tolist()
            compiled = {key: self._compile(key) for key in dict.fromkeys(missing_keys)}
            entries[missing] = [compiled[key] for key in missing_keys]
            self._store(np.array(list(compiled.values())))
        return entries

    def _compile(self, key: int) -> int:
        target, num_tokens = self._transducer.step(
            self.states[key // NUM_SYMBOLS], key % NUM_SYMBOLS
        )
        return (
            ((key << _TARGET_BITS) | self.number(target)) << _COUNT_BITS
        ) | num_tokens

    def _store(self, transitions: np.ndarray) -> None:
        self._used += len(transitions)
        if 4 * self._used > len(self._slots):
            transitions = np.concatenate([self._slots[self._slots >= 0], transitions])
            self._slots = np.full(2 ** (4 * self._used).bit_length(), -1, np.int64)
        indices = self._home(transitions >> _KEY_SHIFT)
        while len(transitions):
            is_free = self._slots[indices] < 0
            self._slots[indices[is_free]] = transitions[is_free]
            collided = self._slots[indices] != transitions
            transitions = transitions[collided]
            indices = (indices[collided] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's initial slot using Fibonacci hashing (multiplying by 2^32 over the golden ratio)."""
        return ((keys * 0x9E3779B1) & 0xFFFFFFFF) >> (
            33 - len(self._slots).bit_length()
        )


class TokenCounter:
    """Count tokens within a task, reusing the transition table across batches."""

    def __init__(
        self,
        definition: str,
        chunk_bytes: int = CHUNK_BYTES,
        max_states: int = MAX_STATES,
    ):
        self._chunk_bytes = chunk_bytes
        self._max_states = max_states
        self._transducer = Transducer(Vocabulary(definition))
        self._table = TransitionTable(self._transducer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = texts_to_buffer(texts)
        # Each text's last chunk is padded with at least one END_SYMBOL, so a batch's chunks form a single stream.
        chunk_counts = np.diff(offsets) // self._chunk_bytes + 1
        text_ids, chunk_positions = expand_run_lengths(chunk_counts)
        starts = offsets[text_ids] + chunk_positions * self._chunk_bytes
        ends = offsets[text_ids + 1]
        byte_positions = np.arange(self._chunk_bytes, dtype=np.int16)[:, None]
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, self._chunk_bytes)), self._chunk_bytes
        )
        cumulative_counts = np.zeros(len(text_ids) + 1, np.int64)
        state = Transducer.START
        for batch_start in range(0, len(text_ids), _CHUNK_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            symbols = np.ascontiguousarray(windows[starts[batch_slice]].T, np.int16)
            symbols[byte_positions >= ends[batch_slice] - starts[batch_slice]] = (
                END_SYMBOL
            )
            if len(self._table.states) > self._max_states:
                self._table = TransitionTable(self._transducer)
            next_states, token_counts, final_states = self._state_maps(
                symbols, self._table.number(state)
            )
            next_states, token_counts = compose_prefixes(next_states, token_counts)
            cumulative_counts[1:][batch_slice] = (
                cumulative_counts[batch_start] + token_counts[:, 0]
            )
            state = self._table.states[final_states[next_states[-1, 0]]]
        return np.diff(cumulative_counts[lengths_to_offsets(chunk_counts)])

    def _state_maps(
        self, symbols: np.ndarray, start_state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-chunk state maps in ``compose_prefixes`` input format, and the last chunk's exit states."""
        cases, exit_states, counts = self._run_possible_cases(symbols, start_state)
        chunk, slot = expand_run_lengths(np.bincount(cases // _STATES))
        is_last = chunk == symbols.shape[1] - 1
        next_slot = slot.take(
            np.searchsorted(cases, (chunk + 1) * _STATES + exit_states), mode="clip"
        )
        next_states, token_counts = np.zeros(
            (2, symbols.shape[1], slot.max() + 1), np.int64
        )
        next_states[chunk, slot], token_counts[chunk, slot] = (
            np.where(is_last, slot, next_slot),
            counts,
        )
        return next_states, token_counts, exit_states[is_last]

    def _run_possible_cases(self, symbols: np.ndarray, start_state: int) -> np.ndarray:
        """Run chunks speculatively and return three rows: the sorted cases, their exit states and their token counts.

        A case packs a chunk index and an entry state into one integer. Mapping every state would be too expensive, so
        only those that can occur are covered. One entry state is predicted from the bytes before each chunk, and more
        are added until every exit state of a chunk is an entry state of the next.
        """
        num_chunks = symbols.shape[1]
        pending = np.arange(num_chunks) * _STATES + np.append(
            start_state, self._guess_exits(symbols[:, :-1])
        )
        results, lookahead = np.zeros((3, 0), np.int64), 1
        while len(pending):
            chunk, entry_states = np.divmod(pending, _STATES)
            exit_states, counts = self._table.run(
                entry_states, symbols.take(chunk, axis=1)
            )
            results = np.hstack([results, [pending, exit_states, counts]])
            missing_cases = np.setdiff1d(
                (chunk + 1) * _STATES + exit_states, results[0]
            )
            # Mispredictions recur in periodic text, so try each new state on a growing number of later chunks.
            cases = np.setdiff1d(
                missing_cases[:, None] + np.arange(lookahead) * _STATES, results[0]
            )
            pending = cases[cases < num_chunks * _STATES]
            lookahead = min(2 * lookahead, _MAX_SPECULATION_DISTANCE)
        return results[:, np.argsort(results[0])]

    def _guess_exits(self, symbols: np.ndarray) -> np.ndarray:
        """Predict each chunk's exit state by running its last few bytes as a new text, starting at their last space."""
        tails = symbols[-_LOOK_BACK:].copy()
        before_last_space = np.logical_or.accumulate(tails[:0:-1] == 0x20)[::-1]
        tails[:-1][before_last_space] = END_SYMBOL
        return self._table.run(np.zeros(tails.shape[1], np.int64), tails)[0]


def compose_prefixes(
    next_states: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the per-chunk state maps with an inclusive prefix scan, in O(log n) vectorized steps.

    When entered in its local state ``s``, chunk ``c`` emits ``token_counts[c, s]`` tokens and enters the next chunk in
    that chunk's local state ``next_states[c, s]``. The result has the same layout, but covers chunks 0 through ``c``,
    with ``s`` as the entry state of the first chunk.
    """
    next_states = next_states.copy()
    token_counts = token_counts.copy()
    stride = 1
    while stride < len(next_states):
        entry_states = next_states[:-stride].copy()
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], entry_states, axis=1
        )
        next_states[stride:] = np.take_along_axis(
            next_states[stride:], entry_states, axis=1
        )
        stride *= 2
    return next_states, token_counts


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Return a full text's token count, matching the ``tokenizers`` library without added special tokens; 0 for null.

    A special token string within the text counts as one token, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batch_size(spark)
    get_counter = cache_per_worker(
        spark, TokenCounter, read_tokenizer_definition(tokenizer_path)
    )

    @arrow_udf("bigint")
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return count_batch(make_valid_utf8(text))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document, in a single pass without a shuffle.

    Both counts are 0 for null and empty texts, a null ``doc_id`` stays null, and duplicate rows are each counted.
    Texts may have any length, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, text_or_empty(), tokenizer_path).alias(
            "n_tokens"
        ),
    )
