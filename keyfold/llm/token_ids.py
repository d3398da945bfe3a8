"""Byte-level BPE encoding that returns the same token IDs as the ``tokenizers`` library, several times faster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken

from keyfold.llm.arrays import buffer_to_array, lengths_to_offsets, texts_to_buffer
from keyfold.llm.vocabulary import Vocabulary, load_tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_LONGEST_PLAIN_WORD = 256


class Encoder:
    """Splits texts into words at spaces that no token can span, and encodes each distinct word once per batch.

    Plain words are encoded in a single ``tiktoken`` call. The rest fall back to ``tokenizers``: long words, words that
    may contain a special token, and words with characters from U+0800 up, whose class varies by Unicode version.
    """

    def __init__(self, definition: str):
        vocabulary = Vocabulary(definition)
        self._library = load_tokenizer(definition)
        self._quick = tiktoken.Encoding(
            "",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(vocabulary.ids.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.ids.values())] = [
            len(token) for token in vocabulary.ids
        ]
        special_starts = [special.encode()[0] for special in vocabulary.specials]
        self._starts_word = ~np.isin(
            np.arange(256), _WHITE_SPACE_STARTS + special_starts
        )
        self._is_unusual = np.isin(
            np.arange(256), [*range(0xE0, 0x100), *special_starts]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the ``len(texts) + 1`` offsets that delimit them."""
        data, text_offsets = texts_to_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffer_to_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token IDs for each word."""
        data, offsets = texts_to_buffer(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        has_space_prefix = (
            (lengths > 1)
            & (data[starts] == 0x20)
            & self._starts_word[data.take(starts + 1, mode="clip")]
        )
        is_plain = has_space_prefix & (lengths <= _LONGEST_PLAIN_WORD)
        is_plain[
            np.searchsorted(offsets, np.flatnonzero(self._is_unusual[data]), "right")
            - 1
        ] = False

        plain_data, plain_offsets = texts_to_buffer(words.filter(is_plain))
        ids = self._quick.encode_to_numpy(
            plain_data.tobytes().decode(), disallowed_special=()
        )
        fast_ids = pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), plain_offsets),
            ids,
        )
        fallback_words = (word.decode() for word in words.filter(~is_plain).to_pylist())
        fallback_ids = pa.array(
            [
                self._library.encode(word, add_special_tokens=False).ids
                for word in fallback_words
            ],
            fast_ids.type,
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(indices)
