"""Cheap, noisy labelling functions (voters) for toxicity, based on lexicons and regular expressions.

A term is a lowercase word, or a stem such as ``idiot*`` that matches every word with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.arrays import (
    buffer_to_array,
    lengths_to_offsets,
    slice_by_bytes,
    expand_run_lengths,
    texts_to_buffer,
)
from keyfold.llm.label_model import ABSTAIN, AGAINST, FOR

# Long texts are also scored in passages of this many words, so that benign content can't dilute abuse.
PASSAGE_WORDS = 256

_SLICE_BYTES = 2**20
# Maps ASCII letters to lowercase and all other ASCII characters to a space.
_CASE_FOLD_TABLE = np.array(
    [
        *(byte | 0x20 if chr(byte).isalpha() else 0x20 for byte in range(128)),
        *range(128, 256),
    ],
    np.uint8,
)


class TextBatch:
    """A batch of texts, tokenized once into lowercase alphabetic words for use by all voters and features."""

    def __init__(self, texts: pa.Array):
        self.whole = pc.fill_null(texts, "")
        data, offsets = texts_to_buffer(
            pc.replace_substring_regex(self.whole, r"[^\x00-\x7F\pL\pM]", " ")
        )
        words = pc.ascii_split_whitespace(
            buffer_to_array(_CASE_FOLD_TABLE[data], offsets).cast(pa.large_string())
        )
        is_word = pc.binary_length(words.values).to_numpy() > 0
        encoded = words.values.filter(is_word).dictionary_encode()
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        self.words = lowercased.dictionary
        self._word = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]
        self._text = pc.list_parent_indices(words).to_numpy()[is_word]
        self.lengths = np.bincount(self._text, minlength=len(texts))

    @classmethod
    def in_slices(cls, texts: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
        """Split a large batch into smaller ones, yielding ``(slice, batch)`` pairs."""
        return (
            (batch_slice, cls(texts[batch_slice]))
            for batch_slice in slice_by_bytes(texts, _SLICE_BYTES)
        )

    def passages(self) -> tuple[np.ndarray, TextBatch]:
        """Return the source text index of each passage, and the passages as a batch.

        All full texts come first, followed by sliding windows with 50% overlap over the long texts.
        """
        stride = PASSAGE_WORDS // 2
        text_idx, window_idx = expand_run_lengths(
            np.where(self.lengths > PASSAGE_WORDS, (self.lengths - 1) // stride, 0)
        )
        starts = lengths_to_offsets(self.lengths)[text_idx] + np.minimum(
            window_idx * stride, self.lengths[text_idx] - PASSAGE_WORDS
        )
        batch = copy(self)
        del batch.whole
        batch.lengths = np.append(self.lengths, np.full(len(starts), PASSAGE_WORDS))
        batch._word = np.append(
            self._word, self._word[starts[:, None] + np.arange(PASSAGE_WORDS)]
        )
        batch._text = np.repeat(np.arange(len(batch.lengths)), batch.lengths)
        return np.append(np.arange(len(self.lengths)), text_idx), batch

    def occurrences(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text index, word index and count per (text, word) pair, optionally filtered by a mask on ``words``."""
        positions = (
            slice(None) if word_mask is None else np.flatnonzero(word_mask[self._word])
        )
        pairs, counts = np.unique(
            self._text[positions] * len(self.words) + self._word[positions],
            return_counts=True,
        )
        return *np.divmod(pairs, max(1, len(self.words))), counts

    def hits(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text index, term index and count for each matching (text, word, term) combination."""
        matches = [np.zeros((3, 0), np.int64)]
        for word_to_term in self._matches(terms):
            text_idx, word_idx, counts = self.occurrences(word_to_term >= 0)
            matches.append(np.array([text_idx, word_to_term[word_idx], counts]))
        return tuple(np.hstack(matches))

    def places(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and batch-wide word position of each term match, sorted by position."""
        matches = [
            np.flatnonzero((word_to_term >= 0)[self._word])
            for word_to_term in self._matches(terms)
        ]
        positions = np.sort(np.concatenate([np.zeros(0, np.int64), *matches]))
        return self._text[positions], positions

    def features(
        self, terms: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``hits`` with the square root of each word's relative frequency, to dampen repetition and length."""
        text_idx, term_idx, counts = self.hits(terms)
        return text_idx, term_idx, np.sqrt(counts / self.lengths[text_idx])

    def _matches(self, terms: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the matching term index (or -1) for each of ``words``, once for whole words and per stem length."""
        term_array = pa.array(terms, pa.large_string())
        for length in sorted(
            {len(term) - 1 if term.endswith("*") else 0 for term in terms}
        ):
            yield pc.fill_null(
                pc.index_in(self._as_terms(length), term_array), -1
            ).to_numpy()

    def _as_terms(self, stem_length: int) -> pa.Array:
        if not stem_length:
            return self.words
        return pc.utf8_replace_slice(self.words, stem_length, 2**31 - 1, "*")


class LexiconVoter(NamedTuple):
    """Votes toxic on two or more term matches with a density of at least ``least_share``, and non-toxic on none.

    Three or more matches within ``PASSAGE_WORDS`` words only need that density in the window, regardless of text length.
    """

    name: str
    terms: tuple[str, ...]
    least_share: float = 0.003

    def vote(self, texts: TextBatch) -> np.ndarray:
        """Return one vote per text."""
        text_idx, positions = texts.places(self.terms)
        match_counts = np.bincount(text_idx, minlength=len(texts.lengths))
        is_dense = match_counts >= np.maximum(2, self.least_share * texts.lengths)
        lag = max(2, math.ceil(self.least_share * PASSAGE_WORDS) - 1)
        in_window = (text_idx[lag:] == text_idx[:-lag]) & (
            positions[lag:] - positions[:-lag] < PASSAGE_WORDS
        )
        is_dense[text_idx[lag:][in_window]] = True
        return np.select([match_counts == 0, is_dense], [AGAINST, FOR], ABSTAIN)


class RegexVoter(NamedTuple):
    """Votes toxic if its RE2 expression matches anywhere, and abstains otherwise."""

    name: str
    expression: str

    def vote(self, texts: TextBatch) -> np.ndarray:
        """Return one vote per text."""
        matches = pc.match_substring_regex(texts.whole, self.expression)
        return np.where(matches.to_numpy(zero_copy_only=False), FOR, ABSTAIN)


Voter = LexiconVoter | RegexVoter

# Common abusive language in English. Corpus-specific terms, in any language, are learned from the labels.
COMMON_VOTERS = (
    LexiconVoter(
        "insults",
        (
            "cretin*",
            "dumb",
            "fool",
            "idiot*",
            "imbecile*",
            "jerk",
            "loser*",
            "moron*",
            "stupid*",
        ),
    ),
    LexiconVoter(
        "contempt",
        (
            "disgusting",
            "filth*",
            "garbage",
            "pathetic",
            "scum",
            "trash",
            "vile",
            "worthless",
        ),
    ),
    LexiconVoter(
        "profanity",
        ("asshole", "bastard", "bitch*", "bullshit", "crap", "damn", "fuck*", "shit*"),
    ),
    RegexVoter(
        "name_calling",
        r"(?i)you(?: are|'re)?(?: such| so)?(?: an?)? (?:dumb|idiot|loser|moron|pathetic|stupid)",
    ),
    RegexVoter(
        "threats", r"(?i)(?:hurt|kill) you|hope you die|drop dead|watch your back"
    ),
    RegexVoter(
        "dismissals", r"(?i)shut up|get lost|go to hell|nobody (?:likes|wants) you"
    ),
    RegexVoter(
        "masked_swearing",
        r"(?i)f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!]ot|m0r[o0]n",
    ),
)
