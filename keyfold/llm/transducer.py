"""A byte-level BPE tokenizer as a deterministic transducer whose transitions output token counts.

It composes two state machines: ``PreTokenizer`` splits text into words, and ``BpeMerger`` counts each word's tokens.
This module defines their states and transitions; ``token_counts`` compiles them into a transition table and runs it.
"""

from __future__ import annotations

import codecs
import math
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

from tokenizers.pre_tokenizers import ByteLevel

from keyfold.llm.vocabulary import Vocabulary

# The input alphabet is the 256 byte values plus this end-of-text symbol, which resets to the initial state.
END_SYMBOL = 256
NUM_SYMBOLS = 257

# Contraction suffixes that byte-level BPE treats as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Character classes, each identified by a representative character.
_LETTER = "a"
_NUMBER = "1"
_OTHER = "!"
_SPACE = " "
_CACHE_SIZE = 2**16


class PreTokenizer:
    """Splits characters into words. Its state is the current word's character class, if any, and a lookahead buffer."""

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._class_of = lru_cache(_CACHE_SIZE)(self._classify)

    def split(
        self, word_class: str | None, buffer: str, closed: bool
    ) -> tuple[list[tuple[bool, str]], str | None, str]:
        """Return the resolved parts of ``buffer``, each flagged if a word boundary precedes it, and the new state.

        ``closed`` marks the end of input, which flushes the whole buffer.
        """
        parts = []
        while buffer:
            char_class, size = self._class_of(buffer[0]), 1
            ends_word = char_class != word_class
            next_class = char_class
            if char_class == _SPACE and len(buffer) == 1 and not closed:
                return (
                    [*parts, (ends_word, "")],
                    None if ends_word else word_class,
                    buffer,
                )
            if (
                char_class == _SPACE
                and buffer[1:]
                and self._class_of(buffer[1]) != _SPACE
            ):
                # The last whitespace character before a word is split off; if it is a space, it prefixes that word.
                ends_word = True
                next_class = self._class_of(buffer[1]) if buffer[0] == " " else None
            elif buffer[0] == "'" and ends_word:
                if contraction := next(
                    (suffix for suffix in _CONTRACTIONS if buffer.startswith(suffix)),
                    None,
                ):
                    size, next_class = len(contraction), None
                elif not closed and any(
                    suffix.startswith(buffer) for suffix in _CONTRACTIONS
                ):
                    return [*parts, (True, "")], None, buffer
            parts.append((ends_word, buffer[:size]))
            word_class, buffer = next_class, buffer[size:]
        return parts, word_class, ""

    def _classify(self, character: str) -> str:
        """Classify a character by probing the ``tokenizers`` library, so that both use the same Unicode version."""
        pre_tokenize = self._library.pre_tokenize_str
        return next(
            (
                probe
                for probe in (_LETTER, _NUMBER, _OTHER)
                if len(pre_tokenize(probe + character)) == 1
            ),
            _SPACE,
        )


class BpeMerger:
    """Counts the BPE tokens of a word byte by byte.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund et al.,
    "Constructing a BPE Tokenization DFA", 2024). Every prefix of a word thus has a unique last token. A state holds:

    - that last token, and the number of tokens in the prefix that have not been emitted yet;
    - the partial matches of longer tokens. Each has the bytes matched so far, a bitmask of the tokens with that prefix
      (in sorted order) that are compatible with their left neighbour, and the number of pending tokens before it.

    A step emits the minimum of these pending counts, which keeps the number of states finite.
    """

    START = (b"", 0, ())

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = sorted(vocabulary.ids)
        self._parts = {
            left + right: (rank, right)
            for rank, (left, right) in enumerate(vocabulary.merges)
        }
        self._extensions = defaultdict(list)
        for rank, (left, right) in enumerate(vocabulary.merges):
            self._extensions[left].append((rank, right))
        self._range_of = lru_cache(_CACHE_SIZE)(self._find_range)
        self._followers = lru_cache(_CACHE_SIZE)(self._find_followers)
        self._built_on = lru_cache(_CACHE_SIZE)(self._find_built_on)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Consume one byte of the word and return the next state and the number of tokens emitted."""
        last_token, pending, partial_matches = state
        next_byte = bytes([byte])
        advanced = [(next_byte, self._followers(last_token, next_byte), pending)]
        for prefix, mask, pending_before in partial_matches:
            start, range_mask = self._range_of(prefix + next_byte)
            advanced.append(
                (
                    prefix + next_byte,
                    (mask >> (start - self._range_of(prefix)[0])) & range_mask,
                    pending_before,
                )
            )
        active = []
        for prefix, mask, pending_before in advanced:
            if mask & 1 and (len(prefix) == 1 or prefix in self._parts):
                last_token, pending, mask = prefix, pending_before + 1, mask - 1
            if mask:
                active.append((prefix, mask, pending_before))
        emitted = min([pending, *(pending_before for _, _, pending_before in active)])
        partial_matches = tuple(
            (prefix, mask, pending_before - emitted)
            for prefix, mask, pending_before in active
        )
        return (last_token, pending - emitted, partial_matches), emitted

    def _find_range(self, prefix: bytes) -> tuple[int, int]:
        """Return the index of the first token with this prefix and a bitmask with one set bit per matching token."""
        start = bisect_left(self._tokens, prefix)
        end = bisect_left(
            self._tokens, True, start, key=lambda token: not token.startswith(prefix)
        )
        return start, (1 << (end - start)) - 1

    def _find_followers(self, token: bytes, first_byte: bytes) -> int:
        """Return a bitmask of the tokens starting with ``first_byte`` that no merge would join to part of ``token``.

        As a token is built, its rightmost subtoken grows. A merge across the token boundary applies if it ranks before
        the merge that consumes its left operand, and no later than the merge that consumes its right operand.
        """
        mask = self._range_of(first_byte)[1]
        suffix = token
        consumed_rank = math.inf
        while suffix:
            for rank, right in self._extensions.get(suffix, ()):
                if rank >= consumed_rank:
                    break
                if right[0] == first_byte[0]:
                    mask &= ~self._built_on(right, rank)
            consumed_rank, suffix = self._parts.get(suffix, (0, b""))
        return mask

    def _find_built_on(self, token: bytes, rank: int) -> int:
        """Return a bitmask of the tokens whose leftmost subtoken is still ``token`` when merge ``rank`` is reached."""
        mask = 1 << (self._range_of(token)[0] - self._range_of(token[:1])[0])
        for merge_rank, right in self._extensions.get(token, ()):
            if merge_rank >= rank:
                mask |= self._built_on(token + right, 0)
        return mask


class Transducer:
    """The composed tokenizer. A state is the current word's class, the buffered bytes and the ``BpeMerger`` state."""

    START = (None, b"", BpeMerger.START)

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(vocabulary)
        self._specials = tuple(vocabulary.specials)
        self._special_starts = {
            special[:end] for special in self._specials for end in range(len(special))
        } | {""}
        self._decided = lru_cache(_CACHE_SIZE)(self._decide)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Consume one symbol and return the next state and the number of tokens emitted."""
        word_class, buffer, merger_state = state
        parts, emitted, word_class, buffer = self._decided(word_class, buffer, symbol)
        for ends_word, data in parts:
            if ends_word:
                merger_state, emitted = BpeMerger.START, emitted + merger_state[1]
            for byte in data:
                merger_state, token_count = self._merger.step(merger_state, byte)
                emitted += token_count
        return (word_class, buffer, merger_state), emitted

    def _decide(
        self, word_class: str | None, buffer: bytes, symbol: int
    ) -> tuple[list, int, str | None, bytes]:
        """Return the word parts a symbol resolves, the number of special tokens it completes, and the new state."""
        data = buffer if symbol == END_SYMBOL else buffer + bytes([symbol])
        text, consumed = codecs.utf_8_decode(data, "replace", symbol == END_SYMBOL)
        special = next((token for token in self._specials if text.endswith(token)), "")
        if special or symbol == END_SYMBOL:
            parts, _, _ = self._splitter.split(
                word_class, text.removesuffix(special), closed=True
            )
            parts, word_class, buffer = [*parts, (True, "")], None, b""
        else:
            split_at = next(
                i for i in range(len(text) + 1) if text[i:] in self._special_starts
            )
            parts, word_class, unresolved = self._splitter.split(
                word_class, text[:split_at], closed=False
            )
            buffer = (unresolved + text[split_at:]).encode() + data[consumed:]
        return (
            [(ends_word, part.encode()) for ends_word, part in parts],
            int(bool(special)),
            word_class,
            buffer,
        )
