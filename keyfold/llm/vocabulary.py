"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

from tokenizers import Tokenizer

# In tokenizer files, printable bytes map to themselves and the rest map to consecutive code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CODE_POINT_TO_BYTE = {256 + i: byte for i, byte in enumerate(_NON_PRINTABLE)}


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition and validate that ``Vocabulary`` supports it."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition)
    return definition


class Vocabulary:
    """A tokenizer's ``ids`` keyed by token bytes, its ``merges`` in rank order, and its special tokens (``specials``).

    The tokenizer must pre-tokenize with the byte-level pattern and apply no other transformation. Each merge must
    combine earlier tokens into the token with the next ID, which is the order that BPE training produces.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *(
                model.get(name)
                for name in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            ),
            *(
                token[name]
                for token in added_tokens
                for name in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer["use_regex"]
            or any(unsupported_options)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        self.specials: list[str] = [token["content"] for token in added_tokens]
        if any(
            " " in token or sum(token in other for other in self.specials) > 1
            for token in self.specials
        ):
            raise ValueError("Added tokens may hold neither spaces nor each other")
        self.ids = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in self.specials
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs
        ]
        merged_ids = [self.ids[left + right] for left, right in self.merges]
        in_order = all(
            max(self.ids[left], self.ids[right]) < self.ids[left + right]
            for left, right in self.merges
        )
        if (
            not in_order
            or merged_ids != sorted(set(merged_ids))
            or len(self.ids) != 256 + len(merged_ids)
        ):
            raise ValueError(
                "The tokens must be the 256 bytes and one for each merge, in the order of the merges"
            )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a ``tokenizers.Tokenizer`` with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
