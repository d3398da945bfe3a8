"""Text normalization for matching manually entered values."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    concat,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    soundex,
    split,
    transform,
    translate,
    trim,
    when,
)

# ASCII folding map for lowercase Latin letters: those with a Unicode decomposition, plus a few without one.
_PLAIN_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
} | {"ø": "o", "đ": "d", "ı": "i", "ł": "l"}


def normalize_text(text: Column) -> Column:
    """Lowercase the text and trim surrounding spaces; return null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def tokenize_name(name: Column) -> Column:
    """Split a name into sorted lowercase words without accents, punctuation or quoted nicknames; null if none remain."""
    stripped = regexp_replace(lower(name), r'"[^"]*"|\p{M}', "")
    unaccented = translate(
        stripped, "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
    )
    words = regexp_extract_all(
        replace(unaccented, lit("ß"), lit("ss")), lit(r"\p{L}+"), 0
    )
    return nullif(sort_array(words), array().cast("array<string>"))


def typo_variants(text: Column) -> Column:
    """Return the text and all its single-letter deletions. Texts that differ by one typo share a variant.

    Digits are never deleted, since a different number is rarely a typo.
    """

    def delete_letter(character: Column, index: Column) -> Column:
        return when(
            character.rlike(r"\p{L}"), overlay(text, lit(""), index + 1, lit(1))
        ).otherwise(text)

    return array_append(transform(split(text, ""), delete_letter), text)


def name_variants(name: Column) -> Column:
    """Return blocking keys for fuzzy name matching: the name's ``typo_variants``, its Soundex key and its words."""
    words = split(name, " ")
    soundex_key = array_join(
        sort_array(transform(words, lambda word: soundex(word))), " "
    )
    return concat(typo_variants(name), array(soundex_key), words)
