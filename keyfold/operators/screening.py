"""Bloom filter joins between a large table and a key set that is much smaller but still too large to broadcast.

A Bloom filter of the keys is broadcast instead. It has a bounded size and no false negatives, so only the rows that
pass it are shuffled into the exact join, and the result is the same as that of a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from keyfold.functions.columns import quoted_col, columns
from keyfold.operators.skew import fits_broadcast, lookup

# Maximum filter size in 64-bit words. Only non-zero words are broadcast.
_FILTER_WORDS = 2**21
# At this key count the filter still rejects 96% of non-matching rows. Far above it, a regular join is cheaper.
PREFILTER_MAX_KEYS = 8 * _FILTER_WORDS


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], passing: bool = True
) -> DataFrame:
    """Return the rows whose key may be in ``wanted``, or the rest if ``passing`` is false, without shuffling them."""
    # Equal values of different types hash differently, so cast both sides to the common types a join would use.
    common_schema = (
        rows.select(columns(keys)).union(wanted.select(columns(keys))).schema
    )
    key_hash = xxhash64(
        lit("screen"),
        *(quoted_col(field.name).cast(field.dataType) for field in common_schema),
    )
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_filter), might_contain, "left_semi" if passing else "left_anti"
    )


def among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted`` (left semi join)."""
    wanted = wanted.select(columns(keys))
    return lookup(
        rows if fits_broadcast(wanted) else prefilter_by_keys(rows, wanted, keys),
        wanted,
        keys,
        "left_semi",
    )


def without(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``unwanted`` (left anti join).

    ``rows`` is scanned twice unless ``unwanted`` can be broadcast.
    """
    unwanted = unwanted.select(columns(keys))
    if fits_broadcast(unwanted):
        return lookup(rows, unwanted, keys, "left_anti")
    false_positives = lookup(
        prefilter_by_keys(rows, unwanted, keys), unwanted, keys, "left_anti"
    )
    return prefilter_by_keys(rows, unwanted, keys, passing=False).unionByName(
        false_positives
    )


def prefiltered_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup`` of ``rows``, such as a streaming micro-batch, against a much larger table."""
    return lookup(
        rows,
        (
            lookup_df
            if fits_broadcast(lookup_df)
            else prefilter_by_keys(lookup_df, rows, keys)
        ),
        keys,
    )
