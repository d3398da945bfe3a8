"""Probabilistic record linkage: find rows with different keys that likely refer to the same entity.

Pairs are scored following Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field multiplies the match
odds by its likelihood ratio (match versus chance), so agreement on a rare value weighs more than on a common one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from keyfold.functions.columns import quoted_col, columns, serialize_row
from keyfold.operators.clusters import connected_components
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, release

# Expected fraction of rows that have a duplicate.
_DUPLICATE_SHARE = 0.05
# Smooth value frequencies with this many assumed non-matches; otherwise no value in a small table would be rare.
_NON_MATCH_COUNT = 10_000


class MatchField(NamedTuple):
    """A normalized text column, with the probabilities that a true match has the ``same`` or a ``similar`` value.

    Values are similar if they share one of their ``variants``. A ``coincidence`` far below 1 marks an identifier,
    which non-matching records share even less often than its frequency suggests.
    """

    name: str
    same: float
    similar: float = 0.0
    variants: Callable[[Column], Column] = lambda value: array()
    coincidence: float = 1.0


def match_rows(
    df: DataFrame, key: str, fields: Sequence[MatchField], min_confidence: float = 0.8
) -> DataFrame:
    """Return each matched key with its cluster and the ``confidence`` and ``matched_on`` fields of its best match.

    A block contains rows that share a value or variant in each of several fields, in a combination rare enough to
    reach the match threshold. Blocks for common values are therefore split by the other fields, never capped. Each row
    is scored against every distinct combination of field values in its blocks. Rows that are equal in all fields get
    the same score, so the first and last represent them all: a block's cost grows with its row count times its number
    of distinct combinations. Values and variants are counted and joined as 64-bit hashes.
    """
    field_names = [field.name for field in fields]
    record = struct(
        quoted_col(key).alias("node"),
        xxhash64(serialize_row(field_names)).alias("content"),
    ).alias("record")
    distinct_rows = (
        df.filter(quoted_col(key).isNotNull())
        .select(columns(dict.fromkeys([key, *field_names])))
        .distinct()
    )
    values = struct(*columns(field_names)).alias("values")
    records = materialize(
        distinct_rows.select(
            monotonically_increasing_id().alias("serial"), record, values
        )
    )
    odds = _MatchOdds(fields, records.count() + _NON_MATCH_COUNT)
    min_log_odds = math.log(min_confidence / (1 - min_confidence))
    blocking_df = _with_blocking_keys(records, fields)
    release(records)

    features = blocking_df.select("record", struct("values", "clues").alias("one"))
    pairs = _shuffled_lookup(
        _candidate_pairs(blocking_df, odds, min_log_odds), features, "record"
    )
    pairs = _shuffled_lookup(pairs, features.toDF("partner", "other"), "partner")
    scored = pairs.select(
        "record.node", col("partner.node").alias("hub"), odds.of_pair().alias("score")
    )
    matches = materialize(scored.filter(col("score.log_odds") >= min_log_odds))
    release(blocking_df)

    node_scores = matches.select(explode(array("node", "hub")).alias("node"), "score")
    best_score = F.max("score")
    best_matches = node_scores.groupBy("node").agg(
        best_score["matched_on"].alias("matched_on"),
        (1 / (1 + exp(-best_score["log_odds"]))).alias("confidence"),
    )
    return _shuffled_lookup(
        connected_components(matches), best_matches, "node"
    ).withColumnRenamed("node", key)


class _MatchOdds(NamedTuple):
    """Scoring model for the log-odds of a match in a population of a given size."""

    fields: Sequence[MatchField]
    population: int

    @property
    def prior(self) -> Column:
        return lit(math.log(_DUPLICATE_SHARE / self.population))

    def of_agreement(
        self,
        field: MatchField,
        is_exact: Column,
        frequency: Column,
        similarity: Column | float = 1.0,
    ) -> Column:
        likelihood = when(is_exact, field.same / field.coincidence).otherwise(
            field.similar * similarity
        )
        return log(likelihood * self.population / (frequency - 1))

    def of_pair(self) -> Column:
        """Score the record pair in columns ``one`` and ``other`` as a struct of ``log_odds`` and ``matched_on``."""
        log_odds, agreements = self.prior, []
        for field_index, field in enumerate(self.fields):
            left = col("one.values")[field.name]
            right = col("other.values")[field.name]
            shared_keys = array_intersect(
                _blocking_keys_for_field(field_index, col("one.clues")),
                _blocking_keys_for_field(field_index, col("other.clues")),
            )
            frequency = array_min(shared_keys["holders"])
            similarity = 1 - try_divide(
                levenshtein(left, right), greatest(length(left), length(right))
            )
            disagreement_weight = when(
                left != right, math.log(1 - field.same - field.similar)
            )
            log_odds += coalesce(
                self.of_agreement(field, left == right, frequency, similarity),
                disagreement_weight,
                lit(0.0),
            )
            agreements.append(
                when(left == right, field.name).when(
                    frequency.isNotNull(), f"similar {field.name}"
                )
            )
        return struct(
            log_odds.alias("log_odds"), concat_ws(", ", *agreements).alias("matched_on")
        )


def _with_blocking_keys(records: DataFrame, fields: Sequence[MatchField]) -> DataFrame:
    """Return the records that share a value or variant with another node (record key).

    ``clues`` lists the shared blocking keys, each with the number of nodes that have it in ``holders``.
    """

    def build_blocking_keys(field_index: int, field: MatchField) -> Column:
        def build_blocking_key(text: Column, is_value: bool) -> Column:
            tag_cols = lit(field_index).alias("field"), lit(is_value).alias("is_value")
            return struct(*tag_cols, xxhash64(*tag_cols, text).alias("hash"))

        value = col("values")[field.name]
        variants = array_distinct(
            array_compact(field.variants(value).cast("array<string>"))
        )
        blocking_keys = array_append(
            transform(variants, lambda text: build_blocking_key(text, False)),
            build_blocking_key(value, True),
        )
        return coalesce(when(value.isNotNull(), blocking_keys), array())

    exploded_keys = inline(concat(*starmap(build_blocking_keys, enumerate(fields))))
    node_values = records.select("record.node", "values")
    # Count each blocking key once per node. Only nodes with multiple records need a shuffle to deduplicate them.
    multi_record_nodes = materialize(
        node_values.groupBy("node").count().filter("count > 1").select("node")
    )
    single_record_keys = lookup(
        node_values, multi_record_nodes, ["node"], "left_anti"
    ).select("node", exploded_keys)
    multi_record_keys = (
        lookup(node_values, multi_record_nodes, ["node"], "left_semi")
        .select("node", exploded_keys)
        .distinct()
    )
    frequencies = (
        single_record_keys.union(multi_record_keys)
        .groupBy("hash")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_keys = _shuffled_lookup(
        records.select("serial", exploded_keys), frequencies, "hash"
    )
    key_with_frequency = struct("field", "is_value", "hash", "holders")
    keys_per_record = shared_keys.groupBy("serial").agg(
        collect_list(key_with_frequency).alias("clues")
    )
    blocking_df = materialize(
        records.join(keys_per_record.hint("merge"), "serial").drop("serial")
    )
    release(multi_record_nodes)
    return blocking_df


def _candidate_pairs(
    blocking_df: DataFrame, odds: _MatchOdds, min_log_odds: float
) -> DataFrame:
    """Generate ``record`` and ``partner`` pairs within each block, where the partner has the smaller key.

    At least one side of each pair is the first or last of the records with identical field values.
    """
    candidate_blocks = blocking_df.select(
        "record", "clues", odds.prior.alias("at_best"), lit(0).alias("block")
    )
    for field_index, field in enumerate(odds.fields):
        field_keys = _blocking_keys_for_field(field_index, col("clues"))
        value_frequency = coalesce(
            get(F.filter(field_keys, lambda blocking_key: blocking_key.is_value), 0)[
                "holders"
            ],
            lit(1),
        )
        # Skip variants shared only by records with the exact value, as they would duplicate that value's blocks.
        informative_keys = F.filter(
            field_keys,
            lambda blocking_key: blocking_key.is_value
            | (blocking_key.holders > value_frequency),
        )
        # Stop splitting a block once it reaches the threshold: it already contains every pair of its sub-blocks.
        split_keys = when(
            col("at_best") < min_log_odds,
            array_append(informative_keys, get(field_keys, -1)),
        )
        agreement_weight = odds.of_agreement(
            field, col("clue.is_value"), col("clue.holders")
        )
        candidate_blocks = candidate_blocks.withColumn(
            "clue", explode_outer(split_keys)
        ).withColumns(
            {
                "at_best": col("at_best") + coalesce(agreement_weight, lit(0.0)),
                "block": xxhash64("block", "clue.hash"),
            }
        )
    block_members = candidate_blocks.filter(col("at_best") >= min_log_odds).select(
        "record", "block"
    )
    by_content = block_members.groupBy("block", "record.content")
    representatives = by_content.agg(
        array_distinct(array(F.min("record.node"), F.max("record.node"))).alias("ends")
    )
    pairs = _shuffled_lookup(block_members, representatives, "block").select(
        "record", "content", explode("ends").alias("node")
    )
    representative = struct("node", "content")
    ordered_pair = [
        greatest("record", representative).alias("record"),
        least("record", representative).alias("partner"),
    ]
    return (
        pairs.filter(col("record.node") != col("node")).select(ordered_pair).distinct()
    )


def _shuffled_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run an inner ``lookup`` as a sort-merge join, so that neither side is broadcast.

    Spark estimates exploded rows and blocking key arrays at the size of their compressed source files, although they
    can be a hundred times larger.
    """
    return lookup(df, lookup_df.hint("merge"), [key], "inner")


def _blocking_keys_for_field(field_index: int, blocking_keys: Column) -> Column:
    return F.filter(
        blocking_keys, lambda blocking_key: blocking_key["field"] == field_index
    )
