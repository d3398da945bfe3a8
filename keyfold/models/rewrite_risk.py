"""Predict which keys will be rewritten soon, so compaction can be deferred where rows are about to become stale."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log1p,
    transform,
    zip_with,
)

from keyfold.functions.columns import TIMESTAMP_COL, columns
from keyfold.functions.dates import MILLIS_PER_DAY
from keyfold.operators.versions import deduplicate_versions
from keyfold.sources.scratch import materialize

# Candidate daily rewrite probabilities, from about once in five years to nearly every day.
_DAILY_PROBABILITY_GRID = np.geomspace(0.0005, 0.98, 32)
_EM_STEPS = 200


def predict_rewrites(
    history: DataFrame, keys: Sequence[str], cutoff: int, until: int
) -> DataFrame:
    """Return ``prior_versions`` and the ``rewrite_probability`` up to ``until`` for each key seen before ``cutoff``.

    Each key is assumed to have its own daily rewrite probability. The prior over these probabilities is fitted on
    all rows before the cutoff (empirical Bayes), then updated with each key's own history.
    """
    age_days = floor((cutoff - 1 - col(TIMESTAMP_COL)) / MILLIS_PER_DAY)
    key_stats = materialize(
        deduplicate_versions(history.filter(col(TIMESTAMP_COL) < cutoff), keys)
        .groupBy(*columns(keys), age_days.alias("age"))
        .count()
        .groupBy(columns(keys))
        .agg(
            F.sum("count").alias("prior_versions"),
            # Exclude the day of the key's first version, which is an insert rather than a rewrite.
            (count("*") - 1).alias("rewritten_days"),
            F.max("age").alias("watched_days"),
        )
    )
    # Safe to collect: one row per pair of day counts, bounded by the table's age rather than the number of keys.
    histogram = np.array(
        key_stats.groupBy("rewritten_days", "watched_days").count().collect()
    ).reshape(-1, 3)
    horizon_probs = 1 - (1 - _DAILY_PROBABILITY_GRID) ** (
        (until - cutoff) / MILLIS_PER_DAY
    )

    rewritten_days = col("rewritten_days")
    idle_days = col("watched_days") - col("rewritten_days")
    log_posterior = zip_with(
        lit(_fit_prior(*histogram.T).tolist()),
        lit(_DAILY_PROBABILITY_GRID.tolist()),
        lambda prior, prob: log(prior)
        + rewritten_days * log(prob)
        + idle_days * log1p(-prob),
    )
    weighted_sum = _array_sum(
        zip_with(
            "odds", lit(horizon_probs.tolist()), lambda weight, prob: weight * prob
        )
    )
    return (
        key_stats.withColumn("log_odds", log_posterior)
        .withColumn("peak", array_max("log_odds"))
        .withColumn("odds", transform("log_odds", lambda x: exp(x - col("peak"))))
        .select(
            *columns(keys),
            "prior_versions",
            (weighted_sum / _array_sum(col("odds"))).alias("rewrite_probability"),
        )
    )


def _fit_prior(
    rewritten_days: np.ndarray, observed_days: np.ndarray, key_counts: np.ndarray
) -> np.ndarray:
    """Fit a binomial mixture by expectation-maximization and return the fraction of keys at each daily probability."""
    idle_days = observed_days - rewritten_days
    log_likelihood = np.outer(
        rewritten_days, np.log(_DAILY_PROBABILITY_GRID)
    ) + np.outer(idle_days, np.log1p(-_DAILY_PROBABILITY_GRID))
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    uniform = np.full(len(_DAILY_PROBABILITY_GRID), 1 / len(_DAILY_PROBABILITY_GRID))
    prior = uniform
    for _ in range(_EM_STEPS):
        # Smooth with a pseudocount of one key, spread uniformly, so that no mixture weight reaches zero.
        expected_counts = (
            prior * (likelihood.T @ (key_counts / (likelihood @ prior))) + uniform
        )
        prior = expected_counts / expected_counts.sum()
    return prior


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
