"""Estimate positive amounts from similar rows, to impute missing values and detect unit errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    percentile,
    percentile_approx,
    pmod,
    rint,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from keyfold.functions.columns import quoted_col, columns
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize

_FOLDS = 5
# The effect of a factor level seen n times is scaled by n / (n + _SHRINKAGE) to regularize rare levels.
_SHRINKAGE = 2.0


def estimate_amounts(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    factors: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: a baseline amount multiplied by one effect per categorical factor, strongest factor first.

    Effects are medians in log space (median polish), so they are robust to a few outliers such as 100x unit errors.
    Rows are split into folds by key, and each fold is scored by a model trained on the other folds. The estimate is
    null only if no other row has a positive amount.
    """
    level_cols = [f"_level_{i}" for i in range(len(factors))]
    features = df.withColumns(
        {
            "_fold": pmod(xxhash64(*columns(keys)), lit(_FOLDS)),
            "_log": log(quoted_col(amount_col).cast("double")),
            # Wrap each factor in a struct so that null is treated as a regular level, including in joins.
            **{
                level_col: struct(factor.alias("value"))
                for level_col, factor in zip(level_cols, factors)
            },
        }
    )
    group_stats = materialize(
        features.filter(col("_log").isNotNull())
        .groupBy("_fold", *level_cols)
        .agg(
            count("*").alias("_rows"),
            F.sum("_log").alias("_sum"),
            percentile_approx("_log", 0.5, 200).alias("_log"),
        )
    )
    other_folds = array_remove(
        sequence(lit(0).cast("bigint"), lit(_FOLDS - 1)), col("_fold")
    )
    training = group_stats.withColumn("_fold", explode(other_folds)).withColumn(
        "_fit", lit(None).cast("double")
    )
    scored = features.withColumn("_fit", lit(None).cast("double"))
    for group_cols in [["_fold"], *(["_fold", level_col] for level_col in level_cols)]:
        effects = materialize(
            _median_effects(
                training, group_cols, _SHRINKAGE if len(group_cols) > 1 else 0.0
            )
        )
        training = _add_effect(training, effects, group_cols)
        scored = _add_effect(scored, effects, group_cols)

    # Fall back to the leave-one-out geometric mean when all known amounts are in the row's own fold.
    known_count, log_sum = group_stats.agg(F.sum("_rows"), F.sum("_sum")).first()
    fallback_log_mean = try_divide(
        (log_sum or 0.0) - coalesce("_log", lit(0.0)),
        (known_count or 0) - col("_log").isNotNull().cast("int"),
    )
    return scored.select(
        *columns(df.columns), exp(coalesce("_fit", fallback_log_mean)).alias(output_col)
    )


def _median_effects(
    training: DataFrame, group_cols: list[str], shrinkage: float
) -> DataFrame:
    # Rounding residuals to thousandths keeps their cardinality low, which bounds the memory used by an exact median.
    scaled_residual = rint((col("_log") - coalesce("_fit", lit(0.0))) * 1000)
    median = percentile(scaled_residual, 0.5, col("_rows")) / 1000
    return training.groupBy(group_cols).agg(
        (median * F.sum("_rows") / (F.sum("_rows") + shrinkage)).alias("_effect")
    )


def _add_effect(df: DataFrame, effects: DataFrame, group_cols: list[str]) -> DataFrame:
    updated_fit = coalesce(col("_fit") + col("_effect"), "_fit", "_effect")
    return (
        lookup(df, effects, group_cols).withColumn("_fit", updated_fit).drop("_effect")
    )
