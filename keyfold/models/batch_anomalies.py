"""Detect pending batches that deviate from the stored batches before they overwrite valid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    hypot,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from keyfold.functions.columns import all_not_null, quoted_col, columns
from keyfold.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A row count change of about 10% scores at most one standard deviation, however uniform the stored batches are.
_SIZE_TOLERANCE = 0.1
# Values more than this many interquartile ranges beyond the quartiles are outliers.
_OUTLIER_IQR_MULTIPLIER = 3


def score_batches(
    stored_df: DataFrame,
    stored_batch_col: str,
    pending_df: DataFrame,
    pending_batch_col: str,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Score each batch in ``pending_df`` by the robust z-score of its most anomalous feature.

    The features are ``batch_size``, compared on a log scale; the mean of each of ``measures``; the fraction of outliers
    per numeric measure (``outlier_share_<name>``); and, given ``keys``, the duplicate key rate (``repeated_key_share``).
    The baseline is the median across the batches in ``stored_df``. The standard deviation combines their spread with
    the sampling error for the batch's size, so that small batches aren't flagged because of noise alone.
    """
    measures = {**measures, **_outlier_measures(stored_df, measures)}
    q1, median, q3 = (
        percentile_approx("value", [0.25, 0.5, 0.75])[i] for i in range(3)
    )
    total_rows = F.sum("row_count")
    baseline_df = materialize(
        _batch_features(stored_df, stored_batch_col, measures, keys)
        .groupBy("feature")
        .agg(
            median.alias("usual_value"),
            ((q3 - q1) / _NORMAL_IQR).alias("spread"),
            # Add-one smoothing avoids division by zero for features that have never varied.
            (
                (coalesce(F.sum(col("row_variance") * col("row_count")), lit(0)) + 1)
                / total_rows
            ).alias("variance"),
        )
    )
    is_size = col("feature") == "batch_size"
    sampling_error = when(is_size, _SIZE_TOLERANCE).otherwise(
        sqrt(col("variance") / col("row_count"))
    )
    score = F.abs(col("value") - col("usual_value")) / hypot("spread", sampling_error)
    observed, expected = (
        when(is_size, F.round(exp(name))).otherwise(col(name))
        for name in ("value", "usual_value")
    )
    anomaly = struct(
        score.alias("anomaly_score"),
        "feature",
        observed.alias("batch_value"),
        expected.alias("usual_value"),
    )
    return (
        _batch_features(pending_df, pending_batch_col, measures, keys)
        .join(baseline_df, "feature", "left")
        .groupBy(quoted_col(pending_batch_col), "row_count")
        .agg(F.max(when(score.isNotNull(), anomaly)).alias("worst"))
        .select(quoted_col(pending_batch_col), "row_count", "worst.*")
    )


def _outlier_measures(
    stored_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    measures_df = stored_df.select(
        [measure.alias(name) for name, measure in measures.items()]
    )
    numeric_cols = [
        name for name, data_type in measures_df.dtypes if data_type != "boolean"
    ]
    quartiles = array(
        *(
            percentile_approx(quoted_col(name).cast("double"), [0.25, 0.75])
            for name in numeric_cols
        )
    )
    quartile_pairs = measures_df.agg(count("*"), quartiles).first()[1]

    def is_outlier(value: Column, q1: float, q3: float) -> Column:
        return ~value.between(
            q1 - _OUTLIER_IQR_MULTIPLIER * (q3 - q1),
            q3 + _OUTLIER_IQR_MULTIPLIER * (q3 - q1),
        )

    return {
        f"outlier_share_{name}": is_outlier(measures[name], *pair)
        for name, pair in zip(numeric_cols, quartile_pairs)
        if pair
    }


def _batch_features(
    df: DataFrame, batch_col: str, measures: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    def build_feature(name: str, value: Column, row_variance: Column) -> Column:
        return struct(
            lit(name).alias("feature"),
            value.alias("value"),
            row_variance.alias("row_variance"),
        )

    numeric_measures = {
        name: measure.cast("double") for name, measure in measures.items()
    }
    features = [
        build_feature("batch_size", log(count("*")), lit(0.0)),
        *(
            build_feature(name, avg(measure), var_pop(measure))
            for name, measure in numeric_measures.items()
        ),
    ]
    if keys:
        duplicate_rate = 1 - try_divide(
            count_distinct(*columns(keys)), count_if(all_not_null(keys))
        )
        features.append(
            build_feature(
                "repeated_key_share",
                duplicate_rate,
                duplicate_rate * (1 - duplicate_rate),
            )
        )
    return (
        df.filter(quoted_col(batch_col).isNotNull())
        .groupBy(quoted_col(batch_col))
        .agg(count("*").alias("row_count"), array(*features).alias("features"))
        .select(quoted_col(batch_col), "row_count", inline("features"))
    )
