"""Forecast next week's hourly volume per source, to size batches and schedule compactions in off-peak hours."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    explode,
    hour,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    when,
)

from keyfold.functions.columns import all_not_null, quoted_col, columns, total
from keyfold.sources.scratch import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY
# Expected event count at which a source's own hour-of-week count and the global seasonality have equal weight.
_CREDIBLE_EVENTS = 300.0


def forecast_week(
    events: DataFrame, source_col: str, id_col: str, time_col: str, start_date: date
) -> DataFrame:
    """Return ``forecast`` and ``actual`` distinct ID counts per source for each of the 168 hours from ``start_date``.

    Weekday and hourly seasonality is pooled across sources, which is far less noisy than any single source's history.
    It is scaled to each source's volume and blended with the source's own pattern, whose weight grows with its volume.
    Training uses every event before ``start_date``, regardless of age; sources with no such event are omitted.
    """
    origin = lit(start_date)
    hour_offset = datediff(quoted_col(time_col).cast("date"), origin).cast(
        "bigint"
    ) * _HOURS_PER_DAY + hour(quoted_col(time_col))
    hourly = materialize(
        events.filter(all_not_null([source_col, time_col]))
        .groupBy(quoted_col(source_col), hour_offset.alias("hour"))
        .agg(count_distinct(quoted_col(id_col)).alias("events"))
    )
    is_past = col("hour") < 0
    is_forecast = col("hour").between(0, _HOURS_PER_WEEK - 1)
    train_count = total(when(is_past, col("events")))

    # Safe to collect: one row per past hour, regardless of the number of events and sources.
    totals = np.array(
        hourly.filter(is_past).groupBy("hour").agg(train_count).collect(),
        dtype=np.int64,
    ).reshape(-1, 2)
    rates, weeks_observed = (
        lit(values.tolist())[col("slot")] for values in _weekly_seasonality(*totals.T)
    )
    baseline = col("source_events") * rates
    source_adjustment = (col("slot_events") + _CREDIBLE_EVENTS) / (
        baseline * weeks_observed + _CREDIBLE_EVENTS
    )

    sources = (
        hourly.filter(is_past)
        .groupBy(quoted_col(source_col))
        .agg(train_count.alias("source_events"))
    )
    slots = hourly.groupBy(
        quoted_col(source_col),
        pmod("hour", lit(_HOURS_PER_WEEK)).cast("int").alias("slot"),
    ).agg(
        train_count.alias("slot_events"),
        total(when(is_forecast, col("events"))).alias("actual"),
    )
    return (
        sources.withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .join(slots, [source_col, "slot"], "left")
        .fillna(0, ["slot_events", "actual"])
        .withColumn(
            "hour_start", origin.cast("timestamp_ntz") + make_dt_interval(hours="slot")
        )
        .select(
            *columns([source_col, "hour_start", "actual"]),
            (baseline * source_adjustment).alias("forecast"),
        )
    )


def _weekly_seasonality(
    hours: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per hour of the week, the expected volume as a fraction of all training events and the weeks observed."""
    if not len(hours):
        return np.zeros(_HOURS_PER_WEEK), np.zeros(_HOURS_PER_WEEK)
    days = hours // _HOURS_PER_DAY
    days_seen = np.bincount(np.arange(days.min(), 0) % 7, minlength=7)
    weekday_totals = np.bincount(days % 7, counts, minlength=7)
    weekday_means = np.where(
        days_seen > 0,
        weekday_totals / np.maximum(days_seen, 1),
        counts.sum() / days_seen.sum(),
    )
    hour_share = (
        np.bincount(hours % _HOURS_PER_DAY, counts, minlength=_HOURS_PER_DAY)
        / counts.sum()
    )
    return np.outer(weekday_means / counts.sum(), hour_share).ravel(), np.repeat(
        days_seen, _HOURS_PER_DAY
    )
