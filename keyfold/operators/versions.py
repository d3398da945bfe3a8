"""Track how keys change over time. A version is the data one batch wrote for one key, whether or not it was indexed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from keyfold.functions.columns import (
    TIMESTAMP_COL,
    all_of,
    all_not_null,
    quoted_col,
    columns,
    fingerprint,
    max_aggregates,
    serialize_row,
)
from keyfold.functions.dates import MILLIS_PER_DAY, epoch_day
from keyfold.operators.skew import (
    has_hot_key,
    timestamp_window,
    needs_salting,
    apply_version_window,
)
from keyfold.operators.snapshot import get_current_values
from keyfold.sources.scratch import materialize


def deduplicate_versions(
    history: DataFrame, keys: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and timestamp, taking each column's maximum non-null value across duplicates."""
    valid_rows = history.filter(all_not_null([*keys, TIMESTAMP_COL]))
    if not values:
        return valid_rows.select(columns([*keys, TIMESTAMP_COL])).distinct()
    return valid_rows.groupBy(columns([*keys, TIMESTAMP_COL])).agg(
        *max_aggregates(values)
    )


def with_previous_version(
    versions: DataFrame, keys: Sequence[str], values: Sequence[str], use_salting: bool
) -> DataFrame:
    """Add a ``previous`` struct with the timestamp and values of the key's preceding version, or null for its first.

    Call ``needs_salting`` on the history to decide whether to set ``use_salting``.
    """

    def fill_previous(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        lagged = lag(struct(TIMESTAMP_COL, *columns(values))).over(
            timestamp_window(partition_cols)
        )
        return df.withColumn("previous", coalesce("previous", lagged))

    return apply_version_window(
        versions.withColumn("previous", lit(None)), keys, fill_previous, use_salting
    )


def build_validity_periods(
    history: DataFrame, index: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row for each run of a key's consecutive versions with identical ``values``.

    ``valid_to`` is exclusive and null for the last period, which has ``is_current`` set if the key is still indexed.
    """
    versions = deduplicate_versions(history, keys, values).select(
        *columns([*keys, TIMESTAMP_COL]),
        struct(*columns(values)).alias("_values"),
        lit(None).cast("bigint").alias("valid_to"),
        lit(1).alias("versions"),
    )
    indexed_keys = index.select(*columns(keys), lit(True).alias("_indexed"))
    return (
        apply_version_window(
            versions, keys, _merge_adjacent_periods, needs_salting(history)
        )
        .join(indexed_keys, list(keys), "left")
        .select(
            *columns(keys),
            col(TIMESTAMP_COL).alias("valid_from"),
            "valid_to",
            "_values.*",
            "versions",
            (col("valid_to").isNull() & col("_indexed").isNotNull()).alias(
                "is_current"
            ),
        )
    )


def get_column_changes(
    history: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return an audit trail with one row per version and changed column, including old and new values as strings."""
    previous = col("previous")
    changes = [
        when(
            ~quoted_col(name).eqNullSafe(previous[name]),
            struct(
                lit(name).alias("column_name"),
                previous[TIMESTAMP_COL].alias("previous_stamp"),
                previous[name].cast("string").alias("old_value"),
                quoted_col(name).cast("string").alias("new_value"),
            ),
        )
        for name in values
    ]
    return (
        with_previous_version(
            deduplicate_versions(history, keys, values),
            keys,
            values,
            needs_salting(history),
        )
        .filter(previous.isNotNull())
        .select(*columns([*keys, TIMESTAMP_COL]), inline(array(*changes)))
        .filter(col("column_name").isNotNull())
    )


def count_batch_changes(
    history: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count the inserted, changed and unchanged keys for each batch timestamp.

    Versions are compared by their sets of distinct rows. Rows are hashed to 128-bit fingerprints before the first
    shuffle, so wide rows are never shuffled and no set is ever collected in one place.
    """
    content_hash = struct(bit_xor("low").alias("low"), bit_xor("high").alias("high"))
    version_hashes = (
        history.filter(all_not_null([*keys, TIMESTAMP_COL]))
        .withColumn("_text", serialize_row(values))
        .withColumn("_row", fingerprint(col("_text")))
        .select(*columns([*keys, TIMESTAMP_COL]), "_row.*")
        .distinct()
        .groupBy(columns([*keys, TIMESTAMP_COL]))
        .agg(content_hash.alias("content"))
    )
    is_unchanged = col("previous.content") == col("content")
    return (
        with_previous_version(version_hashes, keys, ["content"], needs_salting(history))
        .groupBy(TIMESTAMP_COL)
        .agg(
            count_if(is_unchanged.isNull()).alias("inserted_keys"),
            count_if(~is_unchanged).alias("changed_keys"),
            count_if(is_unchanged).alias("unchanged_keys"),
        )
    )


def get_net_changes(
    history: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    since: int,
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between the timestamp ``since`` and the live state."""
    prior_versions = deduplicate_versions(
        history.filter(col(TIMESTAMP_COL) <= since), keys, values
    )
    old = prior_versions.groupBy(columns(keys)).agg(
        F.max(struct(TIMESTAMP_COL, *columns(values))).alias("old")
    )
    new = get_current_values(history, index, keys, values).select(
        *columns(keys), struct(*columns(values)).alias("new")
    )
    is_unchanged = all_of(
        col("old")[name].eqNullSafe(col("new")[name]) for name in values
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in values
        for side in ("old", "new")
    ]
    diff = old.join(new, list(keys), "full").select(
        *columns(keys), change_type.alias("change_type"), *diff_cols
    )
    return diff.filter(col("change_type").isNotNull())


def get_most_updated_keys(
    history: DataFrame, index: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` keys by version count and whether each is still indexed. Ties go to the smaller key."""
    sort_order = [desc("versions"), *columns(keys)]
    top_keys = materialize(
        deduplicate_versions(history, keys)
        .groupBy(columns(keys))
        .agg(
            count("*").alias("versions"),
            F.min(TIMESTAMP_COL).alias("first_stamp"),
            F.max(TIMESTAMP_COL).alias("last_stamp"),
        )
        .orderBy(sort_order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(sort_order)))
    )
    # Filter the index to the top keys first to avoid shuffling it.
    top_entries = index.join(top_keys, list(keys), "left_semi")
    return top_keys.join(top_entries, list(keys), "left").select(
        *columns(keys),
        "place",
        "versions",
        "first_stamp",
        "last_stamp",
        col(TIMESTAMP_COL).isNotNull().alias("is_indexed"),
    )


def join_as_of_day(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    values: Sequence[str],
) -> DataFrame:
    """As-of join each row to its key's ``version_stamp`` and ``values`` at the end of the day in ``date_col``.

    A single shuffle sorts the rows together with their key's versions, which avoids comparing each row with every
    version. A hot key that is too large for one task is first reduced to one row per day on both sides, so its window
    is bounded by the number of days. Those results are joined back on key and day, which leaves any hot day to Spark's
    skew handling.
    """
    df, version = materialize(df), col("_version")
    versions = deduplicate_versions(history, keys, values)
    version_structs = versions.select(
        *columns(keys), struct(TIMESTAMP_COL, *columns(values)).alias("_version")
    )
    is_hot = has_hot_key(df.select(columns(keys)).union(history.select(columns(keys))))
    non_hot_joined = _with_as_of_version(
        df.filter(~is_hot), version_structs.filter(~is_hot), keys, date_col
    )

    daily_keys = [*keys, "_day"]
    hot_rows = df.filter(is_hot).withColumn("_day", quoted_col(date_col))
    by_day = version_structs.filter(is_hot).groupBy(
        *columns(keys), epoch_day(version[TIMESTAMP_COL])
    )
    latest_per_day = by_day.agg(F.max(version).alias("_version")).select(
        columns(version_structs.columns)
    )
    hot_versions = _with_as_of_version(
        hot_rows.select(columns(daily_keys)).distinct(), latest_per_day, keys, "_day"
    )
    return non_hot_joined.unionByName(
        hot_rows.join(hot_versions, daily_keys, "left").drop("_day")
    ).select(
        *columns(df.columns),
        version[TIMESTAMP_COL].alias("version_stamp"),
        *(version[name].alias(name) for name in values),
    )


def compute_daily_totals(
    versions: DataFrame,
    keys: Sequence[str],
    group: str,
    measures: Mapping[str, Column],
    date_range: tuple[date, date],
    use_salting: bool,
) -> DataFrame:
    """Sum ``measures`` by ``group`` over each key's latest version as of the end of each day in ``date_range``.

    Each version contributes a delta on its day: its own measures minus those of the previous version. Running sums of
    the deltas give every ``as_of_date`` for the cost of one, whereas a snapshot per day would multiply the row count.
    """
    start_day, end_day = ((day - date(1970, 1, 1)).days for day in date_range)
    version_measures = versions.filter(
        col(TIMESTAMP_COL) < (end_day + 1) * MILLIS_PER_DAY
    ).select(
        *columns([*keys, TIMESTAMP_COL, group]),
        *(coalesce(measure, lit(0)).alias(name) for name, measure in measures.items()),
    )
    previous = col("previous")
    addition = struct(*columns([group, *measures]))
    retraction = struct(
        previous[group].alias(group),
        *((-previous[name]).alias(name) for name in measures),
    )
    deltas = when(previous.isNull(), array(addition)).otherwise(
        array(addition, retraction)
    )
    daily_deltas = (
        with_previous_version(version_measures, keys, [group, *measures], use_salting)
        .select(
            greatest(epoch_day(col(TIMESTAMP_COL)), lit(start_day)).alias("_day"),
            inline(deltas),
        )
        .groupBy(quoted_col(group), "_day")
        .agg(*(F.sum(quoted_col(name)).alias(name) for name in measures))
    )
    window = Window.partitionBy(quoted_col(group)).orderBy("_day")
    running_totals = daily_deltas.select(
        quoted_col(group),
        sequence("_day", lead("_day", default=end_day + 1).over(window) - 1).alias(
            "_days"
        ),
        *(F.sum(quoted_col(name)).over(window).alias(name) for name in measures),
    )
    return running_totals.withColumn("_day", explode("_days")).select(
        date_from_unix_date(col("_day").cast("int")).alias("as_of_date"),
        *columns([group, *measures]),
    )


def _with_as_of_version(
    df: DataFrame, version_structs: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add to each row its key's latest ``_version`` as of the end of the day in ``date_col``."""
    version = col("_version")
    day_number = coalesce(
        epoch_day(version[TIMESTAMP_COL]), unix_date(quoted_col(date_col))
    )
    versions_first_window = Window.partitionBy(columns(keys)).orderBy(
        day_number, version.asc_nulls_last()
    )
    latest_version = last(version, ignorenulls=True).over(
        versions_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Repartition explicitly, because the window's own shuffle would also include the computed day numbers.
    timeline = df.unionByName(version_structs, allowMissingColumns=True).repartition(
        *columns(keys)
    )
    # Restore the original types, because the union widens a key whose type differs between the two sides.
    original_cols = [
        quoted_col(field.name).cast(field.dataType).alias(field.name)
        for field in df.schema
    ]
    return (
        timeline.withColumn("_last", latest_version)
        .filter(version.isNull())
        .select(*original_cols, col("_last").alias("_version"))
    )


def _merge_adjacent_periods(periods: DataFrame, group: Sequence[str]) -> DataFrame:
    """Within each group, merge every open period with the next if their values are equal, and close it otherwise."""
    window = timestamp_window(group)
    is_previous_open = lag("valid_to").over(window).isNull()
    is_continuation = is_previous_open & lag("_values").over(window).eqNullSafe(
        col("_values")
    )
    return (
        periods.withColumn("_start", when(~is_continuation, col(TIMESTAMP_COL)))
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(*columns(group), "_values", col("_start").alias(TIMESTAMP_COL))
        .agg(F.max("valid_to").alias("valid_to"), F.sum("versions").alias("versions"))
        .withColumn("valid_to", coalesce("valid_to", lead(TIMESTAMP_COL).over(window)))
    )
