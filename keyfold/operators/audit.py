"""Integrity checks and column profiling for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from keyfold.functions.columns import (
    PARTITION_COL,
    TIMESTAMP_COL,
    all_not_null,
    quoted_col,
    columns,
    index_entry_columns,
    total,
)
from keyfold.functions.dates import is_date_partition
from keyfold.operators.skew import lookup


def find_integrity_issues(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key, timestamp and partition where history and index are inconsistent, with its history row count.

    ``finding`` is the first match among ``stray_folder``, ``null_key``, ``unstamped``, ``ahead_of_index`` (written but
    never committed) and ``repeated_live``. An index entry with no history row is a ``dangling_entry``.
    """
    entry_cols = index_entry_columns(keys)
    entries = index.filter(all_not_null(keys)).select(columns(entry_cols))
    combined = history.select(
        *columns(entry_cols), lit(False).alias("_is_entry")
    ).unionByName(entries.withColumn("_is_entry", lit(True)))
    versions = combined.groupBy(columns(entry_cols)).agg(
        count_if(~col("_is_entry")).alias("row_count"),
        F.max("_is_entry").alias("_is_entry"),
    )
    finding = (
        when(col("row_count") == 0, "dangling_entry")
        .when(~is_date_partition(col(PARTITION_COL)), "stray_folder")
        .when(~all_not_null(keys), "null_key")
        .when(col(TIMESTAMP_COL).isNull(), "unstamped")
        .when(col(TIMESTAMP_COL) > col("_indexed_stamp"), "ahead_of_index")
        .when(col("_is_entry") & (col("row_count") > 1), "repeated_live")
    )
    return (
        versions.join(
            entries.select(*columns(keys), col(TIMESTAMP_COL).alias("_indexed_stamp")),
            list(keys),
            "left",
        )
        .select(*columns(entry_cols), finding.alias("finding"), "row_count")
        .filter(col("finding").isNotNull())
    )


def classify_stored_rows(
    history: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all history rows with their key's ``entry_stamp`` and ``entry_folder``, plus unmatched index entries.

    ``row_state`` is ``live``, ``hidden`` (the index references another version) or ``unindexed``. An index entry with
    no matching row is ``dangling``, and all of its non-key history columns are null.
    """
    entries = index.filter(all_not_null(keys)).select(
        columns(index_entry_columns(keys))
    )
    entry_aliases = {TIMESTAMP_COL: "entry_stamp", PARTITION_COL: "entry_folder"}
    matches_entry = (col(TIMESTAMP_COL) == col("entry_stamp")) & (
        col(PARTITION_COL) == col("entry_folder")
    )
    state = (
        when(col("entry_stamp").isNull(), "unindexed")
        .when(matches_entry, "live")
        .otherwise("hidden")
    )
    classified = lookup(
        history, entries.withColumnsRenamed(entry_aliases), keys
    ).withColumn("row_state", state)
    dangling = entries.join(
        history.select(columns(entries.columns)).distinct(),
        entries.columns,
        "left_anti",
    )
    dangling = dangling.withColumnsRenamed(entry_aliases).withColumn(
        "row_state", lit("dangling")
    )
    return classified.unionByName(dangling, allowMissingColumns=True)


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return exact row, null and distinct counts for each given column, with its min and max as strings.

    The input is scanned once. Values are unpivoted into one column per data type, so min and max use native ordering.
    """
    column_types = {name: df.schema[name].dataType for name in column_names}
    value_cols = {
        data_type: f"slot_{i}"
        for i, data_type in enumerate(dict.fromkeys(column_types.values()))
    }

    def build_value_struct(name: str) -> Column:
        values = {
            value_col: lit(None).cast(data_type)
            for data_type, value_col in value_cols.items()
        }
        values[value_cols[column_types[name]]] = quoted_col(name)
        fields = [value.alias(value_col) for value_col, value in values.items()]
        return struct(
            lit(name).alias("column_name"),
            quoted_col(name).isNull().alias("is_null"),
            *fields,
        )

    unpivoted = df.select(inline(array(*map(build_value_struct, column_names))))
    # One placeholder row per column keeps it in the report when the input is empty, without affecting the counts.
    single_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(
        explode(lit(list(column_names))).alias("column_name")
    )
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
            coalesce(
                *(F.min(value_col).cast("string") for value_col in value_cols.values())
            ).alias("min_value"),
            coalesce(
                *(F.max(value_col).cast("string") for value_col in value_cols.values())
            ).alias("max_value"),
        )
    )
