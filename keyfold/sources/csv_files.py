"""CSV I/O: line-level validation of incoming files, and exports that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    count,
    count_if,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, all_of, columns
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize, materialized

# A field either contains no double quotes, or is fully quoted and may contain commas and escaped ("") quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_NO_TRIM_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Exports encode null as \N. A string made of backslashes followed by N is escaped with one extra backslash.
_EXPORT_OPTIONS = {
    **_NO_TRIM_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": r"\N",
}


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as ``file_id`` (the file URI), ``line_no`` (1-based) and ``raw_line``.

    Directories are read recursively. Lines end in LF, CR or CRLF unless ``line_sep`` is given. Large files are read
    and numbered per input split; only a file's per-split line counts are shuffled to a single task.
    """
    split_cols = ["file_id", "split"]
    lines_df = materialize(
        spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy(split_cols)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*split_cols, (cumulative_lines - F.col("last_serial")).alias("shift"))
    )
    joined_df = lookup(lines_df, materialize(offsets_df), split_cols, how="inner")
    return joined_df.select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "raw_line"
    )


def check_headers(
    lines_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return one row per file with its header ``verdict`` and counts of missing columns, extra columns and data lines.

    The verdict is the first match among ``no_header``, ``reserved_column``, ``missing_key``, ``schema_drift``
    and ``ok``. Header matching ignores case and spaces, but column order matters.
    """
    expected_names = [name.lower() for name in schema.names]
    line_counts_df = lines_df.groupBy("file_id").agg(
        count_if(F.col("line_no") > 1).alias("data_lines")
    )
    header_names = F.col("names")
    actual_names = coalesce(header_names, array())
    verdict = (
        when(header_names.isNull(), "no_header")
        .when(
            arrays_overlap(header_names, lit([TIMESTAMP_COL, PARTITION_COL])),
            "reserved_column",
        )
        .when(
            ~all_of(array_contains(header_names, key.lower()) for key in keys),
            "missing_key",
        )
        .when(~_header_matches_schema(schema), "schema_drift")
        .otherwise("ok")
    )
    return line_counts_df.join(_parse_headers(lines_df), "file_id", "left").select(
        "file_id",
        verdict.alias("verdict"),
        size(array_except(lit(expected_names), actual_names)).alias("missing_columns"),
        size(F.filter(actual_names, lambda name: ~name.isin(expected_names))).alias(
            "extra_columns"
        ),
        "data_lines",
    )


def check_records(
    lines_df: DataFrame, schema: StructType, keys: Sequence[str], signed: bool = True
) -> DataFrame:
    """Validate the data lines of files with a valid header, adding a typed ``record`` and a rejection ``reason``.

    The reason is the first match among ``malformed``, ``bad_key``, ``bad_value`` and ``duplicate_key``. The last
    rejects all otherwise valid lines that share a key, across all files. The reason is null for lines that can be
    upserted. Numbers may have a leading sign unless ``signed`` is False.
    """
    valid_files_df = (
        _parse_headers(lines_df)
        .filter(_header_matches_schema(schema))
        .select("file_id")
    )
    data_df = lookup(
        lines_df.filter(F.col("line_no") > 1), valid_files_df, ["file_id"], "left_semi"
    )
    is_valid = F.col("reason").isNull()
    key = struct(*(F.col("record")[name] for name in keys))
    reason = coalesce("reason", when(F.col("count").isNotNull(), "duplicate_key"))
    with materialized(
        _parse_records(data_df, schema, keys, "[+-]?" if signed else ""),
        lines_df.sparkSession,
    ) as parsed_df:
        keyed_df = parsed_df.withColumn("_key", when(is_valid, key))
        checked_df = lookup(
            keyed_df,
            keyed_df.filter(is_valid)
            .groupBy("_key")
            .count()
            .filter(F.col("count") > 1),
            ["_key"],
        )
        return materialize(
            checked_df.select(
                "file_id", "line_no", reason.alias("reason"), "raw_line", "record"
            )
        )


def find_invalid_headers(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the header lines of files that ``check_records`` skips, with ``reason`` set to ``bad_header``."""
    invalid_df = _parse_headers(lines_df).filter(~_header_matches_schema(schema))
    return invalid_df.select(
        "file_id", "line_no", lit("bad_header").alias("reason"), "raw_line"
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a flat DataFrame as UTF-8 CSV with a header, one file per task, readable by ``read_export``."""
    _replace_in_text(df, r"\A(\\+N)\z", r"\\$1").write.options(**_EXPORT_OPTIONS).csv(
        path
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header using an explicit schema. Fails on a header mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(
        **_EXPORT_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return _replace_in_text(reader.csv(path), r"\A\\(\\+N)\z", "$1")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_names = split(lower(replace("raw_line", lit(" "))), ",")
    return lines_df.filter(F.col("line_no") == 1).withColumn("names", header_names)


def _header_matches_schema(schema: StructType) -> Column:
    return F.col("names") == lit([name.lower() for name in schema.names])


def _parse_records(
    lines_df: DataFrame, schema: StructType, keys: Sequence[str], sign_pattern: str
) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    ).toDDL()
    is_well_formed = F.col("raw_line").rlike(
        r"\A" + ",".join([_FIELD_PATTERN] * len(schema)) + r"\z"
    )
    raw_cols = {name: nullif(F.col("fields")[name], lit("")) for name in schema.names}
    record = struct(
        *(
            _strict_cast(raw_cols[field.name], field.dataType, sign_pattern).alias(
                field.name
            )
            for field in schema
        )
    )
    has_value = {name: F.col("record")[name].isNotNull() for name in schema.names}
    reason = (
        when(F.col("fields").isNull(), "malformed")
        .when(~all_of(has_value[key] for key in keys), "bad_key")
        .when(
            ~all_of(has_value[name] | raw_cols[name].isNull() for name in schema.names),
            "bad_value",
        )
    )
    return (
        lines_df.withColumn(
            "fields",
            when(is_well_formed, from_csv("raw_line", string_schema, _NO_TRIM_OPTIONS)),
        )
        .withColumn("record", record)
        .select("file_id", "line_no", "raw_line", "record", reason.alias("reason"))
    )


def _strict_cast(raw_col: Column, data_type: DataType, sign_pattern: str) -> Column:
    """Cast a string column, returning null unless its format is strictly valid. A plain cast would trim, round or guess."""
    if isinstance(data_type, IntegralType):
        pattern = sign_pattern + "[0-9]{1,18}"
    elif isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        pattern = f"{sign_pattern}[0-9]{{1,{max(1, data_type.precision - data_type.scale)}}}{fraction_pattern}"
    elif isinstance(data_type, DateType):
        pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    else:
        return raw_col.try_cast(data_type)
    return when(raw_col.rlike(rf"\A{pattern}\z"), raw_col.try_cast(data_type))


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: regexp_replace(col, pattern, replacement)
            for name, col in zip(string_cols, columns(string_cols))
        }
    )
