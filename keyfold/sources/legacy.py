"""Reader for the legacy, untyped layout of a keyed table.

This layout stores history in ``DATA/<table>/<yyyyMMdd>/``, with the date only in the directory name and the
timestamp as a string. Every column of ``INDEX/<table>`` is a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from keyfold.functions.columns import PARTITION_COL, TIMESTAMP_COL, quoted_col
from keyfold.sources.files import FileSystem


def read_legacy_table(
    spark: SparkSession, root: str, table_name: str, schema: StructType | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the typed history and index of a legacy table, ready for ``KeyedTable.load``.

    Directories whose names aren't eight digits are left over from interrupted compactions and are skipped.
    ``schema`` describes the table's data columns; if omitted, the schemas of all files are merged.
    """
    data_path = f"{root}/DATA/{table_name}"
    dir_names = FileSystem(spark, data_path).names_in(data_path)
    partition_paths = [
        f"{data_path}/{day}"
        for day in dir_names
        if len(day) == 8 and day.isascii() and day.isdigit()
    ]
    if schema is None:
        reader = spark.read.option("mergeSchema", True)
    else:
        reader = spark.read.schema(
            StructType([*schema.fields, StructField(TIMESTAMP_COL, StringType())])
        )
    partition_value = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    history_df = reader.parquet(*partition_paths).withColumns(
        {
            TIMESTAMP_COL: col(TIMESTAMP_COL).cast("bigint"),
            PARTITION_COL: partition_value,
        }
    )
    index_df = spark.read.parquet(f"{root}/INDEX/{table_name}")
    fields_by_name = {field.name.lower(): field for field in history_df.schema}
    index_fields = [fields_by_name[name.lower()] for name in index_df.columns]
    return history_df, index_df.select(
        [
            quoted_col(field.name).cast(field.dataType).alias(field.name)
            for field in index_fields
        ]
    )
