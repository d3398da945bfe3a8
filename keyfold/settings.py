"""Library tuning thresholds, configurable like any Spark setting. They do not affect results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer session setting and its default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Indexes and other datasets up to this size are fully rewritten for all but very small updates.
MAX_REWRITE_BYTES = IntSetting("spark.keyfold.rewriteUpToBytes", 16 * 2**20)
# Maximum number of versions of a key in a single window partition.
MAX_VERSIONS_PER_WINDOW = IntSetting("spark.keyfold.maxVersionsPerWindow", 10_000)
