"""Upserts, deletes and compaction by primary key for plain Parquet directories, run as Spark jobs."""

from keyfold.errors import (
    BatchRefused,
    ConcurrentWrite,
    DamagedStore,
    KeyfoldError,
    MissingTable,
)
from keyfold.table import KeyedTable

__all__ = [
    "BatchRefused",
    "ConcurrentWrite",
    "DamagedStore",
    "KeyedTable",
    "KeyfoldError",
    "MissingTable",
]
