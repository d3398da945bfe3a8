"""I/O for committed Parquet directories, CSV files and scratch storage."""
