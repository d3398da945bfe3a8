"""Prebuilt jobs for a workforce warehouse of employees, timecards and access badges.

Each job takes a Spark session and the directory of input tables, and returns a DataFrame. Jobs never modify their
input: any writes go to a new directory under ``spark.checkpoint.dir``. Where a job has an exact expected result,
a constant next to it holds the equivalent DuckDB SQL query, and the tests compare the two.
"""
