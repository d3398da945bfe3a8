"""Small test corpora. All text is synthetic."""

import os
import random

import duckdb

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key document digest size copies count node tile shard slot number range stratum draw label score kept rank
    start length offset serial partition total vector lane block tree parent _word _bits _their_key_0""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wä ño".split()


def words(chance, count):
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance, count):
    return " ".join(
        word + chance.choice(["", "", "", "", "", ",", "."])
        for word in words(chance, count)
    )


def make_edge_case_documents():
    """Build records with nulls in each column, empty, blank and very long text, ties, and duplicate rows and IDs."""
    rng = random.Random(3)
    text = prose(rng, 60)
    long_text = prose(rng, 60_000)
    return [
        (1, text, "web"),
        (1, text, "web"),
        (2, text, None),
        (None, text, "books"),
        (3, f" {text}\n", "web"),
        (4, None, "web"),
        (5, "", None),
        (6, " \t\r\n\x0b\x0c", "books"),
        (7, long_text, "books"),
        (8, long_text + " end", "Web"),
        (9, "one text", ""),
        (9, "another text", ""),
        (None, None, None),
        (-(2**63), "\U0001f600 é\xa0中文 \0", "\U0001f600"),
        (2**63 - 1, "x" * 100_000, "～"),
    ]


def make_documents_df(spark, records):
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    extra_cols = [
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, *records).selectExpr(
        "*", *extra_cols, "map('key', 1) AS tags"
    )


def query_corpus(data_dir, query):
    """Run a DuckDB query against the corpus tables and return an Arrow table."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "conversations"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_dir, name)}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
        if keyword in plan
    ]
