"""End-to-end pipeline tests on a synthetic corpus with known low-quality documents and duplicates."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from keyfold.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with clean (ids 0-199), low-quality (200+), duplicate (300+) and near-duplicate (400+) texts."""
    rng = random.Random(7)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {id: prose(rng, rng.randrange(100, 300)) for id in range(200)}
    texts |= {id: prose(rng, 100).upper().replace(" ", "!! ") for id in range(200, 250)}
    texts |= {300 + id: texts[id].replace(" ", "\n") for id in range(20)}
    texts |= {400 + id: f"{texts[id]} and more" for id in range(10, 40)}
    records = [(id, text, f"source {id % 2}") for id, text in texts.items()]
    make_df(spark, DOCUMENTS_SCHEMA, *records).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(id, int(id < 200)) for id in range(0, 250, 2)]
    make_df(spark, "doc_id bigint, quality int", *labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def collect_stage_results(spark, docs, corpus_dir, preprocess=lambda docs: docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, preprocess(docs), corpus_dir))
    return results


def test_each_stage_drops_expected_rows_despite_task_failures(spark, planted):
    @udf("string")
    def fail_first_attempt(doc_id, text):
        if doc_id == 100 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")
        return text

    def inject_task_failure(docs):
        return docs.withColumn("text", fail_first_attempt("doc_id", "text"))

    results = collect_stage_results(
        spark,
        spark.read.parquet(f"{planted}/documents.parquet"),
        planted,
        inject_task_failure,
    )
    ids = {
        name: [doc_id for (doc_id,) in rows(result, "doc_id")]
        for name, result in results.items()
    }
    assert ids["quality"] == [*range(200), *range(300, 320), *range(410, 440)]
    assert ids["exact_dedup"] == [*range(200), *range(410, 440)]
    assert ids["near_dedup"] == list(range(200))
    assert [doc_id for doc_id in ids["mixing"] if doc_id % 2 == 0] == sorted(
        2 * [*range(0, 200, 2)]
    )
    assert ids["packing"] == ids["mixing"]
    piece_columns = ["doc_id", "start", "ids_crc32"]
    assert rows(corpus_pipeline.run(spark, planted), *piece_columns) == rows(
        results["packing"], *piece_columns
    )


def test_edge_case_rows_pass_through_all_stages_with_schema_preserved(
    spark, odd, tmp_path
):
    make_df(spark, "doc_id bigint, quality int", (1, None)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *filtered, packed = collect_stage_results(spark, odd, str(tmp_path)).values()
    assert all(result.dtypes == odd.dtypes for result in filtered)
    assert [result.count() for result in filtered[:3]] == [15, 8, 7]
    assert rows(packed.filter("start = 0"), "doc_id") == rows(filtered[-1], "doc_id")


def test_empty_input_returns_no_rows(spark, no_documents, planted):
    assert all(
        result.isEmpty()
        for result in collect_stage_results(spark, no_documents, planted).values()
    )
