"""A five-stage ``keyfold.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of corpus tables. All stages but the last
preserve their input columns, regardless of name or type. Null text is treated as empty, texts may have any length, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from keyfold.llm import jobs
from keyfold.llm.exact_dedup import drop_exact_duplicates
from keyfold.llm.jaccard_join import drop_near_duplicates
from keyfold.llm.mixing import mix_sources
from keyfold.llm.packing import pack_documents
from keyfold.llm.quality import drop_low_quality, train_quality_model
from keyfold.llm.vocabulary import tokenizer_file
from keyfold.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Duplicate rows are kept or dropped together."""
    model = train_quality_model(
        docs, jobs.QUALITY_CONFIG.training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model, jobs.QUALITY_CONFIG.threshold)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicate texts."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight. Copies keep their id."""
    return mix_sources(docs, **jobs.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the segments with their ids, checksums and positions."""
    segments = pack_documents(
        docs, tokenizer_file(jobs.TOKENIZER), jobs.EOS_TOKEN_ID, jobs.SEQUENCE_TOKENS
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
