"""Jobs that run each operator with production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, source and more), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``. The
jobs return digests and counts instead of large outputs, so that two runs are cheap to compare.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    transform,
)

from keyfold.llm.chat_template import ChatTemplate, format_turns
from keyfold.llm.documents import text_or_empty
from keyfold.llm.exact_dedup import find_exact_duplicates
from keyfold.llm.jaccard_join import find_near_duplicates
from keyfold.llm.mixing import (
    sample_copy_counts,
    plan_mixture,
    repeat_documents,
    word_count,
)
from keyfold.llm.packing import pack_documents
from keyfold.llm.quality import quality_score, train_quality_model
from keyfold.llm.sharding import assign_shards
from keyfold.llm.token_counts import count_tokens
from keyfold.llm.top_k import quantize, top_inner_products
from keyfold.llm.toxicity import toxicity_score, train_toxicity_model
from keyfold.llm.vocabulary import tokenizer_file
from keyfold.sources.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
MIXTURE = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
SHARDS = 24
ROW_OVERHEAD_BYTES = 8
QUERY_STRIDE = 50
NEIGHBOURS = 5


class ClassifierConfig(NamedTuple):
    """A classifier's target column in ``labels``, the fold held out from training, and the decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether ``doc_id`` hashes to the held-out fold; false for a null id."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows outside the held-out fold."""
        labels = read(spark, data_dir, "labels")
        return labels.filter(~self.is_held_out()).select(
            "doc_id", col(self.label).alias("label")
        )

    def report(self, docs: DataFrame, score: Column) -> DataFrame:
        """Return each document's ``doc_id``, ``held_out`` flag, ``score`` and ``predicted`` label."""
        scored = docs.select(
            "doc_id", self.is_held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


QUALITY_CONFIG = ClassifierConfig("quality", folds=4, held_out_fold=2, threshold=0.7)
TOXICITY_CONFIG = ClassifierConfig("toxic", folds=5, held_out_fold=0, threshold=0.5)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM hashed
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate to keep, ignoring whitespace, so that no text is trained on twice."""
    duplicates = find_exact_duplicates(read(spark, data_dir, "documents"))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return find_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse and hash their turns and loss-span text for round-trip validation."""
    formatted = col("formatted")
    parsed = format_turns(turns, template).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_learned(formatted, col("loss_spans")), "").alias(
            "learned"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with little padding, and return each chunk's position and checksum."""
    chunks = pack_documents(
        read(spark, data_dir, "documents"),
        tokenizer_file(TOKENIZER),
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, flagging those whose labels were held out from training."""
    docs = read(spark, data_dir, "documents")
    model = train_quality_model(docs, QUALITY_CONFIG.training_labels(spark, data_dir))
    return QUALITY_CONFIG.report(docs, quality_score(col("text"), model))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the sources according to their mixture weights, and return the number of words sampled per document."""
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("serial", monotonically_increasing_id())
    )
    copy_counts = sample_copy_counts(
        doc_sizes, plan_mixture(doc_sizes, col("size"), **MIXTURE)
    )
    sampled_sizes = (
        repeat_documents(copy_counts)
        .groupBy("serial")
        .agg(F.sum("size").alias("taken"))
    )
    report = copy_counts.select("document.*", "source_size", "target").join(
        sampled_sizes, "serial", "left"
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= {NEIGHBOURS}
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of every fiftieth embedding, by inner product after quantizing."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging those whose labels were held out from training."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity_model(docs, TOXICITY_CONFIG.training_labels(spark, data_dir))
    return TOXICITY_CONFIG.report(docs, toxicity_score(col("text"), model))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards with equal row counts, stratified by source."""
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, SHARDS).select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in every document, and flag those that are too long for a short context window."""
    token_counts = count_tokens(
        read(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
