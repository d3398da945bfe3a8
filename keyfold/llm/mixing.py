"""Mix corpus sources to target weights by upsampling and downsampling documents with native DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from keyfold.functions.columns import columns
from keyfold.llm.documents import seeded_uniform, text_or_empty, split_words
from keyfold.operators.skew import lookup
from keyfold.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.size(split_words(text_or_empty())).cast("bigint")


def plan_mixture(
    docs: DataFrame, size: Column, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Return the ``source_size``, ``weight``, ``target`` and sampling ``rate`` of each ``source``, including null.

    A total of ``budget`` times the corpus size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources. ``weights`` is either a mapping from
    source to weight (0 if missing) or a sequence assigned cyclically to the sources in code point order, null last.
    A source with zero size or weight gets a target of 0.

    Sizes are aggregated map-side, so skewed sources are not a bottleneck and the windows see one row per source.
    """
    sources = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    weighted = sources.withColumn("weight", _source_weight(weights).cast("double"))
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)

    # Water-filling: sources reach their caps in this order. Each row computes the share per unit weight assuming all
    # earlier sources are capped. A wrong assumption can only lower the share, so the maximum is the true value.
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    capped_weight = coalesce(
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining = F.sum("source_size").over(full_window) * float(budget) - allocated
    shares = weighted.withColumn(
        "share", try_divide(remaining, F.sum(weight).over(full_window) - capped_weight)
    )
    targets = shares.withColumn(
        "target", least(cap, weight * F.max("share").over(full_window))
    ).drop("share")
    return materialize(
        targets.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )
    )


def sample_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row as a ``document`` struct, with its source's plan columns and a sampled number of ``copies``.

    The rate is rounded stochastically: its floor, plus one with probability equal to its fractional part. The random
    draw hashes the seed and ``doc_id``, so reruns are deterministic and rows with equal or null ids share a draw.
    """
    rows = docs.select(
        struct(*columns(docs.columns)).alias("document"),
        struct("source").alias("stratum"),
        seeded_uniform(seed, lit("copy"), "doc_id").alias("draw"),
    )
    joined = lookup(rows, plan.withColumn("stratum", struct("source")), ["stratum"])
    base_copies = floor("rate")
    copies = coalesce(
        base_copies + (col("draw") < col("rate") - base_copies).cast("int"), lit(0)
    )
    return joined.select("document", *plan.columns, copies.cast("int").alias("copies"))


def repeat_documents(copy_counts: DataFrame) -> DataFrame:
    """Repeat each document from ``sample_copy_counts`` ``copies`` times, restoring its original columns."""
    return copy_counts.select(
        "document", explode(array_repeat(lit(0), col("copies")))
    ).select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Resample documents to the target mixture, measured by ``size`` (word count by default), keeping all columns.

    Null and empty texts have size 0 and use their source's rate. Duplicate rows are each counted and sampled. There
    are no restrictions on text length or other column names, and empty input returns no rows. Documents are not
    shuffled as long as the plan is small enough to broadcast.
    """
    plan = plan_mixture(
        docs, word_count() if size is None else size, weights, budget, max_repeats
    )
    return repeat_documents(sample_copy_counts(docs, plan, seed))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]
