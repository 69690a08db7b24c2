"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within each source, a cumulative sum of expected copy counts, starting at a random offset, assigns
each document an interval. The document is sampled once per integer in that interval, so its copy
count is the expected count rounded up or down. Documents are ordered by size, which bounds each
source's deviation from its target word count by the length of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelgrove.functions.draws import DEFAULT_SEED, uniform
from reelgrove.llm.columns import document_key, null_to_empty, split_words
from reelgrove.llm.prefix_sums import with_prefix_sum
from reelgrove.sources.scratch import materialize

# Decimal sums are exact, so the results do not depend on partitioning.
_COPIES_DECIMAL_TYPE = "decimal(16, 12)"
_MAX_EPOCHS = 9_999


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling limits for a data mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The output targets
    ``scale`` times the corpus word count, with each source capped at ``max_epochs`` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.scale < 0:
            raise ValueError(
                "A mixture needs weights and a scale, none of them negative."
            )
        if not 0 < self.max_epochs <= _MAX_EPOCHS:
            raise ValueError(f"max_epochs must be above 0 and at most {_MAX_EPOCHS}.")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    copy_counts = (
        _build_plan(docs, mixture).filter(col("copies") > 0).select("key", "copies")
    )
    # Use a shuffle hash join with the narrow plan as the build side to avoid sorting the texts.
    rows = docs.select(_join_key().alias("key"), struct("*").alias("row"))
    rows = rows.join(copy_counts.hint("shuffle_hash"), "key")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes and targets are word counts. Null or empty text has size 0, and sources with no words are
    not sampled. Null is a valid source and id. Ties in size are broken by a seeded hash, so results
    are deterministic. Duplicate rows (same id, source and text) each count towards the sizes, but
    are sampled as one unit and get the same copy count. Empty input returns no rows.
    """
    plan = _build_plan(docs, mixture).withColumn(
        "row", explode(sequence(lit(1), "n_rows"))
    )
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def _join_key() -> Column:
    return document_key(isnull("source"), "source", "text")


def _build_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes = docs.select(
        _join_key().alias("key"),
        col("source").cast("string"),
        size(split_words(null_to_empty("text"))).cast("bigint").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("n_rows")), "sizes"
    )
    n_words = col("size") * col("n_rows")
    sources = units.groupBy("source").agg(F.sum(n_words).alias("source_size"))
    targets = _allocate_targets(sources, mixture).withColumnRenamed("source", "planned")

    # The targets are materialized, so Spark broadcasts them only if they are small. Otherwise,
    # adaptive query execution splits the partitions of a skewed source.
    epochs = coalesce(try_divide("target", "source_size"), lit(0))
    units = units.join(targets, col("source").eqNullSafe(col("planned"))).drop(
        "planned"
    )
    units = units.withColumn("expected", epochs.cast(_COPIES_DECIMAL_TYPE))

    order_by = [n_words, xxhash64(lit(mixture.seed), "key"), "key"]
    cumulative = with_prefix_sum(
        units, "before", col("expected"), col("source"), order_by
    )
    start = col("before") + uniform(mixture.seed, "source").cast(_COPIES_DECIMAL_TYPE)
    n_copies = floor(start + col("expected")) - floor(start)
    return cumulative.withColumn("copies", n_copies.cast("int"))


def _allocate_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess of capped sources."""
    weighted = materialize(_with_weight(sources, mixture.weights), "sources")
    weight = col("weight")
    limit = col("source_size") * float(mixture.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > limit
        total_words, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        new_rate = (
            total_words * mixture.scale - capped_words * mixture.max_epochs
        ) / float(uncapped_weight)
        if new_rate <= words_per_weight:
            break
        words_per_weight = new_rate
    target = least(weight * words_per_weight, limit)
    return weighted.select("source", "source_size", target.alias("target"))


def _with_weight(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_prefix_sum(
        sources, "place", lit(1), lit("all"), [source.asc_nulls_last()]
    )
    weight_index = (col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(value) for value in weights])[weight_index]
    )
