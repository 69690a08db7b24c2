"""Ranking of one factor table against another by dot product.

Both tables have ``id`` and ``features``. Tasks compute scores block by block and emit only top-k
entries and counts, so the cross join is never materialized. A side within the broadcast limit is
broadcast. If neither is, candidates are split into blocks by vector norm, and a target is sent
only to the blocks whose maximum norm is large enough to affect its result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from reelgrove.functions.matching import RELATIVE_TOLERANCE, best_matches, count_better
from reelgrove.functions.shortlists import likely_matches
from reelgrove.functions.vectors import array_literal, dot
from reelgrove.operators.ordering import with_global_row_number
from reelgrove.operators.partitioning import (
    max_broadcast_rows,
    collect_within_limit,
    lookup_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from reelgrove.sources.scratch import materialize

CANDIDATES_PER_BLOCK = 200_000

_LIST_SCHEMA = "id bigint, rank int, candidate_id bigint, score double"
_COUNT_SCHEMA = "id bigint, candidate_id bigint, n_better bigint"

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def get_top_candidates(
    targets: DataFrame,
    candidates: DataFrame,
    length: int,
    k: int,
    excluded: DataFrame | None = None,
    few_targets: bool = False,
    recall: float = 1.0,
) -> DataFrame:
    """Return each target's top ``k`` candidates: ``id``, ``rank``, ``candidate_id`` and ``score``.

    Ties go to the lower candidate id. ``length`` is the vector dimension. ``excluded`` lists
    (``id``, ``candidate_id``) pairs to omit. ``few_targets`` tries to broadcast the targets first.
    A ``recall`` below 1 uses approximate search, finding about that fraction of the exact results.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    kernel = partial(
        best_matches if recall >= 1 else partial(likely_matches, recall=recall), k=k
    )
    limit = _max_block_rows(targets, length)
    if (
        few_targets
        and excluded is None
        and (block := collect_within_limit(targets, limit)) is not None
    ):
        return _merge_top_k(_broadcast_targets(block, candidates, kernel), k)
    if (block := collect_within_limit(candidates, limit)) is not None:
        targets = _with_exclusions(
            repartition_if_small(targets, ["id"]), candidates, excluded
        )
        return _broadcast_candidates(targets, block, kernel, _LIST_SCHEMA)

    blocks = _assign_blocks_by_norm(candidates, length)
    first_block = blocks.filter("block = 0").select("id", "features")
    initial_top_k = materialize(
        get_top_candidates(targets, first_block, length, k, excluded), "lists"
    )
    score_thresholds = initial_top_k.filter(col("rank") == k).select("id", "score")
    targets = targets.join(score_thresholds, "id", "left")
    other_blocks = blocks.filter("block > 0")
    other_top_k = _score_blocks(
        targets, other_blocks, excluded, length, kernel, _LIST_SCHEMA
    )
    return _merge_top_k(initial_top_k.union(other_top_k), k)


def rank_pairs(
    pairs: DataFrame,
    targets: DataFrame,
    candidates: DataFrame,
    length: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the ``rank`` of distinct (``id``, ``candidate_id``) pairs among all candidates.

    Ranks come from counting the candidates ahead of each pair, so a target's full ranking is never
    built. Pairs missing either vector are dropped.
    """
    candidate_factors = candidates.select(
        col("id").alias("candidate_id"), col("features").alias("own")
    )
    joined = lookup_join(pairs, targets, "id", row_id=["candidate_id"])
    joined = lookup_join(
        joined, candidate_factors, "candidate_id", row_id=["id"], keys_like=pairs
    )
    score = dot("features", "own", length).alias("score")
    scored = materialize(
        joined.select("id", "features", "candidate_id", score), "pairs"
    )

    limit = _max_block_rows(targets, length)
    if (block := collect_within_limit(candidates, limit)) is not None:
        scored = _with_exclusions(
            repartition_if_small(scored, ["id"]), candidates, excluded
        )
        counts = _broadcast_candidates(scored, block, count_better, _COUNT_SCHEMA)
    else:
        blocks = _assign_blocks_by_norm(candidates, length)
        counts = _score_blocks(
            scored, blocks, excluded, length, count_better, _COUNT_SCHEMA
        )
        counts = counts.groupBy("id", "candidate_id").agg(
            F.sum("n_better").alias("n_better")
        )
    return counts.select("id", "candidate_id", (col("n_better") + 1).alias("rank"))


def _norm(length: int) -> Column:
    return sqrt(dot("features", "features", length))


def _max_block_rows(factors: DataFrame, length: int) -> int:
    return max_broadcast_rows(factors.sparkSession, 8 * (length + 1))


def _merge_top_k(partial_top_k: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("id").orderBy(desc("score"), "candidate_id")
    ranked = partial_top_k.withColumn("rank", row_number().over(score_window))
    return ranked.filter(col("rank") <= k)


def _broadcast_candidates(
    targets: DataFrame, candidates: pa.Table, kernel: Kernel, schema: str
) -> DataFrame:
    candidates_bc = targets.sparkSession.sparkContext.broadcast(
        candidates.combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(candidates_bc.value):
                yield from kernel(pa.table(batch), candidates_bc.value).to_batches()

    return targets.mapInArrow(score_batches, schema)


def _broadcast_targets(
    targets: pa.Table, candidates: DataFrame, kernel: Kernel
) -> DataFrame:
    targets_bc = candidates.sparkSession.sparkContext.broadcast(
        targets.combine_chunks()
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches):
            if len(targets_bc.value):
                yield from kernel(targets_bc.value, block).to_batches()

    return repartition_if_small(candidates, ["id"]).mapInArrow(
        score_batches, _LIST_SCHEMA
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= CANDIDATES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_blocks_by_norm(candidates: DataFrame, length: int) -> DataFrame:
    """Add ``block``, numbered from 0 by descending norm. Each block fits the broadcast limit."""
    with_sort_key = candidates.withColumn("shortness", -_norm(length))
    block_expr = f"int((place - 1) div {_max_block_rows(candidates, length)}) AS block"
    return with_global_row_number(
        with_sort_key, ["shortness", "id"], "place"
    ).selectExpr("id", "features", block_expr)


def _score_blocks(
    targets: DataFrame,
    blocks: DataFrame,
    excluded: DataFrame | None,
    length: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run the kernel per block, pruning targets whose ``score`` exceeds the block's upper bound.

    Targets with a null score are never pruned. A block's targets are hashed into groups of bounded
    size, and the block is replicated to each group.
    """
    spark = targets.sparkSession
    max_norms = (
        blocks.groupBy("block")
        .agg(F.max(_norm(length)).alias("norm"))
        .toArrow()
        .to_pylist()
    )
    required_norm = try_divide("score", _norm(length) * (1 + RELATIVE_TOLERANCE))
    eligible_blocks = F.filter(
        array_literal(max_norms, "struct<block int, norm double>"),
        lambda block: block.norm >= coalesce(required_norm, lit(0.0)),
    )
    block_targets = targets.withColumn("block", explode(eligible_blocks.block))
    n_groups = ceil(count("*") / _max_block_rows(targets, length)).alias("n_groups")
    group_counts = block_targets.groupBy("block").agg(n_groups).toArrow()
    # Scoring is CPU-bound, so Spark must not coalesce these partitions based on their byte size.
    n_partitions = min(
        1 + sum(group_counts["n_groups"].to_pylist()), get_shuffle_partitions(spark)
    )

    def assign_groups(df: DataFrame, group: Column) -> GroupedData:
        df = lookup_join(
            df, spark.createDataFrame(group_counts), "block", row_id=["id"]
        )
        df = df.withColumn("group", group)
        return df.repartition(n_partitions, "block", "group").groupBy("block", "group")

    def score_group(target_group: pa.Table, block: pa.Table) -> pa.Table:
        return kernel(target_group, block) if len(target_group) else pa.table({})

    block_targets = _with_exclusions(block_targets, blocks, excluded, "block")
    grouped_targets = assign_groups(
        block_targets, pmod(xxhash64("id", "score"), "n_groups")
    )
    replicated_blocks = assign_groups(
        blocks, explode(sequence(lit(0), col("n_groups") - 1))
    )
    return grouped_targets.cogroup(replicated_blocks).applyInArrow(score_group, schema)


def _with_exclusions(
    targets: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    *block_cols: str,
) -> DataFrame:
    """Add each target's array of excluded ids, bounded by the size of one candidate block."""
    if excluded is None:
        return targets
    candidate_ids = candidates.select(col("id").alias("candidate_id"), *block_cols)
    pairs = lookup_join(
        excluded, candidate_ids, "candidate_id", row_id=excluded.columns
    )
    exclusions = pairs.groupBy("id", *block_cols).agg(
        collect_set("candidate_id").alias("excluded")
    )
    return targets.join(exclusions, ["id", *block_cols], "left")
