"""Classify pages with decision trees stored as node tables.

Traversal starts at node 1. From internal node n, a page moves to 2n if its value for the node's
``feature`` is at most the ``threshold``, otherwise to 2n+1. A feature is either a measure or the
indicator ``category=X``, which is 1 for pages of exactly that category and 0 otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    log2,
    shiftright,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from reelgrove.functions.metrics import auc_column, confusion_counts
from reelgrove.functions.vectors import array_literal
from reelgrove.operators.classifier.features import flag_unseen_categories
from reelgrove.operators.partitioning import (
    max_broadcast_rows,
    collect_within_limit,
    is_broadcastable,
    lookup_join,
    materialize_if_large,
)
from reelgrove.sources import files
from reelgrove.sources.scratch import materialize, write_and_reload
from reelgrove.sources.tables import N_NUMERIC

CLASS_NAMES = ("ephemeral", "evergreen")
PREDICTION_COLUMNS = ("line_id", "url", "prediction", "class_name")
CATEGORY_PREFIX = "category="
# Estimated size of one node as a query plan literal, including copies made during planning.
NODE_BYTES = 2048

_NODE_FIELDS = (
    "is_leaf boolean, measure int, category string, threshold double, node_class int, "
    "node_score double, leaf_no bigint"
)
_NODE_FIELD_NAMES = [field.split()[0] for field in _NODE_FIELDS.split(",")]


@dataclass(frozen=True)
class PageClassifier:
    """The nodes of one tree, with the categories and the number of measures it was trained on."""

    nodes: DataFrame
    dictionary: DataFrame
    n_numeric: int = N_NUMERIC

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by :meth:`save`."""
        nodes = spark.read.parquet(f"{folder}/nodes")
        n_numeric = files.read_json(spark, f"{folder}/parameters.json").get(
            "n_numeric", N_NUMERIC
        )
        return cls(nodes, spark.read.parquet(f"{folder}/categories"), n_numeric)

    def save(self, folder: str, parameters: dict | None = None) -> Self:
        """Write both tables and the parameters, and return a classifier backed by those files."""
        nodes = write_and_reload(self.nodes, f"{folder}/nodes")
        parameters = {"n_numeric": self.n_numeric, **(parameters or {})}
        files.write_json(nodes.sparkSession, f"{folder}/parameters.json", parameters)
        return replace(
            self,
            nodes=nodes,
            dictionary=write_and_reload(self.dictionary, f"{folder}/categories"),
        )

    def verdicts(self, pages: DataFrame) -> DataFrame:
        """Return ``line_id``, ``url``, ``prediction`` and ``class_name`` for validated pages."""
        return format_predictions(self._route(pages))

    def classify(self, parsed: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``class_name`` to parsed pages.

        Both are null for invalid pages and categories unseen in training; ``reason`` gives the cause.
        """
        scored = self._route(flag_unseen_categories(parsed, self.dictionary))
        prediction = when(col("reason").isNull(), col("prediction"))
        classified = scored.select(*parsed.columns, prediction.alias("prediction"))
        return classified.withColumn("class_name", class_name(col("prediction")))

    @cached_property
    def _route(self) -> Callable[[DataFrame], DataFrame]:
        return build_leaf_predictor(self.nodes)


def get_latest_tree(nodes: DataFrame) -> DataFrame:
    """Return the nodes of the active tree, which is the one with the highest ``tree_no``."""
    return nodes.filter(col("tree_no") == nodes.agg(F.max("tree_no")).first()[0])


def predict_leaves(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per typed page and ``tree_no``, with ``leaf_no``, ``prediction`` and ``score``."""
    return build_leaf_predictor(nodes)(pages)


def build_leaf_predictor(nodes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable equivalent of :func:`predict_leaves` for the given trees.

    Trees within the broadcast limit are inlined in the query plan, which avoids shuffling the pages.
    Larger trees are joined one level at a time.
    """
    is_category = col("feature").startswith(CATEGORY_PREFIX)
    derived_columns = {
        "measure": when(~is_category, substr("feature", lit(2)).try_cast("int")),
        "category": when(is_category, substr("feature", lit(len(CATEGORY_PREFIX) + 1))),
        "leaf_no": when(col("is_leaf"), col("node_no")),
    }
    nodes = nodes.withColumns(derived_columns).select(
        "tree_no", "node_no", *_NODE_FIELD_NAMES
    )
    collected = collect_within_limit(
        nodes, max_broadcast_rows(nodes.sparkSession, NODE_BYTES)
    )
    leaves = None if collected is None else _traverse_trees(collected.to_pylist())

    def predict(pages: DataFrame) -> DataFrame:
        if leaves is None:
            page_leaves = _predict_leaves_by_joins(pages, nodes)
        else:
            page_leaves = pages.withColumn("node", explode(leaves)).select(
                "*", "node.tree_no"
            )
        prediction_exprs = (
            "node.leaf_no",
            "node.node_class AS prediction",
            "node.node_score AS score",
        )
        return page_leaves.selectExpr(*pages.columns, "tree_no", *prediction_exprs)

    return predict


def class_name(prediction: Column, names: tuple[str, str] = CLASS_NAMES) -> Column:
    """Map a binary prediction to its class name."""
    return when(prediction == 0, names[0]).when(prediction == 1, names[1])


def format_predictions(predictions: DataFrame) -> DataFrame:
    """Derive ``class_name`` from ``prediction`` and select ``PREDICTION_COLUMNS``."""
    with_class_name = predictions.withColumn(
        "class_name", class_name(col("prediction"))
    )
    return with_class_name.select(*PREDICTION_COLUMNS)


def auc(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute confusion counts and ``auc`` of ``prediction`` vs. ``label``, overall or per group."""
    return (
        predictions.groupBy(*group_columns)
        .agg(*confusion_counts())
        .withColumn("auc", auc_column())
    )


def compare_trees(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute :func:`auc` for every tree in one pass.

    ``is_best`` marks the tree with the highest AUC, preferring the latest tree on ties.
    """
    trees = nodes.select("tree_no").distinct()
    results = trees.join(
        auc(predict_leaves(pages, nodes), "tree_no"), "tree_no", "left"
    )
    results = materialize(results.fillna(0, ["tp", "fp", "tn", "fn"]), "trees")
    [best_tree_no] = results.agg(F.max(struct("auc", "tree_no"))["tree_no"]).first()
    return results.withColumn("is_best", col("tree_no") == best_tree_no)


def roc_curve(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates per tree, using each leaf score as ``cutoff``.

    Pages scoring at or above the cutoff are predicted positive. The cumulative sums run over one row
    per distinct score, so each window partition has at most as many rows as the tree has leaves.
    """
    scored = predict_leaves(pages, nodes).withColumnRenamed("score", "cutoff")
    counts_by_score = scored.groupBy("tree_no", "cutoff").agg(
        count_if(col("label") == 1).alias("positive"),
        count_if(col("label") == 0).alias("negative"),
    )
    cumulative_window = Window.partitionBy("tree_no").orderBy(desc("cutoff"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp, fp = F.sum("positive"), F.sum("negative")
    return counts_by_score.select(
        "tree_no",
        "cutoff",
        tp.over(cumulative_window).alias("tp"),
        fp.over(cumulative_window).alias("fp"),
        try_divide(tp.over(cumulative_window), tp.over(total_window)).alias("tpr"),
        try_divide(fp.over(cumulative_window), fp.over(total_window)).alias("fpr"),
    )


def feature_importance(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the importance of each split feature in a single tree.

    Also reports the feature's split count, the number of pages that reach any of its splits and its
    information gain in bits. Pages are aggregated per leaf, so later steps use only the leaf paths.
    """
    leaves = predict_leaves(pages, nodes).groupBy("leaf_no")
    leaves = leaves.agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    path = expr("transform(sequence(0, 62), up -> shiftright(leaf_no, up))")
    path_edges = (
        materialize(leaves, "leaves")
        .withColumn("child", explode(path))
        .filter("child > 1")
    )
    path_edges = path_edges.withColumn("node_no", shiftright("child", 1))
    path_edges = nodes.filter("NOT is_leaf").join(path_edges, "node_no", "left")

    n_left, n_pos_left, n_right, n_pos_right = (
        F.sum(when(col("child") % 2 == side, col(name))).cast("double")
        for side in (0, 1)
        for name in ("n", "ones")
    )
    child_entropy = _weighted_entropy(n_left, n_pos_left) + _weighted_entropy(
        n_right, n_pos_right
    )
    gain = _weighted_entropy(n_left + n_right, n_pos_left + n_pos_right) - child_entropy
    gain = when(n_pos_left / n_left != n_pos_right / n_right, gain).otherwise(0.0)
    splits = path_edges.groupBy("feature", "node_no").agg(gain.alias("gain"))
    gains = splits.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.sum("gain").alias("gain")
    )
    page_counts = (
        path_edges.dropDuplicates(["feature", "leaf_no"])
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
    )
    total_gain = gains.agg(F.sum("gain")).first()[0]
    return gains.join(page_counts, "feature").select(
        "feature",
        "n_splits",
        coalesce("n", lit(0)).alias("n_pages"),
        "gain",
        try_divide("gain", lit(total_gain)).alias("importance"),
    )


def _weighted_entropy(n: Column, n_pos: Column) -> Column:
    """Return the label entropy multiplied by the number of pages."""
    return sum(
        when(count > 0, count * log2(n / count)).otherwise(0)
        for count in (n_pos, n - n_pos)
    )


def _goes_right(node: Column) -> Column:
    """Return 1 if the current row goes to the node's right child, otherwise 0."""
    in_category = (col("category") == node["category"]).cast("double")
    value = coalesce(get("measures", node["measure"]), in_category)
    return when(value <= node["threshold"], 0).otherwise(1)


def _traverse_trees(nodes: list[dict]) -> Column:
    """Find the page's leaf in each tree, using an array of nodes that store their left child's index."""
    nodes.sort(key=lambda node: (node["tree_no"], node["node_no"]))
    node_indices = {
        (node["tree_no"], node["node_no"]): i for i, node in enumerate(nodes)
    }
    for node in nodes:
        node["first_child"] = node_indices.get((node["tree_no"], 2 * node["node_no"]))
    depth = max((node["node_no"] for node in nodes), default=1).bit_length() - 1

    node_type = f"struct<tree_no bigint, first_child int, {_NODE_FIELDS}>"
    all_nodes = array_literal(nodes, node_type)
    roots = array_literal([node for node in nodes if node["node_no"] == 1], node_type)

    def descend(node: Column, _level: Column) -> Column:
        child = get(all_nodes, node["first_child"] + _goes_right(node))
        return when(node["is_leaf"], node).otherwise(child)

    levels = array_repeat(lit(0), depth)
    return transform(roots, lambda root: aggregate(levels, root, descend))


def _predict_leaves_by_joins(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Traverse the trees with one join per level.

    Each row tracks its last visited ``node`` and the next ``node_no``, which is null after a leaf.
    """
    tree_numbers, max_node_no = nodes.agg(
        collect_set("tree_no"), F.max("node_no")
    ).first()
    traversal = pages.withColumn(
        "tree_no", explode(array_literal(tree_numbers, "bigint"))
    )
    traversal = traversal.withColumns(
        {"node_no": lit(1).cast("bigint"), "node": lit(None)}
    )
    node = coalesce("reached", "node")
    column_updates = {
        "node": node,
        "node_no": when(~node.is_leaf, 2 * col("node_no") + _goes_right(node)),
    }
    for depth in range(max_node_no.bit_length()):
        level_nodes = nodes.filter(
            col("node_no").between(2**depth, 2 ** (depth + 1) - 1)
        )
        level_nodes = materialize_if_large(
            level_nodes.select(
                "tree_no", "node_no", struct(*_NODE_FIELD_NAMES).alias("reached")
            )
        )
        if not is_broadcastable(level_nodes):
            traversal = materialize(traversal, "walking")
        traversal = lookup_join(traversal, level_nodes, ["tree_no", "node_no"], "left")
        traversal = traversal.withColumns(column_updates).drop("reached")
    return traversal
