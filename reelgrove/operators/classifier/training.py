"""Train the page classifier with ``pyspark.ml`` and save it as a readable node table."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelgrove.functions.draws import DEFAULT_SEED
from reelgrove.operators.classifier.features import feature_names, with_features
from reelgrove.operators.classifier.trees import PageClassifier, auc
from reelgrove.sources.tables import create_local_df

# Prevents floating-point error from being treated as information gain.
MIN_INFO_GAIN = 1e-12
# Deeper trees cache each row's node id to avoid sending the partial tree to all tasks per level.
MAX_WALKED_DEPTH = 10
# Declares two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"
)
# idx is the index of the node's split feature, or null for a leaf.
_NODE_SCHEMA = "node_no bigint, idx int, threshold double, node_class int, n_pages bigint, n_evergreen bigint"


class TreeSettings(NamedTuple):
    """Tree hyperparameters: impurity (``gini`` or ``entropy``), max depth and bins per feature."""

    impurity: str = "entropy"
    max_depth: int = 10
    max_bins: int = 10


@dataclass(frozen=True)
class FittedTree:
    """A fitted decision tree and its training time.

    ``model`` is None if the training set was empty. Tuning trials then predict class 0 for every
    page, but there are no nodes to save and :meth:`classify` returns no rows.
    """

    model: DecisionTreeClassificationModel | None
    settings: TreeSettings
    train_ms: int

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a binary ``prediction`` to the output of :func:`build_training_examples`."""
        if self.model is None:
            return examples.withColumn("prediction", lit(0))
        prediction = col("prediction").cast("int").alias("prediction", metadata={})
        return self.model.transform(examples).select(*examples.columns, prediction)

    def auc(self, examples: DataFrame) -> float | None:
        """Return the AUC of the hard predictions, or None unless both labels are present."""
        return auc(self.predict(examples)).first().auc

    def classify(self, pages: DataFrame, dictionary: DataFrame) -> DataFrame:
        """Add ``prediction`` to typed pages of known categories, without joining the node table."""
        predictions = self.predict(_with_vector(pages, dictionary)).drop("vector")
        return predictions if self.model else predictions.limit(0)

    def save(self, folder: str, dictionary: DataFrame) -> PageClassifier:
        """Write the nodes, category dictionary and settings, and return the saved classifier.

        The same tree is also saved in ``pyspark.ml`` format in the ``spark-model`` subdirectory.
        """
        spark = dictionary.sparkSession
        nodes = []
        n_numeric = 0
        if self.model:
            self.model.save(f"{folder}/spark-model")
            nodes = _read_nodes(spark, f"{folder}/spark-model")
            n_numeric = self.model.numFeatures - dictionary.count()
        names = feature_names(dictionary, n_numeric)
        nodes = create_local_df(spark, nodes, _NODE_SCHEMA).join(names, "idx", "left")
        nodes = nodes.select(
            lit(1).cast("bigint").alias("tree_no"),
            "node_no",
            col("idx").isNull().alias("is_leaf"),
            coalesce("feature", lit("")).alias("feature"),
            "threshold",
            "node_class",
            (col("n_evergreen") / col("n_pages")).alias("node_score"),
            "n_pages",
            "n_evergreen",
        )
        return PageClassifier(nodes, dictionary, n_numeric).save(
            folder, self.settings._asdict()
        )


def build_training_examples(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace typed, labeled pages' category and measures with a ``vector`` of continuous features."""
    return _with_vector(pages, dictionary).drop("category", "measures")


def train_tree(
    examples: DataFrame,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> FittedTree:
    """Fit a binary classification tree to the output of :func:`build_training_examples`."""
    if examples.isEmpty():
        return FittedTree(None, settings, 0)
    estimator = DecisionTreeClassifier(
        featuresCol="vector",
        impurity=settings.impurity,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInfoGain=MIN_INFO_GAIN,
        cacheNodeIds=settings.max_depth > MAX_WALKED_DEPTH,
        seed=seed,
    )
    start_time = time.perf_counter()
    model = estimator.fit(examples.withMetadata("label", _BINARY_LABEL_METADATA))
    return FittedTree(model, settings, int(1000 * (time.perf_counter() - start_time)))


def _with_vector(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    vector = array_to_vector(col("features")).alias("vector")
    return with_features(pages, dictionary).select(*pages.columns, vector)


def _read_nodes(spark: SparkSession, path: str) -> Iterator[tuple]:
    """Yield the nodes of a saved model, since only the saved format exposes their class counts.

    Collecting the nodes is safe because Spark has already built the whole tree in driver memory.
    """
    saved_nodes = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .toArrow()
        .sort_by("id")
    )
    node_no_by_id = {0: 1}
    for node in (
        node for batch in saved_nodes.to_batches(10_000) for node in batch.to_pylist()
    ):
        node_no = node_no_by_id.pop(node["id"])
        feature_index = None
        threshold = 0.0
        if node["leftChild"] >= 0:
            node_no_by_id[node["leftChild"]], node_no_by_id[node["rightChild"]] = (
                2 * node_no,
                2 * node_no + 1,
            )
            feature_index, [threshold] = node["split"].values()
        class_counts = [int(count) for count in node["impurityStats"]]
        yield node_no, feature_index, threshold, int(node["prediction"]), sum(
            class_counts
        ), class_counts[1]
