"""Test that deep tree training caches node IDs to avoid traversing from the root at each level."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, lit, pmod, xxhash64

from reelgrove.operators.classifier import training
from reelgrove.operators.classifier.training import TreeSettings, train_tree


def test_caching_node_ids_produces_same_tree(spark, monkeypatch):
    features = array(
        *(pmod(xxhash64("id", lit(n)), 50).cast("double") for n in range(4))
    )
    train_df = spark.range(0, 1500, 1, 2).select(
        array_to_vector(features).alias("vector"),
        pmod(xxhash64("id"), 2).alias("label"),
    )
    settings = TreeSettings("gini", 14, 10)
    cached_model = train_tree(train_df, settings).model
    assert cached_model.getCacheNodeIds() and cached_model.depth == 14
    monkeypatch.setattr(training, "MAX_WALKED_DEPTH", 30)
    uncached_model = train_tree(train_df, settings).model
    assert not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
