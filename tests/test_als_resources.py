"""Test that the data an ALS fit collects or sends to Python per batch is bounded as input grows."""

import pyarrow as pa

from reelgrove import session
from reelgrove.operators.recommender import blocked_matrix
from reelgrove.operators.recommender.als import rating_matrix


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    monkeypatch.setattr(blocked_matrix, "MIN_WORK_PER_TASK", 10**12)
    monkeypatch.setattr(blocked_matrix, "CELLS_PER_BLOCK", 20_000)
    df = spark.range(1_200_000).selectExpr(
        "id div 40 AS user_id", "id % 400 AS movie_id", "3D AS rating"
    )
    with rating_matrix(df, 3) as matrix:
        sizes = [
            row.size
            for row in matrix.blocks.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert max(sizes) < 3 << 20 and sum(sizes) > 4 * session.SMALL_BATCH_BYTES
