"""Tests that joins and row numbering stay correct and evenly partitioned under data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from reelgrove.operators.ordering import (
    InputOrder,
    with_global_row_number,
    with_row_number_by_key,
)
from reelgrove.operators.partitioning import collect_within_limit, lookup_join
from reelgrove.operators.ratings import first_per_user, sort_ratings
from reelgrove.queries import recommendations as recommendation_queries
from reelgrove.session import session_settings
from tests.comparing import rows_of
from tests.helpers import get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where user_id is 7 in a third of the rows and null in a sixth."""
    user_id = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 1000)
    df = spark.range(NUM_ROWS).select(
        (col("id") * col("id")).alias("line_id"), user_id.alias("user_id")
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with session_settings(spark, settings):
        yield df


def assert_partitions_balanced(df) -> None:
    partition_ids = df.withColumn("partition", spark_partition_id()).toPandas()[
        "partition"
    ]
    assert partition_ids.value_counts().max() < NUM_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 500, 7).select(
        col("id").alias("user_id"), (-col("id")).alias("value")
    )
    expected_df = skewed.join(lookup_df, "user_id", how)
    salted_df = lookup_join(skewed, lookup_df, "user_id", how)
    assert rows_of(salted_df) == rows_of(expected_df)
    assert_partitions_balanced(salted_df)


def test_row_numbers_for_hot_key_match_window_function(skewed):
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("line_id"))
    expected_df = skewed.withColumn("n", when(col("user_id").isNotNull(), row_number))
    numbered_df = with_row_number_by_key(skewed, "user_id", "n")
    assert rows_of(numbered_df) == rows_of(expected_df)
    assert_partitions_balanced(numbered_df)


def test_input_order_assigns_exact_global_row_numbers(skewed):
    order = InputOrder(skewed.select("line_id"))
    assert rows_of(order.numbered()) == [(i * i, i + 1) for i in range(NUM_ROWS)]
    assert order.keys_at([1, 1234, NUM_ROWS]) == [0, 1233**2, (NUM_ROWS - 1) ** 2]
    assert_partitions_balanced(order.numbered())


def test_global_row_number_supports_multiple_sort_columns(skewed):
    numbered_df = with_global_row_number(skewed.dropna(), ["user_id", "line_id"], "n")
    rows = rows_of(numbered_df.select("user_id", "line_id", "n"))
    assert [n for *_, n in rows] == list(range(1, len(rows) + 1))


def test_sort_ratings_spreads_hot_key_across_partitions(skewed, many_files):
    assert_partitions_balanced(
        sort_ratings(skewed.withColumn("movie_id", col("user_id")))
    )


def test_first_per_user_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(first_per_user(skewed, 10)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_collect_within_limit_returns_none_above_limit(spark):
    assert collect_within_limit(spark.range(10), 10).num_rows == 10
    assert collect_within_limit(spark.range(11), 10) is None


def test_scoring_with_small_model_does_not_shuffle_ratings(spark, supplied_dir):
    plan = get_physical_plan(
        recommendation_queries.predict_ratings(spark, supplied_dir)
    )
    assert "Exchange hashpartitioning" not in plan and "ts:bigint" not in plan
