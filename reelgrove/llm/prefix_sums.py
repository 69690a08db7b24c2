"""Prefix sums over groups that are too large for one task, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from reelgrove.llm.columns import named_struct
from reelgrove.sources.scratch import materialize

_STRETCH = "_stretch"
_AMOUNT = "_amount"
_EARLIER = "_earlier"


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each row's group.

    Rows are range-partitioned evenly regardless of group size. Each segment (the rows of one group
    in one partition) is summed independently, then offset by the totals of the group's earlier
    segments. With integer or decimal amounts and no ties in the ordering, the result does not
    depend on the partition boundaries.
    """
    segment = named_struct(group=group, range=spark_partition_id())
    partitioned = df.repartitionByRange(group, *order_by)
    # Range boundaries are sampled, so materialize to give both downstream steps the same segments.
    partitioned = materialize(
        partitioned.withColumns({_STRETCH: segment, _AMOUNT: amount}), "ranges"
    )

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(_AMOUNT).over(running_window) - col(_AMOUNT)

    totals = partitioned.groupBy(_STRETCH).agg(F.sum(_AMOUNT).alias(_AMOUNT))
    offset = sum_preceding(
        Window.partitionBy(f"{_STRETCH}.group").orderBy(f"{_STRETCH}.range")
    )
    local_sum = sum_preceding(Window.partitionBy(_STRETCH).orderBy(*order_by))
    joined = partitioned.join(totals.select(_STRETCH, offset.alias(_EARLIER)), _STRETCH)
    return joined.select(*df.columns, (col(_EARLIER) + local_sum).alias(output_col))
