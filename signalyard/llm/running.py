"""Running sums and global ranks that avoid moving the whole table into a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.workspace import materialize


def exclusive_running_sum(
    value: Column | str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    """Sum ``value`` over the preceding rows of the same window partition. The first row gets 0."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def rank_distinct_values(df: DataFrame) -> DataFrame:
    """Return the distinct values of a single-column DataFrame with a zero-based ``rank``, nulls last.

    Values are ranked within range partitions. Only the per-partition counts are moved to a single task.
    """
    sort_key = F.col(df.columns[0]).asc_nulls_last()
    partitioned = materialize(
        df.distinct()
        .repartitionByRange(sort_key)
        .withColumn("part", F.spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", exclusive_running_sum("count", [], ["part"]).alias("start"))
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_key))
        - 1
    )
    return partitioned.join(F.broadcast(offsets), "part").select(
        *df.columns, rank.alias("rank")
    )
