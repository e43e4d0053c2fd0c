"""Per-group ranking and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    row_number,
    spark_partition_id,
    struct,
)

from flightlens.sizing import task_count


def best_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the `order_by` columns of each group's first row in that sort order, along with `extra_aggs`.

    Partial aggregation runs before the shuffle, so groups can be arbitrarily large.
    """
    grouped = df.groupBy(*keys).agg(F.min(struct(*order_by)).alias("best"), *extra_aggs)
    return grouped.select("*", "best.*").drop("best")


def rank_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `rnk`, the 1-based row number within each group. A single task sorts each group, so aggregate first."""
    return df.withColumn(
        "rnk", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return each group's top `k` rows with their `rnk`. Each task shuffles at most `k` rows per group."""
    return rank_per_group(df, keys, order_by).filter(col("rnk") <= k)


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top `k` distinct values of the `order_by` columns, with their `rnk`.

    The top `k` are computed per input partition first. This reduces large groups and duplicate rows, which all
    share a rank, before the final per-group ranking. Rows are sorted only after repartitioning, and the number
    of partitions scales with the input size.
    """
    num_partitions = task_count(df)

    def select_top_k(candidates: DataFrame, *group_keys: str) -> DataFrame:
        rank = (
            dense_rank()
            .over(Window.partitionBy(*group_keys).orderBy(*order_by))
            .alias("rnk")
        )
        repartitioned = candidates.repartition(num_partitions, *group_keys)
        return (
            repartitioned.select(*group_keys, *order_by, rank)
            .filter(col("rnk") <= k)
            .distinct()
        )

    return select_top_k(
        select_top_k(df.withColumn("task", spark_partition_id()), *keys, "task"), *keys
    )
