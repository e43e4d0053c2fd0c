"""Strategies for distributing rows across the tasks of a partitioned write.

Each strategy limits the number of output files while allowing multiple tasks to write a skewed partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

# Takes a DataFrame and its partition column names.
PartitionStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

_FILES_PER_TASK = 16


def as_they_lie(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return `rows` unchanged, for data that was already partitioned upstream."""
    return rows


def rebalanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle by `partition_by`, letting adaptive query execution coalesce small partitions and split large ones."""
    return rows.hint("rebalance", *partition_by)


def unless_clustered(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance columnar input unless it is already clustered by `partition_by` with sufficient parallelism.

    The check reads only the columns that the partition values are derived from, and can avoid a full shuffle.
    """
    layout = rows.select(
        spark_partition_id().alias("task"), struct(*partition_by).alias("part")
    ).distinct()
    n_files, n_tasks, n_partitions = layout.agg(
        count("*"), count_distinct("task"), count_distinct("part")
    ).first()
    uses_all_cores = n_tasks >= rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if uses_all_cores and n_files <= n_partitions + n_tasks * _FILES_PER_TASK
        else rebalanced(rows, partition_by)
    )
