"""Task sizing that scales the number of tasks with the input to keep each task small.

Spark sizes tasks by compressed bytes. A flight takes about 8 bytes in Parquet but about 150 in a sort or hash
table, so a default-sized task holds millions of rows.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# About half a million stored flights.
STORED_BYTES_PER_TASK = 4 << 20

# Maximum bytes a task reads from files or a shuffle under `small_tasks`.
READ_BYTES_PER_TASK = 16 << 20

_READ_LIMITS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The size Spark reports for a source without size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def task_count(rows: DataFrame) -> int:
    """Estimate the task count for `rows` from the size of its source tables, without reading any data.

    Returns at least one task per core, or the session's shuffle partition count if a source size is unknown.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    if source_bytes >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(source_bytes / STORED_BYTES_PER_TASK),
    )


def _cap_size_bytes(size: str | None, max_bytes: int) -> int:
    """Parse a size setting such as `8m` into bytes, returning `max_bytes` if it is larger or unset."""
    if size is None:
        return max_bytes
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return min(max_bytes, int(number) * 1024 ** ["", *"kmgtp"].index(unit))


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit task size for actions in this context, for jobs over `rows` whose tasks buffer their entire input.

    Shuffles start with enough partitions for the input, and adaptive query execution coalesces the small ones.
    Settings that already produce smaller tasks are preserved, and all settings are restored on exit.
    """
    conf = rows.sparkSession.conf
    saved_conf = {key: conf.get(key, None) for key in (*_READ_LIMITS, _INITIAL_TASKS)}
    num_tasks = max(
        task_count(rows),
        int(saved_conf[_INITIAL_TASKS] or conf.get("spark.sql.shuffle.partitions")),
    )
    try:
        conf.set(_INITIAL_TASKS, num_tasks)
        for key in _READ_LIMITS:
            conf.set(key, _cap_size_bytes(saved_conf[key], READ_BYTES_PER_TASK))
        yield
    finally:
        for key, value in saved_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
