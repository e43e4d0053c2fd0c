"""Streaming deduplication without a watermark, so duplicates are dropped no matter how late they arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

# Keys are never evicted, so keep the state on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _with_processing_time(stream_df: DataFrame) -> DataFrame:
    # current_timestamp() is constant within a micro-batch and returns the same value when that batch is replayed.
    return stream_df.withColumn("seen_at", current_timestamp())


def _is_new() -> Column:
    return (F.min("seen_at") == F.max("seen_at")).alias("is_new")


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Emit each key once, in the micro-batch where it first occurs.

    The result must be written in update mode. Unlike `dropDuplicates`, this partially aggregates each key before
    the shuffle, so a heavily duplicated key does not overload a single task.
    """
    return (
        _with_processing_time(stream_df)
        .groupBy(*keys)
        .agg(_is_new())
        .filter("is_new")
        .drop("is_new")
    )


def track_earliest_occurrences(
    stream_df: DataFrame, keys: Sequence[str | Column], position_columns: Sequence[str]
) -> DataFrame:
    """Emit new keys like `deduplicate_keys`, with their minimum `position_columns` and `is_new` set to true.

    A key is emitted again, with `is_new` false, whenever a later micro-batch contains it at an earlier position.
    The earliest position emitted for a key is therefore independent of micro-batch boundaries.
    """
    earliest_df = (
        _with_processing_time(stream_df)
        .groupBy(*keys)
        .agg(_is_new(), F.min(struct(*position_columns, "seen_at")).alias("least"))
    )
    updated_df = earliest_df.filter(col("least.seen_at") == current_timestamp())
    return updated_df.select("*", "least.*").drop("least", "seen_at")
