"""Lists the files a stream has consumed, based on the logs in its Spark checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.sources import files
from flightlens.sources.sinks import create_empty_df

_ENTRY_SCHEMA = "path string, batchId bigint"


def _logged_files(spark: SparkSession, checkpoint: str, pattern: str) -> DataFrame:
    log_glob = f"{checkpoint}/sources/0/{pattern}"
    return (
        spark.read.json(log_glob, _ENTRY_SCHEMA)
        if files.any_match(spark, log_glob)
        else create_empty_df(spark, _ENTRY_SCHEMA)
    )


def _read_log_offset(spark: SparkSession, checkpoint: str, micro_batch: int) -> int:
    return (
        spark.read.json(f"{checkpoint}/offsets/{micro_batch}", "logOffset bigint")
        .dropna()
        .first()[0]
    )


def list_micro_batch_files(
    spark: SparkSession, checkpoint: str, micro_batch: int
) -> DataFrame:
    """Return the `uri` of every file in a micro-batch, including empty files that contribute no rows."""
    log_offset = _read_log_offset(spark, checkpoint, micro_batch)
    entries_df = _logged_files(
        spark, checkpoint, f"{{{log_offset},{log_offset}.compact}}"
    )
    return entries_df.filter(col("batchId") == log_offset).select(
        col("path").alias("uri")
    )


def finished_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the `uri` of every file in a committed micro-batch. These are never reread, even after a restart.

    A stream lists its entire source directory on each trigger. Archiving these files keeps that listing cheap.
    """
    committed_ids = [
        int(name)
        for name in files.list_names(spark, f"{checkpoint}/commits")
        if name.isdigit()
    ]
    committed_offset = (
        _read_log_offset(spark, checkpoint, max(committed_ids)) if committed_ids else -1
    )
    entries_df = _logged_files(spark, checkpoint, "[0-9]*").filter(
        col("batchId") <= committed_offset
    )
    return entries_df.select(col("path").alias("uri")).distinct()
