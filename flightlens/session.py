"""SparkSession configuration tuned for these jobs. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Size the codegen cache to fit all of a job's plans, so repeated plans are not recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down each micro-batch and iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Values set by `spark-submit` or the cluster take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Let small micro-batches use all cores. Other limits determine the partition size for large inputs.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(
    app_name: str = "flightlens", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | (overrides or {}))
        .getOrCreate()
    )
    _apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys. Streams started in this context retain the settings."""
    applied_keys = _apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
