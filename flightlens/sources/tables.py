"""Readers for the Parquet input tables. Schemas are fixed and never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from flightlens.schema import TABLE_SCHEMAS

TABLE_SUFFIX = ".parquet"

# By default a file stream silently ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}{TABLE_SUFFIX}"


def is_table(path: str) -> bool:
    """Return whether `path` refers to a Parquet table rather than a landing directory."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a recursive stream reader that reads files oldest first, at most `max_files` per micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_table(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at `path` with the schema of the named table."""
    parent, separator, basename = path.rstrip("/").rpartition("/")
    # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
    pattern = f"{parent}{separator}{{{basename}}}"
    return (
        build_file_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(pattern)
    )
