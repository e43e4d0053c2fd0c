"""Read flight lines from a landing directory of headerless text files or from a table of their contents.

Both sources provide `file_id`, `landed_at`, `line_no` and `line_text`. Text files also provide `file_path`;
their `file_id` is a hash of that path and `landed_at` is the modification time. Files may be compressed and
must be added to the directory atomically, by renaming.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from flightlens.operators.combining import lookup_join
from flightlens.sources.tables import (
    build_file_stream_reader,
    is_table,
    read_table_at,
    stream_table,
)
from flightlens.workspace import as_table

_SPLIT_KEYS = ["file_id", "split_start"]


def _as_lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    return text_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_path", metadata={}),
        col("_metadata.file_modification_time").alias("landed_at", metadata={}),
        col("_metadata.file_block_start").alias("split_start", metadata={}),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def number_lines(
    lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add `line_no` to lines read directly from a text scan, or return them unchanged if the column exists.

    Large files stay distributed across tasks: a line's number is its index within its input split plus the row
    counts of the file's preceding splits. This requires two passes over identical splits. A micro-batch's splits
    are fixed; other scans are replanned for each pass and need `keep` to materialize intermediate results.
    """
    if "line_no" in lines.columns:
        return lines
    indexed = keep(lines.withColumn("row_id", monotonically_increasing_id()))
    splits = indexed.groupBy(*_SPLIT_KEYS).agg(
        F.min("row_id").alias("first_id"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - col("size")
    offsets = keep(
        splits.select(*_SPLIT_KEYS, (preceding_count - col("first_id")).alias("shift"))
    )
    numbered = lookup_join(indexed, offsets, _SPLIT_KEYS).withColumn(
        "line_no", col("row_id") + col("shift")
    )
    return numbered.drop("split_start", "row_id", "shift")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all text files in a directory, without line numbers."""
    return _as_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a directory of text files (recursively) or from a `.parquet` table of landed lines."""
    if is_table(path):
        return read_table_at(spark, path, "landed_lines")
    return number_lines(read_text_lines(spark, path), keep=as_table)


def stream_landed_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from existing and newly arriving files. This is the streaming equivalent of `read_landed_lines`.

    Streaming DataFrames do not support row numbering, so apply `number_lines` to each micro-batch to add
    `line_no` to lines read from text files.
    """
    if is_table(path):
        return stream_table(spark, path, "landed_lines", max_files)
    return _as_lines(
        build_file_stream_reader(spark, max_files).text(path, lineSep="\n")
    )
