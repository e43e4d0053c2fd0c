"""Read monthly zip archives from a directory of `<name>_<year>_<month>.zip` files or a table of their bytes.

An archive's *member* is the CSV entry with the same base name as the archive. Other entries are never read.
"""

from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
    xxhash64,
)

from flightlens.schema import FILE_MONTH
from flightlens.sources import unzip
from flightlens.sources.manifest import is_in_manifest, lacks_month, parse_file_month
from flightlens.sources.tables import (
    build_file_stream_reader,
    is_table,
    read_table_at,
    stream_table,
)

cloudpickle.register_pickle_by_value(unzip)

ARCHIVE_COLUMNS = ("archive_id", "file_path", *FILE_MONTH)

BLOCK_BYTES = 1 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BLOCK_SCHEMA = (
    "archive_id bigint, file_path string, file_year int, file_month int, "
    "status string, header_line string, first_line_no bigint, text string"
)


def _archive_metadata_columns(uri: Column) -> list[Column]:
    """Derive `archive_id`, `file_path` and the reporting month from a file URI."""
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return [
        xxhash64(uri).alias("archive_id"),
        path.alias("file_path"),
        *parse_file_month(uri),
    ]


def _normalize_uri(uri: Column | str) -> Column:
    """Normalize URIs with an empty authority, which Spark reports as either `file:///` or `file:/`."""
    return regexp_replace(uri, "^([^:/]+):///", "$1:/")


def _as_archives(files: DataFrame) -> DataFrame:
    # Derive the month from `_metadata` so that filters on it are pushed down to file listing.
    return files.select(
        *_archive_metadata_columns(_normalize_uri("_metadata.file_path")),
        col("modificationTime").alias("modified_at"),
        col("content").alias("zip_bytes"),
    )


def unread_files(listing: DataFrame, loaded_archives: DataFrame) -> DataFrame:
    """Return the `ARCHIVE_COLUMNS` of each `uri` in `listing` whose `archive_id` is not in `loaded_archives`.

    Spark's readers silently skip zero-byte files, but failed transfers must still be reported.
    """
    listed_archives = listing.select(*_archive_metadata_columns(_normalize_uri("uri")))
    return listed_archives.join(
        loaded_archives.select("archive_id").distinct(), "archive_id", "left_anti"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read `monthly_archives` rows from a directory of zip files (recursively) or from a `.parquet` table."""
    if is_table(path):
        return read_table_at(spark, path, "monthly_archives")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.zip"
    )
    # Files deleted after listing are also skipped and reported as unread.
    scan = reader.load(path, ignoreMissingFiles=True)
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )
    return _as_archives(scan).unionByName(
        unread_files(listing, _as_archives(scan)), allowMissingColumns=True
    )


def watch_archives(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving archives. This is the streaming equivalent of `read_archives`."""
    if is_table(path):
        return stream_table(spark, path, "monthly_archives", max_files)
    reader = (
        build_file_stream_reader(spark, max_files)
        .format("binaryFile")
        .option("pathGlobFilter", "*.zip")
    )
    return _as_archives(reader.schema(_BINARY_FILE_SCHEMA).load(path))


def select_archives_in_scope(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the archives a job must account for: those in a manifest month and those without a valid month."""
    return archives.filter(is_in_manifest(manifest) | lacks_month())


def inflate_archives(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Decompress each archive's member into blocks of complete lines, each with the CSV header.

    Every archive produces at least one row, with `status` `ok`, `corrupt`, `no_member` or, if it has no valid month,
    `bad_name`. A zip stream must be decompressed sequentially, but parsing costs far more than decompression, so
    the blocks are rebalanced across the cluster to parse large archives in parallel.
    """
    zip_bytes = when(~lacks_month(), col("zip_bytes")).alias("zip_bytes")
    inflate = partial(unzip.inflate, block_bytes=block_bytes)
    blocks = archives.select(*ARCHIVE_COLUMNS, zip_bytes).mapInArrow(
        inflate, _BLOCK_SCHEMA
    )
    validated_blocks = blocks.withColumn(
        "status", when(lacks_month(), "bad_name").otherwise(col("status"))
    )
    return validated_blocks.hint("rebalance", *FILE_MONTH, "first_line_no")


def split_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line. A block without text yields a row with null `line_no` and `line_text`."""
    lines = blocks.select(
        "*", posexplode_outer(split("text", "\n")).alias("line_no", "line_text")
    )
    return lines.withColumn("line_no", col("first_line_no") + col("line_no")).drop(
        "first_line_no", "text"
    )


def read_zipped_csv(archives: DataFrame) -> DataFrame:
    """Return the unvalidated data lines of all readable members, each with its `header_line` and `line_no`."""
    return split_blocks(
        inflate_archives(archives).filter(col("text").isNotNull())
    ).drop("status")
