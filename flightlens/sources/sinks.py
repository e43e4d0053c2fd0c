"""Writers for job outputs.

Jobs only write to their own named subdirectories of the output location, so a rerun overwrites their previous
results without touching anything else there.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources import files

# On clean lines, level 4 writes over twice as fast as the default of 6, at the cost of 10% larger files.
TEXT_OPTIONS = {"zlib.compress.level": "FOUR"}


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet output directory, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, output: str, outcome: str) -> Iterator[DataFrame]:
    """Materialize `rows` for several outputs in a hidden staging table under `output`, deleted on exit.

    The table is partitioned by the `outcome` column, so each output reads only the rows and columns it needs.
    Unlike a cache, it uses no executor storage and survives executor loss.
    """
    with files.temporary_folder(rows.sparkSession, f"{output}/_staged-") as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows", partitionBy=outcome)
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


def write_lines(lines_df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Overwrite the text output at `path` with the single string column of `lines_df` and read it back."""
    lines_df.write.mode("overwrite").options(**TEXT_OPTIONS).text(
        path, compression=compression
    )
    return read_lines(lines_df.sparkSession, path, *lines_df.columns)


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read text written by `write_lines` into a single column named `column`."""
    return spark.read.text(path, lineSep="\n").toDF(column)


def append_once(
    rows: DataFrame, folder: str, micro_batch: int, file_format: str = "parquet"
) -> str:
    """Idempotently append a micro-batch's rows to `folder` and return their partition path.

    Files are written to a hidden staging directory, then moved into place and never rewritten under other names,
    so a downstream stream sees each row exactly once. Each of the two steps ends with a marker file, so a restart
    completes an interrupted move, even on file systems without atomic directory renames.
    """
    spark = rows.sparkSession
    staging_dir = f"{folder}/_incoming/{micro_batch}"
    target_dir = f"{folder}/micro_batch={micro_batch}"
    write_marker = f"{staging_dir}.written"
    commit_marker = f"{target_dir}/_COMPLETE"
    if files.exists(spark, write_marker):
        # Streaming state only advances if every row of the micro-batch is evaluated.
        rows.write.save(format="noop", mode="append")
    else:
        rows.write.save(staging_dir, file_format, "overwrite")
        files.mark(spark, write_marker)
    if not files.exists(spark, commit_marker):
        files.move_folder(spark, staging_dir, target_dir)
        files.mark(spark, commit_marker)
    return target_dir


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows that `append_once` has written to a Parquet directory."""
    return read_folder(spark, folder, schema).drop("micro_batch")
