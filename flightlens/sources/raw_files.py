"""Reader for unzipped monthly CSV data, from a directory of `<name>_<year>_<month>.csv` or a table of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.operators.combining import lookup_join
from flightlens.sources.landing import read_landed_lines
from flightlens.sources.manifest import parse_file_month
from flightlens.sources.tables import is_table, read_table_at
from flightlens.workspace import as_table


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines from a directory tree or `.parquet` table, each with its source file's header.

    Spark's CSV reader would apply one file's header to all files, misaligning columns where layouts differ.
    """
    if is_table(path):
        return read_table_at(spark, path, "raw_lines")
    lines_df = read_landed_lines(spark, path)
    headers_df = lines_df.filter(col("line_no") == 0).select(
        "file_id",
        *parse_file_month(col("file_path")),
        col("line_text").alias("header_line")
    )
    data_df = (
        lines_df.filter(col("line_no") > 0)
        .withColumn("line_no", col("line_no") - 1)
        .drop("landed_at")
    )
    return lookup_join(data_df, as_table(headers_df), ["file_id"])
