"""Helpers for reading corpus tables and identifying their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from flightlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`, repartitioning it if it is too small to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= parallelism
        and 2 * len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column | str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def document_digest() -> Column:
    """Hash the id and text to distinguish documents with a duplicate or null `doc_id`."""
    return xxhash64(col("doc_id").cast("bigint"), null_to_empty("text"))
