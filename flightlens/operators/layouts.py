"""Header validation, schema drift detection and column profiling for the raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from flightlens.functions.values import is_number
from flightlens.operators.cleaning import (
    parse_csv_lines,
    parse_header,
    with_parsed_header,
)
from flightlens.schema import REQUIRED_COLUMNS


def _locate_required_columns(headers: DataFrame) -> DataFrame:
    """Return one row per header and required `column_name`, with its zero-based `column_index` (null if missing)."""
    positions = map_from_arrays(lit(list(REQUIRED_COLUMNS)), "positions")
    exploded = parse_header(headers).select(
        "*", explode(positions).alias("column_name", "position")
    )
    return exploded.withColumn(
        "column_index", when(col("position") > 0, col("position") - 1)
    )


def check_required_columns(lines: DataFrame) -> DataFrame:
    """Return the required columns missing from each file's header, with the number of affected lines."""
    line_counts = lines.groupBy("file_id", "header_line").agg(count("*").alias("lines"))
    return (
        _locate_required_columns(line_counts)
        .filter(col("column_index").isNull())
        .groupBy("file_id", col("column_name").alias("missing_column"))
        .agg(F.sum("lines").alias("lines_affected"))
    )


def header_layout_drift(lines: DataFrame) -> DataFrame:
    """Return each required column's index per distinct header, with the header's usage counts and month range."""
    year_month = col("file_year") * 100 + col("file_month")
    layouts = lines.groupBy("header_line").agg(
        count_distinct("file_id").alias("files"),
        count("*").alias("data_lines"),
        F.min(year_month).alias("first_month"),
        F.max(year_month).alias("last_month"),
    )
    return _locate_required_columns(layouts).select(
        "header_line",
        "column_name",
        "column_index",
        size("header_names").alias("header_fields"),
        "files",
        "data_lines",
        "first_month",
        "last_month",
    )


def explode_named_fields(lines: DataFrame) -> DataFrame:
    """Explode lines whose field count matches their header into one `column_name` and `value` row per field.

    If a header has duplicate column names, only the first occurrence is kept.
    """
    valid_lines = parse_csv_lines(with_parsed_header(lines)).filter(
        col("line_fields") == col("header_fields")
    )
    fields = valid_lines.select(
        "*", posexplode("fields").alias("column_index", "value")
    )
    named_fields = fields.withColumn("column_name", get("header_names", "column_index"))
    return named_fields.filter(col("column_name").isNotNull())


def profile_raw_columns(lines: DataFrame) -> DataFrame:
    """Profile each raw column by year: total, empty, numeric and distinct value counts, and maximum length."""
    value, frequency = col("value"), col("copies")
    return (
        explode_named_fields(lines)
        .groupBy("file_year", "column_name", value)
        .agg(count("*").alias("copies"))
        .groupBy("file_year", "column_name")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.sum(when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.sum(when(is_number(value), frequency).otherwise(0)).alias("number_count"),
            count_if(value != "").alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
