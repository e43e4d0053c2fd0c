"""Parse raw CSV lines with any column layout into the nine-field flight record.

Each row includes its file's `header_line`, and columns are resolved by name from that header. Files with
different layouts can therefore be cleaned in a single pass without layout-specific logic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    col,
    count,
    inline,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from flightlens.functions.csv import csv_fields
from flightlens.functions.evaluation import with_pushdown_barrier
from flightlens.functions.values import normalize_cancelled
from flightlens.operators.grouping import best_per_group
from flightlens.schema import FLIGHT_COLUMNS, REQUIRED_COLUMNS
from flightlens.workspace import checkpoint_and_aggregate

BROADCAST_HEADER_BYTES = 1 << 20


def parse_header(df: DataFrame) -> DataFrame:
    """Parse `header_line` into `header_names`, the `header_fields` count and the required columns' `positions`.

    Names must match exactly. For duplicate names, the first occurrence is kept and the rest become null.
    Positions are 1-based, with 0 for a missing column.
    """
    names = col("header_names")
    deduped = transform(
        names, lambda name, index: when(array_position(names, name) == index + 1, name)
    )
    positions = transform(
        lit(list(REQUIRED_COLUMNS)),
        lambda name: array_position(names, name).cast("int"),
    )
    layout = struct(
        deduped.alias("header_names"),
        size(names).alias("header_fields"),
        positions.alias("positions"),
    )
    with_header_names = df.withColumn("header_names", csv_fields(col("header_line")))
    return with_header_names.select(*df.columns, inline(array(layout)))


def with_parsed_header(
    lines: DataFrame, broadcast_bytes: int = BROADCAST_HEADER_BYTES
) -> DataFrame:
    """Apply `parse_header` efficiently to many lines that share a few long headers.

    If the distinct headers total at most `broadcast_bytes`, each is parsed once and broadcast. Otherwise the
    header is parsed for every row. Neither path shuffles the lines.
    """
    headers, total_bytes = checkpoint_and_aggregate(
        lines.select("header_line").distinct(), F.sum(octet_length("header_line"))
    )
    if total_bytes and total_bytes <= broadcast_bytes:
        return lines.join(broadcast(parse_header(headers)), "header_line")
    return parse_header(lines)


def lacks_required_column() -> Column:
    """Check whether a row's parsed header is missing any of the nine required columns."""
    return array_contains("positions", 0)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into a `fields` array, and add its length as `line_fields`."""
    parsed_lines = lines.withColumn(
        "fields", with_pushdown_barrier(csv_fields(col("line_text")))
    )
    return parsed_lines.withColumn("line_fields", size("fields"))


def select_by_header(parsed_lines: DataFrame) -> DataFrame:
    """Add the nine flight columns as raw strings, with null for fields missing from the header or the line."""
    field_exprs = (
        f"get(fields, positions[{index}] - 1) AS {name}"
        for index, name in enumerate(FLIGHT_COLUMNS)
    )
    return parsed_lines.selectExpr("*", *field_exprs)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the nine flight columns and a rejection `reason` (null if valid) to lines with a parsed header.

    The first matching reason is used: `missing_column` (incomplete header), `field_count` (differs from the
    header's) or `bad_flag` (not numeric). The cancelled flag is normalized to 0 or 1; other values remain strings.
    """
    reason = (
        when(lacks_required_column(), "missing_column")
        .when(col("line_fields") != col("header_fields"), "field_count")
        .when(col("cancelled").isNull(), "bad_flag")
    )
    return (
        select_by_header(parse_csv_lines(lines))
        .withColumn(
            "cancelled", with_pushdown_barrier(normalize_cancelled(col("cancelled")))
        )
        .withColumn("reason", reason)
        .drop("header_line", "header_names", "positions", "fields")
    )


def filter_accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation (`reason` is null)."""
    return validated_lines.filter(col("reason").isNull())


def filter_rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation (`reason` is set)."""
    return validated_lines.filter(col("reason").isNotNull())


def file_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a line's source file: its ID and, if available, its path."""
    return [name for name in ("file_id", "file_path") if name in lines.columns]


def find_field_count_mismatches(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines whose field count differs from their header's."""
    return parsed_lines.filter(col("line_fields") != col("header_fields"))


def summarise_rejected_files(validated_lines: DataFrame) -> DataFrame:
    """Return the first rejected `line_no`, its `reason` and the rejected line count for each file with rejects."""
    return best_per_group(
        filter_rejected(validated_lines),
        file_columns(validated_lines),
        ["line_no", "reason"],
        count("*").alias("failing_lines"),
    )
