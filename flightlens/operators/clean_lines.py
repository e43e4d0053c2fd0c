"""Parse and format clean lines: nine comma-separated flight fields in fixed order, with no header or quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, get, size, split, when

from flightlens.functions.evaluation import with_pushdown_barrier
from flightlens.functions.formats import concat_csv_fields, two_decimals
from flightlens.functions.values import (
    FLAG_PATTERN,
    is_number,
    parse_date,
    parse_number,
)
from flightlens.operators.cleaning import filter_accepted, file_columns, filter_rejected
from flightlens.schema import DELAY_COLUMNS, FLIGHT_COLUMNS


def _is_invalid_delay(delay_col: str) -> Column:
    return (col(delay_col) != "") & ~is_number(col(delay_col))


def validate_clean_lines(lines: DataFrame) -> DataFrame:
    """Split `line_text` into nine string columns, and add `field_count` and a `reason` for malformed lines.

    The first matching reason is used: `short_line`, `bad_dep_delay`, `bad_arr_delay` or `bad_flag`.
    Extra fields are ignored, and invalid codes, dates and times are left for each report to handle.
    """
    split_lines = lines.withColumn(
        "fields", with_pushdown_barrier(split("line_text", ","))
    )
    columns = {name: get("fields", index) for index, name in enumerate(FLIGHT_COLUMNS)}
    reason = (
        when(col("field_count") < len(FLIGHT_COLUMNS), "short_line")
        .when(_is_invalid_delay("dep_delay"), "bad_dep_delay")
        .when(_is_invalid_delay("arr_delay"), "bad_arr_delay")
        .when(~col("cancelled").rlike(FLAG_PATTERN), "bad_flag")
    )
    parsed_lines = split_lines.withColumns(
        columns | {"field_count": size("fields")}
    ).drop("fields")
    return parsed_lines.withColumn("reason", reason)


def malformed_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their file, line number and rejection reason."""
    return filter_rejected(validated_lines).select(
        *file_columns(validated_lines), "line_no", "reason", "field_count", "line_text"
    )


def cast_flights(raw_flights: DataFrame) -> DataFrame:
    """Cast the flight columns from strings to their types. Empty or unparseable dates and delays become null."""
    delays = {name: parse_number(col(name)) for name in DELAY_COLUMNS}
    return raw_flights.withColumns(
        delays
        | {
            "flight_date": parse_date(col("flight_date")),
            "cancelled": col("cancelled").try_cast("int"),
        }
    )


def cast_valid_flights(validated_lines: DataFrame) -> DataFrame:
    """Convert the lines that passed validation to typed flights, keeping any additional columns."""
    return cast_flights(
        filter_accepted(validated_lines).drop("line_text", "field_count", "reason")
    )


def clean_line() -> Column:
    """Build a clean line from a record's string columns, writing each value verbatim."""
    return concat_csv_fields(*FLIGHT_COLUMNS)


def has_embedded_comma() -> Column:
    """Check whether any flight field contains a comma, which would misalign the fields of its clean line."""
    return concat_ws("", *FLIGHT_COLUMNS).contains(",")


def format_clean(flights: DataFrame) -> DataFrame:
    """Serialize typed flights to `line_text`, formatting delays to two decimal places."""
    formatted = flights.withColumns(
        {name: two_decimals(col(name)) for name in DELAY_COLUMNS}
    )
    return formatted.select(clean_line().alias("line_text"))
