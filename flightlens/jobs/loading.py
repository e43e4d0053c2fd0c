"""Jobs that load unzipped input: raw CSV files and landed files of clean lines."""

from pyspark.sql import DataFrame

from flightlens.jobs.quarantine import quarantine
from flightlens.operators.clean_lines import (
    validate_clean_lines,
    malformed_lines,
    cast_valid_flights,
)
from flightlens.operators.cleaning import (
    file_columns,
    summarise_rejected_files,
    filter_rejected,
    validate_lines,
    with_parsed_header,
)
from flightlens.operators.combining import lookup_join
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources.sinks import write_table
from flightlens.sources.tables import table_path


def quarantine_raw_lines(raw_lines: DataFrame, output: str) -> DataFrame:
    """Write invalid raw lines to `quarantine` with their source location, rejection reason and field counts."""
    rejected_lines = filter_rejected(validate_lines(with_parsed_header(raw_lines)))
    columns = [
        *file_columns(raw_lines),
        "line_no",
        "reason",
        "header_fields",
        "line_fields",
        "line_text",
    ]
    return quarantine(rejected_lines.select(*columns), output)


def clean_raw_files_strict(raw_lines: DataFrame, output: str) -> DataFrame:
    """Load only fully valid raw files into `clean`, and write rejected files and their reasons to `refused`."""
    lines = with_parsed_header(raw_lines)
    rejected_files = write_table(
        summarise_rejected_files(validate_lines(lines)), f"{output}/refused"
    )
    valid_lines = lookup_join(
        lines, rejected_files.select("file_id"), ["file_id"], "left_anti"
    )
    return write_table(
        validate_lines(valid_lines).select("file_id", "line_no", *FLIGHT_COLUMNS),
        f"{output}/clean",
    )


def quarantine_landed_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write malformed landed lines to `quarantine` with their source location and rejection reason."""
    return quarantine(malformed_lines(validate_clean_lines(lines)), output, strict)


def load_flights(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Load landed lines into `flights.parquet`. Malformed ones go to `quarantine`, or fail a strict run."""
    quarantine_landed_lines(lines, output, strict)
    flights = cast_valid_flights(validate_clean_lines(lines)).select(
        "file_id", "line_no", *FLIGHT_COLUMNS
    )
    return write_table(flights, table_path(output, "flights"))
