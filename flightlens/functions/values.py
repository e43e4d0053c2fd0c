"""Strict parsers for the numbers, times and dates in flight records.

Spark's casts accept more than the formats allow (`1e3`, ` 7 `, `2008-1`), so each value is matched against
its pattern first. Text that does not match becomes null, whether or not ANSI mode is on.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
NUMBER_ONE_PATTERN = r"\A\+?0*1(?:\.0+)?\z"
FLAG_PATTERN = r"\A[0-9]{1,9}\z"
TIME_PATTERN = r"\A[0-9]{1,4}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_number(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional sign and an optional fractional part."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a number as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse a scheduled time as an HHmm integer. `2400` stays 2400 and does not roll over to the next day."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("int"))


def parse_hour(text: Column) -> Column:
    """Extract the hour from a scheduled time: 8 for both `800` and `0830`, 24 for `2400`."""
    return floor(parse_time(text) / 100).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def normalize_cancelled(text: Column) -> Column:
    """Normalize the raw cancellation flag: 1 for a number equal to 1, 0 for any other number."""
    return when(is_number(text), text.rlike(NUMBER_ONE_PATTERN).cast("int"))
