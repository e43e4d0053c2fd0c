"""Row filters and column projections shared by the reports. All are pushed down to the Parquet scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def year_start_date(year: int) -> Column:
    """Return January 1 of `year` as a date literal."""
    return lit(f"{year:04d}-01-01").cast("date")


def filter_not_cancelled(flights: DataFrame) -> DataFrame:
    """Keep flights whose cancelled flag is 0."""
    return flights.filter(col("cancelled") == 0)


def filter_delay_present(flights: DataFrame, delay_col: str) -> DataFrame:
    """Keep flights with a non-null `delay_col`. The other delay column may be null."""
    return flights.filter(col(delay_col).isNotNull())


def filter_dated(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-null `flight_date`."""
    return flights.filter(col("flight_date").isNotNull())


def filter_year(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights in the given calendar year."""
    return filter_before(filter_since(flights, year), year + 1)


def filter_before(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights dated before `year`."""
    return flights.filter(col("flight_date") < year_start_date(year))


def filter_since(flights: DataFrame, year: int) -> DataFrame:
    """Keep flights dated in `year` or later."""
    return flights.filter(col("flight_date") >= year_start_date(year))


def filter_flown_with_delay(flights: DataFrame, delay_col: str) -> DataFrame:
    """Keep flights that count towards delay statistics: not cancelled, and with a non-null `delay_col`."""
    return filter_delay_present(filter_not_cancelled(flights), delay_col)


def project_flights(
    flights: DataFrame, keys: Sequence[str], delay_col: str
) -> DataFrame:
    """Apply `filter_flown_with_delay` and select only the grouping `keys` and `delay_col`."""
    return filter_flown_with_delay(flights, delay_col).select(*keys, delay_col)


def with_flight_year(flights: DataFrame) -> DataFrame:
    """Add the calendar year as `flight_year`, dropping flights with no date."""
    return filter_dated(flights).withColumn("flight_year", F.year("flight_date"))
