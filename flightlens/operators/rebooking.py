"""Rebooking wait times for cancelled flights, which the delay rankings exclude."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    floor,
    last,
    struct,
    unix_date,
    when,
)

from flightlens.functions.evaluation import with_exchange_reuse
from flightlens.functions.values import parse_time
from flightlens.operators.combining import lookup_join
from flightlens.operators.filters import filter_dated
from flightlens.schema import FLIGHT_KEY

_ROUTE_KEYS = ("origin", "dest")
_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_PERIOD = 64 * _MINUTES_PER_DAY

# Replacement column -> source flight column, in the sort order used to select a replacement.
_REPLACEMENT_COLUMNS = {
    "next_departure": "departure",
    "next_date": "flight_date",
    "next_carrier": "carrier",
    "next_flight_num": "flight_num",
    "next_time": "crs_dep_time",
}


def with_departure(flights: DataFrame) -> DataFrame:
    """Add `departure` in epoch minutes, dropping flights without a date or valid time. `2400` means end of day."""
    hhmm = parse_time(col("crs_dep_time"))
    midnight = unix_date("flight_date").cast("bigint") * _MINUTES_PER_DAY
    valid_flights = filter_dated(flights).filter(hhmm.isNotNull())
    return valid_flights.withColumn(
        "departure", midnight + floor(hhmm / 100) * 60 + hhmm % 100
    )


def _first_flown_after(time_column: str, *partition_keys: str) -> Column:
    later_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(desc(time_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last("flown", ignorenulls=True).over(later_rows)


def _find_replacements(departures: DataFrame) -> DataFrame:
    """Find the `replacement` flight, if any, for each route and departure minute with a cancellation.

    Flights are aggregated to one row per route and minute, then searched at two levels: within a period, and across
    the first flights of later periods. This bounds window partition size by time span, regardless of route volume.
    """
    flight = struct(
        *(col(column).alias(name) for name, column in _REPLACEMENT_COLUMNS.items())
    )
    by_minute = departures.groupBy(*_ROUTE_KEYS, "departure").agg(
        F.min(when(col("cancelled") == 0, flight)).alias("flown"),
        bool_or(col("cancelled") != 0).alias("has_cancellation"),
    )
    by_minute = with_exchange_reuse(by_minute).withColumn(
        "period", floor(col("departure") / _MINUTES_PER_PERIOD)
    )
    by_period = (
        by_minute.groupBy(*_ROUTE_KEYS, "period")
        .agg(F.min("flown").alias("flown"))
        .select(
            *_ROUTE_KEYS,
            "period",
            _first_flown_after("period", *_ROUTE_KEYS).alias("after_period")
        )
    )
    return (
        by_minute.withColumn(
            "in_period", _first_flown_after("departure", *_ROUTE_KEYS, "period")
        )
        .filter("has_cancellation")
        .join(by_period, [*_ROUTE_KEYS, "period"])
        .select(
            *_ROUTE_KEYS,
            "departure",
            coalesce("in_period", "after_period").alias("replacement")
        )
    )


def rebook_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Match each distinct cancelled flight to the next non-cancelled flight on its route and compute `wait_minutes`.

    The replacement can be on any carrier and must depart strictly later, with no maximum wait. Ties are broken by
    ascending date, carrier, flight number and time string. Replacement columns are null if there is no match.
    Flights without a date or valid time are excluded.
    """
    departures = with_departure(flights)
    cancelled = (
        departures.filter(col("cancelled") != 0)
        .select(*FLIGHT_KEY, "crs_dep_time", "departure")
        .distinct()
    )
    rebooked = lookup_join(
        cancelled, _find_replacements(departures), [*_ROUTE_KEYS, "departure"], "left"
    )
    wait_minutes = (col("replacement.next_departure") - col("departure")).alias(
        "wait_minutes"
    )
    return rebooked.select(
        *FLIGHT_KEY, "crs_dep_time", "replacement.*", wait_minutes
    ).drop("next_departure")
