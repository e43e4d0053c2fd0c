"""Operators for monthly reloads. Each delivery contains a full month, and a higher `revision` is newer.

Reloaded rows with a null date cannot be assigned to a month and are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, last_day, lit, struct, trunc

from flightlens.operators.combining import lookup_join
from flightlens.operators.filters import filter_dated
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_KEY


def with_flight_month(flights: DataFrame) -> DataFrame:
    """Add `flight_month`, the first day of the flight's month; null for a flight without a date."""
    return flights.withColumn("flight_month", trunc("flight_date", "month"))


def get_latest_month_revisions(reloads: DataFrame) -> DataFrame:
    """Return the flights in each month's latest revision, including duplicates, with `flight_month` and `revision`."""
    dated = with_flight_month(filter_dated(reloads))
    latest = dated.groupBy("flight_month").agg(F.max("revision").alias("revision"))
    # One row per calendar month is safe to broadcast.
    return dated.join(broadcast(latest), latest.columns, "left_semi").select(
        *FLIGHT_COLUMNS, *latest.columns
    )


def unless_outdated(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str] = ("flight_month",)
) -> DataFrame:
    """Drop `delivered` rows whose `keys` have a higher `revision` in `stored`. A null revision counts as oldest."""
    versioned = stored.filter(col("revision").isNotNull())
    applied_revisions = versioned.groupBy(*keys).agg(F.max("revision").alias("applied"))
    is_current = col("applied").isNull() | (col("revision") >= col("applied"))
    return (
        lookup_join(delivered, applied_revisions, keys, "left")
        .filter(is_current)
        .select(*delivered.columns)
    )


def _filter_reloaded_months(flights: DataFrame, reloads: DataFrame) -> DataFrame:
    """Filter to the reloaded months using literal date ranges, so predicate pushdown skips the other months."""
    months = with_flight_month(filter_dated(reloads)).select("flight_month").distinct()
    date_ranges = sorted(
        months.select("flight_month", last_day("flight_month")).collect()
    )
    condition = " OR ".join(
        f"flight_date BETWEEN DATE '{first}' AND DATE '{last}'"
        for first, last in date_ranges
    )
    return flights.filter(condition or "false")


def deduplicate_reloads(reloads: DataFrame) -> DataFrame:
    """Keep one row per flight key from its latest revision, preferring cancellations and then the largest delays."""
    precedence = struct(
        "revision", "cancelled", "arr_delay", "dep_delay", "crs_dep_time"
    )
    deduplicated = (
        filter_dated(reloads)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max(precedence).alias("winner"))
    )
    return deduplicated.select(*FLIGHT_KEY, "winner.*").select(
        *FLIGHT_COLUMNS, "revision"
    )


def diff_reloaded_months(flights: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count would change if the reloaded months replaced the stored ones."""
    stored = _filter_reloaded_months(flights, reloads)
    combined = stored.select(*FLIGHT_COLUMNS, lit(True).alias("is_stored")).unionByName(
        get_latest_month_revisions(reloads).select(
            *FLIGHT_COLUMNS, lit(False).alias("is_stored")
        )
    )
    counts = combined.groupBy(*FLIGHT_COLUMNS).agg(
        count_if("is_stored").alias("stored_copies"),
        count_if(~col("is_stored")).alias("reloaded_copies"),
    )
    return counts.filter(col("stored_copies") != col("reloaded_copies"))
