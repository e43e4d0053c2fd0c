"""Data quality checks on the stored history: duplicates, conflicts, unusable flights and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    lag,
    lit,
    trunc,
)

from flightlens.functions.evaluation import with_exchange_reuse
from flightlens.functions.values import parse_time
from flightlens.operators.combining import lookup_join
from flightlens.operators.filters import filter_dated
from flightlens.operators.itineraries import DEFAULT_RULES
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_KEY


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate rows, counting `copies` and flagging distinct rows that share a flight key as `conflicting`.

    Duplicates are partially aggregated before the first shuffle, and a flight's versions are never gathered in one
    task, so this scales to any number of either. Rows with a null date are never flagged.
    """
    deduplicated = with_exchange_reuse(
        flights.groupBy(*FLIGHT_COLUMNS).agg(count("*").alias("copies"))
    )
    by_flight_key = filter_dated(deduplicated).groupBy(*FLIGHT_KEY)
    conflicts = by_flight_key.agg((count("*") > 1).alias("conflicting")).filter(
        "conflicting"
    )
    return lookup_join(deduplicated, conflicts, FLIGHT_KEY, "left").select(
        *FLIGHT_COLUMNS, "copies", col("conflicting").isNotNull().alias("conflicting")
    )


def flight_quality_by_month(
    flights: DataFrame, cutoff: int = DEFAULT_RULES.cutoff
) -> DataFrame:
    """Count the flights that the rankings and itinerary search cannot use, by reason, per month and carrier."""
    is_cancelled = col("cancelled") != 0
    no_dep_delay = col("dep_delay").isNull()
    no_arr_delay = col("arr_delay").isNull()
    hhmm = parse_time(col("crs_dep_time"))
    counts = flights.groupBy(
        trunc("flight_date", "month").alias("flight_month"), "carrier"
    ).agg(
        count("*").alias("flight_count"),
        count_if(is_cancelled).alias("cancelled_count"),
        count_if(is_cancelled & ~(no_dep_delay & no_arr_delay)).alias(
            "cancelled_with_delay"
        ),
        count_if(~is_cancelled & no_dep_delay).alias("no_dep_delay"),
        count_if(~is_cancelled & no_arr_delay).alias("no_arr_delay"),
        count_if(hhmm.isNull()).alias("bad_time"),
        count_if(hhmm == cutoff).alias("at_noon"),
        count_if((col("origin") == "") | (col("dest") == "")).alias("empty_airport"),
    )
    month_label = coalesce(date_format("flight_month", "yyyy-MM"), lit("unknown"))
    return counts.withColumn("flight_month", month_label)


def coverage_gaps(flights: DataFrame) -> DataFrame:
    """Return the date ranges in which a carrier has no flights, between its first and last flight dates."""
    carrier_dates = filter_dated(flights).select("carrier", "flight_date").distinct()
    previous_date = lag("flight_date").over(
        Window.partitionBy("carrier").orderBy("flight_date")
    )
    return carrier_dates.select(
        "carrier",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("flight_date", 1).alias("gap_end"),
        (datediff("flight_date", previous_date) - 1).alias("gap_days"),
    ).filter(col("gap_days") > 0)
