"""Find the least delayed itinerary for each two-leg trip with a stopover.

A trip fixes the route and date of both legs, and its cost is the sum of their arrival delays, so each leg can be
chosen independently. Flights are aggregated to one per leg, route and day before the join, which avoids
enumerating flight pairs. Each join key then has at most one row per airport on either side, even for busy
hubs, and every joined row is an output row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    floor,
    length,
    lit,
    lpad,
    pmod,
    when,
)

from flightlens.functions.evaluation import with_pushdown_barrier, with_exchange_reuse
from flightlens.functions.formats import route_key, two_decimals
from flightlens.functions.values import parse_time
from flightlens.operators.filters import filter_year, filter_flown_with_delay
from flightlens.operators.grouping import best_per_group

ITINERARY_REPORT = "g3q2"
TRIP_KEYS = ("origin", "via", "dest", "leg1_date")
ITINERARY_COLUMNS = (
    *TRIP_KEYS,
    "leg1_time",
    "leg1_delay",
    "leg2_date",
    "leg2_time",
    "leg2_delay",
    "total_delay",
)
ROUTE_DAY_KEYS = ("flight_date", "origin", "dest")
MIN_DELAY_SCHEMA = (
    "flight_date date, origin string, dest string, leg int, arr_delay double"
)
LEG_SCHEMA = f"{MIN_DELAY_SCHEMA}, hhmm int, crs_dep_time string"

# Maps flight column names to the suffixes that follow `leg1_` or `leg2_` in an itinerary.
_LEG_NAMES = {"flight_date": "date", "crs_dep_time": "time", "arr_delay": "delay"}


@dataclass(frozen=True)
class TripRules:
    """Both legs must depart in `year`: the first before `cutoff` (HHmm), the second after it and `gap_days` later."""

    year: int = 2008
    gap_days: int = 2
    cutoff: int = 1200


DEFAULT_RULES = TripRules()


def split_by_departure_time(
    flights: DataFrame, cutoff: int = DEFAULT_RULES.cutoff
) -> DataFrame:
    """Add the scheduled departure time as the integer `hhmm`, and `leg`: 1 before the cutoff and 2 after it.

    Flights scheduled exactly at the cutoff or without a valid time are dropped.
    """
    parsed = flights.withColumn(
        "hhmm", with_pushdown_barrier(parse_time(col("crs_dep_time")))
    )
    return parsed.filter(col("hhmm") != cutoff).withColumn(
        "leg", when(col("hhmm") < cutoff, 1).otherwise(2)
    )


def eligible_legs(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return candidate legs: non-cancelled flights in `rules.year` with an arrival delay and a usable time."""
    return split_by_departure_time(
        filter_year(filter_flown_with_delay(flights, "arr_delay"), rules.year),
        rules.cutoff,
    )


def get_min_delays(legs: DataFrame) -> DataFrame:
    """Return the minimum `arr_delay` per leg, route and day, for results that need no flight details."""
    return with_exchange_reuse(
        legs.groupBy(*ROUTE_DAY_KEYS, "leg").agg(F.min("arr_delay").alias("arr_delay"))
    )


def best_legs_by(
    legs: DataFrame, tie_breakers: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the least delayed flight per leg, route and day, breaking ties by earliest time, then `tie_breakers`.

    The result can be combined with more legs and aggregated again.
    """
    return with_exchange_reuse(
        best_per_group(
            legs, [*ROUTE_DAY_KEYS, "leg", *scope], ["arr_delay", "hhmm", *tie_breakers]
        )
    )


def best_legs(legs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute `best_legs_by` with the raw `crs_dep_time` string as tie-breaker, at less than half the cost.

    Spark uses sort aggregation for the minimum of a struct, but hash aggregation for a number. An integer delay,
    the time and its zero padding are therefore packed into one numeric sort key, in order of precedence, and only
    the per-group minimums are sorted. Each delay value not representable as an int is grouped separately.
    """
    delay = col("arr_delay")
    packed = col("packed")
    hhmm = col("hhmm")
    int_delay = when(delay.try_cast("int") == delay, delay.cast("bigint"))

    def get_padding_rank(width: Column) -> Column:
        """Map a width to its lexicographic rank (`0800` < `800`, but `0` < `00`). The mapping is its own inverse."""
        return when(hhmm == 0, width).otherwise(4 - width)

    sort_key = (
        coalesce(int_delay, lit(0)) * 100_000
        + hhmm * 10
        + get_padding_rank(length("crs_dep_time"))
    )
    candidates = (
        legs.groupBy(
            *ROUTE_DAY_KEYS,
            "leg",
            *scope,
            when(int_delay.isNull(), delay).alias("fractional"),
        )
        .agg(F.min(sort_key).alias("packed"))
        .withColumn("arr_delay", coalesce("fractional", floor(packed / 100_000)))
        .withColumn("hhmm", floor(pmod(packed, lit(100_000)) / 10).cast("int"))
        .withColumn("width", get_padding_rank(pmod(packed, lit(10)).cast("int")))
        .withColumn("crs_dep_time", lpad(hhmm.cast("string"), col("width"), "0"))
    )
    return best_legs_by(candidates, ["crs_dep_time"], scope)


def select_leg(legs: DataFrame, leg: int, shared_cols: Sequence[str] = ()) -> DataFrame:
    """Select the first or second legs and rename their columns to match the itinerary schema."""
    airport_mapping = (
        {"origin": "origin", "dest": "via"}
        if leg == 1
        else {"origin": "via", "dest": "dest"}
    )
    key_mapping = airport_mapping | {name: name for name in shared_cols}
    selected = legs.filter(col("leg") == leg).drop("leg")
    return selected.toDF(
        *(
            key_mapping.get(name, f"leg{leg}_{_LEG_NAMES.get(name, name)}")
            for name in selected.columns
        )
    )


def start_date(gap_days: int) -> Column:
    """Return the start date of a trip that includes this leg."""
    return date_sub("flight_date", (col("leg") - 1) * gap_days)


def with_connection_date(
    legs: DataFrame, gap_days: int = DEFAULT_RULES.gap_days
) -> DataFrame:
    """Add `connection_date`, the flight date of the trip's other leg."""
    offset = when(col("leg") == 1, gap_days).otherwise(-gap_days)
    return legs.withColumn("connection_date", date_add("flight_date", offset))


def with_total_delay(pairs: DataFrame) -> DataFrame:
    """Add `total_delay`, the signed sum of both arrival delays: an early leg offsets a late one."""
    return pairs.withColumn("total_delay", col("leg1_delay") + col("leg2_delay"))


def pair_legs(
    legs: DataFrame, gap_days: int, scope: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Join pre-aggregated first legs to the second legs that depart from their destination `gap_days` later.

    The `scope` columns are additional join keys. Round trips are allowed. Spark sizes the join by its input, which
    is much smaller than its output, so pass `tasks` as a minimum partition count if the pairs are sorted next.
    """
    join_keys = ["leg1_date", "via", *scope]
    first_legs = select_leg(legs, 1, scope)
    second_legs = select_leg(legs, 2, scope).withColumn(
        "leg1_date", date_sub("leg2_date", gap_days)
    )
    if tasks:
        first_legs = first_legs.repartition(tasks, *join_keys)
        second_legs = second_legs.repartition(tasks, *join_keys)
    return first_legs.join(second_legs, join_keys)


def connect_legs(
    legs: DataFrame, gap_days: int = DEFAULT_RULES.gap_days, scope: Sequence[str] = ()
) -> DataFrame:
    """Join legs into trips with `pair_legs` and add their `total_delay`."""
    return with_total_delay(pair_legs(legs, gap_days, scope))


def best_itineraries(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the flight pair with the lowest total delay per origin, stopover, destination and start date."""
    return connect_legs(
        best_legs(eligible_legs(flights, rules)), rules.gap_days
    ).select(*ITINERARY_COLUMNS)


def format_itinerary(
    itineraries: DataFrame,
    raw_delay_cols: Sequence[str] | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """One `result_line` per itinerary, such as `CMI-ORD-LAX-2008-02-28,1159 -3.00 2008-03-01 1800 2.00`.

    Delays have two decimals, unless `delay_texts` names two columns that hold them as they were written.
    """
    delay1, delay2 = raw_delay_cols or (
        two_decimals(col("leg1_delay")),
        two_decimals(col("leg2_delay")),
    )
    flights = concat_ws(
        " ", "leg1_time", delay1, col("leg2_date").cast("string"), "leg2_time", delay2
    )
    return itineraries.select(
        concat_ws(",", route_key(*TRIP_KEYS), flights).alias("result_line"), *scope
    )
