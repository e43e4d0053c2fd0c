"""Multi-leg tour and earliest-arrival searches over the flight schedule."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    date_sub,
    dayofyear,
    flatten,
    get,
    lit,
    sort_array,
    transform,
    try_element_at,
)

from flightlens.operators.filters import (
    filter_not_cancelled,
    filter_year,
    year_start_date,
)
from flightlens.operators.grouping import best_per_group
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    TripRules,
    eligible_legs,
    get_min_delays,
)
from flightlens.workspace import checkpoint, iterate_until_converged


def _prepend_leg(legs: DataFrame, tours: DataFrame, gap_days: int) -> DataFrame:
    """Prepend connecting `legs` to `tours` and keep the least delayed result per origin, date and leg count."""
    suffixes = tours.select(
        col("origin").alias("dest"),
        date_sub("flight_date", gap_days).alias("flight_date"),
        (col("legs") + 1).alias("legs"),
        "total_delay",
        "stops",
    )
    extended = legs.join(suffixes, ["flight_date", "dest"])
    extended = extended.withColumn("total_delay", col("arr_delay") + col("total_delay"))
    best_tours = best_per_group(
        extended, ["flight_date", "origin", "legs"], ["total_delay", "dest", "stops"]
    )
    return best_tours.withColumn("stops", concat_ws(">", "dest", "stops")).drop("dest")


def best_multi_leg_tours(
    flights: DataFrame, max_legs: int = 6, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the least delayed tour per origin, start date and leg count from two to `max_legs`.

    A tour is an eligible first leg followed by eligible second legs, each `rules.gap_days` apart. Tours are built
    backwards by dynamic programming: the optimal suffix from an airport and date is independent of earlier legs,
    so each iteration keeps one row per airport and date.
    """
    daily_legs = checkpoint(get_min_delays(eligible_legs(flights, rules)))
    morning_legs = daily_legs.filter(col("leg") == 1)
    afternoon_legs = daily_legs.filter(col("leg") == 2)

    last_legs = best_per_group(
        afternoon_legs, ["flight_date", "origin"], ["arr_delay", "dest"]
    )
    last_legs = last_legs.withColumnsRenamed(
        {"arr_delay": "total_delay", "dest": "stops"}
    )
    suffixes = [checkpoint(last_legs.withColumn("legs", lit(1)))]
    while len(suffixes) < max_legs - 1:
        suffixes.append(
            checkpoint(_prepend_leg(afternoon_legs, suffixes[-1], rules.gap_days))
        )

    tours = _prepend_leg(
        morning_legs, reduce(DataFrame.unionByName, suffixes), rules.gap_days
    )
    return tours.select(
        "origin", col("flight_date").alias("start_date"), "legs", "total_delay", "stops"
    )


def _route_calendars(flights: DataFrame, year: int) -> DataFrame:
    """Build a lookup array per route whose n-th element is the first service day on or after day n of the year."""
    service_days = col("days")

    def backfill_gap(day: Column, index: Column) -> Column:
        return array_repeat(day, day - coalesce(get(service_days, index - 1), lit(0)))

    return (
        filter_year(filter_not_cancelled(flights), year)
        .select("origin", "dest", "flight_date")
        .distinct()
        .groupBy(col("origin").alias("stop"), "dest")
        .agg(sort_array(collect_list(dayofyear("flight_date"))).alias("days"))
        .select(
            "stop",
            "dest",
            flatten(transform(service_days, backfill_gap)).alias("next_service"),
        )
    )


def _relax_arrivals(routes: DataFrame, gap_days: int, reached: DataFrame) -> DataFrame:
    """Extend each `improved` arrival by the next flight on every route, keeping the earliest `day` per airport pair."""
    frontier = reached.filter("improved").select(
        "origin", col("dest").alias("stop"), (col("day") + gap_days).alias("ready")
    )
    candidates = frontier.join(routes, "stop").select(
        "origin", "dest", try_element_at("next_service", "ready").alias("day")
    )
    known_arrivals = reached.select(
        "origin", "dest", "day", col("day").alias("known_day")
    )
    return (
        known_arrivals.unionByName(
            candidates.filter(col("day").isNotNull()), allowMissingColumns=True
        )
        .filter(col("origin") != col("dest"))
        .groupBy("origin", "dest")
        .agg(
            F.min("day").alias("day"),
            (~F.min("day").eqNullSafe(F.min("known_day"))).alias("improved"),
        )
    )


def earliest_reach(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the earliest arrival date in the year from each airport to every other reachable airport.

    A path can have any number of legs, with at least `gap_days` at every stop. An earlier arrival dominates a later
    one, so only the earliest per airport pair is kept, and only improved arrivals are expanded in the next iteration.
    """
    routes = checkpoint(_route_calendars(flights, rules.year))
    direct = routes.selectExpr(
        "stop AS origin", "dest", "next_service[0] AS day", "true AS improved"
    )
    reached = iterate_until_converged(
        direct, partial(_relax_arrivals, routes, rules.gap_days), col("improved")
    )[-1]
    return reached.select(
        "origin",
        "dest",
        date_add(year_start_date(rules.year), col("day") - 1).alias("arrival_date"),
    )
