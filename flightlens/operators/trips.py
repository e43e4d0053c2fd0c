"""Itinerary search for two-leg trip requests.

Requests are heavily skewed towards a few popular trips. Each distinct trip is therefore computed once, and the
results are joined back to the requests with `lookup_join`, which spreads hot keys across tasks. Retried requests
are deduplicated, and a request with a null airport or date matches no flight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    trunc,
    when,
)

from flightlens.functions.evaluation import with_exchange_reuse
from flightlens.operators.combining import lookup_join
from flightlens.operators.filters import (
    filter_before,
    filter_year,
    filter_flown_with_delay,
)
from flightlens.operators.grouping import (
    best_per_group,
    top_k_distinct,
    top_k_per_group,
)
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    ROUTE_DAY_KEYS,
    TripRules,
    select_leg,
    best_legs,
    best_legs_by,
    eligible_legs,
    get_min_delays,
    split_by_departure_time,
    start_date,
    with_total_delay,
)
from flightlens.operators.rankings import SERVICE_KEYS

REQUESTED_TRIP_KEYS = ("origin", "via", "dest", "start_date")

_FLIGHT_ID_COLUMNS = ("carrier", "flight_num", "crs_dep_time")
_CANDIDATE_KEYS = (*ROUTE_DAY_KEYS, "carrier", "leg")
_TIE_BREAK_COLUMNS = ("hhmm", "flight_num", "crs_dep_time")
_LEG_FLIGHT_COLUMNS = (
    "leg1_carrier",
    "leg1_flight_num",
    "leg1_time",
    "leg2_carrier",
    "leg2_flight_num",
    "leg2_time",
)


def _distinct_trips(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUESTED_TRIP_KEYS).dropna().distinct()


def _join_to_requests(
    requests: DataFrame, itineraries: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        requests.select("request_id", *REQUESTED_TRIP_KEYS).distinct(),
        itineraries,
        REQUESTED_TRIP_KEYS,
        how,
    )


def match_legs(
    trips: DataFrame,
    legs: DataFrame,
    stay_days: int | Column,
    leave_on: str = "start_date",
) -> DataFrame:
    """Inner join distinct `trips` to their first and second legs in the pre-aggregated `legs`; add `total_delay`."""
    dated_trips = trips.withColumns(
        {"leg1_date": col(leave_on), "leg2_date": date_add(leave_on, stay_days)}
    )
    with_first_leg = dated_trips.join(
        select_leg(legs, 1), ["leg1_date", "origin", "via"]
    )
    return with_total_delay(
        with_first_leg.join(select_leg(legs, 2), ["leg2_date", "via", "dest"])
    )


def answer_trip_requests(
    flights: DataFrame, requests: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the flight pair with the lowest total arrival delay per request; `found` is false if there is none."""
    legs = best_legs_by(eligible_legs(flights, rules), _FLIGHT_ID_COLUMNS)
    itineraries = match_legs(_distinct_trips(requests), legs, rules.gap_days)
    found = col("total_delay").isNotNull().alias("found")
    return _join_to_requests(requests, itineraries, "left").select(
        "request_id", found, *_LEG_FLIGHT_COLUMNS, "total_delay"
    )


def trip_alternatives(
    flights: DataFrame,
    requests: DataFrame,
    k: int = 3,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `k` least delayed pairs of distinct flights for each request that has an itinerary.

    The pair of the i-th best first leg and the j-th best second leg ranks behind at least `i * j - 1` others.
    Only pairs with `i * j <= k` can be in the top `k`, so the rest are pruned before ranking.
    """
    order_by = ["arr_delay", "hhmm", *_FLIGHT_ID_COLUMNS]
    legs = with_exchange_reuse(
        top_k_distinct(
            eligible_legs(flights, rules), [*ROUTE_DAY_KEYS, "leg"], order_by, k
        )
    )
    pairs = match_legs(_distinct_trips(requests), legs, rules.gap_days)
    candidates = pairs.filter(col("leg1_rnk") * col("leg2_rnk") <= k)
    itineraries = top_k_per_group(
        candidates, REQUESTED_TRIP_KEYS, ["total_delay", "leg1_rnk", "leg2_rnk"], k
    )
    return _join_to_requests(requests, itineraries).select(
        "request_id", "rnk", *_LEG_FLIGHT_COLUMNS, "total_delay"
    )


def flexible_stay_trips(
    flights: DataFrame,
    requests: DataFrame,
    longest_stay: int = 7,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best itinerary, if any, per request and stopover length from one to `longest_stay` days."""
    stay_days = explode(sequence(lit(1), lit(longest_stay)))
    trips = _distinct_trips(requests).withColumn("stay_days", stay_days)
    itineraries = match_legs(
        trips, best_legs(eligible_legs(flights, rules)), col("stay_days")
    )
    return _join_to_requests(requests, itineraries).select(
        "request_id", "stay_days", "leg1_time", "leg2_date", "leg2_time", "total_delay"
    )


def next_available_trip(
    flights: DataFrame, requests: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first date with an itinerary on or after each request's start date, or nulls if there is none.

    Each route's available start dates are encoded as one bitmask per month, so a trip joins to about 12 monthly
    rows instead of 365 daily rows. The first available date is the lowest bit set for both legs.
    """
    legs = get_min_delays(eligible_legs(flights, rules))
    calendars = (
        legs.withColumn("day", start_date(rules.gap_days))
        .groupBy("origin", "dest", trunc("day", "month").alias("month"), "leg")
        .agg(bit_or(expr("shiftleft(1, day(day) - 1)")).alias("days"))
    )
    start_mask = expr("shiftleft(-1, greatest(datediff(start_date, month), 0))")
    available_mask = (
        col("leg1_days").bitwiseAND(col("leg2_days")).bitwiseAND(start_mask)
    )
    first_available_date = date_add(
        "month", bit_count(available_mask.bitwiseAND(-available_mask) - 1)
    )
    departures = (
        _distinct_trips(requests)
        .join(select_leg(calendars, 1, ["month"]), ["origin", "via"])
        .filter(last_day("month") >= col("start_date"))
        .join(select_leg(calendars, 2, ["month"]), ["via", "dest", "month"])
        .filter(available_mask != 0)
        .groupBy(*REQUESTED_TRIP_KEYS)
        .agg(F.min(first_available_date).alias("first_open"))
    )
    itineraries = match_legs(departures, legs, rules.gap_days, leave_on="first_open")
    wait_days = datediff("leg1_date", "start_date").alias("wait_days")
    return _join_to_requests(requests, itineraries, "left").select(
        "request_id", "leg1_date", wait_days, "total_delay"
    )


def _with_expected_delay(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Set `arr_delay` to the carrier's historical mean on the route, falling back to its overall mean, then 0."""
    grouped = filter_flown_with_delay(history, "arr_delay").groupBy(*SERVICE_KEYS)
    route_totals = with_exchange_reuse(
        grouped.agg(F.sum("arr_delay").alias("total"), count("*").alias("flown"))
    )
    route_means = route_totals.select(
        *SERVICE_KEYS, (col("total") / col("flown")).alias("route_mean")
    )
    carrier_means = route_totals.groupBy("carrier").agg(
        (F.sum("total") / F.sum("flown")).alias("carrier_mean")
    )
    enriched = lookup_join(
        lookup_join(candidates, route_means, SERVICE_KEYS, "left"),
        carrier_means,
        ["carrier"],
        "left",
    )
    return enriched.withColumn(
        "arr_delay", coalesce("route_mean", "carrier_mean", lit(0.0))
    )


def plan_trips_on_expected_delay(
    flights: DataFrame, requests: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Select scheduled flights for each request by expected delay, estimated from prior years only.

    A carrier's flights on a route share one expected delay, so only its earliest per date and leg is a candidate.
    """
    schedule = split_by_departure_time(filter_year(flights, rules.year), rules.cutoff)
    candidates = best_per_group(schedule, _CANDIDATE_KEYS, _TIE_BREAK_COLUMNS)
    legs = best_legs_by(
        _with_expected_delay(candidates, filter_before(flights, rules.year)),
        _FLIGHT_ID_COLUMNS,
    )
    itineraries = match_legs(_distinct_trips(requests), legs, rules.gap_days)
    return _join_to_requests(requests, itineraries).select(
        "request_id", *_LEG_FLIGHT_COLUMNS, col("total_delay").alias("expected_total")
    )


def planning_regret(
    flights: DataFrame, requests: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the actual delay of each plan from `plan_trips_on_expected_delay` with the best pair in hindsight.

    `actual_total` and `regret` are null if a selected flight was cancelled or has a null arrival delay.
    If a flight has conflicting records, its minimum delay is used, both for the plan and for the best pair.
    """
    schedule = split_by_departure_time(filter_year(flights, rules.year), rules.cutoff)
    outcomes = schedule.withColumn(
        "actual", when(col("cancelled") == 0, col("arr_delay"))
    )
    candidates = best_per_group(
        outcomes,
        _CANDIDATE_KEYS,
        [*_TIE_BREAK_COLUMNS, "actual"],
        F.min("actual").alias("least"),
    )
    legs = best_per_group(
        _with_expected_delay(candidates, filter_before(flights, rules.year)),
        [*ROUTE_DAY_KEYS, "leg"],
        ["arr_delay", "hhmm", *_FLIGHT_ID_COLUMNS, "actual"],
        F.min("least").alias("least"),
    )
    actual_total = col("leg1_actual") + col("leg2_actual")
    best_total = col("leg1_least") + col("leg2_least")
    return _join_to_requests(
        requests,
        match_legs(
            _distinct_trips(requests), with_exchange_reuse(legs), rules.gap_days
        ),
    ).select(
        "request_id",
        col("total_delay").alias("expected_total"),
        actual_total.alias("actual_total"),
        best_total.alias("best_total"),
        (actual_total - best_total).alias("regret"),
    )
