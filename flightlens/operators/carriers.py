"""Carrier performance metrics: yearly trends, peer comparisons and tail delays.

Flights are pre-aggregated by group, or by group and delay minute, before any window function runs. A window
partition therefore holds one row per code or minute rather than one per flight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    date_format,
    desc,
    expr,
    first,
    get,
    grouping_id,
    lit,
    trunc,
    try_divide,
    when,
    year,
)

from flightlens.operators.filters import (
    filter_dated,
    filter_not_cancelled,
    filter_flown_with_delay,
    with_flight_year,
)
from flightlens.operators.grouping import rank_per_group, top_k_per_group
from flightlens.operators.rankings import (
    CARRIERS_BY_ORIGIN,
    SERVICE_KEYS,
    TOP_K,
    by_mean_delay,
    mean_delays,
)
from flightlens.schema import LATE_MINUTES

PERCENTILES = (50, 90, 99)


def yearly_rank_changes(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each airport's `k` most delayed carriers per year, with their previous year's mean delay and rank."""
    avg_delays = mean_delays(
        with_flight_year(flights), CARRIERS_BY_ORIGIN, scope=["flight_year"]
    )
    ranked = rank_per_group(
        avg_delays, ["origin", "flight_year"], [by_mean_delay(), "carrier"]
    )
    previous_year_window = (
        Window.partitionBy("origin", "carrier")
        .orderBy("flight_year")
        .rangeBetween(-1, -1)
    )
    year_over_year = ranked.select(
        "origin",
        "flight_year",
        "carrier",
        "avg_delay",
        "rnk",
        first("avg_delay").over(previous_year_window).alias("previous_avg_delay"),
        first("rnk").over(previous_year_window).alias("previous_rnk"),
    )
    return year_over_year.filter(col("rnk") <= k)


def reliable_route_rankings(
    flights: DataFrame, k: int = TOP_K, prior_weight: int = 20
) -> DataFrame:
    """Return each route's `k` most delayed carriers, ranked by the Bayesian average of their arrival delay.

    Each carrier gets `prior_weight` pseudo-observations at the route mean. This shrinks small samples strongly
    towards the route mean, while large samples are barely affected.
    """
    count = col("flight_count")
    delay_sum = col("minutes")
    route_window = Window.partitionBy("origin", "dest")
    route_mean = F.sum(delay_sum).over(route_window) / F.sum(count).over(route_window)
    adjusted = (
        filter_flown_with_delay(flights, "arr_delay")
        .groupBy(*SERVICE_KEYS)
        .agg(F.count("*").alias("flight_count"), F.sum("arr_delay").alias("minutes"))
        .select(
            *SERVICE_KEYS,
            count,
            (delay_sum / count).alias("avg_delay"),
            ((delay_sum + route_mean * prior_weight) / (count + prior_weight)).alias(
                "adjusted_delay"
            ),
        )
    )
    return top_k_per_group(
        adjusted, ["origin", "dest"], [desc("adjusted_delay"), "carrier"], k
    )


def top_cancelling_carriers(flights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each airport's top `k` carriers by cancellation rate, excluding those with no cancellations."""
    counts = flights.groupBy("origin", "carrier").agg(
        F.count("*").alias("flight_count"),
        count_if(col("cancelled") != 0).alias("cancelled_count"),
    )
    cancellation_rates = counts.filter(col("cancelled_count") > 0).withColumn(
        "cancelled_share", col("cancelled_count") / col("flight_count")
    )
    return top_k_per_group(
        cancellation_rates, ["origin"], [desc("cancelled_share"), "carrier"], k
    )


def carrier_delay_vs_route_peers(flights: DataFrame) -> DataFrame:
    """Compare arrival delays with those of other carriers on the same route and month, per carrier and year.

    Flights on a route that no other carrier served that month are excluded.
    """
    count, delay = col("flown"), col("arr_delay")
    histogram = (
        filter_dated(filter_flown_with_delay(flights, "arr_delay"))
        .groupBy(*SERVICE_KEYS, trunc("flight_date", "month").alias("month"), delay)
        .agg(F.count("*").alias("flown"))
    )
    market_window = Window.partitionBy("month", "origin", "dest")
    carrier_window = Window.partitionBy("month", *SERVICE_KEYS)
    with_market_totals = histogram.withColumns(
        {
            "market_flown": F.sum(count).over(market_window),
            "market_minutes": F.sum(count * delay).over(market_window),
        }
    )
    peer_mean = try_divide(
        col("market_minutes") - F.sum(count * delay).over(carrier_window),
        col("market_flown") - F.sum(count).over(carrier_window),
    )
    benchmark = col("benchmark")
    return (
        with_market_totals.withColumn("benchmark", peer_mean)
        .filter(benchmark.isNotNull())
        .groupBy("carrier", year("month").alias("flight_year"))
        .agg(
            F.sum(count).alias("compared_flights"),
            (F.sum(count * delay) / F.sum(count)).alias("avg_delay"),
            (F.sum(count * benchmark) / F.sum(count)).alias("peer_avg_delay"),
            F.sum(when(delay < benchmark, count).otherwise(0)).alias("better_flights"),
        )
    )


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Compute cancellations, mean delays and on-time rate per carrier and year, with subtotals and a grand total."""
    is_flown = col("cancelled") == 0
    dep_delay = when(is_flown, col("dep_delay"))
    arr_delay = when(is_flown, col("arr_delay"))
    carrier_year_totals = (
        with_flight_year(flights)
        .groupBy("carrier", "flight_year")
        .agg(
            F.count("*").alias("flights"),
            count_if(~is_flown).alias("cancellations"),
            F.count(dep_delay).alias("departures"),
            F.sum(dep_delay).alias("dep_minutes"),
            F.count(arr_delay).alias("arrivals"),
            F.sum(arr_delay).alias("arr_minutes"),
            count_if(arr_delay < LATE_MINUTES).alias("on_time"),
        )
    )
    grain = get(
        lit(["carrier_year", "carrier", "year", "all"]), grouping_id().cast("int")
    )
    scorecard = carrier_year_totals.cube("carrier", "flight_year").agg(
        grain.alias("grain"),
        F.sum("flights").alias("flight_count"),
        F.sum("cancellations").alias("cancelled_count"),
        try_divide(F.sum("dep_minutes"), F.sum("departures")).alias("avg_dep_delay"),
        try_divide(F.sum("arr_minutes"), F.sum("arrivals")).alias("avg_arr_delay"),
        try_divide(F.sum("on_time"), F.sum("arrivals")).alias("on_time_share"),
    )
    return scorecard.select("grain", *scorecard.drop("grain").columns)


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact nearest-rank arrival delay percentiles per route and carrier from a histogram."""
    histogram = (
        filter_flown_with_delay(flights, "arr_delay")
        .groupBy(*SERVICE_KEYS, "arr_delay")
        .agg(F.count("*").alias("flown"))
    )
    running_window = Window.partitionBy(*SERVICE_KEYS).orderBy("arr_delay")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("flown").over(running_window),
            "all": F.sum("flown").over(full_window),
        }
    )
    percentiles = [
        F.min(
            when(col("so_far") * 100 >= col("all") * percent, col("arr_delay"))
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return cumulative.groupBy(*SERVICE_KEYS).agg(
        F.sum("flown").alias("flight_count"),
        *percentiles,
        F.max("arr_delay").alias("max_delay"),
    )


def chronically_late_flights(
    flights: DataFrame, min_days: int = 10, threshold_minutes: int = 30
) -> DataFrame:
    """Find flight numbers scheduled on at least `min_days` of a month and disrupted on more than half of them.

    A day is disrupted if the flight was cancelled or arrived more than `threshold_minutes` late. Days are tracked
    in a bitmask, so duplicate records count once without a second aggregation.
    """
    keys = ["carrier", "flight_num", "origin", "dest"]
    is_cancelled = col("cancelled") != 0
    day_bit = expr("shiftleft(1, day(flight_date) - 1)")
    disrupted_day_bit = when(
        is_cancelled | (col("arr_delay") > threshold_minutes), day_bit
    ).otherwise(0)
    return (
        filter_dated(flights)
        .groupBy(*keys, trunc("flight_date", "month").alias("flight_month"))
        .agg(
            bit_count(bit_or(day_bit)).cast("bigint").alias("scheduled_days"),
            bit_count(bit_or(disrupted_day_bit)).cast("bigint").alias("bad_days"),
            F.max(when(~is_cancelled, col("arr_delay"))).alias("worst_delay"),
        )
        .filter(
            (col("scheduled_days") >= min_days)
            & (col("bad_days") * 2 > col("scheduled_days"))
        )
        .withColumn("flight_month", date_format("flight_month", "yyyy-MM"))
    )


def frequent_late_routes(flights: DataFrame, min_share: float = 0.00025) -> DataFrame:
    """Return the route and carrier combinations that account for at least `min_share` of all late arrivals.

    Only one counter per route and carrier is needed, so exact counting is as cheap as a frequency sketch
    and `late_estimate` is exact.
    """
    late_flights = filter_not_cancelled(flights).filter(
        col("arr_delay") >= LATE_MINUTES
    )
    counts = late_flights.groupBy(*SERVICE_KEYS).agg(
        F.count("*").alias("late_estimate")
    )
    total_late = counts.agg(F.sum("late_estimate")).scalar()
    return counts.filter(col("late_estimate") >= total_late * min_share)
