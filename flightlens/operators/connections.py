"""Additional two-leg trip reports: underlying flights, best stopovers and dates, and delay statistics.

As with the best itineraries, every report aggregates flights before combining legs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    floor,
    grouping,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    struct,
    transform,
    when,
)

from flightlens.functions.evaluation import with_pushdown_barrier, with_exchange_reuse
from flightlens.operators.filters import year_start_date
from flightlens.operators.grouping import best_per_group
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    ROUTE_DAY_KEYS,
    TRIP_KEYS,
    TripRules,
    best_legs,
    connect_legs,
    eligible_legs,
    get_min_delays,
    pair_legs,
    start_date,
    with_connection_date,
    with_total_delay,
)
from flightlens.sizing import task_count

_STOPOVER_KEYS = ("via", "leg1_date")


def best_daily_legs(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the least delayed flight per leg, route and day, with the candidate count and connection date."""
    flight_cols = ["carrier", "flight_num", "crs_dep_time"]
    best = best_per_group(
        eligible_legs(flights, rules),
        [*ROUTE_DAY_KEYS, "leg"],
        ["arr_delay", "hhmm", *flight_cols],
        F.count("*").alias("candidates"),
    )
    return with_connection_date(best, rules.gap_days).select(
        "leg",
        "origin",
        "dest",
        "flight_date",
        "candidates",
        *flight_cols,
        "arr_delay",
        "connection_date"
    )


def same_carrier_itineraries(
    flights: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the best single-carrier itinerary for each trip that has one.

    Each leg row holds a map from carrier to its best flight on that route and day. The join yields one row per
    trip and the carrier is selected within that row, so leg pairs are never sorted, buffered or shuffled.
    """
    legs = best_legs(
        eligible_legs(flights.filter(col("carrier").isNotNull()), rules),
        scope=["carrier"],
    )
    map_entry = struct("carrier", struct("arr_delay", "hhmm", "crs_dep_time"))
    routes = legs.groupBy(*ROUTE_DAY_KEYS, "leg").agg(
        map_from_entries(collect_list(map_entry)).alias("offers")
    )

    def build_itinerary(carrier: Column) -> Column:
        """Build a carrier's itinerary struct, with fields ordered by sort precedence."""
        leg1 = col("leg1_offers")[carrier]
        leg2 = col("leg2_offers")[carrier]
        return struct(
            (leg1["arr_delay"] + leg2["arr_delay"]).alias("total_delay"),
            leg1["hhmm"].alias("leg1_hhmm"),
            leg2["hhmm"].alias("leg2_hhmm"),
            carrier.alias("carrier"),
            leg1["crs_dep_time"].alias("leg1_time"),
            leg2["crs_dep_time"].alias("leg2_time"),
        )

    carriers = map_keys("leg1_offers"), map_keys("leg2_offers")
    trips = pair_legs(with_exchange_reuse(routes), rules.gap_days).filter(
        arrays_overlap(*carriers)
    )
    best = trips.withColumn(
        "best",
        with_pushdown_barrier(
            array_min(transform(array_intersect(*carriers), build_itinerary))
        ),
    )
    return best.select(
        *TRIP_KEYS,
        "best.carrier",
        "best.leg1_time",
        "best.leg2_time",
        "best.total_delay"
    )


def best_stopover(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the least delayed stopover and the stopover count per origin, destination and start date."""
    keys = ["origin", "dest", "leg1_date"]
    stopover_count = F.count("*").alias("stopovers")
    pairs = pair_legs(
        get_min_delays(eligible_legs(flights, rules)),
        rules.gap_days,
        tasks=task_count(flights),
    )
    best = best_per_group(
        with_total_delay(pairs), keys, ["total_delay", "via"], stopover_count
    )
    return best.select(*keys, "via", "total_delay", "stopovers")


def best_travel_date(flights: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the best start date and the mean total delay over all dates, per origin, stopover and destination.

    As in `best_legs`, an integer total delay and its date are packed into one numeric sort key. Each task then
    holds one entry per route instead of sorting the leg pairs of every date.
    """
    keys = ["origin", "via", "dest"]
    total_delay = col("total_delay")
    packed = col("packed")
    int_delay = when(
        total_delay.try_cast("int") == total_delay, total_delay.cast("bigint")
    )
    sort_key = coalesce(int_delay, lit(0)) * 1000 + datediff(
        "leg1_date", year_start_date(rules.year)
    )
    candidates = (
        connect_legs(get_min_delays(eligible_legs(flights, rules)), rules.gap_days)
        .groupBy(*keys, when(int_delay.isNull(), total_delay).alias("fractional"))
        .agg(
            F.min(sort_key).alias("packed"),
            F.count("*").alias("days"),
            F.sum(total_delay).alias("summed"),
        )
        .withColumn("total_delay", coalesce("fractional", floor(packed / 1000)))
        .withColumn(
            "leg1_date",
            date_add(year_start_date(rules.year), pmod(packed, lit(1000)).cast("int")),
        )
    )
    best = best_per_group(
        candidates,
        keys,
        ["total_delay", "leg1_date"],
        F.sum("days").alias("travel_days"),
        (F.sum("summed") / F.sum("days")).alias("avg_total"),
    )
    renamed = best.withColumnsRenamed(
        {"leg1_date": "best_date", "total_delay": "best_total"}
    )
    return renamed.select(*keys, "travel_days", "best_date", "best_total", "avg_total")


def _aggregate_legs(legs: DataFrame, gap_days: int) -> DataFrame:
    """For each stopover and leg, return a row per `arr_delay` with its flight count and a row per `far_end` airport."""
    is_first_leg = col("leg") == 1
    stopover_legs = legs.withColumns(
        {
            "via": when(is_first_leg, col("dest")).otherwise(col("origin")),
            "far_end": when(is_first_leg, col("origin")).otherwise(col("dest")),
            "leg1_date": start_date(gap_days),
        }
    )
    keys = [*_STOPOVER_KEYS, "leg"]
    grouped = stopover_legs.groupingSets(
        [[*keys, "arr_delay"], [*keys, "far_end"]], *keys, "arr_delay", "far_end"
    )
    return grouped.agg(
        when(grouping("arr_delay") == 0, F.count("*")).otherwise(0).alias("flights")
    )


def _conditional_aggs_by_leg(
    agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    return [agg_func(when(col("leg") == leg, value)) for leg in (1, 2)]


def connection_options(
    flights: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute statistics over all connecting flight pairs per stopover and start date, without joining the legs.

    Counts, min, max and mean are derived from per-leg aggregates. A pair is punctual if its first delay is at most
    the negated second delay, so punctual pairs are counted with one running sum over both legs' delay histograms.
    """
    is_first_leg = col("leg") == 1
    delay = col("arr_delay")
    count = col("flights")
    window = Window.partitionBy(*_STOPOVER_KEYS).orderBy(
        when(is_first_leg, delay).otherwise(-delay)
    )
    leg_counts = _aggregate_legs(eligible_legs(flights, rules), rules.gap_days)
    cumulative = leg_counts.withColumn(
        "early_enough", F.sum(when(is_first_leg, count).otherwise(0)).over(window)
    )

    count1, count2 = _conditional_aggs_by_leg(F.sum, count)
    delay_sum1, delay_sum2 = _conditional_aggs_by_leg(F.sum, count * delay)
    origin_count, dest_count = _conditional_aggs_by_leg(F.count, col("far_end"))
    min_delay1, min_delay2 = _conditional_aggs_by_leg(F.min, delay)
    max_delay1, max_delay2 = _conditional_aggs_by_leg(F.max, delay)
    stats = cumulative.groupBy(*_STOPOVER_KEYS).agg(
        (count1 * count2).alias("pair_count"),
        (origin_count * dest_count).alias("trip_count"),
        F.sum(when(~is_first_leg, count * col("early_enough"))).alias("punctual_pairs"),
        (min_delay1 + min_delay2).alias("best_total"),
        (max_delay1 + max_delay2).alias("worst_total"),
        ((delay_sum1 * count2 + delay_sum2 * count1) / (count1 * count2)).alias(
            "avg_total"
        ),
    )
    return stats.filter(col("pair_count").isNotNull())
