"""Airport performance metrics: traffic, and hourly, daily and long-term delays.

Window functions run on data pre-aggregated to one row per airport and day or year, so hub airports do not
cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from flightlens.functions.values import parse_hour
from flightlens.operators.filters import (
    filter_dated,
    filter_not_cancelled,
    filter_flown_with_delay,
    with_flight_year,
)
from flightlens.schema import LATE_MINUTES

DAILY_STATS_SCHEMA = (
    "origin string, flight_date date, flight_count bigint, cancelled_count bigint, "
    "avg_delay double, max_delay double"
)


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Rank airports within each year by arrivals plus departures, with the cumulative share of traffic."""
    route_counts = (
        with_flight_year(filter_not_cancelled(flights))
        .groupBy("flight_year", "origin", "dest")
        .count()
    )
    endpoints = stack(lit(2), "origin", lit(True), "dest", lit(False)).alias(
        "airport", "leaves"
    )
    airport_counts = (
        route_counts.select("flight_year", "count", endpoints)
        .groupBy("flight_year", "airport")
        .agg(
            F.sum(when(col("leaves"), col("count")).otherwise(0)).alias("departures"),
            F.sum(when(~col("leaves"), col("count")).otherwise(0)).alias("arrivals"),
        )
    )
    traffic = col("departures") + col("arrivals")
    year_window = Window.partitionBy("flight_year")
    rank_window = year_window.orderBy(traffic.desc(), "airport")
    return airport_counts.withColumns(
        {
            "rnk": F.row_number().over(rank_window),
            "cumulative_share": F.sum(traffic).over(rank_window)
            / F.sum(traffic).over(year_window),
        }
    )


def delay_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by airport, weekday (1 is Monday) and scheduled hour."""
    departures = filter_dated(
        filter_flown_with_delay(flights, "dep_delay")
    ).withColumns(
        {
            "day_of_week": weekday("flight_date") + 1,
            "dep_hour": parse_hour(col("crs_dep_time")),
        }
    )
    return (
        departures.filter(col("dep_hour").isNotNull())
        .groupBy("origin", "day_of_week", "dep_hour")
        .agg(
            count("*").alias("flight_count"),
            avg("dep_delay").alias("avg_delay"),
            (count_if(col("dep_delay") >= LATE_MINUTES) / count("*")).alias(
                "late_share"
            ),
        )
    )


def rolling_airport_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay per airport and day, with flight-weighted 7 and 28-day rolling means."""
    daily_totals = (
        filter_dated(filter_flown_with_delay(flights, "dep_delay"))
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("flight_count"), F.sum("dep_delay").alias("minutes"))
        .withColumn("day", unix_date("flight_date"))
    )

    def trailing_mean(window_days: int) -> Column:
        window = (
            Window.partitionBy("origin").orderBy("day").rangeBetween(1 - window_days, 0)
        )
        return (
            F.sum("minutes").over(window) / F.sum("flight_count").over(window)
        ).alias(f"avg_delay_{window_days}d")

    daily_mean = (col("minutes") / col("flight_count")).alias("avg_delay")
    return daily_totals.select(
        "origin",
        "flight_date",
        "flight_count",
        daily_mean,
        trailing_mean(7),
        trailing_mean(28),
    )


def disruption_episodes(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which at least half of an airport's departures were late or cancelled."""
    is_affected = (col("cancelled") != 0) | (col("dep_delay") >= LATE_MINUTES)
    disrupted_days = (
        filter_dated(flights)
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("flights"), count_if(is_affected).alias("affected"))
        .filter(col("affected") * 2 >= col("flights"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("origin").orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("run", unix_date("flight_date") - row_number)
        .groupBy("origin", "run")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            count("*").cast("int").alias("episode_days"),
            F.sum("flights").alias("flight_count"),
            F.sum("affected").alias("affected_count"),
        )
        .drop("run")
    )


def compute_daily_stats(flights: DataFrame) -> DataFrame:
    """Count flights and cancellations per airport and day, with the mean and maximum delay of departed flights."""
    delay = when(col("cancelled") == 0, col("dep_delay"))
    return (
        filter_dated(flights)
        .groupBy("origin", "flight_date")
        .agg(
            count("*").alias("flight_count"),
            count_if(col("cancelled") != 0).alias("cancelled_count"),
            avg(delay).alias("avg_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def approx_delay_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 departure delays per airport using mergeable sketches with bounded rank error."""
    quantiles = percentile_approx("dep_delay", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        filter_flown_with_delay(flights, "dep_delay")
        .groupBy("origin")
        .agg(
            count("*").alias("flight_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def approx_distinct_services(flights: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate yearly and cumulative counts of distinct services (carrier, flight number, destination) per origin.

    Each year has one HyperLogLog sketch, and the running total is their union, so no flight is read twice.
    The standard error is about 1.04 / sqrt(2 ** precision_bits), 1.1% by default.
    """
    service_hash = xxhash64("carrier", "flight_num", "dest")
    yearly_sketches = (
        with_flight_year(flights)
        .groupBy("origin", "flight_year")
        .agg(
            count("*").alias("flight_count"),
            hll_sketch_agg(service_hash, precision_bits).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("origin").orderBy("flight_year")
    )
    return yearly_sketches.withColumns(
        {
            "services": hll_sketch_estimate("sketch"),
            "services_to_date": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")
