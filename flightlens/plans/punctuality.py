"""Queries that describe the on-time performance of carriers and airports."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import airports, carriers
from flightlens.sources.tables import read_table


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time performance per carrier and year, with subtotals and a grand total."""
    return carriers.carrier_scorecard(read_table(spark, data_dir, "flights"))


def yearly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's most delayed carriers per year and include their prior-year rank."""
    return carriers.yearly_rank_changes(read_table(spark, data_dir, "flights"))


def reliable_route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's most delayed carriers, shrinking small-sample means toward the route mean."""
    return carriers.reliable_route_rankings(read_table(spark, data_dir, "flights"))


def top_cancelling_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's carriers by cancellation rate."""
    return carriers.top_cancelling_carriers(read_table(spark, data_dir, "flights"))


def carrier_delay_vs_route_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's arrival delays with those of other carriers on the same route in the same month."""
    return carriers.carrier_delay_vs_route_peers(read_table(spark, data_dir, "flights"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of arrival delay per route and carrier."""
    return carriers.route_delay_percentiles(read_table(spark, data_dir, "flights"))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights that were severely delayed or cancelled on most of their scheduled days in a month."""
    return carriers.chronically_late_flights(read_table(spark, data_dir, "flights"))


def frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes and carriers that account for the most late arrivals."""
    return carriers.frequent_late_routes(read_table(spark, data_dir, "flights"))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by traffic per year and include the cumulative traffic share."""
    return airports.airport_traffic(read_table(spark, data_dir, "flights"))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by airport, day of week and hour."""
    return airports.delay_by_weekday_hour(read_table(spark, data_dir, "flights"))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily mean departure delay with 7-day and 28-day rolling averages."""
    return airports.rolling_airport_delay(read_table(spark, data_dir, "flights"))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which at least half of an airport's departures were late or cancelled."""
    return airports.disruption_episodes(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of departure delay per airport."""
    return airports.approx_delay_quantiles(read_table(spark, data_dir, "flights"))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct services departing each airport, per year and cumulatively."""
    return airports.approx_distinct_services(read_table(spark, data_dir, "flights"))
