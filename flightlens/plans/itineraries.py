"""Queries that plan trips with a stopover."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.jobs.reports import publish_itineraries
from flightlens.operators import connections, rebooking, trips
from flightlens.sources.tables import read_table
from flightlens.workspace import new_output_path


def _flights_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "trip_requests"
    )


def best_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the least delayed two-leg itinerary for every origin, stopover, destination and start date."""
    return publish_itineraries(
        read_table(spark, data_dir, "flights"), new_output_path(spark)
    )


def best_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed morning flight and afternoon flight per route and day."""
    return connections.best_daily_legs(read_table(spark, data_dir, "flights"))


def connection_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all connections per stopover and day, regardless of delay."""
    return connections.connection_options(read_table(spark, data_dir, "flights"))


def same_carrier_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best itineraries with the same carrier on both legs."""
    return connections.same_carrier_itineraries(read_table(spark, data_dir, "flights"))


def best_stopover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stopover with the lowest total delay for every origin, destination and start date."""
    return connections.best_stopover(read_table(spark, data_dir, "flights"))


def best_travel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the start date with the lowest total delay for every origin, stopover and destination."""
    return connections.best_travel_date(read_table(spark, data_dir, "flights"))


def answer_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed two-leg itinerary for each request."""
    return trips.answer_trip_requests(*_flights_and_requests(spark, data_dir))


def trip_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least delayed two-leg itineraries for each request."""
    return trips.trip_alternatives(*_flights_and_requests(spark, data_dir))


def flexible_stay_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best itinerary per request for each stopover length from one to seven days."""
    return trips.flexible_stay_trips(*_flights_and_requests(spark, data_dir))


def next_available_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's earliest available travel date on or after the requested date."""
    return trips.next_available_trip(*_flights_and_requests(spark, data_dir))


def plan_trips_on_expected_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's flights using mean delays from prior years instead of actual delays."""
    return trips.plan_trips_on_expected_delay(*_flights_and_requests(spark, data_dir))


def planning_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra delay per request, in minutes, from planning on expected rather than actual delays."""
    return trips.planning_regret(*_flights_and_requests(spark, data_dir))


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next operated flight on each cancelled flight's route, with the wait time in minutes."""
    return rebooking.rebook_cancelled_flights(read_table(spark, data_dir, "flights"))
