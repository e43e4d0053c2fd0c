"""Queries that fit and apply models using historical flight data."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.models import airports, flights
from flightlens.sources.tables import read_table


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's arrival delay after departure."""
    return flights.predict_arrival_delay(read_table(spark, data_dir, "flights"))


def predict_late_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's probability of a late departure from schedule features."""
    return flights.predict_late_departure(read_table(spark, data_dir, "flights"))


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's probability of cancellation from schedule features."""
    return flights.predict_cancellation(read_table(spark, data_dir, "flights"))


def carrier_airport_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the carrier, origin and destination effects on arrival delay, in minutes."""
    return flights.carrier_airport_effects(read_table(spark, data_dir, "flights"))


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their delays and cancellations."""
    return airports.cluster_airports(read_table(spark, data_dir, "flights"))


def forecast_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's mean departure delay one day ahead and return it with the actual value."""
    return airports.forecast_airport_delay(read_table(spark, data_dir, "flights"))
