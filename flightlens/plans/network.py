"""Graph queries over the route network."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import hubs, network, tours
from flightlens.sources.tables import read_table


def best_multi_leg_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least delayed tours of two to six legs for every origin and start date."""
    return tours.best_multi_leg_tours(read_table(spark, data_dir, "flights"))


def earliest_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival date in the year for each origin and destination, allowing stopovers."""
    return tours.earliest_reach(read_table(spark, data_dir, "flights"))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths, in legs, for each carrier's network."""
    return network.fewest_legs(read_table(spark, data_dir, "flights"))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's network per year."""
    return network.carrier_network_components(read_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank per year to measure its importance as a hub."""
    return hubs.airport_pagerank(read_table(spark, data_dir, "flights"))
