"""Queries that rank carriers and destinations by mean delay over the full flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.jobs.reports import publish_ranking, publish_reports
from flightlens.jobs.route_rankings import RouteRankings
from flightlens.operators import rankings
from flightlens.sources.tables import read_table
from flightlens.workspace import new_output_path


def top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airport's ten carriers with the highest mean departure delay."""
    flights_df = read_table(spark, data_dir, "flights")
    return publish_ranking(
        flights_df, rankings.CARRIERS_BY_ORIGIN, new_output_path(spark)
    )


def top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airport's ten destinations with the highest mean departure delay."""
    flights_df = read_table(spark, data_dir, "flights")
    return publish_ranking(
        flights_df, rankings.DESTINATIONS_BY_ORIGIN, new_output_path(spark)
    )


def top_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each route's ten carriers with the highest mean arrival delay."""
    flights_df = read_table(spark, data_dir, "flights")
    return publish_ranking(
        flights_df, rankings.CARRIERS_BY_ROUTE, new_output_path(spark)
    )


def history_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three rankings and the best itineraries as text."""
    return publish_reports(
        read_table(spark, data_dir, "flights"), new_output_path(spark)
    )


def most_punctual_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rankings in ascending order of mean delay."""
    totals_df = rankings.delay_totals(read_table(spark, data_dir, "flights"))
    return rankings.all_rankings(totals_df, order="best_first")


def mean_delay_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay, flight count and standard deviation for every group underlying the three rankings."""
    return rankings.mean_delay_tables(
        read_table(spark, data_dir, "flights")
    ).withColumnRenamed("ranking", "summary")


def refresh_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route rankings, refresh them for the reloaded months, and include each carrier's previous rank."""
    route_rankings = RouteRankings(spark, new_output_path(spark))
    route_rankings.build(read_table(spark, data_dir, "flights"))
    return route_rankings.refresh(read_table(spark, data_dir, "flight_reloads"))
