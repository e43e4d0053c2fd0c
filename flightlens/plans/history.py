"""Queries that maintain and inspect the stored flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.jobs import history
from flightlens.operators import quality, reloads
from flightlens.sources.tables import read_table
from flightlens.workspace import new_output_path


def _stored_history(spark: SparkSession, data_dir: str) -> history.FlightHistory:
    flight_history = history.FlightHistory(spark, new_output_path(spark))
    flight_history.store(read_table(spark, data_dir, "flights"))
    return flight_history


def append_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by month, then append the reloaded months that are not already stored."""
    flight_history = _stored_history(spark, data_dir)
    flight_history.append_new_months(read_table(spark, data_dir, "flight_reloads"))
    return flight_history.read()


def replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by month, then overwrite each reloaded month with its latest revision."""
    flight_history = _stored_history(spark, data_dir)
    flight_history.replace_months(read_table(spark, data_dir, "flight_reloads"))
    return flight_history.read()


def upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by month, then upsert the latest record for each reloaded flight."""
    flight_history = _stored_history(spark, data_dir)
    flight_history.upsert_flights(read_table(spark, data_dir, "flight_reloads"))
    return flight_history.read()


def diff_reloaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that overwriting the reloaded months would add or remove."""
    flights = read_table(spark, data_dir, "flights")
    return reloads.diff_reloaded_months(
        flights, read_table(spark, data_dir, "flight_reloads")
    )


def deduplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated flights to a new table, counting occurrences and flagging conflicting records."""
    return history.store_distinct_flights(
        read_table(spark, data_dir, "flights"), new_output_path(spark)
    )


def export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as gzip-compressed lines in the cleaned CSV format."""
    return history.export_clean(
        read_table(spark, data_dir, "flights"), new_output_path(spark)
    )


def flight_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that the reports cannot use, by reason, per month and carrier."""
    return quality.flight_quality_by_month(read_table(spark, data_dir, "flights"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a carrier has no stored flights."""
    return quality.coverage_gaps(read_table(spark, data_dir, "flights"))
