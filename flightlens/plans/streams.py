"""Queries that run a streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.rankings import (
    CARRIERS_BY_ORIGIN,
    CARRIERS_BY_ROUTE,
    DESTINATIONS_BY_ORIGIN,
)
from flightlens.sources.tables import read_table, table_path
from flightlens.streaming.batches import BatchItineraries, BatchRanking, BatchReports
from flightlens.streaming.compaction import StoreFlights
from flightlens.streaming.loading import LoadFlights
from flightlens.streaming.relays import (
    DeduplicateLines,
    IngestArchives,
    IngestedRankings,
    LoadTypedFlights,
)
from flightlens.streaming.running import (
    DailyAirportDelay,
    RunningItineraries,
    RunningRankings,
    TripDemand,
)
from flightlens.workspace import new_output_path


def _landed_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "landed_lines")


def _build_ingest_job(spark: SparkSession, data_dir: str) -> IngestArchives:
    manifest = read_table(spark, data_dir, "month_manifest")
    return IngestArchives(
        spark,
        table_path(data_dir, "monthly_archives"),
        new_output_path(spark),
        manifest,
    )


def stream_all_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three rankings and the best itineraries as text for every five-second batch."""
    return BatchReports(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's most delayed carriers within every five-second batch."""
    return BatchRanking(
        spark, _landed_lines_path(data_dir), new_output_path(spark), CARRIERS_BY_ORIGIN
    ).drain()


def stream_top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's most delayed destinations within every five-second batch."""
    return BatchRanking(
        spark,
        _landed_lines_path(data_dir),
        new_output_path(spark),
        DESTINATIONS_BY_ORIGIN,
    ).drain()


def stream_top_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's most delayed carriers within every five-second batch."""
    return BatchRanking(
        spark, _landed_lines_path(data_dir), new_output_path(spark), CARRIERS_BY_ROUTE
    ).drain()


def stream_best_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best itineraries whose legs are ingested in the same five-second batch."""
    return BatchItineraries(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean archives as they arrive and write their lines to a directory for downstream streams."""
    return _build_ingest_job(spark, data_dir).drain()


def stream_archives_to_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the archive ingestion stream to a ranking stream through an intermediate table."""
    ingest_job = _build_ingest_job(spark, data_dir)
    ingest_job.drain()
    return IngestedRankings(spark, ingest_job.output, new_output_path(spark)).drain()


def stream_load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines into a typed table and return per-batch counts of loaded, malformed and late lines."""
    return LoadFlights(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def compact_streamed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streamed flights to files per batch and month, compact each month, and return a per-month summary."""
    store_job = StoreFlights(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    )
    store_job.drain()
    return store_job.flights.compact()


def stream_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines into a typed table and return that table."""
    return LoadTypedFlights(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed lines, keeping the first occurrence of each."""
    return DeduplicateLines(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_running_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three rankings over all data received so far."""
    return RunningRankings(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_cross_batch_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the best itineraries, joining legs across batches."""
    return RunningItineraries(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_daily_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily delay metrics per airport, updating past days with late-arriving records."""
    return DailyAirportDelay(
        spark, _landed_lines_path(data_dir), new_output_path(spark)
    ).drain()


def stream_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of requested and servable trips per stopover and day."""
    flights = read_table(spark, data_dir, "flights")
    return TripDemand(
        spark, table_path(data_dir, "trip_requests"), new_output_path(spark), flights
    ).drain()
