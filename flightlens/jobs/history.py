"""Maintenance of the flight history table. Every operation is idempotent and safe to retry after an interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from flightlens.operators.clean_lines import format_clean
from flightlens.operators.combining import replace_by_key
from flightlens.operators.quality import deduplicate_flights
from flightlens.operators.reloads import (
    get_latest_month_revisions,
    deduplicate_reloads,
    unless_outdated,
    with_flight_month,
)
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_SCHEMA
from flightlens.sizing import small_tasks
from flightlens.sources.arrangements import unless_clustered
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import read_folder, write_lines, write_table
from flightlens.sources.tables import table_path


class FlightHistory:
    """The table `flights.parquet` below `output`: one folder per month, and one for undated flights.

    A change rewrites only the months that it concerns. Rows keep the `revision` that delivered them, so an old
    revision that comes late never replaces a newer one. A month counts as stored once it is listed in
    `complete_months`, which is written last: a folder alone could be what a stopped job left behind.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{FLIGHT_SCHEMA}, revision int, flight_month date"
        self.table = PartitionedTable(
            spark, table_path(output, "flights"), schema, ["flight_month"]
        )
        self._complete_months = f"{output}/complete_months"

    def read(self) -> DataFrame:
        """Return all stored flights."""
        return self.table.read().select(*FLIGHT_COLUMNS)

    def store(self, flights: DataFrame) -> None:
        """Write `flights`, overwriting the affected month partitions."""
        self.table.recover()
        rows = with_flight_month(flights).withColumn("revision", lit(None).cast("int"))
        self.table.overwrite(rows, unless_clustered)
        self._mark_complete(flights)

    def append_new_months(self, reloads: DataFrame) -> None:
        """Append the latest revision of each month that is not yet marked complete."""
        self.table.recover()
        complete_months = read_folder(
            self.table.spark, self._complete_months, "flight_month date"
        ).distinct()
        # One row per calendar month is safe to broadcast.
        self.table.overwrite(
            get_latest_month_revisions(reloads).join(
                broadcast(complete_months), "flight_month", "left_anti"
            )
        )
        self._mark_complete(reloads)

    def replace_months(self, reloads: DataFrame) -> None:
        """Overwrite each reloaded month with its latest revision, unless the stored revision is newer."""
        self.table.merge(get_latest_month_revisions(reloads), unless_outdated)
        self._mark_complete(reloads)

    def upsert_flights(self, reloads: DataFrame) -> None:
        """Upsert the latest record for each flight, unless the stored rows are newer."""

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return replace_by_key(
                existing, unless_outdated(existing, updates, FLIGHT_KEY), FLIGHT_KEY
            )

        self.table.merge(with_flight_month(deduplicate_reloads(reloads)), upsert)
        self._mark_complete(reloads)

    def _mark_complete(self, flights: DataFrame) -> None:
        with_flight_month(flights).select("flight_month").distinct().write.parquet(
            self._complete_months, "append"
        )


def store_distinct_flights(flights: DataFrame, output: str) -> DataFrame:
    """Write deduplicated flights to `distinct_flights`, with duplicate counts and conflict flags.

    Uses small tasks because nearly all flights are distinct, so each task holds every row it reads in memory.
    """
    with small_tasks(flights):
        return write_table(deduplicate_flights(flights), f"{output}/distinct_flights")


def export_clean(
    flights: DataFrame, output: str, compression: str = "gzip"
) -> DataFrame:
    """Overwrite `published` with the flights as compressed clean lines, which the streaming jobs can read."""
    return write_lines(format_clean(flights), f"{output}/published", compression)
