"""Streaming jobs that maintain cumulative results, including late and out-of-order data.

None of them uses a watermark, so late rows are never dropped. Malformed lines are skipped; to capture them,
run any job from `flightlens.streaming.batches` on the same directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, try_divide, year
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.airports import DAILY_STATS_SCHEMA, compute_daily_stats
from flightlens.operators.clean_lines import validate_clean_lines, cast_valid_flights
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    MIN_DELAY_SCHEMA,
    LEG_SCHEMA,
    TripRules,
    best_legs,
    connect_legs,
    eligible_legs,
    get_min_delays,
    start_date,
)
from flightlens.operators.rankings import (
    ALL_RANKINGS_SCHEMA,
    TOP_K,
    Order,
    all_rankings,
    delay_totals,
)
from flightlens.operators.trips import REQUESTED_TRIP_KEYS, match_legs
from flightlens.schema import ITINERARY_SCHEMA
from flightlens.sources.landing import stream_landed_lines
from flightlens.sources.sinks import read_folder, write_table
from flightlens.sources.tables import stream_table
from flightlens.streaming.job import StreamJob
from flightlens.streaming.sightings import ROCKSDB_STATE_SETTINGS, deduplicate_keys
from flightlens.workspace import cached


def stream_flights(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read the valid lines arriving at `path` as a stream of typed flights."""
    return cast_valid_flights(
        validate_clean_lines(stream_landed_lines(spark, path, max_files))
    )


@dataclass
class RunningRankings(StreamJob):
    """Publishes the three rankings to `rankings` after every micro-batch.

    The state is one row of totals per route and carrier, regardless of the number of flights ingested.
    """

    k: int = TOP_K
    order: Order = "worst_first"

    output_mode = "complete"

    def __post_init__(self) -> None:
        self.table = self.output_table("rankings", ALL_RANKINGS_SCHEMA, ["ranking"])

    def flights(self, max_files: int | None) -> DataFrame:
        """Return the stream of typed flights to rank."""
        return stream_flights(self.spark, self.source, max_files)

    def stream(self, max_files: int | None) -> DataFrame:
        return delay_totals(self.flights(max_files))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(all_rankings(batch_df, self.k, self.order))

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class DailyAirportDelay(StreamJob):
    """Upserts statistics per airport and day into `daily_delay`, updating past days as late data arrives."""

    output_mode = "update"

    def __post_init__(self) -> None:
        schema = f"{DAILY_STATS_SCHEMA}, flight_year int"
        self.table = self.output_table("daily_delay", schema, ["flight_year"])

    def stream(self, max_files: int | None) -> DataFrame:
        return compute_daily_stats(stream_flights(self.spark, self.source, max_files))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_df.withColumn("flight_year", year("flight_date")),
            ["origin", "flight_date"],
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("flight_year")


@dataclass
class RunningItineraries(StreamJob):
    """Maintains the best itineraries in `itineraries`, even if their legs are ingested late or out of order.

    The `legs` table holds the best flight so far per leg, route and day. Both tables are partitioned by trip
    start date, so a micro-batch only rewrites the partitions that its flights can affect.
    """

    rules: TripRules = DEFAULT_RULES

    def __post_init__(self) -> None:
        self.legs = self.output_table(
            "legs", f"{LEG_SCHEMA}, start_date date", ["start_date"]
        )
        self.itineraries = self.output_table(
            "itineraries", ITINERARY_SCHEMA, ["leg1_date"]
        )

    def stream(self, max_files: int | None) -> DataFrame:
        return eligible_legs(
            stream_flights(self.spark, self.source, max_files), self.rules
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_partitions = self.legs.merge(
            self._best(batch_df),
            lambda existing_df, updates_df: self._best(
                existing_df.unionByName(updates_df)
            ),
        )
        self.itineraries.overwrite(
            connect_legs(self.legs.read(updated_partitions), self.rules.gap_days)
        )

    def result(self) -> DataFrame:
        return self.itineraries.read()

    def _best(self, legs_df: DataFrame) -> DataFrame:
        return best_legs(legs_df).withColumn(
            "start_date", start_date(self.rules.gap_days)
        )


@dataclass
class TripDemand(StreamJob):
    """Joins a stream of requests to static flight data and aggregates demand per stopover and day.

    The state holds every request seen, so retried requests are deduplicated. Each row of the `demand` table
    stores the ID of the last micro-batch merged into it, so replaying a micro-batch is idempotent.
    """

    flights: DataFrame
    rules: TripRules = DEFAULT_RULES

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    KEYS = ("via", "start_date")
    SUMS = ("request_count", "served_count", "total_delay")

    def __post_init__(self) -> None:
        schema = (
            "via string, start_date date, request_count bigint, served_count bigint, total_delay double, "
            "micro_batch bigint, start_month date"
        )
        self.table = self.output_table("demand", schema, ["start_month"])

    def start(
        self, max_files: int | None = None, until_drained: bool = False
    ) -> list[StreamingQuery]:
        write_table(
            get_min_delays(eligible_legs(self.flights, self.rules)),
            f"{self.output}/legs",
        )
        return super().start(max_files, until_drained)

    def stream(self, max_files: int | None) -> DataFrame:
        requests_df = stream_table(self.spark, self.source, "trip_requests", max_files)
        return deduplicate_keys(
            requests_df.dropna(subset=REQUESTED_TRIP_KEYS),
            ["request_id", *REQUESTED_TRIP_KEYS],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        request_count = col("request_count")
        legs_df = read_folder(self.spark, f"{self.output}/legs", MIN_DELAY_SCHEMA)
        # Aggregate requests per trip before joining to flights, so popular trips do not skew the join.
        with cached(
            batch_df.groupBy(*REQUESTED_TRIP_KEYS).agg(
                count("*").alias("request_count")
            )
        ) as trips_df:
            served_df = match_legs(trips_df, legs_df, self.rules.gap_days).select(
                *self.KEYS,
                request_count.alias("served_count"),
                (request_count * col("total_delay")).alias("total_delay"),
            )
            updates_df = (
                trips_df.select(*self.KEYS, request_count)
                .unionByName(served_df, allowMissingColumns=True)
                .fillna(0)
            )
            metadata_columns = {
                "micro_batch": lit(batch_id).cast("bigint"),
                "start_month": trunc("start_date", "month"),
            }
            self.table.merge(
                self._add_up(updates_df.withColumns(metadata_columns)), self._add_once
            )

    def result(self) -> DataFrame:
        avg_delay = try_divide("total_delay", "served_count").alias("avg_total")
        return self.table.read().select(
            *self.KEYS, "request_count", "served_count", avg_delay
        )

    def _add_once(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._add_up(
            existing_df.unionByName(
                updates_df.join(existing_df, [*self.KEYS, "micro_batch"], "left_anti")
            )
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.SUMS)
        return df.groupBy(*self.KEYS, "start_month").agg(
            *sums, F.max("micro_batch").alias("micro_batch")
        )
