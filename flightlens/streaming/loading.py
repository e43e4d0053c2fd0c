"""Streaming ingestion of landed lines into a typed table, with an audit ledger that accounts for every line."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, when

from flightlens.operators.clean_lines import cast_flights, cast_valid_flights
from flightlens.operators.combining import lookup_join
from flightlens.operators.reloads import with_flight_month
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.streaming.batches import BatchJob
from flightlens.streaming.partials import Batches, landing_day
from flightlens.workspace import run_concurrently

_LINE_COUNT_SCHEMA = "file_id bigint, loaded boolean, flight_date date, lines bigint"
_LEDGER_SCHEMA = (
    "batch_start bigint, file_count bigint, loaded_rows bigint, malformed_lines bigint, undated_rows bigint, "
    "late_rows bigint, newest_date date, landing_day date"
)


def count_batch_lines(validated_df: DataFrame) -> DataFrame:
    """Count lines per batch and file, with loaded lines grouped by flight date and malformed lines in one group."""
    is_loaded = col("reason").isNull()
    flight_date = when(is_loaded, col("flight_date")).alias("flight_date")
    grouped = cast_flights(validated_df).groupBy(
        "batch_start", "file_id", is_loaded.alias("loaded"), flight_date
    )
    return grouped.agg(count("*").alias("lines"))


def _compute_high_watermarks(max_dates_df: DataFrame) -> DataFrame:
    """Compute the running maximum of `newest_date` by `batch_start`, both excluding and including the current row.

    The maximum is computed in two levels, so no window holds more than one day's batches or one row per day.
    """

    def max_preceding_date(window: WindowSpec) -> Column:
        return F.max("newest_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    batches_df = max_dates_df.withColumn("landing_day", landing_day())
    daily_df = batches_df.groupBy("landing_day").agg(
        F.max("newest_date").alias("newest_date")
    )
    daily_df = daily_df.select(
        "landing_day",
        max_preceding_date(Window.orderBy("landing_day")).alias("before_day"),
    )
    prior_max = greatest(
        "before_day",
        max_preceding_date(Window.partitionBy("landing_day").orderBy("batch_start")),
    )
    return batches_df.join(daily_df, "landing_day").select(
        "batch_start",
        prior_max.alias("newest_before"),
        greatest(prior_max, "newest_date").alias("newest_so_far"),
    )


def ledger_entries(counts_df: DataFrame, prior_entries_df: DataFrame) -> DataFrame:
    """Build ledger rows for the batches in `counts_df`. `prior_entries_df` must end with the preceding batch."""
    line_count = col("lines")
    is_loaded = col("loaded")
    flight_date = col("flight_date")
    max_dates_df = counts_df.groupBy("batch_start").agg(
        F.max(flight_date).alias("newest_date")
    )
    prior_watermark_df = prior_entries_df.agg(
        F.max("batch_start"), F.max("newest_date")
    )
    return (
        lookup_join(
            counts_df,
            _compute_high_watermarks(max_dates_df.union(prior_watermark_df)),
            ["batch_start"],
        )
        .groupBy("batch_start")
        .agg(
            count_distinct("file_id").alias("file_count"),
            F.sum(when(is_loaded, line_count).otherwise(0)).alias("loaded_rows"),
            F.sum(when(~is_loaded, line_count).otherwise(0)).alias("malformed_lines"),
            F.sum(
                when(is_loaded & flight_date.isNull(), line_count).otherwise(0)
            ).alias("undated_rows"),
            F.sum(
                when(flight_date < col("newest_before"), line_count).otherwise(0)
            ).alias("late_rows"),
            F.max("newest_so_far").alias("newest_date"),
        )
        .withColumn("landing_day", landing_day())
    )


@dataclass
class LoadFlights(BatchJob):
    """Appends landed lines to `flights.parquet`, by month, and accounts for each batch in `ledger`.

    A loaded row is late if it is dated before the newest date of the earlier batches.
    """

    def __post_init__(self) -> None:
        schema = f"{FLIGHT_SCHEMA}, flight_month date, micro_batch bigint"
        self.flights = self.output_table(
            "flights.parquet", schema, ["flight_month", "micro_batch"]
        )
        self.ledger = self.output_table("ledger", _LEDGER_SCHEMA, ["landing_day"])

    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        flights_df = with_flight_month(cast_valid_flights(validated_df)).withColumn(
            "micro_batch", lit(micro_batch)
        )
        run_concurrently(
            self.spark,
            lambda: self.flights.overwrite(flights_df),
            lambda: self._account(validated_df, micro_batch, batches),
        )

    def result(self) -> DataFrame:
        return self.ledger.read().drop("landing_day")

    def _account(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        line_counts = self.add_partial(
            "tallies", _LINE_COUNT_SCHEMA, count_batch_lines(validated_df), micro_batch
        )
        self.ledger.recover()
        # Each entry stores the high watermark, so only the last day before these batches needs to be read.
        days = self.ledger.sections()
        first_range = batches.spans[0]
        ledger_df = self.ledger.read(
            days[max(bisect_left(days, str(first_range.day)) - 1, 0) :]
        )
        is_prior = col("batch_start") < first_range.first
        # A late-discovered file changes which rows count as late in subsequent batches, so recompute those too.
        stale_batches = Batches.of(
            ledger_df.filter(~is_prior).select("batch_start").union(batches.starts)
        )
        self.ledger.upsert(
            ledger_entries(line_counts.read(stale_batches), ledger_df.filter(is_prior)),
            ["batch_start"],
        )
