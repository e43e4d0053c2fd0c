"""Jobs that report separately on each five-second batch of landed lines.

A *batch* is a tumbling window over landing time, identified by `batch_start` in epoch seconds. It is not a
micro-batch: after downtime one micro-batch spans many batches, and a trigger can fire in the middle of a batch.
Each micro-batch therefore stores small, mergeable partial results per batch, and the reports of the affected
batches are rebuilt from all their partials. Reports thus depend on when files landed, not on when the job ran.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from flightlens.jobs.reports import REPORTS
from flightlens.operators.clean_lines import (
    validate_clean_lines,
    malformed_lines,
    cast_valid_flights,
)
from flightlens.operators.combining import union_labelled
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    ITINERARY_REPORT,
    LEG_SCHEMA,
    TripRules,
    best_legs_by,
    connect_legs,
    eligible_legs,
    format_itinerary,
)
from flightlens.operators.rankings import (
    RANKINGS,
    TOP_K,
    TOTALS_SCHEMA,
    Order,
    Ranking,
    delay_totals,
    format_ranking,
    mean_delays_from_totals,
    ranking_totals,
    rank_mean_delays,
)
from flightlens.schema import ITINERARY_SCHEMA
from flightlens.sources.landing import number_lines, stream_landed_lines
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import append_once
from flightlens.streaming.job import StreamJob
from flightlens.streaming.partials import Batches, Partials
from flightlens.workspace import cached, run_concurrently

BATCH_KEYS = ("batch_start",)


def quarantine_lines(lines: DataFrame, output: str, micro_batch: int) -> None:
    """Append the malformed lines of a micro-batch to the `quarantine` table."""
    append_once(
        malformed_lines(number_lines(validate_clean_lines(lines))),
        f"{output}/quarantine",
        micro_batch,
    )


class BatchJob(StreamJob):
    """Streams landed lines, appends malformed ones to `quarantine`, and writes per-batch reports."""

    def stream(self, max_files: int | None) -> DataFrame:
        epoch_seconds = unix_seconds("landed_at")
        lines_df = stream_landed_lines(self.spark, self.source, max_files)
        return lines_df.withColumn(
            "batch_start",
            epoch_seconds - pmod(epoch_seconds, lit(self.interval_seconds)),
        )

    def process(self, df: DataFrame, micro_batch: int) -> None:
        # The files are scanned only once, to find the batches. Each output then re-parses the cached lines, which
        # is cheaper than caching the parsed fields.
        with cached(df), cached(df.select(*BATCH_KEYS).distinct()) as batch_starts_df:
            batches = Batches.of(batch_starts_df)
            write_tasks = [partial(quarantine_lines, df, self.output, micro_batch)]
            if batches.spans:
                write_tasks.append(
                    partial(self.report, validate_clean_lines(df), micro_batch, batches)
                )
            run_concurrently(self.spark, *write_tasks)

    @abstractmethod
    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        """Update the reports of the `batches` affected by a micro-batch's validated lines."""

    def by_batch(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> PartitionedTable:
        """Return an output table partitioned by `batch_start`."""
        return self.output_table(
            name, f"batch_start bigint, {schema}", BATCH_KEYS, file_format
        )

    def add_partial(
        self, name: str, schema: str, df: DataFrame, micro_batch: int
    ) -> Partials:
        """Write a micro-batch's partial result and return the store holding the partials of all micro-batches."""
        return Partials(self.spark, f"{self.output}/partials/{name}", schema).add(
            df, micro_batch
        )

    def itineraries(
        self,
        validated_df: DataFrame,
        micro_batch: int,
        batches: Batches,
        rules: TripRules,
    ) -> DataFrame:
        """Return the best itineraries within each of the `batches`, including the original delay strings."""
        flights_df = cast_valid_flights(
            validated_df.withColumn("delay_text", col("arr_delay"))
        )
        tie_breakers = ["crs_dep_time", "delay_text"]
        best_legs_df = best_legs_by(
            eligible_legs(flights_df, rules), tie_breakers, BATCH_KEYS
        )
        legs_df = self.add_partial(
            "legs", f"{LEG_SCHEMA}, delay_text string", best_legs_df, micro_batch
        ).read(batches)
        return connect_legs(
            best_legs_by(legs_df, tie_breakers, BATCH_KEYS), rules.gap_days, BATCH_KEYS
        )


@dataclass
class BatchRanking(BatchJob):
    """Writes one ranking per batch to a table named after the ranking."""

    ranking: Ranking
    k: int = TOP_K
    order: Order = "worst_first"

    def __post_init__(self) -> None:
        key_schema = ", ".join(f"{column} string" for column in self.ranking.codes)
        self.table = self.by_batch(
            self.ranking.name, f"{key_schema}, avg_delay double, rnk int"
        )

    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        partial_df = ranking_totals(
            cast_valid_flights(validated_df), self.ranking, BATCH_KEYS
        )
        totals_df = self.add_partial(
            "totals", self.ranking.totals_schema, partial_df, micro_batch
        ).read(batches)
        mean_delays_df = mean_delays_from_totals(totals_df, self.ranking, BATCH_KEYS)
        self.table.overwrite(
            rank_mean_delays(
                mean_delays_df, self.ranking, self.k, self.order, BATCH_KEYS
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class BatchItineraries(BatchJob):
    """Writes each batch's best itineraries to the `itineraries` table. Both legs must be in the same batch."""

    rules: TripRules = DEFAULT_RULES

    def __post_init__(self) -> None:
        self.table = self.by_batch("itineraries", ITINERARY_SCHEMA)

    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        self.table.overwrite(
            self.itineraries(validated_df, micro_batch, batches, self.rules)
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass
class BatchReports(BatchJob):
    """Writes all four text reports for each batch to `<report>/batch_start=<seconds>`."""

    k: int = TOP_K
    order: Order = "worst_first"
    rules: TripRules = DEFAULT_RULES

    def __post_init__(self) -> None:
        self.folders = {
            name: self.by_batch(name, "result_line string", "text") for name in REPORTS
        }

    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        def write_ranking(totals_df: DataFrame, ranking: Ranking) -> None:
            ranked_df = rank_mean_delays(
                mean_delays_from_totals(totals_df, ranking, BATCH_KEYS),
                ranking,
                self.k,
                self.order,
                BATCH_KEYS,
            )
            self.folders[ranking.report].overwrite(
                format_ranking(ranked_df, ranking, BATCH_KEYS)
            )

        def write_rankings() -> None:
            partial_df = delay_totals(cast_valid_flights(validated_df), BATCH_KEYS)
            totals_df = self.add_partial(
                "totals", TOTALS_SCHEMA, partial_df, micro_batch
            ).read(batches)
            run_concurrently(
                self.spark,
                *(partial(write_ranking, totals_df, ranking) for ranking in RANKINGS),
            )

        def write_itineraries() -> None:
            itineraries_df = self.itineraries(
                validated_df, micro_batch, batches, self.rules
            )
            lines_df = format_itinerary(
                itineraries_df, ["leg1_delay_text", "leg2_delay_text"], BATCH_KEYS
            )
            self.folders[ITINERARY_REPORT].overwrite(lines_df)

        run_concurrently(self.spark, write_rankings, write_itineraries)

    def result(self) -> DataFrame:
        reports = {name: table.read() for name, table in self.folders.items()}
        return union_labelled(reports, "output_name").select(
            *BATCH_KEYS, "output_name", "result_line"
        )
