"""Incrementally update route rankings from reloaded months without rescanning the flight history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.operators.grouping import rank_per_group
from flightlens.operators.rankings import (
    CARRIERS_BY_ROUTE,
    SERVICE_KEYS,
    TOP_K,
    by_mean_delay,
    mean_delays_from_totals,
    ranking_totals,
    rank_mean_delays,
)
from flightlens.operators.reloads import (
    get_latest_month_revisions,
    unless_outdated,
    with_flight_month,
)
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import write_table

_MONTHLY_SCHEMA = f"{CARRIERS_BY_ROUTE.totals_schema}, revision int, flight_month date"
_RANKED_SCHEMA = "origin string, dest string, carrier string, avg_delay double, rnk int"


class RouteRankings:
    """Carrier rankings per route by mean arrival delay, stored under `output` with monthly delay totals.

    - `baseline_totals` and `baseline_rankings` are a snapshot of the history taken by `build`.
    - `reloaded_totals` holds the latest revision of each month reloaded since, which overrides the baseline.
    - `rankings` is the current top k, with each carrier's baseline rank as `previous_rnk`.

    The current rankings depend only on these tables, so a refresh is idempotent and safe to retry if interrupted.
    """

    def __init__(self, spark: SparkSession, output: str, k: int = TOP_K):
        self.spark, self.output, self.k = spark, output, k
        self.reloaded = PartitionedTable(
            spark, f"{output}/reloaded_totals", _MONTHLY_SCHEMA, ["flight_month"]
        )

    def build(self, flights: DataFrame) -> None:
        """Write baseline totals and rankings for all carriers in `flights` to a new output location."""
        if self.reloaded.sections():
            raise ValueError(
                f"{self.output} has reloads of an earlier baseline; build in a new location"
            )
        totals = ranking_totals(
            with_flight_month(flights), CARRIERS_BY_ROUTE, ["flight_month"]
        )
        mean_delays = mean_delays_from_totals(
            write_table(totals, f"{self.output}/baseline_totals"), CARRIERS_BY_ROUTE
        )
        ranked = rank_per_group(
            mean_delays,
            CARRIERS_BY_ROUTE.keys,
            [by_mean_delay(), CARRIERS_BY_ROUTE.item],
        )
        write_table(ranked, f"{self.output}/baseline_rankings")

    def refresh(self, reloads: DataFrame) -> DataFrame:
        """Upsert the latest revision of each reloaded month, then write and return the updated rankings."""
        incoming_totals = ranking_totals(
            get_latest_month_revisions(reloads),
            CARRIERS_BY_ROUTE,
            ["revision", "flight_month"],
        )
        self.reloaded.merge(incoming_totals, unless_outdated)
        is_reloaded = col("flight_month").cast("string").isin(self.reloaded.sections())
        unchanged_totals = self._read("baseline_totals", _MONTHLY_SCHEMA).filter(
            ~is_reloaded.eqNullSafe(True)
        )
        mean_delays = mean_delays_from_totals(
            unchanged_totals.unionByName(self.reloaded.read()), CARRIERS_BY_ROUTE
        )
        baseline_ranks = self._read("baseline_rankings", _RANKED_SCHEMA).select(
            *SERVICE_KEYS, col("rnk").alias("previous_rnk")
        )
        rankings = rank_mean_delays(mean_delays, CARRIERS_BY_ROUTE, self.k).join(
            baseline_ranks, list(SERVICE_KEYS), "left"
        )
        return write_table(rankings, f"{self.output}/rankings")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.output}/{name}")
