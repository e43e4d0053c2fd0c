"""Airport hub centrality, computed as weighted PageRank on each year's route network."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flightlens.operators.filters import with_flight_year
from flightlens.operators.network import filter_network_flights
from flightlens.workspace import checkpoint_and_aggregate, checkpoint

_AIRPORT = ["flight_year", "airport"]


def _build_weighted_routes(flights: DataFrame) -> DataFrame:
    """Weight each route by its `share` of the origin's departures, and add a zero-weight self-loop per airport."""
    counts = (
        with_flight_year(filter_network_flights(flights))
        .groupBy("flight_year", "origin", "dest")
        .count()
    )
    share = col("count") / F.sum("count").over(
        Window.partitionBy("flight_year", "origin")
    )
    with_self_loops = "stack(3, origin, dest, share, origin, origin, 0D, dest, dest, 0D) AS (airport, dest, share)"
    return (
        counts.withColumn("share", share)
        .selectExpr("flight_year", with_self_loops)
        .distinct()
    )


def _run_pagerank_iteration(
    visits: DataFrame, routes: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration. It needs only one shuffle, as its output is partitioned by the next join's keys."""
    return (
        visits.hint("shuffle_hash")
        .join(routes, _AIRPORT)
        .groupBy("flight_year", "dest")
        .agg(
            (1 + damping * F.sum(col("visits") * col("share"))).alias("visits"),
            F.max(when(col("airport") == col("dest"), col("visits"))).alias("before"),
        )
        .withColumnRenamed("dest", "airport")
    )


def airport_pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    iterations_per_check: int = 6,
) -> DataFrame:
    """Compute each airport's PageRank per year, weighting routes by flight count. Each year's scores sum to 1.

    A random walk starts at every airport and follows an outgoing route, if any, with probability `damping`. Scores
    are proportional to the expected visit counts, so iterations need no per-year normalization. If an iteration
    changes no airport's visits by more than e, the relative error is at most e for the visits and 2e / (1 - e) for
    the scores. Iteration stops once the latter bound is at most `tolerance`.
    """
    routes = checkpoint(_build_weighted_routes(flights))
    initial_visits = lit(1 / (1 - damping)).alias("visits")
    visits = routes.filter(col("airport") == col("dest")).select(
        *_AIRPORT, initial_visits
    )
    max_delta = math.inf
    while max_delta and max_delta > tolerance / (2 + tolerance):
        for _ in range(iterations_per_check):
            visits = _run_pagerank_iteration(visits, routes, damping)
        visits, max_delta = checkpoint_and_aggregate(
            visits, F.max(F.abs(col("visits") - col("before")))
        )
    score = col("visits") / F.sum("visits").over(Window.partitionBy("flight_year"))
    return visits.select(*_AIRPORT, score.alias("score"))
