"""Jobs that publish the four text reports for the full flight history. Each run overwrites the reports it produces."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.operators.combining import union_labelled
from flightlens.operators.itineraries import (
    DEFAULT_RULES,
    ITINERARY_COLUMNS,
    ITINERARY_REPORT,
    TripRules,
    best_legs,
    connect_legs,
    eligible_legs,
    format_itinerary,
)
from flightlens.operators.rankings import (
    RANKINGS,
    TOP_K,
    Order,
    Ranking,
    all_rankings,
    delay_totals,
    format_ranking,
    rank_flights,
)
from flightlens.sources.sinks import read_lines, write_lines
from flightlens.workspace import checkpoint, run_concurrently

REPORTS = (*(ranking.report for ranking in RANKINGS), ITINERARY_REPORT)


def publish_ranking(
    flights: DataFrame,
    ranking: Ranking,
    output: str,
    k: int = TOP_K,
    order: Order = "worst_first",
) -> DataFrame:
    """Write one ranking to its report directory and return its rows."""
    ranked = checkpoint(rank_flights(flights, ranking, k, order))
    write_lines(format_ranking(ranked, ranking), f"{output}/{ranking.report}")
    return ranked


def publish_all_rankings(
    flights: DataFrame, output: str, k: int = TOP_K, order: Order = "worst_first"
) -> DataFrame:
    """Compute the three rankings in a single pass, write them to their report directories and return them."""
    ranked = checkpoint(all_rankings(delay_totals(flights), k, order))

    def publish(ranking: Ranking) -> None:
        lines = format_ranking(ranked.filter(col("ranking") == ranking.name), ranking)
        write_lines(lines, f"{output}/{ranking.report}")

    run_concurrently(
        flights.sparkSession, *(partial(publish, ranking) for ranking in RANKINGS)
    )
    return ranked


def publish_itineraries(
    flights: DataFrame, output: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Write the best itineraries to their report directory and return their rows."""
    legs = checkpoint(best_legs(eligible_legs(flights, rules)))
    itineraries = connect_legs(legs, rules.gap_days).select(*ITINERARY_COLUMNS)
    write_lines(format_itinerary(itineraries), f"{output}/{ITINERARY_REPORT}")
    return itineraries


def publish_reports(
    flights: DataFrame,
    output: str,
    k: int = TOP_K,
    order: Order = "worst_first",
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Write all four reports and return their lines."""
    run_concurrently(
        flights.sparkSession,
        lambda: publish_all_rankings(flights, output, k, order),
        lambda: publish_itineraries(flights, output, rules),
    )
    return read_reports(flights.sparkSession, output)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read every `result_line` from the reports under `output`, with its directory name as `output_name`."""
    reports = {
        name: read_lines(spark, f"{output}/{name}", "result_line") for name in REPORTS
    }
    return union_labelled(reports, "output_name")
