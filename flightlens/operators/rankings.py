"""The three top-ten rankings by mean delay.

Means are unrounded and cover every non-cancelled flight with a non-null delay, including duplicates and negative
delays. There is no minimum group size. `scope` lists extra grouping columns, such as a batch ID, to rank within.

A single ranking is aggregated directly from the flights. Multiple rankings are derived from `delay_totals`, which
scans the flights once and is additive across months or micro-batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from flightlens.functions.formats import route_key
from flightlens.operators.filters import filter_not_cancelled, project_flights
from flightlens.operators.grouping import top_k_per_group
from flightlens.schema import DELAY_COLUMNS

TOP_K = 10
SERVICE_KEYS = ("origin", "dest", "carrier")

Order = Literal["worst_first", "best_first"]


@dataclass(frozen=True)
class Ranking:
    """A ranking of `item` codes by mean `delay` within each `keys` group, written to the `report` directory."""

    name: str
    keys: tuple[str, ...]
    item: str
    delay: str
    report: str

    @property
    def codes(self) -> tuple[str, ...]:
        """The columns that identify an entry."""
        return (*self.keys, self.item)

    @property
    def totals_schema(self) -> str:
        """The DDL schema of this ranking's `ranking_totals`."""
        code_fields = ", ".join(f"{code} string" for code in self.codes)
        return f"{code_fields}, {self.delay}_count bigint, {self.delay}_sum double"


CARRIERS_BY_ORIGIN = Ranking(
    "origin_carrier", ("origin",), "carrier", "dep_delay", "g2q1"
)
DESTINATIONS_BY_ORIGIN = Ranking(
    "origin_dest", ("origin",), "dest", "dep_delay", "g2q2"
)
CARRIERS_BY_ROUTE = Ranking(
    "route_carrier", ("origin", "dest"), "carrier", "arr_delay", "g2q3"
)
RANKINGS = (CARRIERS_BY_ORIGIN, DESTINATIONS_BY_ORIGIN, CARRIERS_BY_ROUTE)

TOTALS_SCHEMA = (
    "origin string, dest string, carrier string, "
    "dep_delay_count bigint, dep_delay_sum double, arr_delay_count bigint, arr_delay_sum double"
)
ALL_RANKINGS_SCHEMA = "ranking string, origin string, dest string, carrier string, avg_delay double, rnk int"


def by_mean_delay(order: Order = "worst_first") -> Column:
    """Return the sort expression on `avg_delay`: descending for `worst_first`, ascending for `best_first`."""
    if order not in ("worst_first", "best_first"):
        raise ValueError(f"order must be 'worst_first' or 'best_first', not {order!r}")
    return desc("avg_delay") if order == "worst_first" else asc("avg_delay")


def mean_delays(
    flights: DataFrame, ranking: Ranking, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `avg_delay` for every candidate in a ranking."""
    keys = [*scope, *ranking.codes]
    delays = project_flights(flights, keys, ranking.delay)
    return delays.groupBy(*keys).agg(avg(ranking.delay).alias("avg_delay"))


def rank_mean_delays(
    means: DataFrame,
    ranking: Ranking,
    k: int = TOP_K,
    order: Order = "worst_first",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` entries per group. Ties are broken by ascending code, so no group exceeds `k` rows."""
    return top_k_per_group(
        means, [*scope, *ranking.keys], [by_mean_delay(order), ranking.item], k
    )


def rank_flights(
    flights: DataFrame, ranking: Ranking, k: int = TOP_K, order: Order = "worst_first"
) -> DataFrame:
    """Compute one ranking over all `flights`, returning its keys, item, `avg_delay` and `rnk`."""
    return rank_mean_delays(mean_delays(flights, ranking), ranking, k, order)


def _count_and_sum(delay_column: str) -> list[Column]:
    flown_delay = when(col("cancelled") == 0, col(delay_column))
    return [
        count(flown_delay).alias(f"{delay_column}_count"),
        F.sum(flown_delay).alias(f"{delay_column}_sum"),
    ]


def delay_totals(flights: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the count and sum of each delay column over non-cancelled flights, per route and carrier.

    A group with only cancelled flights still gets a row, with counts of 0.
    """
    return flights.groupBy(*SERVICE_KEYS, *scope).agg(
        *(expr for name in DELAY_COLUMNS for expr in _count_and_sum(name))
    )


def ranking_totals(
    flights: DataFrame, ranking: Ranking, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute totals like `delay_totals`, but only for one ranking's delay column, grouped by its `codes`."""
    return flights.groupBy(*ranking.codes, *scope).agg(*_count_and_sum(ranking.delay))


def mean_delays_from_totals(
    totals: DataFrame, ranking: Ranking, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `mean_delays` by merging partial aggregates from `delay_totals` or `ranking_totals`."""
    delay_count = col(f"{ranking.delay}_count")
    delay_sum = col(f"{ranking.delay}_sum")
    grouped = totals.filter(delay_count > 0).groupBy(*scope, *ranking.codes)
    return grouped.agg((F.sum(delay_sum) / F.sum(delay_count)).alias("avg_delay"))


def _explode_by_ranking(df: DataFrame, **suffixes: str) -> DataFrame:
    """Explode each row into one row per `ranking`, with nulls in the key columns that the ranking does not use.

    Each keyword argument names an extra output column, read from the column named `ranking.delay + suffix`.
    """
    ranking_structs = [
        struct(
            lit(ranking.name).alias("ranking"),
            *(
                when(lit(code in ranking.codes), col(code)).alias(code)
                for code in SERVICE_KEYS
            ),
            *(
                col(ranking.delay + suffix).alias(name)
                for name, suffix in suffixes.items()
            ),
        )
        for ranking in RANKINGS
    ]
    return df.select(inline(array(*ranking_structs)))


def mean_delay_tables(flights: DataFrame) -> DataFrame:
    """Compute the delay count, mean and sample standard deviation for the candidates of all three rankings.

    The `ranking` column identifies each row's ranking. Key columns that a ranking does not use are null.
    """
    delays = _explode_by_ranking(filter_not_cancelled(flights), delay="").filter(
        col("delay").isNotNull()
    )
    return delays.groupBy("ranking", *SERVICE_KEYS).agg(
        count("*").alias("flight_count"),
        avg("delay").alias("avg_delay"),
        stddev_samp("delay").alias("stddev_delay"),
    )


def all_rankings(
    totals: DataFrame, k: int = TOP_K, order: Order = "worst_first"
) -> DataFrame:
    """Compute all three rankings in one DataFrame, with the same key columns as `mean_delay_tables`."""
    nonempty_totals = _explode_by_ranking(
        totals, flights="_count", minutes="_sum"
    ).filter(col("flights") > 0)
    means = nonempty_totals.groupBy("ranking", *SERVICE_KEYS).agg(
        (F.sum("minutes") / F.sum("flights")).alias("avg_delay")
    )
    means = means.withColumn(
        "route_dest", when(col("ranking") == CARRIERS_BY_ROUTE.name, col("dest"))
    )
    group_keys = ["ranking", "origin", "route_dest"]
    ranked = top_k_per_group(
        means, group_keys, [by_mean_delay(order), "carrier", "dest"], k
    )
    return ranked.select("ranking", *SERVICE_KEYS, "avg_delay", "rnk")


def format_ranking(
    ranked: DataFrame, ranking: Ranking, scope: Sequence[str] = ()
) -> DataFrame:
    """One `result_line` per list, such as `ORD-LAX,AA:20.0 UA:-10.0`. A list has at most `k` entries."""
    entry = concat_ws(":", ranking.item, col("avg_delay").cast("string"))
    entries = sort_array(collect_list(struct("rnk", entry.alias("entry"))))["entry"]
    grouped_entries = ranked.groupBy(*scope, *ranking.keys).agg(
        array_join(entries, " ").alias("entries")
    )
    return grouped_entries.select(
        concat_ws(",", route_key(*ranking.keys), "entries").alias("result_line"), *scope
    )
