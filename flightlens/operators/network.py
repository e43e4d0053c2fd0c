"""Graph algorithms on the route network: shortest paths and connected components.

Flights are reduced to distinct routes once. All graphs (one per carrier or year) are then processed together with
iterative joins and aggregations until convergence, checkpointing to the shared directory to truncate lineage.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from flightlens.operators.filters import filter_not_cancelled, with_flight_year
from flightlens.workspace import checkpoint, iterate_until_converged

_WORD_BITS = 64
_NETWORK_KEYS = ("carrier", "flight_year")


def filter_network_flights(flights: DataFrame) -> DataFrame:
    """Keep non-cancelled flights, excluding self-loops (same origin and destination)."""
    return filter_not_cancelled(flights).filter(col("origin") != col("dest"))


def _assign_bits(routes: DataFrame) -> DataFrame:
    """Assign each of a carrier's origins a unique bitset position, as a `word` index and a `bit` mask."""
    index = row_number().over(Window.partitionBy("carrier").orderBy("origin")) - 1
    origins = routes.select("carrier", "origin").distinct().withColumn("index", index)
    return origins.selectExpr(
        "carrier",
        "origin",
        f"index DIV {_WORD_BITS} AS word",
        f"shiftleft(1L, index % {_WORD_BITS}) AS bit",
    )


def _expand_frontier(routes: DataFrame, searches: DataFrame) -> DataFrame:
    """Advance every BFS by one hop. Per airport, `seen` is the visited bitmask and `fresh` the frontier bitmask."""
    frontier = searches.filter(col("fresh") != 0).select(
        "carrier", "word", col("airport").alias("origin"), "fresh"
    )
    neighbours = frontier.join(routes, ["carrier", "origin"]).selectExpr(
        "carrier", "word", "dest AS airport", "fresh", "0L AS seen"
    )
    incoming = bit_or("fresh")
    seen = bit_or("seen")
    return (
        neighbours.unionByName(searches.withColumn("fresh", lit(0)))
        .groupBy("carrier", "word", "airport")
        .agg(
            incoming.bitwiseAND(bitwise_not(seen)).alias("fresh"),
            incoming.bitwiseOR(seen).alias("seen"),
        )
    )


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs from each airport to every other reachable airport, per carrier.

    Uses multi-source breadth-first search (Then et al., "The More the Merrier", 2014). Each search is one bit of
    a 64-bit word, so an iteration shuffles 1/64 of the rows that one row per airport pair would require.
    """
    routes = checkpoint(
        filter_network_flights(flights).select("carrier", "origin", "dest").distinct()
    )
    origins = checkpoint(_assign_bits(routes))
    initial_state = origins.selectExpr(
        "carrier", "word", "origin AS airport", "bit AS fresh", "bit AS seen"
    )
    in_frontier = col("fresh") != 0
    states = iterate_until_converged(
        initial_state, partial(_expand_frontier, routes), in_frontier
    )
    frontiers = [
        state.filter(in_frontier).withColumn("legs", lit(depth))
        for depth, state in enumerate(states, 1)
    ]
    return (
        reduce(DataFrame.unionByName, frontiers)
        .join(origins, ["carrier", "word"])
        .filter(col("fresh").bitwiseAND(col("bit")) != 0)
        .select("carrier", "origin", col("airport").alias("dest"), "legs")
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each airport's larger neighbours to the minimum of the airport and all its neighbours."""
    airport = col("airport")
    neighbour = col("neighbour")
    min_airport = least(
        airport, F.min(neighbour).over(Window.partitionBy(*_NETWORK_KEYS, airport))
    )
    return (
        edges.selectExpr(
            *_NETWORK_KEYS, "stack(2, high, low, low, high) AS (airport, neighbour)"
        )
        .withColumn("low", min_airport)
        .filter(neighbour > airport)
        .select(
            *_NETWORK_KEYS,
            neighbour.alias("high"),
            "low",
            (col("low") != airport).alias("moved"),
        )
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each airport and its smaller neighbours to its minimum neighbour."""
    high = col("high")
    low = col("low")
    min_neighbour = col("least")
    return (
        edges.withColumn(
            "least", F.min(low).over(Window.partitionBy(*_NETWORK_KEYS, high))
        )
        .groupBy(
            *_NETWORK_KEYS,
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        .agg(bool_or(col("moved") | (low != min_neighbour)).alias("moved"))
    )


def carrier_network_components(flights: DataFrame) -> DataFrame:
    """Return each airport's connected component (labelled by its smallest code) and its size, per carrier and year.

    Edges are rewired towards smaller codes until every component is a star, which converges in few iterations even
    for a long chain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = with_flight_year(filter_network_flights(flights)).select(
        *_NETWORK_KEYS,
        greatest("origin", "dest").alias("high"),
        least("origin", "dest").alias("low"),
    )
    stars = iterate_until_converged(
        edges.distinct(),
        lambda df: _apply_small_star(_apply_large_star(df)),
        col("moved"),
    )[-1]
    members = stars.selectExpr(
        *_NETWORK_KEYS, "explode(array(high, low)) AS airport", "low AS component"
    ).distinct()
    return members.withColumn(
        "component_size",
        count("*").over(Window.partitionBy(*_NETWORK_KEYS, "component")),
    )
