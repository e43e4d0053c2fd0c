"""Test that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, lit, make_date, rand, randn

from flightlens.operators.airports import (
    approx_delay_quantiles,
    approx_distinct_services,
)
from flightlens.sources.tables import read_table, table_path
from tests.support import records


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Generate high-cardinality flight data for a few airports, forcing the sketches to approximate and merge."""
    output_dir = str(tmp_path_factory.mktemp("busy"))
    spark.range(200_000, numPartitions=6).select(
        floor(rand(1) * 60_000).cast("string").alias("flight_num"),
        lit("AA").alias("carrier"),
        floor(rand(2) * 3).cast("string").alias("origin"),
        lit("HUB").alias("dest"),
        make_date(2006 + floor(rand(3) * 3), lit(1), lit(1)).alias("flight_date"),
        F.round(exp(randn(4) * 2 + 3) - 20).alias("dep_delay"),
        lit(0).alias("cancelled"),
    ).write.parquet(table_path(output_dir, "flights"))
    return output_dir


@pytest.fixture(params=["medium_dir", "odd_dir", "busy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    delays_by_origin = defaultdict(list)
    for flight in records(data_dir, "flights"):
        if flight.cancelled == 0 and flight.dep_delay is not None:
            delays_by_origin[flight.origin].append(flight.dep_delay)

    estimates = approx_delay_quantiles(read_table(spark, data_dir, "flights")).collect()
    assert sorted(row.origin for row in estimates) == sorted(delays_by_origin)
    for row in estimates:
        sorted_delays = sorted(delays_by_origin[row.origin])
        count = row.flight_count
        assert count == len(sorted_delays)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in sorted_delays
            assert (
                bisect_left(sorted_delays, estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(sorted_delays, estimate) >= (quantile - 0.005) * count - 1
            )


def test_distinct_service_estimates_are_within_five_percent(spark, data_dir):
    services = defaultdict(lambda: defaultdict(Counter))
    for flight in records(data_dir, "flights"):
        if flight.flight_date:
            services[flight.origin][flight.flight_date.year][
                flight.carrier, flight.flight_num, flight.dest
            ] += 1

    estimates = approx_distinct_services(
        read_table(spark, data_dir, "flights")
    ).collect()
    assert len(estimates) == sum(map(len, services.values()))
    for row in estimates:
        counts_by_year = services[row.origin]
        services_to_date = set().union(
            *(
                counts
                for year, counts in counts_by_year.items()
                if year <= row.flight_year
            )
        )
        assert row.flight_count == counts_by_year[row.flight_year].total()
        assert row.services == pytest.approx(
            len(counts_by_year[row.flight_year]), rel=0.05, abs=2
        )
        assert row.services_to_date == pytest.approx(
            len(services_to_date), rel=0.05, abs=2
        )
