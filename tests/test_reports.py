"""Tests for the four text reports, using datasets small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.jobs.reports import (
    publish_itineraries,
    publish_ranking,
    publish_reports,
)
from flightlens.operators.itineraries import (
    TripRules,
    best_itineraries,
    best_legs,
    best_legs_by,
    eligible_legs,
)
from flightlens.operators.rankings import CARRIERS_BY_ORIGIN, RANKINGS, rank_flights
from flightlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_flights_df,
    to_sorted_rows,
    text_lines,
)

RANKED_FLIGHTS = [
    "101,AA,ORD,LAX,2008-01-03,0800,10.00,20.00,0",
    "102,AA,ORD,LAX,2008-01-04,0900,20.00,,0",
    "103,UA,ORD,LAX,2008-01-03,1000,-4.00,-10.00,0",
    "104,UA,ORD,JFK,2007-06-01,1100,-1.00,3.00,0",
    "105,DL,ORD,JFK,2008-01-03,1300,,7.00,0",
    "106,DL,ORD,JFK,2008-01-03,1400,99.00,99.00,1",
    "107,AA,JFK,ORD,2008-01-03,1500,0.00,0.00,0",
    "107,AA,JFK,ORD,2008-01-03,1500,0.00,0.00,0",
    "108,AA,JFK,ORD,2008-01-03,1600,1.00,6.00,0",
]
RANKING_LINES = {
    "g2q1": ["JFK,AA:0.3333333333333333", "ORD,AA:15.0 UA:-2.5"],
    "g2q2": ["JFK,ORD:0.3333333333333333", "ORD,LAX:8.666666666666666 JFK:-1.0"],
    "g2q3": ["JFK-ORD,AA:2.0", "ORD-JFK,DL:7.0 UA:3.0", "ORD-LAX,AA:20.0 UA:-10.0"],
}

CONNECTING_FLIGHTS = [
    "201,AA,CMI,ORD,2008-02-28,0700,0.00,5.00,0",
    "202,AA,CMI,ORD,2008-02-28,1159,,-3.00,0",
    "203,AA,CMI,ORD,2008-02-28,1200,0.00,-50.00,0",
    "204,AA,CMI,ORD,2008-02-28,0600,0.00,-60.00,1",
    "205,UA,ORD,LAX,2008-03-01,1201,0.00,4.00,0",
    "206,UA,ORD,LAX,2008-03-01,2400,0.00,-8.00,0",
    "207,UA,ORD,LAX,2008-03-01,1200,0.00,-70.00,0",
    "208,UA,ORD,LAX,2008-03-02,1500,0.00,-80.00,0",
    "209,UA,ORD,CMI,2008-03-01,1800,0.00,2.00,0",
    "210,UA,ORD,SFO,2008-03-01,1800,0.00,,0",
    "211,AA,CMI,ORD,2008-12-30,0800,0.00,1.00,0",
    "212,UA,ORD,LAX,2009-01-01,1500,0.00,1.00,0",
    "213,AA,CMI,ORD,2007-12-31,0800,0.00,1.00,0",
    "214,UA,ORD,LAX,2008-01-02,1500,0.00,1.00,0",
]
ITINERARY_LINES = [
    "CMI-ORD-CMI-2008-02-28,1159 -3.00 2008-03-01 1800 2.00",
    "CMI-ORD-LAX-2008-02-28,1159 -3.00 2008-03-01 2400 -8.00",
]


@pytest.mark.parametrize("ranking", RANKINGS, ids=lambda ranking: ranking.name)
def test_ranking_report(spark, tmp_path, ranking):
    publish_ranking(create_flights_df(spark, RANKED_FLIGHTS), ranking, str(tmp_path))
    assert text_lines(tmp_path / ranking.report) == RANKING_LINES[ranking.report]


def test_itinerary_report(spark, tmp_path):
    publish_itineraries(create_flights_df(spark, CONNECTING_FLIGHTS), str(tmp_path))
    assert text_lines(tmp_path / "g3q2") == ITINERARY_LINES


def test_rerun_overwrites_previous_reports(spark, tmp_path):
    publish_reports(create_flights_df(spark, CONNECTING_FLIGHTS), str(tmp_path))
    lines_df = publish_reports(create_flights_df(spark, RANKED_FLIGHTS), str(tmp_path))
    assert_same_rows(
        lines_df,
        [(name, line) for name, expected in RANKING_LINES.items() for line in expected],
    )


@pytest.mark.parametrize(
    ("order", "k", "expected"),
    [
        ("worst_first", 10, [12, 11, 10, 9, 8, 7, 6, 5, 4, 2]),
        ("best_first", 10, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]),
        ("best_first", 2, [1, 2]),
    ],
)
def test_tie_at_top_k_cutoff_is_broken_by_lowest_carrier_code(
    spark, order, k, expected
):
    delays = {number: number for number in range(1, 13)} | {2: 3}
    flights_df = create_flights_df(
        spark,
        [f"1,C{number:02d},ORD,LAX,,,{delay},,0" for number, delay in delays.items()],
    )
    ranked_rows = (
        rank_flights(flights_df, CARRIERS_BY_ORIGIN, k, order).orderBy("rnk").collect()
    )
    assert [row.carrier for row in ranked_rows] == [
        f"C{number:02d}" for number in expected
    ]


def test_unknown_sort_order_raises(spark):
    with pytest.raises(ValueError, match="worst_first"):
        rank_flights(
            create_flights_df(spark, []), CARRIERS_BY_ORIGIN, order="descending"
        )


def test_trip_rules_are_configurable(spark):
    best_df = best_itineraries(
        create_flights_df(spark, CONNECTING_FLIGHTS), TripRules(gap_days=3, cutoff=1300)
    )
    assert to_sorted_rows(best_df.select("leg1_time", "leg2_time", "total_delay")) == [
        ("1200", "1500", -130.0)
    ]


def test_itineraries_are_independent_of_input_partitioning(spark, odd_dir):
    flights_df = read_table(spark, odd_dir, "flights")
    assert_same_rows(
        best_itineraries(flights_df.repartition(13)), best_itineraries(flights_df)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    offers=st.lists(
        st.tuples(
            st.integers(0, 30),
            st.sampled_from(
                ["0", "00", "0000", "1", "01", "001", "800", "0800", "1300", "9999"]
            ),
            st.sampled_from([-3e9, -1.0, -1.0, -0.1, 0.0, 0.0, 0.0, 0.5, 1e30]),
        ),
        min_size=60,
        max_size=120,
    )
)
def test_packing_selects_the_same_legs_as_sorting(spark, offers):
    lines = [
        f"1,AA,{origin},ORD,2008-05-05,{time},,{delay},0"
        for origin, time, delay in offers
    ]
    legs_df = eligible_legs(create_flights_df(spark, lines))
    assert to_sorted_rows(best_legs(legs_df)) == to_sorted_rows(
        best_legs_by(legs_df, ["crs_dep_time"])
    )
