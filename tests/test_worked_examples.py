"""Check queries against hand-calculated results for synthetic flights covering ties, nulls and boundary values."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from flightlens.plans.catalog import named_queries
from flightlens.schema import TABLE_SCHEMAS
from tests.support import HEADER, create_arrow_table, assert_same_rows, flight

FEB_28 = date(2008, 2, 28)
MAR_1 = date(2008, 3, 1)
MAR_6 = date(2008, 3, 6)

TRIP_FLIGHTS = [
    # A to V on February 28: two flights tied on arrival delay (one reported twice) and one with a longer delay.
    "1,AA,A,V,2008-02-28,0900,0,5,0",
    "1,AA,A,V,2008-02-28,0900,7,5,0",
    "2,UA,A,V,2008-02-28,800,0,5,0",
    "3,UA,A,V,2008-02-28,1159,0,6,0",
    # Ineligible legs: noon departure, cancelled, null arrival delay, invalid departure time.
    "4,AA,A,V,2008-02-28,1200,0,-50,0",
    "5,AA,A,V,2008-02-28,0700,0,-50,1",
    "6,AA,A,V,2008-02-28,0700,0,,0",
    "7,AA,A,V,2008-02-28,TBD,0,-50,0",
    # V to B two, seven and eight days later, across the leap day.
    "8,AA,V,B,2008-03-01,1201,0,-5,0",
    "9,DL,V,B,2008-03-01,2400,0,-4,0",
    "10,DL,V,B,2008-03-06,1300,0,1,0",
    "11,DL,V,B,2008-03-07,1300,0,-1,0",
    # Trips tied with the lowest total delay above: one on a later date, one via another stopover.
    "12,UA,A,V,2008-03-05,0600,0,1,0",
    "13,UA,A,W,2008-02-28,0600,0,0,0",
    "14,DL,W,B,2008-03-01,1800,0,0,0",
]
REQUESTS = [
    (1, None, "A", "V", "B", FEB_28),
    (1, None, "A", "V", "B", FEB_28),
    (2, None, "A", "V", "B", date(2008, 2, 29)),
    (3, None, "A", "V", "B", date(2007, 12, 31)),
    (4, None, "A", "V", "B", MAR_6),
    (5, None, "A", None, "B", FEB_28),
    (6, None, "A", "V", "B", None),
]
TRIP_RESULTS = {
    "trip_alternatives": [
        (1, 1, "UA", "2", "800", "AA", "8", "1201", 0.0),
        (1, 2, "AA", "1", "0900", "AA", "8", "1201", 0.0),
        (1, 3, "UA", "2", "800", "DL", "9", "2400", 1.0),
    ],
    "next_available_trip": [
        (1, FEB_28, 0, 0.0),
        (2, date(2008, 3, 5), 5, 0.0),
        (3, FEB_28, 59, 0.0),
        *((request_id, None, None, None) for request_id in (4, 5, 6)),
    ],
    "answer_trip_requests": [
        (1, True, "UA", "2", "800", "AA", "8", "1201", 0.0),
        *((request_id, False, *[None] * 7) for request_id in range(2, 7)),
    ],
    "flexible_stay_trips": [
        (1, 2, "800", MAR_1, "1201", 0.0),
        (1, 7, "800", MAR_6, "1300", 6.0),
    ],
    "connection_options": [
        ("V", FEB_28, 8, 1, 3, 0.0, 2.0, 0.75),
        ("V", date(2008, 3, 5), 1, 1, 1, 0.0, 0.0, 0.0),
        ("W", FEB_28, 1, 1, 1, 0.0, 0.0, 0.0),
    ],
    "same_carrier_itineraries": [("A", "V", "B", FEB_28, "AA", "0900", "1201", 0.0)],
    "best_stopover": [
        ("A", "B", FEB_28, "V", 0.0, 2),
        ("A", "B", date(2008, 3, 5), "V", 0.0, 1),
    ],
    "best_travel_date": [
        ("A", "V", "B", 2, FEB_28, 0.0, 0.0),
        ("A", "W", "B", 1, FEB_28, 0.0, 0.0),
    ],
    # With no history, every expected delay is zero, so the earliest flight is selected even if it was later cancelled.
    "plan_trips_on_expected_delay": [(1, "AA", "5", "0700", "AA", "8", "1201", 0.0)],
}

DEC_31 = date(2007, 12, 31)
JAN_1 = date(2008, 1, 1)
JAN_7 = date(2008, 1, 7)
JAN_28 = date(2008, 1, 28)

YEAR_END_FLIGHTS = [
    "1,AA,A,B,2007-12-31,800,15,10,0",
    "1,AA,A,B,2008-01-01,0859,30,20,0",
    "2,UA,A,B,2008-01-01,0800,14,14,0",
    "2,UA,A,B,2008-01-07,2400,46,26,0",
    "3,DL,A,B,2008-01-28,1200,0,,0",
    "4,DL,B,,2008-01-07,TBD,99,,1",
    "5,DL,B,A,,0800,,0,0",
]
YEAR_END_RESULTS = {
    # AA's delay of 20 equals the peer mean, so it does not count as better. It has no peers in December.
    "carrier_delay_vs_route_peers": [
        ("AA", 2008, 1, 20.0, 20.0, 0),
        ("UA", 2008, 2, 20.0, 20.0, 1),
    ],
    "carrier_scorecard": [
        ("carrier_year", "AA", 2007, 1, 0, 15.0, 10.0, 1.0),
        ("carrier_year", "AA", 2008, 1, 0, 30.0, 20.0, 0.0),
        ("carrier_year", "UA", 2008, 2, 0, 30.0, 20.0, 0.5),
        ("carrier_year", "DL", 2008, 2, 1, 0.0, None, None),
        ("carrier", "AA", None, 2, 0, 22.5, 15.0, 0.5),
        ("carrier", "UA", None, 2, 0, 30.0, 20.0, 0.5),
        ("carrier", "DL", None, 2, 1, 0.0, None, None),
        ("year", None, 2007, 1, 0, 15.0, 10.0, 1.0),
        ("year", None, 2008, 5, 1, 22.5, 20.0, 1 / 3),
        ("all", None, None, 6, 1, 21.0, 17.5, 0.5),
    ],
    "yearly_rank_changes": [
        ("A", 2007, "AA", 15.0, 1, None, None),
        ("A", 2008, "AA", 30.0, 1, 15.0, 1),
        ("A", 2008, "UA", 30.0, 2, None, None),
        ("A", 2008, "DL", 0.0, 3, None, None),
    ],
    "top_cancelling_carriers": [("B", "DL", 2, 1, 0.5, 1)],
    "airport_traffic": [
        (2007, "A", 1, 0, 1, 0.5),
        (2007, "B", 0, 1, 2, 1.0),
        (2008, "A", 4, 0, 1, 0.5),
        (2008, "B", 0, 4, 2, 1.0),
    ],
    "delay_by_weekday_hour": [
        ("A", 1, 8, 1, 15.0, 1.0),
        ("A", 2, 8, 2, 22.0, 0.5),
        ("A", 1, 24, 1, 46.0, 1.0),
        ("A", 1, 12, 1, 0.0, 0.0),
    ],
    # December 31 is just outside both the 7-day window ending January 7 and the 28-day window ending January 28.
    "rolling_airport_delay": [
        ("A", DEC_31, 1, 15.0, 15.0, 15.0),
        ("A", JAN_1, 2, 22.0, 59 / 3, 59 / 3),
        ("A", JAN_7, 1, 46.0, 30.0, 26.25),
        ("A", JAN_28, 1, 0.0, 0.0, 22.5),
    ],
    "disruption_episodes": [
        ("A", DEC_31, JAN_1, 2, 3, 2),
        ("A", JAN_7, JAN_7, 1, 1, 1),
        ("B", JAN_7, JAN_7, 1, 1, 1),
    ],
    "flight_quality_by_month": [
        ("2007-12", "AA", 1, 0, 0, 0, 0, 0, 0, 0),
        ("2008-01", "AA", 1, 0, 0, 0, 0, 0, 0, 0),
        ("2008-01", "UA", 2, 0, 0, 0, 0, 0, 0, 0),
        ("2008-01", "DL", 2, 1, 1, 0, 1, 1, 1, 1),
        ("unknown", "DL", 1, 0, 0, 1, 0, 0, 0, 0),
    ],
    "coverage_gaps": [
        ("UA", date(2008, 1, 2), date(2008, 1, 6), 5),
        ("DL", date(2008, 1, 8), date(2008, 1, 27), 20),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query, taking flights as cleaned CSV lines and other tables as rows."""

    def run_query(name: str, lines=(), **tables):
        for table_name, rows in (tables | {"flights": map(flight, lines)}).items():
            pq.write_table(
                create_arrow_table(TABLE_SCHEMAS[table_name], rows),
                tmp_path / f"{table_name}.parquet",
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize("name", TRIP_RESULTS)
def test_trip_queries_across_leap_day(run, name):
    assert_same_rows(
        run(name, TRIP_FLIGHTS, trip_requests=REQUESTS), TRIP_RESULTS[name]
    )


@pytest.mark.parametrize("name", YEAR_END_RESULTS)
def test_punctuality_queries_across_year_boundary(run, name):
    assert_same_rows(run(name, YEAR_END_FLIGHTS), YEAR_END_RESULTS[name])


def test_delay_percentiles_are_not_interpolated(run):
    lines = [
        f"1,AA,A,B,,0800,0,{delay},0"
        for delay in (-3, -3, 0, 1, 2, 10, 11, 12, 50, 90, "")
    ]
    lines += ["1,AA,A,B,,0800,0,999,1", "1,,A,B,,0800,0,7,0"]
    expected = [
        ("A", "B", "AA", 10, 2.0, 50.0, 90.0, 90.0),
        ("A", "B", "", 1, 7.0, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(run("route_delay_percentiles", lines), expected)


def test_stddev_is_numerically_stable_for_large_delays(run):
    lines = [
        f"1,AA,A,B,,0800,{10**9 + step},{'' if step else 4},0" for step in range(3)
    ] + ["1,AA,A,B,,0800,5,5,1"]
    expected = [
        ("origin_carrier", "A", None, "AA", 3, 1e9 + 1, 1.0),
        ("origin_dest", "A", "B", None, 3, 1e9 + 1, 1.0),
        ("route_carrier", "A", "B", "AA", 1, 4.0, None),
    ]
    assert_same_rows(run("mean_delay_tables", lines), expected)


def test_chronically_late_requires_ten_days_and_majority_late_or_cancelled(run):
    def make_lines(flight_num: int, outcomes: list[str]) -> list[str]:
        return [
            f"{flight_num},AA,A,B,2008-05-{day:02},0800,0,{outcome}"
            for day, outcome in enumerate(outcomes, 1)
        ]

    late, cancelled, on_time = "31,0", "99,1", "30,0"
    lines = make_lines(1, [late] * 5 + [cancelled] + [on_time] * 4) + make_lines(
        2, [late] * 5 + [",0"] + [on_time] * 4
    )
    lines += make_lines(3, [late] * 9) * 2
    assert_same_rows(
        run("chronically_late_flights", lines),
        [("AA", "1", "A", "B", "2008-05", 10, 6, 31.0)],
    )


def test_detects_duplicates_conflicts_and_reload_changes(run):
    original = "1,AA,A,B,2008-01-01,0800,,1,0"
    corrected = "1,AA,A,B,2008-01-01,0800,,2,0"
    others = [
        "01,AA,A,B,2008-01-01,0800,,1,0",
        "1,AA,A,B,,0800,,1,0",
        "1,AA,A,B,,0800,,2,0",
    ]
    expected = [
        (*flight(original), 2, True),
        (*flight(corrected), 1, True),
        *((*flight(x), 1, False) for x in others),
    ]
    assert_same_rows(
        run("deduplicate_flights", [original, original, corrected, *others]), expected
    )

    reloads = [(1, *flight(original))] + [
        (2, *flight(line)) for line in (original, corrected, *others[:2])
    ]
    diff_df = run(
        "diff_reloaded_months", [original, original, *others], flight_reloads=reloads
    )
    assert_same_rows(diff_df, [(*flight(original), 2, 1), (*flight(corrected), 0, 1)])


def test_detects_missing_columns_and_header_drift(run):
    bad_header = (
        HEADER.replace("Dest", "dest").replace("Origin", '"Origin",Origin') + ","
    )
    raw_rows = [
        (1, 2007, 12, bad_header, 0, ""),
        (1, 2007, 12, bad_header, 1, "cut"),
        (2, 2008, 2, bad_header, 0, "cut"),
    ]
    assert_same_rows(
        run("check_required_columns", raw_lines=raw_rows),
        [(1, "Dest", 2), (2, "Dest", 1)],
    )
    column_positions = zip(HEADER.split(","), (0, 1, 2, None, 5, 6, 7, 8, 9))
    expected_drift = [
        (bad_header, name, index, 10, 2, 3, 200712, 200802)
        for name, index in column_positions
    ]
    assert_same_rows(run("header_layout_drift", raw_lines=raw_rows), expected_drift)


def test_profiles_raw_columns(run):
    lines = ['-1.5,"é,""",x', "1.,,y", "1.,,z,", "too,short"]
    profile_df = run(
        "profile_raw_columns",
        raw_lines=[(1, 2008, 1, "N,T,N", *line) for line in enumerate(lines)],
    )
    assert_same_rows(
        profile_df, [(2008, "N", 3, 0, 1, 2, 4), (2008, "T", 3, 2, 0, 1, 3)]
    )
