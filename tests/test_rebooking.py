"""Tests for rebooking cancelled flights, with hand-computed expected results."""

from datetime import date

from flightlens.operators.rebooking import rebook_cancelled_flights
from tests.support import create_flights_df, to_sorted_rows


def get_rebooked_flights(spark, lines: list[str]) -> list[tuple]:
    rebooked_df = rebook_cancelled_flights(create_flights_df(spark, lines))
    return to_sorted_rows(
        rebooked_df.select(
            "flight_num", "next_flight_num", "next_date", "next_time", "wait_minutes"
        )
    )


def test_replacement_is_a_strictly_later_operated_flight_on_the_same_route(spark):
    lines = [
        "1,AA,ORD,LAX,2008-01-03,800,,,1",
        "1,AA,ORD,LAX,2008-01-03,800,5,,2",
        "2,AA,ORD,LAX,2008-01-03,0800,,,0",
        "3,AA,ORD,LAX,2008-01-03,0900,,,1",
        "4,AA,LAX,ORD,2008-01-03,0901,,,0",
        "5,UA,ORD,LAX,2008-01-03,1015,,,0",
        "6,DL,ORD,LAX,2008-01-03,0975,,,0",
        "7,AA,ORD,LAX,2008-01-03,1015,,,1",
        "8,AA,ORD,LAX,2008-01-04,TBD,,,0",
        "9,AA,ORD,LAX,,0700,,,1",
    ]
    day = date(2008, 1, 3)
    assert get_rebooked_flights(spark, lines) == [
        ("1", "6", day, "0975", 135),
        ("3", "6", day, "0975", 75),
        ("7", *[None] * 4),
    ]


def test_wait_time_can_span_midnight_or_multiple_years(spark):
    lines = [
        "1,AA,ORD,LAX,2008-02-28,2359,,,1",
        "2,AA,ORD,LAX,2008-02-29,0000,,,0",
        "3,UA,ORD,LAX,2008-02-28,2400,,,0",
        "4,AA,ORD,LAX,2008-02-28,2400,,,1",
        "5,AA,ORD,LAX,2009-03-01,0000,,,1",
        "6,AA,ORD,LAX,2010-03-01,0001,,,0",
        "7,AA,ORD,LAX,2011-03-01,0000,,,0",
    ]
    assert get_rebooked_flights(spark, lines) == [
        ("1", "3", date(2008, 2, 28), "2400", 1),
        ("4", "6", date(2010, 3, 1), "0001", 731 * 1440 + 1),
        ("5", "6", date(2010, 3, 1), "0001", 365 * 1440 + 1),
    ]
