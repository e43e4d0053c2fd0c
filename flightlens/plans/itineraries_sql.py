"""DuckDB reference SQL for the itinerary queries, computed over all flight pairs."""

from flightlens.plans.shared_sql import (
    HHMM,
    STORED_FLIGHTS,
    best_pairs,
    legs,
    leg_pairs,
)

_PAIRS = leg_pairs(STORED_FLIGHTS)
_REQUESTS = "(SELECT DISTINCT request_id, origin, via, dest, start_date AS leg1_date FROM trip_requests)"
_LEG_FLIGHT_COLUMNS = (
    "leg1_carrier, leg1_flight_num, leg1_time, leg2_carrier, leg2_flight_num, leg2_time"
)
_ITINERARY_ORDER = """total_delay, leg1_delay, leg1_hhmm, leg1_carrier, leg1_flight_num, leg1_time,
                 leg2_delay, leg2_hhmm, leg2_carrier, leg2_flight_num, leg2_time"""

BEST_ITINERARIES = f"SELECT * EXCLUDE (batch_start) FROM ({best_pairs(STORED_FLIGHTS)})"

BEST_DAILY_LEGS = f"""
SELECT leg, origin, dest, flight_date, count(*) OVER same_day AS candidates,
       carrier, flight_num, crs_dep_time, arr_delay, flight_date + if(leg = 1, 2, -2) AS connection_date
FROM {legs("flights")}
WINDOW same_day AS (PARTITION BY leg, origin, dest, flight_date)
QUALIFY row_number() OVER (same_day ORDER BY arr_delay, hhmm, carrier, flight_num, crs_dep_time) = 1"""

CONNECTION_OPTIONS = f"""
SELECT via, leg1_date, count(*) AS pair_count, count(DISTINCT (origin, dest)) AS trip_count,
       count(*) FILTER (total_delay <= 0) AS punctual_pairs,
       min(total_delay) AS best_total, max(total_delay) AS worst_total, avg(total_delay) AS avg_total
FROM {_PAIRS} GROUP BY ALL"""

SAME_CARRIER_ITINERARIES = f"""
SELECT origin, via, dest, leg1_date, leg1_carrier AS carrier, leg1_time, leg2_time, total_delay
FROM {_PAIRS} WHERE leg1_carrier = leg2_carrier
QUALIFY row_number() OVER (PARTITION BY origin, via, dest, leg1_date
                           ORDER BY total_delay, leg1_hhmm, leg2_hhmm, carrier, leg1_time, leg2_time) = 1"""

BEST_STOPOVER = f"""
SELECT origin, dest, leg1_date, first(via ORDER BY total_delay, via) AS via, min(total_delay) AS total_delay,
       count(DISTINCT via) AS stopovers
FROM {_PAIRS} GROUP BY origin, dest, leg1_date"""

BEST_TRAVEL_DATE = f"""
SELECT origin, via, dest, count(*) AS travel_days, first(leg1_date ORDER BY score, leg1_date) AS best_date,
       min(score) AS best_total, avg(score) AS avg_total
FROM (SELECT origin, via, dest, leg1_date, min(total_delay) AS score FROM {_PAIRS} GROUP BY ALL)
GROUP BY ALL"""

ANSWER_TRIP_REQUESTS = f"""
SELECT request_id, total_delay IS NOT NULL AS found, {_LEG_FLIGHT_COLUMNS}, total_delay
FROM {_REQUESTS} r LEFT JOIN {_PAIRS} p USING (origin, via, dest, leg1_date)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_ITINERARY_ORDER}) = 1"""

TRIP_ALTERNATIVES = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_ITINERARY_ORDER})::INT AS rnk,
       {_LEG_FLIGHT_COLUMNS}, total_delay
FROM (SELECT DISTINCT * FROM {_REQUESTS} r JOIN {_PAIRS} p USING (origin, via, dest, leg1_date))
QUALIFY rnk <= 3"""

FLEXIBLE_STAY_TRIPS = f"""
SELECT request_id, (leg2_date - leg1_date)::INT AS stay_days, leg1_time, leg2_date, leg2_time, total_delay
FROM {_REQUESTS} r
JOIN {leg_pairs(STORED_FLIGHTS, "b.flight_date BETWEEN a.flight_date + 1 AND a.flight_date + 7")} p
     USING (origin, via, dest, leg1_date)
QUALIFY row_number() OVER (PARTITION BY request_id, leg2_date
                           ORDER BY total_delay, leg1_hhmm, leg1_time, leg2_hhmm, leg2_time) = 1"""

NEXT_AVAILABLE_TRIP = f"""
SELECT request_id, p.leg1_date, (p.leg1_date - r.leg1_date)::INT AS wait_days, total_delay
FROM {_REQUESTS} r LEFT JOIN {_PAIRS} p
  ON p.origin = r.origin AND p.via = r.via AND p.dest = r.dest AND p.leg1_date >= r.leg1_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY p.leg1_date, total_delay) = 1"""

PLAN_TRIPS_ON_EXPECTED_DELAY = f"""
WITH history AS (SELECT * FROM flights WHERE year(flight_date) < 2008 AND cancelled = 0),
timetable AS (
    SELECT f.*, {HHMM} AS hhmm, coalesce(
        (SELECT avg(h.arr_delay) FROM history h
         WHERE h.origin = f.origin AND h.dest = f.dest AND h.carrier = f.carrier),
        (SELECT avg(h.arr_delay) FROM history h WHERE h.carrier = f.carrier), 0) AS expected
    FROM flights f WHERE year(flight_date) = 2008)
SELECT request_id, a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num, a.crs_dep_time AS leg1_time,
       b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num, b.crs_dep_time AS leg2_time,
       a.expected + b.expected AS expected_total
FROM {_REQUESTS} r
JOIN timetable a ON a.origin = r.origin AND a.dest = r.via AND a.flight_date = leg1_date AND a.hhmm < 1200
JOIN timetable b ON b.origin = r.via AND b.dest = r.dest AND b.flight_date = leg1_date + 2 AND b.hhmm > 1200
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY a.expected, a.hhmm, a.carrier, a.flight_num, a.crs_dep_time,
                                    b.expected, b.hhmm, b.carrier, b.flight_num, b.crs_dep_time) = 1"""

PLANNING_REGRET = f"""
WITH outcomes AS (
    SELECT flight_date, origin, dest, carrier, flight_num, crs_dep_time,
           CASE WHEN bool_and(cancelled = 0 AND arr_delay IS NOT NULL) THEN min(arr_delay) END AS delay
    FROM flights GROUP BY flight_date, origin, dest, carrier, flight_num, crs_dep_time)
SELECT request_id, expected_total, a.delay + b.delay AS actual_total, best_total, actual_total - best_total AS regret
FROM ({PLAN_TRIPS_ON_EXPECTED_DELAY}) p
JOIN {_REQUESTS} r USING (request_id)
JOIN (SELECT request_id, total_delay AS best_total FROM ({ANSWER_TRIP_REQUESTS})) h USING (request_id)
JOIN outcomes a ON (a.flight_date, a.origin, a.dest, a.carrier, a.flight_num, a.crs_dep_time)
                 = (leg1_date, r.origin, r.via, leg1_carrier, leg1_flight_num, leg1_time)
JOIN outcomes b ON (b.flight_date, b.origin, b.dest, b.carrier, b.flight_num, b.crs_dep_time)
                 = (leg1_date + 2, r.via, r.dest, leg2_carrier, leg2_flight_num, leg2_time)"""

REBOOK_CANCELLED_FLIGHTS = f"""
WITH timed AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 + hhmm // 100 * 60 + hhmm % 100 AS departure
    FROM (SELECT *, {HHMM} AS hhmm FROM flights) WHERE flight_date IS NOT NULL AND hhmm IS NOT NULL)
SELECT c.flight_date, c.carrier, c.flight_num, c.origin, c.dest, c.crs_dep_time, n.flight_date AS next_date,
       n.carrier AS next_carrier, n.flight_num AS next_flight_num, n.crs_dep_time AS next_time,
       n.departure - c.departure AS wait_minutes
FROM (SELECT * FROM timed WHERE cancelled <> 0) c
LEFT JOIN (SELECT * FROM timed WHERE cancelled = 0) n
       ON n.origin = c.origin AND n.dest = c.dest AND n.departure > c.departure
QUALIFY row_number() OVER (PARTITION BY c.flight_date, c.carrier, c.flight_num, c.origin, c.dest, c.crs_dep_time
                           ORDER BY n.departure, n.flight_date, n.carrier, n.flight_num, n.crs_dep_time) = 1"""
