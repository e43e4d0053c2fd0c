"""DuckDB reference SQL for the punctuality queries that have exact results."""

from flightlens.plans.shared_sql import HHMM, ranked

_DATED_FLIGHTS = "(SELECT *, year(flight_date)::INT AS flight_year FROM flights WHERE flight_date IS NOT NULL)"

CARRIER_SCORECARD = f"""
SELECT CASE grouping(carrier, flight_year)
            WHEN 0 THEN 'carrier_year' WHEN 1 THEN 'carrier' WHEN 2 THEN 'year' ELSE 'all' END AS grain,
       carrier, flight_year, count(*) AS flight_count, count(*) FILTER (cancelled <> 0) AS cancelled_count,
       avg(dep_delay) FILTER (cancelled = 0) AS avg_dep_delay,
       avg(arr_delay) FILTER (cancelled = 0) AS avg_arr_delay,
       avg((arr_delay < 15)::DOUBLE) FILTER (cancelled = 0) AS on_time_share
FROM {_DATED_FLIGHTS} GROUP BY CUBE (carrier, flight_year) HAVING count(*) > 0"""

YEARLY_RANK_CHANGES = f"""
WITH places AS ({ranked(_DATED_FLIGHTS, "origin, flight_year", "carrier", "dep_delay")})
SELECT a.*, b.avg_delay AS previous_avg_delay, b.rnk AS previous_rnk
FROM places a LEFT JOIN places b
  ON a.origin = b.origin AND a.carrier = b.carrier AND a.flight_year = b.flight_year + 1
WHERE a.rnk <= 10"""

RELIABLE_ROUTE_RANKINGS = """
WITH flown AS (
    SELECT *, avg(arr_delay) OVER (PARTITION BY origin, dest) AS route_mean
    FROM flights WHERE cancelled = 0 AND arr_delay IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY adjusted_delay DESC, carrier)::INT AS rnk
FROM (SELECT origin, dest, carrier, count(*) AS flight_count, avg(arr_delay) AS avg_delay,
             (sum(arr_delay) + min(route_mean) * 20) / (count(*) + 20) AS adjusted_delay
      FROM flown GROUP BY ALL)
QUALIFY rnk <= 10"""

TOP_CANCELLING_CARRIERS = """
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY cancelled_share DESC, carrier)::INT AS rnk
FROM (SELECT origin, carrier, count(*) AS flight_count, count(*) FILTER (cancelled <> 0) AS cancelled_count,
             cancelled_count / flight_count AS cancelled_share
      FROM flights GROUP BY origin, carrier HAVING cancelled_count > 0)
QUALIFY rnk <= 10"""

CARRIER_DELAY_VS_ROUTE_PEERS = f"""
SELECT carrier, flight_year, count(*) AS compared_flights, avg(arr_delay) AS avg_delay,
       avg(benchmark) AS peer_avg_delay, count(*) FILTER (arr_delay < benchmark) AS better_flights
FROM (SELECT f.*, (SELECT avg(p.arr_delay) FROM flights p
                   WHERE p.cancelled = 0 AND p.origin = f.origin AND p.dest = f.dest AND p.carrier <> f.carrier
                     AND date_trunc('month', p.flight_date) = date_trunc('month', f.flight_date)) AS benchmark
      FROM {_DATED_FLIGHTS} f WHERE cancelled = 0 AND arr_delay IS NOT NULL)
WHERE benchmark IS NOT NULL GROUP BY ALL"""

ROUTE_DELAY_PERCENTILES = """
SELECT origin, dest, carrier, n AS flight_count, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99, delays[n] AS max_delay
FROM (SELECT origin, dest, carrier, count(*) AS n, list(arr_delay ORDER BY arr_delay) AS delays
      FROM flights WHERE cancelled = 0 AND arr_delay IS NOT NULL GROUP BY ALL)"""

CHRONICALLY_LATE_FLIGHTS = f"""
SELECT carrier, flight_num, origin, dest, strftime(flight_date, '%Y-%m') AS flight_month,
       count(DISTINCT flight_date) AS scheduled_days,
       count(DISTINCT flight_date) FILTER (cancelled <> 0 OR arr_delay > 30) AS bad_days,
       max(arr_delay) FILTER (cancelled = 0) AS worst_delay
FROM {_DATED_FLIGHTS} GROUP BY ALL HAVING scheduled_days >= 10 AND bad_days > scheduled_days / 2"""

FREQUENT_LATE_ROUTES = """
SELECT origin, dest, carrier, count(*) AS late_estimate
FROM flights WHERE cancelled = 0 AND arr_delay >= 15 GROUP BY origin, dest, carrier
QUALIFY late_estimate >= 0.00025::DOUBLE * sum(late_estimate) OVER ()"""

AIRPORT_TRAFFIC = f"""
SELECT *, row_number() OVER busiest::INT AS rnk,
       sum(departures + arrivals) OVER busiest
       / sum(departures + arrivals) OVER (PARTITION BY flight_year) AS cumulative_share
FROM (SELECT flight_year, airport, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
      FROM (SELECT flight_year, unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves
            FROM {_DATED_FLIGHTS} WHERE cancelled = 0)
      GROUP BY ALL)
WINDOW busiest AS (PARTITION BY flight_year ORDER BY departures + arrivals DESC, airport)"""

DELAY_BY_WEEKDAY_HOUR = f"""
SELECT origin, isodow(flight_date)::INT AS day_of_week, hhmm // 100 AS dep_hour, count(*) AS flight_count,
       avg(dep_delay) AS avg_delay, avg((dep_delay >= 15)::DOUBLE) AS late_share
FROM (SELECT *, {HHMM} AS hhmm FROM {_DATED_FLIGHTS})
WHERE cancelled = 0 AND dep_delay IS NOT NULL AND hhmm IS NOT NULL GROUP BY ALL"""

ROLLING_AIRPORT_DELAY = f"""
SELECT DISTINCT origin, flight_date,
       count(*) OVER same_day AS flight_count, avg(dep_delay) OVER same_day AS avg_delay,
       avg(dep_delay) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) AS avg_delay_7d,
       avg(dep_delay) OVER (by_date RANGE INTERVAL 27 DAYS PRECEDING) AS avg_delay_28d
FROM {_DATED_FLIGHTS} WHERE cancelled = 0 AND dep_delay IS NOT NULL
WINDOW same_day AS (PARTITION BY origin, flight_date), by_date AS (PARTITION BY origin ORDER BY flight_date)"""

DISRUPTION_EPISODES = f"""
WITH days AS (
    SELECT origin, flight_date, count(*) AS n, count(*) FILTER (cancelled <> 0 OR dep_delay >= 15) AS affected
    FROM {_DATED_FLIGHTS} GROUP BY ALL HAVING affected >= n / 2),
starts AS (
    SELECT origin, flight_date AS first_date FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.origin = d.origin AND e.flight_date = d.flight_date - 1))
SELECT d.origin, first_date, max(flight_date) AS last_date, count(*)::INT AS episode_days,
       sum(n)::BIGINT AS flight_count, sum(affected)::BIGINT AS affected_count
FROM days d ASOF JOIN starts s ON d.origin = s.origin AND d.flight_date >= s.first_date
GROUP BY ALL"""
