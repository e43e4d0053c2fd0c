"""DuckDB reference SQL for the history queries."""

from flightlens.plans.shared_sql import (
    HHMM,
    LATEST_DELIVERIES,
    FLIGHT_COLUMNS_SQL,
    RELOADED_HISTORY,
)

APPEND_NEW_MONTHS = f"""
SELECT {FLIGHT_COLUMNS_SQL} FROM flights
UNION ALL
SELECT * FROM {LATEST_DELIVERIES} r
WHERE NOT EXISTS (SELECT 1 FROM flights f
                  WHERE date_trunc('month', f.flight_date) = date_trunc('month', r.flight_date))"""

REPLACE_MONTHS = f"SELECT * FROM {RELOADED_HISTORY}"

UPSERT_FLIGHTS = f"""
SELECT {FLIGHT_COLUMNS_SQL} FROM flights ANTI JOIN flight_reloads USING (flight_date, carrier, flight_num, origin, dest)
UNION ALL
SELECT {FLIGHT_COLUMNS_SQL} FROM flight_reloads WHERE flight_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_date, carrier, flight_num, origin, dest
    ORDER BY revision DESC, cancelled DESC, arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST,
             crs_dep_time DESC) = 1"""

DIFF_RELOADED_MONTHS = f"""
SELECT {FLIGHT_COLUMNS_SQL}, count(*) FILTER (side = 'old') AS stored_copies, count(*) FILTER (side = 'new') AS reloaded_copies
FROM (SELECT {FLIGHT_COLUMNS_SQL}, 'old' AS side FROM flights UNION ALL SELECT *, 'new' FROM {RELOADED_HISTORY})
GROUP BY ALL HAVING stored_copies <> reloaded_copies"""

DEDUPLICATE_FLIGHTS = f"""
SELECT *, flight_date IS NOT NULL
          AND count(*) OVER (PARTITION BY flight_date, carrier, flight_num, origin, dest) > 1 AS conflicting
FROM (SELECT {FLIGHT_COLUMNS_SQL}, count(*) AS copies FROM flights GROUP BY ALL)"""

EXPORT_CLEAN = """
SELECT concat(flight_num, ',', carrier, ',', origin, ',', dest, ',', flight_date, ',', crs_dep_time, ',',
              printf('%.2f', dep_delay + 0.0), ',', printf('%.2f', arr_delay + 0.0), ',', cancelled) AS line_text
FROM flights"""

FLIGHT_QUALITY_BY_MONTH = f"""
SELECT coalesce(strftime(flight_date, '%Y-%m'), 'unknown') AS flight_month, carrier, count(*) AS flight_count,
       count(*) FILTER (cancelled <> 0) AS cancelled_count,
       count(coalesce(dep_delay, arr_delay)) FILTER (cancelled <> 0) AS cancelled_with_delay,
       count(*) FILTER (cancelled = 0 AND dep_delay IS NULL) AS no_dep_delay,
       count(*) FILTER (cancelled = 0 AND arr_delay IS NULL) AS no_arr_delay,
       count(*) FILTER ({HHMM} IS NULL) AS bad_time,
       count(*) FILTER (crs_dep_time = '1200') AS at_noon,
       count(*) FILTER (origin = '' OR dest = '') AS empty_airport
FROM flights GROUP BY ALL"""

COVERAGE_GAPS = """
WITH days AS (SELECT DISTINCT carrier, flight_date FROM flights WHERE flight_date IS NOT NULL)
SELECT a.carrier, a.flight_date + 1 AS gap_start, b.flight_date - 1 AS gap_end,
       (b.flight_date - a.flight_date - 1)::INT AS gap_days
FROM days a ASOF JOIN days b ON a.carrier = b.carrier AND a.flight_date < b.flight_date
WHERE gap_days > 0"""
