"""DuckDB SQL for the expected output of the streaming queries after all input is processed."""

from flightlens.plans.shared_sql import (
    VALIDATED_LANDED_LINES,
    LANDED_FLIGHTS,
    FLIGHT_COLUMNS_SQL,
    STORED_FLIGHTS,
    best_pairs,
    leg_pairs,
    report_lines,
    three_rankings,
    top_ten,
)

STREAM_ALL_QUERIES = (
    f"SELECT batch_start, output_name, result_line FROM {report_lines(LANDED_FLIGHTS)}"
)

STREAM_TOP_CARRIERS_BY_ORIGIN = top_ten(
    LANDED_FLIGHTS, "batch_start, origin", "carrier", "dep_delay"
)

STREAM_TOP_DESTINATIONS_BY_ORIGIN = top_ten(
    LANDED_FLIGHTS, "batch_start, origin", "dest", "dep_delay"
)

STREAM_TOP_CARRIERS_BY_ROUTE = top_ten(
    LANDED_FLIGHTS, "batch_start, origin, dest", "carrier", "arr_delay"
)

STREAM_BEST_ITINERARIES = best_pairs(LANDED_FLIGHTS)

STREAM_LOAD_FLIGHTS = f"""
WITH loaded AS {LANDED_FLIGHTS},
batches AS (
    SELECT batch_start, count(DISTINCT file_id) AS file_count, count(reason) AS malformed_lines
    FROM {VALIDATED_LANDED_LINES} GROUP BY ALL),
dated AS (
    SELECT *, (SELECT max(flight_date) FROM loaded WHERE batch_start <= b.batch_start) AS newest_date,
              (SELECT max(flight_date) FROM loaded WHERE batch_start < b.batch_start) AS newest_before
    FROM batches b)
SELECT batch_start, file_count, count(line_no) AS loaded_rows, malformed_lines,
       count(line_no) FILTER (flight_date IS NULL) AS undated_rows,
       count(*) FILTER (flight_date < newest_before) AS late_rows, newest_date
FROM dated LEFT JOIN loaded USING (batch_start) GROUP BY ALL"""

STREAM_FLIGHTS = f"SELECT {FLIGHT_COLUMNS_SQL} FROM {LANDED_FLIGHTS}"

STREAM_DEDUPLICATE_LINES = f"""
SELECT concat_ws(',', {FLIGHT_COLUMNS_SQL}) AS clean_line, file_id, line_no FROM {VALIDATED_LANDED_LINES} WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY clean_line ORDER BY landed_at, file_id, line_no) = 1"""

STREAM_RUNNING_RANKINGS = three_rankings(LANDED_FLIGHTS)

STREAM_CROSS_BATCH_ITINERARIES = f"""
SELECT * EXCLUDE (batch_start)
FROM ({best_pairs(f"(SELECT * REPLACE (0 AS batch_start) FROM {LANDED_FLIGHTS})")})"""

STREAM_DAILY_AIRPORT_DELAY = f"""
SELECT origin, flight_date, count(*) AS flight_count, count(*) FILTER (cancelled <> 0) AS cancelled_count,
       avg(dep_delay) FILTER (cancelled = 0) AS avg_delay, max(dep_delay) FILTER (cancelled = 0) AS max_delay
FROM {LANDED_FLIGHTS} WHERE flight_date IS NOT NULL GROUP BY ALL"""

STREAM_TRIP_DEMAND = f"""
SELECT via, start_date, count(*) AS request_count, count(best) AS served_count, avg(best) AS avg_total
FROM (SELECT request_id, r.via, start_date, min(total_delay) AS best
      FROM trip_requests r LEFT JOIN {leg_pairs(STORED_FLIGHTS)} p
        ON p.origin = r.origin AND p.via = r.via AND p.dest = r.dest AND p.leg1_date = start_date
      WHERE r.origin IS NOT NULL AND r.via IS NOT NULL AND r.dest IS NOT NULL AND start_date IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL"""
