"""DuckDB SQL equivalents of the single-step queries."""

from flightlens.plans.history_sql import EXPORT_CLEAN
from flightlens.plans.shared_sql import (
    VALIDATED_RAW_LINES,
    HHMM,
    FLIGHT_COLUMNS_SQL,
    RAW_FIELDS,
    STORED_FLIGHTS,
    best_pairs,
    itinerary_lines,
    legs,
    mean_delays,
    leg_pairs,
    ranking_lines,
    three_rankings,
    typed_flights,
)

_VALID_RAW_LINES = f"(SELECT * FROM {VALIDATED_RAW_LINES} WHERE reason IS NULL)"
_LEG_COLUMNS = "leg, origin, dest, flight_date, crs_dep_time, arr_delay"

SELECT_MONTHS = """
SELECT archive_id, file_path, file_year, file_month
FROM (SELECT *, file_year * 100 + file_month AS month FROM monthly_archives)
WHERE month BETWEEN 198801 AND 200810 AND month NOT IN (199309, 199403) AND month NOT BETWEEN 200205 AND 200212"""

PARSE_CSV_LINES = f"""
SELECT file_id, line_no, (generate_subscripts(f, 1) - 1)::INT AS column_index, unnest(f) AS value
FROM {RAW_FIELDS}"""

SELECT_BY_HEADER = f"""
SELECT file_id, line_no, {FLIGHT_COLUMNS_SQL} FROM (SELECT * REPLACE (raw_flag AS cancelled) FROM {VALIDATED_RAW_LINES})"""

CHECK_FIELD_COUNT = f"""
SELECT file_id, line_no, header_fields, line_fields FROM {VALIDATED_RAW_LINES} WHERE header_fields <> line_fields"""

NORMALIZE_CANCELLED = f"SELECT raw_flag, count(*) AS line_count, cancelled FROM {VALIDATED_RAW_LINES} GROUP BY ALL"

APPEND_CLEAN = (
    f"SELECT file_year, file_month, {FLIGHT_COLUMNS_SQL} FROM {_VALID_RAW_LINES}"
)

CAST_FLIGHTS = f"SELECT file_id, line_no, {FLIGHT_COLUMNS_SQL} FROM {typed_flights(_VALID_RAW_LINES)}"

FORMAT_CLEAN = EXPORT_CLEAN

FILTER_DELAY_PRESENT = (
    f"SELECT {FLIGHT_COLUMNS_SQL} FROM flights WHERE dep_delay IS NOT NULL"
)

FILTER_NOT_CANCELLED = f"SELECT {FLIGHT_COLUMNS_SQL} FROM flights WHERE cancelled = 0"

FILTER_YEAR = f"SELECT {FLIGHT_COLUMNS_SQL} FROM flights WHERE year(flight_date) = 2008"

PROJECT_FLIGHTS = "SELECT origin, carrier, dep_delay FROM flights WHERE cancelled = 0 AND dep_delay IS NOT NULL"

AVG_DELAY_BY_ORIGIN_CARRIER = mean_delays("flights", "origin, carrier", "dep_delay")

AVG_DELAY_BY_ORIGIN_DEST = mean_delays("flights", "origin, dest", "dep_delay")

AVG_DELAY_BY_ROUTE_CARRIER = mean_delays(
    "flights", "origin, dest, carrier", "arr_delay"
)

TOP_K_PER_GROUP = three_rankings("flights")

WITH_ROUTE_KEY = (
    "SELECT DISTINCT origin, dest, origin || '-' || dest AS route_key FROM flights"
)

FORMAT_RANKING = f"""
SELECT result_line FROM ({ranking_lines(STORED_FLIGHTS, "origin, dest", "carrier", "arr_delay")})"""

SPLIT_BY_DEPARTURE_TIME = f"SELECT {FLIGHT_COLUMNS_SQL}, if({HHMM} < 1200, 1, 2) AS leg FROM flights WHERE {HHMM} <> 1200"

WITH_CONNECTION_DATE = f"SELECT {_LEG_COLUMNS}, flight_date + if(leg = 1, 2, -2) AS connection_date FROM {legs('flights')}"

BEST_PER_GROUP = f"""
SELECT {_LEG_COLUMNS} FROM {legs("flights")}
QUALIFY row_number() OVER (PARTITION BY leg, origin, dest, flight_date
                           ORDER BY arr_delay, hhmm, crs_dep_time) = 1"""

CONNECT_LEGS = f"""
SELECT origin, via, dest, leg1_date, leg1_carrier, leg1_flight_num, leg2_carrier, leg2_flight_num
FROM {leg_pairs(STORED_FLIGHTS)}
QUALIFY row_number() OVER (PARTITION BY origin, via, dest, leg1_date
                           ORDER BY total_delay, leg1_hhmm, leg1_carrier, leg1_flight_num,
                                    leg2_hhmm, leg2_carrier, leg2_flight_num) = 1"""

WITH_TOTAL_DELAY = f"""
SELECT origin, via, dest, leg1_date, leg1_delay, leg2_delay, total_delay FROM ({best_pairs(STORED_FLIGHTS)})"""

FORMAT_ITINERARY = f"SELECT result_line FROM ({itinerary_lines(STORED_FLIGHTS)})"
