"""DuckDB reference SQL for the ingest queries. Archive queries are omitted because SQL cannot unzip files."""

from flightlens.plans.shared_sql import (
    VALIDATED_LANDED_LINES,
    VALIDATED_RAW_LINES,
    LANDED_FLIGHTS,
    FLIGHT_COLUMNS_SQL,
    NUMBER_PATTERN,
    RAW_FIELDS,
    REQUIRED_NAMES,
)

CHECK_REQUIRED_COLUMNS = f"""
SELECT file_id, missing_column, count(*) AS lines_affected
FROM (SELECT file_id, h, unnest({REQUIRED_NAMES}) AS missing_column FROM {RAW_FIELDS})
WHERE NOT list_contains(h, missing_column) GROUP BY ALL"""

HEADER_LAYOUT_DRIFT = f"""
SELECT header_line, column_name, (list_position(h, column_name) - 1)::INT AS column_index,
       len(h)::INT AS header_fields, count(DISTINCT file_id) AS files, count(*) AS data_lines,
       min(file_year * 100 + file_month) AS first_month, max(file_year * 100 + file_month) AS last_month
FROM (SELECT *, unnest({REQUIRED_NAMES}) AS column_name FROM {RAW_FIELDS}) GROUP BY ALL"""

PROFILE_RAW_COLUMNS = f"""
SELECT file_year, column_name, count(*) AS value_count, count(*) FILTER (v = '') AS empty_count,
       count(*) FILTER (regexp_full_match(v, {NUMBER_PATTERN})) AS number_count,
       count(DISTINCT nullif(v, '')) AS distinct_count, max(length(v))::INT AS max_length
FROM (SELECT file_year, column_name, f[list_position(h, column_name)] AS v
      FROM (SELECT *, unnest(list_distinct(h)) AS column_name FROM {RAW_FIELDS} WHERE len(h) = len(f)))
GROUP BY ALL"""

QUARANTINE_RAW_LINES = f"""
SELECT file_id, line_no, reason, header_fields, line_fields, line_text
FROM {VALIDATED_RAW_LINES} WHERE reason IS NOT NULL"""

CLEAN_RAW_FILES_STRICT = f"""
SELECT file_id, line_no, {FLIGHT_COLUMNS_SQL} FROM {VALIDATED_RAW_LINES} QUALIFY count(reason) OVER (PARTITION BY file_id) = 0"""

READ_FLIGHTS = f"SELECT file_id, line_no, {FLIGHT_COLUMNS_SQL} FROM {LANDED_FLIGHTS}"

QUARANTINE_LANDED_LINES = f"""
SELECT file_id, line_no, reason, field_count, line_text FROM {VALIDATED_LANDED_LINES} WHERE reason IS NOT NULL"""
