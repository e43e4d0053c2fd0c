"""DuckDB reference SQL for the ranking queries."""

from flightlens.plans.shared_sql import (
    RELOADED_HISTORY,
    STORED_FLIGHTS,
    ranked,
    report_lines,
    three_rankings,
    top_ten,
)

TOP_CARRIERS_BY_ORIGIN = top_ten("flights", "origin", "carrier", "dep_delay")

TOP_DESTINATIONS_BY_ORIGIN = top_ten("flights", "origin", "dest", "dep_delay")

TOP_CARRIERS_BY_ROUTE = top_ten("flights", "origin, dest", "carrier", "arr_delay")

HISTORY_REPORT_LINES = (
    f"SELECT output_name, result_line FROM {report_lines(STORED_FLIGHTS)}"
)

MOST_PUNCTUAL_RANKINGS = three_rankings("flights", "ASC")

MEAN_DELAY_TABLES = """
WITH flown AS (SELECT * FROM flights WHERE cancelled = 0)
SELECT summary, origin, dest, carrier,
       count(*) AS flight_count, avg(delay) AS avg_delay, stddev_samp(delay) AS stddev_delay
FROM (SELECT 'origin_carrier' AS summary, origin, NULL AS dest, carrier, dep_delay AS delay FROM flown
      UNION ALL SELECT 'origin_dest', origin, dest, NULL, dep_delay FROM flown
      UNION ALL SELECT 'route_carrier', origin, dest, carrier, arr_delay FROM flown)
WHERE delay IS NOT NULL GROUP BY ALL"""

REFRESH_RANKINGS = f"""
SELECT now.*, before.rnk AS previous_rnk
FROM ({top_ten(RELOADED_HISTORY, "origin, dest", "carrier", "arr_delay")}) now
LEFT JOIN ({ranked("flights", "origin, dest", "carrier", "arr_delay")}) before USING (origin, dest, carrier)"""
