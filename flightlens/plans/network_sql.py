"""DuckDB reference SQL for the network queries that have exact results."""

from flightlens.plans.shared_sql import legs

BEST_MULTI_LEG_TOURS = f"""
WITH RECURSIVE offers AS {legs("flights")},
tours AS (
    SELECT origin, flight_date AS start_date, 1 AS legs, arr_delay AS total_delay, [dest] AS visited
    FROM offers WHERE leg = 1
    UNION ALL
    SELECT t.origin, start_date, legs + 1, total_delay + arr_delay, list_append(visited, dest)
    FROM tours t JOIN offers o ON o.origin = visited[-1] AND flight_date = start_date + 2 * legs
    WHERE leg = 2 AND legs < 6
    QUALIFY row_number() OVER (PARTITION BY t.origin, start_date, dest ORDER BY total_delay + arr_delay, visited) = 1)
SELECT origin, start_date, legs, total_delay, array_to_string(visited, '>') AS stops FROM tours WHERE legs > 1
QUALIFY row_number() OVER (PARTITION BY origin, start_date, legs ORDER BY total_delay, visited) = 1"""

EARLIEST_REACH = """
WITH RECURSIVE services AS (
    SELECT DISTINCT origin, dest, flight_date FROM flights WHERE cancelled = 0 AND year(flight_date) = 2008),
reached (origin, dest, arrival_date) USING KEY (origin, dest) AS (
    SELECT origin, dest, min(flight_date) FROM services GROUP BY ALL
    UNION ALL
    SELECT onward.*
    FROM (SELECT r.origin, s.dest, min(flight_date) AS day
          FROM reached r JOIN services s ON s.origin = r.dest AND flight_date >= arrival_date + 2
          GROUP BY ALL) onward
    LEFT JOIN recurring.reached known USING (origin, dest)
    WHERE known.arrival_date IS NULL OR day < known.arrival_date)
SELECT * FROM reached WHERE origin <> dest"""

FEWEST_LEGS = """
WITH RECURSIVE routes AS (SELECT DISTINCT carrier, origin, dest FROM flights WHERE cancelled = 0),
reached (carrier, origin, dest, legs) USING KEY (carrier, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT * FROM (SELECT DISTINCT r.carrier, r.origin, s.dest, legs + 1
                   FROM reached r JOIN routes s ON s.carrier = r.carrier AND s.origin = r.dest) onward
    ANTI JOIN recurring.reached known USING (carrier, origin, dest))
SELECT * FROM reached WHERE origin <> dest"""

CARRIER_NETWORK_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, year(flight_date)::INT AS flight_year,
           unnest([origin, dest]) AS airport, unnest([dest, origin]) AS other
    FROM flights WHERE cancelled = 0 AND origin <> dest AND flight_date IS NOT NULL),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.carrier, c.flight_year, c.airport, l.other
    FROM connected c JOIN links l ON l.carrier = c.carrier AND l.flight_year = c.flight_year AND l.airport = c.other)
SELECT carrier, flight_year, airport, min(other) AS component, count(*) AS component_size FROM connected GROUP BY ALL"""
