"""DuckDB SQL fragments shared by the reference queries.

The reference queries use the most direct implementation, such as enumerating all flight pairs.
They are intended for validating results on small tables and share no optimizations with the Spark code.
"""

FLIGHT_COLUMNS_SQL = "flight_num, carrier, origin, dest, flight_date, crs_dep_time, dep_delay, arr_delay, cancelled"
NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
HHMM = "CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{1,4}') THEN TRY_CAST(crs_dep_time AS INT) END"

# Landed lines with their nine string fields and a rejection reason (NULL for valid lines).
VALIDATED_LANDED_LINES = f"""(
    SELECT file_id, line_no, line_text, landed_at, len(f)::INT AS field_count,
           floor(epoch_us(landed_at) / 5e6)::BIGINT * 5 AS batch_start,
           f[1] AS flight_num, f[2] AS carrier, f[3] AS origin, f[4] AS dest, f[5] AS flight_date,
           f[6] AS crs_dep_time, f[7] AS dep_delay, f[8] AS arr_delay, f[9] AS cancelled,
           CASE WHEN len(f) < 9 THEN 'short_line'
                WHEN f[7] <> '' AND NOT regexp_full_match(f[7], {NUMBER_PATTERN}) THEN 'bad_dep_delay'
                WHEN f[8] <> '' AND NOT regexp_full_match(f[8], {NUMBER_PATTERN}) THEN 'bad_arr_delay'
                WHEN NOT regexp_full_match(f[9], '[0-9]{{1,9}}') THEN 'bad_flag' END AS reason
    FROM (SELECT *, string_split(line_text, ',') AS f FROM landed_lines))"""


def typed_flights(records: str) -> str:
    """Build SQL that casts string records to typed flights, preserving the raw arrival delay in `delay_text`."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(flight_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND flight_date >= '0001'
             THEN TRY_CAST(flight_date AS DATE) END AS flight_date,
        CASE WHEN regexp_full_match(dep_delay, {NUMBER_PATTERN}) THEN TRY_CAST(dep_delay AS DOUBLE) END AS dep_delay,
        CASE WHEN regexp_full_match(arr_delay, {NUMBER_PATTERN}) THEN TRY_CAST(arr_delay AS DOUBLE) END AS arr_delay,
        TRY_CAST(cancelled AS INT) AS cancelled), arr_delay AS delay_text
    FROM {records})"""


LANDED_FLIGHTS = typed_flights(
    f"(SELECT * FROM {VALIDATED_LANDED_LINES} WHERE reason IS NULL)"
)
STORED_FLIGHTS = "(SELECT *, 0 AS batch_start, printf('%.2f', arr_delay + 0.0) AS delay_text FROM flights)"

LATEST_DELIVERIES = f"""(
    SELECT {FLIGHT_COLUMNS_SQL} FROM flight_reloads WHERE flight_date IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY date_trunc('month', flight_date)))"""

RELOADED_HISTORY = f"""(
    SELECT {FLIGHT_COLUMNS_SQL} FROM flights f
    WHERE NOT EXISTS (SELECT 1 FROM flight_reloads r
                      WHERE date_trunc('month', r.flight_date) = date_trunc('month', f.flight_date))
    UNION ALL SELECT * FROM {LATEST_DELIVERIES})"""


def mean_delays(flights: str, group_cols: str, delay_col: str) -> str:
    """Build SQL that averages `delay_col` over non-cancelled flights, grouped by `group_cols`."""
    return f"""
    SELECT {group_cols}, avg({delay_col}) AS avg_delay FROM {flights}
    WHERE cancelled = 0 AND {delay_col} IS NOT NULL GROUP BY ALL"""


def ranked(
    flights: str,
    group_cols: str,
    item_col: str,
    delay_col: str,
    direction: str = "DESC",
) -> str:
    """Build SQL that ranks `item_col` values by mean delay, partitioned by `group_cols`."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {group_cols} ORDER BY avg_delay {direction}, {item_col})::INT AS rnk
    FROM ({mean_delays(flights, f"{group_cols}, {item_col}", delay_col)})"""


def top_ten(
    flights: str,
    group_cols: str,
    item_col: str,
    delay_col: str,
    direction: str = "DESC",
) -> str:
    """Build SQL that selects the top ten rows per group from `ranked`."""
    return f"SELECT * FROM ({ranked(flights, group_cols, item_col, delay_col, direction)}) WHERE rnk <= 10"


def three_rankings(flights: str, direction: str = "DESC") -> str:
    """Build SQL that unions the three rankings."""
    return f"""
    SELECT 'origin_carrier' AS ranking, origin, NULL AS dest, carrier, avg_delay, rnk
    FROM ({top_ten(flights, "origin", "carrier", "dep_delay", direction)})
    UNION ALL SELECT 'origin_dest', origin, dest, NULL, avg_delay, rnk
    FROM ({top_ten(flights, "origin", "dest", "dep_delay", direction)})
    UNION ALL SELECT 'route_carrier', origin, dest, carrier, avg_delay, rnk
    FROM ({top_ten(flights, "origin, dest", "carrier", "arr_delay", direction)})"""


def legs(flights: str) -> str:
    """Build SQL that selects candidate legs with their numeric departure time and leg number."""
    return f"""(
    SELECT *, CASE WHEN hhmm < 1200 THEN 1 ELSE 2 END AS leg FROM (SELECT *, {HHMM} AS hhmm FROM {flights})
    WHERE year(flight_date) = 2008 AND cancelled = 0 AND arr_delay IS NOT NULL AND hhmm <> 1200)"""


def leg_pairs(
    flights: str, join_condition: str = "b.flight_date = a.flight_date + 2"
) -> str:
    """Build SQL that joins each first leg `a` to every connecting second leg `b`."""
    return f"""(
    SELECT a.batch_start, a.origin, a.dest AS via, b.dest, a.arr_delay + b.arr_delay AS total_delay,
           a.flight_date AS leg1_date, a.crs_dep_time AS leg1_time, a.hhmm AS leg1_hhmm,
           a.arr_delay AS leg1_delay, a.delay_text AS leg1_text,
           a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num,
           b.flight_date AS leg2_date, b.crs_dep_time AS leg2_time, b.hhmm AS leg2_hhmm,
           b.arr_delay AS leg2_delay, b.delay_text AS leg2_text,
           b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num
    FROM {legs(flights)} a JOIN {legs(flights)} b
      ON a.leg = 1 AND b.leg = 2 AND a.dest = b.origin AND a.batch_start = b.batch_start AND {join_condition})"""


def best_pairs(flights: str) -> str:
    """Build SQL that selects the leg pair with the lowest total delay per batch and trip."""
    return f"""
    SELECT batch_start, origin, via, dest, leg1_date, leg1_time, leg1_delay,
           leg2_date, leg2_time, leg2_delay, total_delay
    FROM {leg_pairs(flights)}
    QUALIFY row_number() OVER (PARTITION BY batch_start, origin, via, dest, leg1_date
                               ORDER BY total_delay, leg1_hhmm, leg2_hhmm, leg1_time, leg2_time) = 1"""


def ranking_lines(flights: str, group_cols: str, item_col: str, delay_col: str) -> str:
    """Build SQL that formats each batch's ranking as text.

    Nonzero means with an absolute value below 0.001 use scientific notation, such as `5.0E-4`.
    """
    return f"""
    SELECT batch_start,
           concat_ws('-', {group_cols}) || ',' || string_agg({item_col} || ':' || mean, ' ' ORDER BY rnk) AS result_line
    FROM (SELECT *, ltrim(replace(split_part(avg_delay::VARCHAR, 'e', 1), '.', ''), '-0') AS digits,
                 CASE WHEN avg_delay = 0 OR abs(avg_delay) >= 0.001 THEN avg_delay::VARCHAR
                      ELSE if(avg_delay < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                           || 'E' || floor(log10(abs(avg_delay)))::INT END AS mean
          FROM ({top_ten(flights, f"batch_start, {group_cols}", item_col, delay_col)}))
    GROUP BY batch_start, {group_cols}"""


def itinerary_lines(flights: str) -> str:
    """Build SQL that formats each batch's best itineraries as text."""
    return f"""
    SELECT batch_start, concat_ws('-', origin, via, dest, leg1_date) || ','
           || concat_ws(' ', leg1_time, leg1_text, leg2_date, leg2_time, leg2_text) AS result_line
    FROM {leg_pairs(flights)}
    QUALIFY row_number() OVER (PARTITION BY batch_start, origin, via, dest, leg1_date
                               ORDER BY total_delay, leg1_hhmm, leg2_hhmm, result_line) = 1"""


def report_lines(flights: str) -> str:
    """Build SQL that unions the per-batch lines of all four reports."""
    return f"""(
    SELECT 'g2q1' AS output_name, * FROM ({ranking_lines(flights, "origin", "carrier", "dep_delay")})
    UNION ALL SELECT 'g2q2', * FROM ({ranking_lines(flights, "origin", "dest", "dep_delay")})
    UNION ALL SELECT 'g2q3', * FROM ({ranking_lines(flights, "origin, dest", "carrier", "arr_delay")})
    UNION ALL SELECT 'g3q2', * FROM ({itinerary_lines(flights)}))"""


def csv_fields(line_col: str) -> str:
    """Build a SQL expression that parses a raw CSV line into a list of fields."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"?(.*)'"""
    return f"""CASE WHEN {line_col} = '' THEN [] ELSE list_transform(
        regexp_extract_all(',' || regexp_replace({line_col}, ',$', ''), ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
        lambda t: CASE WHEN starts_with(t, '"')
                       THEN replace(regexp_extract(t, {quoted_pattern}, 1), '""', '"') || regexp_extract(t, {quoted_pattern}, 2)
                       ELSE t END) END"""


# Raw lines with the parsed header fields in `h` and data fields in `f`.
RAW_FIELDS = f"(SELECT *, {csv_fields('header_line')} AS h, {csv_fields('line_text')} AS f FROM raw_lines)"

REQUIRED_NAMES = """['FlightNum', 'UniqueCarrier', 'Origin', 'Dest', 'FlightDate', 'CRSDepTime',
                     'DepDelay', 'ArrDelay', 'Cancelled']"""

# Raw lines with their nine required fields and a rejection reason (NULL for valid lines).
VALIDATED_RAW_LINES = f"""(
    SELECT *, len(h)::INT AS header_fields, len(f)::INT AS line_fields,
           f[list_position(h, 'FlightNum')] AS flight_num, f[list_position(h, 'UniqueCarrier')] AS carrier,
           f[list_position(h, 'Origin')] AS origin, f[list_position(h, 'Dest')] AS dest,
           f[list_position(h, 'FlightDate')] AS flight_date, f[list_position(h, 'CRSDepTime')] AS crs_dep_time,
           f[list_position(h, 'DepDelay')] AS dep_delay, f[list_position(h, 'ArrDelay')] AS arr_delay,
           f[list_position(h, 'Cancelled')] AS raw_flag,
           CASE WHEN regexp_full_match(raw_flag, {NUMBER_PATTERN})
                THEN (TRY_CAST(raw_flag AS DOUBLE) = 1)::INT END AS cancelled,
           CASE WHEN NOT list_has_all(h, {REQUIRED_NAMES}) THEN 'missing_column'
                WHEN len(h) <> len(f) THEN 'field_count'
                WHEN cancelled IS NULL THEN 'bad_flag' END AS reason
    FROM {RAW_FIELDS})"""
