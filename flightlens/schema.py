"""Column definitions and schemas for flight records and related tables."""

# Maps header names in the raw monthly files to flight columns, in clean-line field order.
REQUIRED_COLUMNS = {
    "FlightNum": "flight_num",
    "UniqueCarrier": "carrier",
    "Origin": "origin",
    "Dest": "dest",
    "FlightDate": "flight_date",
    "CRSDepTime": "crs_dep_time",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
    "Cancelled": "cancelled",
}
FLIGHT_COLUMNS = tuple(REQUIRED_COLUMNS.values())
DELAY_COLUMNS = ("dep_delay", "arr_delay")

# Natural key: records that match on these columns describe the same flight.
FLIGHT_KEY = ("flight_date", "carrier", "flight_num", "origin", "dest")

# Reporting month of a raw file or archive, independent of the flight dates it contains.
FILE_MONTH = ("file_year", "file_month")

# Minimum delay (inclusive) for a flight to count as late.
LATE_MINUTES = 15

FLIGHT_SCHEMA = (
    "flight_num string, carrier string, origin string, dest string, flight_date date, "
    "crs_dep_time string, dep_delay double, arr_delay double, cancelled int"
)

# Output schema of the cleaning step: every column except `cancelled` still holds the raw string.
TEXT_FLIGHT_SCHEMA = (
    "flight_num string, carrier string, origin string, dest string, flight_date string, "
    "crs_dep_time string, dep_delay string, arr_delay string, cancelled int"
)

ITINERARY_SCHEMA = (
    "origin string, via string, dest string, leg1_date date, leg1_time string, leg1_delay double, "
    "leg2_date date, leg2_time string, leg2_delay double, total_delay double"
)

TABLE_SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "flight_reloads": f"revision int, {FLIGHT_SCHEMA}",
    "landed_lines": "file_id bigint, landed_at timestamp, line_no bigint, line_text string",
    "monthly_archives": (
        "archive_id bigint, file_path string, file_year int, file_month int, modified_at timestamp, "
        "zip_bytes binary"
    ),
    "raw_lines": (
        "file_id bigint, file_year int, file_month int, header_line string, line_no bigint, line_text string"
    ),
    "month_manifest": "file_year int, file_month int",
    "trip_requests": (
        "request_id bigint, requested_at timestamp, origin string, via string, dest string, start_date date"
    ),
}
