"""Queries that expose the intermediate result of a pipeline step, for tracing dropped rows and metric lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode

from flightlens.functions import values
from flightlens.functions.formats import route_key
from flightlens.jobs.archives import store_clean
from flightlens.operators import clean_lines, cleaning, filters, itineraries, rankings
from flightlens.operators.archive_audit import validate_archives
from flightlens.operators.combining import union_labelled
from flightlens.schema import FILE_MONTH, FLIGHT_COLUMNS
from flightlens.sources import archives, manifest
from flightlens.sources.tables import read_table
from flightlens.workspace import new_output_path

_PLACE = ("file_id", "line_no")
_LEG = ("leg", "origin", "dest", "flight_date", "crs_dep_time", "arr_delay")


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_parsed_header(read_table(spark, data_dir, "raw_lines"))


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.eligible_legs(read_table(spark, data_dir, "flights"))


def select_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives whose month is in the default manifest."""
    selected = manifest.select_months(
        read_table(spark, data_dir, "monthly_archives"), manifest.build_manifest(spark)
    )
    return selected.select(*archives.ARCHIVE_COLUMNS)


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of every readable archive, regardless of the manifest."""
    return archives.read_zipped_csv(read_table(spark, data_dir, "monthly_archives"))


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines and explode them into one row per field."""
    parsed = cleaning.parse_csv_lines(read_table(spark, data_dir, "raw_lines"))
    return parsed.select(*_PLACE, posexplode("fields").alias("column_index", "value"))


def select_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine flight fields from each raw line by header name, before validation."""
    parsed = cleaning.parse_csv_lines(_raw_lines(spark, data_dir))
    return cleaning.select_by_header(parsed).select(*_PLACE, *FLIGHT_COLUMNS)


def check_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines whose field count does not match their header."""
    parsed = cleaning.parse_csv_lines(_raw_lines(spark, data_dir))
    return cleaning.find_field_count_mismatches(parsed).select(
        *_PLACE, "header_fields", "line_fields"
    )


def normalize_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cancelled flag with its line count and normalized value."""
    grouped = select_by_header(spark, data_dir).groupBy(
        col("cancelled").alias("raw_flag")
    )
    flag_counts = grouped.agg(count("*").alias("line_count"))
    return flag_counts.withColumn(
        "cancelled", values.normalize_cancelled(col("raw_flag"))
    )


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines from zipped and unzipped sources across all months and header layouts."""
    validated = {
        "zipped": validate_archives(read_table(spark, data_dir, "monthly_archives")),
        "unzipped": cleaning.validate_lines(_raw_lines(spark, data_dir)),
    }
    clean = {
        name: cleaning.filter_accepted(df).select(*FILE_MONTH, *FLIGHT_COLUMNS)
        for name, df in validated.items()
    }
    return union_labelled(clean, "delivery")


def append_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid raw lines to the clean table, partitioned by month."""
    return store_clean(
        cleaning.validate_lines(_raw_lines(spark, data_dir)),
        new_output_path(spark),
        source="file_id",
    )


def cast_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid raw lines to the flight schema."""
    clean = cleaning.filter_accepted(
        cleaning.validate_lines(_raw_lines(spark, data_dir))
    )
    return clean_lines.cast_flights(clean).select(*_PLACE, *FLIGHT_COLUMNS)


def format_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each flight as a clean line."""
    return clean_lines.format_clean(read_table(spark, data_dir, "flights"))


def filter_delay_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with a non-null departure delay."""
    return filters.filter_delay_present(
        read_table(spark, data_dir, "flights"), "dep_delay"
    )


def filter_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that were not cancelled."""
    return filters.filter_not_cancelled(read_table(spark, data_dir, "flights"))


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights in the year set by the default itinerary rules."""
    return filters.filter_year(
        read_table(spark, data_dir, "flights"), itineraries.DEFAULT_RULES.year
    )


def project_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows and columns of the carriers-by-origin ranking."""
    ranking = rankings.CARRIERS_BY_ORIGIN
    return filters.project_flights(
        read_table(spark, data_dir, "flights"), ranking.codes, ranking.delay
    )


def avg_delay_by_origin_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per origin and carrier."""
    return rankings.mean_delays(
        read_table(spark, data_dir, "flights"), rankings.CARRIERS_BY_ORIGIN
    )


def avg_delay_by_origin_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per origin and destination."""
    return rankings.mean_delays(
        read_table(spark, data_dir, "flights"), rankings.DESTINATIONS_BY_ORIGIN
    )


def avg_delay_by_route_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per route and carrier."""
    return rankings.mean_delays(
        read_table(spark, data_dir, "flights"), rankings.CARRIERS_BY_ROUTE
    )


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all three rankings, ranked by descending delay, without publishing them."""
    return rankings.all_rankings(
        rankings.delay_totals(read_table(spark, data_dir, "flights"))
    )


def with_route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct route with the route key used in reports."""
    routes = read_table(spark, data_dir, "flights").select("origin", "dest").distinct()
    return routes.withColumn("route_key", route_key("origin", "dest"))


def format_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the carriers-by-route ranking as report lines, without publishing them."""
    ranking = rankings.CARRIERS_BY_ROUTE
    return rankings.format_ranking(
        rankings.rank_flights(read_table(spark, data_dir, "flights"), ranking), ranking
    )


def split_by_departure_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flights as first or second legs by scheduled departure time."""
    legs = itineraries.split_by_departure_time(read_table(spark, data_dir, "flights"))
    return legs.select(*FLIGHT_COLUMNS, "leg")


def with_connection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date of the connecting flight to each eligible leg."""
    return itineraries.with_connection_date(_legs(spark, data_dir)).select(
        *_LEG, "connection_date"
    )


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least delayed flight per leg, route and day."""
    return itineraries.best_legs(_legs(spark, data_dir)).select(*_LEG)


def connect_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the best legs into connections, including each leg's carrier and flight number."""
    legs = itineraries.best_legs_by(_legs(spark, data_dir), ["carrier", "flight_num"])
    return itineraries.connect_legs(legs).select(
        *itineraries.TRIP_KEYS,
        "leg1_carrier",
        "leg1_flight_num",
        "leg2_carrier",
        "leg2_flight_num"
    )


def with_total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-leg and total arrival delays of each best itinerary."""
    best = itineraries.best_itineraries(read_table(spark, data_dir, "flights"))
    return best.select(
        *itineraries.TRIP_KEYS, "leg1_delay", "leg2_delay", "total_delay"
    )


def format_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the best itineraries as report lines, without publishing them."""
    return itineraries.format_itinerary(
        itineraries.best_itineraries(read_table(spark, data_dir, "flights"))
    )
