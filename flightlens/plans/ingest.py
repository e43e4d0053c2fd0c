"""Queries that extract, validate and load source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.jobs import archives, loading
from flightlens.jobs.publishing import PublishedMonths
from flightlens.operators import archive_audit, layouts
from flightlens.sources.manifest import select_months
from flightlens.sources.tables import read_table
from flightlens.workspace import new_output_path

NEWLY_LISTED_YEAR = 2008


def _archives_and_manifest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "monthly_archives"), read_table(
        spark, data_dir, "month_manifest"
    )


def clean_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archives in the manifest, write their flights by month and publish them as gzipped text."""
    return archives.clean_archives(
        *_archives_and_manifest(spark, data_dir), new_output_path(spark)
    )


def publish_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish manifest months before 2008, add the rest incrementally, and return each line with its run number."""
    archives_df, manifest_df = _archives_and_manifest(spark, data_dir)
    published_months = PublishedMonths(spark, new_output_path(spark))
    published_months.publish(
        archives_df, manifest_df.filter(col("file_year") < NEWLY_LISTED_YEAR), run_no=1
    )
    published_months.publish(archives_df, manifest_df, run_no=2)
    return published_months.read()


def extract_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives in the manifest into a table of unvalidated lines, each with its file's header."""
    return archives.extract_archive_lines(
        *_archives_and_manifest(spark, data_dir), new_output_path(spark)
    )


def archives_to_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the archives in the manifest, then publish the three delay rankings."""
    return archives.archives_to_rankings(
        *_archives_and_manifest(spark, data_dir), new_output_path(spark)
    )


def archives_to_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best itineraries directly from the archives in the manifest, including across month boundaries."""
    return archives.archives_to_itineraries(
        *_archives_and_manifest(spark, data_dir), new_output_path(spark)
    )


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive can be loaded, with its valid and invalid line counts."""
    return archive_audit.audit_archives(*_archives_and_manifest(spark, data_dir))


def count_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows per expected month and flag missing or corrupt months."""
    archives_df, manifest_df = _archives_and_manifest(spark, data_dir)
    validated_df = archive_audit.validate_archives(
        select_months(archives_df, manifest_df)
    )
    return archive_audit.count_rows_by_month(validated_df, manifest_df)


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives in the manifest that duplicate an earlier one, causing flights to be double-counted."""
    return archive_audit.find_duplicate_archives(
        select_months(*_archives_and_manifest(spark, data_dir))
    )


def misfiled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows per manifest month whose flight date is missing or falls in another month."""
    validated_df = archive_audit.validate_archives(
        select_months(*_archives_and_manifest(spark, data_dir))
    )
    return archive_audit.count_month_mismatches(validated_df)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each raw file."""
    return layouts.check_required_columns(read_table(spark, data_dir, "raw_lines"))


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in raw file headers, with the positions of the required columns in each layout."""
    return layouts.header_layout_drift(read_table(spark, data_dir, "raw_lines"))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw files by year, including columns dropped during cleaning."""
    return layouts.profile_raw_columns(read_table(spark, data_dir, "raw_lines"))


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that fail validation, with their source location and rejection reason."""
    return loading.quarantine_raw_lines(
        read_table(spark, data_dir, "raw_lines"), new_output_path(spark)
    )


def clean_raw_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only raw files in which every line passes validation, and report the rejected files."""
    return loading.clean_raw_files_strict(
        read_table(spark, data_dir, "raw_lines"), new_output_path(spark)
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed landed lines into a typed table and quarantine malformed lines."""
    return loading.load_flights(
        read_table(spark, data_dir, "landed_lines"), new_output_path(spark)
    )


def quarantine_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed landed lines, with their source location and rejection reason."""
    return loading.quarantine_landed_lines(
        read_table(spark, data_dir, "landed_lines"), new_output_path(spark)
    )
