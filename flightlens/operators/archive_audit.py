"""Archive-level validation, and audit tables covering every archive, line and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    last_day,
    lit,
    make_date,
    sha2,
    when,
)

from flightlens.functions.values import parse_date
from flightlens.operators.cleaning import (
    filter_accepted,
    lacks_required_column,
    parse_header,
    validate_lines,
)
from flightlens.operators.combining import lookup_join
from flightlens.operators.grouping import best_per_group
from flightlens.schema import FILE_MONTH
from flightlens.sources.archives import ARCHIVE_COLUMNS, inflate_archives, split_blocks
from flightlens.sources.manifest import is_in_manifest
from flightlens.workspace import checkpoint

LINE_COUNT_COLUMNS = ("data_lines", "bad_field_count", "bad_flag", "clean_rows")


def validate_archives(archives: DataFrame) -> DataFrame:
    """Decompress and validate archives, returning the `validate_lines` output with each archive's `status`.

    The status is `ok`, `corrupt`, `no_member`, `bad_name` or `bad_header`. An archive that is not `ok` or has no
    data lines yields one placeholder row with a null `line_no` and the reason `no_lines`, so it still appears in
    audits. Only rejected lines keep their `line_text`.
    """
    blocks = parse_header(inflate_archives(archives))
    blocks = blocks.withColumn(
        "status", when(lacks_required_column(), "bad_header").otherwise(col("status"))
    )
    is_valid = col("status") == "ok"
    is_first_block = coalesce("first_line_no", lit(0)) == 0
    blocks = blocks.filter(is_valid | is_first_block).withColumn(
        "text", when(is_valid, col("text"))
    )
    return validate_lines(split_blocks(blocks)).withColumns(
        {
            "reason": when(col("line_no").isNull(), "no_lines").otherwise(
                col("reason")
            ),
            "line_text": when(col("reason").isNotNull(), col("line_text")),
        }
    )


def select_quarantine_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine: rejected lines, plus one row with a null `line_no` per rejected archive."""
    is_archive_rejected = col("status") != "ok"
    return validated_lines.filter(
        is_archive_rejected | (col("reason") != "no_lines")
    ).select(
        *ARCHIVE_COLUMNS,
        "line_no",
        when(is_archive_rejected, col("status"))
        .otherwise(col("reason"))
        .alias("reason"),
        when(~is_archive_rejected, col("header_fields")).alias("header_fields"),
        when(~is_archive_rejected, col("line_fields")).alias("line_fields"),
        "line_text",
    )


def count_lines_by_archive(validated_lines: DataFrame) -> DataFrame:
    """Return each validated archive's `status` and line counts: total, per rejection reason, and clean."""
    return validated_lines.groupBy("archive_id", *FILE_MONTH, "status").agg(
        count("line_no").alias("data_lines"),
        count_if(col("reason") == "field_count").alias("bad_field_count"),
        count_if(col("reason") == "bad_flag").alias("bad_flag"),
        count_if(col("reason").isNull()).alias("clean_rows"),
    )


def audit_archives(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every archive's status and line counts. Archives not in the manifest are `skipped`, not opened."""
    in_manifest = is_in_manifest(manifest).eqNullSafe(True)
    line_counts = count_lines_by_archive(
        validate_archives(archives.filter(in_manifest))
    )
    skipped = archives.filter(~in_manifest).select(
        "archive_id",
        lit("skipped").alias("status"),
        *(lit(0).alias(name) for name in LINE_COUNT_COLUMNS),
    )
    return line_counts.select("archive_id", "status", *LINE_COUNT_COLUMNS).unionByName(
        skipped
    )


def count_rows_by_month(validated_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count archives and clean rows per manifest month, and mark each month `ok`, `missing` or `corrupt`."""
    count_cols = ["archives", "usable_archives", "clean_rows"]
    received = (
        count_lines_by_archive(validated_lines)
        .groupBy(*FILE_MONTH)
        .agg(
            count("*").alias("archives"),
            count_if(col("status") == "ok").alias("usable_archives"),
            F.sum("clean_rows").alias("clean_rows"),
        )
    )
    months = (
        manifest.select(*FILE_MONTH)
        .distinct()
        .join(received, list(FILE_MONTH), "left")
        .fillna(0, count_cols)
    )
    status = when(col("archives") == 0, "missing").when(
        col("usable_archives") == 0, "corrupt"
    )
    return months.withColumn("status", status.otherwise("ok"))


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Find archives byte-identical to an earlier one (`copy_of`). Cleaning does not deduplicate their flights."""
    digests = archives.filter(col("zip_bytes").isNotNull()).select(
        *ARCHIVE_COLUMNS, "modified_at", sha2("zip_bytes", 256).alias("digest")
    )
    digests = checkpoint(digests)
    originals = best_per_group(digests, ["digest"], ["modified_at", "archive_id"])
    matched = lookup_join(
        digests,
        originals.select("digest", col("archive_id").alias("copy_of")),
        ["digest"],
    )
    return matched.filter(col("archive_id") != col("copy_of")).select(
        *ARCHIVE_COLUMNS, "copy_of"
    )


def count_month_mismatches(validated_lines: DataFrame) -> DataFrame:
    """Count each reporting month's clean rows that are dated before it, dated after it, or undated.

    The clean table is partitioned by reporting month, so choosing a partition by flight date misses these rows.
    """
    flight_date = col("flight_date")
    month_start = make_date(*FILE_MONTH, lit(1))
    clean_rows = filter_accepted(validated_lines).withColumn(
        "flight_date", parse_date(flight_date)
    )
    return clean_rows.groupBy(*FILE_MONTH).agg(
        count("*").alias("clean_rows"),
        count_if(flight_date < month_start).alias("earlier_rows"),
        count_if(flight_date > last_day(month_start)).alias("later_rows"),
        count_if(flight_date.isNull()).alias("undated_rows"),
    )
