"""Jobs that process the zip archives for the months listed in a manifest."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from flightlens.jobs.quarantine import quarantine
from flightlens.jobs.reports import publish_all_rankings
from flightlens.operators.archive_audit import (
    validate_archives,
    count_rows_by_month,
    select_quarantine_rows,
)
from flightlens.operators.clean_lines import (
    cast_flights,
    clean_line,
    has_embedded_comma,
)
from flightlens.operators.cleaning import filter_accepted
from flightlens.operators.combining import replace_by_key
from flightlens.operators.itineraries import DEFAULT_RULES, TripRules, best_itineraries
from flightlens.schema import FILE_MONTH, FLIGHT_COLUMNS, TEXT_FLIGHT_SCHEMA
from flightlens.sources.archives import (
    ARCHIVE_COLUMNS,
    inflate_archives,
    select_archives_in_scope,
    split_blocks,
)
from flightlens.sources.arrangements import as_they_lie, rebalanced
from flightlens.sources.manifest import select_months
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import staged, write_table
from flightlens.workspace import run_concurrently

_MONTH_SCHEMA = "file_year int, file_month int"
_LINES_SCHEMA = f"archive_id bigint, {_MONTH_SCHEMA}, header_line string, line_no bigint, line_text string"


@contextmanager
def _validate_and_quarantine(
    archives: DataFrame, manifest: DataFrame, output: str, strict: bool
) -> Iterator[DataFrame]:
    """Extract and validate the manifest's archives once, quarantining failures before any results are written."""
    with staged(
        validate_archives(select_archives_in_scope(archives, manifest)),
        output,
        "reason",
    ) as validated:
        quarantine(select_quarantine_rows(validated), output, strict)
        yield validated


def _filter_matching_months(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return select_months(df, reference_df.select(*FILE_MONTH))


def store_clean(
    validated: DataFrame, output: str, append: bool = False, source: str = "archive_id"
) -> DataFrame:
    """Write accepted lines and their `source` file ID to the `clean` table, and return the table without that ID.

    Overwrites the affected month partitions. With `append`, replaces only existing rows from the same source files.
    """
    schema = f"{_MONTH_SCHEMA}, {TEXT_FLIGHT_SCHEMA}, {source} bigint"
    table = PartitionedTable(
        validated.sparkSession, f"{output}/clean", schema, FILE_MONTH
    )
    accepted_rows = filter_accepted(validated).select(
        *FILE_MONTH, *FLIGHT_COLUMNS, source
    )
    if append:
        table.merge(
            accepted_rows,
            lambda existing, updates: replace_by_key(
                _filter_matching_months(existing, updates), updates, [source]
            ),
        )
    else:
        table.recover()
        table.overwrite(accepted_rows)
    return table.read().drop(source)


def publish_clean(clean: DataFrame, output: str) -> None:
    """Write rows to `published` as gzipped clean lines, overwriting only the affected month partitions.

    Rows with an embedded comma are excluded, because their lines would be parsed as different flights.
    """
    schema = f"{_MONTH_SCHEMA}, line_text string"
    table = PartitionedTable(
        clean.sparkSession, f"{output}/published", schema, FILE_MONTH, "text", "gzip"
    )
    table.overwrite(
        clean.filter(~has_embedded_comma()).withColumn("line_text", clean_line())
    )


def _build_month_report(
    validated: DataFrame, stored_rows: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Extend `count_rows_by_month` with the `kept_rows` and `unpublished_rows` counts for each month."""
    by_month = select_months(stored_rows, manifest).groupBy(*FILE_MONTH)
    counts = by_month.agg(
        count("*").alias("kept_rows"),
        count_if(has_embedded_comma()).alias("unpublished_rows"),
    )
    report = count_rows_by_month(validated, manifest).join(
        counts, list(FILE_MONTH), "left"
    )
    return report.fillna(0, counts.columns[2:]).withColumn(
        "kept_rows", col("kept_rows") - col("clean_rows")
    )


def clean_archives(
    archives: DataFrame,
    manifest: DataFrame,
    output: str,
    strict: bool = False,
    append: bool = False,
) -> DataFrame:
    """Build and return the validated nine-field dataset from archives. The job is idempotent.

    Writes the following under `output`:

    - `clean`: rows partitioned by reporting month. A run overwrites only the months it has rows for. With `append`,
      intended for an additional feed of the same months, it replaces only the rows of archives it has rows for.
    - `published`: the same months as gzipped clean lines.
    - `quarantine`: this run's rejected archives and lines. With `strict`, any rejection fails the run.
    - `months`: for each manifest month, counts of this run's archives and clean rows, rows retained from earlier
      runs (`kept_rows`), and rows that cannot be serialized as clean lines (`unpublished_rows`).
    """
    with _validate_and_quarantine(archives, manifest, output, strict) as validated:

        def store_and_report() -> DataFrame:
            table = store_clean(validated, output, append)
            write_table(
                _build_month_report(validated, table, manifest), f"{output}/months"
            )
            return table

        if append:
            stored_rows = store_and_report()
            publish_clean(
                _filter_matching_months(stored_rows, filter_accepted(validated)), output
            )
        else:
            publish = partial(publish_clean, filter_accepted(validated), output)
            stored_rows, _ = run_concurrently(
                archives.sparkSession, store_and_report, publish
            )
    return stored_rows


def archives_to_rankings(
    archives: DataFrame, manifest: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Load archives into `clean` and `quarantine`, then publish and return the rankings of the accepted flights."""
    with _validate_and_quarantine(archives, manifest, output, strict) as validated:
        _, rankings = run_concurrently(
            archives.sparkSession,
            lambda: store_clean(validated, output),
            lambda: publish_all_rankings(
                cast_flights(filter_accepted(validated)), output
            ),
        )
    return rankings


def archives_to_itineraries(
    archives: DataFrame,
    manifest: DataFrame,
    output: str,
    strict: bool = False,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the best itineraries across all archives to `itineraries` and rejected input to `quarantine`."""
    with _validate_and_quarantine(archives, manifest, output, strict) as validated:
        return write_table(
            best_itineraries(cast_flights(filter_accepted(validated)), rules),
            f"{output}/itineraries",
        )


def extract_archive_lines(
    archives: DataFrame, manifest: DataFrame, output: str
) -> DataFrame:
    """Extract unvalidated lines into the `lines` table, partitioned by month. List failed archives in `unreadable`."""
    table = PartitionedTable(
        archives.sparkSession, f"{output}/lines", _LINES_SCHEMA, FILE_MONTH
    )
    with staged(
        inflate_archives(select_archives_in_scope(archives, manifest)), output, "status"
    ) as blocks:
        unreadable = blocks.filter(col("status") != "ok").select(
            *ARCHIVE_COLUMNS, "status"
        )
        # Rebalance before splitting so each header is shuffled once per block instead of once per line.
        by_month = rebalanced(blocks.filter(col("text").isNotNull()), FILE_MONTH)
        run_concurrently(
            archives.sparkSession,
            lambda: write_table(unreadable, f"{output}/unreadable"),
            lambda: table.overwrite(split_blocks(by_month), as_they_lie),
        )
    return table.read()
