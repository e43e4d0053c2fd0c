"""Airline on-time analytics on Spark. Every job takes an input path and an output path.

An input path ending in `.parquet` is read as a table; any other is read as a directory of source files.
"""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.jobs import archives, history, loading, reports
from flightlens.jobs.publishing import PublishedMonths
from flightlens.jobs.quarantine import RejectedInput
from flightlens.jobs.route_rankings import RouteRankings
from flightlens.operators.clean_lines import validate_clean_lines, cast_valid_flights
from flightlens.operators.itineraries import DEFAULT_RULES, TripRules
from flightlens.operators.rankings import RANKINGS, TOP_K
from flightlens.plans.catalog import named_queries
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.session import build_session
from flightlens.sources import manifest
from flightlens.sources.archives import read_archives
from flightlens.sources.landing import read_landed_lines
from flightlens.sources.raw_files import read_raw_lines
from flightlens.sources.sinks import write_table
from flightlens.sources.tables import is_table, read_table_at
from flightlens.streaming.batches import BatchItineraries, BatchRanking, BatchReports
from flightlens.streaming.compaction import ROWS_PER_FILE, StoreFlights, StreamedFlights
from flightlens.streaming.job import StreamJob, checkpoint_path
from flightlens.streaming.loading import LoadFlights
from flightlens.streaming.progress import finished_files
from flightlens.streaming.relays import (
    DeduplicateLines,
    IngestArchives,
    IngestedRankings,
    RecordLines,
)
from flightlens.streaming.running import (
    DailyAirportDelay,
    RunningItineraries,
    RunningRankings,
    TripDemand,
)
from flightlens.workspace import tidy_run

Options = dict[str, dict]

STRICT_OPTIONS: Options = {
    "--strict": {"action": "store_true", "help": "fail if any input is rejected"}
}
MONTH_OPTIONS: Options = {
    "--first-month": {
        "default": manifest.FIRST_MONTH,
        "help": "first month to ingest, as yyyy-MM",
    },
    "--last-month": {"default": manifest.LAST_MONTH, "help": "last month to ingest"},
    "--skip-months": {
        "nargs": "*",
        "default": manifest.UNAVAILABLE_MONTHS,
        "help": "months to leave out",
    },
}
TOP_K_OPTIONS: Options = {
    "--top": {"type": int, "default": TOP_K, "help": "length of each ranked list"}
}
RANKING_OPTIONS: Options = TOP_K_OPTIONS | {
    "--order": {
        "choices": ["worst_first", "best_first"],
        "default": "worst_first",
        "help": "who leads a list",
    }
}
TRIP_OPTIONS: Options = {
    "--year": {"type": int, "default": DEFAULT_RULES.year, "help": "year of both legs"},
    "--gap-days": {
        "type": int,
        "default": DEFAULT_RULES.gap_days,
        "help": "days between the legs",
    },
    "--cutoff": {
        "type": int,
        "default": DEFAULT_RULES.cutoff,
        "help": "HHmm between first and second legs",
    },
}
STREAMING_OPTIONS: Options = {
    "--drain": {
        "action": "store_true",
        "help": "stop once the present input is processed",
    },
    "--interval": {
        "type": int,
        "default": StreamJob.interval_seconds,
        "help": "seconds per batch",
    },
    "--max-files": {"type": int, "help": "most files to take into one micro-batch"},
}
COMPACTION_OPTIONS: Options = {
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "rows to merge into a file",
    }
}

_RANKINGS_BY_NAME = {ranking.name: ranking for ranking in RANKINGS}
_COMMANDS: list[tuple[Callable, tuple[Options, ...]]] = []


def command(*options: Options) -> Callable:
    """Register a `(spark, args)` function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _manifest_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return manifest.build_manifest(
        spark, args.first_month, args.last_month, args.skip_months
    )


def _trip_rules_from_args(args: Namespace) -> TripRules:
    return TripRules(args.year, args.gap_days, args.cutoff)


def _load_flights(
    spark: SparkSession, args: Namespace, path: str | None = None
) -> DataFrame:
    """Load flights from `path` (default: `args.input`), writing malformed text lines to `<output>/quarantine`."""
    path = path or args.input
    if is_table(path):
        return read_table_at(spark, path, "flights").select(*FLIGHT_COLUMNS)
    lines = read_landed_lines(spark, path)
    if malformed_count := loading.quarantine_landed_lines(lines, args.output).count():
        print(
            f"flightlens: {malformed_count} malformed lines left out, see {args.output}/quarantine",
            file=sys.stderr,
        )
    return cast_valid_flights(validate_clean_lines(lines)).select(*FLIGHT_COLUMNS)


def _read_reloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table_at(spark, args.input, "flight_reloads")


def _run_streaming_job(
    spark: SparkSession, args: Namespace, job_class: type[StreamJob], *job_args
) -> None:
    job = job_class(
        spark, args.input, args.output, *job_args, interval_seconds=args.interval
    )
    if args.drain:
        job.drain(args.max_files)
    else:
        job.start(args.max_files)
        spark.streams.awaitAnyTermination()


@command(
    MONTH_OPTIONS,
    STRICT_OPTIONS,
    {
        "--append": {
            "action": "store_true",
            "help": "add to stored months, not replace them",
        }
    },
)
def clean_archives(spark: SparkSession, args: Namespace) -> None:
    """Validate monthly zip archives, store their flights partitioned by month and publish them as gzipped lines."""
    archives_df = read_archives(spark, args.input)
    archives.clean_archives(
        archives_df,
        _manifest_from_args(spark, args),
        args.output,
        args.strict,
        args.append,
    )


@command(MONTH_OPTIONS)
def publish_months(spark: SparkSession, args: Namespace) -> None:
    """Publish gzipped clean lines incrementally, skipping months that are already published."""
    PublishedMonths(spark, args.output).publish(
        read_archives(spark, args.input), _manifest_from_args(spark, args)
    )


@command(MONTH_OPTIONS)
def extract_archives(spark: SparkSession, args: Namespace) -> None:
    """Extract monthly zip archives into a table of unvalidated lines."""
    archives.extract_archive_lines(
        read_archives(spark, args.input), _manifest_from_args(spark, args), args.output
    )


@command(MONTH_OPTIONS, STRICT_OPTIONS)
def archive_rankings(spark: SparkSession, args: Namespace) -> None:
    """Compute the three delay rankings from monthly zip archives."""
    archives_df = read_archives(spark, args.input)
    archives.archives_to_rankings(
        archives_df, _manifest_from_args(spark, args), args.output, args.strict
    )


@command(MONTH_OPTIONS, STRICT_OPTIONS, TRIP_OPTIONS)
def archive_itineraries(spark: SparkSession, args: Namespace) -> None:
    """Build a table of the best itineraries from monthly zip archives."""
    archives_df = read_archives(spark, args.input)
    archives.archives_to_itineraries(
        archives_df,
        _manifest_from_args(spark, args),
        args.output,
        args.strict,
        _trip_rules_from_args(args),
    )


@command()
def clean_raw_files(spark: SparkSession, args: Namespace) -> None:
    """Load unzipped monthly CSV files, accepting or rejecting each file as a whole."""
    loading.clean_raw_files_strict(read_raw_lines(spark, args.input), args.output)


@command()
def quarantine_raw_files(spark: SparkSession, args: Namespace) -> None:
    """Quarantine every invalid line in unzipped monthly CSV files."""
    loading.quarantine_raw_lines(read_raw_lines(spark, args.input), args.output)


@command(STRICT_OPTIONS)
def load_flights(spark: SparkSession, args: Namespace) -> None:
    """Load clean lines into a typed flight table and quarantine the malformed ones."""
    loading.load_flights(read_landed_lines(spark, args.input), args.output, args.strict)


@command(RANKING_OPTIONS, TRIP_OPTIONS)
def write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write text reports of the three rankings and the best itineraries for the full flight history."""
    reports.publish_reports(
        _load_flights(spark, args),
        args.output,
        args.top,
        args.order,
        _trip_rules_from_args(args),
    )


@command()
def export_flights(spark: SparkSession, args: Namespace) -> None:
    """Export flights as gzipped clean lines."""
    history.export_clean(_load_flights(spark, args), args.output)


@command()
def deduplicate_flights(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated flights with duplicate counts and conflict flags."""
    history.store_distinct_flights(_load_flights(spark, args), args.output)


@command()
def store_history(spark: SparkSession, args: Namespace) -> None:
    """Write flights to a history table partitioned by month."""
    history.FlightHistory(spark, args.output).store(_load_flights(spark, args))


@command()
def append_months(spark: SparkSession, args: Namespace) -> None:
    """Append reloaded months that are missing from the history table."""
    history.FlightHistory(spark, args.output).append_new_months(
        _read_reloads(spark, args)
    )


@command()
def replace_months(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the partitions of reloaded months in the history table."""
    history.FlightHistory(spark, args.output).replace_months(_read_reloads(spark, args))


@command()
def upsert_flights(spark: SparkSession, args: Namespace) -> None:
    """Upsert reloaded flights into the history table by flight key."""
    history.FlightHistory(spark, args.output).upsert_flights(_read_reloads(spark, args))


@command(TOP_K_OPTIONS)
def build_route_rankings(spark: SparkSession, args: Namespace) -> None:
    """Build route rankings from a flight history and store them for incremental refresh."""
    RouteRankings(spark, args.output, args.top).build(_load_flights(spark, args))


@command(TOP_K_OPTIONS)
def refresh_route_rankings(spark: SparkSession, args: Namespace) -> None:
    """Update stored route rankings for reloaded months."""
    RouteRankings(spark, args.output, args.top).refresh(_read_reloads(spark, args))


@command(STREAMING_OPTIONS, RANKING_OPTIONS, TRIP_OPTIONS)
def watch_reports(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and write the four text reports for every five-second batch."""
    _run_streaming_job(
        spark, args, BatchReports, args.top, args.order, _trip_rules_from_args(args)
    )


@command(
    STREAMING_OPTIONS,
    RANKING_OPTIONS,
    {
        "--ranking": {
            "choices": list(_RANKINGS_BY_NAME),
            "required": True,
            "help": "what to rank",
        }
    },
)
def watch_batch_ranking(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and write one ranking for every five-second batch."""
    _run_streaming_job(
        spark, args, BatchRanking, _RANKINGS_BY_NAME[args.ranking], args.top, args.order
    )


@command(STREAMING_OPTIONS, TRIP_OPTIONS)
def watch_batch_itineraries(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and write the best itineraries within every five-second batch."""
    _run_streaming_job(spark, args, BatchItineraries, _trip_rules_from_args(args))


@command(STREAMING_OPTIONS, RANKING_OPTIONS)
def watch_rankings(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and maintain the three rankings over all input so far."""
    _run_streaming_job(spark, args, RunningRankings, args.top, args.order)


@command(STREAMING_OPTIONS, TRIP_OPTIONS)
def watch_itineraries(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and maintain the best itineraries over all input so far."""
    _run_streaming_job(spark, args, RunningItineraries, _trip_rules_from_args(args))


@command(STREAMING_OPTIONS)
def watch_daily_delay(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines and maintain daily delay metrics per airport."""
    _run_streaming_job(spark, args, DailyAirportDelay)


@command(STREAMING_OPTIONS, MONTH_OPTIONS)
def watch_archives(spark: SparkSession, args: Namespace) -> None:
    """Stream monthly zip archives and append their clean lines to a directory for downstream streaming jobs."""
    _run_streaming_job(spark, args, IngestArchives, _manifest_from_args(spark, args))


@command(STREAMING_OPTIONS, RANKING_OPTIONS)
def watch_archive_rankings(spark: SparkSession, args: Namespace) -> None:
    """Stream from the output path of watch-archives and maintain the three rankings over its rows."""
    _run_streaming_job(spark, args, IngestedRankings, args.top, args.order)


@command(STREAMING_OPTIONS)
def watch_load(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines into a typed table, with an audit log of every batch."""
    _run_streaming_job(spark, args, LoadFlights)


@command(
    STREAMING_OPTIONS,
    COMPACTION_OPTIONS,
    {
        "--compact-every": {
            "type": int,
            "default": 720,
            "help": "micro-batches between merges",
        }
    },
)
def watch_store(spark: SparkSession, args: Namespace) -> None:
    """Stream clean lines into a typed table and periodically compact its small files."""
    _run_streaming_job(
        spark, args, StoreFlights, args.compact_every, args.rows_per_file
    )


@command(COMPACTION_OPTIONS)
def compact_flights(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of each month. The input is the output path of watch-store."""
    flights = StreamedFlights(spark, args.input)
    write_table(flights.compact(args.rows_per_file), f"{args.output}/compacted_months")
    superseded = spark.createDataFrame(
        [(folder,) for folder in flights.superseded()], "folder string"
    )
    write_table(superseded, f"{args.output}/superseded_folders")


@command(STREAMING_OPTIONS)
def watch_record(spark: SparkSession, args: Namespace) -> None:
    """Stream lines from text files into a table for later replay."""
    _run_streaming_job(spark, args, RecordLines)


@command(STREAMING_OPTIONS)
def watch_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a stream of clean lines."""
    _run_streaming_job(spark, args, DeduplicateLines)


@command(
    STREAMING_OPTIONS,
    TRIP_OPTIONS,
    {"--flights": {"required": True, "help": "location of the stored flights"}},
)
def watch_demand(spark: SparkSession, args: Namespace) -> None:
    """Stream a table of trip requests and maintain the demand per stopover and day."""
    _run_streaming_job(
        spark,
        args,
        TripDemand,
        _load_flights(spark, args, args.flights),
        _trip_rules_from_args(args),
    )


@command()
def list_finished_files(spark: SparkSession, args: Namespace) -> None:
    """List files that are safe to remove from a stream's source directory. The input is the stream's output path."""
    write_table(
        finished_files(spark, checkpoint_path(args.input)),
        f"{args.output}/finished_files",
    )


@command(
    {
        "name": {
            "choices": list(named_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    }
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables and write its result under that name."""
    write_table(
        named_queries()[args.name](spark, args.input), f"{args.output}/{args.name}"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_groups in _COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument("input", help="where to read")
        subparser.add_argument("output", help="the folder below which to write")
        for options in option_groups:
            for name, settings in options.items():
                subparser.add_argument(name, **settings)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"flightlens {args.run.__name__}"
    )
    try:
        with tidy_run():
            args.run(spark, args)
    except RejectedInput as error:
        print(f"flightlens: {error}", file=sys.stderr)
        return 1
    return 0
