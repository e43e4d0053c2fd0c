"""Streaming jobs that append incoming lines to directories that downstream streams can read."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.archive_audit import validate_archives, select_quarantine_rows
from flightlens.operators.clean_lines import (
    cast_flights,
    validate_clean_lines,
    clean_line,
    has_embedded_comma,
)
from flightlens.operators.cleaning import filter_accepted
from flightlens.operators.grouping import best_per_group
from flightlens.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    TABLE_SCHEMAS,
    TEXT_FLIGHT_SCHEMA,
)
from flightlens.sources.archives import (
    ARCHIVE_COLUMNS,
    select_archives_in_scope,
    unread_files,
    watch_archives,
)
from flightlens.sources.landing import number_lines, stream_landed_lines
from flightlens.sources.sinks import append_once, read_appended, read_folder, staged
from flightlens.sources.tables import build_file_stream_reader, is_table, table_path
from flightlens.streaming.job import StreamJob, checkpoint_path
from flightlens.streaming.progress import list_micro_batch_files
from flightlens.streaming.running import RunningRankings, stream_flights
from flightlens.streaming.sightings import (
    ROCKSDB_STATE_SETTINGS,
    track_earliest_occurrences,
)
from flightlens.workspace import cached, run_concurrently

_POSITION_COLUMNS = ("landed_at", "file_id", "line_no")
_OCCURRENCE_SCHEMA = "clean_line string, is_new boolean, landed_at timestamp, file_id bigint, line_no bigint"


@dataclass
class IngestArchives(StreamJob):
    """Cleans incoming archives for the months listed in the manifest.

    Clean rows are appended to the `provenance` table with their archive ID and line number, and as text to the
    `lines` directory for downstream streams. Rejected archives and lines go to `quarantine`. A line with an embedded
    comma is also quarantined, and is excluded from `lines` because it would be parsed as a different flight.
    """

    manifest: DataFrame

    def stream(self, max_files: int | None) -> DataFrame:
        return select_archives_in_scope(
            watch_archives(self.spark, self.source, max_files), self.manifest
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def make_append_action(
            name: str, df: DataFrame, file_format: str = "parquet"
        ) -> partial:
            return partial(
                append_once, df, f"{self.output}/{name}", batch_id, file_format
            )

        with staged(validate_archives(batch_df), self.output, "reason") as validated_df:
            clean_df = filter_accepted(validated_df).select(
                "archive_id", "line_no", *FLIGHT_COLUMNS
            )
            run_concurrently(
                self.spark,
                make_append_action(
                    "quarantine", self._quarantined(validated_df, batch_id)
                ),
                make_append_action("provenance", clean_df),
                make_append_action(
                    "lines",
                    clean_df.filter(~has_embedded_comma()).select(clean_line()),
                    "text",
                ),
            )

    def result(self) -> DataFrame:
        schema = f"archive_id bigint, line_no bigint, {TEXT_FLIGHT_SCHEMA}"
        provenance_df = read_appended(self.spark, f"{self.output}/provenance", schema)
        return provenance_df.select(
            "archive_id", "line_no", clean_line().alias("clean_line")
        )

    def _quarantined(self, validated_df: DataFrame, batch_id: int) -> DataFrame:
        detail_columns = [
            "line_no",
            lit("comma_in_value").alias("reason"),
            clean_line().alias("line_text"),
        ]
        embedded_comma_df = (
            filter_accepted(validated_df)
            .filter(has_embedded_comma())
            .select(*ARCHIVE_COLUMNS, *detail_columns)
        )
        rejected_df = select_quarantine_rows(validated_df).unionByName(
            embedded_comma_df, allowMissingColumns=True
        )
        if is_table(self.source):
            return rejected_df
        batch_files = list_micro_batch_files(
            self.spark, checkpoint_path(self.output), batch_id
        )
        empty_archives_df = select_archives_in_scope(
            unread_files(batch_files, validated_df), self.manifest
        ).withColumn("reason", lit("corrupt"))
        return rejected_df.unionByName(empty_archives_df, allowMissingColumns=True)


class IngestedRankings(RunningRankings):
    """`RunningRankings` over the rows that an `IngestArchives` job writes under `source`.

    It reads the Parquet columns directly, so it includes flights that cannot be serialized as a valid clean line.
    """

    def flights(self, max_files: int | None) -> DataFrame:
        reader = build_file_stream_reader(self.spark, max_files).schema(
            TEXT_FLIGHT_SCHEMA
        )
        return cast_flights(reader.parquet(f"{self.source}/provenance"))


class LoadTypedFlights(StreamJob):
    """Appends the well-formed landed lines to the typed table `flights.parquet`, without quarantine or ledger."""

    def stream(self, max_files: int | None) -> DataFrame:
        return stream_flights(self.spark, self.source, max_files).select(
            *FLIGHT_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        append_once(batch_df, table_path(self.output, "flights"), batch_id)

    def result(self) -> DataFrame:
        return read_appended(
            self.spark, table_path(self.output, "flights"), FLIGHT_SCHEMA
        )


class RecordLines(StreamJob):
    """Records landed text files, line by line with their place, in the table `landed_lines.parquet`."""

    @property
    def table(self) -> str:
        """Path of the output table."""
        return table_path(self.output, "landed_lines")

    def stream(self, max_files: int | None) -> DataFrame:
        return stream_landed_lines(self.spark, self.source, max_files)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_once(number_lines(batch_df), self.table, batch_id)

    def result(self) -> DataFrame:
        return read_appended(self.spark, self.table, TABLE_SCHEMAS["landed_lines"])


@dataclass
class DeduplicateLines(StreamJob):
    """Deduplicates valid clean lines, no matter how late a duplicate arrives.

    Each new line is appended as text to the `lines` directory, and with its position to the `provenance` table.
    Late duplicates with an earlier position are also added to that table, and the result reports the earliest.
    Comparing positions requires line numbers, so text files are first processed by `RecordLines`.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __post_init__(self) -> None:
        recorder_output = f"{self.output}/recorded"
        recorder = RecordLines(
            self.spark,
            self.source,
            recorder_output,
            interval_seconds=self.interval_seconds,
        )
        self.recorder = None if is_table(self.source) else recorder

    def start(
        self, max_files: int | None = None, until_drained: bool = False
    ) -> list[StreamingQuery]:
        if not self.recorder:
            return super().start(max_files, until_drained)
        (recorder_query,) = self.recorder.start(max_files, until_drained)
        if until_drained:
            recorder_query.awaitTermination()
        return [recorder_query, *super().start(None, until_drained)]

    def stream(self, max_files: int | None) -> DataFrame:
        source_path = self.recorder.table if self.recorder else self.source
        valid_df = filter_accepted(
            validate_clean_lines(
                stream_landed_lines(self.spark, source_path, max_files)
            )
        )
        return track_earliest_occurrences(
            valid_df, [clean_line().alias("clean_line")], _POSITION_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        written_df = read_folder(
            self.spark,
            append_once(batch_df, f"{self.output}/provenance", batch_id),
            _OCCURRENCE_SCHEMA,
        )
        append_once(
            written_df.filter("is_new").select("clean_line"),
            f"{self.output}/lines",
            batch_id,
            "text",
        )

    def result(self) -> DataFrame:
        occurrences_df = read_appended(
            self.spark, f"{self.output}/provenance", _OCCURRENCE_SCHEMA
        )
        return best_per_group(occurrences_df, ["clean_line"], _POSITION_COLUMNS).drop(
            "landed_at"
        )
