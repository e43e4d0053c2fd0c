"""Incremental publishing of clean lines, so the cost of adding a month is independent of the history size."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from flightlens.operators.archive_audit import validate_archives, select_quarantine_rows
from flightlens.operators.clean_lines import clean_line
from flightlens.operators.cleaning import filter_accepted
from flightlens.schema import FILE_MONTH
from flightlens.sources import files
from flightlens.sources.archives import select_archives_in_scope
from flightlens.sources.manifest import select_months
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import read_folder, staged
from flightlens.workspace import run_concurrently

_LINES_SCHEMA = "file_year int, file_month int, line_text string"
_RUNS_SCHEMA = pa.schema(dict.fromkeys([*FILE_MONTH, "run_no"], pa.int32()))
_MARKER = "file_year={}/file_month={}/_PUBLISHED_BY_RUN_{}"


@dataclass(frozen=True)
class PublishedMonths:
    """The `published` directory under `output`: gzipped clean lines partitioned by reporting month.

    A commit marker, written after all data files, marks a month as published and immutable. A month with no marker,
    for example after an interrupted run, is skipped on read and rewritten by the next run that includes it.
    """

    spark: SparkSession
    output: str

    def runs(self) -> DataFrame:
        """Return the `file_year` and `file_month` of each published month, with the `run_no` that wrote it."""
        marker_pattern = re.compile(_MARKER.format(*[r"(\d+)"] * 3))
        markers = files.glob_paths(
            self.spark, f"{self._lines.path}/{_MARKER.format('*', '*', '*')}"
        )
        rows = [
            dict(
                zip(
                    _RUNS_SCHEMA.names, map(int, marker_pattern.search(marker).groups())
                )
            )
            for marker in markers
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, _RUNS_SCHEMA))

    def read(self) -> DataFrame:
        """Return every `line_text` in the published months, with the columns from `runs`."""
        runs = self.runs()
        # One row per calendar month is safe to broadcast.
        lines = select_months(self._lines.read(), runs).join(
            broadcast(runs), list(FILE_MONTH)
        )
        return lines.select(*runs.columns, "line_text")

    def publish(
        self, archives: DataFrame, manifest: DataFrame, run_no: int | None = None
    ) -> None:
        """Publish the manifest months that have clean lines and are not yet published.

        Only their archives are opened. Values are written verbatim, even if they contain a comma. Rejected archives
        and lines are appended to `quarantine` without duplicates. `run_no` defaults to the highest so far plus one.
        """
        runs = self.runs()
        if run_no is None:
            run_no = (runs.agg(F.max("run_no")).first()[0] or 0) + 1
        pending_months = manifest.join(runs, list(FILE_MONTH), "left_anti")
        with staged(
            validate_archives(select_archives_in_scope(archives, pending_months)),
            self.output,
            "reason",
        ) as validated:
            lines = filter_accepted(validated).withColumn("line_text", clean_line())
            months, *_ = run_concurrently(
                self.spark,
                lambda: lines.select(*FILE_MONTH).distinct().collect(),
                lambda: self._lines.overwrite(lines),
                lambda: self._quarantine(select_quarantine_rows(validated)),
            )
        files.mark_all(
            self.spark,
            [
                f"{self._lines.path}/{_MARKER.format(*month, run_no)}"
                for month in months
            ],
        )

    @property
    def _lines(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.output}/published",
            _LINES_SCHEMA,
            FILE_MONTH,
            "text",
            "gzip",
        )

    def _quarantine(self, rejections: DataFrame) -> None:
        """Append only new rejections, because every run revalidates months that have no clean lines."""
        path = f"{self.output}/quarantine"
        new_rejections = rejections.subtract(
            read_folder(self.spark, path, rejections.schema.toDDL())
        )
        if not files.exists(self.spark, path) or not new_rejections.isEmpty():
            new_rejections.write.parquet(path, "append")
