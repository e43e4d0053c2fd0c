"""A flight table with streaming appends and per-month small-file compaction.

The table is a sequence of *writes*, each an immutable directory that is visible only once its commit marker exists.
A *load* holds the rows of one micro-batch. A *merge* (compaction) holds all rows so far for some months and, once
committed, supersedes those months in all earlier writes. Commits never rename or overwrite anything, so an
interruption at any point leaves either the old files or the new ones active, on any storage system.
"""

import math
import re
import uuid
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from flightlens.operators.clean_lines import cast_valid_flights
from flightlens.schema import DELAY_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightlens.sources import files
from flightlens.sources.arrangements import rebalanced
from flightlens.sources.sinks import create_empty_df
from flightlens.streaming.batches import BatchJob
from flightlens.streaming.partials import Batches

ROWS_PER_FILE = 1_000_000

_COLUMNS = (*FLIGHT_COLUMNS, "batch_start")
_SCHEMA = f"{FLIGHT_SCHEMA}, batch_start bigint"
_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)-(\d+)-(\w+)\.complete")


class _WriteId(NamedTuple):
    """Identifies a write and sorts in the order writes are applied. `merge_no` is 0 for the load of `micro_batch`."""

    micro_batch: int
    merge_no: int
    attempt: str

    def __str__(self) -> str:
        return "-".join(map(str, self))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "flight_month", coalesce(date_format("flight_date", "yyyy-MM"), lit("unknown"))
    )


class StreamedFlights:
    """The `streamed_flights` table under `output`. Supports one streaming writer and one concurrent `compact` call.

    Always use `read`, as the directory may also contain uncommitted and superseded files. Compaction deletes the
    superseded files written by this instance. Those from earlier runs are retained and listed by `superseded`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/streamed_flights"
        self._own = files.OwnedPaths(spark)

    def add(self, flights_df: DataFrame, micro_batch: int) -> None:
        """Idempotently append a micro-batch's flights, partitioned by month and `batch_start`."""
        if all(write_id.micro_batch < micro_batch for write_id in self._writes()):
            df = _with_month(
                flights_df.select(*_COLUMNS, col("batch_start").alias("batch"))
            )
            self._commit(
                rebalanced(df, ["flight_month", "batch"]),
                micro_batch,
                0,
                "flight_month",
                "batch",
            )

    def read(self) -> DataFrame:
        """Read all flights with `batch_start`, `file` and `flight_month` (`yyyy-MM`, or `unknown` for null dates)."""
        active_by_month, _ = self._folders(self._writes())
        return self._read(*chain(*active_by_month.values())).drop("row_no")

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, which are safe to delete."""
        return self._folders(self._writes())[1]

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact each month with more files than its row count requires. Row data and other months are unchanged.

        Returns per-month batch counts, row counts and delay sums after compaction, and file counts before and after.
        """
        write_ids = self._writes()
        active_by_month, _ = self._folders(write_ids)
        by_month = self._read(*chain(*active_by_month.values())).groupBy("flight_month")
        month_stats = by_month.agg(
            count("*").alias("rows"), count_distinct("file").alias("files_before")
        ).toArrow()
        files_per_month = {
            stats["flight_month"]: target_file_count
            for stats in month_stats.to_pylist()
            if stats["files_before"]
            > (target_file_count := math.ceil(stats["rows"] / rows_per_file))
        }
        if files_per_month:
            self._merge(
                self._read(*chain(*map(active_by_month.get, files_per_month))),
                files_per_month,
                write_ids[-1],
            )
            self._remove_own_superseded()
        return self._summary(self.spark.createDataFrame(month_stats).drop("rows"))

    def _merge(
        self, df: DataFrame, files_per_month: dict[str, int], latest_write: _WriteId
    ) -> None:
        """Rewrite each month into buckets hashed on source file and row index, so duplicate rows cause no skew."""
        bucket_counts = map_from_arrays(
            lit(list(files_per_month)), lit(list(files_per_month.values()))
        )
        bucket = pmod(xxhash64("file", "row_no"), bucket_counts[col("flight_month")])
        bucketed_df = df.select(
            *_COLUMNS, "flight_month", bucket.alias("share")
        ).repartition("flight_month", "share")
        self._commit(
            bucketed_df,
            latest_write.micro_batch,
            latest_write.merge_no + 1,
            "flight_month",
            "share",
        )

    def _summary(self, before_df: DataFrame) -> DataFrame:
        by_month = self.read().groupBy("flight_month")
        after_df = by_month.agg(
            count_distinct("batch_start").alias("batch_count"),
            count("*").alias("row_count"),
            *(F.sum(column).alias(f"{column}_sum") for column in DELAY_COLUMNS),
            count_distinct("file").alias("files_after"),
        )
        return after_df.join(before_df, "flight_month").select(
            *after_df.columns[:-1], "files_before", "files_after"
        )

    def _commit(
        self, df: DataFrame, micro_batch: int, merge_no: int, *partition_by: str
    ) -> None:
        write_dir = f"{self.path}/{_WriteId(micro_batch, merge_no, uuid.uuid4().hex)}"
        df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_by).parquet(
            self._own.claim(write_dir)
        )
        files.mark(self.spark, self._own.claim(f"{write_dir}.complete"))

    def _remove_own_superseded(self) -> None:
        write_ids = self._writes()
        active_by_month, superseded_paths = self._folders(write_ids)
        active_write_dirs = {
            path.rpartition("/")[0] for path in chain(*active_by_month.values())
        }
        for path in {
            f"{self.path}/{write_id}" for write_id in write_ids[:-1]
        } - active_write_dirs:
            self._own.remove(f"{path}.complete")
            self._own.remove(path)
        for path in superseded_paths:
            self._own.remove(path)

    def _writes(self) -> list[_WriteId]:
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        return sorted(
            _WriteId(int(marker[1]), int(marker[2]), marker[3]) for marker in markers
        )

    def _folders(
        self, write_ids: list[_WriteId]
    ) -> tuple[dict[str, list[str]], list[str]]:
        """Return the active directories per month after these writes, and those superseded by compaction."""
        active_by_month = defaultdict(list)
        superseded_paths = []
        for write_id in write_ids:
            for name in files.list_names(self.spark, f"{self.path}/{write_id}"):
                if month := name.partition("flight_month=")[2]:
                    if write_id.merge_no:
                        superseded_paths += active_by_month.pop(month, [])
                    active_by_month[month].append(f"{self.path}/{write_id}/{name}")
        return active_by_month, superseded_paths

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return _with_month(
                create_empty_df(self.spark, f"{_SCHEMA}, file string, row_no bigint")
            )
        df = self.spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)
        metadata_columns = {
            "file": col("_metadata.file_path"),
            "row_no": col("_metadata.row_index"),
        }
        return _with_month(df.withColumns(metadata_columns))


@dataclass
class StoreFlights(BatchJob):
    """Appends landed lines to `StreamedFlights` and compacts it after every `compact_every` micro-batches."""

    compact_every: int | None = None
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        self.flights = StreamedFlights(self.spark, self.output)

    def report(
        self, validated_df: DataFrame, micro_batch: int, batches: Batches
    ) -> None:
        self.flights.add(cast_valid_flights(validated_df), micro_batch)
        if self.compact_every and (micro_batch + 1) % self.compact_every == 0:
            self.flights.compact(self.rows_per_file)

    def result(self) -> DataFrame:
        return self.flights.read().drop("file")
