"""Mergeable per-batch partial results, partitioned so that lookup cost does not grow with the age of the stream."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, pmod

from flightlens.sources.partitioned import PartitionedTable

_SECONDS_PER_DAY = 24 * 60 * 60
_PARTITION_COLUMNS = {
    "landing_day": "date",
    "landing_minute": "int",
    "micro_batch": "bigint",
}


def landing_day() -> Column:
    """Return the UTC date of a row's `batch_start`."""
    return date_from_unix_date(floor(col("batch_start") / _SECONDS_PER_DAY))


def _landing_minute() -> Column:
    return floor(pmod("batch_start", lit(_SECONDS_PER_DAY)) / 60)


class BatchRange(NamedTuple):
    """An inclusive range of `batch_start` values within one landing day."""

    day: date
    first: int
    last: int

    def folders(self) -> str:
        """Return a glob pattern matching the minute partitions in this range."""
        min_minute, max_minute = (
            start % _SECONDS_PER_DAY // 60 for start in (self.first, self.last)
        )
        return f"landing_day={self.day}/landing_minute={{{','.join(map(str, range(min_minute, max_minute + 1)))}}}"


@dataclass(frozen=True)
class Batches:
    """A set of batches. `starts` stays distributed; only one range per day is collected to the driver."""

    starts: DataFrame
    spans: list[BatchRange]

    @classmethod
    def of(cls, batch_starts_df: DataFrame) -> "Batches":
        """Build the set from a DataFrame of `batch_start` values."""
        ranges_df = batch_starts_df.groupBy(landing_day()).agg(
            F.min("batch_start"), F.max("batch_start")
        )
        return cls(
            batch_starts_df, sorted(BatchRange(*row) for row in ranges_df.collect())
        )


class Partials:
    """Stores each micro-batch's partial results per batch, partitioned by landing day and minute."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        partition_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PARTITION_COLUMNS.items()
        )
        self._table = PartitionedTable(
            spark,
            path,
            f"{schema}, batch_start bigint, {partition_schema}",
            list(_PARTITION_COLUMNS),
        )

    def add(self, df: DataFrame, micro_batch: int) -> "Partials":
        """Write a micro-batch's rows, overwriting those of any earlier attempt."""
        partition_columns = dict(
            zip(
                _PARTITION_COLUMNS, (landing_day(), _landing_minute(), lit(micro_batch))
            )
        )
        self._table.overwrite(df.withColumns(partition_columns))
        return self

    def read(self, batches: Batches) -> DataFrame:
        """Read the partial results for `batches` across all micro-batches."""
        candidates_df = self._table.read_matching(
            batch_range.folders() for batch_range in batches.spans
        )
        return candidates_df.drop(*_PARTITION_COLUMNS).join(
            batches.starts, "batch_start", "left_semi"
        )
