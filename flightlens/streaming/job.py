"""Base class and checkpoint location for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlens.session import default_settings
from flightlens.sources.partitioned import PartitionedTable


def checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the stream that writes under `output`."""
    return f"{output}/_checkpoint"


@dataclass
class StreamJob(ABC):
    """A streaming job that reads from `source` and writes to directories under `output`.

    Progress and state are checkpointed in `output/_checkpoint`, so a job with the same paths resumes where the last
    run stopped. On restart Spark replays the last micro-batch through `process`, with the same rows and ID.
    Every job must therefore process micro-batches idempotently.
    """

    spark: SparkSession
    source: str
    output: str
    interval_seconds: int = field(default=5, kw_only=True)

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    @abstractmethod
    def stream(self, max_files: int | None) -> DataFrame:
        """Build the streaming DataFrame to process."""

    @abstractmethod
    def process(self, df: DataFrame, micro_batch: int) -> None:
        """Update the outputs with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def output_table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> PartitionedTable:
        """Return the partitioned table `name` under the job's output location."""
        return PartitionedTable(
            self.spark, f"{self.output}/{name}", schema, partition_by, file_format
        )

    def start(
        self, max_files: int | None = None, until_drained: bool = False
    ) -> list[StreamingQuery]:
        """Start the job's queries, triggering once per interval, or with `availableNow` if `until_drained` is set."""
        trigger = (
            {"availableNow": True}
            if until_drained
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = (
            self.stream(max_files)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        with default_settings(self.spark, self.settings):
            return [
                writer.option("checkpointLocation", checkpoint_path(self.output))
                .trigger(**trigger)
                .start()
            ]

    def drain(self, max_files: int | None = None) -> DataFrame:
        """Process all currently available input, then stop and return the result."""
        for query in self.start(max_files, until_drained=True):
            query.awaitTermination()
        return self.result()
