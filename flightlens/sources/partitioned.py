"""A file-based table that is read and overwritten by partition."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlens.operators.combining import replace_by_key
from flightlens.sources import files
from flightlens.sources.arrangements import PartitionStrategy, rebalanced
from flightlens.sources.sinks import TEXT_OPTIONS, create_empty_df, read_folder
from flightlens.workspace import cached


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table built on Spark's dynamic partition overwrite.

    `schema` includes the `partition_by` columns. The top-level partition values (*sections*) are listed on the
    driver, so they must have low cardinality (months, days, batches) and need no escaping in a directory name.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    file_format: str = "parquet"
    compression: str | None = None

    def sections(self) -> list[str]:
        """List the existing top-level partition values as they appear in directory names."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def sections_of(self, df: DataFrame) -> list:
        """Return the distinct top-level partition values in `df`, sorted."""
        return sorted(
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        )

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions without listing files in the others."""
        if partition_values is None:
            has_partitions = files.any_match(
                self.spark, f"{self.path}/{self.partition_by[0]}=*"
            )
            return self._read_folders([self.path] if has_partitions else [])
        return self._read_folders(self._folders(partition_values))

    def read_matching(self, patterns: Iterable[str]) -> DataFrame:
        """Read the partitions whose paths match any of the glob patterns."""
        paths = (f"{self.path}/{pattern}" for pattern in patterns)
        return self._read_folders(
            [path for path in paths if files.any_match(self.spark, path)]
        )

    def overwrite(
        self, df: DataFrame, partition_strategy: PartitionStrategy = rebalanced
    ) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        writer = partition_strategy(
            df.select(*self._columns), self.partition_by
        ).write.partitionBy(*self.partition_by)
        if self.compression:
            writer = writer.options(compression=self.compression, **TEXT_OPTIONS)
        writer.save(
            self.path, self.file_format, "overwrite", partitionOverwriteMode="dynamic"
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list:
        """Overwrite the affected top-level partitions with `merge_fn(existing_df, updates_df)` and return their values.

        An interrupted overwrite could lose the only copy of existing rows, so the merged rows are staged first
        and `recover` can complete the overwrite from the staging directory.
        """
        self.recover()
        with cached(updates_df):
            partition_values = self.sections_of(updates_df)
            existing_paths = self._folders(partition_values)
            merged_df = merge_fn(self._read_folders(existing_paths), updates_df)
            if existing_paths:
                files.stage_and_apply(
                    self.spark, self._staging, merged_df.write.parquet, self._apply
                )
            else:
                self.overwrite(merged_df)
        return partition_values

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `updates_df`, replacing all existing rows that have the same non-null `keys`."""
        self.merge(
            updates_df,
            lambda existing_df, new_df: replace_by_key(existing_df, new_df, keys),
        )

    def recover(self) -> None:
        """Complete an interrupted `merge`, if there is one."""
        files.apply_pending(self.spark, self._staging, self._apply)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staged"

    def _apply(self, staging_path: str) -> None:
        self.overwrite(read_folder(self.spark, staging_path, self.schema))

    def _folders(self, partition_values: Iterable) -> list[str]:
        paths = (
            f"{self.path}/{self.partition_by[0]}={value}" for value in partition_values
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, lineSep="\n"
        )
        return reader.format(self.file_format).load(paths).select(*self._columns)
