"""File and directory operations missing from DataFrame readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

_PENDING = ".pending"
_REQUESTS_AT_ONCE = 8


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `OSError` if `target` exists or the rename fails."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory of files or resume a partial move, since directory renames are not atomic on object stores."""
    if not exists(spark, target):
        return rename(spark, source, target)
    for name in sorted(set(list_names(spark, source)) - set(list_names(spark, target))):
        rename(spark, f"{source}/{name}", f"{target}/{name}")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step is complete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_all(spark: SparkSession, paths: Iterable[str]) -> None:
    """Create marker files concurrently, since each requires a round trip to storage."""
    with ThreadPoolExecutor(_REQUESTS_AT_ONCE) as pool:
        list(pool.map(partial(mark, spark), paths))


class OwnedPaths:
    """Tracks the files and directories created by a run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._claimed: set[str] = set()

    def claim(self, path: str) -> str:
        """Register `path` as owned and return it, raising `FileExistsError` if it already exists."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._claimed.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete an owned path or an immediate child of an owned directory. Other paths are ignored."""
        if self._claimed & {path, path.rpartition("/")[0]}:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._claimed.discard(path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path starting with `prefix` and delete it recursively on exit."""
    path = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def stage_and_apply(
    spark: SparkSession,
    parent: str,
    stage: Callable[[str], None],
    apply: Callable[[str], None],
) -> None:
    """Call `stage` to populate a new staging directory under `parent`, call `apply` on it, then delete it.

    If `apply` does not finish, the directory and its pending marker remain for `apply_pending` to recover.
    """
    staging_dir = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_dir)
    marker = hadoop_path.suffix(_PENDING)
    stage(staging_dir)
    fs.createNewFile(marker)
    apply(staging_dir)
    fs.delete(marker, False)
    fs.delete(hadoop_path, True)


def apply_pending(
    spark: SparkSession, parent: str, apply: Callable[[str], None]
) -> None:
    """Recover interrupted `stage_and_apply` calls under `parent`, keeping their staging directories for inspection."""
    for name in list_names(spark, parent):
        if name.endswith(_PENDING):
            staging_dir = f"{parent}/{name.removesuffix(_PENDING)}"
            apply(staging_dir)
            rename(spark, staging_dir + _PENDING, f"{staging_dir}.applied")
