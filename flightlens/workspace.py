"""Helpers for running job steps and storing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from flightlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stacks: list[ExitStack] = []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for a job with no explicit output path."""
    prefix = f"{get_shared_dir(spark).rstrip('/')}/flightlens-"
    if _cleanup_stacks:
        return _cleanup_stacks[-1].enter_context(files.temporary_folder(spark, prefix))
    return f"{prefix}{uuid.uuid4().hex}"


@contextmanager
def tidy_run() -> Iterator[None]:
    """On exit, delete the tables created in the shared directory within this context. Save results before exiting."""
    with ExitStack() as stack:
        _cleanup_stacks.append(stack)
        stack.callback(_cleanup_stacks.remove, stack)
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but materialize to Parquet so the planner knows the actual size when choosing a join strategy."""
    path = new_output_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_aggregate(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the checkpointed DataFrame, followed by the values of `aggregates` computed over it.

    An `Observation` would save the second read, but leaves the session unable to run MLlib classifiers.
    """
    checkpointed_df = checkpoint(rows)
    (values,) = checkpointed_df.agg(*aggregates).collect()
    return checkpointed_df, *values


def iterate_until_converged(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_changed: Column,
) -> list[DataFrame]:
    """Apply `step` until no row satisfies `has_changed`, and return the checkpointed state after each iteration."""
    states = [checkpoint(step(initial_state))]
    while not states[-1].filter(has_changed).isEmpty():
        states.append(checkpoint(step(states[-1])))
    return states


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within this context for reuse across several writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
