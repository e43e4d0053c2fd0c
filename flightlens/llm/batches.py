"""Helpers for running NumPy code on Arrow batches of texts, a few megabytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flightlens.llm.tables import null_to_empty

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice `SLICE_BYTES`, unless the session already sets a limit.

    The default is 64 MB, and both the executor and its Python workers keep several copies of a batch in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices with a total size of at most `limit` plus one row. Rows are never split."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Apply `slice_by_size` to the byte lengths of the texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy())


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes that tasks expect, treating null as empty."""
    return null_to_empty(text).cast("binary")


def decoded(texts: pa.Array) -> list[str]:
    """Decode binary texts to strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column in an Arrow UDF, passing it slices of whole texts as UTF-8 bytes."""

    @arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_text_bytes(texts)]
        )

    return map_batch(to_utf8_bytes(text))
