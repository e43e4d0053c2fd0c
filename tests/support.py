"""Shared test data builders and assertion helpers."""

import gzip
import io
import math
import os
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightlens.schema import REQUIRED_COLUMNS, TABLE_SCHEMAS
from flightlens.sources.tables import table_path

HEADER = ",".join(REQUIRED_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], pa.schema(fields)
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(TABLE_SCHEMAS[name], rows))


def records(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def flight(line: str) -> tuple:
    """Parse a well-formed CSV line into a typed flight row."""
    *codes, flight_date, dep_time, dep_delay, arr_delay, cancelled = line.split(",")
    delays = [float(delay) if delay else None for delay in (dep_delay, arr_delay)]
    return (
        *codes,
        date.fromisoformat(flight_date) if flight_date else None,
        dep_time,
        *delays,
        int(cancelled),
    )


def create_flights_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return table(spark, "flights", map(flight, lines))


def zipped(
    entries: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_landing_file(
    path: Path, content: str | bytes | Iterable[str], at: float | None = None
) -> None:
    """Write a file atomically, optionally setting its modification time to the Unix timestamp `at`."""
    if not isinstance(content, (str, bytes)):
        content = "".join(f"{line}\n" for line in content)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes(content.encode() if isinstance(content, str) else content)
    if at is not None:
        os.utime(temp_path, (at, at))
    temp_path.rename(path)


def text_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all committed part files under `folder`."""
    lines = []
    for part_file in folder.rglob("part-*"):
        if not any(
            name.startswith(("_", ".")) for name in part_file.relative_to(folder).parts
        ):
            content = (
                gzip.decompress(part_file.read_bytes())
                if part_file.suffix == ".gz"
                else part_file.read_bytes()
            )
            lines += content.decode().split("\n")[:-1]
    return sorted(lines)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under `folder`."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        if data_dir:
            tables = {
                name: pq.read_table(table_path(data_dir, name))
                for name in TABLE_SCHEMAS
            } | tables
        for name, arrow_table in tables.items():
            connection.from_arrow(arrow_table).create(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so the order is robust to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: (
            [repr(value) for value in row if not isinstance(value, float)],
            [value if isinstance(value, float) else -math.inf for value in row],
        ),
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9)
        return left == right

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
