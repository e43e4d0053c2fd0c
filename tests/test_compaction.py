"""Test that small-file compaction of streaming output preserves every row exactly once, even if interrupted."""

import pytest
from pyspark.sql.functions import lit

from flightlens.cli import main
from flightlens.plans.shared_sql import LANDED_FLIGHTS
from flightlens.plans.streams import compact_streamed_flights
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources import files
from flightlens.streaming.compaction import StreamedFlights
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    flight,
    create_flights_df,
    write_landing_file,
    to_sorted_rows,
    run_sql,
)

JANUARY = "1,AA,ORD,LAX,2008-01-03,0800,,2.00,0"
FEBRUARY = "2,UA,LAX,ORD,2008-02-03,0900,1.00,,1"
UNDATED = "3,UA,LAX,ORD,,TBD,,,0"
BATCHES = [[JANUARY, FEBRUARY, UNDATED], [JANUARY, JANUARY], [JANUARY, UNDATED]]
ALL_ROWS = to_sorted_rows(flight(line) for batch in BATCHES for line in batch)


def add(table: StreamedFlights, batch_id: int, lines: list[str]) -> None:
    batch_start = lit(5 * batch_id).cast("bigint")
    table.add(
        create_flights_df(table.spark, lines).withColumn("batch_start", batch_start),
        batch_id,
    )


def stored(table: StreamedFlights) -> list[tuple]:
    return to_sorted_rows(table.read().select(*FLIGHT_COLUMNS))


def stop(*_) -> None:
    raise InterruptedError


@pytest.fixture
def table(spark, tmp_path) -> StreamedFlights:
    flights_table = StreamedFlights(spark, str(tmp_path))
    for batch_id, lines in enumerate(BATCHES):
        add(flights_table, batch_id, lines)
    return flights_table


def test_compaction_rewrites_only_fragmented_months_and_is_idempotent(table, tmp_path):
    (february_partition,) = tmp_path.rglob("flight_month=2008-02")
    february_mtimes = get_file_mtimes(february_partition)
    assert to_sorted_rows(table.compact()) == [
        ("2008-01", 3, 4, None, 8.0, 3, 1),
        ("2008-02", 1, 1, 1.0, None, 1, 1),
        ("unknown", 2, 2, None, None, 2, 1),
    ]
    assert (
        stored(table) == ALL_ROWS
        and get_file_mtimes(february_partition) == february_mtimes
    )
    assert len(list(tmp_path.rglob("part-*"))) == 3

    compacted_mtimes = get_file_mtimes(tmp_path)
    table.compact()
    add(table, 2, BATCHES[2])
    assert get_file_mtimes(tmp_path) == compacted_mtimes


def test_restart_ignores_uncommitted_writes_and_retains_superseded_files(
    spark, table, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(files, "mark", stop)
        for write in (table.compact, lambda: add(table, 3, [JANUARY])):
            with pytest.raises(InterruptedError):
                write()
    previous_mtimes = get_file_mtimes(tmp_path)

    restarted = StreamedFlights(spark, str(tmp_path))
    assert stored(restarted) == ALL_ROWS
    add(restarted, 3, [JANUARY])
    assert {row.files_after for row in restarted.compact().collect()} == {1}
    assert stored(restarted) == to_sorted_rows([*ALL_ROWS, flight(JANUARY)])
    assert (
        previous_mtimes.items() <= get_file_mtimes(tmp_path).items()
        and len(restarted.superseded()) == 5
    )


def test_compaction_distributes_duplicate_rows_evenly_across_files(table):
    add(table, 3, [JANUARY] * 2996)
    table.compact(rows_per_file=1000)
    row_counts = to_sorted_rows(
        table.read()
        .filter("flight_month = '2008-01'")
        .groupBy("file")
        .count()
        .select("count")
    )
    assert len(row_counts) == 3 and all(800 < count < 1200 for (count,) in row_counts)


def test_stream_compacts_periodically_and_cli_compacts_remaining_files(spark, tmp_path):
    for batch_id, lines in enumerate(BATCHES):
        write_landing_file(
            tmp_path / f"in/{batch_id}.txt", lines, at=1000 + 5 * batch_id
        )
    output = f"{tmp_path}/out"
    assert (
        main(
            [
                "watch-store",
                f"{tmp_path}/in",
                output,
                "--drain",
                "--max-files",
                "1",
                "--compact-every",
                "2",
            ]
        )
        == 0
    )
    assert main(["compact-flights", output, output]) == 0
    stats_df = spark.read.parquet(f"{output}/compacted_months").select(
        "batch_count", "files_before", "files_after"
    )
    assert to_sorted_rows(stats_df) == [(1, 1, 1), (2, 2, 1), (3, 2, 1)]
    assert spark.read.parquet(f"{output}/superseded_folders").count() == 4
    assert stored(StreamedFlights(spark, output)) == ALL_ROWS


def test_compaction_query_includes_every_valid_line(spark, data_dir):
    monthly_stats = compact_streamed_flights(spark, data_dir).collect()
    expected_sql = f"""
        SELECT coalesce(strftime(flight_date, '%Y-%m'), 'unknown'), count(DISTINCT batch_start), count(*),
               sum(dep_delay), sum(arr_delay)
        FROM {LANDED_FLIGHTS} GROUP BY 1"""
    assert_same_rows(
        [row[:5] for row in monthly_stats], run_sql(expected_sql, data_dir)
    )
    assert all(
        row.files_before >= row.batch_count and row.files_after == 1
        for row in monthly_stats
    )
