"""Tests for streaming jobs on real files, covering multiple micro-batches, out-of-order data, restarts and crashes."""

import os
import time
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightlens.operators.rankings import CARRIERS_BY_ROUTE
from flightlens.plans import ingest_sql, streams, streams_sql
from flightlens.schema import FLIGHT_COLUMNS, TABLE_SCHEMAS
from flightlens.sources import files as file_system
from flightlens.sources.manifest import build_manifest
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.sinks import append_once
from flightlens.sources.tables import read_table, table_path
from flightlens.streaming.batches import BatchItineraries, BatchRanking, BatchReports
from flightlens.streaming.job import StreamJob, checkpoint_path
from flightlens.streaming.loading import LoadFlights
from flightlens.streaming.progress import finished_files
from flightlens.streaming.relays import (
    DeduplicateLines,
    IngestArchives,
    IngestedRankings,
)
from flightlens.streaming.running import (
    DailyAirportDelay,
    RunningItineraries,
    RunningRankings,
    TripDemand,
)
from tests.support import (
    HEADER,
    create_arrow_table,
    assert_same_rows,
    write_landing_file,
    records,
    to_sorted_rows,
    run_sql,
    text_lines,
    zipped,
)

FIRST_FLIGHT = "101,AA,ORD,LAX,2008-01-03,0800,10.00,20.00,0"
SECOND_FLIGHT = "102,AA,ORD,LAX,2008-01-04,0900,20.00,,0"
THIRD_FLIGHT = "103,UA,ORD,LAX,2008-01-03,1000,-4.00,-10.00,0"


def crash_before_commit(job: StreamJob) -> None:
    """Write all outputs of the job's next micro-batch, then fail before Spark commits it."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.drain()


def run_with_interruptions(new_job, spark, odd_dir, tmp_path) -> StreamJob:
    """Run a job on the edge-case lines, landed as text files so that batches are split, arrive late and replay."""
    lines_by_file = defaultdict(list)
    for line in sorted(records(odd_dir, "landed_lines"), key=lambda line: line.line_no):
        lines_by_file[line.file_id].append(line)

    def land_files(*file_ids: int) -> StreamJob:
        for file_id in file_ids:
            lines = lines_by_file.pop(file_id)
            write_landing_file(
                tmp_path / f"in/{file_id}.txt",
                [line.line_text for line in lines],
                lines[0].landed_at.timestamp(),
            )
        return new_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    land_files(20, 5, 9, 1).drain()
    crash_before_commit(land_files(3, 4))
    job = land_files(8)
    job.drain()
    assert not lines_by_file
    return job


@pytest.mark.parametrize(
    ("new_job", "statement"),
    [
        (BatchReports, streams_sql.STREAM_ALL_QUERIES),
        (
            partial(BatchRanking, ranking=CARRIERS_BY_ROUTE),
            streams_sql.STREAM_TOP_CARRIERS_BY_ROUTE,
        ),
        (BatchItineraries, streams_sql.STREAM_BEST_ITINERARIES),
        (RunningRankings, streams_sql.STREAM_RUNNING_RANKINGS),
        (RunningItineraries, streams_sql.STREAM_CROSS_BATCH_ITINERARIES),
        (DailyAirportDelay, streams_sql.STREAM_DAILY_AIRPORT_DELAY),
    ],
    ids=[
        "reports",
        "batch_ranking",
        "batch_itineraries",
        "rankings",
        "itineraries",
        "daily_delay",
    ],
)
def test_interruptions_do_not_change_the_result(
    spark, odd_dir, tmp_path, new_job, statement
):
    job = run_with_interruptions(new_job, spark, odd_dir, tmp_path)
    assert_same_rows(job.result(), run_sql(statement, odd_dir))


def test_stateful_micro_batch_can_be_recomputed_after_cache_eviction(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_sections_of = PartitionedTable.sections_of

    def clear_cache_after_first_use(table, rows):
        sections = original_sections_of(table, rows)
        spark.catalog.clearCache()
        return sections

    monkeypatch.setattr(PartitionedTable, "sections_of", clear_cache_after_first_use)
    job = run_with_interruptions(DailyAirportDelay, spark, odd_dir, tmp_path)
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_DAILY_AIRPORT_DELAY, odd_dir)
    )
    assert_same_rows(
        streams.stream_trip_demand(spark, odd_dir),
        run_sql(streams_sql.STREAM_TRIP_DEMAND, odd_dir),
    )


def test_interrupted_load_writes_every_line_exactly_once(spark, odd_dir, tmp_path):
    job = run_with_interruptions(LoadFlights, spark, odd_dir, tmp_path)
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_LOAD_FLIGHTS, odd_dir))
    assert_same_rows(
        job.flights.read().select(*FLIGHT_COLUMNS),
        run_sql(streams_sql.STREAM_FLIGHTS, odd_dir),
    )
    malformed = run_sql(ingest_sql.QUARANTINE_LANDED_LINES, odd_dir).drop_columns(
        "file_id"
    )
    assert_same_rows(
        spark.read.parquet(f"{job.output}/quarantine").select(*malformed.column_names),
        malformed,
    )


def test_each_batch_writes_its_own_report_and_restart_is_idempotent(spark, tmp_path):
    write_landing_file(tmp_path / "in/a.txt", [FIRST_FLIGHT], at=1000)
    write_landing_file(tmp_path / "in/b.txt", [SECOND_FLIGHT], at=1005)
    write_landing_file(tmp_path / "in/c.txt", [THIRD_FLIGHT], at=1009)
    write_landing_file(tmp_path / "in/empty.txt", [], at=1010)
    job = BatchReports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    job.drain(max_files=1)
    assert text_lines(tmp_path / "out/g2q1/batch_start=1000") == ["ORD,AA:10.0"]
    assert text_lines(tmp_path / "out/g2q1/batch_start=1005") == ["ORD,AA:20.0 UA:-4.0"]

    files_before_restart = set((tmp_path / "out").rglob("part-*"))
    job.drain()
    assert set((tmp_path / "out").rglob("part-*")) == files_before_restart


def test_running_job_ingests_files_regardless_of_age(spark, tmp_path):
    (tmp_path / "in").mkdir()
    queries = DeduplicateLines(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).start()

    def await_output(*lines: str) -> None:
        deadline = time.monotonic() + 120
        while sorted(
            sum(map(text_lines, tmp_path.glob("out/lines/micro_batch=*")), [])
        ) != list(lines):
            assert (
                all(query.isActive for query in queries) and time.monotonic() < deadline
            )
            time.sleep(0.2)

    try:
        write_landing_file(tmp_path / "in/a.txt", [FIRST_FLIGHT])
        await_output(FIRST_FLIGHT)
        write_landing_file(
            tmp_path / "in/b.txt", [FIRST_FLIGHT, SECOND_FLIGHT], at=1000
        )
        await_output(FIRST_FLIGHT, SECOND_FLIGHT)
    finally:
        for query in queries:
            query.stop()
    assert "RocksDB" in (tmp_path / "out/_checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(name, None) is None for name in DeduplicateLines.settings)


def test_deduplication_emits_only_the_first_occurrence_of_each_line(spark, tmp_path):
    def create_job() -> DeduplicateLines:
        return DeduplicateLines(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    write_landing_file(
        tmp_path / "in/z.txt",
        ["malformed", f"{FIRST_FLIGHT},extra", FIRST_FLIGHT],
        at=1000,
    )
    write_landing_file(tmp_path / "in/a.txt", [FIRST_FLIGHT], at=1001)
    create_job().drain()
    write_landing_file(
        tmp_path / "in/b.txt",
        [FIRST_FLIGHT, FIRST_FLIGHT, SECOND_FLIGHT, SECOND_FLIGHT],
        at=2000,
    )
    crash_before_commit(create_job())
    write_landing_file(
        tmp_path / "in/c.txt", [THIRD_FLIGHT, SECOND_FLIGHT, FIRST_FLIGHT], at=10**9
    )

    assert to_sorted_rows(create_job().drain().select("clean_line", "line_no")) == [
        (FIRST_FLIGHT, 1),
        (SECOND_FLIGHT, 2),
        (THIRD_FLIGHT, 0),
    ]
    assert text_lines(tmp_path / "out/lines") == [
        FIRST_FLIGHT,
        SECOND_FLIGHT,
        THIRD_FLIGHT,
    ]


def test_downstream_job_reads_each_archive_once_despite_upstream_crash(spark, tmp_path):
    def land_archive(month: int, *lines: str) -> IngestArchives:
        write_landing_file(
            tmp_path / f"in/t_2008_{month}.zip",
            zipped({f"t_2008_{month}.csv": "\n".join([HEADER, *lines])}),
        )
        return IngestArchives(
            spark, str(tmp_path / "in"), str(tmp_path / "clean"), build_manifest(spark)
        )

    downstream_job = DailyAirportDelay(
        spark, str(tmp_path / "clean/lines"), str(tmp_path / "daily")
    )
    crash_before_commit(land_archive(1, FIRST_FLIGHT, "cut"))
    downstream_job.drain()
    land_archive(11, SECOND_FLIGHT)
    land_archive(2, THIRD_FLIGHT).drain()

    assert text_lines(tmp_path / "clean/lines") == [FIRST_FLIGHT, THIRD_FLIGHT]
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean/quarantine")).select("line_text")
    ) == [("cut",)]
    assert to_sorted_rows(
        downstream_job.drain().select("flight_count", "avg_delay")
    ) == [(2, 3.0)]


def test_first_occurrence_is_independent_of_micro_batch_boundaries(spark, tmp_path):
    source = tmp_path / "landed_lines.parquet"
    source.mkdir()

    def land_file(file_id: int, at: int) -> None:
        pq.write_table(
            create_arrow_table(
                TABLE_SCHEMAS["landed_lines"], [(file_id, 0, 7, FIRST_FLIGHT)]
            ),
            source / f"{at}.parquet",
        )
        os.utime(source / f"{at}.parquet", (at, at))

    single_batch_job, per_file_job, restarted_job = (
        DeduplicateLines(spark, str(source), str(tmp_path / name)) for name in "abc"
    )
    land_file(2, at=1000)
    restarted_job.drain()
    land_file(1, at=2000)
    crash_before_commit(
        DeduplicateLines(spark, restarted_job.source, restarted_job.output)
    )
    land_file(3, at=3000)
    for job, max_files in (
        (single_batch_job, None),
        (per_file_job, 1),
        (restarted_job, None),
    ):
        assert to_sorted_rows(job.drain(max_files)) == [(FIRST_FLIGHT, 1, 7)]
        assert text_lines(Path(job.output) / "lines") == [FIRST_FLIGHT]


@pytest.mark.parametrize("source", ["in", "landed_lines.parquet"])
@pytest.mark.parametrize(
    "new_job",
    [
        BatchReports,
        partial(BatchRanking, ranking=CARRIERS_BY_ROUTE),
        BatchItineraries,
        LoadFlights,
    ],
)
def test_micro_batch_is_read_once(spark, tmp_path, new_job, source):
    lines = [FIRST_FLIGHT, SECOND_FLIGHT, "malformed"]
    write_landing_file(tmp_path / "in/a.txt", lines)
    landed_lines = create_arrow_table(
        TABLE_SCHEMAS["landed_lines"], [(1, 0, *line) for line in enumerate(lines)]
    )
    pq.write_table(landed_lines, tmp_path / "landed_lines.parquet")
    (query,) = new_job(spark, str(tmp_path / source), str(tmp_path / "out")).start(
        until_drained=True
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(lines)


def test_files_read_per_load_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    original_read_folders = PartitionedTable._read_folders
    file_counts = []

    def read_and_count_files(table, folders):
        df = original_read_folders(table, folders)
        file_counts[-1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(PartitionedTable, "_read_folders", read_and_count_files)
    for day in range(4):
        file_counts.append(0)
        write_landing_file(
            tmp_path / f"in/{day}.txt", [FIRST_FLIGHT], at=day * 86_400 + 1000
        )
        (query,) = LoadFlights(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).start(until_drained=True)
        query.awaitTermination()
    assert file_counts == [1, 2, 2, 2]


def test_committed_files_can_be_moved_out_of_source_directory(spark, tmp_path):
    def create_job() -> DailyAirportDelay:
        return DailyAirportDelay(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    write_landing_file(tmp_path / "in/a.txt", [FIRST_FLIGHT])
    create_job().drain()
    write_landing_file(tmp_path / "in/b.txt", [THIRD_FLIGHT])
    crash_before_commit(create_job())
    assert to_sorted_rows(
        finished_files(spark, checkpoint_path(create_job().output))
    ) == [((tmp_path / "in/a.txt").as_uri(),)]
    (tmp_path / "in/a.txt").rename(tmp_path / "a.txt")
    assert to_sorted_rows(create_job().drain().select("flight_count", "avg_delay")) == [
        (2, 3.0)
    ]


def test_interrupted_move_resumes_with_the_same_file_names(
    spark, tmp_path, monkeypatch
):
    def move_one_file_and_fail(_, source, target):
        part_file = min(Path(source).glob("part-*"))
        Path(target).mkdir()
        part_file.rename(Path(target) / part_file.name)
        raise InterruptedError

    df = spark.range(4, numPartitions=4).selectExpr("string(id)")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(file_system, "rename", move_one_file_and_fail)
        append_once(df, str(tmp_path), 0, "text")
    (moved_file,) = tmp_path.glob("micro_batch=0/part-*")
    for _ in range(2):
        append_once(df, str(tmp_path), 0, "text")
    assert text_lines(tmp_path) == ["0", "1", "2", "3"] and moved_file.exists()


def test_archive_stream_quarantines_empty_and_misnamed_files_without_losing_flights(
    spark, tmp_path
):
    lines = [
        '"1,3",DL,ORD,LAX,2008-01-03,0800,5.00,1.00,0',
        "2,DL,ORD,LAX,2008-01-03,0800,50.00,NA,0",
    ]
    write_landing_file(
        tmp_path / "in/a b/t_2008_1.zip",
        zipped({"t_2008_1.csv": "\n".join([HEADER, *lines])}),
        at=1000,
    )
    write_landing_file(
        tmp_path / "in/t_2008_13.zip",
        zipped({"t_2008_13.csv": f"{HEADER}\n{FIRST_FLIGHT}"}),
        at=1001,
    )
    write_landing_file(tmp_path / "in/t_2008_3.zip", b"", at=1002)
    write_landing_file(tmp_path / "in/t_2008_11.zip", b"", at=1003)
    ingest_job = IngestArchives(
        spark, str(tmp_path / "in"), str(tmp_path / "clean"), build_manifest(spark)
    )
    assert ingest_job.drain(max_files=2).count() == 2

    quarantined_df = spark.read.parquet(f"{ingest_job.output}/quarantine").select(
        "file_month", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [
        (1, "comma_in_value"),
        (13, "bad_name"),
        (3, "corrupt"),
    ]
    assert text_lines(tmp_path / "clean/lines") == lines[1:]
    ranked_df = IngestedRankings(
        spark, ingest_job.output, str(tmp_path / "ranked")
    ).drain()
    assert to_sorted_rows(ranked_df.select("origin", "avg_delay")) == [
        ("ORD", 1.0),
        ("ORD", 27.5),
        ("ORD", 27.5),
    ]


def test_requests_are_counted_once_across_retries_and_crashes(spark, odd_dir, tmp_path):
    requests = pq.read_table(table_path(odd_dir, "trip_requests"))
    source = tmp_path / "requests.parquet"
    source.mkdir()

    def land_requests(shard: int) -> TripDemand:
        pq.write_table(
            requests.take(list(range(shard, requests.num_rows, 3))),
            source / f"{shard}.parquet",
        )
        return TripDemand(
            spark,
            str(source),
            str(tmp_path / "out"),
            read_table(spark, odd_dir, "flights"),
        )

    land_requests(0).drain()
    crash_before_commit(land_requests(1))
    assert_same_rows(
        land_requests(2).drain(), run_sql(streams_sql.STREAM_TRIP_DEMAND, odd_dir)
    )
