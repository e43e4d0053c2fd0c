"""Test loading directories of raw and clean text files. The malformed lines are synthetic test data."""

import gzip

import pytest

from flightlens.jobs.history import export_clean
from flightlens.jobs.loading import clean_raw_files_strict, load_flights
from flightlens.jobs.quarantine import RejectedInput
from flightlens.operators.cleaning import validate_lines, with_parsed_header
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources.landing import read_landed_lines
from flightlens.sources.raw_files import read_raw_lines
from flightlens.sources.tables import read_table
from tests.support import (
    HEADER,
    assert_same_rows,
    get_executed_plan,
    flight,
    write_landing_file,
    to_sorted_rows,
    settings,
)

LINE = "0101,AA,ORD,LAX,2008-01-03,0800,10.00,,0"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(2000)]
    write_landing_file(tmp_path / "a.txt", "\r\n".join(lines))
    write_landing_file(
        tmp_path / "deeper/b.txt.gz", gzip.compress("\n".join(lines).encode())
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_landed_lines(spark, str(tmp_path))
        assert_same_rows(
            lines_df.select("line_no", "line_text"), [*enumerate(lines)] * 2
        )


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    write_landing_file(
        tmp_path / "in/day one.txt",
        [f"{LINE},tenth", "", LINE.removesuffix(",0"), LINE],
    )
    lines_df = read_landed_lines(spark, str(tmp_path / "in"))

    loaded_df = load_flights(lines_df, str(tmp_path / "lenient"))
    assert_same_rows(
        loaded_df.drop("file_id"), [(0, *flight(LINE)), (3, *flight(LINE))]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "lenient/quarantine")).select(
        "line_no", "reason", "field_count"
    )
    assert to_sorted_rows(quarantine_df) == [(1, "short_line", 1), (2, "short_line", 8)]

    with pytest.raises(RejectedInput, match="2 rejected.*one.txt.*short_line"):
        load_flights(lines_df, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict/flights.parquet").exists()


def test_export_round_trips_and_is_idempotent(spark, odd_dir, tmp_path):
    flights_df = read_table(spark, odd_dir, "flights")
    for _ in range(2):
        export_clean(flights_df, str(tmp_path))
    loaded_df = load_flights(
        read_landed_lines(spark, str(tmp_path / "published")),
        str(tmp_path),
        strict=True,
    )
    assert_same_rows(loaded_df.select(*FLIGHT_COLUMNS), flights_df)


def test_raw_files_are_fully_loaded_or_rejected_with_first_error(spark, tmp_path):
    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    write_landing_file(tmp_path / "in/t_2008_1.csv", [HEADER, LINE])
    write_landing_file(
        tmp_path / "in/t_2008_2.csv", [reverse_fields(HEADER), reverse_fields(LINE)]
    )
    write_landing_file(tmp_path / "in/t_2008_3.csv", [HEADER, LINE, LINE + "x", "cut"])
    clean_df = clean_raw_files_strict(
        read_raw_lines(spark, str(tmp_path / "in")), str(tmp_path)
    )

    assert (
        to_sorted_rows(clean_df.drop("file_id")) == [(0, *LINE.split(",")[:-1], 0)] * 2
    )
    (rejected_file,) = spark.read.parquet(str(tmp_path / "refused")).collect()
    assert rejected_file.file_path.endswith("t_2008_3.csv")
    assert (
        rejected_file.line_no,
        rejected_file.reason,
        rejected_file.failing_lines,
    ) == (1, "bad_flag", 2)


def test_headers_over_broadcast_threshold_give_same_result_without_shuffle(
    spark, odd_dir
):
    raw_df = read_table(spark, odd_dir, "raw_lines")
    broadcast_df = validate_lines(with_parsed_header(raw_df))
    fallback_df = validate_lines(with_parsed_header(raw_df, broadcast_bytes=10))
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert "Exchange" not in get_executed_plan(fallback_df)
    assert_same_rows(fallback_df, broadcast_df)
