"""Tests for incremental monthly publishing, with reruns and interruptions. The corrupt inputs are synthetic."""

import pytest

from flightlens.cli import main
from flightlens.jobs.publishing import PublishedMonths
from flightlens.plans.ingest import publish_new_months
from flightlens.sources import files
from tests.support import (
    HEADER,
    get_file_mtimes,
    write_landing_file,
    records,
    to_sorted_rows,
    text_lines,
    zipped,
)
from tests.test_archives import unpack

JANUARY = ["1,AA,ORD,LAX,2008-01-03,0800,,2.00,0"] * 2
FEBRUARY = ["2,UA,LAX,ORD,2008-02-03,0900,1.00,,1"]
EXPECTED_PUBLISHED_ROWS = [
    (2008, 1, 1, JANUARY[0]),
    (2008, 1, 1, JANUARY[1]),
    (2008, 2, 2, FEBRUARY[0]),
]


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that publishes 2008 up to a given month. January has a truncated line; March is corrupt."""
    for month, lines in ((1, [*JANUARY, "cut"]), (2, FEBRUARY)):
        write_landing_file(
            tmp_path / f"zips/t_2008_{month}.zip",
            zipped({f"t_2008_{month}.csv": "\n".join([HEADER, *lines])}),
        )
    write_landing_file(tmp_path / "zips/t_2008_3.zip", b"no zip")
    command = [
        "publish-months",
        f"{tmp_path}/zips",
        f"{tmp_path}/out",
        "--first-month",
        "2008-01",
        "--last-month",
    ]
    return lambda last_month: main([*command, last_month])


def test_incremental_runs_write_only_new_months(spark, tmp_path, publish):
    output_dir = tmp_path / "out"
    publish("2008-01")
    january_mtimes = get_file_mtimes(
        output_dir / "published/file_year=2008/file_month=1"
    )
    publish("2008-03")
    assert (
        get_file_mtimes(output_dir / "published/file_year=2008/file_month=1")
        == january_mtimes
    )
    assert (
        to_sorted_rows(PublishedMonths(spark, str(output_dir)).read())
        == EXPECTED_PUBLISHED_ROWS
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "file_month", "line_no", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [
        (1, 2, "field_count"),
        (3, None, "corrupt"),
    ]

    all_mtimes = get_file_mtimes(output_dir)
    publish("2008-03")
    assert get_file_mtimes(output_dir) == all_mtimes


def test_partial_month_is_not_read_until_next_run_completes_it(
    spark, tmp_path, publish, monkeypatch
):
    published = PublishedMonths(spark, f"{tmp_path}/out")
    publish("2008-01")
    with monkeypatch.context() as patch:
        patch.setattr(files, "mark_all", lambda *_: None)
        publish("2008-02")
    (part_file,) = (tmp_path / "out/published/file_year=2008/file_month=2").glob(
        "part-*"
    )
    part_file.write_bytes(part_file.read_bytes()[:12])
    assert to_sorted_rows(published.read()) == EXPECTED_PUBLISHED_ROWS[:2]

    publish("2008-02")
    assert to_sorted_rows(published.read()) == EXPECTED_PUBLISHED_ROWS
    assert text_lines(tmp_path / "out/published") == JANUARY + FEBRUARY


def test_query_returns_every_valid_line_with_its_run_number(spark, data_dir):
    manifest_months = {
        (row.file_year, row.file_month) for row in records(data_dir, "month_manifest")
    }
    expected = [
        (
            *archive.month,
            1 if archive.file_year < 2008 else 2,
            ",".join(map(str, values)),
        )
        for archive in map(unpack, records(data_dir, "monthly_archives"))
        if archive.month in manifest_months
        for values in archive.clean.values()
    ]
    assert to_sorted_rows(publish_new_months(spark, data_dir)) == to_sorted_rows(
        expected
    )
