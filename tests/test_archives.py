"""Test archive jobs against a line-by-line reference implementation that uses the standard library.

The malformed lines and corrupt archives are synthetic test data.
"""

import csv
import io
import re
import zipfile
import zlib
from decimal import Decimal
from pathlib import PurePosixPath
from types import SimpleNamespace

import pytest

from flightlens.jobs.archives import clean_archives, extract_archive_lines
from flightlens.jobs.quarantine import RejectedInput
from flightlens.operators.archive_audit import audit_archives
from flightlens.plans import ingest, shared_sql, steps, streams
from flightlens.schema import FLIGHT_COLUMNS, REQUIRED_COLUMNS
from flightlens.sources.archives import (
    inflate_archives,
    read_archives,
    select_archives_in_scope,
    split_blocks,
)
from flightlens.sources.manifest import build_manifest
from tests.support import (
    HEADER,
    create_arrow_table,
    assert_same_rows,
    write_landing_file,
    records,
    to_sorted_rows,
    run_sql,
    settings,
    table,
    text_lines,
    zipped,
)


def parse_csv_fields(line: str) -> list[str]:
    return next(csv.reader([line.removesuffix(",")]))


def parse_line(header: list[str], line: str) -> str | tuple:
    """Return the line's nine values, or its rejection reason if it is invalid."""
    fields = parse_csv_fields(line)
    if len(fields) != len(header):
        return "field_count"
    *values, flag = (fields[header.index(name)] for name in REQUIRED_COLUMNS)
    return (
        (*values, int(Decimal(flag) == 1))
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", flag)
        else "bad_flag"
    )


def unpack(archive: SimpleNamespace) -> SimpleNamespace:
    archive.month, archive.lines, archive.outcomes = (
        (archive.file_year, archive.file_month),
        [],
        [],
    )
    try:
        member = zipfile.ZipFile(io.BytesIO(archive.zip_bytes)).read(
            PurePosixPath(archive.file_path).stem + ".csv"
        )
    except KeyError:
        archive.status = "no_member"
    except (zipfile.BadZipFile, zlib.error):
        archive.status = "corrupt"
    else:
        archive.header, *archive.lines = re.split(
            r"\r?\n", re.sub(r"\r?\n\Z", "", member.decode())
        )
        header = parse_csv_fields(archive.header)
        archive.status = "ok" if set(REQUIRED_COLUMNS) <= set(header) else "bad_header"
        if archive.status == "ok":
            archive.outcomes = [parse_line(header, line) for line in archive.lines]
    archive.clean = {
        line_no: row
        for line_no, row in enumerate(archive.outcomes)
        if isinstance(row, tuple)
    }
    return archive


@pytest.fixture
def months(data_dir) -> set[tuple]:
    return {
        (row.file_year, row.file_month) for row in records(data_dir, "month_manifest")
    }


@pytest.fixture
def archives(data_dir) -> list[SimpleNamespace]:
    return [unpack(archive) for archive in records(data_dir, "monthly_archives")]


@pytest.fixture
def listed(archives, months) -> list[SimpleNamespace]:
    return [archive for archive in archives if archive.month in months]


def run_sql_on_clean_rows(build_sql, archives):
    string_fields = ", ".join(f"{name} string" for name in FLIGHT_COLUMNS[:-1])
    schema = f"file_year int, file_month int, {string_fields}, cancelled int, batch_start int"
    clean = create_arrow_table(
        schema,
        [
            (*archive.month, *row, 0)
            for archive in archives
            for row in archive.clean.values()
        ],
    )
    return run_sql(build_sql(shared_sql.typed_flights("clean")), clean=clean)


def test_clean_archives(spark, data_dir, listed):
    expected = [
        (*archive.month, *row) for archive in listed for row in archive.clean.values()
    ]
    assert expected
    assert_same_rows(ingest.clean_archives(spark, data_dir), expected)


def test_extract_archive_lines(spark, data_dir, listed):
    expected = [
        (a.archive_id, *a.month, a.header, *line)
        for a in listed
        for line in enumerate(a.lines)
    ]
    assert_same_rows(ingest.extract_archive_lines(spark, data_dir), expected)


def test_read_zipped_csv(spark, data_dir, archives):
    expected = [
        (a.archive_id, a.file_path, *a.month, a.header, *line)
        for a in archives
        for line in enumerate(a.lines)
    ]
    assert_same_rows(steps.read_zipped_csv(spark, data_dir), expected)


def test_audit_archives(spark, data_dir, archives, months):
    def build_expected_row(archive):
        if archive.month not in months:
            return archive.archive_id, "skipped", 0, 0, 0, 0
        rejected_counts = [
            archive.outcomes.count(reason) for reason in ("field_count", "bad_flag")
        ]
        return (
            archive.archive_id,
            archive.status,
            len(archive.outcomes),
            *rejected_counts,
            len(archive.clean),
        )

    assert_same_rows(
        ingest.audit_archives(spark, data_dir), map(build_expected_row, archives)
    )


def test_count_rows_by_month(spark, data_dir, archives, months):
    def build_expected_row(month):
        month_archives = [archive for archive in archives if archive.month == month]
        valid = [archive for archive in month_archives if archive.status == "ok"]
        status = "ok" if valid else "corrupt" if month_archives else "missing"
        return (
            *month,
            len(month_archives),
            len(valid),
            sum(len(archive.clean) for archive in valid),
            status,
        )

    assert_same_rows(
        ingest.count_rows_by_month(spark, data_dir), map(build_expected_row, months)
    )


def test_duplicate_archives(spark, data_dir, listed):
    first_id_by_content, expected = {}, []
    for archive in sorted(
        listed, key=lambda archive: (archive.modified_at, archive.archive_id)
    ):
        original_id = first_id_by_content.setdefault(
            archive.zip_bytes, archive.archive_id
        )
        if archive.zip_bytes is not None and original_id != archive.archive_id:
            expected.append(
                (archive.archive_id, archive.file_path, *archive.month, original_id)
            )
    assert_same_rows(ingest.duplicate_archives(spark, data_dir), expected)


def test_misfiled_flights(spark, data_dir, listed):
    def build_sql(flights: str) -> str:
        return f"""
        SELECT file_year, file_month, count(*), count(*) FILTER (dated < filed), count(*) FILTER (dated > filed),
               count(*) FILTER (dated IS NULL)
        FROM (SELECT *, year(flight_date) * 12 + month(flight_date) AS dated, file_year * 12 + file_month AS filed
              FROM {flights})
        GROUP BY ALL"""

    assert_same_rows(
        ingest.misfiled_flights(spark, data_dir),
        run_sql_on_clean_rows(build_sql, listed),
    )


def test_archives_to_rankings(spark, data_dir, listed):
    expected = run_sql_on_clean_rows(shared_sql.three_rankings, listed)
    assert_same_rows(ingest.archives_to_rankings(spark, data_dir), expected)


def test_chained_streams_rank_every_clean_row(spark, data_dir, listed):
    expected = run_sql_on_clean_rows(shared_sql.three_rankings, listed)
    assert_same_rows(streams.stream_archives_to_rankings(spark, data_dir), expected)


def test_archives_to_itineraries(spark, data_dir, listed):
    expected = run_sql_on_clean_rows(shared_sql.best_pairs, listed).drop_columns(
        "batch_start"
    )
    assert_same_rows(ingest.archives_to_itineraries(spark, data_dir), expected)


def test_stream_ingest_archives(spark, data_dir, listed):
    expected = [
        (a.archive_id, line_no, ",".join(map(str, row)))
        for a in listed
        for line_no, row in a.clean.items()
    ]
    assert_same_rows(streams.stream_ingest_archives(spark, data_dir), expected)


def test_union_months(spark, data_dir, archives):
    unzipped_sql = f"SELECT 'unzipped', file_year, file_month, {shared_sql.FLIGHT_COLUMNS_SQL} FROM {shared_sql.VALIDATED_RAW_LINES}"
    expected = to_sorted_rows(run_sql(f"{unzipped_sql} WHERE reason IS NULL", data_dir))
    expected += [
        ("zipped", *archive.month, *row)
        for archive in archives
        for row in archive.clean.values()
    ]
    assert_same_rows(steps.union_months(spark, data_dir), expected)


def test_default_manifest_matches_stored_manifest(spark, small_dir):
    expected = [
        (row.file_year, row.file_month) for row in records(small_dir, "month_manifest")
    ]
    assert len(expected) == 240
    assert_same_rows(build_manifest(spark), expected)


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 100])
def test_extracted_lines_are_independent_of_block_size(spark, block_bytes):
    lines = ["é" * 5, "", "", "lone\rreturn", "\U0001f6eb,x", "", "last\r"]
    zip_bytes = zipped({"m.csv": "\r\n".join(["head", *lines])})
    archive_df = table(
        spark, "monthly_archives", [(1, "m.zip", 2008, 1, None, zip_bytes)]
    )
    lines_df = split_blocks(inflate_archives(archive_df, block_bytes))
    assert_same_rows(
        lines_df.select("header_line", "line_no", "line_text"),
        [("head", *n) for n in enumerate(lines)],
    )


JANUARY_CSV = """\
"FlightDate","UniqueCarrier","FlightNum","Origin","City","Dest","CRSDepTime","DepDelay","ArrDelay","Cancelled","Origin",
2008-01-03,"AA","0101","ORD","Chicago, IL","LAX","0800",10.00,20.00,0.00,"ZZZ",
2008-01-04,"UA","102","ORD","Chicago, IL","JFK","1330",,,1.00,"ZZZ",
2008-01-05,"DL","103","JFK","New York, NY","ORD","2400",-4.00,,2.00,"ZZZ",
"""
FEBRUARY_CSV = """\
"Cancelled","ArrDelay","DepDelay","CRSDepTime","Dest","Origin","FlightNum","UniqueCarrier","FlightDate",
0.00,-7.00,1.00,"0615","ORD","CMI","104","MQ",2008-02-01,
"""
CLEAN_LINES = [
    "0101,AA,ORD,LAX,2008-01-03,0800,10.00,20.00,0",
    "102,UA,ORD,JFK,2008-01-04,1330,,,1",
    "103,DL,JFK,ORD,2008-01-05,2400,-4.00,,0",
    "104,MQ,CMI,ORD,2008-02-01,0615,1.00,-7.00,0",
]


class TestFolderOfArchives:
    @pytest.fixture(autouse=True)
    def deliver(self, spark, tmp_path):
        self.source, self.output = tmp_path / "zips", tmp_path / "out"
        for month, text in {
            1: JANUARY_CSV,
            2: FEBRUARY_CSV,
            3: f"{HEADER}\ncut,line\n",
            11: JANUARY_CSV,
        }.items():
            write_landing_file(
                self.source / f"2008/on_time_2008_{month}.zip",
                zipped({f"on_time_2008_{month}.csv": text}),
            )
        write_landing_file(self.source / "2008/on_time_2008_4.zip", b"not a zip file")

    def archives(self, spark):
        return read_archives(spark, str(self.source))

    def clean(self, spark, first, last, **options):
        return clean_archives(
            self.archives(spark),
            build_manifest(spark, first, last),
            str(self.output),
            **options,
        )

    def stored(self, spark, name, *columns):
        return to_sorted_rows(
            spark.read.parquet(str(self.output / name)).select(*columns)
        )

    def test_outputs_are_complete_and_rerun_is_idempotent(self, spark):
        write_landing_file(self.output / "unrelated.txt", "kept")
        write_landing_file(
            self.source / "notes.zip", zipped({"notes.csv": JANUARY_CSV})
        )
        for _ in range(2):
            self.clean(spark, "2008-01", "2008-12")
        assert text_lines(self.output / "published") == CLEAN_LINES
        assert all(
            part.suffix == ".gz" for part in (self.output / "published").rglob("part-*")
        )
        assert (self.output / "clean/file_year=2008/file_month=2").is_dir()
        assert (self.output / "unrelated.txt").read_text() == "kept"

        quarantine_df = spark.read.parquet(str(self.output / "quarantine"))
        assert to_sorted_rows(
            quarantine_df.select("file_month", "line_no", "reason", "line_text")
        ) == [
            (3, 0, "field_count", "cut,line"),
            (4, None, "corrupt", None),
            (None, None, "bad_name", None),
        ]
        report_df = spark.read.parquet(str(self.output / "months")).select(
            "status", "clean_rows"
        )
        assert to_sorted_rows(report_df) == [
            ("corrupt", 0),
            *[("missing", 0)] * 6,
            ("ok", 0),
            ("ok", 1),
            ("ok", 3),
        ]

    def test_incremental_run_preserves_existing_months(self, spark):
        self.clean(spark, "2008-01", "2008-01", strict=True)
        january_files = set((self.output / "published").rglob("part-*"))
        self.clean(spark, "2008-02", "2008-02", strict=True)
        assert text_lines(self.output / "published") == CLEAN_LINES
        assert january_files < set((self.output / "published").rglob("part-*"))

    def test_appending_second_feed_is_idempotent(self, spark):
        self.clean(spark, "2008-01", "2008-02")
        self.source = self.source.with_name("second feed+1")
        write_landing_file(
            self.source / "other é_2008_2.zip",
            zipped({"other é_2008_2.csv": FEBRUARY_CSV}),
        )
        for _ in range(2):
            assert (
                self.clean(
                    spark, "2008-01", "2008-02", append=True, strict=True
                ).count()
                == 5
            )
        assert text_lines(self.output / "published") == [*CLEAN_LINES, CLEAN_LINES[-1]]
        assert self.stored(
            spark, "months", "file_month", "clean_rows", "kept_rows"
        ) == [(1, 0, 3), (2, 1, 1)]

    def test_zero_byte_archive_is_reported_corrupt_and_existing_rows_are_retained(
        self, spark
    ):
        self.clean(spark, "2008-01", "2008-01")
        write_landing_file(self.source / "2008/on_time_2008_1.zip", b"")
        with pytest.raises(RejectedInput, match=r"on_time_2008_1\.zip.*reason=corrupt"):
            self.clean(spark, "2008-01", "2008-01", strict=True)
        self.clean(spark, "2008-01", "2008-01")
        assert self.stored(
            spark, "months", "archives", "status", "clean_rows", "kept_rows"
        ) == [(1, "corrupt", 0, 3)]
        status_df = audit_archives(self.archives(spark), build_manifest(spark)).select(
            "status"
        )
        assert to_sorted_rows(status_df) == [
            ("corrupt",),
            ("corrupt",),
            ("ok",),
            ("ok",),
            ("skipped",),
        ]

    def test_row_with_embedded_comma_is_stored_but_not_published(self, spark):
        write_landing_file(
            self.source / "t_2008_5.zip",
            zipped({"t_2008_5.csv": FEBRUARY_CSV.replace('"104"', '"1,4"')}),
        )
        assert to_sorted_rows(
            self.clean(spark, "2008-05", "2008-05").select("flight_num")
        ) == [("1,4",)]
        assert text_lines(self.output / "published") == []
        assert self.stored(spark, "months", "clean_rows", "unpublished_rows") == [
            (1, 1)
        ]

    def test_strict_mode_reports_error_and_writes_only_quarantine(self, spark):
        with pytest.raises(
            RejectedInput, match=r"on_time_2008_3\.zip.*line_no=0, reason=field_count"
        ):
            self.clean(spark, "2008-01", "2008-03", strict=True)
        assert [path.name for path in self.output.iterdir()] == ["quarantine"]

    def test_extraction_reports_unreadable_archives(self, spark):
        assert (
            extract_archive_lines(
                self.archives(spark), build_manifest(spark), str(self.output)
            ).count()
            == 5
        )
        unreadable_df = spark.read.parquet(str(self.output / "unreadable"))
        assert to_sorted_rows(unreadable_df.select("file_month", "status")) == [
            (4, "corrupt")
        ]

    def test_out_of_scope_archives_are_not_read(self, spark):
        write_landing_file(self.source / "2008/on_time_2008_2.zip", bytes(5000))
        january_df = select_archives_in_scope(
            self.archives(spark), build_manifest(spark, "2008-01", "2008-01")
        )
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "4000"}):
            assert len(january_df.select("zip_bytes").collect()) == 1
