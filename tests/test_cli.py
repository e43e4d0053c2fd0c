"""End-to-end tests that run each CLI command from its input path to its output path."""

import pyarrow.parquet as pq
import pytest

from flightlens.cli import main
from flightlens.schema import TABLE_SCHEMAS
from tests.support import (
    HEADER,
    create_arrow_table,
    flight,
    write_landing_file,
    text_lines,
    zipped,
)
from tests.test_reports import CONNECTING_FLIGHTS, ITINERARY_LINES

CORRECTION = "201,AA,CMI,ORD,2008-02-28,0700,0.00,-99.00,0"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a directory containing the same flights in every input format."""
    csv_text = "\n".join([HEADER, *CONNECTING_FLIGHTS])
    write_landing_file(
        tmp_path / "zips/t_2008_2.zip", zipped({"t_2008_2.csv": csv_text})
    )
    write_landing_file(tmp_path / "raw/t_2008_2.csv", csv_text)
    write_landing_file(tmp_path / "lines/a.txt", CONNECTING_FLIGHTS)
    tables = {
        "flights": map(flight, CONNECTING_FLIGHTS),
        "flight_reloads": [(1, *flight(CORRECTION))],
        "trip_requests": [(1, None, "CMI", "ORD", "LAX", flight(CORRECTION)[4])],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_archives_to_reports_in_batch_and_streaming_modes(run, tmp_path):
    assert run("clean-archives @zips @clean --strict --skip-months") == 0
    assert run("write-reports @clean/published @batch --top 1 --order best_first") == 0
    assert (
        run("watch-reports @clean/published @stream --top 1 --order best_first --drain")
        == 0
    )
    for output in ("batch", "stream"):
        assert text_lines(tmp_path / output / "g3q2") == ITINERARY_LINES
        assert text_lines(tmp_path / output / "g2q2") == ["CMI,ORD:0.0", "ORD,CMI:0.0"]


@pytest.mark.parametrize(
    ("commands", "result", "rows"),
    [
        (["extract-archives @zips @out"], "lines", 14),
        (["archive-rankings @zips @out"], "clean", 14),
        (["archive-itineraries @zips @out --gap-days 3"], "itineraries", 1),
        (["clean-raw-files @raw @out"], "clean", 14),
        (["quarantine-raw-files @raw @out"], "quarantine", 0),
        (
            [
                "export-flights @flights.parquet @out",
                "load-flights @out/published @out",
            ],
            "flights.parquet",
            14,
        ),
        (["deduplicate-flights @lines @out"], "distinct_flights", 14),
        (["append-months @flight_reloads.parquet @out"], "flights.parquet", 1),
        (
            [
                "store-history @lines @out",
                "replace-months @flight_reloads.parquet @out",
            ],
            "flights.parquet",
            11,
        ),
        (
            [
                "store-history @lines @out",
                "upsert-flights @flight_reloads.parquet @out",
            ],
            "flights.parquet",
            14,
        ),
        (
            [
                "build-route-rankings @lines @out",
                "refresh-route-rankings @flight_reloads.parquet @out",
            ],
            "rankings",
            3,
        ),
        (
            ["watch-batch-ranking @lines @out --drain --ranking origin_carrier"],
            "origin_carrier",
            2,
        ),
        (["watch-batch-itineraries @lines @out --drain"], "itineraries", 2),
        (["watch-rankings @lines @out --drain"], "rankings", 9),
        (["watch-itineraries @lines @out --drain"], "itineraries", 2),
        (["watch-daily-delay @lines @out --drain"], "daily_delay", 7),
        (["watch-archives @zips @out --drain"], "provenance", 14),
        (
            [
                "watch-archives @zips @clean --drain",
                "watch-archive-rankings @clean @out --drain",
            ],
            "rankings",
            9,
        ),
        (["watch-load @lines @out --drain"], "flights.parquet", 14),
        (
            ["watch-record @lines @out --drain --max-files 1"],
            "landed_lines.parquet",
            14,
        ),
        (["watch-deduplicate @lines @out --drain"], "provenance", 14),
        (
            [
                "watch-demand @trip_requests.parquet @out --drain --flights @flights.parquet"
            ],
            "demand",
            1,
        ),
        (
            ["watch-record @lines @out --drain", "list-finished-files @out @out"],
            "finished_files",
            1,
        ),
        (["export-flights @raw @out"], "quarantine", 1),
        (["query @ @out best_stopover"], "best_stopover", 2),
    ],
    ids=lambda value: value[-1].split()[0] if isinstance(value, list) else "",
)
def test_command_writes_expected_row_count(
    spark, run, tmp_path, commands, result, rows
):
    assert [run(command) for command in commands] == [0] * len(commands)
    assert spark.read.parquet(str(tmp_path / "out" / result)).count() == rows


def test_strict_mode_exits_with_error_message(run, capsys):
    assert run("load-flights @raw @out --strict") == 1
    assert "bad_dep_delay" in capsys.readouterr().err
