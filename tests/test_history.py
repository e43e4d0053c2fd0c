"""Test that table updates rewrite only the affected month partitions and are idempotent and restartable."""

import shutil
from pathlib import Path

import pytest

from flightlens.jobs.history import FlightHistory
from flightlens.jobs.route_rankings import RouteRankings
from flightlens.plans import history_sql, rankings_sql
from flightlens.sources.partitioned import PartitionedTable
from flightlens.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def reloads(spark, odd_dir):
    return read_table(spark, odd_dir, "flight_reloads")


@pytest.fixture
def history(spark, odd_dir, tmp_path):
    flight_history = FlightHistory(spark, str(tmp_path))
    flight_history.store(read_table(spark, odd_dir, "flights"))
    return flight_history


def list_data_files(history: FlightHistory) -> set[Path]:
    return set(Path(history.table.path).rglob("part-*"))


@pytest.mark.parametrize(
    ("operation", "months"),
    [
        ("append_new_months", {"2002-05"}),
        ("replace_months", {"2002-05", "2005-06", "2005-07", "2008-02"}),
        ("upsert_flights", {"2002-05", "2005-06", "2005-07", "2008-02"}),
    ],
)
def test_update_rewrites_only_affected_partitions_and_is_idempotent(
    history, reloads, odd_dir, operation, months
):
    files_before = list_data_files(history)
    for _ in range(2):
        getattr(history, operation)(reloads)
        assert_same_rows(
            history.read(), run_sql(getattr(history_sql, operation.upper()), odd_dir)
        )
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(history)
    }
    assert changed_partitions == {f"flight_month={month}-01" for month in months}


def test_upsert_recovers_from_interrupted_commit_without_data_loss(
    history, reloads, odd_dir, monkeypatch
):
    def delete_partition_and_fail(table, df):
        shutil.rmtree(f"{table.path}/flight_month=2008-02-01")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite", delete_partition_and_fail)
        history.upsert_flights(reloads)

    history.upsert_flights(reloads)
    assert_same_rows(history.read(), run_sql(history_sql.UPSERT_FLIGHTS, odd_dir))

    history.replace_months(reloads)
    history.table.recover()
    assert_same_rows(history.read(), run_sql(history_sql.REPLACE_MONTHS, odd_dir))


@pytest.mark.parametrize("operation", ["replace_months", "upsert_flights"])
def test_late_arriving_revision_does_not_overwrite_newer_revision(
    history, reloads, odd_dir, operation
):
    for revision in (3, 1, 2):
        getattr(history, operation)(reloads.filter(reloads.revision == revision))
    assert_same_rows(
        history.read(), run_sql(getattr(history_sql, operation.upper()), odd_dir)
    )


def test_append_retries_incomplete_partition(history, reloads, odd_dir):
    (Path(history.table.path) / "flight_month=2002-05-01").mkdir()
    history.append_new_months(reloads)
    assert_same_rows(history.read(), run_sql(history_sql.APPEND_NEW_MONTHS, odd_dir))


@pytest.mark.parametrize("revisions", [(1, 2, 2, 3), (3, 1, 2)])
def test_rankings_refresh_handles_duplicate_and_out_of_order_reloads(
    spark, odd_dir, reloads, tmp_path, revisions
):
    flights_df = read_table(spark, odd_dir, "flights")
    rankings = RouteRankings(spark, str(tmp_path))
    rankings.build(flights_df)
    for revision in revisions:
        refreshed_df = rankings.refresh(reloads.filter(reloads.revision == revision))
    assert_same_rows(refreshed_df, run_sql(rankings_sql.REFRESH_RANKINGS, odd_dir))
    with pytest.raises(ValueError, match="new location"):
        rankings.build(flights_df)
