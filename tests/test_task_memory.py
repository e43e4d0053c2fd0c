"""Tests that per-task memory stays bounded as the input tables grow."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from flightlens import sizing
from flightlens.jobs.history import store_distinct_flights
from flightlens.operators import connections, trips
from flightlens.operators.grouping import top_k_distinct
from flightlens.sources.sinks import write_table
from flightlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_flights_df,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_trip_alternatives_do_not_sort_flights_in_scan_stage(spark, odd_dir):
    flights_df = read_table(spark, odd_dir, "flights")
    requests_df = read_table(spark, odd_dir, "trip_requests")
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(trips.trip_alternatives(flights_df, requests_df))
    above_scan, _ = re.split(r"FileScan parquet \[[^]]*cancelled", plan)
    assert not re.search("Sort|Aggregate", above_scan.rpartition("Exchange")[2])


def test_top_k_shuffle_partitions_scale_linearly_with_row_count(spark, capsys):
    def get_partition_counts(num_rows: int) -> list[int]:
        df = spark.range(num_rows).select((col("id") % 1000).alias("key"), "id")
        top_k_distinct(df, ["key"], ["id"], 3).explain()
        return [
            int(count)
            for count in re.findall(
                r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
            )
        ]

    baseline_counts = get_partition_counts(1 << 30)
    assert baseline_counts and get_partition_counts(10 << 30) == [
        10 * count for count in baseline_counts
    ]


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert sizing.task_count(df) == 37


def test_same_carrier_pairs_are_neither_sorted_nor_shuffled(spark, odd_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            connections.same_carrier_itineraries(read_table(spark, odd_dir, "flights"))
        )
    above_join, _ = plan.split("SortMergeJoin")
    assert not re.search("Sort|Aggregate|Window|Exchange", above_join)


def test_carrier_must_operate_both_legs_and_ties_break_by_earliest_departure(spark):
    first_legs = {
        "AA": ("0900", 1),
        "BB": ("0800", 2),
        "CC": ("800", 3),
        "DD": ("0800", 3),
        "EE": ("0700", -9),
    }
    second_legs = {
        "AA": ("1300", 4),
        "BB": ("1500", 3),
        "CC": ("1400", 2),
        "DD": ("1400", 2),
        "FF": ("1300", -9),
    }
    lines = [
        f"1,{carrier},A,V,2008-03-01,{time},0,{delay},0"
        for carrier, (time, delay) in first_legs.items()
    ]
    lines += [
        f"2,{carrier},V,B,2008-03-03,{time},0,{delay},0"
        for carrier, (time, delay) in second_legs.items()
    ]
    flights_df = create_flights_df(spark, [*lines, "3,FF,V,C,2008-03-03,1300,0,0,0"])
    null_carrier_df = flights_df.withColumn("carrier", lit(None).cast("string"))
    best_df = connections.same_carrier_itineraries(flights_df.union(null_carrier_df))
    assert_same_rows(
        best_df, [("A", "V", "B", date(2008, 3, 1), "CC", "800", "1400", 5.0)]
    )


def test_stopover_sort_partitions_are_not_coalesced_for_small_inputs(spark, odd_dir):
    flights_df = read_table(spark, odd_dir, "flights")
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(connections.best_stopover(flights_df))
    left_partitions, right_partitions = map(
        int, re.findall(r"via#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    )
    assert left_partitions == right_partitions >= sizing.task_count(flights_df)


def test_best_travel_date_aggregates_without_sorting_leg_pairs(spark, odd_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            connections.best_travel_date(read_table(spark, odd_dir, "flights"))
        )
    above_join, _ = plan.split("SortMergeJoin")
    assert "Sort" not in above_join.rpartition("Exchange")[2]


def test_best_travel_date_compares_integer_and_fractional_total_delays(spark):
    delays = {"A": (-3, -2.5, -3), "B": (-3, -3.5, 2)}
    lines = [f"1,AA,V,C,2008-12-{29 + day},1300,0,0,0" for day in range(3)]
    for origin, daily_delays in delays.items():
        lines += [
            f"2,AA,{origin},V,2008-12-{27 + day},0800,0,{delay},0"
            for day, delay in enumerate(daily_delays)
        ]
    assert_same_rows(
        connections.best_travel_date(create_flights_df(spark, lines)),
        [
            ("A", "V", "C", 3, date(2008, 12, 27), -3.0, -8.5 / 3),
            ("B", "V", "C", 3, date(2008, 12, 28), -3.5, -1.5),
        ],
    )


@pytest.mark.parametrize("count", [30_000, 120_000])
def test_deduplication_keeps_rows_per_task_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 4 << 10)
    monkeypatch.setattr(sizing, "READ_BYTES_PER_TASK", 16 << 10)
    template_df = create_flights_df(spark, ["1,AA,A,B,2008-03-01,0800,0,0,0"]).drop(
        "flight_num"
    )
    flight_nums_df = spark.range(count, numPartitions=1).select(
        col("id").cast("string").alias("flight_num")
    )
    flights_df = write_table(
        flight_nums_df.crossJoin(template_df), f"{tmp_path}/flights"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        deduplicated_df = store_distinct_flights(flights_df, f"{tmp_path}/output")
    rows_per_task = [
        num_rows
        for _, num_rows in deduplicated_df.groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == count and max(rows_per_task) < 2500


def test_small_tasks_keeps_lower_limits_and_restores_config_on_error(spark):
    read_key = "spark.sql.files.maxPartitionBytes"
    shuffle_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {read_key: "1GB", shuffle_key: "20k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="stopped"), sizing.small_tasks(
            spark.range(1)
        ):
            assert [int(spark.conf.get(key)) for key in (read_key, shuffle_key)] == [
                sizing.READ_BYTES_PER_TASK,
                20 << 10,
            ]
            raise RuntimeError("stopped")
        assert spark.conf.getAll == original_conf
