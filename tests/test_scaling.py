"""Tests for query plan properties that matter on a large cluster: pruning, single scans and skew handling."""

import re
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    length,
    lit,
    rand,
    spark_partition_id,
    when,
)

from flightlens.operators import (
    airports,
    carriers,
    connections,
    itineraries,
    quality,
    rankings,
    trips,
)
from flightlens.operators.archive_audit import validate_archives
from flightlens.operators.combining import lookup_join
from flightlens.operators.grouping import top_k_distinct
from flightlens.sources import files
from flightlens.sources.archives import inflate_archives
from flightlens.sources.arrangements import rebalanced, unless_clustered
from flightlens.sources.tables import read_table
from flightlens.workspace import (
    CHECKPOINT_SETTING,
    as_table,
    new_output_path,
    get_shared_dir,
    tidy_run,
    run_concurrently,
)
from tests.support import get_executed_plan, to_sorted_rows, settings, table, zipped

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


def test_ranking_prunes_columns_and_reduces_before_each_shuffle(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            rankings.rank_flights(
                read_table(spark, odd_dir, "flights"), rankings.CARRIERS_BY_ORIGIN
            )
        )
    assert (
        "ReadSchema: struct<carrier:string,origin:string,dep_delay:double,cancelled:int>"
        in plan
    )
    assert "EqualTo(cancelled,0)" in plan and "IsNotNull(dep_delay)" in plan
    assert "partial_avg" in plan and re.search("WindowGroupLimit.*Partial", plan)


def test_travel_year_filter_is_pushed_down(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            itineraries.best_itineraries(read_table(spark, odd_dir, "flights"))
        )
    assert (
        "GreaterThanOrEqual(flight_date,2008-01-01)" in plan
        and "LessThan(flight_date,2009-01-01)" in plan
    )


@pytest.mark.parametrize(
    "operator",
    [
        itineraries.best_itineraries,
        connections.same_carrier_itineraries,
        connections.best_stopover,
        connections.best_travel_date,
        connections.connection_options,
        trips.answer_trip_requests,
        trips.trip_alternatives,
        trips.flexible_stay_trips,
        trips.next_available_trip,
        quality.deduplicate_flights,
        carriers.carrier_delay_vs_route_peers,
        carriers.yearly_rank_changes,
        airports.airport_traffic,
    ],
)
def test_flights_are_scanned_once_without_cross_joins_or_python_udfs(
    spark, odd_dir, operator
):
    table_names = (
        ["flights", "trip_requests"]
        if operator.__module__ == trips.__name__
        else ["flights"]
    )
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            operator(*(read_table(spark, odd_dir, name) for name in table_names))
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*cancelled", plan)) == 1
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|BroadcastExchange", plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_applies_even_when_lookup_is_grouped_by_join_key(spark, how):
    join_key = when(rand(1) < 1 / 3, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, rand(2).alias("payload")
    )
    lookup_df = spark.range(500).groupBy((col("id") * 2).alias("key")).count()
    with settings(spark, NO_BROADCAST | SMALL_PARTITION_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"], how)
        )


@pytest.mark.parametrize("arrange", [rebalanced, unless_clustered])
def test_skewed_partition_uses_many_write_tasks_and_small_partitions_use_few(
    spark, arrange
):
    month = when(rand(1) < 1 / 3, 0).otherwise(ceil(rand(2) * 50)).alias("month")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        "id", month, rand(3).alias("payload")
    )
    with settings(spark, SMALL_PARTITION_CONF):
        rebalanced_pdf = (
            arrange(skewed_df, ["month"])
            .withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    tasks_per_month = rebalanced_pdf.groupby("month").task.nunique()
    assert tasks_per_month[0] > 4 and tasks_per_month.median() <= 2


def test_rows_already_clustered_by_partition_are_not_shuffled(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    df = spark.range(60_000, numPartitions=num_partitions).withColumn(
        "month", floor(col("id") / 250)
    )
    assert "Exchange" not in get_executed_plan(unless_clustered(df, ["month"]))


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        quality.deduplicate_flights(read_table(spark, odd_dir, "flights"))
    )
    assert "partial_count" in plan and not re.search(
        "REPARTITION|Sample|Limit|Window", plan
    )


def test_archives_are_scanned_once(spark, odd_dir):
    validated_df = validate_archives(read_table(spark, odd_dir, "monthly_archives"))
    initial_plan = validated_df._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*zip_bytes", initial_plan)) == 1


def test_top_k_distinct_ranks_duplicate_rows_once(spark):
    df = spark.range(3000, numPartitions=8).select(
        lit("key").alias("key"), floor(rand(1) * 5).alias("value")
    )
    assert to_sorted_rows(top_k_distinct(df, ["key"], ["value"], 2)) == [
        ("key", 0, 1),
        ("key", 1, 2),
    ]


def test_large_archive_blocks_are_parsed_in_parallel(spark):
    csv_text = "\n".join(str(number**3) for number in range(50_000))
    archive_df = table(
        spark,
        "monthly_archives",
        [(1, "m.zip", 2008, 1, None, zipped({"m.csv": csv_text}))],
    )
    with settings(
        spark,
        SMALL_PARTITION_CONF
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        blocks_df = inflate_archives(archive_df, block_bytes=10_000)
        assert (
            len(
                set(
                    blocks_df.select(spark_partition_id(), length("text") > 0).collect()
                )
            )
            > 8
        )


def test_output_path_uses_session_configured_directory(spark):
    assert new_output_path(spark).startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_dir(spark)
    )


def test_tidy_run_deletes_only_tables_created_in_its_scope(spark):
    (existing_file,) = as_table(spark.range(1, numPartitions=1)).inputFiles()
    with tidy_run():
        (temp_file,) = as_table(spark.range(1, numPartitions=1)).inputFiles()
        assert files.exists(spark, temp_file)
    assert files.exists(spark, existing_file) and not files.exists(spark, temp_file)


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
