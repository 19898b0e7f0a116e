"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gatetally.operators import dimensions, parsing, series, thresholds
from gatetally.operators.groups import with_group_aggregates
from gatetally.operators.series import MIN_SLICE_ROWS_SETTING
from gatetally.queries import cleaning, places, traffic
from gatetally.sources.tables import read_table
from tests.builders import create_readings_df, create_session
from tests.costs import collect_stage_metrics


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_avoids_shuffle_and_validates_each_field_once(spark, sample_dir):
    lines_df = parsing.weekly_lines(read_table(spark, sample_dir, "weekly_lines"))
    plan = get_physical_plan(parsing.select_readings(parsing.parse_lines(lines_df)))
    assert "Exchange" not in plan
    assert plan.count("split(") == 1
    assert plan.count("RLIKE(") == 4


def test_decumulation_shuffles_and_sorts_readings_once(spark, sample_dir):
    plan_above_union = get_physical_plan(
        cleaning.decumulate(spark, sample_dir)
    ).partition("Union")[0]
    assert plan_above_union.count("Exchange") == plan_above_union.count("Sort ") == 1


def test_reports_prune_unused_columns(spark, sample_dir):
    scanned_columns = re.findall(
        r"FileScan parquet \[([^]]*)]",
        get_physical_plan(traffic.rolling_ridership(spark, sample_dir)),
    )
    assert [re.sub(r"#\w+", "", columns) for columns in scanned_columns] == [
        "device_id,ts,entries",
        "device_id,station_id",
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.station_daily_ridership,
        cleaning.threshold_sweep,
        traffic.busiest_stations,
        places.nearest_stations,
    ],
)
def test_plan_has_no_python_udfs_or_joins_without_keys(spark, sample_dir, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(query(spark, sample_dir)),
    )


@pytest.fixture
def as_if_large(spark):
    """Return a session that slices every large group and has automatic broadcast joins disabled."""
    return create_session(
        spark,
        {MIN_SLICE_ROWS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_untangle_counters_never_partitions_by_device_alone(as_if_large, awkward_dir):
    shuffle_keys = extract_shuffle_keys(
        get_physical_plan(
            cleaning.untangle_interleaved_counters(as_if_large, awkward_dir)
        )
    )
    assert shuffle_keys and all(
        "_slice" in key or "line_no" in key for key in shuffle_keys
    )


def test_untangle_counters_shares_one_shuffle_for_join_and_sort(spark, awkward_dir):
    no_broadcast_spark = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_physical_plan(
        cleaning.untangle_interleaved_counters(no_broadcast_spark, awkward_dir)
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_hourly_counts_are_aggregated_before_device_join(as_if_large, awkward_dir):
    downstream, _, upstream = get_physical_plan(
        traffic.hourly_ridership(as_if_large, awkward_dir)
    ).partition("Aggregate(keys=[device_id")
    assert "SortMergeJoin" in downstream and "SortMergeJoin" not in upstream


def test_intervals_are_not_shuffled_after_hourly_explode(as_if_large, awkward_dir):
    downstream, explode_node, _ = get_physical_plan(
        traffic.hourly_ridership(as_if_large, awkward_dir)
    ).partition("Generate explode")
    assert explode_node and "Exchange" not in downstream


def test_threshold_sweep_scans_readings_once_for_both_branches(
    as_if_large, awkward_dir
):
    assert "entry_counter" not in get_physical_plan(
        cleaning.threshold_sweep(as_if_large, awkward_dir)
    )


@pytest.fixture
def skewed(spark):
    """Return 90,000 readings, a third from one device, in a session with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    df = create_session(spark, settings).range(90_000, numPartitions=16)
    return df.selectExpr(
        "'A' AS ca",
        "'R' AS unit",
        "string(if(id % 3 = 0, 0, id % 500)) AS scp",
        "id AS line_no",
    )


def get_max_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == 90_000
    return partition_ids.value_counts(normalize=True).max()


def test_surrogate_key_lookup_splits_skewed_device(skewed):
    lookup_df = skewed.sparkSession.range(500).selectExpr(
        "'A' AS ca",
        "'R' AS unit",
        "string(id) AS scp",
        "1 AS station_id",
        "id AS device_id",
    )
    assert get_max_task_share(dimensions.with_surrogate_keys(skewed, lookup_df)) < 0.1


def test_group_aggregates_split_skewed_group(skewed):
    counted_df = with_group_aggregates(
        skewed, ["scp"], ["line_no"], {"rows": (F.sum, lit(1))}
    )
    assert get_max_task_share(counted_df) < 0.1
    assert (
        counted_df.select("scp", "rows")
        .distinct()
        .exceptAll(skewed.groupBy("scp").count())
        .isEmpty()
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_sigma_clipping_task_count_scales_with_input_size(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(series, "_ROWS_PER_TASK", 10)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    readings_df = create_readings_df(
        spark,
        {"00": "@0 " + " ".join(f"{i}:{i**2}/{i**2}" for i in range(10 * num_tasks))},
    )
    stages = collect_stage_metrics(
        spark, lambda: thresholds.compute_sigma_clipped_limits(readings_df)
    )
    [clipping_stage] = [stage for stage in stages if stage.rows_written == 2]
    sort_stages = [
        stage for stage in stages if stage.memory_bytes and stage.tasks >= num_tasks
    ]
    assert (
        len(sort_stages) >= 2
        if session == "slicing_spark"
        else clipping_stage in sort_stages
    )
