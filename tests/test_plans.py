"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from dewline import scratch
from dewline.filesystem import Folder
from dewline.operators.calibration import join_config
from dewline.operators.groups import join_summary
from dewline.operators.upserts import find_key_conflicts
from dewline.queries import analytics, monitoring, quality, transforms
from dewline.queries.catalog import all_queries
from tests.helpers import explain_plan

PLAN_ONLY_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__
    in {module.__name__ for module in (analytics, monitoring, quality, transforms)}
]


def count_hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


@pytest.mark.parametrize("name", PLAN_ONLY_QUERIES)
def test_query_plans_have_no_cross_joins_or_python_udfs(
    spark, odd_dir, tiny_slices, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        explain_plan(all_queries()[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "hourly_run",
            "merge_upsert",
            "stream_online_sessions",
            "stream_sliding_week",
            "reconcile_raw_to_table",
        ),
        *(
            "learn_anomaly_thresholds",
            "forecast_hourly_temperature",
            "impute_humidity",
            "discover_sensor_faults",
        ),
    ],
)
def test_write_plans_have_no_cross_joins_or_python_udfs(
    spark, odd_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(explain_plan(all_queries()[name](spark, odd_dir)))
    assert len(plans) > 1 and not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", "".join(plans)
    )


def test_all_means_share_one_shuffle(spark, medium_dir):
    assert (
        count_hash_shuffles(
            explain_plan(transforms.transform_telemetry(spark, medium_dir))
        )
        == 1
    )


def test_slicing_skewed_device_adds_no_shuffle_of_readings(
    spark, medium_dir, tiny_slices
):
    plan = explain_plan(transforms.transform_whole_history(spark, medium_dir))
    assert "_slice" in plan and count_hash_shuffles(plan) == 1


def test_sort_merge_config_join_partitions_by_batch_hour_and_device(
    spark, medium_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(transforms.transform_telemetry(spark, medium_dir))
    assert "SortMergeJoin" in plan and re.search(
        r"hashpartitioning\(batch_hour#\d+, device_id", plan
    )


def test_timestamp_strings_are_parsed_once(spark, medium_dir):
    assert (
        explain_plan(transforms.transform_telemetry(spark, medium_dir)).count("RLIKE")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, medium_dir):
    plan = explain_plan(quality.humidity_outliers(spark, medium_dir))
    assert (
        "LessThan(calibrated_humidity,10.0)" in plan
        and "calibrated_temperature" not in plan
    )
    assert "GreaterThan(calibrated_temperature,45.0)" in explain_plan(
        quality.temperature_outliers(spark, medium_dir)
    )
    assert "sensor_type" not in explain_plan(analytics.sudden_jumps(spark, medium_dir))


@pytest.mark.parametrize(
    "query", [monitoring.batch_preview, analytics.top_anomalous_devices]
)
def test_top_n_limit_is_applied_before_shuffle(spark, medium_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(query(spark, medium_dir))
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where one device has a third of the rows, and configure AQE to treat it as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    return spark.range(300_000, numPartitions=12).withColumn(
        "device_id", greatest(col("id") - 100_000, lit(0))
    )


def has_skew_split(df) -> bool:
    df.toArrow()
    return "skew=true" in explain_plan(df)


def test_aqe_splits_hot_key_in_summary_join(skewed):
    assert has_skew_split(
        join_summary(skewed, skewed.groupBy("device_id").count(), ["device_id"])
    )


def test_aqe_splits_hot_key_in_config_join_followed_by_group_by(spark, skewed):
    config_df = spark.range(200_000).select(
        col("id").alias("device_id"), col("id").alias("line_id")
    )
    assert has_skew_split(
        join_config(skewed, config_df)
        .groupBy("device_id")
        .agg(F.max(xxhash64("id", "line_id")))
    )


def test_aqe_splits_hot_stored_key_in_upsert_with_forced_skew_optimization(
    skewed, configure
):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})
    stored_df = skewed.withColumns(
        {"event_ts": col("device_id"), "_file": spark_partition_id()}
    )
    assert has_skew_split(find_key_conflicts(stored_df, lit(0), stored_df, col("id")))


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1000)
    assert "Broadcast" in explain_plan(df.join(scratch.materialize_lookup(df), "id"))
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in explain_plan(
        df.join(scratch.materialize_lookup(df), "id")
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_its_own_dirs(spark):
    before = scratch.create_scratch_dir(spark, "test")
    with scratch.scratch_scope():
        inside = scratch.create_scratch_dir(spark, "test")
        assert Folder(spark, inside).exists()
    after = scratch.create_scratch_dir(spark, "test")
    assert [Folder(spark, path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]
