"""Check shuffle and write volumes per run, and that optimizing them preserves results. All readings are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id, to_date

from dewline import scratch, task_sizes
from dewline.functions.paths import hourly_file
from dewline.operators import day_tasks, key_filter
from dewline.operators.sequences import MIN_SLICE_ROWS_SETTING
from dewline.operators.transform import transform_readings
from dewline.operators.upserts import find_key_conflicts
from dewline.plans import loading, maintenance, runs
from dewline.schemas import RAW_READINGS
from dewline.sources.frames import create_local_df
from dewline.sources.replay import prepare_readings_replay
from dewline.sources.table import COPIES_COLUMN
from dewline.streaming.ingest import process_files
from dewline.streaming.runner import StreamOptions
from tests.comparison import assert_same_rows
from tests.helpers import (
    NOW,
    at,
    row_multiset,
    create_df,
    land_config,
    land_hour,
    explain_plan,
    stages_run,
)

NUM_DEVICES = 2000


@pytest.fixture
def configured(landing):
    land_config(landing, "0,soil,2,1,2025-03-01", "1,weather,1,0,2025-03-01")
    return landing


def make_fleet_readings(hour) -> list[tuple]:
    return [(str(device), hour, 1.0, 50.0) for device in range(NUM_DEVICES)]


def normalized_row_counts(stages) -> tuple[int, int]:
    """Return the shuffled and written row counts as multiples of NUM_DEVICES, rounded down."""
    return (
        sum(stage.shuffled for stage in stages) // NUM_DEVICES,
        sum(stage.written for stage in stages) // NUM_DEVICES,
    )


def test_catch_up_writes_on_time_rows_once_and_reshuffles_only_keys(
    spark, configured, warehouse
):
    land_hour(configured, at(1), make_fleet_readings(at(1)))
    land_hour(configured, at(2), [*make_fleet_readings(at(2)), ("0", at(1), 5.0, 50.0)])
    with stages_run(spark) as stages:
        runs.catch_up(configured, warehouse, at(1), at(2), NOW)
    assert normalized_row_counts(stages) == (4, 2)
    assert row_multiset(warehouse.telemetry.read(), "temperature") == {
        (1.0,): 2 * NUM_DEVICES - 1,
        (5.0,): 1,
    }
    assert not list(Path(f"{warehouse.telemetry.path}.work").glob("staged-*"))


@pytest.mark.parametrize(
    "slice_rows", ["50000", "8"], ids=["whole groups", "cut groups"]
)
def test_day_partitioner_spreads_skewed_device_and_preserves_rows(
    spark, landing, configure, monkeypatch, slice_rows
):
    land_config(
        landing,
        "0,soil,2,1,2025-03-01",
        "0,weather,1,0,2025-03-01",
        "7,soil,3,0,2025-03-01",
    )
    hours = [at(1, 1), at(1, 2), at(1, 3), at(2), at(3)]
    for hour in hours:
        land_hour(
            landing,
            hour,
            [
                (str(max(n - 60, 0)), hour.replace(minute=n % 60), n / 2, 5.0)
                for n in range(80)
            ],
        )
    readings = landing.read_hours(hours)
    config = landing.read_config()
    expected = transform_readings(readings, config, NOW).toArrow()
    configure({MIN_SLICE_ROWS_SETTING: slice_rows})
    monkeypatch.setattr(day_tasks, "MAX_TASK_ROWS", 40)
    partitioner = day_tasks.DayPartitioner(readings.filter("day(batch_hour) < 3"), 1)
    actual = (
        transform_readings(readings, config, NOW, tasks=partitioner)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(actual.drop_columns("task"), expected)
    assert (
        partitioner.count == 8
        and len({row["task"] for row in actual.to_pylist() if row["device_id"] == "0"})
        > 2
    )


@pytest.mark.parametrize(
    "words", [1000, 1], ids=["roomy key filter", "full key filter"]
)
def test_resolves_key_conflicts_for_early_late_and_mispartitioned_rows(
    spark, configured, warehouse, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "_WORDS", words)
    table = warehouse.telemetry
    early_rows = [(f"early {i}", at(2), 1.0, 50.0) for i in range(99)]
    loading.upsert(
        table,
        create_df(
            spark, "device_id string, event_ts timestamp_ntz", [("misfiled", at(2))]
        ),
    )
    table.publish_changes(["device_id"])
    land_hour(configured, at(1), [("late", at(1), 1.0, 50.0), *early_rows])
    updates = [
        ("late", at(1), 2.0, 50.0),
        ("misfiled", at(2), 2.0, 50.0),
        *[(*row[:2], 2.0, 50.0) for row in early_rows],
    ]
    land_hour(configured, at(2), updates)
    runs.catch_up(configured, warehouse, at(1), at(2), NOW)
    assert row_multiset(
        table.read(), "device_id", "event_ts", "temperature", "humidity"
    ) == row_multiset(updates)
    assert table.read().filter("NOT event_date <=> to_date(event_ts)").isEmpty()
    changes = [
        pq.ParquetFile(file).read()
        for file in Path(table.changes_path).glob("*.changes")
    ]
    assert sum(sum(change[COPIES_COLUMN].to_pylist()) for change in changes) == len(
        updates
    )


def get_parquet_codecs(path: str) -> set[str]:
    files = [file for file in Path(path).rglob("*.parquet") if file.is_file()]
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def test_table_files_use_zstd_before_and_after_compaction(configured, warehouse):
    land_hour(configured, at(2), [*make_fleet_readings(at(2)), ("0", at(1), 5.0, 50.0)])
    runs.catch_up(configured, warehouse, at(2), at(2), NOW)
    assert get_parquet_codecs(warehouse.telemetry.path) == {"ZSTD"}
    maintenance.compact(warehouse.telemetry, ["2025-03-02"])
    assert get_parquet_codecs(warehouse.telemetry.path) == {"ZSTD"}


@pytest.mark.parametrize(
    ("hour", "shuffles"),
    [("id DIV 1000", 0), ("id % 2", 1)],
    ids=["in order", "mixed up"],
)
def test_large_archive_is_shuffled_only_if_hours_are_interleaved(
    spark, landing, monkeypatch, hour, shuffles
):
    monkeypatch.setattr("dewline.sources.replay.CHEAP_SHUFFLE_ROWS", 100)
    batch_hour = expr(f"make_timestamp_ntz(2025, 3, 9, int({hour}) + 1, 0, 0)")
    readings = spark.range(NUM_DEVICES, numPartitions=15).withColumn(
        "batch_hour", batch_hour
    )
    with stages_run(spark) as stages:
        prepare_readings_replay(readings, landing).land()
    assert normalized_row_counts(stages) == (shuffles, 1)
    assert row_multiset(landing.read_files([at(9, 1), at(9, 2)])) == row_multiset(
        readings
    )


def create_stored_fleet_df(spark, num_devices: int = NUM_DEVICES):
    readings = create_df(
        spark,
        "device_id string, event_ts timestamp_ntz",
        [row[:2] for row in make_fleet_readings(at(1))[:num_devices]],
    )
    return readings.withColumn("event_date", to_date("event_ts"))


def test_non_conflicting_rows_bypass_join_too_large_to_broadcast(
    spark, table, configure, monkeypatch
):
    loading.upsert(table, create_stored_fleet_df(spark))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    with stages_run(spark) as stages:
        loading.upsert(
            table, create_stored_fleet_df(spark, 3).withColumn("resent", lit(True))
        )
    assert normalized_row_counts(stages)[0] < 3
    assert row_multiset(table.read(), "resent") == {
        (None,): NUM_DEVICES - 3,
        (True,): 3,
    }


def test_multipart_uploads_use_zstd_and_are_written_once(
    spark, configured, warehouse, tmp_path
):
    hour = at(9, 2)
    readings = [
        (i, hour, str(i), str(hour), 1.0, 50.0, "multi") for i in range(NUM_DEVICES)
    ]
    for i, part in enumerate([readings[:10], readings[10:]]):
        prepare_readings_replay(
            create_local_df(spark, part, RAW_READINGS), configured
        ).land_parts(f"part-{i}")
    configured.mark_complete(hourly_file(hour))
    with stages_run(spark) as stages:
        process_files(
            configured, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert get_parquet_codecs(configured.folder.root) == {"ZSTD"}
    assert (
        normalized_row_counts(stages) == (2, 1)
        and warehouse.telemetry.read().count() == NUM_DEVICES
    )


def test_feeds_with_different_schemas_share_one_shuffle_and_one_write(
    spark, configured, warehouse, tmp_path
):
    land_hour(configured, at(1), make_fleet_readings(at(1)), "gateways")
    land_hour(
        configured,
        at(1),
        make_fleet_readings(at(1, 0, 30)),
        "loggers",
        battery=[80] * NUM_DEVICES,
    )
    configured.mark_complete(hourly_file(at(1)))
    with stages_run(spark) as stages:
        process_files(
            configured, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert normalized_row_counts(stages) == (4, 2)
    assert row_multiset(warehouse.telemetry.read(), "battery") == {
        (None,): NUM_DEVICES,
        (80,): NUM_DEVICES,
    }


@pytest.mark.parametrize(
    "further",
    [{f"probe.{i}": [i] * 100 for i in range(60)}, {"fault_log": ["x" * 1000] * 100}],
    ids=["many columns", "long text"],
)
def test_wide_feed_is_sorted_in_more_tasks_and_preserves_rows(
    configured, monkeypatch, further
):
    monkeypatch.setattr(day_tasks, "MAX_TASK_ROWS", 200)
    land_hour(configured, at(1), make_fleet_readings(at(1))[:200])
    land_hour(configured, at(2), make_fleet_readings(at(2))[:100], "gateways")
    land_hour(
        configured, at(2), make_fleet_readings(at(2))[100:200], "loggers", **further
    )
    configured.mark_complete(hourly_file(at(2)))
    narrow_df = configured.read_hours([at(1)])
    wide_df = configured.read_hours([at(2)])
    config = configured.read_config()
    partitioner = day_tasks.DayPartitioner(wide_df, 1)
    assert (day_tasks.DayPartitioner(narrow_df, 1).count, partitioner.count) == (1, 4)
    assert row_multiset(
        transform_readings(wide_df, config, NOW, tasks=partitioner)
    ) == row_multiset(transform_readings(wide_df, config, NOW))


def test_multipart_reading_ids_need_no_shuffle_with_auto_broadcast_off(
    spark, configured, warehouse, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    land_hour(configured, at(1), make_fleet_readings(at(1))[:10], "gateways-0")
    land_hour(configured, at(1), make_fleet_readings(at(1))[10:], "gateways-1")
    configured.mark_complete(hourly_file(at(1)))
    with stages_run(spark) as stages:
        process_files(
            configured, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert normalized_row_counts(stages) == (2, 1)
    reading_ids = [*range(10), *range(2**40, 2**40 + NUM_DEVICES - 10)]
    expected = [
        (str(device), reading_id) for device, reading_id in enumerate(reading_ids)
    ]
    assert row_multiset(
        warehouse.telemetry.read(), "device_id", "reading_id"
    ) == row_multiset(expected)


def test_device_type_too_long_for_partition_dir_does_not_rerun_transform(
    spark, landing, warehouse, tmp_path
):
    long_type = "x" * 300
    land_config(landing, "0,soil,2,1,2025-03-01", f"1,{long_type},1,0,2025-03-01")
    land_hour(landing, at(1), make_fleet_readings(at(1)))
    with stages_run(spark) as stages:
        process_files(
            landing, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
        ).awaitTermination()
    assert normalized_row_counts(stages) == (2, 1)
    assert row_multiset(warehouse.telemetry.read(), "device_type") == {
        ("soil",): 1,
        (long_type,): 1,
        (None,): NUM_DEVICES - 2,
    }


def test_incoming_keys_are_not_broadcast_even_from_small_files(spark, table):
    loading.upsert(table, create_stored_fleet_df(spark))
    stored_df = table.read().withColumn("_file", lit("only"))
    conflicts_df = find_key_conflicts(table.read(), lit(0), stored_df, lit(None))
    assert len(
        conflicts_df.collect()
    ) == NUM_DEVICES and "Broadcast" not in explain_plan(conflicts_df)


def test_stored_keys_that_cannot_match_are_not_shuffled(
    spark, table, configure, monkeypatch
):
    loading.upsert(table, create_stored_fleet_df(spark))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    with stages_run(spark) as stages:
        loading.upsert(
            table, create_stored_fleet_df(spark, 1).withColumn("device_id", lit("new"))
        )
    assert (
        normalized_row_counts(stages) == (0, 0)
        and table.read().count() == NUM_DEVICES + 1
    )


@pytest.mark.parametrize("own_size", [None, "1GB"])
def test_large_partition_sort_is_split_regardless_of_session_config(
    spark, table, configure, monkeypatch, own_size
):
    configure({task_sizes.TASK_BYTES_SETTING: own_size} if own_size else {})
    monkeypatch.setattr(task_sizes, "MAX_TASK_BYTES", 20_000)
    loading.upsert(
        table, spark.range(20_000, numPartitions=4).withColumnRenamed("id", "device_id")
    )
    assert len(table.files()) == 4 and table.read().count() == 20_000
    assert spark.conf.get(task_sizes.TASK_BYTES_SETTING, None) == own_size
