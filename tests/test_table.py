"""Tests for table storage, loading and maintenance."""

import math
import random
import subprocess
import sys
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, sha2, to_date

from dewline.filesystem import Folder
from dewline.plans import loading, maintenance, stages
from dewline.queries import workspace
from dewline.rules import Rules
from dewline.schemas import LOAD_LOG, TELEMETRY_TABLE
from dewline.sources.frames import create_local_df
from dewline.sources.table import Table
from tests.comparison import assert_same_rows
from tests.helpers import NOW, Stopped, at, row_multiset, create_df, stages_run, stop

COMPARED_COLUMNS = ("device_id", "event_ts", "device_type", "calibrated_temperature")


def batch(spark, *rows):
    readings = create_df(
        spark,
        "device_id string, event_ts timestamp_ntz, device_type string, calibrated_temperature double",
        rows,
    )
    return readings.withColumns(
        {"event_date": to_date("event_ts"), "anomaly_flag": lit(False)}
    )


def files(table, event_date: str | None = None) -> set[Path]:
    """Return the Parquet files on disk, whether or not the table would read them."""
    paths = Path(table.path).rglob("*.parquet")
    return {
        path
        for path in paths
        if event_date is None or f"event_date={event_date}" in path.parts
    }


def test_first_load_creates_declared_schema_and_casts_input(spark, table, tmp_path):
    loading.upsert(
        table,
        create_df(
            spark, "event_ts timestamp_ntz, device_id long", [(at(1), 1), (at(1), 2)]
        ),
        NOW,
    )
    reopened_df = Table(spark.newSession(), str(tmp_path / "table")).read()
    assert reopened_df.schema == TELEMETRY_TABLE
    assert row_multiset(reopened_df, "device_id") == row_multiset([("1",), ("2",)])


def test_files_are_partitioned_by_date_then_device_type(spark, table):
    loading.upsert(
        table, batch(spark, ("a", at(1), "soil", 1.0), ("a", at(2), "soil", 2.0))
    )
    (file,) = files(table, "2025-03-01")
    assert file.parent == Path(table.path, "event_date=2025-03-01", "device_type=soil")
    assert len(table.read(table.files({"2025-03-02"})).inputFiles()) == 1


def test_table_is_readable_as_plain_parquet_after_upsert_merge_and_compaction(
    spark, table, warehouse
):
    def assert_parquet_rows(expected: list[tuple]):
        parquet_df = spark.newSession().read.parquet(table.path)
        assert row_multiset(parquet_df, *COMPARED_COLUMNS) == row_multiset(
            expected
        ) and set(parquet_df.columns) == set(TELEMETRY_TABLE.names)
        duckdb_result = duckdb.sql(
            f"SELECT {', '.join(COMPARED_COLUMNS)} FROM '{table.path}/**/*.parquet'"
        )
        assert row_multiset(duckdb_result.fetchall()) == row_multiset(expected)

    device_types = [
        "soil",
        "Soil",
        " soil ",
        "météo",
        "m%C3%A9t%C3%A9o",
        "a/b=c",
        "[*]{?}:",
        "x" * 200,
        "😀",
    ]
    rows = [
        (f"d{i}", at(1), device_type, 1.0) for i, device_type in enumerate(device_types)
    ]
    loading.upsert(table, batch(spark, *rows))
    table.publish_changes(COMPARED_COLUMNS)
    rows += [
        (device_id, at(1, 1), device_type, 2.0) for device_id, _, device_type, _ in rows
    ]
    rows[:3] = [
        (device_id, event_ts, "moved", 3.0) for device_id, event_ts, _, _ in rows[:3]
    ]
    loading.upsert(table, batch(spark, *rows[:3], *rows[9:]))
    assert_parquet_rows(rows)
    rows[3:9] = [(*row[:3], 4.0) for row in rows[3:9]]
    loading.merge(table, batch(spark, *rows[3:9]), warehouse.table("rejected"))
    assert_parquet_rows(rows)
    assert len(files(table)) == 16
    maintenance.compact(table)
    assert_parquet_rows(rows)
    assert len(files(table)) == 10


def test_table_persists_across_spark_applications(spark, small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "dewline",
        "query",
        "load_upsert",
        "--data",
        small_dir,
    ]
    command += ["--keep", str(tmp_path), "--output", str(tmp_path / "result")]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=600)
    (table_path,) = tmp_path.glob("warehouse-*/tables/telemetry")
    reopened_df = Table(spark, str(table_path)).read()
    assert (
        reopened_df.columns[15:]
        == "temperature humidity sensor_type cal_scale cal_offset calibration_date".split()
    )
    assert_same_rows(
        reopened_df.toArrow(), spark.read.parquet(str(tmp_path / "result")).toArrow()
    )


def test_preserves_device_types_that_are_invalid_in_partition_paths(spark, table):
    device_types = [
        "soil",
        None,
        "",
        "__HIVE_DEFAULT_PARTITION__",
        "é" * 200,
        "/" * 71,
        "nul\0",
    ]
    rows = [
        (f"d{i}", at(1), device_type, 1.0) for i, device_type in enumerate(device_types)
    ]
    for batch_rows in (rows[:2], rows[1:]):
        loading.upsert(table, batch(spark, *batch_rows))
    maintenance.compact(table)
    assert (
        row_multiset(table.read(), *COMPARED_COLUMNS) == row_multiset(rows)
        and table.read().columns == TELEMETRY_TABLE.names
    )


def test_files_are_sorted_by_key_after_inserts_updates_and_compaction(spark, table):
    def assert_sorted():
        for file in files(table):
            device_ids = pq.ParquetFile(file).read()["device_id"].to_pylist()
            assert len(device_ids) > 1 and device_ids == sorted(device_ids)

    for device_ids in ("dbeac", "zcy"):
        loading.upsert(
            table,
            batch(
                spark, *[(device_id, at(1), "soil", 1.0) for device_id in device_ids]
            ),
        )
        assert_sorted()
    maintenance.compact(table)
    assert_sorted()


def test_upsert_removes_stale_row_when_device_type_changes(spark, table):
    loading.upsert(table, batch(spark, ("a", at(1), "soil", 1.0)))
    loading.upsert(table, batch(spark, ("a", at(1), "weather", None)))
    assert row_multiset(table.read(), *COMPARED_COLUMNS) == row_multiset(
        [("a", at(1), "weather", None)]
    )


def test_reload_replaces_non_null_keys_and_appends_null_keys(spark, table):
    keyed_rows = [("a", at(1), "soil", 1.0), ("a", at(1), "soil", 2.0)]
    null_key_rows = [(None, at(1), "", 3.0)]
    for _ in range(2):
        loading.upsert(table, batch(spark, *keyed_rows, *null_key_rows))
    assert row_multiset(table.read(), *COMPARED_COLUMNS) == row_multiset(
        keyed_rows + null_key_rows * 2
    )


def test_schema_evolution_adds_columns_in_batch_order_and_drops_none(spark, table):
    loading.upsert(
        table, batch(spark, ("old", at(1), "soil", 1.0)).withColumn("volts", lit(5))
    )
    incoming_df = batch(spark, ("new", at(2), "soil", 2.0)).drop(
        "calibrated_temperature"
    )
    loading.upsert(
        table,
        incoming_df.withColumns(
            {"zone": lit("north"), "VOLTS": lit("7"), "written_by": lit(3)}
        ),
    )
    assert table.read().dtypes[15:] == [
        ("volts", "bigint"),
        ("zone", "string"),
        ("written_by", "bigint"),
    ]
    stored_rows = row_multiset(
        table.read(), "device_id", "calibrated_temperature", "volts", "zone"
    )
    assert stored_rows == row_multiset(
        [("old", 1.0, 5, None), ("new", None, 7, "north")]
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    loading.upsert(
        table, batch(spark, ("a", at(1), "soil", 1.0), ("a", at(2), "soil", 2.0))
    )
    day1_files = files(table, "2025-03-01")
    day2_files = files(table, "2025-03-02")
    assert (
        loading.upsert(table, batch(spark, ("b", at(2), "soil", 3.0))).operation
        == "append"
    )
    appended_files = files(table) - day1_files - day2_files
    assert (
        loading.upsert(table, batch(spark, ("a", at(2), "soil", 4.0))).operation
        == "overwrite"
    )
    assert day1_files | appended_files < files(table)
    assert not day2_files & files(table)


def test_loads_updated_by_one_upsert_remain_in_separate_files(spark, table):
    for device_id in "ab":
        loading.upsert(
            table,
            batch(
                spark,
                (device_id, at(1, 1), "soil", 1.0),
                (device_id, at(1, 2), "soil", 1.0),
            ),
        )
    loading.upsert(
        table, batch(spark, ("a", at(1, 1), "soil", 2.0), ("b", at(1, 1), "soil", 2.0))
    )
    files_before = files(table)
    loading.upsert(table, batch(spark, ("a", at(1, 2), "soil", 3.0)))
    assert (len(files_before), len(files_before & files(table))) == (3, 2)
    assert row_multiset(table.read(), "calibrated_temperature") == row_multiset(
        [(1.0,), (2.0,), (2.0,), (3.0,)]
    )


def test_upsert_prunes_unaffected_date_partitions(spark, table):
    loading.upsert(
        table, batch(spark, ("a", at(1), "soil", 1.0), ("a", at(2), "soil", 2.0))
    )
    for file in files(table, "2025-03-01"):
        file.write_text("made-up damage, which fails any job that reads this file")
    loading.upsert(table, batch(spark, ("a", at(2), "soil", 3.0)))
    assert row_multiset(
        table.read(table.files({"2025-03-02"})), *COMPARED_COLUMNS
    ) == row_multiset([("a", at(2), "soil", 3.0)])


@pytest.mark.parametrize(
    "broadcast_limit",
    ["10m", "-1"],
    ids=["small batch", "batch too large to broadcast"],
)
def test_hourly_upsert_shuffle_size_is_independent_of_other_hours(
    spark, warehouse, configure, broadcast_limit
):
    def create_hourly_batch(first_hour: int, last_hour: int):
        timestamps = [at(1, hour) for hour in range(first_hour, last_hour + 1)]
        return batch(
            spark,
            *[
                (str(device_id), event_ts, "soil", 1.0)
                for event_ts in timestamps
                for device_id in range(100)
            ],
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    shuffled_row_counts = []
    for other_hours in (1, 23):
        table = warehouse.table(f"with {other_hours}")
        loading.upsert(table, create_hourly_batch(1, other_hours))
        loading.upsert(table, create_hourly_batch(0, 0))
        with stages_run(spark) as executed_stages:
            loading.upsert(table, create_hourly_batch(0, 0))
        shuffled_row_counts.append(sum(stage.shuffled for stage in executed_stages))
        assert table.read().count() == 100 * (other_hours + 1)
    assert shuffled_row_counts[0] == shuffled_row_counts[1] < 500


def test_upsert_matches_key_stored_with_wrong_event_date(spark, table):
    loading.upsert(
        table,
        batch(spark, ("a", at(1), "soil", 1.0)).withColumn(
            "event_date", lit(date(2000, 1, 1))
        ),
    )
    loading.upsert(table, batch(spark, ("a", at(1), "soil", 2.0)))
    assert row_multiset(table.read(), "calibrated_temperature") == row_multiset(
        [(2.0,)]
    )


def test_multi_batch_upsert_matches_sequential_upserts(spark, table):
    rng = random.Random(4)
    combined_df, expected = None, []
    for hour in range(6):
        incoming_rows = [
            (
                rng.choice(["a", "b", None]),
                rng.choice([at(1), at(2), at(9, 2), None]),
                rng.choice("xy"),
                float(hour),
            )
            for _ in range(5)
        ]
        keys = {row[:2] for row in incoming_rows if None not in row[:2]}
        expected = [row for row in expected if row[:2] not in keys] + incoming_rows
        batch_df = batch(spark, *incoming_rows).withColumn(
            "batch_hour", lit(str(at(9, hour))).cast("timestamp_ntz")
        )
        combined_df = batch_df if combined_df is None else batch_df.union(combined_df)
    loading.upsert_batches(table, combined_df)
    assert row_multiset(table.read(), *COMPARED_COLUMNS) == row_multiset(expected)


def test_strict_merge_rejects_multiple_source_rows_matching_a_target_key(
    spark, table, warehouse
):
    loading.upsert(
        table,
        batch(
            spark,
            *[
                (device_id, at(1), "soil", 1.0)
                for device_id in ("fought", "moved", "left")
            ],
        ),
    )
    conflicting_rows = [("fought", at(1), "soil", 2.0)] * 2
    source_df = batch(
        spark,
        *conflicting_rows,
        ("moved", at(1), "weather", 3.0),
        *[("new", at(2), "soil", 4.0)] * 2,
    )
    merged_df = loading.merge(table, source_df, warehouse.table("rejected"))
    assert row_multiset(
        merged_df, "device_id", "device_type", "calibrated_temperature", "merge_action"
    ) == row_multiset(
        [
            ("fought", "soil", 1.0, "conflict"),
            ("moved", "weather", 3.0, "updated"),
            ("left", "soil", 1.0, "kept"),
        ]
        + [("new", "soil", 4.0, "inserted")] * 2
    )
    assert row_multiset(
        warehouse.table("rejected").read(), *COMPARED_COLUMNS
    ) == row_multiset(conflicting_rows)
    assert table.read().columns == TELEMETRY_TABLE.names
    noop_merge_df = loading.merge(table, batch(spark), warehouse.table("rejected"))
    assert row_multiset(noop_merge_df, "merge_action") == {("kept",): 5}


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_commit_is_atomic_when_interrupted_at_any_file_move(
    spark, table, monkeypatch, job
):
    def make_failing_move(failure_step: int):
        move_counter = count()
        return lambda *args: (
            stop() if next(move_counter) == failure_step else original_move(*args)
        )

    original_move, version_deltas = Folder.move, []
    for step in count():
        for device_id in "ab":
            loading.upsert(table, batch(spark, (device_id, at(1), "soil", 1.0)))
        version = table.state().version
        try:
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "move", make_failing_move(step))
                if job == "upsert":
                    loading.upsert(
                        table,
                        batch(
                            spark, ("a", at(1), "moved", 2.0), ("b", at(1), "soil", 2.0)
                        ),
                    )
                else:
                    maintenance.compact(table)
            break
        except Stopped:
            reopened_table = Table(spark, table.path)
        version_deltas.append(reopened_table.state().version - version)
        expected_temp = 2.0 if job == "upsert" and version_deltas[-1] else 1.0
        for df in (reopened_table.read(), spark.read.parquet(table.path)):
            assert row_multiset(
                df, "device_id", "calibrated_temperature"
            ) == row_multiset([("a", expected_temp), ("b", expected_temp)])
    assert (
        version_deltas == sorted(version_deltas)
        and version_deltas.count(0) == 2
        and version_deltas.count(1) > 5
    )


def test_commit_fails_on_concurrent_write_conflict(spark, table):
    loading.upsert(table, batch(spark, ("a", at(1), "soil", 1.0)))
    stale_files = table.files()
    loading.upsert(table, batch(spark, ("a", at(1), "soil", 2.0)))
    with pytest.raises(FileNotFoundError, match="another job"):
        table.commit(batch(spark, ("a", at(1), "soil", 3.0)), stale_files)
    assert row_multiset(table.read(), "calibrated_temperature") == row_multiset(
        [(2.0,)]
    )


def test_replaced_files_are_archived_and_metadata_keeps_no_history(spark, table):
    metadata_sizes = []
    for value in range(3):
        loading.upsert(table, batch(spark, ("a", at(1), "soil", float(value))), NOW)
        metadata_sizes.append(Path(table.path, "_table.json").stat().st_size)
    archived_tables = [
        pq.ParquetFile(file).read()
        for file in Path(f"{table.path}.work/replaced").rglob("*.parquet")
    ]
    assert (
        sorted(
            arrow_table["calibrated_temperature"][0].as_py()
            for arrow_table in archived_tables
        )
        == [0, 1]
        and metadata_sizes[2] <= metadata_sizes[1] + 7
    )


def test_compaction_rewrites_only_selected_date_partitions(spark, table):
    for device_id in "abc":
        loading.upsert(
            table,
            batch(
                spark,
                *[
                    (device_id, event_ts, "soil", 1.0)
                    for event_ts in (at(1), at(2), None, None)
                ],
            ),
        )
    rows_before = row_multiset(table.read())
    day2_files = files(table, "2025-03-02")
    maintenance.compact(table, [date(2025, 3, 1), None])
    assert (
        len(files(table)),
        files(table, "2025-03-02"),
        row_multiset(table.read()),
    ) == (5, day2_files, rows_before)
    assert maintenance.compact(table).operation == "replace"
    assert (len(files(table)), maintenance.compact(table)) == (3, None)


def test_compaction_merges_footer_dominated_small_files_into_one(spark, table):
    loading.create_telemetry_table(table)
    for i in range(10):
        table.commit(batch(spark, (str(i), at(1), "soil", 1.0)))
    maintenance.compact(table, target_file_bytes=16_000)
    assert (len(files(table)), table.read().count()) == (1, 10)


def test_compaction_supports_unpartitioned_tables(spark, table):
    for _ in range(3):
        table.commit(spark.range(4))
    maintenance.compact(table)
    assert (len(files(table)), table.read().count()) == (1, 12)


def test_output_files_are_close_to_target_size(spark, table, tmp_path):
    synthetic_columns = {
        "device_id": sha2(col("id").cast("string"), 256),
        "event_date": lit(date(2025, 3, 1)),
    }
    spark.range(40_000).withColumns(synthetic_columns).drop("id").write.parquet(
        str(tmp_path / "source")
    )
    source_df = spark.read.parquet(str(tmp_path / "source"))
    loading.import_rows(table, source_df, target_file_bytes=200_000)
    assert all(100_000 < file.stat().st_size < 250_000 for file in files(table))
    total_bytes = sum(file.stat().st_size for file in files(table))
    maintenance.compact(table, ["2025-03-01"], target_file_bytes=1_000_000)
    assert len(files(table)) == math.ceil(total_bytes / 1_000_000)
    assert (
        table.read().select("device_id").distinct().count()
        == table.read().count()
        == 40_000
    )


def test_deduplication_is_idempotent_and_quarantines_null_key_rows(
    spark, table, warehouse, monkeypatch
):
    loading.upsert(
        table,
        batch(
            spark,
            ("a", at(1), "soil", 1.0),
            ("a", at(1), "soil", 2.0),
            ("a", None, "soil", 3.0),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "commit", stop)
        maintenance.deduplicate(table, warehouse.table("keyless"))
    for expected_removed in (1, 0):
        deduplicated_df = maintenance.deduplicate(table, warehouse.table("keyless"))
        assert row_multiset(
            deduplicated_df, "calibrated_temperature", "rows_removed"
        ) == row_multiset([(2.0, expected_removed)])
    assert table.read().columns == TELEMETRY_TABLE.names
    assert row_multiset(
        warehouse.table("keyless").read(), *COMPARED_COLUMNS
    ) == row_multiset([("a", None, "soil", 3.0)])


def test_deduplication_does_not_rewrite_partitions_without_duplicates(
    spark, table, warehouse
):
    loading.upsert(
        table, batch(spark, ("a", at(1), "soil", 1.0), *[("a", at(2), "soil", 2.0)] * 3)
    )
    day1_files = files(table, "2025-03-01")
    deduplicated_df = maintenance.deduplicate(table, warehouse.table("keyless"))
    assert row_multiset(deduplicated_df, "event_ts", "rows_removed") == row_multiset(
        [(at(1), 0), (at(2), 2)]
    )
    assert files(table, "2025-03-01") == day1_files


def test_reflag_updates_only_anomaly_flags_and_is_idempotent(spark, table):
    loading.upsert(
        table,
        batch(
            spark,
            ("a", at(1), "soil", 40.0),
            ("b", at(1), "soil", 9.0),
            ("a", at(2), "", 9.0),
        ),
    )
    non_flag_values = row_multiset(table.read().drop("anomaly_flag"))
    day2_files = files(table, "2025-03-02")
    assert row_multiset(
        maintenance.reflag(table, Rules(hot=30)), "device_id", "new_flag"
    ) == row_multiset([("a", True)])
    assert row_multiset(
        table.read().filter("anomaly_flag"), "calibrated_temperature"
    ) == row_multiset([(40.0,)])
    assert (
        row_multiset(table.read().drop("anomaly_flag")),
        files(table, "2025-03-02"),
    ) == (non_flag_values, day2_files)
    version = table.state().version
    assert (
        maintenance.reflag(table, Rules(hot=30)).isEmpty()
        and table.state().version == version
    )


def test_refresh_means_updates_existing_rows_after_late_arriving_reading(spark, table):
    loading.upsert(
        table,
        batch(
            spark,
            ("a", at(1, 5), "soil", 10.0),
            ("a", at(2), "soil", 50.0),
            ("a", None, "", 7.0),
        ),
    )
    loading.upsert(table, batch(spark, ("a", at(1, 1), "soil", 30.0)))
    maintenance.refresh_means(table)
    assert table.read().columns == TELEMETRY_TABLE.names
    assert row_multiset(
        table.read(), "calibrated_temperature", "day_avg_temp", "rolling_7d_temp"
    ) == row_multiset(
        [(30.0, 20.0, 30.0), (10.0, 20.0, 20.0), (50.0, 50.0, 30.0), (7.0, None, None)]
    )


def test_incremental_refresh_matches_full_refresh_for_recent_dates(spark, odd_dir):
    full_table, incremental_table = (
        workspace.restore_table(spark, odd_dir) for _ in range(2)
    )
    is_recent = expr("coalesce(to_date(event_ts) >= '2025-02-28', false)")
    older_rows = incremental_table.read().filter(~is_recent).toArrow()
    maintenance.refresh_means(full_table)
    maintenance.refresh_means(incremental_table, since=date(2025, 2, 28))
    columns = [
        "device_id",
        "event_ts",
        "day_avg_temp",
        "day_avg_humid",
        "rolling_7d_temp",
        "rolling_7d_humid",
    ]
    assert_same_rows(
        *[
            table.read().filter(is_recent).select(*columns).toArrow()
            for table in (incremental_table, full_table)
        ]
    )
    assert_same_rows(incremental_table.read().filter(~is_recent).toArrow(), older_rows)


def test_daily_summary_recomputes_only_changed_dates(spark, warehouse):
    table = warehouse.telemetry
    summary = warehouse.table("daily_summary")
    loading.upsert(
        table, batch(spark, ("a", at(1), "soil", 1.0), ("a", at(2), "soil", 99.0))
    )
    assert maintenance.update_daily_summary(table, summary) == [
        "2025-03-01",
        "2025-03-02",
    ]
    day1_files = files(summary, "2025-03-01")
    loading.upsert(
        table, batch(spark, ("a", at(2), "soil", 2.0), ("a", at(3), "soil", 3.0))
    )
    assert maintenance.update_daily_summary(table, summary) == [
        "2025-03-02",
        "2025-03-03",
    ]
    assert maintenance.update_daily_summary(table, summary) == []
    assert files(summary, "2025-03-01") == day1_files
    assert row_multiset(summary.read(), "max_temp") == row_multiset(
        [(1.0,), (2.0,), (3.0,)]
    )


def test_daily_summary_reflects_deletion_of_row_with_wrong_event_date(spark, warehouse):
    table = warehouse.telemetry
    summary = warehouse.table("daily_summary")
    loading.upsert(
        table,
        batch(spark, ("a", at(1), "soil", 1.0)).withColumn("event_date", lit(None)),
    )
    assert maintenance.update_daily_summary(table, summary) == ["2025-03-01"]
    table.overwrite(batch(spark))
    assert (
        maintenance.update_daily_summary(table, summary) == ["2025-03-01"]
        and summary.read().isEmpty()
    )


def test_loads_are_logged_and_missing_input_is_a_noop(spark, warehouse):
    assert stages.load(warehouse, NOW) is None and not warehouse.telemetry.exists()
    batch_df = batch(spark, ("a", at(1), "soil", 1.0)).withColumn(
        "batch_hour", col("event_ts")
    )
    commits = [stages.load(warehouse, now, batch_df) for now in (at(2), at(3))]
    log_entries = row_multiset(warehouse.load_log.read(), "operation", "committed_at")
    assert log_entries == row_multiset(
        [("create", at(2)), ("append", at(2)), ("overwrite", at(3))]
    )
    assert row_multiset([(commit.load_id,) for commit in commits]) < row_multiset(
        warehouse.load_log.read(), "load_id"
    )
    assert warehouse.telemetry.read().columns == TELEMETRY_TABLE.names


def test_expire_loads_always_retains_latest_commits(spark, warehouse):
    warehouse.load_log.commit(
        create_local_df(
            spark, [(str(day), "append", at(day)) for day in range(1, 6)], LOAD_LOG
        )
    )
    for cutoff, retain_last, expected_ids in (
        (at(2), 1, "2345"),
        (at(30), 2, "45"),
        (at(30), 2, "45"),
    ):
        maintenance.expire_loads(warehouse.load_log, cutoff, retain_last)
        assert row_multiset(warehouse.load_log.read(), "load_id") == row_multiset(
            list(expected_ids)
        )
