"""End-to-end pipeline tests on gateway files, including recovery from a failure at each step."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dewline.functions.paths import hourly_file
from dewline.functions.times import utc_now
from dewline.plans import runs, stages
from dewline.plans.reconciliation import reconcile
from dewline.plans.tasks import StageOrderError, run_stage, with_one_retry
from dewline.schemas import (
    INGEST,
    LOAD,
    REPORT,
    STAGES,
    TELEMETRY_TABLE,
    TRANSFORM,
    TRANSFORMED,
)
from dewline.sources.reports import AppendOnlyLog
from dewline.sources.warehouse import Warehouse
from dewline.streaming.ingest import process_files
from dewline.streaming.runner import StreamOptions
from tests.helpers import (
    NOW,
    Stopped,
    at,
    row_multiset,
    land_config,
    land_hour,
    land_text,
    stages_run,
    stop,
)

READINGS_BY_HOUR = {
    at(9, 1): [
        ("b", at(9, 1), 50.0, 50.0),
        ("a", at(9, 1), 10.0, 50.0),
        (None, at(9, 1), 1.0, 1.0),
    ],
    at(9, 2): [
        ("a", at(9, 2), 20.0, 50.0),
        ("a", at(9, 1), 30.0, 50.0),
        ("a", "no clock", 1.0, 1.0),
    ],
    at(9, 4): [
        ("a", at(9, 2), 5.0, 50.0),
        ("a", at(1), 7.0, 50.0),
        ("b", None, 9.0, 50.0),
    ],
}
HOURS = list(READINGS_BY_HOUR)
# Per hour: quarantined, processed, flagged and retained row counts, then run history and ledger entry counts.
EXPECTED_AUDIT = row_multiset(
    [
        (HOURS[0], 0, 3, 1, 2, 1, 1),
        (HOURS[1], 1, 2, 1, 1, 1, 1),
        (HOURS[2], 0, 3, 0, 3, 1, 1),
    ]
)
EXPECTED_TELEMETRY = row_multiset(
    [
        ("b", at(9, 1), 50.0, 50.0),
        (None, at(9, 1), None, None),
        ("a", at(9, 1), 61.0, 61.0),
    ]
    + [("a", at(1), 15.0, 15.0), ("a", at(9, 2), 11.0, 13.0), ("b", None, 9.0, 9.0)]
)


@pytest.fixture
def configured(landing):
    land_config(landing, "a,soil,2,1,2025-03-01", "b,weather,1,0,2025-03-01")
    return landing


@pytest.fixture
def filled(configured):
    for hour, readings in READINGS_BY_HOUR.items():
        land_hour(configured, hour, readings)
    return configured


def collect_telemetry(warehouse):
    return row_multiset(
        warehouse.telemetry.read(),
        "device_id",
        "event_ts",
        "calibrated_temperature",
        "rolling_7d_temp",
    )


def get_modification_times(warehouse) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(warehouse.folder.root).rglob("*")
    }


def test_hourly_runs_load_telemetry_idempotently(filled, warehouse):
    for hour in HOURS:
        assert runs.run_hour(
            filled, warehouse, hour.replace(minute=30), NOW
        ).loaded == [hour]
    assert (
        collect_telemetry(warehouse),
        row_multiset(runs.audit_hours(warehouse, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)
    columns = warehouse.telemetry.read().columns
    assert columns[:15] == TELEMETRY_TABLE.names and set(TRANSFORMED.names) < set(
        columns
    )
    for row in warehouse.run_history.read().collect():
        assert row.run_ts == NOW and all(
            row[f"{stage}_duration_sec"] > 0 for stage in STAGES
        )

    mtimes_before = get_modification_times(warehouse)
    assert runs.run_hour(filled, warehouse, HOURS[0], NOW).skipped == HOURS[:1]
    assert get_modification_times(warehouse) == mtimes_before


@pytest.mark.parametrize("hours_per_commit", [None, 2])
def test_catch_up_matches_hourly_runs_and_reports_missing_hours(
    filled, warehouse, hours_per_commit
):
    result = runs.catch_up(
        filled, warehouse, HOURS[0], HOURS[-1], NOW, hours_per_commit=hours_per_commit
    )
    assert result == runs.RunResult(
        loaded=HOURS, skipped=[], missing=[(at(9, 3), at(9, 3))]
    )
    assert (
        collect_telemetry(warehouse),
        row_multiset(runs.audit_hours(warehouse, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)


def test_catch_up_prorates_duration_across_hours(filled, warehouse):
    start = utc_now()
    runs.catch_up(filled, warehouse, HOURS[0], HOURS[-1], NOW)
    elapsed = (utc_now() - start).total_seconds()
    durations = [
        sum(row[-5:])
        for row in warehouse.run_history.read().orderBy("batch_hour").collect()
    ]
    assert elapsed / 2 < sum(durations) < elapsed and durations[1] < durations[
        0
    ] == pytest.approx(durations[2], abs=1e-4)


def test_catch_up_makes_six_passes_over_rows(spark, configured, warehouse):
    for hour in HOURS:
        land_hour(
            configured,
            hour,
            [(str(n), hour, 1.0, 50.0) for n in range(3000)]
            + [("a", "no clock", 1.0, 1.0)],
        )
    runs.run_hour(configured, warehouse, HOURS[0], NOW)
    with stages_run(spark) as stage_metrics:
        runs.catch_up(configured, warehouse, HOURS[1], HOURS[2], NOW)
    assert [stage.read for stage in stage_metrics].count(6002) == 2 and sum(
        stage.read for stage in stage_metrics
    ) // 6000 == 5


def test_schema_drift_is_reported_and_cast_to_storage_types(
    configured, warehouse, tmp_path
):
    land_hour(
        configured,
        at(1, 1),
        [("a", at(1, 1), 1.0, 50.0)],
        battery=pa.array([80], pa.int8()),
    )
    process_files(
        configured, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    land_hour(
        configured, at(1, 2), [("a", at(1, 2), 2.0, 50.0)], "gateways", battery=[2**40]
    )
    logger_data = {
        "device_id": ["b", "b"],
        "event_ts": [at(1, 2), at(1, 3)],
        "temperature": ["ERR", " 3."],
    }
    logger_data |= {"humidity": [9, 9], "firmware": [{"major": 1}, None]}
    pq.write_table(
        pa.table(logger_data),
        configured.folder.path(f"{hourly_file(at(1, 2))}/loggers.parquet"),
    )
    configured.mark_complete(hourly_file(at(1, 2)))
    process_files(
        configured, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
    ).awaitTermination()

    expected = [
        ("a", 1.0, 80, None),
        ("a", 2.0, 2**40, None),
        ("b", None, None, '{"major":1}'),
        ("b", 3.0, None, None),
    ]
    assert row_multiset(
        warehouse.telemetry.read(), "device_id", "temperature", "battery", "firmware"
    ) == row_multiset(expected)
    mismatches = row_multiset(
        warehouse.issues.read().filter("issue_type = 'type_mismatch'"),
        "batch_hour",
        "column_name",
    )
    assert mismatches == row_multiset(
        [(at(1, 2), "temperature"), (at(1, 2), "calibrated_temperature")]
    )


def test_part_files_arriving_across_triggers_match_single_file_load(
    configured, warehouse, tmp_path
):
    def run_trigger():
        options = StreamOptions(str(tmp_path / "checkpoint"), max_files=2)
        process_files(configured, warehouse, options).awaitTermination()

    for i in range(3):
        for hour, readings in READINGS_BY_HOUR.items():
            land_hour(configured, hour, readings[i : i + 1], f"part-{i}")
        run_trigger()
        assert warehouse.ledger.read().isEmpty()
    land_hour(configured, at(10), [])
    for hour in (*HOURS, at(11)):
        configured.mark_complete(hourly_file(hour))
    run_trigger()
    assert (
        collect_telemetry(warehouse),
        row_multiset(runs.audit_hours(warehouse, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)
    assert row_multiset(runs.audit_hours(warehouse, [at(10), at(11)])) == row_multiset(
        [(at(day), 0, 0, 0, 0, 1, 1) for day in (10, 11)]
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_reconcile_writes_replay_rows_for_hour_marked_processed_but_not_loaded(
    spark, filled, warehouse, tmp_path
):
    runs.run_hour(filled, warehouse, HOURS[0], NOW)
    stages.mark_processed(warehouse, HOURS[1:2])
    source_df = filled.read_hours(HOURS)
    status_df = reconcile(
        source_df,
        warehouse.telemetry.read(),
        warehouse.ledger.read(),
        str(tmp_path / "replay"),
    )
    assert row_multiset(status_df, "batch_hour", "status") == row_multiset(
        list(zip(HOURS, ["complete", "lost", "pending"], strict=True))
    )
    assert row_multiset(spark.read.parquet(str(tmp_path / "replay"))) == row_multiset(
        source_df.filter(col("temperature") == 20)
    )


def test_catch_up_scales_with_file_count_not_date_range(filled, warehouse):
    stages.mark_processed(warehouse, [at(9, 3)])
    result = runs.catch_up(filled, warehouse, datetime.min, datetime.max, NOW)
    gaps = [(datetime.min, at(9, 0)), (at(9, 5), datetime(9999, 12, 31, 23))]
    assert result == runs.RunResult(loaded=HOURS, skipped=[at(9, 3)], missing=gaps)


def test_stream_handles_out_of_order_files_and_checkpoint_loss(
    configured, warehouse, tmp_path
):
    for hour, checkpoint in zip(reversed(HOURS), ("first", "first", "second")):
        land_hour(configured, hour, READINGS_BY_HOUR[hour])
        process_files(
            configured, warehouse, StreamOptions(str(tmp_path / checkpoint))
        ).awaitTermination()
    assert (
        collect_telemetry(warehouse),
        row_multiset(runs.audit_hours(warehouse, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)


@pytest.mark.parametrize(
    "step",
    [
        (stages, "upsert_batches"),
        (stages, "update_load_log"),
        (AppendOnlyLog, "append"),
        (stages, "mark_processed"),
    ],
    ids=lambda step: step[1],
)
def test_rerun_after_failure_at_any_step_loads_exactly_once(
    spark, filled, warehouse, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        runs.catch_up(filled, warehouse, HOURS[0], HOURS[1], NOW)
    assert warehouse.ledger.read().isEmpty()

    restarted = Warehouse(spark, warehouse.folder.root)
    runs.catch_up(filled, restarted, HOURS[0], HOURS[-1], at(20))
    assert (
        collect_telemetry(restarted),
        row_multiset(runs.audit_hours(restarted, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)
    assert restarted.load_log.read().count() == restarted.telemetry.state().version
    assert set(
        row_multiset(restarted.stage_times.read(), "batch_hour", "stage").values()
    ) == {1}
    assert all(
        row[f"{LOAD}_duration_sec"] > 0
        for row in restarted.run_history.read().collect()
    )


def test_ledger_ignores_uncommitted_files_from_interrupted_append(warehouse):
    uncommitted_dir = Path(
        warehouse.folder.path("ledger/_temporary/0/task_202503090200_0001_m_000000")
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"file_path": [hourly_file(at(1))]}),
        uncommitted_dir / "part-00000.parquet",
    )
    assert stages.pending_hours(warehouse, [at(1), at(2)]) == [at(1), at(2)]
    stages.mark_processed(warehouse, [at(1)])
    assert (
        warehouse.ledger.read().count(),
        stages.pending_hours(warehouse, [at(1), at(2)]),
    ) == (1, [at(2)])


def test_run_fails_when_hourly_file_or_config_is_missing(landing, warehouse):
    land_hour(landing, HOURS[0], READINGS_BY_HOUR[HOURS[0]])
    for hour, expected_message in (
        (HOURS[1], "hourly file"),
        (HOURS[0], "config file"),
    ):
        with pytest.raises(FileNotFoundError, match=expected_message):
            runs.run_hour(landing, warehouse, hour, NOW)
    assert not warehouse.folder.exists()


def test_empty_file_is_reported_and_marked_processed(configured, warehouse):
    land_hour(configured, at(1), [])
    runs.run_hour(configured, warehouse, at(1), NOW)
    assert row_multiset(runs.audit_hours(warehouse, [at(1)])) == row_multiset(
        [(at(1), 0, 0, 0, 0, 1, 1)]
    )


def test_stages_pass_intermediate_data_through_warehouse(filled, warehouse):
    stages.mark_processed(warehouse, [at(1)])
    land_text(
        filled,
        hourly_file(at(1)),
        "made-up damage, which fails any job that reads this file",
    )
    ingest_summary = stages.ingest(filled, warehouse, [at(1), *HOURS])
    assert row_multiset(ingest_summary, "status", "telemetry_rows", "config_rows") == {
        ("skipped", None, None): 1,
        ("ingested", 3, 2): 3,
    }
    assert row_multiset(stages.ingest(filled, warehouse, HOURS), "status") == {
        ("skipped",): 3
    }

    stages.transform(warehouse, NOW)
    part_files = sorted(
        Path(warehouse.folder.path("processed/transformed")).glob("part-*")
    )
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    assert [row["temperature"] for row in rows] == [10, 50, 1, 30, 20, 7, 5, 9]
    assert row_multiset(warehouse.quarantine.read(), "event_ts") == row_multiset(
        [("no clock",)]
    )

    stages.load(warehouse, NOW)
    assert collect_telemetry(warehouse) == EXPECTED_TELEMETRY


def test_stage_tasks_are_retryable_and_idempotent(filled, warehouse, monkeypatch):
    def run_task(stage, hour):
        return run_stage(stage, filled, warehouse, hour, NOW)

    assert [run_task(stage, HOURS[0]) for stage in (INGEST, *STAGES[:3])] == [True] * 4
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(stages, "upsert_batches", stop)
        run_task(LOAD, HOURS[0])
    assert [run_task(stage, HOURS[0]) for stage in (LOAD, LOAD, REPORT, REPORT)] == [
        True,
        False,
        True,
        False,
    ]
    attempts_df = (
        warehouse.stage_times.read()
        .filter(f"stage = '{LOAD}'")
        .selectExpr("attempt", "NOT succeeded")
    )
    assert row_multiset(attempts_df) == row_multiset([(1, True), (2, False)])
    assert all(
        warehouse.run_history.read().first()[f"{stage}_duration_sec"] > 0
        for stage in STAGES
    )

    # The second hour's report task never runs, so the third hour's run backfills it.
    for hour, stage_names in ((HOURS[1], STAGES[:-1]), (HOURS[2], STAGES)):
        assert all(run_task(stage, hour) for stage in stage_names)
    assert (
        collect_telemetry(warehouse),
        row_multiset(runs.audit_hours(warehouse, HOURS)),
    ) == (EXPECTED_TELEMETRY, EXPECTED_AUDIT)


def test_failed_task_is_retried_only_once(filled, warehouse):
    with pytest.raises(Stopped):
        with_one_retry(
            lambda: run_stage(
                INGEST, filled, warehouse, HOURS[0], NOW, on_written=stop
            ),
            timedelta(0),
        )
    assert row_multiset(
        warehouse.stage_times.read(), "attempt", "succeeded"
    ) == row_multiset([(1, False), (2, False)])


def test_task_rejects_intermediate_data_from_another_hour(filled, warehouse):
    for hour in HOURS[:2]:
        run_stage(INGEST, filled, warehouse, hour, NOW)
    for stage in (TRANSFORM, LOAD, REPORT):
        with pytest.raises(StageOrderError):
            run_stage(stage, filled, warehouse, HOURS[0], NOW)
