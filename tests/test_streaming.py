"""Test streaming jobs with incremental file arrival, restarts and replayed micro-batches."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from dewline.plans import loading, maintenance
from dewline.queries import streams, streams_sql, workspace
from dewline.sources.table import Table
from dewline.streaming import ingest, readings, summaries, totals
from dewline.streaming.runner import StreamOptions, wait_until_caught_up
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    Stopped,
    at,
    row_multiset,
    create_df,
    land_config,
    land_hour,
    stages_run,
    values,
)


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"))


@pytest.fixture
def new_table(spark):
    return partial(workspace.empty_table, spark)


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a runner that fails a stream after its next table commit, before Spark checkpoints the micro-batch."""

    def run(start_stream) -> None:
        original_commit = Table.commit

        def commit_and_stop(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(Table, "commit", commit_and_stop)
            start_stream().awaitTermination()

    return run


@pytest.mark.parametrize(
    "name",
    [
        *(
            "stream_anomaly_alerts",
            "stream_deduplicate",
            "stream_rolling_means",
            "stream_config_refresh",
        ),
        *(
            "stream_hourly_means",
            "stream_device_state",
            "stream_online_sessions",
            "stream_quality_counters",
        ),
    ],
)
def test_results_are_independent_of_micro_batch_size(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        workspace, "stream_options", lambda _: StreamOptions(str(tmp_path), max_files=3)
    )
    result = getattr(streams, name)(spark, odd_dir).toArrow()
    assert len(list((tmp_path / "commits").glob("[0-9]*"))) == 6
    assert_same_rows(result, run_sql(getattr(streams_sql, name.upper()), odd_dir))


def test_replayed_micro_batch_is_not_double_counted(
    landing, new_table, options, stop_after_commit
):
    land_config(landing, "a,soil,1,0,2025-03-01")
    table = new_table()
    start_stream = partial(totals.track_hourly_means, landing, table, options)
    land_hour(landing, at(1), [("a", at(1), 10.0, 50.0)])
    stop_after_commit(start_stream)
    land_hour(landing, at(20), [("a", at(1, 0, 30), 50.0, 50.0)])
    start_stream().awaitTermination()
    means_df = totals.hourly_means(table)
    assert row_multiset(
        means_df, "hour_start", "readings", "avg_temp", "anomalies"
    ) == row_multiset([(at(1), 2, 30.0, 1)])


@pytest.mark.parametrize(
    ("job", "most_written"),
    [
        (totals.track_hourly_means, 3),
        (summaries.track_sessions, 3),
        (readings.deduplicate, 2.1),
    ],
)
def test_write_amplification_is_bounded_with_one_file_per_trigger(
    spark, landing, new_table, tmp_path, monkeypatch, job, most_written
):
    """Each file includes a reading late by half the elapsed day. Intermediate writes count toward the total."""
    monkeypatch.setattr(totals, "FOLD_AT_LOADS", 6)
    land_config(landing, "0,soil,1,0,2025-03-01")
    for hour in range(14):
        on_time_rows = [(str(device), at(1, hour), 1.0, 50.0) for device in range(500)]
        land_hour(
            landing,
            at(1, hour),
            [*on_time_rows, ("0", at(1, hour // 2, hour + 1), 1.0, 50.0)],
        )
    table = new_table()
    with stages_run(spark) as stage_metrics:
        job(
            landing, table, StreamOptions(str(tmp_path / "checkpoint"), max_files=1)
        ).awaitTermination()
    assert sum(stage.written for stage in stage_metrics) < most_written * 14 * 501
    assert sum(stage.shuffled for stage in stage_metrics) < 5 * 14 * 501
    df = table.read()
    assert (
        df.agg(F.sum("readings")).first()[0] if "readings" in df.columns else df.count()
    ) == 14 * 501
    if job is totals.track_hourly_means:
        assert totals.hourly_means(table).count() == 14 * 500 and len(table.files()) < 6


def test_sliding_weeks_match_full_recompute_after_appends_updates_and_compaction(
    spark, table, new_table, options, tmp_path
):
    def upsert_rows(*rows: tuple):
        batch_df = create_df(
            spark,
            "device_id string, event_ts timestamp_ntz, calibrated_temperature double",
            rows,
        )
        is_anomaly = coalesce(col("calibrated_temperature") > 45, lit(False))
        loading.upsert(
            table,
            batch_df.withColumns(
                {"event_date": to_date("event_ts"), "anomaly_flag": is_anomaly}
            ),
        )

    weekly_table = new_table()
    operations = [
        lambda: upsert_rows(
            ("a", at(1), 10.0),
            ("a", at(3), 1e150),
            ("b", at(3), 50.0),
            (None, at(3), 1.0),
        ),
        lambda: upsert_rows(
            ("a", at(3, 1), 20.5), ("a", at(20), 30.0), ("a", at(20), 30.0)
        ),
        lambda: upsert_rows(
            ("a", at(3), 12.0), ("b", at(3), None), ("a", at(20), 31.0)
        ),
        lambda: maintenance.compact(table),
    ]
    for i, operation in enumerate(operations):
        operation()
        totals.track_sliding_weeks(table, weekly_table, options).awaitTermination()
        table.read().write.parquet(str(tmp_path / str(i) / "stored_telemetry.parquet"))
        expected = run_sql(streams_sql.STREAM_SLIDING_WEEK, str(tmp_path / str(i)))
        assert_same_rows(totals.sliding_weeks(weekly_table).toArrow(), expected)


def test_rolling_means_recover_from_failure_between_output_and_state_commits(
    landing, new_table, options, stop_after_commit
):
    land_config(landing, "a,soil,1,0,2025-03-01")
    output_table = new_table()
    state_table = new_table()
    start_stream = partial(
        readings.carry_rolling_means, landing, output_table, state_table, options
    )
    land_hour(
        landing,
        at(1, 1),
        [("a", at(1, 1, minute), float(minute), 50.0) for minute in range(1, 9)],
    )
    stop_after_commit(start_stream)
    land_hour(landing, at(1, 2), [("a", at(1, 2), 9.0, 50.0)])
    start_stream().awaitTermination()
    assert values(output_table.read(), "rolling_7d_temp", "event_ts") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
        6,
    ]
    assert state_table.read().count() == 6


def test_late_reading_merges_two_stored_sessions(landing, new_table, options):
    table = new_table()
    land_hour(
        landing,
        at(2, 8),
        [
            ("a", at(1, 20), 1.0, 1.0),
            ("a", at(2, 8), 1.0, 1.0),
            ("b", at(1, 20), 1.0, 1.0),
        ],
    )
    summaries.track_sessions(landing, table, options).awaitTermination()
    assert table.read().count() == 3
    land_hour(landing, at(20), [("a", at(2, 2), 1.0, 1.0)])
    summaries.track_sessions(landing, table, options).awaitTermination()
    assert row_multiset(
        table.read(), "device_id", "readings", "duration_sec"
    ) == row_multiset([("a", 3, 12 * 3600.0), ("b", 1, 0.0)])


def test_session_merge_prunes_unrelated_partitions_but_finds_long_sessions(
    landing, new_table, options
):
    table = new_table()
    long_session_rows = [
        ("steady", at(1) + timedelta(hours=6 * step), 1.0, 1.0) for step in range(80)
    ]
    land_hour(landing, at(21), [*long_session_rows, ("brief", at(12), 1.0, 1.0)])
    summaries.track_sessions(landing, table, options).awaitTermination()
    (pruned_file,) = table.files({"2025-03-12"})
    Path(table.path, pruned_file).write_text(
        "made-up damage, which fails any job that reads this file"
    )
    land_hour(landing, at(22), [("steady", at(2, 1), 1.0, 1.0)])
    summaries.track_sessions(landing, table, options).awaitTermination()
    assert row_multiset(
        table.read(table.files().keys() - {pruned_file}), "session_start", "readings"
    ) == row_multiset([(at(1), 81)])


def test_alerts_are_written_exactly_once_across_restarts(
    spark, landing, options, tmp_path
):
    land_config(landing, "a,soil,1,0,2025-03-01", "a,soil,2,0,2025-03-01")
    for hour in (at(1), at(2)):
        land_hour(
            landing,
            hour,
            [
                ("a", hour, 30.0, 50.0),
                ("a", hour, 20.0, 50.0),
                ("unknown", hour, 99.0, 1.0),
            ],
        )
        readings.raise_alerts(
            landing, Table(spark, str(tmp_path / "alerts")), options
        ).awaitTermination()
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert row_multiset(
        alerts_df, "batch_hour", "calibrated_temperature"
    ) == row_multiset([(at(1), 60.0), (at(2), 60.0)])


def test_running_stream_picks_up_new_config(landing, new_table, tmp_path):
    output_table = new_table()
    land_config(
        landing, "a,soil,1,0,2025-03-02", "b,soil,1,0,2025-03-02", day="2025-03-02"
    )
    for hour in (at(1, 23), at(2)):
        land_hour(landing, hour, [("a", hour, 10.0, 50.0)])
    stream_options = StreamOptions(
        str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    query = readings.calibrate_with_current_config(
        landing, output_table, stream_options
    )
    try:
        wait_until_caught_up(query)
        land_config(landing, "a,soil,2,0,2025-03-09", day="2025-03-09")
        land_hour(landing, at(9), [("a", at(2), 10.0, 50.0), ("b", at(9), 10.0, 50.0)])
        wait_until_caught_up(query)
    finally:
        query.stop()
    assert row_multiset(
        output_table.read(), "batch_hour", "device_id", "calibrated_temperature"
    ) == row_multiset(
        [
            (at(1, 23), "a", None),
            (at(2), "a", 10.0),
            (at(9), "a", 20.0),
            (at(9), "b", None),
        ]
    )


def test_restart_evolves_table_schema_with_new_columns(landing, new_table, options):
    table = new_table()
    land_hour(landing, at(1), [("a", at(1), 1.0, 1.0)])
    ingest.append_with_schema_evolution(landing, table, options).awaitTermination()
    land_hour(landing, at(2), [("b", at(2), 1.0, 1.0)], codes=[[1, 2]])
    ingest.append_with_schema_evolution(landing, table, options).awaitTermination()
    assert row_multiset(table.read(), "device_id", "event_ts", "codes") == row_multiset(
        [("a", at(1), None), ("b", at(2), "[1,2]")]
    )


def test_column_missing_from_initial_stream_schema_is_preserved(
    landing, new_table, options
):
    table = new_table()
    land_hour(landing, at(1), [("a", at(1), 1.0, 1.0)], battery=[80])
    land_hour(landing, at(2), [("b", at(2), 1.0, 1.0)])
    ingest.append_with_schema_evolution(landing, table, options).awaitTermination()
    assert row_multiset(table.read(), "device_id", "battery") == row_multiset(
        [("a", 80), ("b", None)]
    )
