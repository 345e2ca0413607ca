"""Queries that replay all archived files through a stream, restarting it halfway, and return its output."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.paths import hourly_file
from dewline.functions.times import time_literal, utc_now
from dewline.operators.evolution import (
    conform_to_schema,
    to_storage_types,
    merge_schemas,
)
from dewline.plans.loading import create_telemetry_table
from dewline.queries import workspace
from dewline.schemas import CALIBRATED, KEY, MEASURES, READING, ROW_IDS, TELEMETRY_TABLE
from dewline.sources.archive import read_table
from dewline.sources.landing import LandingZone
from dewline.sources.replay import prepare_config_replay, prepare_readings_replay
from dewline.streaming import ingest, readings, summaries, totals
from dewline.streaming.runner import StreamOptions, wait_until_caught_up


def stream_file_ingest(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Stream all hourly files into an empty warehouse and return the telemetry table."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    warehouse = workspace.create_empty_warehouse(spark)
    _stream_raw(
        landing,
        data_dir,
        partial(
            ingest.process_files, landing, warehouse, clock=lambda: now or utc_now()
        ),
    )
    return warehouse.telemetry.read().select(
        "reading_id", "line_id", "batch_hour", *TELEMETRY_TABLE.names
    )


def ingest_mixed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gateway and logger files, which may share a batch hour, and return the telemetry table."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    warehouse = workspace.create_empty_warehouse(spark)
    logger_readings = read_table(spark, data_dir, "logger_readings")
    hours = set()
    for feed, df in {
        "gateways": read_table(spark, data_dir, "telemetry_raw"),
        "loggers": logger_readings,
    }.items():
        readings_replay = prepare_readings_replay(df, landing)
        hours.update(readings_replay.waiting)
        readings_replay.land_parts(feed)
    for hour in sorted(hours):
        landing.mark_complete(hourly_file(hour))
    ingest.process_files(
        landing, warehouse, workspace.stream_options(spark)
    ).awaitTermination()

    # A feed with no files adds no columns, so conform the table to the merged schema of both feeds.
    telemetry = warehouse.telemetry.read()
    logger_schema = to_storage_types(logger_readings).schema
    telemetry = conform_to_schema(
        telemetry,
        merge_schemas(merge_schemas(telemetry.schema, READING), logger_schema),
    )
    base_columns = [
        *ROW_IDS,
        "line_id",
        "batch_hour",
        *READING.names,
        "device_type",
        *CALIBRATED,
        "anomaly_flag",
    ]
    return telemetry.select(
        *base_columns,
        *[name for name in logger_schema.names if name not in base_columns]
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every reading with out-of-range temperature or low humidity."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    alerts = workspace.empty_table(spark)
    _stream_raw(landing, data_dir, partial(readings.raise_alerts, landing, alerts))
    return alerts.read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by device and event time, keeping the first to arrive."""
    landing = workspace.create_empty_landing(spark)
    output = workspace.empty_table(spark)
    _stream_raw(landing, data_dir, partial(readings.deduplicate, landing, output))
    return output.read().select(
        *KEY, "reading_id", "batch_hour", *MEASURES, "sensor_type"
    )


def stream_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-row rolling means for each reading, keeping state across hourly files."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    output = workspace.empty_table(spark)
    state_table = workspace.empty_table(spark)
    _stream_raw(
        landing,
        data_dir,
        partial(readings.carry_rolling_means, landing, output, state_table),
    )
    return output.read()


def stream_config_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each reading with the latest config snapshot as of its batch hour.

    This stream is not restarted: the later snapshots and files land while it runs.
    """
    landing = workspace.create_empty_landing(spark)
    output = workspace.empty_table(spark)
    config_replay = prepare_config_replay(
        read_table(spark, data_dir, "device_config"), landing
    )
    readings_replay = prepare_readings_replay(
        read_table(spark, data_dir, "telemetry_raw"), landing
    )

    def replay_hours(hours: list[datetime]) -> None:
        for hour in hours:
            config_replay.land(
                [day for day in config_replay.waiting if day <= hour.date()]
            )
            readings_replay.land([hour])

    earlier_hours, later_hours = workspace.split_in_half(readings_replay.waiting)
    replay_hours(earlier_hours)
    options = replace(workspace.stream_options(spark), every="200 milliseconds")
    query = readings.calibrate_with_current_config(landing, output, options)
    try:
        query.processAllAvailable()
        replay_hours(later_hours)
        wait_until_caught_up(query)
    finally:
        query.stop()
    return output.read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and calibrated means per device and event-time hour, including late readings."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    table = workspace.empty_table(spark)
    _stream_raw(landing, data_dir, partial(totals.track_hourly_means, landing, table))
    means = totals.hourly_means(table)
    return means.select(
        "device_id", "hour_start", "readings", "avg_temp", "avg_humid", "anomalies"
    )


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading and whether the device is inactive."""
    landing = workspace.create_empty_landing(spark)
    table = workspace.empty_table(spark)
    _stream_raw(
        landing, data_dir, partial(summaries.track_device_state, landing, table)
    )
    return table.read().drop("last_reading_batch")


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings, starting a new session after a gap of more than six hours."""
    landing = workspace.create_empty_landing(spark)
    table = workspace.empty_table(spark)
    _stream_raw(landing, data_dir, partial(summaries.track_sessions, landing, table))
    return table.read().select(*summaries.SESSIONS_SCHEMA.names)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality counters for each raw hourly file."""
    landing = workspace.create_landing_with_config(spark, data_dir)
    history = workspace.empty_table(spark)
    _stream_raw(landing, data_dir, partial(summaries.track_quality, landing, history))
    return history.read()


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored table's loads and aggregate per device over seven-day windows that slide by one day."""
    stored = read_table(spark, data_dir, "stored_telemetry")
    min_ts, max_ts = stored.agg(F.min("ingestion_ts"), F.max("ingestion_ts")).first()
    in_first_half = col("ingestion_ts") <= time_literal(
        min_ts + (max_ts - min_ts) / 2 if min_ts else utc_now()
    )
    telemetry = workspace.empty_table(spark)
    weekly_totals = workspace.empty_table(spark)
    options = workspace.stream_options(spark)
    create_telemetry_table(telemetry)
    for load_filter in (in_first_half, ~in_first_half):
        telemetry.commit(stored.filter(load_filter))
        totals.track_sliding_weeks(telemetry, weekly_totals, options).awaitTermination()
    return totals.sliding_weeks(weekly_totals)


def _stream_raw(
    landing: LandingZone,
    data_dir: str,
    start: Callable[[StreamOptions], StreamingQuery],
) -> None:
    workspace.stream_with_restart(
        landing, read_table(landing.spark, data_dir, "telemetry_raw"), start
    )
