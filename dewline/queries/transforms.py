"""Queries for the full transform and its individual steps, returned as DataFrames without loading any table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import utc_now
from dewline.operators import calibration
from dewline.operators.event_times import describe_times, with_parsed_time
from dewline.operators.means import DAILY, HOURLY, add_means
from dewline.operators.transform import enrich, transform_readings
from dewline.plans.exports import export_sorted
from dewline.queries import workspace
from dewline.rules import DEFAULT_RULES
from dewline.schemas import CALIBRATED, CALIBRATION, KEY, RAW_READINGS, TELEMETRY_TABLE
from dewline.sources.archive import read_table

_ROW = ("reading_id", "line_id")


def transform_telemetry(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Add config, calibrated values, the anomaly flag, and hourly, daily and rolling means scoped to each hourly file."""
    return transform_readings(
        *_read_readings_and_config(spark, data_dir), now or utc_now()
    )


def transform_whole_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all readings, flag anomalies and compute means across all files."""
    transformed = transform_readings(
        *_read_readings_and_config(spark, data_dir), utc_now(), scope=()
    )
    return transformed.select(*_ROW, *TELEMETRY_TABLE.names).drop("ingestion_ts")


def enrich_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw reading to every row for its device in the latest config snapshot."""
    joined = calibration.join_config(*_read_readings_and_config(spark, data_dir))
    return joined.select(*RAW_READINGS.names, "line_id", *CALIBRATION.names)


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated values for each raw reading."""
    return calibration.calibrate(enrich_config(spark, data_dir)).select(
        *_ROW, "device_id", *CALIBRATED
    )


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calibrated readings that breach the hot, cold or dry threshold."""
    return calibration.flag_anomalies(calibrate(spark, data_dir))


def hour_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's means for that hour of the day, across all dates."""
    return _compute_means(spark, data_dir, HOURLY, None)


def day_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's means for that date."""
    return _compute_means(spark, data_dir, DAILY, None)


def rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-device rolling means over each reading and the six preceding readings."""
    return _compute_means(spark, data_dir, {}, DEFAULT_RULES.rolling_rows)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's timestamp, date, hour and folder key, with a status marking missing or malformed times."""
    parsed = describe_times(read_table(spark, data_dir, "telemetry_raw"))
    return parsed.select(
        "reading_id", "status", "event_ts", "event_date", "event_hour", "hour_key"
    )


def point_in_time_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each reading with the config in effect at its event time, then flag anomalies."""
    readings = with_parsed_time(read_table(spark, data_dir, "telemetry_raw"))
    calibrated = calibration.calibrate_as_of(
        readings, read_table(spark, data_dir, "device_config")
    )
    selected = calibrated.select(
        "reading_id", *KEY, "snapshot_date", "line_id", "device_type", *CALIBRATED
    )
    return calibration.flag_anomalies(selected)


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings sorted by device, event time and arrival order, and return each reading's sort position."""
    exported = export_sorted(
        read_table(spark, data_dir, "telemetry_raw"),
        workspace.output_path(spark, "export"),
    )
    return exported.select("reading_id", "sort_position", *KEY)


def _read_readings_and_config(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "telemetry_raw"), workspace.read_latest_config(
        spark, data_dir
    )


def _compute_means(
    spark: SparkSession,
    data_dir: str,
    periods: Mapping[str, str],
    rolling_rows: int | None,
) -> DataFrame:
    readings = enrich(*_read_readings_and_config(spark, data_dir)).select(
        *_ROW, *KEY, *periods.values(), *CALIBRATED
    )
    order_columns = ["event_ts", "reading_id", "line_id"]
    with_means = add_means(
        readings,
        order_columns,
        ["reading_id"],
        periods=periods,
        rolling_rows=rolling_rows,
    )
    return with_means.drop(*CALIBRATED)
