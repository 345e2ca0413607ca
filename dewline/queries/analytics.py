"""Fleet-level reports and per-device time-series queries."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import faults, fleet, mirrors, series
from dewline.sources.archive import read_table


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean readings and the anomaly rate per device and hour of day."""
    return fleet.hour_of_day_profile(read_table(spark, data_dir, "stored_telemetry"))


def fleet_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and anomalies by date and device type, with subtotals and a grand total."""
    return fleet.anomaly_rollup(read_table(spark, data_dir, "stored_telemetry"))


def top_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by anomaly count for each date and device type."""
    return fleet.top_anomalous_devices(read_table(spark, data_dir, "stored_telemetry"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and devices that each candidate hot, cold and dry threshold would flag."""
    return fleet.threshold_sweep(read_table(spark, data_dir, "stored_telemetry"))


def rolling_seven_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-device rolling means over the 168-hour window ending at each reading."""
    return series.trailing_means(read_table(spark, data_dir, "stored_telemetry"))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's measures to hourly intervals, interpolating short gaps."""
    return series.resample_hourly(read_table(spark, data_dir, "stored_telemetry"))


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each device's hourly temperature with a six-hour half-life."""
    return series.smooth_temperatures(read_table(spark, data_dir, "stored_telemetry"))


def level_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts with a two-sided CUSUM of each device's day-over-day hourly temperature changes."""
    return series.level_shift_alarms(read_table(spark, data_dir, "stored_telemetry"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive anomalous readings into episodes."""
    return faults.anomaly_episodes(read_table(spark, data_dir, "stored_telemetry"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps that are long relative to the device's median reporting interval."""
    return faults.reporting_gaps(read_table(spark, data_dir, "telemetry_raw"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five consecutive identical values from a sensor."""
    return faults.find_stuck_runs(read_table(spark, data_dir, "telemetry_raw"))


def sudden_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature changes of over 15 degrees between consecutive readings at most an hour apart."""
    return faults.sudden_jumps(read_table(spark, data_dir, "telemetry_raw"))


def mirrored_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of device IDs linked by identical readings."""
    return mirrors.find_mirrored_groups(read_table(spark, data_dir, "telemetry_raw"))
