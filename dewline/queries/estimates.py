"""Low-cost approximations of counts and distributions."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import sketches
from dewline.queries import workspace
from dewline.sources.archive import read_table
from dewline.sources.table import TableLayout


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and anomalous devices per date and device type."""
    return sketches.active_devices(read_table(spark, data_dir, "stored_telemetry"))


def approx_weekly_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and all-time distinct device counts from one persisted sketch per date."""
    daily_sketches_df = sketches.daily_device_sketches(
        read_table(spark, data_dir, "telemetry_raw")
    )
    return sketches.device_counts(
        workspace.write_and_read_back(daily_sketches_df, TableLayout("batch_date"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of both calibrated measures for each device type."""
    return sketches.measure_quantiles(read_table(spark, data_dir, "stored_telemetry"))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices with a disproportionate share of each day's raw readings."""
    return sketches.find_heavy_hitter_devices(
        read_table(spark, data_dir, "telemetry_raw")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily missing-value counts and approximate distinct counts for each raw column."""
    return sketches.column_profile(read_table(spark, data_dir, "telemetry_raw"))
