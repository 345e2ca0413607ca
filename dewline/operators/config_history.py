"""Version history, data quality audits and fleet coverage for weekly device config snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.numbers import nan_to_null
from dewline.operators.calibration import deduplicate_config


def config_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per device and run of consecutive snapshots with unchanged settings.

    ``valid_to`` is exclusive, and null for a current version. A snapshot that omits the device closes its version.
    """
    device_snapshots = (
        deduplicate_config(snapshots)
        .select("device_id", "snapshot_date", _settings_struct().alias("settings"))
        .join(_snapshot_calendar(snapshots), "snapshot_date")
    )
    # Each device has one row per snapshot here, so window partition size is bounded by the number of snapshots.
    device_window = Window.partitionBy("device_id").orderBy("snapshot_date")
    is_consecutive = lag("next_date").over(device_window) == col("snapshot_date")
    is_same_version = is_true(
        is_consecutive & (lag("settings").over(device_window) == col("settings"))
    )
    return (
        device_snapshots.withColumn("opens", (~is_same_version).cast("int"))
        .withColumn("version_no", F.sum("opens").over(device_window).cast("int"))
        .groupBy("device_id", "version_no")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "snapshot_date").alias("valid_to"),
            any_value("settings").alias("settings"),
        )
        .select("device_id", "valid_from", "valid_to", "version_no", "settings.*")
    )


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count, per snapshot, config issues that would duplicate or null out readings, and devices added or dropped."""
    is_incomplete = (
        nan_to_null("cal_scale").isNull() | nan_to_null("cal_offset").isNull()
    )
    device_stats = snapshots.groupBy("snapshot_date", "device_id").agg(
        count("*").alias("lines"),
        count_if(is_incomplete).alias("incomplete"),
        (F.min(_settings_struct()) != F.max(_settings_struct())).alias("conflicting"),
    )
    last_seen_date = lag("snapshot_date").over(
        Window.partitionBy("device_id").orderBy("snapshot_date")
    )
    has_device_id = col("device_id").isNotNull()
    snapshot_stats = (
        device_stats.withColumn("last_listed", last_seen_date)
        .join(_snapshot_calendar(snapshots), "snapshot_date")
        .groupBy("snapshot_date")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(has_device_id, 0).otherwise(col("lines"))).alias("null_ids"),
            F.sum("incomplete").alias("missing_coefficients"),
            count_if(has_device_id).alias("devices"),
            count_if(has_device_id & (col("lines") > 1)).alias("repeated_devices"),
            count_if(has_device_id & col("conflicting")).alias("conflicting_devices"),
            count_if(
                has_device_id & (col("last_listed") == col("previous_date"))
            ).alias("stayed"),
        )
    )
    previous_count = lag("devices", default=0).over(Window.orderBy("snapshot_date"))
    return snapshot_stats.withColumns(
        {
            "added_devices": col("devices") - col("stayed"),
            "dropped_devices": previous_count - col("stayed"),
        }
    ).drop("stayed")


def config_coverage(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Label each device in either input ``unconfigured``, ``silent``, ``ambiguous`` (duplicate config) or ``ok``."""
    combined = readings.select("device_id", "batch_hour").unionByName(
        config.select("device_id", "line_id"), allowMissingColumns=True
    )
    status = (
        when(col("config_lines") == 0, "unconfigured")
        .when(col("readings") == 0, "silent")
        .when(col("config_lines") > 1, "ambiguous")
        .otherwise("ok")
    )
    return (
        combined.filter(col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            count("batch_hour").alias("readings"),
            count("line_id").alias("config_lines"),
            F.min("batch_hour").alias("first_batch"),
            F.max("batch_hour").alias("last_batch"),
        )
        .withColumn("status", status)
    )


def _settings_struct() -> Column:
    coefficients = [
        nan_to_null(name).alias(name) for name in ("cal_scale", "cal_offset")
    ]
    return struct("device_type", *coefficients, "calibration_date")


def _snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its previous and next dates. One row per date is cheap to sort and broadcast."""
    date_window = Window.orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": lag("snapshot_date"),
        "next_date": lead("snapshot_date"),
    }
    dates = snapshots.select("snapshot_date").distinct()
    return broadcast(
        dates.withColumns(
            {name: expr.over(date_window) for name, expr in adjacent_dates.items()}
        )
    )
