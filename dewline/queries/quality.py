"""Data quality queries: individual checks, outlier detection, and duplicate and late-arrival profiling."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewline.functions.times import time_literal, utc_now
from dewline.operators import arrivals, quality
from dewline.plans import stages
from dewline.plans.exports import split_by_quality
from dewline.queries import workspace
from dewline.schemas import KEY, MEASURES
from dewline.sources.archive import read_table
from dewline.sources.frames import collect_batch_hours

_STAGED_ROW = ("row_id", "batch_hour", *KEY, "device_type")


def quality_report(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run all quality checks on the stored table, treating it as a single batch."""
    issues = quality.find_issues(
        read_table(spark, data_dir, "stored_telemetry"), scope=()
    )
    return issues.withColumn("validation_ts", time_literal(now or utc_now()))


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain nulls or NaN in each staged batch."""
    return _run_batch_checks(
        read_table(spark, data_dir, "staged_batches"), quality.null_checks
    )


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows beyond the first per key in each staged batch that has duplicate keys."""
    return quality.duplicate_issues(read_table(spark, data_dir, "staged_batches"))


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logger files that are missing calibrated columns."""
    return _run_batch_checks(
        read_table(spark, data_dir, "logger_readings"), quality.calibration_checks
    )


def temperature_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature outliers per staged batch, omitting batches with none."""
    return _run_batch_checks(
        read_table(spark, data_dir, "staged_batches").drop("calibrated_humidity"),
        quality.outlier_checks,
    )


def humidity_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-humidity outliers per staged batch, omitting batches with none."""
    return _run_batch_checks(
        read_table(spark, data_dir, "staged_batches").drop("calibrated_temperature"),
        quality.outlier_checks,
    )


def type_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measure columns that contain non-numeric values in each logger file."""
    return _run_batch_checks(
        read_table(spark, data_dir, "logger_readings"), quality.type_checks
    )


def validate_uncalibrated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation issues for the logger files, which have integer IDs, string measures and no calibration."""
    logger_readings = read_table(spark, data_dir, "logger_readings")
    warehouse = workspace.create_empty_warehouse(spark)
    stages.validate(
        warehouse, logger_readings, collect_batch_hours(logger_readings), utc_now()
    )
    return warehouse.issues.read().drop("validation_ts")


def coerce_text_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string measures in the logger readings to numbers and flag non-numeric values."""
    logger_readings = read_table(spark, data_dir, "logger_readings")
    return quality.coerce_measures(
        logger_readings.select("row_id", "device_id", *MEASURES)
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings whose calibrated temperature is out of range."""
    staged = read_table(spark, data_dir, "staged_batches")
    return quality.temperature_outliers(
        staged.select(*_STAGED_ROW, "calibrated_temperature")
    )


def humidity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged readings whose calibrated humidity is below the threshold."""
    staged = read_table(spark, data_dir, "staged_batches")
    return quality.humidity_outliers(staged.select(*_STAGED_ROW, "calibrated_humidity"))


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged rows into clean and quarantine outputs and return each row's destination and reasons."""
    staged = read_table(spark, data_dir, "staged_batches")
    written = split_by_quality(
        staged, workspace.output_path(spark, "screened"), "row_id"
    )
    return written.select("row_id", "batch_hour", "destination", "reasons")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw readings, distinguishing identical resends from conflicting values."""
    return arrivals.find_duplicate_keys(read_table(spark, data_dir, "telemetry_raw"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and batch hour for each batch date."""
    return arrivals.lateness_profile(read_table(spark, data_dir, "telemetry_raw"))


def _run_batch_checks(
    batches: DataFrame, build_checks: Callable[[StructType], list[quality.Check]]
) -> DataFrame:
    return quality.run_checks(batches, build_checks(batches.schema))
