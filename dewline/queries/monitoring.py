"""Pipeline monitoring queries: pending files, batch metrics and stage durations."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import monitoring
from dewline.operators.quality import find_issues
from dewline.schemas import CALIBRATED, KEY
from dewline.sources.archive import read_table


def hour_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hourly file as missing, pending, processed or rewritten since ingestion."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("bucket_listing", "processed_ledger", "stage_times")
    ]
    return monitoring.hour_file_status(*tables)


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each staged batch, ordered by device and event time."""
    preview_df = monitoring.preview_batches(
        read_table(spark, data_dir, "staged_batches"), "row_id"
    )
    return preview_df.select(
        "batch_hour", "sort_position", "row_id", *KEY, *CALIBRATED, "anomaly_flag"
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and anomalous rows in each staged batch."""
    return monitoring.summarize_batches(read_table(spark, data_dir, "staged_batches"))


def issue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed data quality checks for each staged batch."""
    batches_df = read_table(spark, data_dir, "staged_batches")
    return monitoring.count_issues(
        batches_df.select("batch_hour").distinct(), find_issues(batches_df)
    )


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each stage of each hourly run."""
    return monitoring.stage_durations(read_table(spark, data_dir, "stage_times"))


def stage_duration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily duration statistics and counts of retries and killed attempts for each stage."""
    return monitoring.stage_duration_trends(read_table(spark, data_dir, "stage_times"))


def latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's latest commit from the load log."""
    return monitoring.latest_load(read_table(spark, data_dir, "load_log"))
