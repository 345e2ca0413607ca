"""Queries for landing zone reads, interim copies and the processed-file ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.functions.paths import config_file_path
from dewline.operators.monitoring import latest_config_file, with_file_path
from dewline.plans import stages
from dewline.queries import workspace
from dewline.sources.archive import read_table
from dewline.sources.config_csv import read_config, write_config
from dewline.sources.frames import collect_batch_hours


def scan_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest hour's readings from a landing zone, selecting them by file path only."""
    landing = workspace.create_empty_landing(spark)
    batch_hours = workspace.land_readings(
        landing, read_table(spark, data_dir, "telemetry_raw")
    )
    return landing.read_hours(batch_hours[-1:])


def backfill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hourly files that are not in the ledger in a single scan."""
    landing = workspace.create_empty_landing(spark)
    workspace.land_readings(landing, read_table(spark, data_dir, "telemetry_raw"))
    return landing.read_hours(
        collect_batch_hours(workspace.unprocessed_files(spark, data_dir))
    )


def latest_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest config file in the bucket listing, which is the one a run would use."""
    return latest_config_file(read_table(spark, data_dir, "bucket_listing")).select(
        "file_path", "modified_at"
    )


def scan_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest config file in a landing zone as typed rows."""
    return workspace.create_landing_with_config(spark, data_dir).read_config()


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the readings through the interim Parquet copy that the transform stage reads."""
    warehouse = workspace.create_empty_warehouse(spark)
    warehouse.write_interim(
        read_table(spark, data_dir, "telemetry_raw"),
        workspace.read_latest_config(spark, data_dir),
    )
    return warehouse.read_interim_readings()


def config_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all config lines to CSV and read them back."""
    path = workspace.output_path(spark, "config")
    write_config(
        read_table(spark, data_dir, "device_config").drop("snapshot_date"), path
    )
    return read_config(spark, path)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each hourly file and each config file."""
    reading_counts_df = with_file_path(
        read_table(spark, data_dir, "telemetry_raw").groupBy("batch_hour").count()
    )
    config_counts_df = (
        read_table(spark, data_dir, "device_config")
        .groupBy(config_file_path("snapshot_date"))
        .count()
    )
    return reading_counts_df.select("file_path", col("count").alias("row_count")).union(
        config_counts_df
    )


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly files not yet recorded as processed in the ledger."""
    return workspace.unprocessed_files(spark, data_dir).select(
        "batch_hour", "file_path"
    )


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all unprocessed hourly files to the ledger and return the updated ledger."""
    warehouse = workspace.restore_warehouse(spark, data_dir, table=False)
    batch_hours = collect_batch_hours(read_table(spark, data_dir, "telemetry_raw"))
    stages.mark_processed(warehouse, stages.pending_hours(warehouse, batch_hours))
    return warehouse.ledger.read()
