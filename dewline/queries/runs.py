"""Queries for end-to-end pipeline runs and the five pipeline stages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import utc_now
from dewline.operators.monitoring import latest_config_file
from dewline.plans import runs, stages
from dewline.queries import workspace
from dewline.schemas import TELEMETRY_TABLE
from dewline.sources.archive import read_table
from dewline.sources.frames import collect_batch_hours
from dewline.sources.warehouse import Warehouse


def hourly_run(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run the scheduled job for the earliest hour not in the ledger and return the telemetry table."""
    landing, warehouse, hours = workspace.restore_environment(
        workspace.read_next_pending_hour(spark, data_dir), data_dir
    )
    for hour in hours:
        runs.run_hour(landing, warehouse, hour, now or utc_now())
    return warehouse.telemetry.read().select(*TELEMETRY_TABLE.names)


def catchup_backfill(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Backfill every hour missing from the ledger in a single job and return the telemetry table."""
    landing, warehouse, hours = workspace.restore_environment(
        read_table(spark, data_dir, "telemetry_raw"), data_dir
    )
    if hours:
        runs.catch_up(landing, warehouse, hours[0], hours[-1], now or utc_now())
    return warehouse.telemetry.read().select(*TELEMETRY_TABLE.names)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill interrupted right after a load, rerun it twice, and audit each hour's output."""
    landing, warehouse, hours = workspace.restore_environment(
        read_table(spark, data_dir, "telemetry_raw"), data_dir
    )
    if pending := stages.pending_hours(warehouse, hours):
        runs.load_hours(
            landing, warehouse, workspace.split_in_half(pending)[0], utc_now()
        )
        for _ in range(2):
            runs.catch_up(
                landing,
                Warehouse(spark, warehouse.folder.root),
                hours[0],
                hours[-1],
                utc_now(),
            )
    return runs.audit_hours(warehouse, pending)


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage with the latest config in the bucket listing and return each hourly file's status."""
    latest_config = latest_config_file(
        read_table(spark, data_dir, "bucket_listing")
    ).first()
    if latest_config is None:
        raise FileNotFoundError("the bucket listing shows no config file")
    landing = workspace.create_landing_with_config(spark, data_dir)
    is_archived = latest_config.file_path in landing.config_snapshots().values()
    config_path = (
        latest_config.file_path if is_archived else workspace.land_empty_config(landing)
    )
    hours = workspace.land_readings(
        landing, read_table(spark, data_dir, "telemetry_raw")
    )
    file_statuses = stages.ingest(
        landing,
        workspace.restore_warehouse(spark, data_dir, table=False),
        hours,
        config_path,
    )
    return file_statuses.replace(config_path, latest_config.file_path, "config_path")


def transform_batches(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the transform stage's output for all hourly files, with means computed per file."""
    return _transformed_warehouse(spark, data_dir, now).read_transformed()


def validate_batches(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run the validate stage on the staged batches and return the issue reports."""
    batches = read_table(spark, data_dir, "staged_batches")
    warehouse = workspace.create_empty_warehouse(spark)
    stages.validate(warehouse, batches, collect_batch_hours(batches), now or utc_now())
    return warehouse.issues.read()


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches and return the telemetry table, including the added reading and config columns."""
    warehouse = workspace.restore_warehouse(spark, data_dir, ledger=False)
    stages.load(
        warehouse,
        utc_now(),
        read_table(spark, data_dir, "staged_batches").drop("row_id"),
    )
    return warehouse.telemetry.read()


def run_report(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run the validate and report stages on the staged batches and return the run history."""
    batches = read_table(spark, data_dir, "staged_batches")
    hours = collect_batch_hours(batches)
    warehouse = workspace.create_empty_warehouse(spark)
    stages.validate(warehouse, batches, hours, now or utc_now())
    stages.report(
        warehouse,
        batches,
        hours,
        read_table(spark, data_dir, "stage_times"),
        now or utc_now(),
    )
    return warehouse.run_history.read()


def transform_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform and validate every hourly file and return the issues, without modifying the table or ledger."""
    warehouse = _transformed_warehouse(spark, data_dir)
    hours = collect_batch_hours(warehouse.read_interim_readings())
    stages.validate(warehouse, warehouse.read_transformed(), hours, utc_now())
    return warehouse.issues.read().select(
        "batch_hour", "issue_type", "column_name", "issue_count"
    )


def _transformed_warehouse(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> Warehouse:
    warehouse = workspace.create_empty_warehouse(spark)
    warehouse.write_interim(
        read_table(spark, data_dir, "telemetry_raw"),
        workspace.read_latest_config(spark, data_dir),
    )
    stages.transform(warehouse, now or utc_now())
    return warehouse
