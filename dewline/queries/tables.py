"""Queries for telemetry table loads, schema evolution and maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dewline.functions.numbers import nan_to_null
from dewline.functions.readings import has_key
from dewline.operators import evolution, retention, upserts
from dewline.operators.groups import join_summary
from dewline.plans import loading, maintenance, reconciliation
from dewline.queries import workspace
from dewline.schemas import CALIBRATED, KEY, LOGGER_READINGS, TELEMETRY_TABLE
from dewline.scratch import materialize
from dewline.sources.archive import read_table

_PARTITION = ["event_date", "device_type"]
_READING = [*KEY, "device_type", *CALIBRATED]


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose key has no match in the staged batches."""
    return upserts.delete_by_key(*_read_stored_and_staged(spark, data_dir))


def insert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged rows by column name."""
    return evolution.insert_by_name(*_read_stored_and_staged(spark, data_dir))


def storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the logger readings to the storage types that the table uses for new columns."""
    return evolution.to_storage_types(read_table(spark, data_dir, "logger_readings"))


def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change that an upsert would make for each key in the staged batches."""
    return upserts.preview_changes(*_read_stored_and_staged(spark, data_dir))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict merge of the staged batches and return the table with each row's merge action."""
    table = workspace.restore_table(spark, data_dir)
    source = upserts.latest_batch_rows(read_table(spark, data_dir, "staged_batches"))
    return loading.merge(table, source, workspace.empty_table(spark))


def evolve_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after upserting the logger readings, which lack most of its columns and add new ones."""
    table = workspace.restore_table(spark, data_dir)
    loading.upsert(table, read_table(spark, data_dir, "logger_readings"))
    return table.read().select(
        *_READING,
        "anomaly_flag",
        *[name for name in LOGGER_READINGS.names if name not in KEY]
    )


def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored rows in 512 MB files, partitioned by date and device type, and return partition statistics."""
    table = workspace.empty_table(spark)
    loading.import_rows(table, read_table(spark, data_dir, "stored_telemetry"))
    return maintenance.describe_partitions(table)


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored rows in four loads, compact the table, and return row and file counts per partition."""
    table = workspace.empty_table(spark)
    loading.create_telemetry_table(table)
    stored = read_table(spark, data_dir, "stored_telemetry")
    # The top two bits of the key's hash assign each row to exactly one of the four loads.
    hash_bucket = shiftrightunsigned(xxhash64(*KEY), 62)
    for bucket_id in range(4):
        table.commit(stored.filter(hash_bucket == bucket_id))
    files_before = materialize(maintenance.count_files(table)).withColumnRenamed(
        "data_files", "files_before"
    )
    maintenance.compact(table, {day for day, _ in table.partitions()})
    files_after = maintenance.count_files(table).withColumnRenamed(
        "data_files", "files_after"
    )

    partition_stats = (
        maintenance.normalize_partition_values(table.read())
        .groupBy(*_PARTITION)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*TELEMETRY_TABLE.names)).alias("distinct_rows"),
            count_if("anomaly_flag").alias("anomalies"),
        )
    )
    return join_summary(
        join_summary(partition_stats, files_before, _PARTITION), files_after, _PARTITION
    )


def deduplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by key and return the remaining rows with the number removed per key."""
    table = workspace.restore_table(spark, data_dir)
    deduplicated = maintenance.deduplicate(table, workspace.empty_table(spark))
    return _replace_nan_with_null(deduplicated).select(
        *_READING, "anomaly_flag", "ingestion_ts", "rows_removed"
    )


def refresh_means_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches, then recompute the daily and rolling means over each device's full history."""
    table = workspace.restore_table(spark, data_dir)
    loading.upsert_batches(table, read_table(spark, data_dir, "staged_batches"))
    maintenance.refresh_means(table)
    mean_columns = [
        "day_avg_temp",
        "day_avg_humid",
        "rolling_7d_temp",
        "rolling_7d_humid",
    ]
    return _replace_nan_with_null(table.read().filter(has_key())).select(
        *KEY, *CALIBRATED, *mean_columns
    )


def reflag_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute anomaly flags with the current thresholds and return the stored rows whose flag changed."""
    changed = maintenance.reflag(workspace.restore_table(spark, data_dir))
    return changed.select(*_READING, "ingestion_ts", "old_flag", "new_flag")


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-device daily summary from the stored rows, then update it incrementally for the staged batches."""
    table = workspace.restore_table(spark, data_dir)
    summary = workspace.empty_table(spark)
    maintenance.update_daily_summary(table, summary)
    loading.upsert_batches(table, read_table(spark, data_dir, "staged_batches"))
    maintenance.update_daily_summary(table, summary)
    return summary.read()


def expire_old_loads(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 1),
    retain: int = 5,
) -> DataFrame:
    """Apply the retention policy to the load log and return each commit with its recency rank and expiry status."""
    load_log = workspace.empty_table(spark)
    load_log.commit(read_table(spark, data_dir, "load_log"))
    return maintenance.expire_loads(load_log, cutoff, retain)


def unused_table_folders(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 1),
    retain: int = 5,
) -> DataFrame:
    """Return the listed data folders that no retained commit references, with their sizes."""
    metadata_tables = [
        read_table(spark, data_dir, name)
        for name in ("load_log", "commit_folders", "table_files")
    ]
    return retention.find_unused_folders(*metadata_tables, cutoff, retain)


def reconcile_raw_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hourly file's readings missing from the table and report whether the ledger marks it processed."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("telemetry_raw", "stored_telemetry", "processed_ledger")
    ]
    return reconciliation.reconcile(*tables, workspace.output_path(spark, "replay"))


def _replace_nan_with_null(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: nan_to_null(name) for name in CALIBRATED})


def _read_stored_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_telemetry"), read_table(
        spark, data_dir, "staged_batches"
    )
