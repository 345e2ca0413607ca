"""Reader for archived tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas

ARCHIVED_TABLES = {
    "telemetry_raw": schemas.RAW_READINGS,
    "device_config": schemas.CONFIG_SNAPSHOTS,
    "stored_telemetry": schemas.TELEMETRY_TABLE,
    "staged_batches": schemas.STAGED_BATCHES,
    "logger_readings": schemas.LOGGER_READINGS,
    "config_csv_lines": schemas.CONFIG_LINES,
    "bucket_listing": schemas.LISTING,
    "processed_ledger": schemas.LEDGER,
    "stage_times": schemas.STAGE_TIMES,
    "load_log": schemas.LOAD_LOG,
    "commit_folders": schemas.COMMIT_FOLDERS,
    "table_files": schemas.TABLE_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archived table with its declared schema."""
    return spark.read.schema(ARCHIVED_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
