"""Helpers that restore a job's landing zone, warehouse and tables from archived data."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline.concurrency import run_concurrently
from dewline.functions.paths import CONFIG_FILE, CONFIG_FOLDER
from dewline.operators.calibration import get_latest_snapshot
from dewline.operators.monitoring import filter_unprocessed, with_file_path
from dewline.plans.loading import create_telemetry_table
from dewline.schemas import CONFIG_HEADER
from dewline.scratch import create_scratch_dir
from dewline.sources.archive import read_table
from dewline.sources.landing import LandingZone
from dewline.sources.replay import prepare_config_replay, prepare_readings_replay
from dewline.sources.table import UNPARTITIONED, TableLayout, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import StreamOptions

# Spark config key for the directory where queries persist their tables, reports and models. If unset, outputs are
# written to scratch space and last only as long as the application.
KEEP_DIR_SETTING = "spark.dewline.keepDir"


def read_latest_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_snapshot(read_table(spark, data_dir, "device_config"))


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch hours and file paths of archived readings that are not in the archived ledger."""
    files = with_file_path(
        read_table(spark, data_dir, "telemetry_raw").select("batch_hour").distinct()
    )
    return filter_unprocessed(files, read_table(spark, data_dir, "processed_ledger"))


def create_empty_landing(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, create_scratch_dir(spark, "landing"))


def create_landing_with_config(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone containing all archived config snapshots."""
    landing = create_empty_landing(spark)
    land_config(landing, data_dir)
    return landing


def land_config(landing: LandingZone, data_dir: str) -> None:
    replay = prepare_config_replay(
        read_table(landing.spark, data_dir, "device_config"), landing
    )
    if not replay.waiting:
        land_empty_config(landing)
    replay.land()


def land_empty_config(landing: LandingZone) -> str:
    """Create a header-only placeholder config. The archive stores only data rows, so it cannot restore such a file."""
    path = f"{CONFIG_FOLDER}/{CONFIG_FILE}"
    if not landing.folder.exists(path):
        landing.folder.create_text(path, ",".join(CONFIG_HEADER) + "\n")
    return path


def land_readings(landing: LandingZone, readings: DataFrame) -> list[datetime]:
    """Write ``readings`` to the landing zone as hourly files and return their batch hours."""
    replay = prepare_readings_replay(readings, landing)
    hours = replay.waiting
    replay.land()
    return hours


def read_next_pending_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings for the earliest batch hour that is not in the archived ledger."""
    next_pending = unprocessed_files(spark, data_dir).orderBy("batch_hour").limit(1)
    return read_table(spark, data_dir, "telemetry_raw").join(
        next_pending, "batch_hour", "left_semi"
    )


def restore_environment(
    readings: DataFrame, data_dir: str
) -> tuple[LandingZone, Warehouse, list[datetime]]:
    """Return a landing zone with ``readings`` and config, a warehouse with the table and ledger, and the batch hours."""
    spark = readings.sparkSession
    landing = create_empty_landing(spark)
    warehouse, hours, _ = run_concurrently(
        spark,
        lambda: restore_warehouse(spark, data_dir),
        lambda: land_readings(landing, readings),
        lambda: land_config(landing, data_dir),
    )
    return landing, warehouse, hours


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, output_path(spark, "warehouse"))


def restore_warehouse(
    spark: SparkSession, data_dir: str, table: bool = True, ledger: bool = True
) -> Warehouse:
    """Create a warehouse from the archived telemetry table, the archived ledger, or both."""
    warehouse = create_empty_warehouse(spark)
    if table:
        create_telemetry_table(warehouse.telemetry)
        warehouse.telemetry.commit(read_table(spark, data_dir, "stored_telemetry"))
    if ledger:
        warehouse.ledger.append(read_table(spark, data_dir, "processed_ledger"))
    return warehouse


def restore_table(spark: SparkSession, data_dir: str) -> Table:
    return restore_warehouse(spark, data_dir, ledger=False).telemetry


def empty_table(spark: SparkSession) -> Table:
    return Table(spark, output_path(spark, "table"))


def output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for a query output. The path does not exist yet."""
    if keep_dir := spark.conf.get(KEEP_DIR_SETTING, None):
        return f"{keep_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return f"{create_scratch_dir(spark, 'output')}/{name}"


def write_and_read_back(
    rows: DataFrame, layout: TableLayout = UNPARTITIONED
) -> DataFrame:
    """Write ``rows`` as a table and read them back."""
    table = empty_table(rows.sparkSession)
    table.create(rows.schema, layout)
    table.commit(rows)
    return table.read()


def split_in_half(hours: list[datetime]) -> tuple[list[datetime], list[datetime]]:
    midpoint = (len(hours) + 1) // 2
    return hours[:midpoint], hours[midpoint:]


def stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(output_path(spark, "checkpoint"))


def stream_with_restart(
    landing: LandingZone,
    readings: DataFrame,
    start: Callable[[StreamOptions], StreamingQuery],
) -> None:
    """Stream the first half of the hourly files, then restart from the checkpoint to process the second half."""
    options = stream_options(landing.spark)
    replay = prepare_readings_replay(readings, landing)
    for hours in split_in_half(replay.waiting):
        replay.land(hours)
        start(options).awaitTermination()
