"""The five pipeline stages: ingest, transform, validate, load and report. They exchange data through the warehouse.

:mod:`dewline.plans.runs` chains them into one job, and :mod:`dewline.plans.tasks` exposes them as five scheduler tasks.
"""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, to_date

from dewline.concurrency import run_concurrently
from dewline.functions.columns import column
from dewline.functions.paths import hour_of_path, hourly_file
from dewline.functions.times import as_utc, time_literal
from dewline.operators.event_times import (
    invalid_times,
    filter_keyed_readings,
    find_mistimed_readings,
)
from dewline.operators.evolution import insert_by_name
from dewline.operators.monitoring import history_rows, run_counts, with_file_path
from dewline.operators.quality import ValidationResult, profile_batches
from dewline.operators.transform import plan_tasks, prescan_readings, transform_readings
from dewline.plans.loading import (
    create_telemetry_table,
    write_batch_draft,
    upsert_batches,
)
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import ISSUES, LEDGER, LOAD_LOG, TIME, build_schema
from dewline.scratch import materialize
from dewline.sources.frames import collect_batch_hours, create_hours_df, create_local_df
from dewline.sources.landing import LandingZone
from dewline.sources.table import Draft, TableLayout, TableState
from dewline.sources.warehouse import Warehouse


class TransformInput(NamedTuple):
    """Transform inputs: the raw ``readings``, the small prescan subset (``sifted``), and the parsed ``config``."""

    readings: DataFrame
    sifted: DataFrame
    config: DataFrame


def pending_hours(warehouse: Warehouse, hours: Collection[datetime]) -> list[datetime]:
    """Return the ``hours`` whose file is not in the ledger."""
    return (
        sorted(set(hours) - set(processed_hours(warehouse, min(hours), max(hours))))
        if hours
        else []
    )


def processed_hours(
    warehouse: Warehouse, first: datetime, last: datetime
) -> list[datetime]:
    """Return the hours from ``first`` to ``last``, inclusive, whose file is in the ledger."""
    hours = warehouse.ledger.read().select(
        hour_of_path("file_path").alias("batch_hour")
    )
    return collect_batch_hours(
        hours.filter(col("batch_hour").between(time_literal(first), time_literal(last)))
    )


def mark_processed(warehouse: Warehouse, hours: Collection[datetime]) -> None:
    """Add the files for ``hours`` to the ledger."""
    warehouse.ledger.append(
        create_local_df(
            warehouse.spark, [(hourly_file(hour),) for hour in set(hours)], LEDGER
        )
    )


def ingest(
    landing: LandingZone,
    warehouse: Warehouse,
    hours: Collection[datetime],
    config_path: str | None = None,
) -> DataFrame:
    """Copy the unprocessed files for ``hours``, and the latest config, to the interim directories.

    The files are then added to the ledger. Returns one row per hour, either ``ingested`` with its row counts or
    ``skipped``. A missing file or config fails the stage before anything is written.
    """
    spark = warehouse.spark
    config_path = config_path or landing.latest_config_path()
    pending = pending_hours(warehouse, hours)
    readings = landing.read_hours(pending)
    config = landing.read_config(config_path)
    if pending:
        warehouse.write_interim(readings, config)
        mark_processed(warehouse, pending)
        readings = warehouse.read_interim_readings()

    row_counts = readings.groupBy("batch_hour").agg(count("*").alias("telemetry_rows"))
    ingested = (
        create_hours_df(spark, pending)
        .join(row_counts, "batch_hour", "left")
        .select(
            "batch_hour",
            lit("ingested").alias("status"),
            coalesce("telemetry_rows", lit(0)).alias("telemetry_rows"),
            lit(config_path).alias("config_path"),
            lit(config.count()).cast("long").alias("config_rows"),
        )
    )
    files = with_file_path(create_hours_df(spark, hours))
    return materialize(
        files.join(ingested, "batch_hour", "left").fillna({"status": "skipped"})
    )


def transform(
    warehouse: Warehouse, now: datetime, rules: Rules = DEFAULT_RULES
) -> None:
    """Transform the interim data written by :func:`ingest` into files sorted by batch, device and time."""
    readings = warehouse.read_interim_readings()
    hours, inputs = run_concurrently(
        warehouse.spark,
        lambda: collect_batch_hours(readings),
        lambda: prepare_input(readings, warehouse.read_interim_config, rules),
    )
    transform_hours(warehouse, inputs, hours, now, rules, keep_sorted=True)


def prepare_input(
    readings: DataFrame, read_config: Callable[[], DataFrame], rules: Rules
) -> TransformInput:
    """Prepare the transform inputs by prescanning ``readings`` in one pass while reading the config."""
    steps = (lambda: materialize(prescan_readings(readings, rules))), (
        lambda: materialize(read_config())
    )
    return TransformInput(readings, *run_concurrently(readings.sparkSession, *steps))


def transform_hours(
    warehouse: Warehouse,
    inputs: TransformInput,
    hours: Collection[datetime],
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    keep_sorted: bool = False,
) -> DataFrame:
    """Overwrite the transformed output with the readings for ``hours``, and return it.

    Rows with invalid timestamps are quarantined, replacing any rows from earlier attempts for the same hours.
    """
    readings, prescanned, config = inputs

    def write() -> DataFrame:
        rows = transform_readings(
            readings, config, now, rules, keep_sorted=keep_sorted, sample=prescanned
        )
        return warehouse.write_transformed(rows)

    return run_concurrently(
        warehouse.spark,
        write,
        lambda: _quarantine(warehouse, invalid_times(prescanned), hours, now),
    )[0]


def transform_for_load(
    warehouse: Warehouse,
    inputs: TransformInput,
    hours: Collection[datetime],
    now: datetime,
    rules: Rules,
    exit_stack: ExitStack,
) -> tuple[DataFrame, Draft]:
    """Like :func:`transform_hours`, but write draft table files that remain valid until ``exit_stack`` closes."""
    readings, prescanned, config = inputs

    def write() -> tuple[DataFrame, Draft]:
        rows = transform_readings(
            readings,
            config,
            now,
            rules,
            sample=prescanned,
            tasks=plan_tasks(prescanned, rules),
        )
        mistimed_keys = filter_keyed_readings(find_mistimed_readings(prescanned))
        draft = exit_stack.enter_context(
            write_batch_draft(warehouse.telemetry, rows, mistimed_keys, config, now)
        )
        return (
            draft.read().select(*[column(name).alias(name) for name in rows.columns]),
            draft,
        )

    return run_concurrently(
        warehouse.spark,
        write,
        lambda: _quarantine(warehouse, invalid_times(prescanned), hours, now),
    )[0]


def validate(
    warehouse: Warehouse,
    batches: DataFrame,
    hours: Collection[datetime],
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> ValidationResult:
    """Validate ``batches`` and overwrite the issue report for each of ``hours``. Issues never fail the stage."""
    validation = profile_batches(batches, rules)
    issue_rows = [(*issue, as_utc(now)) for issue in validation.issues]
    warehouse.issues.write(
        create_local_df(
            warehouse.spark,
            issue_rows,
            build_schema(build_schema(batch_hour=TIME), ISSUES),
        ),
        hours,
    )
    return validation


def load(
    warehouse: Warehouse,
    now: datetime,
    batches: DataFrame | None = None,
    **options: Any
) -> TableState | None:
    """Upsert ``batches``, by default the transformed output, as if applied in hour order, and log the commit.

    Does nothing if there is no input. ``options`` are passed to :func:`~dewline.plans.loading.upsert_batches`.
    """
    if batches is None:
        if not warehouse.has_transformed():
            return None
        batches = warehouse.read_transformed()
    create_telemetry_table(warehouse.telemetry, now)
    update_load_log(warehouse)
    state = upsert_batches(warehouse.telemetry, batches, now, **options)
    update_load_log(warehouse)
    return state


def update_load_log(warehouse: Warehouse) -> None:
    """Append the telemetry table's latest commit to the load log, unless it is already logged.

    The table tracks only its latest commit, so call this both after a commit and before the next one.
    """
    state = warehouse.telemetry.state()
    if state.version > warehouse.load_log.state().progress.get("logged_version", 0):
        entry = (
            state.load_id,
            state.operation,
            datetime.fromisoformat(state.committed_at),
        )
        progress = {"logged_version": state.version}
        warehouse.load_log.commit(
            create_local_df(warehouse.spark, [entry], LOAD_LOG), progress=progress
        )


def count_results(
    warehouse: Warehouse, batches: DataFrame, hours: Collection[datetime]
) -> DataFrame:
    """Count the records, anomalies and reported issues for each of ``hours``."""
    return run_counts(
        create_hours_df(warehouse.spark, hours), batches, warehouse.issues.read(hours)
    )


def report(
    warehouse: Warehouse,
    batches: DataFrame,
    hours: Collection[datetime],
    stage_times: DataFrame,
    now: datetime,
) -> None:
    """Append one row per hour to the run history, with the stage durations measured by the scheduler."""
    warehouse.run_history.append(
        history_rows(count_results(warehouse, batches, hours), stage_times, now)
    )


def _quarantine(
    warehouse: Warehouse, rows: DataFrame, hours: Collection[datetime], now: datetime
) -> None:
    quarantine = warehouse.quarantine
    rows = rows.withColumn("batch_date", to_date("batch_hour"))
    quarantine.create(rows.schema, TableLayout("batch_date"), now)
    batch_hours = create_hours_df(warehouse.spark, hours)
    files_to_rewrite = quarantine.files({hour.date().isoformat() for hour in hours})
    if files_to_rewrite:
        stale_rows = quarantine.read(files_to_rewrite, origin=True).join(
            batch_hours, "batch_hour", "left_semi"
        )
        files_to_rewrite = quarantine.files_holding(stale_rows)
        rows = insert_by_name(
            quarantine.read(files_to_rewrite).join(
                batch_hours, "batch_hour", "left_anti"
            ),
            rows,
        )
    quarantine.commit(rows, files_to_rewrite, now=now)
