"""Streaming jobs that ingest hourly files into tables as they arrive."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import utc_now
from dewline.plans import runs, stages
from dewline.plans.loading import create_telemetry_table
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import BIGINT, TEXT, TIME, build_schema
from dewline.sources.landing import LandingZone
from dewline.sources.table import Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import MicroBatch, StreamOptions, start_hours_stream

log = logging.getLogger(__name__)


def process_files(
    landing: LandingZone,
    warehouse: Warehouse,
    options: StreamOptions,
    rules: Rules = DEFAULT_RULES,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Transform, validate, load and report each hour once it is complete, using the schema of its files.

    Each micro-batch is a regular pipeline run and uses the same ledger, so the stream can take over from scheduled
    runs and loads nothing twice even if its checkpoint is lost. A file that arrives out of order never overwrites rows
    from a later hour.
    """
    create_telemetry_table(
        warehouse.telemetry, clock(), reading_id=BIGINT, line_id=BIGINT, batch_hour=TIME
    )

    def process_batch(batch: MicroBatch) -> None:
        runs.recover_last_run(warehouse)
        pending = stages.pending_hours(warehouse, batch.hours)
        if skipped := sorted(set(batch.hours) - set(pending)):
            log.warning(
                "skipping the files of %d hours that are in the ledger, up to %s",
                len(skipped),
                skipped[-1],
            )
        if pending:
            run = runs.load_hours(
                landing, warehouse, pending, clock(), rules, keep_later_batches=True
            )
            runs.finalize_run(warehouse, run)

    return start_hours_stream(landing, options, process_batch)


def append_with_schema_evolution(
    landing: LandingZone, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append hourly files of any schema to ``table``, casting columns to storage types and IDs to strings.

    Each micro-batch is read with the schema of its own files. New columns are added to the table without a restart and
    read as null for existing rows.
    """
    table.create(build_schema(device_id=TEXT, event_ts=TIME))
    return start_hours_stream(
        landing,
        options,
        lambda batch: batch.commit(table, landing.read_files(batch.hours)),
    )
