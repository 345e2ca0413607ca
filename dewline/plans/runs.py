"""End-to-end runs, from the landing zone to the ledger, that can be interrupted and restarted at any point.

The stages before the load only overwrite their output, so they are idempotent. The load is a single commit that
also stores the run metadata. Post-load bookkeeping ends with the ledger update. Every run first finalizes the
previous one, so each hour is loaded and reported exactly once.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dewline.functions.times import as_utc, start_of_hour, utc_now
from dewline.operators.monitoring import with_file_path
from dewline.plans import stages
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import (
    INGEST,
    LOAD,
    REPORT,
    RUN_HISTORY,
    STAGE_ATTEMPTS,
    STAGES,
    TRANSFORM,
    VALIDATE,
)
from dewline.scratch import scratch_scope
from dewline.sources.frames import create_hours_df, create_local_df
from dewline.sources.landing import LandingZone
from dewline.sources.table import Table
from dewline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LAST_RUN = "last_run"
_HOUR = timedelta(hours=1)


@dataclass
class Run:
    """Run metadata: the hours processed together, the run timestamp, and each stage's start and end time.

    ``counts`` holds the record, anomaly and issue counts for each hour, in the same order as ``hours``.
    """

    hours: list[datetime]
    now: datetime
    stage_spans: dict[str, tuple[datetime, datetime]] = field(default_factory=dict)
    counts: list[tuple[int, int, int]] = field(default_factory=list)

    @contextmanager
    def timing(self, stage: str) -> Iterator[None]:
        start = utc_now()
        self.stage_spans[stage] = (start, start)
        yield
        self.stage_spans[stage] = (start, utc_now())

    def stage_times(self, spark: SparkSession) -> DataFrame:
        attempts = [
            (hour, stage, 1, *span, True)
            for hour, spans in self._shares()
            for stage, span in spans.items()
        ]
        return create_local_df(spark, attempts, STAGE_ATTEMPTS)

    def history(self, spark: SparkSession) -> DataFrame:
        rows = []
        for (hour, spans), counts in zip(self._shares(), self.counts, strict=True):
            durations = {
                stage: (end - start).total_seconds()
                for stage, (start, end) in spans.items()
            }
            rows.append((hour, self.now, *counts, *map(durations.get, STAGES)))
        return create_local_df(spark, rows, RUN_HISTORY)

    def to_record(self) -> dict:
        return {
            "hours": [hour.isoformat() for hour in self.hours],
            "now": self.now.isoformat(),
            "stages": {
                stage: [ts.isoformat() for ts in span]
                for stage, span in self.stage_spans.items()
            },
            "counts": self.counts,
        }

    @classmethod
    def from_record(cls, record: dict) -> "Run":
        parse = datetime.fromisoformat
        spans = {
            stage: (parse(start), parse(end))
            for stage, (start, end) in record["stages"].items()
        }
        return cls(
            [parse(hour) for hour in record["hours"]],
            parse(record["now"]),
            spans,
            record["counts"],
        )

    def _shares(
        self,
    ) -> Iterator[tuple[datetime, dict[str, tuple[datetime, datetime]]]]:
        """Split each stage's duration across the run's hours, weighted by record count, preserving the total."""
        cumulative_weights = list(
            accumulate((records + 1 for records, _, _ in self.counts), initial=0)
        )
        for hour, bounds in zip(self.hours, pairwise(cumulative_weights), strict=True):
            start_frac, end_frac = (bound / cumulative_weights[-1] for bound in bounds)
            spans = (
                (stage, start, end - start)
                for stage, (start, end) in self.stage_spans.items()
            )
            yield hour, {
                stage: (start + duration * start_frac, start + duration * end_frac)
                for stage, start, duration in spans
            }


@dataclass(frozen=True)
class RunResult:
    """The hours loaded, the hours skipped as already in the ledger, and the inclusive ranges of missing hours."""

    loaded: list[datetime]
    skipped: list[datetime]
    missing: list[tuple[datetime, datetime]]


def run_hour(
    landing: LandingZone,
    warehouse: Warehouse,
    hour: datetime,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> RunResult:
    """Run the scheduled pipeline for ``hour``, truncated to the hour. Fails if its file or the config is missing."""
    hours = [start_of_hour(hour)]
    recover_last_run(warehouse)
    if not stages.pending_hours(warehouse, hours):
        return RunResult(loaded=[], skipped=hours, missing=[])
    finalize_run(warehouse, load_hours(landing, warehouse, hours, now, rules))
    return RunResult(loaded=hours, skipped=[], missing=[])


def catch_up(
    landing: LandingZone,
    warehouse: Warehouse,
    first_hour: datetime,
    last_hour: datetime,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    hours_per_commit: int | None = None,
) -> RunResult:
    """Backfill all unprocessed hours in an inclusive range, skipping hours without a file.

    The resulting table is the same as with hourly runs, but the hours share one pass and one commit.
    ``hours_per_commit`` limits how much work is lost if the run is interrupted.
    """
    first = start_of_hour(first_hour)
    last = start_of_hour(last_hour)
    recover_last_run(warehouse)
    processed = stages.processed_hours(warehouse, first, last)
    pending = sorted(set(landing.landed_hours(first, last)) - set(processed))
    missing = _find_gaps(first, last, sorted(processed + pending))
    for gap in missing:
        log.warning("no hourly files from %s to %s", *gap)
    chunk_size = hours_per_commit or max(len(pending), 1)
    for start in range(0, len(pending), chunk_size):
        finalize_run(
            warehouse,
            load_hours(
                landing, warehouse, pending[start : start + chunk_size], now, rules
            ),
        )
    return RunResult(loaded=pending, skipped=processed, missing=missing)


@scratch_scope()
def dry_run(
    landing: LandingZone,
    warehouse: Warehouse,
    first_hour: datetime,
    last_hour: datetime,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Transform and validate all files in a range, processed or not, and return their issues. Nothing is loaded."""
    hours = landing.landed_hours(start_of_hour(first_hour), start_of_hour(last_hour))
    inputs = stages.prepare_input(landing.read_hours(hours), landing.read_config, rules)
    stages.validate(
        warehouse,
        stages.transform_hours(warehouse, inputs, hours, now, rules),
        hours,
        now,
        rules,
    )
    return warehouse.issues.read(hours)


@scratch_scope()
def load_hours(
    landing: LandingZone,
    warehouse: Warehouse,
    hours: Collection[datetime],
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    keep_later_batches: bool = False,
) -> Run:
    """Ingest, transform, validate and load ``hours``. Call :func:`finalize_run` to complete the run.

    Ingest and transform each scan the raw files once. Validation scans the transformed rows twice, once for the keys
    and once for all columns. The load moves the transformed files into the table, and rewrites only the rows that may
    have a key conflict.
    """
    run = Run(sorted(hours), as_utc(now))
    with run.timing(INGEST):
        inputs = stages.prepare_input(
            landing.read_hours(run.hours), landing.read_config, rules
        )
    with ExitStack() as exit_stack:
        with run.timing(TRANSFORM):
            batches, draft = stages.transform_for_load(
                warehouse, inputs, run.hours, run.now, rules, exit_stack
            )
        with run.timing(VALIDATE):
            validation = stages.validate(warehouse, batches, run.hours, run.now, rules)
        issue_counts = Counter(issue[0] for issue in validation.issues)
        run.counts = [
            (*validation.tallies.get(hour, (0, 0)), issue_counts[hour])
            for hour in run.hours
        ]
        commit(
            warehouse,
            run,
            batches,
            keep_later_batches=keep_later_batches,
            hours=validation.event_hours,
            draft=draft,
        )
    return run


def commit(warehouse: Warehouse, run: Run, batches: DataFrame, **options: Any) -> None:
    """Load the transformed ``batches``, and store the ``run`` metadata in the same commit."""
    with run.timing(LOAD):
        stages.load(
            warehouse,
            run.now,
            batches,
            store_hour=True,
            progress={_LAST_RUN: run.to_record()},
            **options,
        )


def last_run(warehouse: Warehouse) -> Run | None:
    """Return the most recent run that loaded the table, whether or not it was finalized."""
    state = warehouse.telemetry.state()
    if _LAST_RUN not in state.progress:
        return None
    run = Run.from_record(state.progress[_LAST_RUN])
    run.stage_spans[LOAD] = (
        run.stage_spans[LOAD][0],
        datetime.fromisoformat(state.written_at),
    )
    return run


def finalize_run(
    warehouse: Warehouse, run: Run, resumed: bool = False, with_times: bool = True
) -> None:
    """Report a loaded run and add its files to the ledger. If ``resumed``, skip entries that were already written."""
    with run.timing(REPORT):
        stages.update_load_log(warehouse)
        if with_times:
            earlier_stages = run.stage_times(warehouse.spark).filter(
                col("stage") != REPORT
            )
            warehouse.stage_times.append(
                earlier_stages, ["batch_hour", "stage"] if resumed else []
            )
    warehouse.run_history.append(
        run.history(warehouse.spark), ["batch_hour", "run_ts"] if resumed else []
    )
    stages.mark_processed(
        warehouse, stages.pending_hours(warehouse, run.hours) if resumed else run.hours
    )
    log.info(
        "processed %d hours, from %s to %s", len(run.hours), run.hours[0], run.hours[-1]
    )


def recover_last_run(warehouse: Warehouse) -> None:
    """Finalize the last run from persisted state if it was interrupted between its load and its ledger update."""
    run = last_run(warehouse)
    if run and stages.pending_hours(warehouse, run.hours):
        log.warning("finishing the run of %s, which stopped after its load", run.now)
        finalize_run(warehouse, run, resumed=True)


def audit_hours(warehouse: Warehouse, hours: Collection[datetime]) -> DataFrame:
    """Return per-hour counts from the quarantine, the run history, the telemetry table and the ledger."""
    hourly_counts = [
        warehouse.run_history.read()
        .groupBy("batch_hour")
        .agg(
            F.sum("records_processed").alias("records_processed"),
            F.sum("anomalies_detected").alias("anomalies_detected"),
            count("*").alias("history_rows"),
        ),
        _count_rows_per_hour(warehouse.quarantine, "rows_quarantined"),
        _count_rows_per_hour(warehouse.telemetry, "rows_surviving"),
    ]
    ledger_counts = (
        warehouse.ledger.read()
        .groupBy("file_path")
        .agg(count("*").alias("ledger_entries"))
    )
    audit = with_file_path(create_hours_df(warehouse.spark, hours)).join(
        ledger_counts, "file_path", "left"
    )
    for counts in hourly_counts:
        audit = audit.join(counts, "batch_hour", "left")
    return audit.fillna(0).select(
        *("batch_hour", "rows_quarantined", "records_processed", "anomalies_detected"),
        *("rows_surviving", "history_rows", "ledger_entries"),
    )


def _find_gaps(
    first: datetime, last: datetime, hours: list[datetime]
) -> list[tuple[datetime, datetime]]:
    """Return the inclusive ranges between ``first`` and ``last`` that are missing from the sorted ``hours``."""
    offsets = [
        -1,
        *[(hour - first) // _HOUR for hour in hours],
        (last - first) // _HOUR + 1,
    ]
    return [
        (first + (a + 1) * _HOUR, first + (b - 1) * _HOUR)
        for a, b in pairwise(offsets)
        if b - a > 1
    ]


def _count_rows_per_hour(table: Table, alias: str) -> DataFrame:
    rows = (
        table.read()
        if "batch_hour" in table.state().schema.names
        else create_hours_df(table.spark, [])
    )
    return rows.groupBy("batch_hour").agg(count("*").alias(alias))
