"""An hourly run split into five tasks, for a scheduler to chain, retry and monitor.

The guarantees match :mod:`dewline.plans.runs`: any task can be killed or rerun, and the hour is still loaded and
reported exactly once before it is added to the ledger. Every attempt is recorded in the stage times.
"""

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from dewline.functions.times import as_utc, start_of_hour, time_literal, utc_now
from dewline.plans import runs, stages
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import (
    INGEST,
    LOAD,
    REPORT,
    STAGE_ATTEMPTS,
    STAGES,
    TRANSFORM,
    VALIDATE,
)
from dewline.sources.frames import create_local_df
from dewline.sources.landing import LandingZone
from dewline.sources.warehouse import INTERIM_READINGS, TRANSFORMED, Warehouse

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)

# The staging directories that each stage reads and writes. They are shared across all hours.
_STAGE_INPUTS = {TRANSFORM: INTERIM_READINGS, VALIDATE: TRANSFORMED, LOAD: TRANSFORMED}
_STAGE_OUTPUTS = {INGEST: INTERIM_READINGS, TRANSFORM: TRANSFORMED}


class StageOrderError(RuntimeError):
    """A task's input is missing or was overwritten by another hour. The hour must be rerun from the first stage."""


def run_stage(
    stage: str,
    landing: LandingZone,
    warehouse: Warehouse,
    hour: datetime,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    on_written: Callable[[str], None] | None = None,
) -> bool:
    """Run one stage for ``hour`` using only persisted files. Returns ``False`` if the hour is already past that stage.

    ``on_written`` is called with the stage name once its output is saved, to publish it or send a notification. If the
    callback fails, so does the attempt, and the next attempt calls it again without loading or reporting twice.
    """
    if stage not in STAGES:
        raise ValueError(f"there is no stage {stage!r}")
    hour = start_of_hour(hour)
    attempts = (
        warehouse.stage_times.read()
        .filter(col("batch_hour") == time_literal(hour))
        .collect()
    )
    attempts.sort(key=lambda row: row.attempt)
    stage_attempts = [row for row in attempts if row.stage == stage]
    spans = {row.stage: (row.start_ts, row.end_ts) for row in attempts if row.succeeded}

    last_run = runs.last_run(warehouse)
    is_reported = not stages.pending_hours(warehouse, [hour])
    loaded_run = last_run if last_run and hour in last_run.hours else None
    is_done = is_reported or (loaded_run and stage != REPORT)
    if is_done and (not stage_attempts or stage_attempts[-1].succeeded):
        return False
    if not (is_done or loaded_run):
        if stage == REPORT or (
            stage in _STAGE_INPUTS
            and not warehouse.folder.exists(_marker_path(_STAGE_INPUTS[stage], hour))
        ):
            raise StageOrderError(f"{stage} has no input for {hour}")
        runs.recover_last_run(warehouse)

    start, succeeded = utc_now(), False
    try:
        if not is_done:
            run = loaded_run or runs.Run([hour], as_utc(now))
            run.stage_spans |= spans
            _execute_stage(stage, landing, warehouse, run, rules)
        if on_written:
            on_written(stage)
        succeeded = True
    finally:
        attempt = (hour, stage, len(stage_attempts) + 1, start, utc_now(), succeeded)
        warehouse.stage_times.append(
            create_local_df(warehouse.spark, [attempt], STAGE_ATTEMPTS)
        )
    return True


def with_one_retry(task: Callable[[], bool], delay: timedelta = RETRY_DELAY) -> bool:
    """Run ``task``, retrying once after ``delay`` if it fails."""
    try:
        return task()
    except Exception as error:
        log.warning("trying again in %s after: %s", delay, error)
    time.sleep(delay.total_seconds())
    return task()


def _execute_stage(
    stage: str, landing: LandingZone, warehouse: Warehouse, run: runs.Run, rules: Rules
) -> None:
    if stage == INGEST:
        warehouse.write_interim(landing.read_hours(run.hours), landing.read_config())
    elif stage == TRANSFORM:
        stages.transform(warehouse, run.now, rules)
    elif stage == VALIDATE:
        stages.validate(
            warehouse, warehouse.read_transformed(), run.hours, run.now, rules
        )
    elif stage == LOAD:
        batches = warehouse.read_transformed()
        run.counts = [
            tuple(row)[1:]
            for row in stages.count_results(warehouse, batches, run.hours).collect()
        ]
        runs.commit(warehouse, run, batches)
    else:
        runs.finalize_run(warehouse, run, resumed=True, with_times=False)
    if stage in _STAGE_OUTPUTS:
        warehouse.folder.create_text(
            _marker_path(_STAGE_OUTPUTS[stage], run.hours[0]), ""
        )


def _marker_path(staging_dir: str, hour: datetime) -> str:
    """Return the path of the marker that ties ``staging_dir`` to ``hour``. Readers skip it; an overwrite deletes it."""
    return f"{staging_dir}/_hour-{hour.isoformat(timespec='hours')}"
