"""Transform raw readings into telemetry table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from dewline.functions.columns import column
from dewline.functions.numbers import is_floating, nan_to_null
from dewline.functions.times import time_literal
from dewline.operators.calibration import calibrate, flag_anomalies, join_config
from dewline.operators.day_tasks import DayPartitioner
from dewline.operators.event_times import (
    add_date_and_hour,
    find_mistimed_readings,
    drop_invalid_times,
)
from dewline.operators.means import add_means
from dewline.operators.sequences import TASK_COLUMN, is_sampled, sampling_interval
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import ROW_IDS, TRANSFORMED


def enrich(
    readings: DataFrame, config_df: DataFrame, tasks: DayPartitioner | None = None
) -> DataFrame:
    """Apply the row-level transforms: parse timestamps, join the device config and calibrate values.

    Rows with invalid timestamps are dropped, and NaN is replaced with null in every column.
    """
    joined_df = (tasks.join_config if tasks else join_config)(
        drop_invalid_times(readings), config_df
    )
    float_fields = [field for field in joined_df.schema if is_floating(field.dataType)]
    cleaned_df = joined_df.withColumns(
        {
            field.name: nan_to_null(field.name).cast(field.dataType)
            for field in float_fields
        }
    )
    return add_date_and_hour(calibrate(cleaned_df))


def prescan_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the readings needed before the transform: invalid, late or early ones, plus a partitioning sample."""
    return find_mistimed_readings(readings, also=_in_sample(readings, rules))


def plan_tasks(prescan_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DayPartitioner:
    """Build a day partitioner for the full input from the output of :func:`prescan_readings`."""
    interval = sampling_interval(prescan_df.sparkSession, rules.rolling_rows - 1)
    return DayPartitioner(prescan_df.filter(_in_sample(prescan_df, rules)), interval)


def transform_readings(
    readings: DataFrame,
    config_df: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = ("batch_hour",),
    keep_sorted: bool = False,
    sample: DataFrame | None = None,
    tasks: DayPartitioner | None = None,
) -> DataFrame:
    """Enrich ``readings``, add hourly, daily and rolling means, flag anomalies and set ``ingestion_ts`` to ``now``.

    Means are partitioned by the ``scope`` columns. The default scope is one hourly file, so transforming many hours
    together gives the same rows as transforming them separately; an empty scope treats the whole input as one batch.
    ``keep_sorted`` orders the result by scope, device and time. Extra input columns follow the standard ones.
    Timestamp ties are broken by row order in the source file, then by the order of the matched config lines.
    With ``tasks``, which requires the default scope, only the raw columns are shuffled and output is grouped by day.
    """
    means_df = add_means(
        enrich(readings, config_df, tasks),
        order=["event_ts", *_row_ids(readings), "line_id"],
        identity=[*scope, *_row_ids(readings)],
        scope=scope,
        rolling_rows=rules.rolling_rows,
        keep_sorted=keep_sorted,
        sample=None if sample is None else enrich(sample, config_df),
        tasks=tasks.count if tasks else None,
    ).drop(TASK_COLUMN)
    result_df = flag_anomalies(means_df, rules).withColumn(
        "ingestion_ts", time_literal(now)
    )
    standard_cols = [
        name
        for name in ("reading_id", "line_id", "batch_hour", *TRANSFORMED.names)
        if name in result_df.columns
    ]
    return result_df.select(
        *standard_cols,
        *[column(name) for name in result_df.columns if name not in standard_cols]
    )


def _in_sample(readings: DataFrame, rules: Rules) -> Column:
    return is_sampled(
        readings.sparkSession,
        ["batch_hour", *_row_ids(readings)],
        rules.rolling_rows - 1,
    )


def _row_ids(readings: DataFrame) -> list[str]:
    return [name for name in ROW_IDS if name in readings.columns]
