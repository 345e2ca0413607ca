"""Partition raw readings so that the config join, per-batch means and date-partitioned write share one shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    hour,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    to_date,
    when,
    xxhash64,
)

from dewline.functions.columns import column
from dewline.operators.calibration import join_config
from dewline.operators.sequences import TASK_COLUMN
from dewline.schemas import DATE, INT, TEXT, TRANSFORMED, build_schema
from dewline.sources.frames import create_local_df

MAX_TASK_ROWS = 500_000
_MIN_TASK_ROWS = 50_000
# Approximate sort memory used by a transformed reading with no extra columns.
_PLAIN_ROW_BYTES = 224
# A device whose daily volume exceeds this fraction of a task is treated as a hot key and salted by batch hour.
_BUSY_SHARE = 1 / 8


class DayPartitioner:
    """Allocates tasks to each batch date in proportion to its volume. Consecutive low-volume days share a task.

    Each ``sample`` row represents ``sample_weight`` readings. The sample affects only task sizing, not results.
    Rows are weighted by width so that extra columns do not make a task's sorts spill.
    """

    def __init__(self, sample: DataFrame, sample_weight: int):
        spark = sample.sparkSession
        size = ceil(F.sum(_estimate_row_weight(sample)) * sample_weight).alias("size")
        daily_sizes = sorted(sample.groupBy(_day()).agg(size).collect())
        rows_per_core = (
            sum(row_count for _, row_count in daily_sizes)
            // spark.sparkContext.defaultParallelism
        )
        rows_per_task = min(max(rows_per_core, _MIN_TASK_ROWS), MAX_TASK_ROWS)

        self.count, plan, remaining_capacity = 0, [], 0
        for day, row_count in daily_sizes:
            if row_count > remaining_capacity:
                task_range = (self.count, math.ceil(row_count / rows_per_task))
                remaining_capacity = rows_per_task
                self.count = sum(task_range)
            plan.append((day, *task_range))
            remaining_capacity -= row_count
        self.count = max(self.count, 1)
        self._spans = sorted({(start, num_tasks) for _, start, num_tasks in plan}) or [
            (0, 1)
        ]
        self._plan = create_local_df(
            spark, plan, build_schema(_day=DATE, _first=INT, _tasks=INT)
        )

        self._busy = []
        if self.count > len(self._spans):
            hot_keys = (
                sample.groupBy(_day(), "device_id")
                .agg(size)
                .filter(col("size") > rows_per_task * _BUSY_SHARE)
            )
            self._busy = sorted(
                {row[0] for row in hot_keys.select(_device_hash()).collect()}
            )

    def join_config(self, readings: DataFrame, config: DataFrame) -> DataFrame:
        """Join the config in ``count`` partitions by ``TASK_COLUMN``, co-locating readings by device and batch."""
        same_task = col(TASK_COLUMN) == col("_line_task")
        return join_config(
            self._deal(readings), self._deal_lines(config).hint("merge"), same_task
        ).drop("_line_task")

    def _deal(self, readings: DataFrame) -> DataFrame:
        joined = readings.join(broadcast(self._plan), _day() == col("_day"), "left")
        # Days missing from the sample fall back to the first task range.
        joined = joined.fillna(
            dict(zip(("_first", "_tasks"), self._spans[0], strict=True))
        )
        bucket = _device_hash() % col("_tasks") + when(
            _device_hash().isin(self._busy), hour("batch_hour")
        ).otherwise(0)
        return (
            joined.withColumn(TASK_COLUMN, _task(bucket))
            .drop(*self._plan.columns)
            .repartitionById(self.count, TASK_COLUMN)
        )

    def _deal_lines(self, config: DataFrame) -> DataFrame:
        """Replicate each config row to every task that may hold readings for its device."""
        ranges = ", ".join(
            f"struct({start} AS _first, {num_tasks} AS _tasks)"
            for start, num_tasks in self._spans
        )
        all_task_ids = sequence("_first", col("_first") + col("_tasks") - 1)
        task_ids = when(_device_hash().isin(self._busy), all_task_ids).otherwise(
            array(_task(_device_hash()))
        )
        replicas = config.select("*", inline(expr(f"array({ranges})"))).withColumn(
            "_line_task", explode(task_ids)
        )
        return replicas.drop("_first", "_tasks").repartitionById(
            self.count, "_line_task"
        )


def _estimate_row_weight(readings: DataFrame) -> Column:
    """Estimate transformed row size as a multiple of ``_PLAIN_ROW_BYTES``. In a sort, even a null takes eight bytes."""
    fixed_bytes = lit(8 * len({*readings.columns, *TRANSFORMED.names}))
    string_data = concat_ws(
        "", *[column(field.name) for field in readings.schema if field.dataType == TEXT]
    )
    return greatest(
        (fixed_bytes + octet_length(string_data)) / _PLAIN_ROW_BYTES, lit(1)
    )


def _day() -> Column:
    return to_date("batch_hour")


def _device_hash() -> Column:
    return xxhash64(col("device_id").cast("string"))


def _task(bucket: Column) -> Column:
    return (col("_first") + pmod(bucket, col("_tasks"))).cast("int")
