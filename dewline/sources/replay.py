"""Replay archived rows into a landing zone for reprocessing or test runs."""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from dewline.functions.paths import COMPLETION_MARKER, config_file, hourly_file
from dewline.functions.times import to_epoch_hour, hour_start
from dewline.sources.config_csv import config_writer
from dewline.sources.file_sizing import PARQUET_WRITE_OPTIONS
from dewline.sources.landing import LandingZone
from dewline.task_sizes import small_tasks

When = TypeVar("When", date, datetime)

# Up to this row count, writing a single file per hour is worth the cost of a shuffle.
CHEAP_SHUFFLE_ROWS = 1_000_000
_PARTS_PER_HOUR = 4


class Replay(Generic[When]):
    """Stages files partitioned by ``due`` in a single Spark job, then moves them into the landing zone on demand."""

    def __init__(
        self,
        landing: LandingZone,
        writer: DataFrameWriter,
        parse_partition: Callable[[str], When],
        destination: Callable[[When], str],
    ):
        staging_dir = f"incoming/{uuid.uuid4().hex}"
        writer.partitionBy("due").save(landing.folder.path(staging_dir))
        self._landing = landing
        self._destination = destination
        self._landed_millis = 0
        self._parts: dict[When, list[str]] = defaultdict(list)
        for part_path in landing.folder.glob(f"{staging_dir}/due=*/part-*"):
            self._parts[
                parse_partition(part_path.split("/")[-2].removeprefix("due="))
            ].append(part_path)

    @property
    def waiting(self) -> list[When]:
        """The hours or snapshot dates whose files are still in staging."""
        return sorted(self._parts)

    def land(self, partitions: Iterable[When] | None = None) -> None:
        """Move ``partitions`` (default: all pending) into the landing zone, marking multi-part uploads complete.

        Files get strictly increasing modification times, which determine the order in which streams process them.
        """
        for partition in self.waiting if partitions is None else list(partitions):
            arrival_path = self._destination(partition)
            if len(self._parts[partition]) == 1:
                self._landing.folder.move(self._parts.pop(partition)[0], arrival_path)
            else:
                self.land_parts("part", [partition])
                self._landing.mark_complete(arrival_path)
                arrival_path += COMPLETION_MARKER
            self._landed_millis = max(
                self._landed_millis + 1, time.time_ns() // 1_000_000
            )
            self._landing.folder.set_modified(arrival_path, self._landed_millis)

    def land_parts(self, feed: str, partitions: Iterable[When] | None = None) -> None:
        """Land ``partitions`` (default: all pending) as ``feed``-prefixed parts, with no marker so other feeds can add parts."""
        for partition in self.waiting if partitions is None else list(partitions):
            for index, part_path in enumerate(self._parts.pop(partition)):
                extension = part_path.rpartition(".")[2]
                self._landing.folder.move(
                    part_path,
                    f"{self._destination(partition)}/{feed}-{index:05d}.{extension}",
                )


def prepare_readings_replay(
    readings: DataFrame, landing: LandingZone
) -> Replay[datetime]:
    """Stage one hourly file per ``batch_hour`` in ``readings``. Large inputs already clustered by hour skip the shuffle."""
    by_hour = readings.withColumn("due", to_epoch_hour("batch_hour"))
    with small_tasks(readings.sparkSession):
        if _should_repartition(readings):
            by_hour = by_hour.hint("rebalance", "due")
        writer = by_hour.write.format("parquet").options(**PARQUET_WRITE_OPTIONS)
        return Replay(
            landing, writer, lambda epoch_hour: hour_start(int(epoch_hour)), hourly_file
        )


def prepare_config_replay(snapshots: DataFrame, landing: LandingZone) -> Replay[date]:
    """Stage one config file per ``snapshot_date`` in ``snapshots``."""
    by_date = snapshots.withColumnRenamed("snapshot_date", "due").hint(
        "rebalance", "due"
    )
    writer = config_writer(by_date.sortWithinPartitions("due", "line_id"))
    return Replay(landing, writer, date.fromisoformat, config_file)


def _should_repartition(readings: DataFrame) -> bool:
    """Return whether ``readings`` is cheap to shuffle or would otherwise produce too many part files per hour."""
    parts = (
        readings.select(spark_partition_id().alias("task"), "batch_hour")
        .groupBy("task", "batch_hour")
        .count()
    )
    hour_stats = (
        parts.groupBy("batch_hour")
        .agg(F.sum("count"), count("*"), F.max("task"))
        .collect()
    )
    if sum(num_rows for _, num_rows, _, _ in hour_stats) <= CHEAP_SHUFFLE_ROWS:
        return True
    task_boundaries = max(last_task for *_, last_task in hour_stats)
    return (
        sum(num_parts for _, _, num_parts, _ in hour_stats)
        > _PARTS_PER_HOUR * len(hour_stats) + task_boundaries
    )
