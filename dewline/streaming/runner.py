"""Run streaming queries that commit each micro-batch to durable tables exactly once.

These jobs accept arbitrarily late data, so no watermark could ever evict state from Spark's state store. They keep
their state in the output tables instead. Spark may replay a micro-batch after a failure; tables detect this because
each commit also records its batch ID.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from dewline.filesystem import Folder
from dewline.schemas import RAW_READINGS, ROW_IDS
from dewline.scratch import scratch_scope
from dewline.sources.landing import LandingZone
from dewline.sources.table import Table


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a stream.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the stream processes available files and stops.
    ``max_files`` caps a micro-batch, oldest files first. A multi-part hour counts as one file and is never split.
    """

    checkpoint: str
    every: str | None = None
    max_files: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """One trigger's micro-batch. Its ``number`` increases within a ``stream``, the lifetime of one checkpoint."""

    stream: str
    number: int
    hours: Collection[datetime] = ()

    def is_in(self, table: Table) -> bool:
        return table.state().progress.get(self.stream, -1) >= self.number

    def commit(
        self,
        table: Table,
        rows: DataFrame,
        files_to_remove: Collection[str] = (),
        **progress: Any,
    ) -> None:
        """Commit ``rows`` to ``table``, unless this micro-batch has already been committed to it."""
        if not self.is_in(table):
            table.commit(
                rows, files_to_remove, progress={self.stream: self.number, **progress}
            )


def start_foreach_batch(
    stream: DataFrame,
    options: StreamOptions,
    process_batch: Callable[[DataFrame, MicroBatch], None],
) -> StreamingQuery:
    """Call ``process_batch`` with the rows of each micro-batch, and free its scratch space afterwards."""

    @scratch_scope()
    def handle_batch(rows: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            Folder(stream.sparkSession, options.checkpoint).read_text("metadata")
        )
        process_batch(rows, MicroBatch(f"stream {metadata['id']}", batch_id))

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return (
        stream.writeStream.trigger(**trigger)
        .foreachBatch(handle_batch)
        .start(checkpointLocation=options.checkpoint)
    )


def start_hours_stream(
    landing: LandingZone,
    options: StreamOptions,
    process_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch of complete hours, including hours with no rows."""

    def handle_batch(_: DataFrame, batch: MicroBatch) -> None:
        if hours := landing.hours_announced_by(
            _list_batch_files(landing.spark, options.checkpoint, batch.number)
        ):
            process_batch(MicroBatch(batch.stream, batch.number, hours))

    return start_foreach_batch(
        landing.stream_arrivals(options.max_files), options, handle_batch
    )


def start_readings_stream(
    landing: LandingZone,
    options: StreamOptions,
    last_table: Table,
    process_batch: Callable[[DataFrame, MicroBatch], None],
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's readings, projected to the ``RAW_READINGS`` columns.

    Skips micro-batches already committed to ``last_table``, the last table that ``process_batch`` writes.
    """

    def handle_batch(batch: MicroBatch) -> None:
        if not batch.is_in(last_table):
            rows = landing.read_hours(batch.hours)
            rows_with_id = rows.withColumn(
                "reading_id",
                coalesce(*(name for name in ROW_IDS if name in rows.columns)),
            )
            process_batch(rows_with_id.select(*RAW_READINGS.names), batch)

    return start_hours_stream(landing, options, handle_batch)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed every file that has arrived so far."""
    # The first call may return after a trigger whose file listing predates the latest files. The second cannot.
    query.processAllAvailable()
    query.processAllAvailable()


def _list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """List a micro-batch's files from the checkpoint's source log, as its rows would not show marker or empty files."""
    source_log = Folder(spark, f"{checkpoint}/sources/0")
    (log_file,) = source_log.glob(f"{{{batch_id},{batch_id}.compact}}")
    entries = map(json.loads, source_log.read_text(log_file).splitlines()[1:])
    return [entry["path"] for entry in entries if entry["batchId"] == batch_id]
