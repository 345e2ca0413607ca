"""Helpers for building small test inputs and inspecting results."""

import io
import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.functions.paths import hourly_file
from dewline.schemas import CONFIG_HEADER, READING
from dewline.sources.frames import create_local_df
from dewline.sources.landing import LandingZone

NOW = datetime(2025, 9, 1, 12, 0, 0, 123456)


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stop(*_args, **_kwargs):
    raise Stopped


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2025. ``at(9, 2)`` falls in the DST gap of the test session's time zone."""
    return datetime(2025, 3, day, hour, minute)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def row_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def values(df: DataFrame, column: str, order: str) -> list:
    return [row[column] for row in df.orderBy(order).collect()]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Stage(NamedTuple):
    """Input, shuffle write and output record counts for one Spark stage."""

    read: int
    shuffled: int
    written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with event log metrics for each stage completed inside the context."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    stages = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield stages
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if b'"SparkListenerStageCompleted"' in line:
                metrics = {
                    metric.get("Name"): metric["Value"]
                    for metric in json.loads(line)["Stage Info"]["Accumulables"]
                }
                metric_names = (
                    "input.recordsRead",
                    "shuffle.write.recordsWritten",
                    "output.recordsWritten",
                )
                stages.append(
                    Stage(
                        *(
                            metrics.get(f"internal.metrics.{name}", 0)
                            for name in metric_names
                        )
                    )
                )


def land_hour(
    landing: LandingZone,
    hour: datetime,
    readings: list[tuple],
    part: str | None = None,
    **extra_columns: list,
) -> None:
    """Write ``(device_id, event_ts, temperature, humidity)`` rows without reading IDs as an hourly or ``part`` file."""
    records = [
        dict(
            zip(
                READING.names,
                (device_id, event_ts and str(event_ts), temperature, humidity, "multi"),
                strict=True,
            )
        )
        for device_id, event_ts, temperature, humidity in readings
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(READING))
    for name, column in extra_columns.items():
        arrow_table = arrow_table.append_column(name, pa.array(column))
    temp_path = _new_file(
        landing,
        (
            f"{hourly_file(hour)}/{part}.parquet.tmp"
            if part
            else f"{hourly_file(hour)}.tmp"
        ),
    )
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(temp_path.with_suffix(""))


def land_config(
    landing: LandingZone,
    *lines: str,
    day: str = "2025-03-01",
    header: str = ",".join(CONFIG_HEADER),
):
    land_text(
        landing,
        f"raw/config/{day}/devices.csv",
        "".join(f"{line}\n" for line in (header, *lines)),
    )


def land_text(landing: LandingZone, name: str, text: str) -> None:
    _new_file(landing, name).write_text(text, encoding="utf-8")


def _new_file(landing: LandingZone, name: str) -> Path:
    path = Path(landing.folder.path(name))
    path.parent.mkdir(parents=True, exist_ok=True)
    return path
