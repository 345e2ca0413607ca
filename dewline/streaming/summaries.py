"""Streaming queries that incrementally update summary tables, with no limit on how late readings may arrive."""

from bisect import bisect_left
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_diff,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.columns import is_true
from dewline.functions.numbers import nan_to_null
from dewline.functions.times import (
    to_epoch_hour,
    hours,
    interval_to_seconds,
    time_literal,
)
from dewline.operators.arrivals import quality_counters
from dewline.operators.event_times import filter_keyed_readings
from dewline.operators.evolution import insert_by_name
from dewline.operators.groups import join_summary
from dewline.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TEXT, TIME, build_schema
from dewline.scratch import materialize
from dewline.sources.landing import LandingZone
from dewline.sources.table import TableLayout, Table, parse_partition_values
from dewline.streaming.runner import MicroBatch, StreamOptions, start_readings_stream

_DEVICE_STATE_SCHEMA = build_schema(
    device_id=TEXT,
    last_reading_id=BIGINT,
    last_reading_batch=TIME,
    last_event_ts=TIME,
    last_temperature=DOUBLE,
    last_humidity=DOUBLE,
    readings=BIGINT,
    last_batch=TIME,
    is_quiet=BOOLEAN,
)
SESSIONS_SCHEMA = build_schema(
    device_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    readings=BIGINT,
    duration_sec=DOUBLE,
)


def track_device_state(
    landing: LandingZone, table: Table, options: StreamOptions, quiet_hours: int = 24
) -> StreamingQuery:
    """Maintain one row per device with its latest reading, flagging devices absent from the last ``quiet_hours`` of files.

    Inactivity is measured against the latest file seen, not the wall clock, so a stalled feed does not flag devices.
    """
    table.create(_DEVICE_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        latest_file_hour = max(
            table.state().progress.get("newest_file", ""), max(batch.hours).isoformat()
        )
        # Field order matters: the first three fields determine which reading is the latest.
        latest_fields = {
            "last_event_ts": col("event_ts"),
            "last_reading_batch": col("batch_hour"),
            "last_reading_id": col("reading_id"),
            "last_temperature": nan_to_null("temperature"),
            "last_humidity": nan_to_null("humidity"),
        }
        updates_df = filter_keyed_readings(batch_df).select(
            "device_id",
            *[value.alias(name) for name, value in latest_fields.items()],
            lit(1).cast("long").alias("readings"),
            col("batch_hour").alias("last_batch"),
        )
        idle_time = time_literal(datetime.fromisoformat(latest_file_hour)) - col(
            "last_batch"
        )
        merged_df = (
            updates_df.unionByName(table.read().drop("is_quiet"))
            .groupBy("device_id")
            .agg(
                F.max(struct(*latest_fields)).alias("latest"),
                F.sum("readings").alias("readings"),
                F.max("last_batch").alias("last_batch"),
            )
            .select(
                "device_id",
                "latest.*",
                "readings",
                "last_batch",
                (idle_time > hours(quiet_hours)).alias("is_quiet"),
            )
        )
        batch.commit(table, merged_df, table.files(), newest_file=latest_file_hour)

    return start_readings_stream(landing, options, table, process_batch)


def track_sessions(
    landing: LandingZone, table: Table, options: StreamOptions, max_gap_hours: int = 6
) -> StreamingQuery:
    """Sessionize each device's readings, starting a new session after a gap longer than ``max_gap_hours``.

    A late reading may bridge two existing sessions, which are then merged. Sessions are partitioned by end date and
    an upper bound on their length, so a micro-batch scans only the partitions that can overlap its dates. Within those,
    it rewrites only the files containing an affected session, so closed and open sessions end up in separate files.
    """
    layout = TableLayout("end_date", "max_days", sort_by=("device_id", "session_start"))
    table.create(build_schema(SESSIONS_SCHEMA, end_date=DATE, max_days=TEXT), layout)
    max_gap = hours(max_gap_hours)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Readings in one gap-sized bucket always share a session, so pre-aggregate to a few intervals per device and day.
        time_bucket = floor(to_epoch_hour("event_ts") / max_gap_hours).alias("slot")
        grouped = filter_keyed_readings(batch_df).groupBy("device_id", time_bucket)
        bounds = F.min("event_ts").alias("session_start"), F.max("event_ts").alias(
            "session_end"
        )
        intervals_df = materialize(
            grouped.agg(*bounds, count("*").alias("readings")).drop("slot")
        )
        ranges_df = intervals_df.select(
            "device_id", col("session_start") - max_gap, col("session_end") + max_gap
        )
        ranges_df = ranges_df.toDF("device_id", "from", "to")
        overlaps_range = (col("session_end") >= col("from")) & (
            col("session_start") <= col("to")
        )

        def join_existing(files: list[str], how: str) -> DataFrame:
            return join_summary(
                table.read(files, origin=True),
                ranges_df,
                ["device_id"],
                how,
                overlaps_range,
            )

        affected_files = table.files_holding(
            join_existing(_find_overlapping_files(table, ranges_df), "left_semi")
        )
        merged_df = _merge_intervals(
            intervals_df.unionByName(
                join_existing(affected_files, "left_semi").select(*intervals_df.columns)
            ),
            max_gap,
        )
        batch.commit(
            table,
            (
                insert_by_name(join_existing(affected_files, "left_anti"), merged_df)
                if affected_files
                else merged_df
            ),
            affected_files,
        )

    return start_readings_stream(landing, options, table, process_batch)


def track_quality(
    landing: LandingZone, history: Table, options: StreamOptions
) -> StreamingQuery:
    """Append the raw-data quality counters of each hourly file to ``history``."""
    history.create(
        quality_counters(landing.read_hours([]), landing.read_config()).schema
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.commit(history, quality_counters(batch_df, landing.read_config()))

    return start_readings_stream(landing, options, history, process_batch)


def _find_overlapping_files(sessions: Table, ranges_df: DataFrame) -> list[str]:
    """Return the files in partitions whose sessions could overlap a date in any ``from``/``to`` range."""
    ordinal_bounds = (
        date_diff(to_date(name), lit("0001-01-01")) + 1 for name in ("from", "to")
    )
    days = sorted(
        row[0]
        for row in ranges_df.select(explode(sequence(*ordinal_bounds)))
        .distinct()
        .collect()
    )

    def may_overlap(end_date: str, max_days: str) -> bool:
        end_day = date.fromisoformat(end_date).toordinal()
        return bisect_left(days, end_day - int(max_days) + 1) < bisect_left(
            days, end_day + 1
        )

    dates = {
        end_date
        for end_date, max_days in sessions.partitions()
        if may_overlap(end_date, max_days)
    }
    return [
        name
        for name in sessions.files(dates)
        if may_overlap(*parse_partition_values(name))
    ]


def _merge_intervals(intervals_df: DataFrame, max_gap: Column) -> DataFrame:
    """Merge each device's intervals that overlap or are at most ``max_gap`` apart."""
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_end"
    )
    prev_max_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_start = date_diff("end_date", to_date("session_start"))
    return (
        intervals_df.withColumn(
            "opens", is_true(col("session_start") - prev_max_end > max_gap).cast("int")
        )
        .withColumn("session", F.sum("opens").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
        )
        .withColumn(
            "duration_sec",
            interval_to_seconds(col("session_end") - col("session_start")),
        )
        .withColumn("end_date", to_date("session_end"))
        .withColumn(
            "max_days",
            F.pow(4, ceil(length(F.bin(days_since_start)) / 2))
            .cast("long")
            .cast("string"),
        )
        .drop("session")
    )
