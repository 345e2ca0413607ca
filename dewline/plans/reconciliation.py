"""Reconciliation checks that data marked as processed in the ledger was loaded into the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from dewline.functions.columns import column
from dewline.functions.readings import has_key
from dewline.operators.event_times import with_parsed_time
from dewline.operators.groups import join_summary
from dewline.operators.monitoring import filter_unprocessed, with_file_path
from dewline.plans.loading import read_rows_in_hours
from dewline.schemas import KEY
from dewline.scratch import materialize_lookup, materialize
from dewline.sources.frames import event_hours
from dewline.sources.table import Table


def read_rows_to_reconcile(readings: DataFrame, table: Table) -> DataFrame:
    """Read the telemetry rows that :func:`reconcile` needs: those in the event hours of the raw ``readings``."""
    return read_rows_in_hours(table, event_hours(with_parsed_time(readings)))


def reconcile(
    readings: DataFrame, stored: DataFrame, ledger: DataFrame, replay_path: str
) -> DataFrame:
    """Count the raw rows and keys missing from ``stored`` for each ``batch_hour``, and assign a ``status``.

    An hour is ``pending`` if it is not in the ledger, ``lost`` if any of its keys is missing from the table, and
    ``complete`` otherwise. Rows without a device or a valid timestamp cannot be matched. Missing rows from lost hours
    are written unchanged to the new directory ``replay_path``. Full rows are shuffled only for those hours.
    """
    parsed = with_parsed_time(readings.withColumn("_text", col("event_ts")))
    source_keys = parsed.groupBy("batch_hour", *KEY).agg(count("*").alias("rows"))
    stored_keys = (
        stored.filter(has_key()).select(*KEY, lit(True).alias("is_stored")).distinct()
    )
    keys = materialize(
        join_summary(source_keys, stored_keys, KEY).withColumn(
            "missing", has_key() & col("is_stored").isNull()
        )
    )

    is_missing = col("missing")
    row_count = col("rows")
    hourly_stats = keys.groupBy("batch_hour").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(when(has_key(), 0).otherwise(row_count)).alias("unkeyed_rows"),
        count_if(has_key()).alias("raw_keys"),
        count_if(is_missing).alias("missing_keys"),
        F.sum(when(is_missing, row_count).otherwise(0)).alias("missing_rows"),
    )
    hourly_stats = with_file_path(materialize(hourly_stats))
    pending = filter_unprocessed(hourly_stats, ledger).select(
        "batch_hour", lit("pending").alias("status")
    )
    status = coalesce(
        "status", when(col("missing_keys") > 0, "lost").otherwise("complete")
    )
    hourly_stats = materialize_lookup(
        hourly_stats.join(pending, "batch_hour", "left")
        .withColumn("status", status)
        .drop("file_path")
    )

    lost_hours = hourly_stats.filter(col("status") == "lost").select("batch_hour")
    candidates, lost_keys = (
        df.join(lost_hours, "batch_hour", "left_semi")
        for df in (parsed, keys.filter(is_missing))
    )
    to_replay = join_summary(candidates, lost_keys, ["batch_hour", *KEY], "left_semi")
    to_replay.withColumn("event_ts", col("_text")).select(
        *map(column, readings.columns)
    ).write.parquet(replay_path)
    return hourly_stats
