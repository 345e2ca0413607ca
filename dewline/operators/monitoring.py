"""Pipeline run monitoring: pending files, run metrics and stage durations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from dewline.functions.paths import CONFIG_FOLDER, hour_of_path, hourly_file_path
from dewline.functions.times import (
    from_epoch_hour,
    to_epoch_hour,
    interval_to_seconds,
    time_literal,
)
from dewline.operators.groups import last_per_key
from dewline.operators.order_statistics import discrete_percentile, with_ranks
from dewline.operators.sequences import Sequences
from dewline.schemas import INGEST, KEY, RUN_HISTORY, STAGES


def latest_config_file(listing: DataFrame) -> DataFrame:
    """Return the last ``.csv`` file by path under the config folder in a recursive listing, if any."""
    path = col("file_path")
    config_files = listing.filter(
        col("is_file") & path.startswith(f"{CONFIG_FOLDER}/") & path.endswith(".csv")
    )
    return config_files.orderBy(path.desc()).limit(1)


def with_file_path(hours: DataFrame) -> DataFrame:
    """Add the ``file_path`` of each ``batch_hour``, in the format used by the ledger."""
    return hours.withColumn("file_path", hourly_file_path("batch_hour"))


def filter_unprocessed(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows of ``files`` whose ``file_path`` has no exact match in the ledger."""
    return files.join(ledger, "file_path", "left_anti")


def hour_file_status(
    listing: DataFrame, ledger: DataFrame, stage_times: DataFrame
) -> DataFrame:
    """Classify each hour from the first listed file to the last as missing, pending, rewritten or processed."""
    files = (
        listing.filter("is_file")
        .select(hour_of_path("file_path").alias("batch_hour"), "modified_at", "is_file")
        .filter(col("batch_hour").isNotNull())
    )
    ledger_counts = ledger.groupBy("file_path").agg(count("*").alias("ledger_entries"))
    latest_ingests = (
        stage_times.filter(col("stage") == INGEST)
        .groupBy("batch_hour")
        .agg(F.max("start_ts").alias("ingested_at"))
    )
    status = (
        when(col("is_file").isNull(), "missing")
        .when(col("ledger_entries") == 0, "pending")
        .when(col("modified_at") > col("ingested_at"), "rewritten")
        .otherwise("processed")
    )
    return (
        with_file_path(_generate_hour_range(files))
        .join(files, "batch_hour", "left")
        .join(ledger_counts, "file_path", "left")
        .join(latest_ingests, "batch_hour", "left")
        .fillna({"ledger_entries": 0})
        .select(
            "batch_hour",
            "file_path",
            "modified_at",
            "ledger_entries",
            "ingested_at",
            status.alias("status"),
        )
    )


def preview_batches(batches: DataFrame, order_col: str, num_rows: int = 5) -> DataFrame:
    """Return each batch's first ``num_rows`` rows by device and time. Tasks apply the limit before the shuffle."""
    window = Window.partitionBy("batch_hour").orderBy(
        *map(asc_nulls_last, [*KEY, order_col])
    )
    return batches.withColumn("sort_position", row_number().over(window)).filter(
        col("sort_position") <= num_rows
    )


def summarize_batches(batches: DataFrame) -> DataFrame:
    """Count records and anomalies per batch, using the existing anomaly flags without recomputing them."""
    return batches.groupBy("batch_hour").agg(
        count("*").alias("records_processed"),
        count_if("anomaly_flag").alias("anomalies_detected"),
    )


def count_issues(hours: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the number of failed checks per hour (not the sum of their issue counts) to ``hours``."""
    counts = issues.groupBy("batch_hour").agg(count("*").alias("validation_issues"))
    return hours.join(counts, "batch_hour", "left").fillna({"validation_issues": 0})


def run_counts(hours: DataFrame, batches: DataFrame, issues: DataFrame) -> DataFrame:
    """Return record, anomaly and issue counts for each hour in ``hours``, filling missing counts with zero."""
    summaries = hours.join(summarize_batches(batches), "batch_hour", "left")
    return count_issues(
        summaries.fillna({"records_processed": 0, "anomalies_detected": 0}), issues
    )


def stage_durations(stage_times: DataFrame) -> DataFrame:
    """Return the duration in seconds of each stage's latest attempt per hour; null if it never ran or was killed."""
    latest_attempts = last_per_key(stage_times, ["batch_hour", "stage"], ["attempt"])
    duration = interval_to_seconds(col("end_ts") - col("start_ts"))
    return latest_attempts.groupBy("batch_hour").agg(
        *[
            F.max(when(col("stage") == stage, duration)).alias(f"{stage}_duration_sec")
            for stage in STAGES
        ]
    )


def history_rows(counts: DataFrame, stage_times: DataFrame, now: datetime) -> DataFrame:
    """Build the run history rows for the hours in ``counts``."""
    run_metrics = counts.join(stage_durations(stage_times), "batch_hour", "left")
    return run_metrics.withColumn("run_ts", time_literal(now)).select(
        *RUN_HISTORY.names
    )


def stage_duration_trends(stage_times: DataFrame) -> DataFrame:
    """Count attempts, retries and killed attempts per day and stage, with exact statistics of the valid durations."""
    duration = interval_to_seconds(col("end_ts") - col("start_ts"))
    group_keys = ["run_date", "stage"]
    attempts = stage_times.withColumns(
        {"run_date": to_date("batch_hour"), "duration": when(duration >= 0, duration)}
    )
    totals = attempts.groupBy(*group_keys).agg(
        count("*").alias("tries"),
        count_if(col("attempt") > 1).alias("retries"),
        count_if(col("end_ts").isNull()).alias("unfinished"),
        avg("duration").alias("avg_sec"),
    )
    percentiles = (
        with_ranks(attempts, group_keys, "duration")
        .groupBy(*group_keys)
        .agg(
            discrete_percentile("duration", 50).alias("median_sec"),
            discrete_percentile("duration", 95).alias("p95_sec"),
            F.max("duration").alias("max_sec"),
        )
    )
    return totals.join(percentiles, group_keys, "left")


def latest_load(load_log: DataFrame) -> DataFrame:
    """Return the latest commit in a load log, breaking ties by the highest ``load_id``."""
    return load_log.orderBy(desc("committed_at"), desc("load_id")).limit(1)


def mark_expired(load_log: DataFrame, cutoff: datetime, retain_last: int) -> DataFrame:
    """Rank commits by ``recency`` (1 is newest) and flag those before ``cutoff``, except the newest ``retain_last``."""
    ranked_commits = Sequences(load_log, [], ["committed_at", "load_id"]).with_sums(
        from_here={"recency": lit(1)}
    )
    is_expired = (col("committed_at") < time_literal(cutoff)) & (
        col("recency") > retain_last
    )
    return ranked_commits.withColumn("expired", is_expired)


def _generate_hour_range(files: DataFrame) -> DataFrame:
    """Generate every hour from the first file to the last.

    Explodes by day and then by hour, so that a folder dated far in the past does not produce one huge array.
    """
    bounds = files.agg(
        F.min("batch_hour").alias("first"), F.max("batch_hour").alias("last")
    )
    days = bounds.withColumn(
        "day", explode(sequence(lit(0), datediff(to_date("last"), to_date("first"))))
    )
    start_hour = to_epoch_hour("first") + col("day") * 24
    epoch_hours = days.select(
        "last", explode(sequence(start_hour, start_hour + 23)).alias("number")
    )
    return epoch_hours.filter(col("number") <= to_epoch_hour("last")).select(
        from_epoch_hour("number").alias("batch_hour")
    )
