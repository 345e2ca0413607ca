"""Join readings to the device config and apply calibration coefficients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from dewline.functions.numbers import finite_or_null, nan_to_null
from dewline.functions.readings import calibrated, is_anomalous
from dewline.operators.groups import join_summary, last_per_key
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import MEASURES


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the config rows with the latest ``snapshot_date``, dropping that column."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return snapshots.filter(col("snapshot_date") == latest_date).drop("snapshot_date")


def deduplicate_config(config: DataFrame) -> DataFrame:
    """Keep the row with the highest ``line_id`` per device, and per snapshot if ``snapshot_date`` is present."""
    keys = [name for name in ("device_id", "snapshot_date") if name in config.columns]
    return last_per_key(config.filter(col("device_id").isNotNull()), keys, ["line_id"])


def join_config(
    readings: DataFrame, config: DataFrame, where: Column | None = None
) -> DataFrame:
    """Left-join readings to the config on ``device_id``, with ``where`` as an additional join condition.

    Unmatched readings get null config columns, and duplicate config rows fan out the join. The config grows with
    the fleet, so there is no broadcast hint: Spark broadcasts it while it is small and splits skewed keys otherwise.
    """
    conflicting_cols = sorted(
        set(readings.columns) & set(config.columns) - {"device_id"}
    )
    if conflicting_cols:
        raise ValueError(
            f"readings and config both have the columns {conflicting_cols}"
        )
    if readings.schema["device_id"].dataType != config.schema["device_id"].dataType:
        string_id = col("device_id").cast("string")
        readings = readings.withColumn("device_id", string_id)
        config = config.withColumn("device_id", string_id)
    return join_summary(
        readings,
        config.filter(col("device_id").isNotNull()),
        ["device_id"],
        where=where,
    )


def calibrate(joined: DataFrame) -> DataFrame:
    """Add ``calibrated_temperature`` and ``calibrated_humidity``, using the same scale and offset for both."""
    return joined.withColumns(
        {f"calibrated_{measure}": calibrated(measure) for measure in MEASURES}
    )


def flag_anomalies(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set ``anomaly_flag`` from the calibrated values."""
    return readings.withColumn("anomaly_flag", is_anomalous(rules))


def calibrate_with_latest_config(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Calibrate with each device's last config row, returning exactly one row per reading."""
    return calibrate(join_config(readings, deduplicate_config(config)))


def calibrate_as_of(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Calibrate each reading with its device's latest config on or before the date of the parsed ``event_ts``.

    A config row is valid until the device next appears in a snapshot. A device's validity intervals do not overlap,
    so the as-of join returns at most one match and checks only one interval per snapshot.
    """
    device_window = Window.partitionBy("device_id").orderBy("snapshot_date")
    intervals = deduplicate_config(snapshots).withColumn(
        "_replaced_on", lead("snapshot_date").over(device_window)
    )
    event_date = to_date("event_ts")
    valid_to = col("_replaced_on")
    is_effective = (col("snapshot_date") <= event_date) & (
        valid_to.isNull() | (event_date < valid_to)
    )
    return calibrate(
        join_summary(readings, intervals, ["device_id"], where=is_effective).drop(
            "_replaced_on"
        )
    )


def recalibration_impact(
    readings: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize value and flag changes for each device whose coefficients differ between the two latest snapshots."""
    joined = join_summary(
        readings, _changed_coefficients(snapshots), ["device_id"], "inner"
    )
    before, after = (
        {
            measure: calibrated(measure, col(version)["scale"], col(version)["offset"])
            for measure in MEASURES
        }
        for version in ("older", "newer")
    )
    was_flagged = is_anomalous(rules, **before)
    is_flagged = is_anomalous(rules, **after)
    return joined.groupBy("device_id").agg(
        count("*").alias("readings"),
        count_if(was_flagged).alias("flagged_before"),
        count_if(is_flagged).alias("flagged_after"),
        count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        count_if(was_flagged & ~is_flagged).alias("cleared"),
        avg(
            finite_or_null(after["temperature"]) - finite_or_null(before["temperature"])
        ).alias("avg_temp_shift"),
        avg(
            finite_or_null(after["humidity"]) - finite_or_null(before["humidity"])
        ).alias("avg_humid_shift"),
    )


def _changed_coefficients(snapshots: DataFrame) -> DataFrame:
    date = col("snapshot_date")
    latest_dates = snapshots.select(date).distinct().orderBy(date.desc()).take(2)
    newer_date, older_date = (
        [row.snapshot_date for row in latest_dates] + [None, None]
    )[:2]
    coefficients = struct(
        nan_to_null("cal_scale").alias("scale"),
        nan_to_null("cal_offset").alias("offset"),
    )
    return (
        snapshots.filter(
            date.isin(newer_date, older_date) & col("device_id").isNotNull()
        )
        .groupBy("device_id")
        .agg(
            max_by(coefficients, when(date == lit(older_date), col("line_id"))).alias(
                "older"
            ),
            max_by(coefficients, when(date == lit(newer_date), col("line_id"))).alias(
                "newer"
            ),
        )
        .filter(col("older") != col("newer"))
    )
