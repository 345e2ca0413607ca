"""Detect faults in consecutive readings: anomaly episodes, reporting gaps, stuck values and sudden jumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dewline.functions.numbers import finite_or_null, nan_to_null
from dewline.functions.readings import has_key
from dewline.functions.times import hours, interval_to_seconds
from dewline.operators.arrivals import ARRIVAL_ORDER, deduplicate_by_arrival
from dewline.operators.event_times import filter_keyed_readings
from dewline.operators.fleet import unpivot_measures
from dewline.operators.groups import join_summary
from dewline.operators.order_statistics import discrete_percentile, with_ranks
from dewline.operators.sequences import Sequences
from dewline.schemas import KEY, MEASURES
from dewline.scratch import materialize


def anomaly_episodes(readings: DataFrame) -> DataFrame:
    """Return each maximal run of flagged timestamps per device, with its extremes and the next normal timestamp."""
    is_flagged = col("anomaly_flag")
    temperature = when(is_flagged, nan_to_null("calibrated_temperature"))
    aggregations = {
        "flagged_rows": (F.sum, when(is_flagged, 1).otherwise(0)),
        "max_temp": (F.max, temperature),
        "min_temp": (F.min, temperature),
        "min_humid": (F.min, when(is_flagged, nan_to_null("calibrated_humidity"))),
    }
    per_timestamp = (
        readings.filter(has_key())
        .groupBy(*KEY)
        .agg(
            *[
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in aggregations.items()
            ]
        )
        .withColumn("flagged", col("flagged_rows") > 0)
    )
    episodes = Sequences(per_timestamp, ["device_id"], ["event_ts"]).runs(
        "flagged",
        {name: (agg_func, col(name)) for name, (agg_func, _) in aggregations.items()},
        keep=col("flagged"),
    )
    return episodes.select(
        "device_id",
        "start_ts",
        "end_ts",
        *aggregations,
        col("next_ts").alias("recovered_ts")
    )


def reporting_gaps(
    readings: DataFrame, min_hours: int = 1, factor: int = 3
) -> DataFrame:
    """Return reporting gaps longer than both ``min_hours`` and ``factor`` times the device's median interval."""
    timestamps = filter_keyed_readings(readings).select(*KEY).distinct()
    lagged = Sequences(timestamps, ["device_id"], ["event_ts"], reach=1).with_previous(
        {"previous_ts": "event_ts"}
    )
    duration = col("length")
    # Short intervals are only needed for the median, so null out their start times to aggregate them into a histogram.
    intervals = materialize(
        lagged.withColumn("length", col("event_ts") - col("previous_ts"))
        .filter(duration.isNotNull())
        .groupBy(
            "device_id",
            "length",
            when(duration > hours(min_hours), col("previous_ts")).alias("gap_start"),
        )
        .count()
    )
    median_intervals = (
        with_ranks(intervals, ["device_id"], "length", weight="count")
        .groupBy("device_id")
        .agg(discrete_percentile("length", 50).alias("usual"))
    )
    gaps = intervals.filter(col("gap_start").isNotNull())
    return join_summary(
        gaps, median_intervals, ["device_id"], "inner", duration > col("usual") * factor
    ).select(
        "device_id",
        "gap_start",
        (col("gap_start") + duration).alias("gap_end"),
        interval_to_seconds(duration).alias("gap_sec"),
        interval_to_seconds("usual").alias("usual_sec"),
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Return runs of at least ``min_readings`` identical raw values. Missing values neither extend nor end a run."""
    deduped = deduplicate_by_arrival(readings.select(*KEY, *ARRIVAL_ORDER, *MEASURES))
    series = Sequences(
        unpivot_measures(deduped, KEY, MEASURES),
        ["device_id", "measure"],
        ["event_ts"],
        identity=KEY,
    )
    runs = series.runs(
        "value", {"readings": (F.sum, lit(1))}, keep=col("readings") >= min_readings
    )
    return runs.select(
        "device_id",
        "measure",
        "start_ts",
        "end_ts",
        "readings",
        col("value").alias("stuck_value"),
    )


def sudden_jumps(
    readings: DataFrame, max_change: float = 15.0, within_hours: int = 1
) -> DataFrame:
    """Return raw temperature changes over ``max_change`` between consecutive readings up to ``within_hours`` apart."""
    deduped = deduplicate_by_arrival(
        readings.select(*KEY, *ARRIVAL_ORDER, "temperature")
    )
    series = Sequences(
        deduped.filter(finite_or_null("temperature").isNotNull()),
        ["device_id"],
        ["event_ts"],
        reach=1,
    )
    return (
        series.with_previous(
            {"previous_ts": "event_ts", "previous_temperature": "temperature"}
        )
        .withColumn("temp_change", col("temperature") - col("previous_temperature"))
        .filter(
            (F.abs("temp_change") > max_change)
            & (col("event_ts") - col("previous_ts") <= hours(within_hours))
        )
        .select(
            "reading_id",
            *KEY,
            "previous_ts",
            "temperature",
            "previous_temperature",
            "temp_change"
        )
    )
