"""Summaries of stored readings by device, date and device type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    hour,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from dewline.functions.numbers import clamp, finite_or_null, nan_to_null
from dewline.functions.readings import has_key, is_cold, is_dry, is_hot
from dewline.rules import DEFAULT_RULES, Rules
from dewline.schemas import CALIBRATED, MEASURE_BY_SUFFIX, MEASURES


def unpivot_measures(
    readings: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str] = CALIBRATED
) -> DataFrame:
    """Unpivot both measures into ``measure`` and ``value`` alongside ``id_cols``, keeping only finite values."""
    measure_structs = [
        struct(lit(measure).alias("measure"), finite_or_null(name).alias("value"))
        for measure, name in zip(MEASURES, value_cols, strict=True)
    ]
    return readings.select(*id_cols, inline(array(*measure_structs))).filter(
        col("value").isNotNull()
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute counts, hours covered and the min, mean and max of finite values per device and ``event_ts`` date."""
    hour_bitmask = bit_or(F.expr("shiftleft(1, hour(event_ts))"))
    agg_funcs = {"min": F.min, "avg": avg, "max": F.max}
    return (
        readings.filter(has_key())
        .groupBy("device_id", to_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("readings"),
            count_if("anomaly_flag").alias("anomalies"),
            bit_count(hour_bitmask).alias("hours_covered"),
            *[
                agg_func(finite_or_null(measure)).alias(f"{name}_{suffix}")
                for suffix, measure in MEASURE_BY_SUFFIX.items()
                for name, agg_func in agg_funcs.items()
            ],
        )
    )


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute mean values and the anomaly rate per device and hour of day."""
    return (
        readings.filter(has_key())
        .groupBy("device_id", hour("event_ts").alias("event_hour"))
        .agg(
            count("*").alias("readings"),
            count_distinct(to_date("event_ts")).alias("days_seen"),
            (count_if("anomaly_flag") / count("*")).alias("anomaly_share"),
            *[
                avg(finite_or_null(measure)).alias(f"avg_{suffix}")
                for suffix, measure in MEASURE_BY_SUFFIX.items()
            ],
        )
    )


def anomaly_rollup(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count readings, devices and anomalies by date and device type, with subtotals for each and a grand total."""
    count_exprs = {
        "readings": count("*"),
        "anomalies": count_if("anomaly_flag"),
        "hot": count_if(is_hot(rules)),
        "cold": count_if(is_cold(rules)),
        "dry": count_if(is_dry(rules)),
    }
    # Pre-aggregate by device and day, because the cube expands each input row into four.
    per_device = readings.groupBy("event_date", "device_type", "device_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return (
        per_device.cube("event_date", "device_type")
        .agg(
            get(
                lit(["date_type", "date", "type", "all"]), grouping_id().cast("int")
            ).alias("grain"),
            count_distinct("device_id").alias("devices"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
        .select(
            *("grain", "event_date", "device_type", "readings", "devices", "anomalies"),
            (col("anomalies") / col("readings")).alias("anomaly_rate"),
            *("hot", "cold", "dry"),
        )
    )


def top_anomalous_devices(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices by anomaly count per date and device type. Tasks shuffle only their local top N."""
    rank_window = Window.partitionBy("event_date", "device_type").orderBy(
        desc("anomalies"), "readings", "device_id"
    )
    return (
        readings.dropna(subset=["device_id", "event_date"])
        .groupBy("event_date", "device_type", "device_id")
        .agg(count_if("anomaly_flag").alias("anomalies"), count("*").alias("readings"))
        .filter(col("anomalies") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "event_date", "device_type", "place", "device_id", "anomalies", "readings"
        )
    )


def threshold_sweep(
    readings: DataFrame,
    hot_thresholds: Sequence[int] = range(35, 56),
    cold_thresholds: Sequence[int] = range(-15, 6),
    dry_thresholds: Sequence[int] = range(0, 21),
) -> DataFrame:
    """Count the readings and devices that each candidate integer threshold would flag, per device type.

    Each comparison depends only on a value's floor or ceiling, and values outside the candidate range can be
    clamped. Readings are therefore pre-aggregated by device and integer bucket before exploding the candidates.
    """
    temperature, humidity = map(nan_to_null, CALIBRATED)
    candidates = {"hot": hot_thresholds, "cold": cold_thresholds, "dry": dry_thresholds}
    buckets = {
        "hot": ceil(_clamp_to_candidates(temperature, hot_thresholds)),
        "cold": floor(_clamp_to_candidates(temperature, cold_thresholds)),
        "dry": floor(_clamp_to_candidates(humidity, dry_thresholds)),
    }
    rule_structs = [
        struct(
            lit(rule).alias("rule_name"),
            col(rule).alias("level"),
            lit(list(values)).alias("candidates"),
        )
        for rule, values in candidates.items()
    ]
    bucket = col("level")
    threshold = col("threshold")
    row_count = col("count")
    is_flagged = when(col("rule_name") == "hot", bucket > threshold).otherwise(
        bucket < threshold
    )
    return (
        readings.groupBy(
            "device_type",
            "device_id",
            *[expr.alias(rule) for rule, expr in buckets.items()],
        )
        .count()
        .select("device_type", "device_id", "count", inline(array(*rule_structs)))
        .withColumn("threshold", explode("candidates"))
        .groupBy("device_type", "rule_name", "threshold")
        .agg(
            F.sum(when(bucket.isNotNull(), row_count).otherwise(0)).alias("measured"),
            F.sum(when(is_flagged, row_count).otherwise(0)).alias("flagged"),
            count_distinct(when(is_flagged, col("device_id"))).alias("flagged_devices"),
        )
        .withColumn("flagged_share", try_divide("flagged", "measured"))
    )


def _clamp_to_candidates(value: Column, candidates: Sequence[int]) -> Column:
    return clamp(value, min(candidates) - 1.0, max(candidates) + 1.0)
