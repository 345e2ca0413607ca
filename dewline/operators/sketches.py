"""Approximate aggregations using mergeable sketches. Tasks shuffle a fixed-size summary per group instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from dewline.functions.columns import column
from dewline.functions.numbers import finite_or_null, is_floating, nan_to_null
from dewline.schemas import CALIBRATED, MEASURES, READING

# Sketches of 2**14 entries count distinct values with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Tracking this many devices keeps the error of a count under 0.1% of the day's rows.
_TRACKED_DEVICES = 3_000

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def active_devices(stored_df: DataFrame) -> DataFrame:
    """Estimate the number of active and anomalous devices per date and device type.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """

    def estimate_distinct(device_id: Column) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(_hash_or_null(device_id), _SKETCH_BITS)
        )

    return stored_df.groupBy("event_date", "device_type").agg(
        count("*").alias("readings"),
        estimate_distinct(col("device_id")).alias("active_devices"),
        estimate_distinct(when(col("anomaly_flag"), col("device_id"))).alias(
            "anomalous_devices"
        ),
    )


def daily_device_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of device IDs (at most 16 KB) per batch date."""
    return readings.groupBy(to_date("batch_hour").alias("batch_date")).agg(
        count("*").alias("readings"),
        hll_sketch_agg(_hash_or_null(col("device_id")), _SKETCH_BITS).alias("devices"),
    )


def device_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative device counts using only :func:`daily_device_sketches` output."""
    # There is only one row per date, so an unpartitioned window is cheap.
    window = Window.orderBy(unix_date("batch_date"))

    def estimate_distinct(start_offset_days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("devices").over(window.rangeBetween(start_offset_days, 0))
        )

    return sketches_df.select(
        "batch_date",
        "readings",
        estimate_distinct(0).alias("devices_day"),
        estimate_distinct(-6).alias("devices_week"),
        estimate_distinct(Window.unboundedPreceding).alias("devices_to_date"),
    )


def measure_quantiles(stored_df: DataFrame) -> DataFrame:
    """Compute the count and approximate ``QUANTILES`` of finite values per date, device type and measure."""
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(finite_or_null(name)).alias("value_count"),
            percentile_approx(
                finite_or_null(name), list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for measure, name in zip(MEASURES, CALIBRATED, strict=True)
    ]
    return (
        stored_df.groupBy("event_date", "device_type")
        .agg(array(*summaries).alias("summaries"))
        .select("event_date", "device_type", inline("summaries"))
        .filter(col("value_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitter_devices(
    readings: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find devices with at least ``min_share`` of a batch date's rows, as estimated by a frequent-items sketch."""
    max_heavy_hitters = int(1 / min_share) + 1
    max_items_tracked = max(_TRACKED_DEVICES, 20 * max_heavy_hitters)
    return (
        readings.filter(col("device_id").isNotNull())
        .groupBy(to_date("batch_hour").alias("batch_date"))
        .agg(
            expr(
                f"approx_top_k(device_id, {2 * max_heavy_hitters}, {max_items_tracked})"
            ).alias("leaders"),
            count("*").alias("day_readings"),
        )
        .select(
            "batch_date",
            inline("leaders").alias("device_id", "estimated_readings"),
            "day_readings",
        )
        .filter(col("estimated_readings") >= min_share * col("day_readings"))
    )


def column_profile(
    readings: DataFrame, columns: Sequence[str] = tuple(READING.names)
) -> DataFrame:
    """Compute the exact missing count and approximate distinct count of non-missing values per batch date and column."""
    profiles = []
    for name in columns:
        value = (
            nan_to_null(name)
            if is_floating(readings.schema[name].dataType)
            else column(name)
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("missing_count"),
                hll_sketch_estimate(
                    hll_sketch_agg(_hash_or_null(value), _SKETCH_BITS)
                ).alias("distinct_estimate"),
            )
        )
    return (
        readings.groupBy(to_date("batch_hour").alias("batch_date"))
        .agg(array(*profiles).alias("profiles"))
        .select("batch_date", inline("profiles"))
    )


def _hash_or_null(value: Column) -> Column:
    """Hash a sketch input, preserving nulls. Sketches ignore empty strings, and not all of them support doubles."""
    return when(value.isNotNull(), xxhash64(value))
