"""Detect gradual sensor drift relative to the fleet, which indicates a need for recalibration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    datediff,
    regr_intercept,
    regr_slope,
    sqrt,
    to_date,
)

from dewline.functions.readings import has_key, is_plausible_temperature
from dewline.scratch import materialize


def drift_trends(stored: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares trend to each device's daily temperature deviation from the fleet mean.

    Dates with fewer than half the maximum daily device count are excluded because their fleet mean is unreliable.
    """
    daily = materialize(
        stored.filter(has_key() & is_plausible_temperature())
        .groupBy("device_id", to_date("event_ts").alias("date"))
        .agg(avg("calibrated_temperature").alias("mean"))
    )
    # One row per date, so this is small enough for a single-partition window and a broadcast join.
    fleet_daily = (
        daily.groupBy("date")
        .agg(avg("mean").alias("level"), count("*").alias("devices"))
        .withColumn("fullest", F.max("devices").over(Window.partitionBy()))
        .filter(col("devices") * 2 >= col("fullest"))
    )
    device_window = Window.partitionBy("device_id")
    coefficients = {
        "drift_per_day": regr_slope("deviation", "day"),
        "start_deviation": regr_intercept("deviation", "day"),
    }
    residual = (
        col("deviation") - col("start_deviation") - col("drift_per_day") * col("day")
    )
    return (
        daily.join(broadcast(fleet_daily), "date")
        .withColumns(
            {
                "deviation": col("mean") - col("level"),
                "first_date": F.min("date").over(device_window),
            }
        )
        .withColumn("day", datediff("date", "first_date"))
        .withColumns(
            {name: expr.over(device_window) for name, expr in coefficients.items()}
        )
        .groupBy("device_id", "first_date", *coefficients)
        .agg(
            count("*").alias("days_used"), sqrt(avg(residual * residual)).alias("rmse")
        )
        .filter(col("days_used") >= min_days)
        .select("device_id", "first_date", "days_used", *coefficients, "rmse")
    )
