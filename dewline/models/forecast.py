"""A day-ahead forecast of each device's hourly temperature.

The forecast is the device's recent level plus its daily seasonality. Seasonality starts from the fleet profile, scaled
to the device, and converges to the device's own as its history grows, so new and sparse devices are also covered. The
fitted model is a table with 24 forecasts per device.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    pmod,
    struct,
    transform,
    try_element_at,
)

from dewline.functions.times import from_epoch_hour, start_of_hour, time_literal
from dewline.operators.groups import join_summary
from dewline.operators.series import hourly_temperatures
from dewline.scratch import materialize

_LEVEL_HALF_LIFE_HOURS = 24.0
# Prior strengths at which device and fleet get equal weight, for amplitude (squared degrees) and shape (days).
_AMPLITUDE_PRIOR = 20.0
_SHAPE_PRIOR = 4.0


def fit_forecast(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit each device's unweighted mean and hour-of-day forecasts on the hours before ``cutoff``."""
    device_window = Window.partitionBy("device_id")
    temperature = col("avg_temp")
    cycle = col("cycle")
    history = materialize(
        hourly_temperatures(readings.filter(col("event_ts") < _hour_literal(cutoff)))
    ).withColumns(
        {
            "hour_of_day": pmod("hour", 24),
            "baseline_temp": avg(temperature).over(device_window),
        }
    )
    centered_temp = temperature - col("baseline_temp")
    offset_by_hour = dict(
        history.groupBy("hour_of_day").agg(avg(centered_temp)).collect()
    )
    fleet_cycle = lit([offset_by_hour.get(hour, 0.0) for hour in range(24)])

    centered_cycle = cycle - avg(cycle).over(device_window)
    age_hours = F.max("hour").over(device_window) - col("hour")
    sum_xy, sum_xx = (
        F.sum(col("spread") * other).over(device_window)
        for other in (centered_temp, col("spread"))
    )
    adjusted = (
        history.withColumn("cycle", get(fleet_cycle, "hour_of_day"))
        .withColumns(
            {
                "spread": centered_cycle,
                "weight": F.pow(0.5, age_hours / _LEVEL_HALF_LIFE_HOURS),
            }
        )
        .withColumn(
            "amplitude", (sum_xy + _AMPLITUDE_PRIOR) / (sum_xx + _AMPLITUDE_PRIOR)
        )
        .withColumn("level", temperature - col("amplitude") * cycle)
        .withColumn("quirk", col("level") - avg("level").over(device_window))
    )
    fitted = (
        adjusted.groupBy("device_id", "baseline_temp", "amplitude", "hour_of_day")
        .agg(
            (F.sum("quirk") / (count("*") + _SHAPE_PRIOR)).alias("quirk"),
            F.sum(col("weight") * col("level")).alias("weighted_level"),
            F.sum("weight").alias("weight"),
        )
        .groupBy("device_id", "baseline_temp", "amplitude")
        .agg(
            (F.sum("weighted_level") / F.sum("weight")).alias("level"),
            map_from_entries(collect_list(struct("hour_of_day", "quirk"))).alias(
                "quirks"
            ),
        )
    )

    def forecast(fleet_offset: Column, hour: Column) -> Column:
        return (
            col("level")
            + col("amplitude") * fleet_offset
            + coalesce(try_element_at("quirks", hour), lit(0.0))
        )

    return fitted.select(
        "device_id",
        "baseline_temp",
        transform(fleet_cycle, forecast).alias("forecasts"),
    )


def forecast_hours(model: DataFrame, device_hours: DataFrame) -> DataFrame:
    """Add ``baseline_temp`` and ``forecast_temp`` to the ``(device_id, hour_start)`` rows of known devices."""
    joined = join_summary(device_hours, model, ["device_id"], "inner")
    return joined.withColumn(
        "forecast_temp", get("forecasts", F.hour("hour_start"))
    ).drop("forecasts")


def backtest(model: DataFrame, readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return forecasts alongside the measured ``actual_temp`` for the hours from ``cutoff`` onward."""
    actuals = hourly_temperatures(
        readings.filter(col("event_ts") >= _hour_literal(cutoff))
    ).select(
        "device_id",
        from_epoch_hour("hour").alias("hour_start"),
        col("avg_temp").alias("actual_temp"),
    )
    return forecast_hours(model, actuals)


def _hour_literal(timestamp: datetime) -> Column:
    return time_literal(start_of_hour(timestamp))
