"""Impute missing humidity from temperature.

Relative humidity falls as the air warms. Each device gets a regression line through its own means, with the slope
shrunk towards the fleet slope when the device has seen little temperature variation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from dewline.functions.numbers import clamp
from dewline.functions.readings import is_plausible_humidity, is_plausible_temperature
from dewline.operators.groups import join_summary
from dewline.rules import PLAUSIBLE_HUMIDITY
from dewline.schemas import CALIBRATED
from dewline.scratch import materialize

# The sum of squared temperature deviations at which the device and fleet slopes get equal weight.
_SLOPE_PRIOR = 500.0
# A temperature further from the device's mean than both thresholds is a spike and does not predict humidity.
_SPIKE_STDDEVS, _SPIKE_DEGREES = 4.0, 15.0


def fit_humidity_lines(history: DataFrame) -> DataFrame:
    """Regress humidity on temperature for each device, returning both means and the ``slope``."""
    temperature, humidity = CALIBRATED
    moments = materialize(
        history.filter(
            col("device_id").isNotNull()
            & is_plausible_temperature()
            & is_plausible_humidity()
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("rows"),
            avg(temperature).alias("mean_temp"),
            avg(humidity).alias("baseline_humidity"),
            var_pop(temperature).alias("variance"),
            covar_pop(temperature, humidity).alias("covariance"),
        )
    )
    # Weight devices equally so that one high-volume device does not dominate the fleet slope.
    fleet_slope = (
        moments.agg(try_divide(F.sum("covariance"), F.sum("variance"))).first()[0]
        or 0.0
    )
    row_count = col("rows")
    slope = (row_count * col("covariance") + _SLOPE_PRIOR * fleet_slope) / (
        row_count * col("variance") + _SLOPE_PRIOR
    )
    spike_threshold = greatest(_SPIKE_STDDEVS * sqrt("variance"), lit(_SPIKE_DEGREES))
    return moments.select(
        "device_id",
        "mean_temp",
        "baseline_humidity",
        slope.alias("slope"),
        spike_threshold.alias("reach"),
    )


def impute_humidity(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Return readings of known devices with a plausible temperature, adding measured, estimated and filled humidity."""
    temp_delta = col("calibrated_temperature") - col("mean_temp")
    humidity_delta = when(
        F.abs(temp_delta) <= col("reach"), col("slope") * temp_delta
    ).otherwise(0.0)
    return (
        join_summary(
            readings.filter(is_plausible_temperature()), model, ["device_id"], "inner"
        )
        .withColumn(
            "measured_humidity",
            when(is_plausible_humidity(), col("calibrated_humidity")),
        )
        .withColumn(
            "estimated_humidity",
            clamp(col("baseline_humidity") + humidity_delta, *PLAUSIBLE_HUMIDITY),
        )
        .withColumn(
            "filled_humidity", coalesce("measured_humidity", "estimated_humidity")
        )
        .drop("mean_temp", "slope", "reach")
    )
