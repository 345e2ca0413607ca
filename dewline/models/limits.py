"""Anomaly limits learned from each device's history, as an alternative to global thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    least,
    stddev_samp,
    try_divide,
)

from dewline.functions.columns import is_true
from dewline.functions.numbers import finite_or_null
from dewline.functions.readings import is_plausible_humidity, is_plausible_temperature
from dewline.operators.fleet import unpivot_measures
from dewline.operators.groups import join_summary
from dewline.operators.order_statistics import median, rank_counts, value_counts
from dewline.schemas import CALIBRATED
from dewline.scratch import materialize

MIN_TRAINING_VALUES = 24
# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826
# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
JOINT_SCORE_LIMIT = 13.8

_SERIES_KEYS = ["device_id", "measure"]


def fit_limits(
    stored: DataFrame, spreads: float = 3.0, min_values: int = MIN_TRAINING_VALUES
) -> DataFrame:
    """Fit limits per device and measure at ``spreads`` scaled MADs above and below the exact median."""
    counts = materialize(
        value_counts(_unpivot_device_measures(stored), _SERIES_KEYS, "value")
    )
    medians = materialize(
        rank_counts(counts, _SERIES_KEYS, "value")
        .groupBy(*_SERIES_KEYS)
        .agg(F.max("total").alias("training_values"), median("value").alias("center"))
        .filter(col("training_values") >= min_values)
    )
    center, spread = col("center"), col("spread")
    deviations = join_summary(counts, medians, _SERIES_KEYS, "inner").withColumn(
        "distance", F.abs(col("value") - center)
    )
    return (
        rank_counts(
            deviations, _SERIES_KEYS, "distance", identity=[*_SERIES_KEYS, "value"]
        )
        .groupBy(*_SERIES_KEYS, "training_values", "center")
        .agg((MAD_TO_STDDEV * median("distance")).alias("spread"))
        .withColumns(
            {
                "lower_limit": center - spreads * spread,
                "upper_limit": center + spreads * spread,
            }
        )
    )


def count_breaches(limits: DataFrame, readings: DataFrame) -> DataFrame:
    """Add counts to ``limits`` of the finite values in ``readings`` that were scored and that breached each limit."""
    breaches = (
        join_summary(_unpivot_device_measures(readings), limits, _SERIES_KEYS, "inner")
        .groupBy(*_SERIES_KEYS)
        .agg(
            count("*").alias("scored_values"),
            count_if(col("value") < col("lower_limit")).alias("below_limit"),
            count_if(col("value") > col("upper_limit")).alias("above_limit"),
        )
    )
    return limits.join(breaches, _SERIES_KEYS, "left").fillna(
        0, ["scored_values", "below_limit", "above_limit"]
    )


def fit_joint_normals(
    stored: DataFrame, min_rows: int = MIN_TRAINING_VALUES
) -> DataFrame:
    """Fit a bivariate normal to each device's temperature and humidity, skipping constant or collinear devices."""
    temperature, humidity = CALIBRATED
    return (
        stored.filter(
            col("device_id").isNotNull()
            & is_plausible_temperature()
            & is_plausible_humidity()
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("training_rows"),
            avg(temperature).alias("mean_temp"),
            avg(humidity).alias("mean_humid"),
            stddev_samp(temperature).alias("stddev_temp"),
            stddev_samp(humidity).alias("stddev_humid"),
            covar_samp(temperature, humidity).alias("covariance"),
        )
        .withColumn(
            "correlation",
            try_divide("covariance", col("stddev_temp") * col("stddev_humid")),
        )
        .filter(col("training_rows") >= min_rows)
        .filter(
            (least("stddev_temp", "stddev_humid") > 0.001)
            & (F.abs("correlation") < 0.9999)
        )
    )


def score_mahalanobis(
    readings: DataFrame, distributions: DataFrame, limit: float = JOINT_SCORE_LIMIT
) -> DataFrame:
    """Add each reading's squared Mahalanobis distance from its device's distribution and flag those over ``limit``."""
    temp_z = (finite_or_null("calibrated_temperature") - col("mean_temp")) / col(
        "stddev_temp"
    )
    humidity_z = (finite_or_null("calibrated_humidity") - col("mean_humid")) / col(
        "stddev_humid"
    )
    correlation = col("correlation")
    # Written as a sum of squares to avoid catastrophic cancellation on large values.
    score = F.pow(temp_z - correlation * humidity_z, 2) / (
        1 - correlation * correlation
    ) + F.pow(humidity_z, 2)
    scored = join_summary(readings, distributions, ["device_id"]).withColumn(
        "score", score
    )
    return scored.withColumn("is_outlier", is_true(col("score") > limit)).drop(
        *distributions.columns[1:]
    )


def _unpivot_device_measures(readings: DataFrame) -> DataFrame:
    return unpivot_measures(
        readings.filter(col("device_id").isNotNull()), ["device_id"]
    )
