"""Predict the probability that a device is flagged in the next hour, using logistic regression on its history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    pmod,
    tanh,
    when,
)

from dewline.functions.readings import (
    has_key,
    is_plausible_humidity,
    is_plausible_temperature,
)
from dewline.functions.times import from_epoch_hour, to_epoch_hour
from dewline.rules import DEFAULT_RULES, Rules

FEATURES = [
    "flagged_last_hour",
    "ended_flagged",
    "share_flagged_last_hour",
    "flagged_hour_before",
    "flagged_yesterday",
    "share_of_hours_flagged",
    "beyond_limit",
    "near_limit",
    "expected_beyond_limit",
    "expected_near_limit",
]

# Sigmoid widths, in degrees or humidity points, for being at a threshold and near one, respectively.
_SHARP, _BROAD = 0.7, 3.0
_MEASURES = ("temp", "humid")


def build_hourly_examples(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per device and hour following an hour with readings. ``FEATURES`` use earlier hours only.

    ``was_anomalous`` is the label. It is null for hours without readings, such as the upcoming hour.
    """
    flag = coalesce(col("anomaly_flag").cast("double"), lit(0.0))
    values = {
        "temp": when(is_plausible_temperature(), col("calibrated_temperature")),
        "humid": when(is_plausible_humidity(), col("calibrated_humidity")),
    }
    hourly = (
        readings.filter(has_key())
        .groupBy("device_id", to_epoch_hour("event_ts").alias("hour"))
        .agg(
            F.max(flag).alias("flagged"),
            avg(flag).alias("share_flagged"),
            F.max("event_ts")
            .eqNullSafe(F.max(when(flag > 0, col("event_ts"))))
            .cast("double")
            .alias("ended"),
            *[avg(value).alias(name) for name, value in values.items()],
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("hour")
    next_hour = device_window.rangeBetween(1, 1)
    next_hour_yesterday = device_window.rangeBetween(-23, -23)
    prior_days_window = (
        Window.partitionBy("device_id", pmod("hour", 24))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Estimate the next value from the average change at the same hour on previous days.
    with_deltas = hourly.withColumns(
        {f"{m}_step": F.max(m).over(next_hour) - col(m) for m in _MEASURES}
    )
    expected = [
        col(m) + coalesce(avg(f"{m}_step").over(prior_days_window), lit(0.0))
        for m in _MEASURES
    ]
    with_margins = with_deltas.withColumns(
        {
            "margin": _threshold_margin(col("temp"), col("humid"), rules),
            "expected_margin": _threshold_margin(*expected, rules),
        }
    )
    features = {
        "flagged_last_hour": col("flagged"),
        "ended_flagged": col("ended"),
        "share_flagged_last_hour": col("share_flagged"),
        "flagged_hour_before": lag("flagged", default=0.0).over(device_window),
        "flagged_yesterday": coalesce(
            F.max("flagged").over(next_hour_yesterday), lit(0.0)
        ),
        "share_of_hours_flagged": avg("flagged").over(device_window),
        "beyond_limit": _threshold_proximity("margin", _SHARP),
        "near_limit": _threshold_proximity("margin", _BROAD),
        "expected_beyond_limit": _threshold_proximity("expected_margin", _SHARP),
        "expected_near_limit": _threshold_proximity("expected_margin", _BROAD),
    }
    return with_margins.select(
        "device_id",
        from_epoch_hour(col("hour") + 1).alias("hour_start"),
        (F.max("flagged").over(next_hour) > 0).alias("was_anomalous"),
        *[features[name].alias(name) for name in FEATURES],
    )


def fit_early_warning(examples: DataFrame) -> PipelineModel:
    """Fit the model on the labelled rows from :func:`build_hourly_examples`."""
    labelled = examples.select(
        *FEATURES, col("was_anomalous").cast("double").alias("label")
    ).dropna()
    # Add one all-zero example per class, as in Laplace smoothing, so the fit is defined even when the history is
    # empty or has no positive labels.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0).alias(name) for name in FEATURES],
        col("id").cast("double").alias("label"),
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=40, tol=1e-4, probabilityCol="chances"
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]
    ).fit(labelled.unionByName(prior))


def predict_anomaly_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict the ``probability`` of an anomaly flag for each row in ``examples``."""
    probability = vector_to_array(col("chances"))[1].alias("probability")
    return model.transform(examples).select(
        "device_id", "hour_start", "was_anomalous", probability
    )


def _threshold_margin(temperature: Column, humidity: Column, rules: Rules) -> Column:
    """Return the largest signed distance past any threshold; negative when the values are within all thresholds."""
    return greatest(
        temperature - rules.hot, rules.cold - temperature, rules.dry - humidity
    )


def _threshold_proximity(margin_col: str, width: float) -> Column:
    return coalesce((1 + tanh(col(margin_col) / (2 * width))) / 2, lit(0.0))
