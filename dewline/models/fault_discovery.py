"""Unsupervised sensor fault detection that ranks device-days by fault score.

Each device-day is described by a few features, called *symptoms*. Weather affects many devices at once and changes
humidity along with temperature, so symptoms are measured against the device's other days and against the fleet on
the same day. Each symptom's baseline is then estimated across the fleet using robust statistics, and a device-day is
scored by the symptom furthest above its baseline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    hour,
    inline,
    lead,
    least,
    lit,
    nullifzero,
    percentile_approx,
    regr_count,
    regr_r2,
    regr_slope,
    sequence,
    signum,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from dewline.functions.columns import is_true
from dewline.functions.numbers import finite_or_null, nan_to_null
from dewline.functions.readings import is_plausible_humidity, is_plausible_temperature
from dewline.functions.times import to_epoch_hour
from dewline.operators.calibration import calibrate_with_latest_config
from dewline.operators.event_times import with_parsed_time
from dewline.operators.sequences import Sequences
from dewline.schemas import CALIBRATED
from dewline.scratch import materialize_lookup, materialize

# Minimum spread for each symptom. A floor is needed because most days show no symptoms, so the estimated spread
# can be zero.
SYMPTOMS = {
    "stuck": 0.02,  # fraction of hours with unchanged temperature or humidity, whichever is higher
    "spikes": 3.0,  # degrees a reading deviates from its neighbors, in excess of the device's median daily spike
    "level_shift": 0.75,  # degrees from the device's median that neither the fleet nor humidity explains
    "drift": 0.06,  # degrees per day of steady drift relative to the fleet
    "implausible_values": 0.02,  # fraction of readings outside the plausible range
    "missing_values": 0.04,  # fraction of readings with a missing measure
    "bad_clock": 0.04,  # fraction of readings whose timestamp is invalid or far from the batch hour
    "dropout": 0.12,  # fraction of the device's usual reading volume that is missing
}
SUSPECT_SCORE = 5.0

# Maximum hours an event time may lag or lead its batch hour before it counts as a clock error.
_MAX_LAG_HOURS, _MAX_LEAD_HOURS = 30 * 24, 1
# A scale outside this range is a config error and would make a healthy sensor's variation look like spikes.
_VALID_SCALE_RANGE = (0.5, 2.0)
# Length of the trailing window for the drift fit, and the minimum number of days in it that must have readings.
_DRIFT_DAYS, _MIN_DRIFT_DAYS = 14, 7
# In fog and rain, a healthy sensor stays at this humidity for hours.
_SATURATION_LEVEL = 100.0
# Pseudocount added to denominators so that one bad reading out of four does not count as a fault.
_SHARE_PRIOR = 12
# The 90th percentile of a normal distribution, in standard deviations.
_NORMAL_P90 = 1.2816


def device_day_symptoms(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Return ``device_type`` and ``SYMPTOMS`` for each device and date between its first and last readings."""
    daily = _fill_missing_days(
        materialize(_aggregate_device_days(_aggregate_device_hours(readings, config)))
    )
    device_window = Window.partitionBy("device_id")
    device_deviations = daily.withColumns(
        {
            "warmer": col("temp") - F.median("temp").over(device_window),
            "wetter": col("humid") - F.median("humid").over(device_window),
            "volume": col("readings")
            / F.median(nullifzero("readings")).over(device_window),
            "spikes": greatest(
                col("spike") - F.median("spike").over(device_window), lit(0.0)
            ),
        }
    )
    fleet_medians = device_deviations.groupBy("event_date").agg(
        *[
            percentile_approx(name, 0.5).alias(f"fleet_{name}")
            for name in ("warmer", "wetter", "volume")
        ]
    )
    temp_delta, humidity_delta = (
        col(name) - col(f"fleet_{name}") for name in ("warmer", "wetter")
    )
    coverage = least(try_divide("volume", "fleet_volume"), lit(1.0))
    # Real warming lowers humidity by at least one point per degree. A partial day may have only nighttime readings.
    explained = greatest(-signum(temp_delta) * humidity_delta, lit(0.0))
    residual = signum(temp_delta) * greatest(F.abs(temp_delta) - explained, lit(0.0))
    epoch_day = unix_date("event_date")
    drift_window = device_window.orderBy(epoch_day).rangeBetween(1 - _DRIFT_DAYS, 0)
    days_fitted, slope, r_squared = (
        statistic(when(col("volume") >= 0.5, residual), epoch_day).over(drift_window)
        for statistic in (regr_count, regr_slope, regr_r2)
    )
    symptoms = {
        "level_shift": coalesce(F.abs(residual) * least("volume", lit(1.0)), lit(0.0)),
        "drift": when(
            days_fitted >= _MIN_DRIFT_DAYS, F.abs(slope) * r_squared
        ).otherwise(0.0),
        "dropout": (1 - coverage) * least("fleet_volume", lit(1.0)),
    }
    return (
        device_deviations.join(materialize_lookup(fleet_medians), "event_date")
        .withColumns(symptoms)
        .select("device_id", "event_date", "device_type", "readings", *SYMPTOMS)
    )


def fit_symptom_baselines(symptoms: DataFrame) -> DataFrame:
    """Estimate the ``typical`` value and ``spread`` of each ``symptom``, robust to faults on up to 10% of days."""
    baselines = []
    for name, min_spread in SYMPTOMS.items():
        quantiles = percentile_approx(name, [0.5, 0.9])
        spread = greatest((quantiles[1] - quantiles[0]) / _NORMAL_P90, lit(min_spread))
        median = coalesce(quantiles[0], lit(0.0))
        baselines.append(
            struct(
                lit(name).alias("symptom"),
                median.alias("typical"),
                spread.alias("spread"),
            )
        )
    return symptoms.agg(array(*baselines).alias("learned")).select(inline("learned"))


def rank_faults(
    symptoms: DataFrame, baselines: DataFrame, suspect_score: float = SUSPECT_SCORE
) -> DataFrame:
    """Rank device-days by their highest robust z-score, descending, and label suspects with a ``likely_fault``."""
    # Round the scores so that floating-point error cannot change the ranking between runs.
    top_symptom = greatest(
        *[
            struct(
                F.round((col(name) - median) / spread, 6).alias("score"),
                lit(name).alias("symptom"),
            )
            for name, median, spread in baselines.collect()
        ]
    )
    scored = symptoms.withColumn("worst", top_symptom).withColumn(
        "mildness", -col("worst.score")
    )
    day_keys = ["device_id", "event_date"]
    ranked = Sequences(
        scored, [], ["mildness", *day_keys], identity=day_keys
    ).with_sums(so_far={"fault_rank": lit(1)})
    is_suspect = col("worst.score") >= suspect_score
    return ranked.select(
        "fault_rank",
        *day_keys,
        "device_type",
        col("worst.score").alias("fault_score"),
        is_suspect.alias("is_suspect"),
        when(is_suspect, col("worst.symptom")).alias("likely_fault"),
        "readings",
        *SYMPTOMS,
    )


def _aggregate_device_hours(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Aggregate by device and hour, using raw values if there is no valid config and the batch hour on clock errors."""
    df = calibrate_with_latest_config(
        with_parsed_time(readings.filter(col("device_id").isNotNull())), config
    )
    has_valid_scale = col("cal_scale").between(*_VALID_SCALE_RANGE)
    df = df.withColumns(
        {name: when(has_valid_scale, finite_or_null(name)) for name in CALIBRATED}
    )
    lag = to_epoch_hour("batch_hour") - to_epoch_hour("event_ts")
    df = df.withColumn(
        "clock_ok", is_true(lag.between(-_MAX_LEAD_HOURS, _MAX_LAG_HOURS))
    )
    clock_ok = col("clock_ok")
    effective_ts = when(clock_ok, col("event_ts")).otherwise(col("batch_hour"))
    raw_temp = nan_to_null("temperature")
    raw_humid = nan_to_null("humidity")
    temp = when(
        clock_ok & is_plausible_temperature(raw_temp),
        coalesce("calibrated_temperature", raw_temp),
    )
    humid = when(
        clock_ok & is_plausible_humidity(raw_humid),
        coalesce("calibrated_humidity", raw_humid),
    )
    hour_keys = [
        to_date(effective_ts).alias("event_date"),
        hour(effective_ts).alias("hour"),
    ]
    return df.groupBy("device_id", "device_type", *hour_keys).agg(
        F.count("*").alias("readings"),
        count_if(~clock_ok).alias("bad_clock"),
        count_if(raw_temp.isNull() | raw_humid.isNull()).alias("missing_values"),
        count_if(
            ~is_plausible_temperature(raw_temp) | ~is_plausible_humidity(raw_humid)
        ).alias("implausible_values"),
        F.min(temp).alias("low"),
        F.max(temp).alias("high"),
        avg(temp).alias("temp"),
        avg(humid).alias("humid"),
        F.min(when(raw_humid < _SATURATION_LEVEL, humid)).alias("driest"),
        F.max(humid).alias("wettest"),
    )


def _aggregate_device_days(hourly: DataFrame) -> DataFrame:
    day_keys = ["device_id", "event_date", "device_type"]
    day_window = Window.partitionBy(*day_keys).orderBy("hour")
    prev_temp = F.lag("temp").over(day_window)
    next_temp = lead("temp").over(day_window)
    low, high = col("low"), col("high")
    # Both neighboring hours are needed to distinguish a spike from a steep trend, such as morning warming.
    has_neighbors = prev_temp.isNotNull() & next_temp.isNotNull()
    peak = greatest(
        high - greatest(prev_temp, next_temp), least(prev_temp, next_temp) - low
    )

    def is_stuck(min_col: Column, max_col: Column) -> Column:
        return (
            (min_col == max_col)
            & (min_col == F.lag(min_col).over(day_window))
            & (max_col == F.lag(max_col).over(day_window))
        )

    hourly_features = hourly.withColumns(
        {
            "frozen_temp": is_stuck(low, high),
            "frozen_humid": is_stuck(col("driest"), col("wettest")),
            "spike": greatest(when(has_neighbors, peak), high - low, lit(0.0)),
        }
    )

    def smoothed_ratio(count: Column, total: Column) -> Column:
        return count / (total + _SHARE_PRIOR)

    count_cols = ("bad_clock", "missing_values", "implausible_values")
    return hourly_features.groupBy(*day_keys).agg(
        F.sum("readings").alias("readings"),
        avg("temp").alias("temp"),
        avg("humid").alias("humid"),
        F.max("spike").alias("spike"),
        greatest(
            *[
                smoothed_ratio(count_if(f"frozen_{name}"), F.count(name))
                for name in ("temp", "humid")
            ]
        ).alias("stuck"),
        *[
            smoothed_ratio(F.sum(name), F.sum("readings")).alias(name)
            for name in count_cols
        ],
    )


def _fill_missing_days(daily: DataFrame) -> DataFrame:
    """Fill gaps in each device's dates with rows that have zero readings."""
    day = col("event_date")
    with_next_date = daily.withColumn(
        "resumed", lead(day).over(Window.partitionBy("device_id").orderBy(day))
    )
    missing_dates = explode(sequence(date_add(day, 1), date_sub("resumed", 1))).alias(
        "event_date"
    )
    gap_rows = with_next_date.filter(date_diff("resumed", day) > 1).select(
        "device_id", "device_type", missing_dates
    )
    fill_values = dict.fromkeys(["readings", *SYMPTOMS.keys() & set(daily.columns)], 0)
    return daily.unionByName(gap_rows, allowMissingColumns=True).fillna(fill_values)
