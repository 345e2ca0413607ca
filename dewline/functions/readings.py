"""Row-level expressions for sensor readings: calibration, key validation and threshold checks."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col

from dewline.functions.columns import ColumnOrName, column, is_true
from dewline.functions.numbers import nan_to_null
from dewline.rules import PLAUSIBLE_HUMIDITY, PLAUSIBLE_TEMPERATURE, Rules

_TEMPERATURE = "calibrated_temperature"
_HUMIDITY = "calibrated_humidity"


def calibrated(
    raw: ColumnOrName,
    scale: ColumnOrName = "cal_scale",
    offset: ColumnOrName = "cal_offset",
) -> Column:
    """Return ``raw * scale + offset`` without rounding, or null if any input is missing."""
    return nan_to_null(column(raw) * column(scale) + column(offset))


def has_key() -> Column:
    """Check that both key columns, ``device_id`` and ``event_ts``, are non-null."""
    return col("device_id").isNotNull() & col("event_ts").isNotNull()


def is_hot(rules: Rules, temperature: ColumnOrName = _TEMPERATURE) -> Column:
    """Check whether the temperature is above the hot threshold.

    The upper bound excludes NaN and, unlike ``isnan``, supports predicate pushdown.
    """
    temperature = column(temperature)
    return (temperature > rules.hot) & (temperature <= math.inf)


def is_cold(rules: Rules, temperature: ColumnOrName = _TEMPERATURE) -> Column:
    """Check whether the temperature is below the cold threshold."""
    return column(temperature) < rules.cold


def is_dry(rules: Rules, humidity: ColumnOrName = _HUMIDITY) -> Column:
    """Check whether the humidity is below the dry threshold. There is no upper humidity threshold."""
    return column(humidity) < rules.dry


def is_anomalous(
    rules: Rules,
    temperature: ColumnOrName = _TEMPERATURE,
    humidity: ColumnOrName = _HUMIDITY,
) -> Column:
    """Check whether the reading is hot, cold or dry. Never null: missing values are not flagged."""
    return is_true(
        is_hot(rules, temperature)
        | is_cold(rules, temperature)
        | is_dry(rules, humidity)
    )


def is_plausible_temperature(temperature: ColumnOrName = _TEMPERATURE) -> Column:
    """Check whether the temperature is within the plausible range for a working sensor."""
    return column(temperature).between(*PLAUSIBLE_TEMPERATURE)


def is_plausible_humidity(humidity: ColumnOrName = _HUMIDITY) -> Column:
    """Check whether the humidity is within the plausible range for a working sensor."""
    return column(humidity).between(*PLAUSIBLE_HUMIDITY)
