import random
from datetime import datetime, timedelta

import pytest

from dewline.operators.series import (
    level_shift_alarms,
    smooth_temperatures,
    trailing_means,
)
from tests.helpers import at, row_multiset, create_df, values

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def create_stored_df(spark, readings):
    rows = [("a", event_ts, temperature, None) for event_ts, temperature in readings]
    schema = "device_id string, event_ts timestamp_ntz, calibrated_temperature double, calibrated_humidity double"
    return create_df(spark, schema, rows)


def test_trailing_week_includes_both_bounds_and_is_unaffected_by_expired_outlier(spark):
    start, end = at(2, 2), at(9, 2)
    readings = [
        (start, 1e300),
        (start + MICROSECOND, 0.1),
        (end, 0.2),
        (end + MICROSECOND, 0.3),
    ]
    means_df = trailing_means(create_stored_df(spark, readings))
    assert values(means_df, "window_rows", "event_ts") == [1, 2, 3, 3]
    assert values(means_df, "mean_7d_temp", "event_ts") == pytest.approx(
        [1e300, 5e299, 1e300 / 3, 0.2], rel=1e-14
    )


@pytest.mark.parametrize("half_life", [0.1, 6.0, 2000.0])
def test_exponential_smoothing_matches_recurrence_over_long_time_range(
    spark, half_life
):
    rng = random.Random(7)
    event_ts = datetime(1969, 12, 1)
    readings = []
    expected = []
    for _ in range(3000):
        gap_hours = rng.choices([1, 5, 40, 3000, 50_000], [900, 80, 15, 4, 1])[0]
        event_ts = event_ts + gap_hours * HOUR
        temperature = rng.uniform(-60, 80)
        weight = 0.5 ** (gap_hours / half_life)
        expected.append(
            weight * expected[-1] + (1 - weight) * temperature
            if expected
            else temperature
        )
        readings.append((event_ts, temperature))
    smoothed = values(
        smooth_temperatures(create_stored_df(spark, readings), half_life),
        "smoothed_temp",
        "hour_start",
    )
    assert smoothed == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("hours_per_pass", [1, 2, 100])
def test_alarm_resets_both_cumulative_sums_regardless_of_hours_per_pass(
    spark, hours_per_pass
):
    deltas = [5, 5, 5, 5, -12, 0, 11]
    readings = [(at(8, hour), 20.0) for hour in range(7)] + [
        (at(9, h), 20.0 + delta) for h, delta in enumerate(deltas)
    ]
    assert row_multiset(
        level_shift_alarms(
            create_stored_df(spark, readings), hours_per_pass=hours_per_pass
        )
    ) == row_multiset(
        [("a", at(9, 2), 1, "up", 12.0), ("a", at(9, 4), 2, "down", 11.0)]
    )
