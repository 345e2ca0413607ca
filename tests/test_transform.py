import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from dewline.operators.calibration import join_config
from dewline.operators.transform import transform_readings
from dewline.rules import Rules
from dewline.schemas import TRANSFORMED
from tests.helpers import NOW, at, row_multiset, create_df, values

READINGS_SCHEMA = "reading_id long, batch_hour timestamp_ntz, device_id string, event_ts string, temperature double, humidity double"
CONFIG_SCHEMA = "line_id long, device_id string, cal_scale double, cal_offset double"


def transform(spark, readings, config=(("a", 1.0, 0.0),), **options):
    """Transform ``(device_id, event_ts, temperature, humidity)`` rows, each in the batch for its event hour."""
    rows = [
        (
            reading_id,
            (event_ts or at(1)).replace(minute=0),
            device_id,
            event_ts and str(event_ts),
            temperature,
            humidity,
        )
        for reading_id, (device_id, event_ts, temperature, humidity) in enumerate(
            readings
        )
    ]
    config_df = create_df(
        spark,
        CONFIG_SCHEMA,
        [(line_id, *config_row) for line_id, config_row in enumerate(config)],
    )
    return transform_readings(
        create_df(spark, READINGS_SCHEMA, rows), config_df, NOW, **options
    )


def test_temperature_and_humidity_use_same_calibration_coefficients(spark):
    row = transform(spark, [("a", at(9, 2), 40.0, 30.0)], [("a", 1.2, 0.54)]).first()
    assert (row.calibrated_temperature, row.calibrated_humidity) == pytest.approx(
        (48.54, 36.54)
    )
    assert (row.anomaly_flag, row.ingestion_ts, row.event_date, row.event_hour) == (
        True,
        NOW,
        at(9).date(),
        2,
    )


def test_anomaly_thresholds_are_exclusive_and_missing_values_are_not_flagged(spark):
    normal = [(45.0, 10.0), (-5.0, 50.0), (20.0, 150.0), (math.nan, 50.0), (None, None)]
    anomalous = [
        (45.01, 50.0),
        (-5.01, 50.0),
        (20.0, 9.99),
        (None, 5.0),
        (math.inf, 50.0),
    ]
    result = transform(
        spark, [("a", at(1), *measures) for measures in normal + anomalous]
    )
    assert values(result, "anomaly_flag", "reading_id") == [False] * len(normal) + [
        True
    ] * len(anomalous)


def test_rules_are_configurable(spark):
    readings = [("a", at(1, 0, minute), float(minute), 50.0) for minute in (10, 20, 30)]
    result = transform(spark, readings, rules=Rules(hot=25, cold=15, rolling_rows=2))
    assert values(result, "anomaly_flag", "reading_id") == [True, False, True]
    assert values(result, "rolling_7d_temp", "reading_id") == [10, 15, 25]
    with pytest.raises(ValueError):
        Rules(hot=0, cold=1)


def test_config_join_keeps_unmatched_devices_and_fans_out_on_duplicate_keys(spark):
    readings = [
        (device_id, at(1), 10.0, 50.0) for device_id in ("unknown", "twice", None)
    ]
    result = transform(
        spark, readings, [("twice", 1.0, 0.0), ("twice", 2.0, 0.0), (None, 1.0, 0.0)]
    )
    expected = [("unknown", None), ("twice", 10.0), ("twice", 20.0), (None, None)]
    assert row_multiset(result, "device_id", "calibrated_temperature") == row_multiset(
        expected
    )


def test_hourly_means_aggregate_across_dates_only_within_scope(spark):
    readings = [
        ("a", at(1, 1), 10.0, 50.0),
        ("a", at(2, 1), 30.0, 50.0),
        ("a", at(2, 2), 50.0, 50.0),
    ]
    unscoped_df = transform(spark, readings, scope=())
    per_batch_df = transform(spark, readings)
    assert values(unscoped_df, "hour_avg_temp", "reading_id") == [20, 20, 50]
    assert values(unscoped_df, "day_avg_temp", "reading_id") == [10, 40, 40]
    for mean_column in ("hour_avg_temp", "day_avg_temp", "rolling_7d_temp"):
        assert values(per_batch_df, mean_column, "reading_id") == [10, 30, 50]


def test_rolling_mean_window_is_row_based_not_time_based(spark):
    readings = [
        ("a", at(1) + timedelta(days=30 * i), float(i), 50.0) for i in range(1, 10)
    ]
    rolling_means = values(
        transform(spark, readings, scope=()), "rolling_7d_temp", "reading_id"
    )
    assert rolling_means == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6]


def test_rolling_mean_ignores_null_and_infinite_values_and_sorts_null_timestamps_last(
    spark,
):
    temperatures = [None, 2.0, math.inf, 4.0]
    result = transform(
        spark,
        [("a", None, 9.0, 50.0)]
        + [("a", at(1), value, 50.0) for value in temperatures],
    )
    assert values(result, "rolling_7d_temp", "reading_id") == [5, None, 2, 2, 3]
    assert values(result, "day_avg_temp", "reading_id") == [None] + [math.inf] * 4


def test_extra_columns_are_appended_after_standard_columns(spark):
    readings = create_df(
        spark, READINGS_SCHEMA, [(1, at(1), "a", str(at(1)), 1.0, 2.0)]
    ).withColumn("signal.db", lit(math.nan))
    result = transform_readings(readings, create_df(spark, CONFIG_SCHEMA, []), NOW)
    assert result.columns[-2:] == [TRANSFORMED.names[-1], "signal.db"]
    assert result.first()["signal.db"] is None


def test_integer_join_keys_match_only_their_exact_decimal_string(spark):
    config_df = create_df(
        spark,
        CONFIG_SCHEMA,
        [(1, "7", 1.0, 0.0), (2, "07", 2.0, 0.0), (3, "D7", 3.0, 0.0)],
    )
    assert row_multiset(
        join_config(create_df(spark, "device_id long", [(7,)]), config_df),
        "device_id",
        "line_id",
    ) == row_multiset([("7", 1)])


def test_config_join_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="cal_scale"):
        join_config(
            create_df(spark, "device_id string, cal_scale double", []),
            create_df(spark, CONFIG_SCHEMA, []),
        )
