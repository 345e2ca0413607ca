"""Compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from dewline.operators import sketches
from dewline.queries import estimates
from dewline.schemas import READING
from dewline.sources.archive import read_table
from tests.helpers import row_multiset


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def collect_groups(spark, data_dir, table_name: str, key_fn) -> dict:
    groups = defaultdict(list)
    for row in read_table(spark, data_dir, table_name).collect():
        groups[key_fn(row)].append(row)
    return groups


def partitions(spark, data_dir) -> dict:
    return collect_groups(
        spark,
        data_dir,
        "stored_telemetry",
        lambda row: (row.event_date, row.device_type),
    )


def group_readings_by_day(spark, data_dir) -> dict:
    return collect_groups(
        spark, data_dir, "telemetry_raw", lambda row: row.batch_hour.date()
    )


def devices(rows) -> int:
    return len({row.device_id for row in rows} - {None})


def test_active_devices(spark, data_dir):
    groups = partitions(spark, data_dir)
    for result in estimates.approx_active_devices(spark, data_dir).collect():
        rows = groups.pop((result.event_date, result.device_type))
        assert result.readings == len(rows)
        assert is_within_tolerance(result.active_devices, devices(rows))
        assert is_within_tolerance(
            result.anomalous_devices, devices(row for row in rows if row.anomaly_flag)
        )
    assert not groups


def test_weekly_devices(spark, data_dir):
    groups = group_readings_by_day(spark, data_dir)
    results = estimates.approx_weekly_devices(spark, data_dir).collect()
    assert {result.batch_date: result.readings for result in results} == {
        d: len(rows) for d, rows in groups.items()
    }
    for result in results:
        for estimate, window_days in (
            (result.devices_day, 1),
            (result.devices_week, 7),
            (result.devices_to_date, 9999),
        ):
            window_dates = [
                day
                for day in groups
                if timedelta(0) <= result.batch_date - day < timedelta(window_days)
            ]
            assert is_within_tolerance(
                estimate, devices(row for day in window_dates for row in groups[day])
            )


def test_measure_quantiles(spark, data_dir):
    series = {}
    for key, rows in partitions(spark, data_dir).items():
        for measure in ("temperature", "humidity"):
            values = [row[f"calibrated_{measure}"] for row in rows]
            if finite_values := sorted(
                value for value in values if value is not None and math.isfinite(value)
            ):
                series[*key, measure] = finite_values
    for result in estimates.approx_measure_quantiles(spark, data_dir).collect():
        finite_values = series.pop(
            (result.event_date, result.device_type, result.measure)
        )
        assert result.value_count == len(finite_values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(finite_values, result[name]) + 1
            max_rank = bisect_right(finite_values, result[name])
            tolerance = 0.001 * len(finite_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(finite_values)
                <= max_rank + tolerance
            )
    assert not series


def test_heavy_hitter_devices(spark, data_dir):
    heavy_hitters = estimates.approx_chatty_devices(spark, data_dir).collect()
    results = {(row.batch_date, row.device_id): row for row in heavy_hitters}
    for day, rows in group_readings_by_day(spark, data_dir).items():
        counts = Counter(row.device_id for row in rows if row.device_id is not None)
        for device, count in counts.items():
            if result := results.pop((day, device), None):
                assert (
                    result.day_readings == counts.total()
                    and count >= 0.01 * counts.total()
                )
                assert abs(result.estimated_readings - count) <= 0.005 * counts.total()
            else:
                assert count < 0.02 * counts.total()
    assert not results


def test_column_profile(spark, data_dir):
    groups = group_readings_by_day(spark, data_dir)
    results = estimates.approx_column_profile(spark, data_dir).collect()
    assert len(results) == len(groups) * len(READING)
    for result in results:
        values = [row[result.column_name] for row in groups[result.batch_date]]
        non_missing_values = [
            value for value in values if value is not None and value == value
        ]
        assert (result.row_count, result.missing_count) == (
            len(values),
            len(values) - len(non_missing_values),
        )
        assert is_within_tolerance(
            result.distinct_estimate, len(set(non_missing_values))
        )


def test_estimates_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    readings_df = spark.range(400_000).select(
        when(row_id < 8_000, "chatty")
        .otherwise(row_id.cast("string"))
        .alias("device_id"),
        lit("2025-03-09 02:00:00").cast("timestamp_ntz").alias("batch_hour"),
        lit(None).cast("date").alias("event_date"),
        lit("soil").alias("device_type"),
        (row_id >= 300_000).alias("anomaly_flag"),
    )
    baseline, with_duplicates = (
        sketches.active_devices(df).first()
        for df in (readings_df, readings_df.union(readings_df).repartition(3))
    )
    assert is_within_tolerance(
        baseline.active_devices, 392_001
    ) and is_within_tolerance(baseline.anomalous_devices, 100_000)
    assert baseline[3:] == with_duplicates[3:]
    sketches_df = sketches.daily_device_sketches(readings_df)
    assert len(sketches_df.first().devices) < 17_000
    assert is_within_tolerance(
        sketches.device_counts(sketches_df).first().devices_week, 392_001
    )
    heavy_hitters_df = sketches.find_heavy_hitter_devices(readings_df)
    assert (
        row_multiset(heavy_hitters_df, "device_id") == row_multiset([("chatty",)])
        and abs(heavy_hitters_df.first().estimated_readings - 8_000) <= 2_000
    )
