"""Model tests: accuracy on held-out data, no data leakage, and exact results against reference implementations."""

import math
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, posexplode, when

from dewline.functions.times import time_literal
from dewline.models import (
    baselines,
    climates,
    early_warning,
    fault_discovery,
    forecast,
    imputation,
)
from dewline.queries import analytics_sql, learning
from dewline.schemas import CONFIG_SNAPSHOTS, RAW_READINGS
from dewline.sources.archive import read_table
from dewline.sources.frames import create_local_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, row_multiset, create_df
from tests.odd_tables import write_tables


def reference_clip(values: list[float]) -> tuple:
    remaining, passes = values, 0
    while len(remaining) > 1:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), passes, mean, stddev
        remaining, passes = inliers, passes + 1
    return 1, len(values) - 1, passes, remaining[0], None


@pytest.mark.parametrize("max_array_values", [0, 30, 10_000])
def test_array_and_distributed_sigma_clipping_match_reference(spark, max_array_values):
    rng = random.Random(5)
    series = {
        "single": [3.0],
        "constant": [0.1] * 50,
        "constant but one": [0.1] * 50 + [7.0],
        "ladder": [rng.gauss(20, 1) for _ in range(200)]
        + [1e18, -1e12, 1e6, 1e3, 60.0],
        "repeats": [float(round(rng.gauss(0, 2))) for _ in range(300)] + [40.0] * 3,
    }
    rows = [
        (device, value, math.nan)
        for device, values in series.items()
        for value in [*values, None, math.inf]
    ]
    stored_df = create_df(
        spark,
        "device_id string, calibrated_temperature double, calibrated_humidity double",
        rows,
    )
    results = baselines.clipped_baselines(
        stored_df, max_array_values=max_array_values
    ).collect()
    assert {row.device_id: tuple(row)[2:] for row in results} == {
        device: pytest.approx(reference_clip(values), abs=1e-9)
        for device, values in series.items()
    }


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_climate_clusters_are_compact_and_converged(spark, request, folder):
    devices = learning.cluster_device_climates(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    points = devices[climates.FEATURES].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids, labels = np.unique(devices.cluster_id, return_inverse=True)
    centers = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(5))
    assert distances[np.arange(len(points)), labels].sum() <= 0.4 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_climate_model_is_independent_of_row_order_and_can_be_saved(
    spark, medium_dir, tmp_path
):
    stored_df = read_table(spark, medium_dir, "stored_telemetry")
    features_df = climates.climate_features(stored_df)
    climates.fit_climates(features_df).save(str(tmp_path / "model"))
    refit_model = climates.fit_climates(
        climates.climate_features(stored_df.repartition(5))
    )
    clusters = [
        model.transform(features_df)
        for model in (PipelineModel.load(str(tmp_path / "model")), refit_model)
    ]
    assert row_multiset(clusters[0], "device_id", "cluster_id") == row_multiset(
        clusters[1], "device_id", "cluster_id"
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_device_mean_baseline(spark, request, folder):
    predictions = learning.forecast_hourly_temperature(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    mae = (
        predictions[["forecast_temp", "baseline_temp"]]
        .sub(predictions.actual_temp, axis=0)
        .abs()
        .mean()
    )
    assert len(predictions) >= 100 and mae.forecast_temp <= 0.45 * mae.baseline_temp


def test_forecast_covers_all_holdout_hours_of_known_devices(spark, odd_dir):
    predictions = learning.forecast_hourly_temperature(spark, odd_dir).toArrow()
    expected_sql = f"""
        WITH hourly AS ({analytics_sql.HOURLY_TEMPERATURES})
        SELECT device_id, hour_start, avg_temp AS actual_temp, baseline_temp
        FROM hourly JOIN (SELECT device_id, avg(avg_temp) AS baseline_temp FROM hourly
                          WHERE hour_start < '2025-03-01' GROUP BY device_id) USING (device_id)
        WHERE hour_start >= '2025-03-01'
    """
    assert_same_rows(
        predictions.drop_columns("forecast_temp"), run_sql(expected_sql, odd_dir)
    )
    assert np.isfinite(predictions["forecast_temp"].to_numpy()).all()


def perturb_future_values(df, cutoff: datetime):
    is_past = col("event_ts") < time_literal(cutoff)
    overrides = {
        "calibrated_temperature": 70.0,
        "calibrated_humidity": 1.0,
        "anomaly_flag": True,
    }
    return df.withColumns(
        {
            name: when(is_past, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )


def test_forecast_ignores_data_after_cutoff(spark, small_dir):
    stored_df = read_table(spark, small_dir, "stored_telemetry")
    models = [
        forecast.fit_forecast(df, at(1))
        for df in (stored_df, perturb_future_values(stored_df, at(1)))
    ]
    assert_same_rows(
        *[
            model.select("device_id", posexplode("forecasts")).toArrow()
            for model in models
        ]
    )


def test_early_warning_meets_auc_and_brier_score_thresholds(spark, medium_dir):
    predictions = learning.predict_next_hour_anomaly(spark, medium_dir).toPandas()
    labels = predictions.was_anomalous
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (
        predictions.probability.rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert positives >= 50 and auc >= 0.9
    assert ((predictions.probability - labels) ** 2).mean() <= 0.6 * labels.var(ddof=0)


def test_early_warning_covers_all_hours_with_previous_hour_data(spark, odd_dir):
    predictions = learning.predict_next_hour_anomaly(spark, odd_dir).toArrow()
    expected_sql = """
        WITH hourly AS (
            SELECT device_id, date_trunc('hour', event_ts) AS hour_start, bool_or(anomaly_flag) AS was_anomalous
            FROM stored_telemetry GROUP BY ALL)
        SELECT h.* FROM hourly h JOIN hourly p
            ON p.device_id = h.device_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
        WHERE h.hour_start >= '2025-02-28'
    """
    assert_same_rows(
        predictions.drop_columns("probability"), run_sql(expected_sql, odd_dir)
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_hourly_features_do_not_leak_future_data(spark, small_dir):
    stored_df = read_table(spark, small_dir, "stored_telemetry")
    cutoff = datetime(2025, 2, 26, 14)
    examples = [
        early_warning.build_hourly_examples(df)
        for df in (stored_df, perturb_future_values(stored_df, cutoff))
    ]
    features = [
        df.where(col("hour_start") <= time_literal(cutoff)).drop("was_anomalous")
        for df in examples
    ]
    assert_same_rows(features[0].toArrow(), features[1].toArrow())


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_humidity_imputation_beats_device_mean_baseline(spark, request, folder):
    imputed = learning.impute_humidity(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    mae = (
        imputed[["estimated_humidity", "baseline_humidity"]]
        .sub(imputed.measured_humidity, axis=0)
        .abs()
        .mean()
    )
    assert (
        imputed.measured_humidity.count() >= 100
        and mae.estimated_humidity <= 0.45 * mae.baseline_humidity
    )


def test_humidity_imputation_covers_all_plausible_readings_of_known_devices(
    spark, odd_dir
):
    imputed = learning.impute_humidity(spark, odd_dir).toArrow()
    expected_sql = """
        SELECT row_id, device_id,
               CASE WHEN calibrated_humidity BETWEEN 0 AND 100 THEN calibrated_humidity END AS measured_humidity,
               baseline_humidity
        FROM staged_batches JOIN (
            SELECT device_id, avg(calibrated_humidity) AS baseline_humidity FROM stored_telemetry
            WHERE event_ts < '2025-03-02' AND calibrated_temperature BETWEEN -60 AND 80
              AND calibrated_humidity BETWEEN 0 AND 100
            GROUP BY device_id) USING (device_id)
        WHERE event_ts >= '2025-03-02' AND calibrated_temperature BETWEEN -60 AND 80
    """
    assert_same_rows(
        imputed.drop_columns(["estimated_humidity", "filled_humidity"]),
        run_sql(expected_sql, odd_dir),
    )
    imputed = imputed.to_pandas()
    assert imputed.estimated_humidity.between(0, 100).all()
    assert imputed.filled_humidity.equals(
        imputed.measured_humidity.fillna(imputed.estimated_humidity)
    )


def test_humidity_estimates_are_independent_of_measured_humidity(spark, small_dir):
    model = imputation.fit_humidity_lines(
        read_table(spark, small_dir, "stored_telemetry")
    )
    staged = read_table(spark, small_dir, "staged_batches")
    masked = staged.select(
        "row_id",
        "device_id",
        "calibrated_temperature",
        lit(math.nan).alias("calibrated_humidity"),
    )
    imputed = [imputation.impute_humidity(df, model) for df in (staged, masked)]
    assert row_multiset(imputed[0], "row_id", "estimated_humidity") == row_multiset(
        imputed[1], "row_id", "estimated_humidity"
    )


@pytest.mark.parametrize("devices", [[], ["a"], ["a", "b"]])
def test_models_handle_empty_or_constant_history(spark, tmp_path, devices):
    constant = {
        "calibrated_temperature": 20.1,
        "calibrated_humidity": 50.3,
        "anomaly_flag": False,
    }
    timestamps = [datetime(2025, 2, 27) + timedelta(hours=hour) for hour in range(50)]
    stored_rows = [
        {"device_id": device, "event_ts": ts, **constant}
        for device in devices
        for ts in timestamps
    ]
    staged_rows = [
        {
            "row_id": 1,
            "device_id": "a",
            "event_ts": at(5),
            "calibrated_temperature": 25.0,
        }
    ]
    data_dir = write_tables(
        tmp_path, stored_telemetry=stored_rows, staged_batches=staged_rows
    )
    assert [
        row.cluster_id
        for row in learning.cluster_device_climates(spark, data_dir).collect()
    ] == [0] * len(devices)
    forecasts = [
        row.forecast_temp
        for row in learning.forecast_hourly_temperature(spark, data_dir).collect()
    ]
    assert forecasts == pytest.approx([20.1] * 2 * len(devices))
    probabilities = [
        row.probability
        for row in learning.predict_next_hour_anomaly(spark, data_dir).collect()
    ]
    assert len(probabilities) == 26 * len(devices) and all(
        0 <= probability < 0.1 for probability in probabilities
    )
    imputed = [
        row.filled_humidity
        for row in learning.impute_humidity(spark, data_dir).collect()
    ]
    assert imputed == pytest.approx([50.3] * len(devices[:1]))


def test_fault_discovery_flags_injected_faults_but_not_weather(spark):
    """Use a synthetic fleet with every fault type, a fleet-wide heat wave and a warm spell on a few devices."""
    rng = random.Random(6)
    one_day_faults = [
        symptom for symptom in fault_discovery.SYMPTOMS if symptom != "drift"
    ]
    injected = {
        (f"d{device_idx}", 3 + device_idx): symptom
        for device_idx, symptom in enumerate(one_day_faults)
    }
    # This device drifts from the first day, but detecting drift requires a week of data.
    injected |= {("d20", day): "drift" for day in range(7, 13)}
    full_dropout = ("d21", 6)
    stuck_humidity = ("d22", 8)
    rows = []
    for device_idx in range(30):
        for day in range(1, 13):
            if (f"d{device_idx}", day) == full_dropout:
                continue
            weather_offset = 9 * (day == 11) + 7 * (day == 2 and device_idx >= 26)
            for hour in range(24):
                temp_offset = weather_offset + 6 * math.sin(hour * math.pi / 12)
                ts = at(day, hour)
                temperature = round(
                    10 + device_idx / 2 + temp_offset + rng.gauss(0, 0.3), 2
                )
                humidity = round(60 - 1.1 * temp_offset + rng.gauss(0, 1), 2)
                temperature += 0.5 * day * (device_idx == 20)
                humidity = (
                    55.0 if (f"d{device_idx}", day) == stuck_humidity else humidity
                )
                match injected.get((f"d{device_idx}", day)):
                    case "stuck":
                        temperature = 10.0
                    case "spikes" if hour == 9:
                        temperature += 30
                    case "level_shift":
                        temperature += 7
                    case "implausible_values" if hour in (3, 9, 15, 21, 22):
                        temperature = -999.0
                    case "missing_values":
                        humidity = math.nan
                    case "bad_clock" if hour not in (0, 6, 12, 18):
                        ts = datetime(2000, 1, 1)
                    case "dropout" if hour not in (0, 12):
                        continue
                rows.append(
                    (
                        len(rows),
                        at(day, hour),
                        f"d{device_idx}",
                        str(ts),
                        temperature,
                        humidity,
                        "multi",
                    )
                )
    empty_config_df = create_local_df(spark, [], CONFIG_SNAPSHOTS).drop("snapshot_date")
    symptoms_df = fault_discovery.device_day_symptoms(
        create_local_df(spark, rows, RAW_READINGS), empty_config_df
    )
    ranked = fault_discovery.rank_faults(
        symptoms_df, fault_discovery.fit_symptom_baselines(symptoms_df)
    ).collect()
    injected |= {full_dropout: "dropout", stuck_humidity: "stuck"}
    assert {
        (row.device_id, row.event_date.day): row.likely_fault
        for row in ranked
        if row.is_suspect
    } == injected


def test_every_device_day_is_ranked_by_a_finite_score(spark, odd_dir, tiny_slices):
    ranked = (
        learning.discover_sensor_faults(spark, odd_dir).orderBy("fault_rank").toPandas()
    )
    assert ranked.fault_rank.tolist() == list(range(1, len(ranked) + 1))
    assert (
        np.isfinite(ranked.fault_score).all()
        and ranked.fault_score.is_monotonic_decreasing
    )
    assert not ranked.duplicated(["device_id", "event_date"]).any()
    assert (
        ranked.readings.sum()
        == read_table(spark, odd_dir, "telemetry_raw")
        .dropna(subset="device_id")
        .count()
    )
