"""Queries that train models on historical telemetry and apply them to holdout or staged readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dewline.functions.times import time_literal
from dewline.models import (
    baselines,
    climates,
    drift,
    early_warning,
    fault_discovery,
    forecast,
    imputation,
    limits,
)
from dewline.queries import workspace
from dewline.scratch import materialize
from dewline.sources.archive import read_table


def clipped_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline mean and standard deviation after sigma-clipping outliers."""
    return baselines.clipped_baselines(read_table(spark, data_dir, "stored_telemetry"))


def learn_anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-device limits, save them as a table and count the staged values that fall outside them."""
    limits_df = workspace.write_and_read_back(
        limits.fit_limits(read_table(spark, data_dir, "stored_telemetry"))
    )
    return limits.count_breaches(
        limits_df, read_table(spark, data_dir, "staged_batches")
    )


def joint_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each staged reading's temperature and humidity by squared Mahalanobis distance from its device's mean."""
    distributions_df = limits.fit_joint_normals(
        read_table(spark, data_dir, "stored_telemetry")
    )
    scored_df = limits.score_mahalanobis(
        read_table(spark, data_dir, "staged_batches"), distributions_df
    )
    return scored_df.select("row_id", "device_id", "score", "is_outlier")


def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each device's temperature deviation from the fleet mean."""
    return drift.drift_trends(read_table(spark, data_dir, "stored_telemetry"))


def cluster_device_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters by climate features, saving the scaler and centroids as a model."""
    features_df = materialize(
        climates.climate_features(read_table(spark, data_dir, "stored_telemetry"))
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster_id", lit(0))
    model = climates.fit_climates(features_df)
    model.save(workspace.output_path(spark, "climates"))
    return model.transform(features_df).select(*features_df.columns, "cluster_id")


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Fit and save a model on the hours before ``cutoff``; return forecast and actual temperatures for the rest."""
    df = read_table(spark, data_dir, "stored_telemetry")
    return forecast.backtest(
        workspace.write_and_read_back(forecast.fit_forecast(df, cutoff)), df, cutoff
    )


def predict_next_hour_anomaly(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 28)
) -> DataFrame:
    """Fit and save a model on the hours before ``cutoff``; return anomaly probabilities and labels for the rest."""
    examples_df = early_warning.build_hourly_examples(
        read_table(spark, data_dir, "stored_telemetry")
    )
    examples_df = materialize(examples_df.filter(col("was_anomalous").isNotNull()))
    is_before_cutoff = col("hour_start") < time_literal(cutoff)
    model = early_warning.fit_early_warning(examples_df.filter(is_before_cutoff))
    model.save(workspace.output_path(spark, "early_warning"))
    return early_warning.predict_anomaly_probability(
        model, examples_df.filter(~is_before_cutoff)
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 2)
) -> DataFrame:
    """Impute humidity for staged readings from ``cutoff`` onward with a saved model fit on earlier stored readings."""
    is_before_cutoff = col("event_ts") < time_literal(cutoff)
    model_df = imputation.fit_humidity_lines(
        read_table(spark, data_dir, "stored_telemetry").filter(is_before_cutoff)
    )
    staged_df = read_table(spark, data_dir, "staged_batches").filter(~is_before_cutoff)
    humidity_columns = [
        f"{kind}_humidity" for kind in ("measured", "baseline", "estimated", "filled")
    ]
    return imputation.impute_humidity(
        staged_df, workspace.write_and_read_back(model_df)
    ).select("row_id", "device_id", *humidity_columns)


def discover_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device-days by how strongly they indicate a sensor fault rather than weather."""
    readings_df = read_table(spark, data_dir, "telemetry_raw")
    symptoms_df = materialize(
        fault_discovery.device_day_symptoms(
            readings_df, workspace.read_latest_config(spark, data_dir)
        )
    )
    return fault_discovery.rank_faults(
        symptoms_df,
        workspace.write_and_read_back(
            fault_discovery.fit_symptom_baselines(symptoms_df)
        ),
    )
