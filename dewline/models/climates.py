"""Cluster devices with similar conditions so that thresholds can be set per cluster."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from dewline.functions.readings import is_plausible_humidity, is_plausible_temperature
from dewline.scratch import cached

FEATURES = ["avg_temp", "stddev_temp", "avg_humid"]
_DEVICES_PER_TASK = 250_000
# Floating-point sums vary slightly between runs, so features are rounded to keep cluster assignments stable.
_FEATURE_DECIMALS = 10


def climate_features(readings: DataFrame, min_rows: int = 24) -> DataFrame:
    """Compute ``FEATURES`` for each device with at least ``min_rows`` plausible readings."""
    statistics = [
        avg("calibrated_temperature"),
        stddev_pop("calibrated_temperature"),
        avg("calibrated_humidity"),
    ]
    return (
        readings.filter(
            col("device_id").isNotNull()
            & is_plausible_temperature()
            & is_plausible_humidity()
        )
        .groupBy("device_id")
        .agg(
            *[
                F.round(statistic, _FEATURE_DECIMALS).alias(name)
                for name, statistic in zip(FEATURES, statistics)
            ],
            count("*").alias("rows"),
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def fit_climates(
    features: DataFrame, num_clusters: int = 5, restarts: int = 3
) -> PipelineModel:
    """Standardize the features and fit k-means, keeping the lowest-cost model across seeded restarts.

    The model holds the scaler and cluster centers, and adds ``cluster_id``. Seeded sampling depends on partitioning
    and row order, so devices are repartitioned and sorted first to make the clusters deterministic.
    """
    device_count = features.count()
    if not device_count:
        raise ValueError("no device has enough readings to be clustered")
    partitioned = features.repartition(
        1 + device_count // _DEVICES_PER_TASK, "device_id"
    ).sortWithinPartitions("device_id")
    scaler = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(partitioned)
    with cached(scaler.transform(partitioned).select("features")) as scaled:
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters,
            solver="row",
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        models = [k_means.fit(scaled, {k_means.seed: seed}) for seed in range(restarts)]
    return PipelineModel(
        [
            *scaler.stages,
            min(models, key=lambda model: round(model.summary.trainingCost, 6)),
        ]
    )
