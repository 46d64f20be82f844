"""Cluster devices by riding style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, lit, stddev_pop

from paceline.functions.measures import is_moving, is_in_valid_range
from paceline.operators.registry import drop_null_devices
from paceline.schemas import POWER, SPEED
from paceline.session import materialise, persisted
from paceline.sources.tables import Tables

NUM_STYLES = 4
MIN_READINGS = 30
STYLE_FEATURES = ("mean_speed", "stddev_speed", "mean_power")

_MAX_KMEANS_RUNS = 5
_MAX_ITERATIONS = 300

# K-means has converged when no centroid moves by this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005

# Stop retrying once a model leaves at most this fraction of the variance unexplained.
_ACCEPTABLE_COST = 0.4


def compute_style_features(readings: DataFrame) -> DataFrame:
    """Compute mean speed, speed variability and mean power for each device with enough moving readings."""
    moving_readings = drop_null_devices(readings).filter(
        is_moving() & is_in_valid_range(POWER)
    )
    return (
        moving_readings.select("device_id", "reading_id", SPEED, POWER)
        .distinct()
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            avg(SPEED).alias("mean_speed"),
            stddev_pop(SPEED).alias("stddev_speed"),
            avg(POWER).alias("mean_power"),
        )
        .filter(col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def _fit_kmeans(scaled_features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed after a poor local optimum or an empty cluster. Return the best model."""
    total_sum_of_squares = scaled_features.count() * len(STYLE_FEATURES)
    attempts = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        ).fit(scaled_features)
        num_empty = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        attempts.append((num_empty, cost, seed, model))
        if not num_empty and cost <= _ACCEPTABLE_COST * total_sum_of_squares:
            break
    return min(attempts)[-1]


def cluster_styles(features: DataFrame, num_clusters: int = NUM_STYLES) -> DataFrame:
    """Add a ``cluster`` column using k-means on the standardised features, numbered from slowest to fastest."""
    features = materialise(features)
    if features.select(*STYLE_FEATURES).distinct().limit(2).count() < 2:
        return features.withColumn("cluster", lit(0))
    vectors = VectorAssembler(
        inputCols=list(STYLE_FEATURES), outputCol="traits"
    ).transform(features)
    scaled_features = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    with persisted(scaled_features):
        predictions = _fit_kmeans(scaled_features, num_clusters).transform(
            scaled_features
        )
        clusters_by_speed = (
            predictions.groupBy("prediction")
            .agg(avg("mean_speed").alias("pace"))
            .orderBy("pace")
            .collect()
        )
    cluster_id = (
        array_position(
            lit([row.prediction for row in clusters_by_speed]), col("prediction")
        )
        - 1
    )
    return predictions.select(
        *features.columns, cluster_id.cast("int").alias("cluster")
    )


def cluster_riding_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four styles by speed, variability and power, as a basis for race categories."""
    return cluster_styles(compute_style_features(Tables(spark, data_dir).readings()))
