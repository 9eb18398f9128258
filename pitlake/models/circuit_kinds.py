"""Cluster circuits by layout and race statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.analytics.circuits import compute_grid_conversion
from pitlake.functions.conversions import parse_length_metres
from pitlake.scratch import materialize
from pitlake.session import map_concurrently

FEATURES = ["length_m", "corners", "finish_rate", "avg_places_moved"]


def cluster_circuits(
    facts: DataFrame, circuits: DataFrame, num_clusters: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Assign a ``cluster_id`` below ``num_clusters`` to each current version in ``circuits`` with no missing features.

    Uses k-means on standardised features. Since k-means only finds a local optimum, ``num_restarts`` models
    are fitted concurrently and the one with the lowest training cost is kept.
    """
    layouts = circuits.select(
        "circuit_id", parse_length_metres(F.col("length")).alias("length_m"), "corners"
    )
    race_stats = compute_grid_conversion(facts).selectExpr(
        "circuit_id", "finish_count / start_count AS finish_rate", "avg_places_moved"
    )
    features_df = materialize(layouts.join(race_stats, "circuit_id").dropna())
    num_clusters = min(num_clusters, features_df.select(FEATURES).distinct().count())
    if num_clusters < 2:
        return features_df.withColumn("cluster_id", F.lit(0))

    vectors_df = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        features_df
    )
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id")
        for seed in range(num_restarts)
    ]
    models = map_concurrently(
        facts.sparkSession, lambda estimator: estimator.fit(scaled_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select("circuit_id", *FEATURES, "cluster_id")
