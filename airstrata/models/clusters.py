"""K-means clustering of cities by climate and pollution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.numbers import (
    concentration_or_null,
    finite_or_null,
    round_scaled,
)
from airstrata.operators.reports import SUMMARY_MEASURES as MEASURES
from airstrata.schemas import POLLUTANTS
from airstrata.session import materialize

CITIES_PER_PARTITION = 100_000
MIN_PARTITIONS = 4
SEEDS = range(10)


def cluster_cities(silver: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on standardised means and return each city's cluster and centroid distance."""
    profiles_df = build_standardised_profiles(silver)
    num_cities, num_distinct_profiles = profiles_df.agg(
        F.count("*"), F.count_distinct(*MEASURES)
    ).first()
    if num_distinct_profiles < 2:
        return profiles_df.select(
            "city", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    # K-means initialisation samples by partition and row position, so fix both for determinism,
    # and round off floating-point noise.
    features = array_to_vector(F.array(*(round_scaled(name, 9) for name in MEASURES)))
    training_df = profiles_df.repartition(
        num_cities // CITIES_PER_PARTITION + MIN_PARTITIONS, "city"
    )
    training_df = training_df.sortWithinPartitions("city").withColumn(
        "features", features
    )
    k = min(num_clusters, num_distinct_profiles)
    for seed in SEEDS:
        kmeans = KMeans(k=k, seed=seed, initSteps=4, maxIter=100, tol=0.005)
        clustered_df = (
            kmeans.setPredictionCol("cluster").fit(training_df).transform(training_df)
        )
        means = (F.avg(name).alias(f"centre_{name}") for name in MEASURES)
        centroids_df = materialize(clustered_df.groupBy("cluster").agg(*means))
        if centroids_df.count() == k:
            break

    squared_diffs = ((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in MEASURES)
    # Safe to broadcast: there is only one centroid row per cluster.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        "city", "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def build_standardised_profiles(silver: DataFrame) -> DataFrame:
    """Return per-city means as z-scores across cities, dropping cities that lack any of the seven."""
    valid_measures = {
        name: (concentration_or_null if name in POLLUTANTS else finite_or_null)(name)
        for name in MEASURES
    }
    means = (F.avg(value).alias(name) for name, value in valid_measures.items())
    profiles_df = materialize(silver.groupBy("city").agg(*means).dropna())
    stats = profiles_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in MEASURES)
    ).first()

    standardised = dict.fromkeys(MEASURES, F.lit(0.0))
    for name, (mean, stddev) in zip(MEASURES, stats):
        # Means of a constant can differ by floating-point error; treat that as zero variance.
        if stddev and stddev > abs(mean) * 1e-12:
            standardised[name] = (F.col(name) - mean) / stddev
    return profiles_df.withColumns(standardised)
