"""K-means clustering of SKUs by their day-of-week sales profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import let, total
from shelfline.functions.stock import is_demand_observed
from shelfline.keys import SKU, SKU_DAY
from shelfline.sources.folders import materialise

WEEKDAYS = range(7)
# Minimum total units sold; below this, a SKU's profile is mostly noise.
MIN_UNITS = 100


def weekday_profiles(stock: DataFrame) -> DataFrame:
    """Return each weekday's share of mean sales, Monday first, for SKUs observed on all seven weekdays."""
    weekday_means = F.array(
        *(
            F.avg(F.when(F.weekday("grass_date") == day, F.col("sales")))
            for day in WEEKDAYS
        )
    )
    shares = let(
        total(F.col("means")),
        lambda week_total: F.transform("means", lambda mean: mean / week_total),
    )
    return (
        stock.filter(is_demand_observed() & (F.col("sales") >= 0))
        .select(*SKU_DAY, "sales")
        .distinct()
        .groupBy(*SKU)
        .agg(weekday_means.alias("means"), F.sum("sales").alias("units"))
        .filter(
            (F.col("units") >= MIN_UNITS)
            & F.forall("means", lambda mean: mean.isNotNull())
        )
        .select("country", "sku_id", shares.alias("weekday_profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and its Euclidean ``distance`` from the cluster centroid."""
    profiles = materialise(profiles, "weekday-profiles")
    if profiles.select("weekday_profile").distinct().limit(2).count() < 2:
        assigned = profiles.withColumn("cluster_id", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("weekday_profile"))
        assigned = (
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id")
            .fit(vectors)
            .transform(vectors)
        )
    centroids = assigned.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("weekday_profile")[day]) for day in WEEKDAYS)).alias(
            "centre"
        )
    )
    squared_diffs = F.zip_with(
        "weekday_profile", "centre", lambda share, mean_share: (share - mean_share) ** 2
    )
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        *profiles.columns, "cluster_id", F.sqrt(total(squared_diffs)).alias("distance")
    )
