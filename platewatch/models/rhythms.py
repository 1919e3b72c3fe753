"""K-means clustering of regions by their hourly report distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.trends import compute_time_slot_counts
from platewatch.scratch import materialize

_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 20


def cluster_regions_by_hour(
    reports: DataFrame, num_clusters: int = 4, min_reports: int = 10, seed: int = 1
) -> DataFrame:
    """Return the `cluster_id` and centroid `distance` of each region with at least `min_reports`.

    Regions are clustered by profile: their share of reports in each of the 24 hours. No cluster is
    empty, so there are fewer than `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = materialize(
        compute_time_slot_counts(
            reports, F.hour("report_date"), 24, min_reports
        ).select(
            "region_code",
            F.col("total").alias("report_count"),
            F.transform("counts", lambda count: count / F.col("total")).alias(
                "profile"
            ),
        )
    )
    centroids = F.lit(_fit_centroids(profiles, num_clusters, seed)).cast(
        "array<array<double>>"
    )

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    min_distance = F.array_min("distances")
    return profiles.withColumn(
        "distances", F.transform(centroids, euclidean_distance)
    ).select(
        "region_code",
        "report_count",
        (F.array_position("distances", min_distance) - 1)
        .cast("int")
        .alias("cluster_id"),
        min_distance.alias("distance"),
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means, retrying with a new seed if it doesn't converge or leaves a cluster empty."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.profile for row in distinct_profiles)
    features_df = profiles.select(array_to_vector("profile").alias("features"))
    kmeans = KMeans(k=num_clusters, tol=1e-12, maxIter=_MAX_ITERATIONS)
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means found no {num_clusters} stable clusters in {_MAX_ATTEMPTS} attempts"
    )
