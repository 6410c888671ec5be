"""Cluster publishers by the mean and standard deviation of their readings using k-means.

Random initialization could do worse than simple equal-frequency binning by mean reading, so
Lloyd's algorithm is initialized from those bins. A second initialization uses equal-width bins,
which suit fleets with a few extremes, such as freezers and kilns among many room sensors. No random
seed is needed.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.operators.ordered import row_number, scan
from thermopeak.operators.repeats import deduplicate_messages
from thermopeak.session import materialize

# K-means has converged once no centroid moves further than this, in degrees.
CONVERGENCE_TOLERANCE = 1e-4

Centroids = list[tuple[float, float]]

_FEATURE_COLUMNS = ("mean_reading", "stddev_reading")


def build_publisher_profiles(readings: DataFrame) -> DataFrame:
    """Compute each publisher's ``mean_reading`` and population ``stddev_reading``."""
    return (
        deduplicate_messages(readings)
        .groupBy("publisher_id")
        .agg(
            F.avg("reading").alias(_FEATURE_COLUMNS[0]),
            F.stddev_pop("reading").alias(_FEATURE_COLUMNS[1]),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` (in ascending order of mean), ``centre_mean`` and ``centre_stddev``."""
    points = materialize(profiles)
    candidates = _init_centroids(points, num_clusters)
    centroids = _centroids_literal(
        [sorted(_run_kmeans(points, candidates)) if candidates else []]
    )[0]
    centroid = F.get(centroids, "cluster_no")
    return points.withColumn(
        "cluster_no", _nearest_centroid(centroids)["cluster"]
    ).withColumns({"centre_mean": centroid[0], "centre_stddev": centroid[1]})


def _centroids_literal(candidates: list[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(candidates)), "array<array<array<double>>>")


def _nearest_centroid(centroids: Column) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` index."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        distance = (F.col(_FEATURE_COLUMNS[0]) - centroid[0]) ** 2 + (
            F.col(_FEATURE_COLUMNS[1]) - centroid[1]
        ) ** 2
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    return F.array_min(F.transform(centroids, compute_distance))


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Centroids]:
    """Return two sets of initial centroids, from equal-frequency and equal-width bins."""
    mean_reading = F.col(_FEATURE_COLUMNS[0])
    num_points, min_mean, max_mean = points.agg(
        F.count("*"), F.min(mean_reading), F.max(mean_reading)
    ).first()
    if not num_points:
        return []
    bin_size, remainder = divmod(num_points, num_clusters)
    rank_bounds = [i * bin_size + min(i, remainder) for i in range(1, num_clusters)]
    frequency_bin = sum(
        ((F.col("place") > bound).cast("long") for bound in rank_bounds), F.lit(0)
    )
    width = (max_mean - min_mean) / num_clusters or 1.0
    width_bin = F.least(
        F.floor((mean_reading - min_mean) / width), F.lit(num_clusters - 1)
    )

    ranked = scan(
        points.withColumn("nanodegrees", F.floor(mean_reading * 1e9)),
        [],
        ["nanodegrees", "publisher_id"],
        place=row_number(),
    )
    means = (
        ranked.select(
            *_FEATURE_COLUMNS,
            F.posexplode(F.array(frequency_bin, width_bin)).alias("start", "cluster")
        )
        .groupBy("start", "cluster")
        .avg(*_FEATURE_COLUMNS)
    )
    candidates: list[Centroids] = [[], []]
    for candidate_index, _, *centroid in sorted(means.collect()):
        candidates[candidate_index].append(tuple(centroid))
    return candidates


def _run_kmeans(points: DataFrame, candidates: list[Centroids]) -> Centroids:
    """Run Lloyd's algorithm on all candidates together until the lowest-cost one converges."""
    assignment = _nearest_centroid(F.col("centres")).alias("choice")
    while True:
        cluster_stats = (
            points.select(
                *_FEATURE_COLUMNS,
                F.posexplode(_centroids_literal(candidates)).alias("start", "centres")
            )
            .select("start", *_FEATURE_COLUMNS, assignment)
            .groupBy("start", "choice.cluster")
            .agg(F.sum("choice.distance"), *map(F.avg, _FEATURE_COLUMNS))
        )
        costs = [0.0] * len(candidates)
        updated = [list(centroids) for centroids in candidates]
        for candidate_index, cluster, cost, *centroid in cluster_stats.collect():
            costs[candidate_index] += cost
            updated[candidate_index][cluster] = tuple(centroid)
        best = costs.index(min(costs))
        if (
            max(map(math.dist, candidates[best], updated[best]))
            <= CONVERGENCE_TOLERANCE
        ):
            return candidates[best]
        candidates = updated
