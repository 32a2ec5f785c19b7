"""Cluster recording days by activity profile with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    expr,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from actigrid.plans.activity import DAY_KEY
from actigrid.sources.scratch import checkpoint

MAX_ITERATIONS = 100
# Convergence threshold: the maximum fraction of days that may be closer to another cluster's mean.
MAX_MISPLACED = 0.002

Centres = Sequence[Sequence[float]]


def cluster_days(profiles: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return each day's ``cluster_id`` and ``distance`` from its cluster's mean activity profile.

    No cluster is empty, and there are fewer than ``n_clusters`` only if there are too few distinct
    profiles. Clusters are numbered in the order of their first day.
    """
    days = checkpoint(profiles.select(*DAY_KEY, "activities"))
    if days.isEmpty():
        return days.select(
            *DAY_KEY, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    vectors = days.select(array_to_vector("activities").alias("features"))
    model = KMeans(k=n_clusters, maxIter=MAX_ITERATIONS, seed=seed).fit(vectors)
    initial_centres = [centre.tolist() for centre in model.clusterCenters()]
    centres, clusters = refine_clusters(days, initial_centres, n_clusters)
    id_by_centre = {cluster["nearest"]: index for index, cluster in enumerate(clusters)}
    cluster_id = lit([id_by_centre.get(i) for i in range(len(centres))])[
        _nearest_centre(centres)
    ]
    sq_distances = _squared_distances([cluster["mean"] for cluster in clusters])
    return days.withColumn("cluster_id", cluster_id).select(
        *DAY_KEY, "cluster_id", sqrt(sq_distances[col("cluster_id")]).alias("distance")
    )


def refine_clusters(
    days: DataFrame, centres: Centres, n_clusters: int
) -> tuple[Centres, list[Row]]:
    """Continue k-means, since MLlib can stop with an empty cluster or before assignments converge.

    Returns the centres used to assign the days, and a summary row for each resulting cluster.
    """
    for _ in range(MAX_ITERATIONS):
        clusters = _collect_clusters(days, centres)
        means = [cluster["mean"] for cluster in clusters]
        centre_indices = [cluster["nearest"] for cluster in clusters]
        min_sq_distance = array_min(_squared_distances(means))
        stats = days.agg(
            avg(
                (
                    lit(centre_indices)[_nearest_centre(means)]
                    != _nearest_centre(centres)
                ).cast("int")
            ).alias("moved"),
            max_by("activities", min_sq_distance).alias("farthest"),
        ).first()
        if len(clusters) < n_clusters and any(
            cluster["is_mixed"] for cluster in clusters
        ):
            means.append(stats["farthest"])
        elif stats["moved"] <= MAX_MISPLACED:
            return centres, clusters
        centres = means
    raise RuntimeError(
        f"The clusters had not settled after {MAX_ITERATIONS} further iterations"
    )


def _collect_clusters(days: DataFrame, centres: Centres) -> list[Row]:
    mean = array(*(expr(f"avg(activities[{i}])") for i in range(len(centres[0]))))
    clusters = days.groupBy(_nearest_centre(centres).alias("nearest")).agg(
        mean.alias("mean"),
        F.min(struct(*DAY_KEY)).alias("first_day"),
        (F.min(xxhash64("activities")) < F.max(xxhash64("activities"))).alias(
            "is_mixed"
        ),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster["first_day"])


def _squared_distances(centres: Centres) -> Column:
    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with("activities", centre, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(lit([list(centre) for centre in centres]), squared_distance)


def _nearest_centre(centres: Centres) -> Column:
    indexed_distances = transform(
        _squared_distances(centres),
        lambda x, i: struct(x.alias("gap"), i.alias("number")),
    )
    return array_min(indexed_distances)["number"]
