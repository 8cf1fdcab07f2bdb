"""Cluster pages by their day-of-week traffic profile."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.functions import vectors
from viewcast.operators import traffic
from viewcast.operators.grouping import aggregate_vectors, aggregate_by
from viewcast.sources.wide import WideTable
from viewcast.sources.workspace import materialize

N_CLUSTERS = 5
WEEKDAYS = range(7)
# Maximum fraction of pages that may be closer to another cluster's centroid than to their own.
MAX_UNCONVERGED_SHARE = 0.005
# Spark's k-means stops when no centroid moves by more than this fraction of the profiles' standard deviation.
CONVERGENCE_TOLERANCE = 5e-4


def weekday_profiles(wide: WideTable) -> DataFrame:
    """Compute a ``profile`` for each page with a positive total: mean views per weekday from Monday, normalised to sum to 1."""
    by_weekday = traffic.day_positions_by_period(wide.days, date.weekday)
    groups = [by_weekday.get(weekday, []) for weekday in WEEKDAYS]
    sums = wide.rows.filter("page IS NOT NULL").selectExpr(
        "page", f"{vectors.sum_by_index_groups('views', groups)} AS sums"
    )
    means = ", ".join(
        f"sum(sums[{weekday}]) / {max(len(group), 1)}"
        for weekday, group in enumerate(groups)
    )
    pages = aggregate_by(sums, ["page"], f"array({means}) AS means").selectExpr(
        "*", f"{vectors.total('means')} AS week"
    )
    return pages.filter("week > 0").selectExpr(
        "page", "transform(means, mean -> mean / week) AS profile"
    )


def cluster_profiles(
    profiles: DataFrame, k: int = N_CLUSTERS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means; return the pages with ``cluster`` and ``distance``, and each cluster's size and mean profile.

    Clusters are numbered from the most workday-heavy to the most weekend-heavy. Spark's k-means provides the initial
    centroids, which are refined until no cluster is empty and at most ``MAX_UNCONVERGED_SHARE`` of the pages would be
    reassigned.
    """
    profiles = materialize(profiles, "profiles")
    distinct_sample = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    centres = (
        distinct_sample if len(distinct_sample) <= k else _k_means(profiles, k, seed)
    )
    seen_centres = []
    while centres not in seen_centres:
        seen_centres.append(centres)
        assigned = _with_nearest_centre(
            profiles, sorted(centres, key=lambda centre: sum(centre[5:])), "cluster"
        )
        means = aggregate_vectors(
            assigned,
            ["cluster"],
            "profile",
            len(WEEKDAYS),
            {"mean_profile": "avg({cell})"},
        )
        cluster_stats = (
            means.withColumnRenamed("n_rows", "n_pages").toArrow().sort_by("cluster")
        )
        centres = cluster_stats["mean_profile"].to_pylist()
        reassigned = _with_nearest_centre(assigned, centres, "nearest")
        if len(centres) < min(k, len(distinct_sample)):
            centres.append(reassigned.orderBy(F.desc("gap"), "page").first().profile)
        elif reassigned.filter(
            "nearest != cluster"
        ).count() <= MAX_UNCONVERGED_SHARE * sum(cluster_stats["n_pages"].to_pylist()):
            clusters = profiles.sparkSession.createDataFrame(cluster_stats)
            distance = f"{_distance_to('mean_profile')} AS distance"
            pages = assigned.join(F.broadcast(clusters), "cluster").selectExpr(
                "page", "profile", "cluster", distance
            )
            return pages, clusters
    raise RuntimeError(f"the profiles differ too little to settle into {k} clusters")


def _k_means(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    features = profiles.select(array_to_vector("profile").alias("features"))
    (scale,) = profiles.selectExpr(
        f"sqrt({' + '.join(f'var_pop(profile[{day}])' for day in WEEKDAYS)})"
    ).first()
    model = KMeans(k=k, seed=seed, maxIter=300, tol=CONVERGENCE_TOLERANCE * scale).fit(
        features
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _with_nearest_centre(
    profiles: DataFrame, centres: list[list[float]], name: str
) -> DataFrame:
    """Add the index of the nearest centroid as column ``name``, and the distance to it as ``gap``."""
    distances = f"transform(from_json('{centres}', 'array<array<double>>'), centre -> {_distance_to('centre')})"
    with_distances = profiles.withColumn("distances", F.expr(distances)).withColumn(
        "gap", F.array_min("distances")
    )
    return with_distances.withColumn(
        name, F.expr("int(array_position(distances, gap)) - 1")
    ).drop("distances")


def _distance_to(centre: str) -> str:
    return f"sqrt({' + '.join(f'pow(profile[{day}] - {centre}[{day}], 2)' for day in WEEKDAYS)})"
