"""K-means rounds that leave out the points farthest from every centre."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.assign import assign_clusters
from fairsketch.operators.centers import Centers
from fairsketch.operators.order_statistics import kth_smallest


def _served(points: DataFrame, centers: Centers) -> DataFrame:
    """Each point with its nearest centre and ``value``, the distance to it; kept, as several passes follow."""
    served = assign_clusters(points.select("point"), centers).select("cluster_id", "point", F.sqrt("sq_dist").alias("value"))
    return served.persist(StorageLevel.MEMORY_AND_DISK)


def distance_cutoff(served: DataFrame, n: int, keep_per_thousand: int) -> float:
    """The distance within which the nearest ``keep_per_thousand`` of 1000 of the ``n`` points lie."""
    rank = -(-keep_per_thousand * n // 1000)
    return kth_smallest(served.select(F.lit(0).alias("key"), "value"), [(0, rank)])[0]


def trimmed_rounds(
    points: DataFrame, start: Centers, rounds: int, keep_per_thousand: int
) -> tuple[Centers, dict[int, tuple[int, int]], float | None]:
    """Final centres, each one's kept and dropped points, and the final cutoff.

    Every round judges all points afresh: those beyond the cutoff are left out,
    and each centre moves to the mean of its kept points. A centre without any
    stays. Points exactly at the cutoff are kept.
    """
    if not 1 <= keep_per_thousand <= 1000:
        raise ValueError("keep_per_thousand must be from 1 to 1000")
    n = points.count()
    centers = start
    if not n:
        return centers, {}, None
    for last in [False] * rounds + [True]:
        served = _served(points, centers)
        try:
            cutoff = distance_cutoff(served, n, keep_per_thousand)
            near = F.col("value") <= cutoff
            means = F.array(*[F.avg(F.when(near, F.col("point")[i])) for i in range(start.d)])
            rows = served.groupBy("cluster_id").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(near).alias("kept"), means.alias("mean")
            ).collect()
        finally:
            served.unpersist()
        if not last:
            centers = centers.replaced({r.cluster_id: tuple(r.mean) for r in rows if r.kept})
    return centers, {r.cluster_id: (r.kept, r.n - r.kept) for r in rows}, cutoff
