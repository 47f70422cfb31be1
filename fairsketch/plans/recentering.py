"""Keep fair centres up to date, day by day.

Each day's points are first served by the centres that the day before left, then
the centres are refitted on that day alone. The state folder holds one row per
day with its report and refitted centres, so a later run goes on from the last
stored day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.centers import Centers
from fairsketch.operators.lloyd import iterate, prepare_points
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables

REPORT = "n bigint, n_a bigint, n_b bigint, phi_before double, phi_after double, max_shift double"
STORED = f"{REPORT}, cluster_ids array<int>, centers array<array<double>>"


def _stored_days(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(f"{STORED}, day date").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{STORED}, day date")


def daily_recentering_job(
    spark: SparkSession, data_dir: str, center_set: str = "k8", rounds: int = 5, state_dir: str | None = None
) -> DataFrame:
    """One row per UTC day with pickups: group costs before and after that day's fair refit, and the largest move.

    Days up to the last one in ``state_dir`` are kept as stored; the first day
    of all starts from ``center_set``. Refitted centres are in
    ``<state_dir>/days``.
    """
    state_dir = state_dir or new_run_dir(spark, "daily_recentering_job")
    path = f"{state_dir}/days"
    last = _stored_days(spark, path).orderBy(F.desc("day")).limit(1).collect()
    if last:
        centers = Centers.of(zip(last[0].cluster_ids, last[0].centers))
    else:
        centers = Centers.from_df(tables.start_centers(spark, data_dir, center_set))
        if not centers.k:
            raise ValueError(f"no start centres in set {center_set!r}")

    day = F.date_from_unix_date(F.floor(F.unix_micros("picked_at") / 86_400_000_000).cast("int"))
    new = tables.read_table(spark, data_dir, "trip_points").where("picked_at is not null").select(
        "grp", F.col("point").cast("array<double>").alias("point"), day.alias("day")
    )
    if last:
        new = new.where(F.col("day") > last[0].day)
    # Stored by day once, so that each day's rounds read that day only.
    by_day = new_run_dir(spark, "points_by_day")
    new.write.partitionBy("day").parquet(by_day)
    stored = spark.read.schema("grp string, point array<double>, day date").parquet(by_day)
    for (today,) in stored.select("day").distinct().orderBy("day").collect():
        points = prepare_points(stored.where(F.col("day") == today))
        try:
            run = iterate(points, [centers], rounds, "fair", final_moments=True)[0]
        finally:
            points.unpersist()
        before, after = run.history[0], run.history[-1]
        report = (after.n, after.total_a, after.total_b, before.phi, after.phi, centers.max_shift(run.centers))
        centers = run.centers
        row = (*report, list(centers.ids), [list(c) for c in centers.coords])
        spark.createDataFrame([row], STORED).coalesce(1).write.mode("overwrite").parquet(f"{path}/day={today}")
    return _stored_days(spark, path).select("day", "n", "n_a", "n_b", "phi_before", "phi_after", "max_shift")
