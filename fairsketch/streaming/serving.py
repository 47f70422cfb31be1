"""Assign arriving points to fixed centres, and show per file how well each group is served."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators.assign import assign_clusters
from fairsketch.operators.centers import Centers
from fairsketch.plans.clustering import DEFAULT_SET
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables
from fairsketch.sources.point_files import classify_point_lines
from fairsketch.streaming.items import MAX_BYTES, run, source_path, start, write_epoch
from fairsketch.streaming.received import SNAPSHOT_EVERY, TRIGGER, ChangeLog

LINES = "line_id long, file_name string, line_no long, line string"
SUMS = ("n", "n_a", "n_b", "sq", "sq_a", "sq_b")
TOTALS = "file_name string, n long, n_a long, n_b long, sq double, sq_a double, sq_b double"


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in SUMS])


def live_assignment_job(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    dims: int = 2,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """One row per point file received: ``file_name, n, n_a, n_b, delta, cost_a, cost_b, phi``.

    ``lines`` is any stream with the columns of ``point_lines``, which is
    streamed by default. Every valid point goes to ``<state_dir>/assigned`` with
    its ``cluster_id``, invalid lines to ``<state_dir>/quarantine`` with file,
    number and reason. Files may come in any order and in several pieces; each
    piece adds its sums to the file's. A run with the same ``state_dir`` goes on
    where the last one stopped, and must use the same centres.
    """
    state_dir = state_dir or new_run_dir(spark, "live_assignment_job")
    centers = Centers.from_df(tables.start_centers(spark, data_dir, center_set))
    totals = ChangeLog(spark, f"{state_dir}/totals", TOTALS, _added)
    if lines is None:
        reader = spark.readStream.schema(LINES).option("maxBytesPerTrigger", MAX_BYTES)
        lines = reader.parquet(source_path(tables.table_path(data_dir, "point_lines")))

    def per_batch(df: DataFrame, epoch_id: int) -> None:
        rows = classify_point_lines(df, dims).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = rows.where("outcome = 'valid'").select("line_id", "file_name", "line_no", "grp", "point")
            write_epoch(assign_clusters(valid, centers), f"{state_dir}/assigned", epoch_id)
            rejected = rows.where("outcome <> 'valid'").select("file_name", "line_no", "line", F.col("outcome").alias("reason"))
            write_epoch(rejected, f"{state_dir}/quarantine", epoch_id)
            files = rows.select("file_name", F.lit(None).cast("string").alias("grp"), F.lit(None).cast("double").alias("sq_dist"))
            served = spark.read.parquet(f"{state_dir}/assigned/epoch={int(epoch_id)}").select("file_name", "grp", "sq_dist")
            sums = []
            for suffix, group in (("", F.lit(True)), ("_a", F.col("grp") == "A"), ("_b", F.col("grp") == "B")):
                sums.append(F.count(F.when(group, F.col("sq_dist"))).alias(f"n{suffix}"))
                sums.append(F.coalesce(F.sum(F.when(group, F.col("sq_dist"))), F.lit(0.0)).alias(f"sq{suffix}"))
            totals.write(served.union(files).groupBy("file_name").agg(*sums).select("file_name", *SUMS), epoch_id)
            if epoch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
                totals.snapshot(epoch_id)
        finally:
            rows.unpersist()

    run(start(lines, f"{state_dir}/checkpoints/lines", per_batch, available_now=available_now, processing_time=TRIGGER))

    def mean(suffix: str):
        return F.when(F.col(f"n{suffix}") > 0, F.col(f"sq{suffix}") / F.col(f"n{suffix}")).otherwise(0.0)

    report = _added(totals.read()).select(
        "file_name", "n", "n_a", "n_b", mean("").alias("delta"), mean("_a").alias("cost_a"), mean("_b").alias("cost_b")
    )
    return report.withColumn("phi", F.greatest("cost_a", "cost_b"))
