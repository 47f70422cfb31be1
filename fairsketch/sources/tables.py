"""Readers for the stored tables the jobs run on.

Each reader selects only the columns its jobs use, so the Parquet scan prunes
the rest, and removes the copies a table is allowed to hold (rows that repeat
a key are copies of one another).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded pickups: ``point_id, zone_id, grp, point`` (point as array<double>)."""
    return read_table(spark, data_dir, "trip_points").select(
        "point_id", "zone_id", "grp", F.col("point").cast("array<double>").alias("point")
    )


def start_centers(spark: SparkSession, data_dir: str, center_set: str) -> DataFrame:
    """The centres of one named start set: ``cluster_id, center``."""
    rows = (
        read_table(spark, data_dir, "start_centers")
        .where(F.col("center_set") == center_set)
        .select("cluster_id", F.col("center").cast("array<double>").alias("center"))
        .dropDuplicates(["cluster_id"])
    )
    return rows


def all_start_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start set: ``center_set, cluster_id, center``."""
    return (
        read_table(spark, data_dir, "start_centers")
        .select("center_set", "cluster_id", F.col("center").cast("array<double>").alias("center"))
        .dropDuplicates(["center_set", "cluster_id"])
    )


def hash_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch hash parameters, one row per ``(spec_id, role, row_id)``."""
    return (
        read_table(spark, data_dir, "hash_params")
        .select("spec_id", "role", "row_id", "a", "b", "prime", "width")
        .dropDuplicates(["spec_id", "role", "row_id"])
    )


def probe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items to estimate: ``probe_id, item``."""
    return read_table(spark, data_dir, "probe_items").select("probe_id", "item")


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The received item stream as a table."""
    return read_table(spark, data_dir, "stream_lines")


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of labelled point files: ``line_id, file_name, line_no, line``."""
    return read_table(spark, data_dir, "point_lines").select("line_id", "file_name", "line_no", "line")
