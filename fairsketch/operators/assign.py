"""Nearest-centre assignment.

Each point joins its nearest centre by Euclidean distance, a tie going to the
lowest cluster id. The centres are a literal in the projection, so the
assignment is a narrow, per-row step: no shuffle, no join, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.vectors import distances_sql, ids_literal, nearest_position_sql, unrolled_distances_sql
from fairsketch.operators.centers import Centers

# Up to this many K*d terms the distances are written out with the centres
# inlined (plain arithmetic in generated code); beyond it one transform over a
# literal centre array keeps the generated code small.
UNROLL_TERMS = 256


def assign_columns(df: DataFrame, centers: Centers, point_col: str = "point", prefix: str = "") -> DataFrame:
    """Add ``<prefix>cluster_id`` and ``<prefix>sq_dist`` for one centre set."""
    if centers.k == 0:
        raise ValueError("no centres")
    dists, pos = f"_{prefix}dists", f"_{prefix}pos"
    cols = [F.col(c) for c in df.columns]
    form = unrolled_distances_sql if centers.k * centers.d <= UNROLL_TERMS else distances_sql
    out = df.select(*cols, F.expr(form(f"`{point_col}`", centers.coords)).alias(dists))
    out = out.select(*cols, F.col(dists), F.expr(nearest_position_sql(dists)).alias(pos))
    return out.select(
        *cols,
        F.expr(f"element_at({ids_literal(centers.ids)}, {pos})").alias(f"{prefix}cluster_id"),
        F.expr(f"element_at({dists}, {pos})").alias(f"{prefix}sq_dist"),
    )


def assign_clusters(points: DataFrame, centers: Centers, point_col: str = "point") -> DataFrame:
    """Every point with ``cluster_id`` of its nearest centre and ``sq_dist`` to it."""
    return assign_columns(points, centers, point_col)
