"""Single-pass clustering measures: counts, objectives and per-cluster breakdowns.

Each function assigns points to fixed centres (a narrow step) and aggregates
with built-in functions, so Spark combines partial results on the map side.
None of them gathers points; results stay distributed DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairsketch.functions.vectors import distances_sql, ids_literal
from fairsketch.operators.assign import assign_clusters, assign_columns
from fairsketch.operators.centers import Centers
from fairsketch.operators.lloyd import GROUP_A, GROUP_B


def _is(group_col: str, label: str):
    return F.col(group_col) == label


def group_counts(points: DataFrame, group_col: str = "grp") -> DataFrame:
    """``n`` (all rows), ``n_a`` and ``n_b`` (rows labelled exactly A and B)."""
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(group_col, GROUP_A)).alias("n_a"),
        F.count_if(_is(group_col, GROUP_B)).alias("n_b"),
    )


def standard_objective(points: DataFrame, centers: Centers, point_col: str = "point") -> DataFrame:
    """``delta``: mean squared distance of every row to its nearest centre."""
    return assign_clusters(points.select(point_col), centers, point_col).agg(F.avg("sq_dist").alias("delta"))


def group_costs(assigned: DataFrame, group_col: str = "grp") -> list:
    """Aggregates giving ``cost_a``, ``cost_b`` and ``phi`` from assigned points."""
    cost_a = F.coalesce(F.avg(F.when(_is(group_col, GROUP_A), F.col("sq_dist"))), F.lit(0.0))
    cost_b = F.coalesce(F.avg(F.when(_is(group_col, GROUP_B), F.col("sq_dist"))), F.lit(0.0))
    return [cost_a.alias("cost_a"), cost_b.alias("cost_b"), F.greatest(cost_a, cost_b).alias("phi")]


def fair_objective(points: DataFrame, centers: Centers, point_col: str = "point", group_col: str = "grp") -> DataFrame:
    """``cost_a``, ``cost_b`` (mean squared distance of A and B rows; 0 if none) and ``phi``."""
    assigned = assign_clusters(points.select(point_col, group_col), centers, point_col)
    return assigned.agg(*group_costs(assigned, group_col))


def cluster_statistics(
    points: DataFrame, centers: Centers, spark: SparkSession, point_col: str = "point", group_col: str = "grp"
) -> DataFrame:
    """Per centre: ``cluster_id, center, n_a, n_b``, zeros for empty clusters."""
    counts = (
        assign_clusters(points.select(point_col, group_col), centers, point_col)
        .groupBy("cluster_id")
        .agg(F.count_if(_is(group_col, GROUP_A)).alias("n_a"), F.count_if(_is(group_col, GROUP_B)).alias("n_b"))
    )
    return (
        centers.to_df(spark)
        .join(F.broadcast(counts), "cluster_id", "left")
        .select(
            "cluster_id",
            "center",
            F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        )
    )


def cluster_balance(stats: DataFrame) -> DataFrame:
    """Balance of each cluster from its group counts (``cluster_id, n_a, n_b``).

    A cluster's balance is ``min(n_a / n_b, n_b / n_a)``: 1 when both groups
    are equally present, 0 when one is missing, null for an empty cluster.
    ``global_balance`` is the same ratio over all points, the most any
    clustering can reach in every cluster at once.
    """
    a, b = F.col("n_a"), F.col("n_b")
    ratio = F.when((a == 0) & (b == 0), F.lit(None).cast("double")).when((a == 0) | (b == 0), F.lit(0.0)).otherwise(
        F.least(a / b, b / a)
    )
    # One row per centre (K rows), so the totals come from a window over the whole set.
    everything = Window.partitionBy()
    ta, tb = F.sum("n_a").over(everything), F.sum("n_b").over(everything)
    overall = F.when((ta == 0) | (tb == 0), F.lit(0.0)).otherwise(F.least(ta / tb, tb / ta))
    return stats.select("cluster_id", "n_a", "n_b", ratio.alias("balance"), overall.alias("global_balance"))


def cluster_group_costs(
    points: DataFrame, centers: Centers, spark: SparkSession, point_col: str = "point", group_col: str = "grp"
) -> DataFrame:
    """Per centre and group A/B: ``n``, ``sum_sq`` (0 if none) and ``mean_sq`` (null if none)."""
    agg = (
        assign_clusters(points.select(point_col, group_col), centers, point_col)
        .where(F.col(group_col).isin(GROUP_A, GROUP_B))
        .groupBy("cluster_id", F.col(group_col).alias("grp"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sum_sq"))
    )
    grid = spark.createDataFrame(
        [(cid, g) for cid in centers.ids for g in (GROUP_A, GROUP_B)],
        T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("grp", T.StringType())]),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    sum_sq = F.coalesce(F.col("sum_sq"), F.lit(0.0))
    return grid.join(F.broadcast(agg), ["cluster_id", "grp"], "left").select(
        "cluster_id",
        "grp",
        n.alias("n"),
        sum_sq.alias("sum_sq"),
        F.when(n > 0, sum_sq / n).alias("mean_sq"),
    )


def cluster_group_moments(
    points: DataFrame, centers: Centers, point_col: str = "point", group_col: str = "grp"
) -> DataFrame:
    """Per (cluster, label) with points, every label as written.

    ``n``; ``mean`` (coordinate-wise); ``variance`` (mean squared distance to
    that mean, the sum of the per-coordinate population variances, which
    Spark computes with a numerically stable update); ``share`` (n over the
    label's rows in the whole table). The share's denominator is a window over
    the aggregated rows, which number at most K times the labels.
    """
    d = centers.d
    p = F.col(point_col)
    agg = (
        assign_clusters(points.select(point_col, group_col), centers, point_col)
        .groupBy("cluster_id", F.col(group_col).alias("grp"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(p[i]).alias(f"m{i}") for i in range(d)],
            *[F.var_pop(p[i]).alias(f"v{i}") for i in range(d)],
        )
    )
    label_total = F.sum("n").over(Window.partitionBy("grp"))
    variance = sum((F.col(f"v{i}") for i in range(1, d)), F.col("v0"))
    return agg.select(
        "cluster_id",
        "grp",
        "n",
        F.array(*[F.col(f"m{i}") for i in range(d)]).alias("mean"),
        variance.alias("variance"),
        (F.col("n") / label_total).alias("share"),
    )


def zone_group_costs(
    points: DataFrame,
    centers: Centers,
    zone_col: str = "zone_id",
    point_col: str = "point",
    group_col: str = "grp",
) -> DataFrame:
    """Per zone: ``n, n_a, n_b``, ``cost_a``/``cost_b`` (null if none) and ``phi``.

    A zone holding a large share of the rows is no problem: every map task
    pre-aggregates its rows to one row per zone before the shuffle.
    """
    sq = F.col("sq_dist")
    cost_a = F.avg(F.when(_is(group_col, GROUP_A), sq))
    cost_b = F.avg(F.when(_is(group_col, GROUP_B), sq))
    return (
        assign_clusters(points.select(zone_col, point_col, group_col), centers, point_col)
        .groupBy(zone_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is(group_col, GROUP_A)).alias("n_a"),
            F.count_if(_is(group_col, GROUP_B)).alias("n_b"),
            cost_a.alias("cost_a"),
            cost_b.alias("cost_b"),
        )
        .withColumn("phi", F.greatest("cost_a", "cost_b"))
    )


def zone_cost_comparison(
    points: DataFrame,
    center_sets: Mapping[str, Centers],
    zone_col: str = "zone_id",
    point_col: str = "point",
    group_col: str = "grp",
) -> DataFrame:
    """Per zone, the A and B costs under several centre sets, from one pass.

    Every point is assigned under each named set in the same projection, then
    one grouping by zone (pre-aggregated in every map task) gives ``n, n_a,
    n_b`` and ``<name>_cost_a``, ``<name>_cost_b``, ``<name>_phi`` per set;
    a cost is null where the zone has no point of that group.
    """
    df = points.select(zone_col, point_col, group_col)
    for name, centers in center_sets.items():
        df = assign_columns(df, centers, point_col, prefix=f"{name}_")
    is_a, is_b = _is(group_col, GROUP_A), _is(group_col, GROUP_B)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(is_a).alias("n_a"), F.count_if(is_b).alias("n_b")]
    for name in center_sets:
        sq = F.col(f"{name}_sq_dist")
        aggs += [F.avg(F.when(is_a, sq)).alias(f"{name}_cost_a"), F.avg(F.when(is_b, sq)).alias(f"{name}_cost_b")]
    out = df.groupBy(zone_col).agg(*aggs)
    phis = [F.greatest(f"{name}_cost_a", f"{name}_cost_b").alias(f"{name}_phi") for name in center_sets]
    cols = [zone_col, "n", "n_a", "n_b"]
    for name, phi in zip(center_sets, phis):
        cols += [f"{name}_cost_a", f"{name}_cost_b", phi]
    return out.select(*cols)


def point_duplicates_profile(points: DataFrame, point_col: str = "point", group_col: str = "grp") -> DataFrame:
    """Repeated points and label conflicts.

    ``n_rows``, ``distinct_rows`` (distinct point and label), ``distinct_points``,
    ``both_labels`` (points seen with A and with B) and ``other_labels`` (rows
    labelled neither A nor B). One shuffle on the point: each task first
    reduces its rows to one per (point, label).
    """
    is_a = _is(group_col, GROUP_A)
    is_b = _is(group_col, GROUP_B)
    per_pair = points.groupBy(point_col, group_col).agg(F.count(F.lit(1)).alias("rows"))
    per_point = per_pair.groupBy(point_col).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("labels"),
        F.max(is_a.cast("int")).alias("has_a"),
        F.max(is_b.cast("int")).alias("has_b"),
        F.sum(F.when(~(is_a | is_b), F.col("rows")).otherwise(0)).alias("other"),
    )
    return per_point.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("labels"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_points"),
        F.count_if((F.col("has_a") == 1) & (F.col("has_b") == 1)).alias("both_labels"),
        F.coalesce(F.sum("other"), F.lit(0)).cast("long").alias("other_labels"),
    )


def cluster_separation(points: DataFrame, centers: Centers) -> DataFrame:
    """Per centre with points, how much nearer they are to it than to their second nearest centre.

    A point's separation is ``(b - a) / b`` for its distances ``a`` and ``b``
    to the two, and 0 where ``b`` is 0. ``cluster_id, n, separation, rival_id,
    overall``: the mean over the centre's points, the second nearest centre of
    most of them, and the mean over all points. With one centre only ``n`` is set.
    """
    sq = F.expr(distances_sql("`point`", centers.coords))
    ids = F.expr(ids_literal(centers.ids))
    order = F.array_sort(F.transform(sq, lambda d, i: F.struct(d.alias("sq"), F.get(ids, i).alias("id"))))
    a, b = F.sqrt("own.sq"), F.sqrt("rival.sq")
    pairs = (
        points.select(order.alias("o"))
        .select(F.get("o", F.lit(0)).alias("own"), F.get("o", F.lit(1)).alias("rival"))
        .groupBy(F.col("own.id").alias("cluster_id"), F.col("rival.id").alias("rival_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(b == 0, 0.0).otherwise((b - a) / b)).alias("s"))
    )
    # At most one row per pair of centres is left here.
    everything = Window.partitionBy(F.lit(0))
    return (
        pairs.groupBy("cluster_id")
        .agg(
            F.sum("n").alias("n"), F.sum("s").alias("s"),
            F.max_by("rival_id", F.struct("n", -F.col("rival_id"))).alias("rival_id"),
        )
        .select(
            "cluster_id", "n", (F.col("s") / F.col("n")).alias("separation"), "rival_id",
            (F.sum("s").over(everything) / F.sum("n").over(everything)).alias("overall"),
        )
    )
