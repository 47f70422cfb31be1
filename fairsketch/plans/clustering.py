"""Clustering queries over a directory of tables.

Every function takes ``(spark, data_dir, ...)``, reads ``trip_points`` and
``start_centers`` from ``data_dir`` and returns a DataFrame. Points are every
``trip_points`` row, repeats included; group A is the label exactly ``A`` and
group B exactly ``B`` (other labels count only in totals). A point joins its
nearest centre by Euclidean distance, a tie going to the lowest cluster id.

Iterative queries cache the two columns they read, run one aggregation pass
per round that serves every run at once, and build their small result from
the gathered per-cluster figures. Where a query takes ``k`` and ``seed``, a
given ``k`` draws that many points as the start instead of a stored set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairsketch.operators import objectives, seeding
from fairsketch.operators.assign import assign_clusters as assign
from fairsketch.operators.assign import assign_columns
from fairsketch.operators.centers import CENTERS_SCHEMA, Centers
from fairsketch.operators.lloyd import (
    GROUP_A,
    GROUP_B,
    UPDATES,
    RunResult,
    iterate,
    iterate_keyed,
    prepare_points,
    run_moments,
)
from fairsketch.operators.order_statistics import kth_smallest
from fairsketch.operators.summaries import weighted_summary
from fairsketch.operators.trimming import trimmed_rounds
from fairsketch.sources import tables

DEFAULT_SET = "k8"
DEFAULT_ROUNDS = 5
DEFAULT_SEED = 42


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_points(spark, data_dir)


def _centers(spark: SparkSession, data_dir: str, center_set: str) -> Centers:
    centers = Centers.from_df(tables.start_centers(spark, data_dir, center_set))
    if centers.k == 0:
        raise ValueError(f"no start centres in set {center_set!r}")
    return centers


def start_from(
    spark: SparkSession,
    data_dir: str,
    points: DataFrame,
    center_set: str,
    k: int | None,
    seed: int,
    id_col: str = "point_id",
) -> Centers:
    """The stored start set, or, with ``k``, that many of the points, drawn with ``seed``."""
    if k is None:
        return _centers(spark, data_dir, center_set)
    return Centers.from_df(seeding.sample_centroids(points, k, seed, id_col))


def _run(spark: SparkSession, data_dir: str, starts: Sequence[Centers], rounds: int, methods, **kw) -> list[RunResult]:
    pts = prepare_points(_points(spark, data_dir))
    try:
        return iterate(pts, starts, rounds, methods, **kw)
    finally:
        pts.unpersist()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CENTER_T = T.ArrayType(T.DoubleType(), False)


# ------------------------------------------------------------------ counts, seeds, assignment


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and the rows of groups A and B."""
    return objectives.group_counts(_points(spark, data_dir))


def sample_centroids(spark: SparkSession, data_dir: str, k: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """K start centres drawn uniformly without replacement from the rows."""
    return seeding.sample_centroids(_points(spark, data_dir), k, seed)


def parallel_init_centroids(spark: SparkSession, data_dir: str, k: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means|| seeding of K centres with no Lloyd rounds."""
    return seeding.parallel_init_centroids(_points(spark, data_dir), k, seed)


def standard_kmeans(
    spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Spark ML k-means: k-means|| seeds, at most M rounds, tolerance 1e-4."""
    return seeding.standard_kmeans(_points(spark, data_dir), k, rounds, seed)


def assign_clusters(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Every point with its nearest centre and the squared distance to it."""
    centers = _centers(spark, data_dir, center_set)
    return assign(_points(spark, data_dir).select("point_id", "grp", "point"), centers).select(
        "point_id", "grp", "cluster_id", "sq_dist"
    )


# ------------------------------------------------------------------ objectives of fixed centres


def standard_objective(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Mean squared distance of every row to its nearest centre."""
    return objectives.standard_objective(_points(spark, data_dir), _centers(spark, data_dir, center_set))


def fair_objective(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Group costs of A and B and the larger of them."""
    return objectives.fair_objective(_points(spark, data_dir), _centers(spark, data_dir, center_set))


def cluster_statistics(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per centre, its coordinates and its A and B counts, zeros for empty clusters."""
    return objectives.cluster_statistics(_points(spark, data_dir), _centers(spark, data_dir, center_set), spark)


def cluster_balance(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per centre, how evenly it serves groups A and B: ``min(n_a/n_b, n_b/n_a)``."""
    stats = objectives.cluster_statistics(_points(spark, data_dir), _centers(spark, data_dir, center_set), spark)
    return objectives.cluster_balance(stats)


def cluster_group_costs(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per centre and group, how far that group's points lie from the centre."""
    return objectives.cluster_group_costs(_points(spark, data_dir), _centers(spark, data_dir, center_set), spark)


def cluster_group_moments(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per cluster and label: count, mean, spread and share of the label's total."""
    return objectives.cluster_group_moments(_points(spark, data_dir), _centers(spark, data_dir, center_set))


def cluster_separation(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per centre, how well separated its points are, and from which neighbour least."""
    return objectives.cluster_separation(_points(spark, data_dir), _centers(spark, data_dir, center_set))


def zone_group_costs(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """Per pickup zone, the A and B costs of the given centres."""
    return objectives.zone_group_costs(_points(spark, data_dir), _centers(spark, data_dir, center_set))


def point_duplicates_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated points and label conflicts before clustering."""
    return objectives.point_duplicates_profile(_points(spark, data_dir))


# ------------------------------------------------------------------ Lloyd rounds


def _centers_df(spark: SparkSession, centers: Centers) -> DataFrame:
    return centers.to_df(spark)


def lloyd_step(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """One Lloyd round: each centre with points moves to their mean."""
    return lloyd_kmeans(spark, data_dir, center_set, 1)


def lloyd_kmeans(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    rounds: int = DEFAULT_ROUNDS,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Exactly M Lloyd rounds from the given start set, with no convergence test."""
    start = start_from(spark, data_dir, _points(spark, data_dir), center_set, k, seed)
    res = _run(spark, data_dir, [start], rounds, "standard")[0]
    return _centers_df(spark, res.centers)


def converged_kmeans(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, tol: float = 1e-4, rounds: int = 20
) -> DataFrame:
    """Lloyd rounds until no centre moves more than ``tol``, or M rounds."""
    start = _centers(spark, data_dir, center_set)
    res = _run(spark, data_dir, [start], rounds, "standard", tol=tol)[0]
    rows = [(cid, list(c), res.rounds_run) for cid, c in zip(res.centers.ids, res.centers.coords)]
    return spark.createDataFrame(
        rows, _schema(("cluster_id", T.IntegerType()), ("center", CENTER_T), ("rounds", T.IntegerType()))
    )


def kmeans_reassignments(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Per round, points that changed cluster and the largest centre move."""
    return _reassignments(spark, data_dir, center_set, rounds, "standard")


def fair_kmeans_reassignments(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Per fair round, points that changed cluster and the largest centre move."""
    return _reassignments(spark, data_dir, center_set, rounds, "fair")


def _reassignments(spark: SparkSession, data_dir: str, center_set: str, rounds: int, method: str) -> DataFrame:
    start = _centers(spark, data_dir, center_set)
    res = _run(spark, data_dir, [start], rounds, method, track_moves=True)[0]
    rows = [(r, res.history[r].moved, res.shifts[r - 1]) for r in range(1, res.rounds_run + 1)]
    return spark.createDataFrame(
        rows, _schema(("round", T.IntegerType()), ("moved_points", T.LongType()), ("max_shift", T.DoubleType()))
    )


TRACE_SCHEMA = _schema(
    ("round", T.IntegerType()),
    ("delta", T.DoubleType()),
    ("cost_a", T.DoubleType()),
    ("cost_b", T.DoubleType()),
    ("phi", T.DoubleType()),
)


def _trace(spark: SparkSession, data_dir: str, center_set: str, rounds: int, method: str) -> DataFrame:
    start = _centers(spark, data_dir, center_set)
    res = _run(spark, data_dir, [start], rounds, method, final_moments=True)[0]
    rows = [(r, m.delta, m.cost_a, m.cost_b, m.phi) for r, m in enumerate(res.history)]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def kmeans_objective_trace(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Standard and fair objectives after each Lloyd round, from round 0."""
    return _trace(spark, data_dir, center_set, rounds, "standard")


def fair_kmeans_objective_trace(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Standard and fair objectives after each fair round, from round 0."""
    return _trace(spark, data_dir, center_set, rounds, "fair")


def joint_fair_kmeans_objective_trace(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Standard and fair objectives after each joint fair round, from round 0."""
    return _trace(spark, data_dir, center_set, rounds, "joint")


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    rounds: int = DEFAULT_ROUNDS,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Counts, M Lloyd rounds, both objectives and per-cluster group counts."""
    start = start_from(spark, data_dir, _points(spark, data_dir), center_set, k, seed)
    res = _run(spark, data_dir, [start], rounds, "standard", final_moments=True)[0]
    return report_rows(spark, res)


REPORT_SCHEMA = _schema(
    ("cluster_id", T.IntegerType()),
    ("center", CENTER_T),
    ("n_a", T.LongType()),
    ("n_b", T.LongType()),
    ("n", T.LongType()),
    ("total_a", T.LongType()),
    ("total_b", T.LongType()),
    ("delta", T.DoubleType()),
    ("phi", T.DoubleType()),
)


def report_rows(spark: SparkSession, res: RunResult) -> DataFrame:
    """One row per final centre with its group counts and the run's totals and objectives."""
    final = res.history[-1]
    rows = []
    for cid, c in zip(res.centers.ids, res.centers.coords):
        m = final.clusters.get(cid)
        rows.append(
            (cid, list(c), m.n_a if m else 0, m.n_b if m else 0, final.n, final.total_a, final.total_b, final.delta, final.phi)
        )
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def k_sweep_starts(spark: SparkSession, data_dir: str, max_k: int = 16, center_set: str = "k16") -> list[Centers]:
    base = _centers(spark, data_dir, center_set)
    return [Centers(tuple(i for i in base.ids if i < k), tuple(c for i, c in zip(base.ids, base.coords) if i < k)) for k in range(1, max_k + 1)]


def kmeans_k_sweep(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, max_k: int = 16) -> DataFrame:
    """Objectives of Lloyd k-means for each K from 1 to 16, all runs sharing each pass."""
    starts = k_sweep_starts(spark, data_dir, max_k)
    results = _run(spark, data_dir, starts, rounds, "standard", final_moments=True)
    rows = [(k, r.history[-1].delta, r.history[-1].cost_a, r.history[-1].cost_b, r.history[-1].phi) for k, r in zip(range(1, max_k + 1), results)]
    return spark.createDataFrame(
        rows,
        _schema(("k", T.IntegerType()), ("delta", T.DoubleType()), ("cost_a", T.DoubleType()), ("cost_b", T.DoubleType()), ("phi", T.DoubleType())),
    )


def fairness_k_sweep(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, max_k: int = 16) -> DataFrame:
    """Per K, fair objective of standard and fair centres from the same start."""
    starts = k_sweep_starts(spark, data_dir, max_k)
    methods = ["standard"] * len(starts) + ["fair"] * len(starts)
    results = _run(spark, data_dir, starts + starts, rounds, methods, final_moments=True)
    rows = []
    for j, r in enumerate(results):
        k = j % len(starts) + 1
        m = r.history[-1]
        rows.append((k, methods[j], m.cost_a, m.cost_b, m.phi))
    return spark.createDataFrame(
        rows,
        _schema(("k", T.IntegerType()), ("method", T.StringType()), ("cost_a", T.DoubleType()), ("cost_b", T.DoubleType()), ("phi", T.DoubleType())),
    )


def best_of_inits_kmeans(
    spark: SparkSession, data_dir: str, center_sets: Sequence[str] = ("k8", "k8_alt", "k8_dup"), rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Lloyd k-means from several start sets; keep the lowest standard objective."""
    names = sorted(center_sets)
    starts = [_centers(spark, data_dir, s) for s in names]
    results = _run(spark, data_dir, starts, rounds, "standard", final_moments=True)
    best = min(range(len(names)), key=lambda i: (results[i].history[-1].delta, names[i]))
    res = results[best]
    rows = [(names[best], cid, list(c), res.history[-1].delta) for cid, c in zip(res.centers.ids, res.centers.coords)]
    return spark.createDataFrame(
        rows, _schema(("center_set", T.StringType()), ("cluster_id", T.IntegerType()), ("center", CENTER_T), ("delta", T.DoubleType()))
    )


# ------------------------------------------------------------------ fair rounds


STEP_SCHEMA = _schema(("cluster_id", T.IntegerType()), ("center", CENTER_T), ("rule", T.StringType()), ("gamma", T.DoubleType()))


def _step(spark: SparkSession, data_dir: str, center_set: str, method: str) -> DataFrame:
    start = _centers(spark, data_dir, center_set)
    pts = prepare_points(_points(spark, data_dir))
    try:
        moments = run_moments(pts, [start])[0]
    finally:
        pts.unpersist()
    upd = UPDATES[method](start, moments)
    rows = [(cid, list(c), upd.rules[cid], upd.gammas[cid]) for cid, c in zip(upd.centers.ids, upd.centers.coords)]
    return spark.createDataFrame(rows, STEP_SCHEMA)


def fair_centroid_step(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """One fair round: per-cluster bisection between the group means, with fallbacks."""
    return _step(spark, data_dir, center_set, "fair")


def joint_fair_centroid_step(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET) -> DataFrame:
    """One fair round with one bisection weight shared by all clusters."""
    return _step(spark, data_dir, center_set, "joint")


def fair_kmeans(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    rounds: int = DEFAULT_ROUNDS,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Exactly M fair rounds from the given start set."""
    start = start_from(spark, data_dir, _points(spark, data_dir), center_set, k, seed)
    res = _run(spark, data_dir, [start], rounds, "fair")[0]
    return _centers_df(spark, res.centers)


def joint_fair_kmeans(spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Exactly M joint fair rounds, with the fair objective of the final centres."""
    start = _centers(spark, data_dir, center_set)
    res = _run(spark, data_dir, [start], rounds, "joint", final_moments=True)[0]
    phi = res.history[-1].phi
    rows = [(cid, list(c), phi) for cid, c in zip(res.centers.ids, res.centers.coords)]
    return spark.createDataFrame(rows, _schema(("cluster_id", T.IntegerType()), ("center", CENTER_T), ("phi", T.DoubleType())))


def compare_fairness(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    rounds: int = DEFAULT_ROUNDS,
    k: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group costs of standard and fair centres computed from the same start."""
    start = start_from(spark, data_dir, _points(spark, data_dir), center_set, k, seed)
    results = _run(spark, data_dir, [start, start], rounds, ["standard", "fair"], final_moments=True)
    rows = [(name, r.history[-1].cost_a, r.history[-1].cost_b, r.history[-1].phi, r.history[-1].delta) for name, r in zip(("standard", "fair"), results)]
    return spark.createDataFrame(
        rows,
        _schema(("method", T.StringType()), ("cost_a", T.DoubleType()), ("cost_b", T.DoubleType()), ("phi", T.DoubleType()), ("delta", T.DoubleType())),
    )


def zone_fairness_comparison(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Per pickup zone, the A and B costs of standard and of fair centres from the same start.

    Shows where the fair update moves cost between the groups. Columns
    ``zone_id, n, n_a, n_b`` and ``standard_cost_a, standard_cost_b,
    standard_phi, fair_cost_a, fair_cost_b, fair_phi``.
    """
    start = _centers(spark, data_dir, center_set)
    std, fair = _run(spark, data_dir, [start, start], rounds, ["standard", "fair"])
    return objectives.zone_cost_comparison(_points(spark, data_dir), {"standard": std.centers, "fair": fair.centers})


def zone_fair_kmeans(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fair centres fitted per pickup zone: each zone's points clustered on their own.

    Every zone starts from the same start set and takes exactly M fair
    rounds, weighing its groups against the zone's own A and B totals. All
    zones share each pass over the points. One row per zone and centre:
    ``zone_id, cluster_id, center, n_a, n_b`` and the zone's ``cost_a,
    cost_b, phi`` under its final centres.
    """
    start = _centers(spark, data_dir, center_set)
    pts = prepare_points(_points(spark, data_dir), keep=["zone_id"])
    try:
        zones = [r[0] for r in pts.select("zone_id").distinct().collect()]
        results = iterate_keyed(pts, "zone_id", {z: start for z in zones}, rounds, "fair")
    finally:
        pts.unpersist()
    rows = []
    for z in sorted(results):
        res = results[z]
        m = res.history[-1]
        for cid, c in zip(res.centers.ids, res.centers.coords):
            cm = m.clusters.get(cid)
            rows.append((z, cid, list(c), cm.n_a if cm else 0, cm.n_b if cm else 0, m.cost_a, m.cost_b, m.phi))
    return spark.createDataFrame(
        rows,
        _schema(
            ("zone_id", T.IntegerType()),
            ("cluster_id", T.IntegerType()),
            ("center", CENTER_T),
            ("n_a", T.LongType()),
            ("n_b", T.LongType()),
            ("cost_a", T.DoubleType()),
            ("cost_b", T.DoubleType()),
            ("phi", T.DoubleType()),
        ),
    )


# ------------------------------------------------------------------ outliers and the worst served


def trimmed_kmeans(
    spark: SparkSession,
    data_dir: str,
    center_set: str = DEFAULT_SET,
    rounds: int = DEFAULT_ROUNDS,
    keep_per_thousand: int = 999,
) -> DataFrame:
    """K-means that badly located points can't pull: each round leaves out the farthest of every thousand.

    One row per centre: ``cluster_id, center, n_kept, n_dropped, cutoff``.
    """
    start = _centers(spark, data_dir, center_set)
    points = prepare_points(_points(spark, data_dir))
    try:
        centers, counts, cutoff = trimmed_rounds(points, start, rounds, keep_per_thousand)
    finally:
        points.unpersist()
    rows = [(i, list(c), *counts.get(i, (0, 0)), cutoff) for i, c in zip(centers.ids, centers.coords)]
    return spark.createDataFrame(
        rows,
        _schema(("cluster_id", T.IntegerType()), ("center", CENTER_T), ("n_kept", T.LongType()),
                ("n_dropped", T.LongType()), ("cutoff", T.DoubleType())),
    )


def served_distance_quantiles(
    spark: SparkSession, data_dir: str, center_set: str = DEFAULT_SET, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """How far the usual and the worst-served points of each group lie from standard and from fair centres.

    ``method, grp, n, p50, p90, p99, max_dist``: exact quantiles, always a
    distance that occurs; nulls for a group without points.
    """
    start = _centers(spark, data_dir, center_set)
    points = prepare_points(_points(spark, data_dir))
    methods, percents = ("standard", "fair"), (50, 90, 99)
    served = points.where(F.col("grp").isin(GROUP_A, GROUP_B))
    distances = None
    try:
        for method, res in zip(methods, iterate(points, [start, start], rounds, methods)):
            served = assign_columns(served, res.centers, prefix=f"{method}_")
        pairs = [F.struct(F.concat(F.lit(f"{m} "), "grp").alias("key"), F.sqrt(f"{m}_sq_dist").alias("value")) for m in methods]
        distances = served.select(F.inline(F.array(*pairs))).persist(StorageLevel.MEMORY_AND_DISK)
        sizes = {r.key: (r.n, r.far) for r in distances.groupBy("key").agg(F.count("*").alias("n"), F.max("value").alias("far")).collect()}
        wanted = [(key, -(-q * n // 100)) for key, (n, _) in sizes.items() for q in percents]
        found = iter(kth_smallest(distances, wanted))
        quantiles = {key: [next(found) for _ in percents] for key in sizes}
    finally:
        points.unpersist()
        if distances is not None:
            distances.unpersist()
    rows = []
    for method in methods:
        for grp in (GROUP_A, GROUP_B):
            n, far = sizes.get(f"{method} {grp}", (0, None))
            rows.append((method, grp, n, *quantiles.get(f"{method} {grp}", [None] * 3), far))
    return spark.createDataFrame(
        rows,
        _schema(("method", T.StringType()), ("grp", T.StringType()), ("n", T.LongType()),
                *[(c, T.DoubleType()) for c in ("p50", "p90", "p99", "max_dist")]),
    )


# ------------------------------------------------------------------ many centres, many trials


def pickup_stops_job(
    spark: SparkSession, data_dir: str, k: int = 1000, rounds: int = DEFAULT_ROUNDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Place ``k`` pickup stops by fair rounds and show whom each one serves.

    The stops start at the points of different rows, drawn with ``seed``; all
    rows are used if there are fewer than ``k``. One row per stop, unused ones
    too: ``cluster_id, start, center, n_a, n_b, cost_a, cost_b`` (mean squared
    distances, null for a group that it doesn't serve) and ``phi`` of all stops.
    """
    pts = prepare_points(_points(spark, data_dir), keep=["point_id"])
    try:
        start = Centers.from_df(seeding.sample_centroids(pts, k, seed))
        res = iterate(pts, [start], rounds, "fair", final_moments=True, engine="near")[0] if start.k else None
    finally:
        pts.unpersist()
    rows = []
    for cid, first, last in zip(start.ids, start.coords, res.centers.coords if res else ()):
        m = res.history[-1].clusters.get(cid)
        n_a, n_b = (m.n_a, m.n_b) if m else (0, 0)
        costs = (m.sum_sq_a / n_a if n_a else None, m.sum_sq_b / n_b if n_b else None)
        rows.append((cid, list(first), list(last), n_a, n_b, *costs, res.history[-1].phi))
    return spark.createDataFrame(
        rows,
        "cluster_id int, start array<double>, center array<double>, n_a long, n_b long, "
        "cost_a double, cost_b double, phi double",
    )


def fair_point_summary(spark: SparkSession, data_dir: str, max_rows: int = 10_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """At most ``max_rows`` weighted points with nearly the group costs of all: ``grp, point, weight``.

    Labels other than A and B are summed up as ``other``. Trying many starts or
    numbers of centres on the summary costs next to nothing.
    """
    grp = F.when(F.col("grp").isin(GROUP_A, GROUP_B), F.col("grp")).otherwise("other")
    pts = prepare_points(_points(spark, data_dir).withColumn("grp", grp), keep=["point_id"])
    try:
        rows = [(g, *row) for g in (GROUP_A, GROUP_B, "other") for row in weighted_summary(pts, g, max_rows // 3, seed)]
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "grp string, point array<double>, weight double")
