"""Lloyd iterations for standard and group-fair k-means.

One pass over the points computes, for every centre of every run, the moments
that any of the centre updates needs: counts, coordinate sums, per-group
means and spreads, and sums of squared distances. The pass is a single
``groupBy(run, cluster_id)`` whose partial aggregation leaves each map task
with at most (runs x K) rows, so only O(K*d) values per partition are
shuffled however many points there are and however unevenly they fall into
clusters. The driver then gathers those bounded rows, moves the centres and
plans the next pass from the new literal centres.

Several independent runs (different start sets, different K, standard and
fair updates) share each pass: every point is assigned under every run's
centres and the assignments are aggregated together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.nearest import NearCenters
from fairsketch.functions.vectors import centers_literal, ids_literal, nearest_position_sql, unrolled_distances_sql
from fairsketch.operators.centers import Centers

GROUP_A = "A"
GROUP_B = "B"


@dataclass(frozen=True)
class ClusterMoments:
    """Aggregates of the points nearest to one centre."""

    n: int
    n_a: int
    n_b: int
    sum_sq: float
    sum_sq_a: float
    sum_sq_b: float
    mean: tuple[float, ...]
    mean_a: tuple[float, ...] | None
    mean_b: tuple[float, ...] | None
    var_a: float | None  # mean squared distance of the A points to mean_a
    var_b: float | None
    moved: int = 0  # points whose nearest centre differs under the previous centres


@dataclass
class RunMoments:
    """The moments of every non-empty cluster of one run, by cluster id."""

    clusters: dict[int, ClusterMoments] = field(default_factory=dict)

    @property
    def n(self) -> int:
        return sum(m.n for m in self.clusters.values())

    @property
    def total_a(self) -> int:
        return sum(m.n_a for m in self.clusters.values())

    @property
    def total_b(self) -> int:
        return sum(m.n_b for m in self.clusters.values())

    @property
    def moved(self) -> int:
        return sum(m.moved for m in self.clusters.values())

    @property
    def delta(self) -> float | None:
        """Mean squared distance of all points to their nearest centre."""
        n = self.n
        return sum(m.sum_sq for m in self.clusters.values()) / n if n else None

    @property
    def cost_a(self) -> float:
        """Mean squared distance of the A points; 0 when there are none."""
        n = self.total_a
        return sum(m.sum_sq_a for m in self.clusters.values()) / n if n else 0.0

    @property
    def cost_b(self) -> float:
        n = self.total_b
        return sum(m.sum_sq_b for m in self.clusters.values()) / n if n else 0.0

    @property
    def phi(self) -> float:
        """Fair objective: the larger of the two group costs."""
        return max(self.cost_a, self.cost_b)


def prepare_points(
    points: DataFrame, point_col: str = "point", group_col: str = "grp", keep: Sequence[str] = ()
) -> DataFrame:
    """Project to the columns the passes read and keep them for the loop.

    ``keep`` names further columns to carry (a key for keyed clustering). An
    input with fewer partitions than the cluster has task slots (one large
    file, say) is spread out once, so that every pass runs in parallel. The
    cache is rebuilt from the source by lineage if an executor is lost.
    """
    grp = F.col(group_col) if group_col in points.columns else F.lit(None).cast("string")
    df = points.select(*keep, F.col(point_col).alias("point"), grp.alias("grp"))
    slots = points.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# How a pass computes its per-cluster partial sums: "arrow" (NumPy over Arrow
# batches in each task; measured 3x to 20x faster than "sql" at one to
# sixteen runs), "sql" (unrolled arithmetic in generated code, no Python) or
# "near" (as "arrow", but comparing each point only with the centres around
# it; for hundreds of centres). All find the same centres.
DEFAULT_ENGINE = "arrow"
_SUM_FIELDS = ("n", "n_a", "n_b", "sum_sq", "sum_sq_a", "sum_sq_b", "moved")


def _stat_names(d: int) -> list[str]:
    return list(_SUM_FIELDS) + [f"{k}{i}" for i in range(d) for k in ("s", "sa", "sb")]


def _partials_sql(points: DataFrame, runs, previous, group_a, group_b) -> DataFrame:
    """Per-row assignment in generated code, then one row per (run, cluster) after partial aggregation."""
    d = runs[0].d
    dist_cols, pos_cols, entries = [], [], []
    for r, centers in enumerate(runs):
        dist_cols.append(F.expr(unrolled_distances_sql("point", centers.coords)).alias(f"_d{r}"))
        pos_cols.append(F.expr(nearest_position_sql(f"_d{r}")).alias(f"_k{r}"))
        ids = ids_literal(centers.ids)
        fields = [f"{r} AS run", f"element_at({ids}, _k{r}) AS cluster_id", f"element_at(_d{r}, _k{r}) AS sq_dist"]
        lit = centers_literal(centers.coords)
        fields += [f"point[{i}] - element_at({lit}, _k{r})[{i}] AS y{i}" for i in range(d)]
        if previous is not None:
            prev = previous[r]
            dist_cols.append(F.expr(unrolled_distances_sql("point", prev.coords)).alias(f"_p{r}"))
            pos_cols.append(F.expr(nearest_position_sql(f"_p{r}")).alias(f"_q{r}"))
            fields.append(f"cast(element_at({ids_literal(prev.ids)}, _q{r}) != element_at({ids}, _k{r}) as bigint) AS moved")
        else:
            fields.append("0L AS moved")
        entries.append("struct(" + ", ".join(fields) + ")")
    with_d = points.select("point", "grp", *dist_cols)
    with_k = with_d.select("point", "grp", *[c for c in with_d.columns if c.startswith("_")], *pos_cols)
    exploded = with_k.select("grp", F.expr("inline(array(" + ", ".join(entries) + "))"))
    return exploded.groupBy("run", "cluster_id").agg(*_moment_aggs(d, group_a, group_b))


def _moment_aggs(d: int, group_a: str, group_b: str) -> list:
    """Sums over rows of ``grp, sq_dist, moved, y0..y{d-1}`` that the centre updates need."""
    is_a = F.col("grp") == group_a
    is_b = F.col("grp") == group_b
    sq = F.col("sq_dist")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_a).alias("n_a"),
        F.count_if(is_b).alias("n_b"),
        F.sum(sq).alias("sum_sq"),
        F.coalesce(F.sum(F.when(is_a, sq)), F.lit(0.0)).alias("sum_sq_a"),
        F.coalesce(F.sum(F.when(is_b, sq)), F.lit(0.0)).alias("sum_sq_b"),
        F.sum("moved").alias("moved"),
    ]
    for i in range(d):
        y = F.col(f"y{i}")
        aggs += [
            F.sum(y).alias(f"s{i}"),
            F.coalesce(F.sum(F.when(is_a, y)), F.lit(0.0)).alias(f"sa{i}"),
            F.coalesce(F.sum(F.when(is_b, y)), F.lit(0.0)).alias(f"sb{i}"),
        ]
    return aggs


def _partials_near(points: DataFrame, runs, previous, group_a, group_b) -> DataFrame:
    """As ``_partials_arrow``, with most of the centres skipped."""
    return _partials_arrow(points, runs, previous, group_a, group_b, skip=True)


def _partials_arrow(points: DataFrame, runs, previous, group_a, group_b, skip: bool = False) -> DataFrame:
    """Per-batch assignment and partial sums with NumPy; Spark merges the partials.

    Each task turns its Arrow batches into a matrix, finds every point's
    nearest centre for every run with the same arithmetic as the SQL form
    (so ties and distances agree bit for bit), and emits one row per
    (run, cluster) it saw. Only those rows are shuffled.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    d = runs[0].d
    run_coords = [np.asarray(c.coords, dtype=np.float64).reshape(c.k, d) for c in runs]
    run_ids = [np.asarray(c.ids, dtype=np.int64) for c in runs]
    prev_coords = [np.asarray(c.coords, dtype=np.float64).reshape(c.k, d) for c in previous] if previous else None
    prev_ids = [np.asarray(c.ids, dtype=np.int64) for c in previous] if previous else None
    names = _stat_names(d)
    searches = {id(cs): NearCenters(cs) for cs in run_coords + (prev_coords or [])} if skip else {}
    run_search = [searches.get(id(cs)) for cs in run_coords]
    prev_search = [searches.get(id(cs)) for cs in prev_coords or []]

    def nearest(x, cs, search):
        if search:
            return search.find(x)[:2]
        diff = x[:, 0:1] - cs[None, :, 0]
        dist = diff * diff
        for i in range(1, d):
            diff = x[:, i : i + 1] - cs[None, :, i]
            dist = dist + diff * diff
        k = np.argmin(dist, axis=1)
        return k, dist[np.arange(len(k)), k]

    def partials(batches):
        acc = [np.zeros((len(ids), len(names))) for ids in run_ids]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pts = batch.column("point")
            x = pts.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            grp = batch.column("grp")
            is_a = pc.fill_null(pc.equal(grp, group_a), False).to_numpy(zero_copy_only=False)
            is_b = pc.fill_null(pc.equal(grp, group_b), False).to_numpy(zero_copy_only=False)
            for r, cs in enumerate(run_coords):
                kk = len(run_ids[r])
                k, sq = nearest(x, cs, run_search[r])
                y = x - cs[k]
                cols = {
                    "n": np.ones(len(k)),
                    "n_a": is_a.astype(np.float64),
                    "n_b": is_b.astype(np.float64),
                    "sum_sq": sq,
                    "sum_sq_a": np.where(is_a, sq, 0.0),
                    "sum_sq_b": np.where(is_b, sq, 0.0),
                    "moved": np.zeros(len(k)),
                }
                if prev_coords is not None:
                    kp, _ = nearest(x, prev_coords[r], prev_search[r])
                    cols["moved"] = (prev_ids[r][kp] != run_ids[r][k]).astype(np.float64)
                for i in range(d):
                    cols[f"s{i}"] = y[:, i]
                    cols[f"sa{i}"] = np.where(is_a, y[:, i], 0.0)
                    cols[f"sb{i}"] = np.where(is_b, y[:, i], 0.0)
                for j, name in enumerate(names):
                    acc[r][:, j] += np.bincount(k, weights=cols[name], minlength=kk)
        out_run, out_cid, out_cols = [], [], {name: [] for name in names}
        for r, a in enumerate(acc):
            seen = a[:, 0] > 0
            out_run.append(np.full(int(seen.sum()), r, dtype=np.int32))
            out_cid.append(run_ids[r][seen].astype(np.int32))
            for j, name in enumerate(names):
                out_cols[name].append(a[seen, j])
        arrays = [pa.array(np.concatenate(out_run)), pa.array(np.concatenate(out_cid))]
        for name in names:
            v = np.concatenate(out_cols[name])
            arrays.append(pa.array(np.rint(v).astype(np.int64) if name in ("n", "n_a", "n_b", "moved") else v))
        yield pa.RecordBatch.from_arrays(arrays, names=["run", "cluster_id", *names])

    schema = "run int, cluster_id int, " + ", ".join(
        f"{n} bigint" if n in ("n", "n_a", "n_b", "moved") else f"{n} double" for n in names
    )
    merged = points.mapInArrow(partials, schema)
    return merged.groupBy("run", "cluster_id").agg(*[F.sum(n).alias(n) for n in names])


def run_moments(
    points: DataFrame,
    runs: Sequence[Centers],
    previous: Sequence[Centers] | None = None,
    group_a: str = GROUP_A,
    group_b: str = GROUP_B,
    engine: str | None = None,
) -> list[RunMoments]:
    """One pass: the moments of every cluster of every run.

    ``points`` has columns ``point`` (array<double>) and ``grp``. With
    ``previous`` (one centre set per run) each cluster also counts the points
    whose nearest centre under ``previous`` was different.

    Only plain sums are aggregated, of offsets ``y = x - c`` from the centre
    ``c`` each point joined. Means follow as ``c + sum(y)/n`` and a group's
    spread around its own mean as ``sum(|y|^2)/n - |sum(y)/n|^2``; the offsets
    are small next to the raw coordinates, so the subtraction keeps its
    precision even when the coordinates are large and close together.
    """
    if not runs:
        return []
    d = runs[0].d
    engine = engine or DEFAULT_ENGINE
    builders = {"arrow": _partials_arrow, "sql": _partials_sql, "near": _partials_near}
    if engine not in builders:
        raise ValueError(f"unknown engine {engine!r}")
    rows = builders[engine](points, runs, previous, group_a, group_b).collect()
    return _moments_from_rows(rows, runs)


def _moments_from_rows(rows, runs: Sequence[Centers]) -> list[RunMoments]:
    """Turn gathered per-(run, cluster) sums into the moments of each run."""
    d = runs[0].d
    out = [RunMoments() for _ in runs]
    coords = [dict(zip(run.ids, run.coords)) for run in runs]
    for row in rows:
        r = row["run"]
        cid = row["cluster_id"]
        c = coords[r][cid]
        n, n_a, n_b = row["n"], row["n_a"], row["n_b"]
        sum_sq_a = row["sum_sq_a"] or 0.0
        sum_sq_b = row["sum_sq_b"] or 0.0
        off = [row[f"s{i}"] / n for i in range(d)]
        off_a = [row[f"sa{i}"] / n_a for i in range(d)] if n_a else None
        off_b = [row[f"sb{i}"] / n_b for i in range(d)] if n_b else None
        out[r].clusters[cid] = ClusterMoments(
            n=n,
            n_a=n_a,
            n_b=n_b,
            sum_sq=row["sum_sq"] or 0.0,
            sum_sq_a=sum_sq_a,
            sum_sq_b=sum_sq_b,
            mean=tuple(ci + oi for ci, oi in zip(c, off)),
            mean_a=tuple(ci + oi for ci, oi in zip(c, off_a)) if n_a else None,
            mean_b=tuple(ci + oi for ci, oi in zip(c, off_b)) if n_b else None,
            var_a=max(sum_sq_a / n_a - sum(o * o for o in off_a), 0.0) if n_a else None,
            var_b=max(sum_sq_b / n_b - sum(o * o for o in off_b), 0.0) if n_b else None,
            moved=row["moved"] or 0,
        )
    return out


# ---------------------------------------------------------------- centre updates


@dataclass(frozen=True)
class Update:
    """New centres after one round, with the rule each centre followed."""

    centers: Centers
    rules: dict[int, str]
    gammas: dict[int, float | None]


def lloyd_update(centers: Centers, moments: RunMoments) -> Update:
    """Move every centre with points to their mean; an empty one stays."""
    new = {cid: m.mean for cid, m in moments.clusters.items()}
    rules = {cid: ("mean" if cid in new else "empty") for cid in centers.ids}
    return Update(centers.replaced(new), rules, {cid: None for cid in centers.ids})


def _toward(ma: Sequence[float], mb: Sequence[float], w: float) -> tuple[float, ...]:
    return tuple(u + w * (v - u) for u, v in zip(ma, mb))


def _distance(u: Sequence[float], v: Sequence[float]) -> float:
    return sum((x - y) * (x - y) for x, y in zip(u, v)) ** 0.5


def balancing_weights(
    fixed: np.ndarray, shares: np.ndarray, apart: np.ndarray, rounds: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Weights at which the A and B costs of clusters meet, and where on the way from A to B mean that puts each centre.

    Every row is a problem of its own, whose clusters share one weight. ``apart``
    (problem, cluster) is the distance between a cluster's group means,
    ``shares`` (group, problem, cluster) its share of either group, and ``fixed``
    (group, problem) the cost that no weight changes. A weight starts at a half
    and moves by a quarter, an eighth and so on towards the costlier group,
    ``rounds - 1`` times; equal costs leave it where it is.
    """
    share_a, share_b = shares

    def from_a(weight: np.ndarray) -> np.ndarray:
        pull_a, pull_b = weight[:, None] * share_a, (1 - weight[:, None]) * share_b
        return pull_b * apart / (pull_a + pull_b)

    weight = np.full(len(apart), 0.5)
    for step in 0.5 ** np.arange(2, rounds + 1):
        x = from_a(weight)
        cost_a = fixed[0] + (share_a * x * x).sum(axis=1)
        cost_b = fixed[1] + (share_b * (apart - x) * (apart - x)).sum(axis=1)
        weight = weight + step * np.sign(cost_a - cost_b)
    return weight, from_a(weight)


def fair_update(
    centers: Centers,
    moments: RunMoments,
    min_group_size: int = 5,
    rounds: int = 10,
) -> Update:
    """One fair round, each cluster solved on its own.

    First rule that applies per cluster: ``empty`` (no points) keeps the
    centre; ``small`` (fewer than ``min_group_size`` A or B points) takes the
    mean of all its points; ``equal`` (equal group means) takes that mean;
    otherwise ``fair`` places the centre between the A and B means by a
    bisection on the cluster's own costs, with group weights taken relative to
    the whole table's A and B counts.
    """
    total_a, total_b = moments.total_a, moments.total_b
    new: dict[int, tuple[float, ...]] = {}
    rules: dict[int, str] = {}
    gammas: dict[int, float | None] = {}
    for cid in centers.ids:
        m = moments.clusters.get(cid)
        gammas[cid] = None
        if m is None:
            rules[cid] = "empty"
            continue
        if m.n_a < min_group_size or m.n_b < min_group_size:
            rules[cid] = "small"
            new[cid] = m.mean
            continue
        rules[cid] = "equal" if _distance(m.mean_a, m.mean_b) == 0 else "fair"
        new[cid] = m.mean_a
    fair = [cid for cid, rule in rules.items() if rule == "fair"]
    if fair:
        ms = [moments.clusters[cid] for cid in fair]
        apart = np.array([[_distance(m.mean_a, m.mean_b)] for m in ms])
        shares = np.array([[[m.n_a / total_a] for m in ms], [[m.n_b / total_b] for m in ms]])
        fixed = np.array([[m.var_a for m in ms], [m.var_b for m in ms]])
        weights, places = balancing_weights(fixed, shares, apart, rounds)
        for cid, m, g, part in zip(fair, ms, weights.tolist(), (places / apart)[:, 0].tolist()):
            gammas[cid] = g
            new[cid] = _toward(m.mean_a, m.mean_b, part)
    return Update(centers.replaced(new), rules, gammas)


def joint_fair_update(centers: Centers, moments: RunMoments, rounds: int = 10) -> Update:
    """One fair round with a single weight shared by all clusters.

    Clusters with no points keep their centre (``empty``); clusters with
    points of neither group take the mean of all their points (``mean``);
    clusters with only one group take that group's mean (``one_group``). The
    rest share one weight g found by bisection on the summed costs (``joint``).
    """
    total_a, total_b = moments.total_a, moments.total_b
    new: dict[int, tuple[float, ...]] = {}
    rules: dict[int, str] = {}
    joint: list[int] = []
    for cid in centers.ids:
        m = moments.clusters.get(cid)
        if m is None:
            rules[cid] = "empty"
        elif m.n_a == 0 and m.n_b == 0:
            rules[cid] = "mean"
            new[cid] = m.mean
        elif m.n_a == 0 or m.n_b == 0:
            rules[cid] = "one_group"
            new[cid] = m.mean_a if m.n_a else m.mean_b
        else:
            joint.append(cid)
    gammas: dict[int, float | None] = {cid: None for cid in centers.ids}
    if joint:
        ms = [moments.clusters[cid] for cid in joint]
        fixed = np.array([[sum(m.n_a * m.var_a for m in ms) / total_a], [sum(m.n_b * m.var_b for m in ms) / total_b]])
        shares = np.array([[[m.n_a / total_a for m in ms]], [[m.n_b / total_b for m in ms]]])
        apart = np.array([[_distance(m.mean_a, m.mean_b) for m in ms]])
        weights, places = balancing_weights(fixed, shares, apart, rounds)
        for cid, m, x, ell in zip(joint, ms, places[0].tolist(), apart[0].tolist()):
            rules[cid] = "joint"
            gammas[cid] = float(weights[0])
            new[cid] = m.mean_a if ell == 0 else _toward(m.mean_a, m.mean_b, x / ell)
    return Update(centers.replaced(new), rules, gammas)


UPDATES: dict[str, Callable[[Centers, RunMoments], Update]] = {
    "standard": lloyd_update,
    "fair": fair_update,
    "joint": joint_fair_update,
}


# ---------------------------------------------------------------- the loop


@dataclass
class RunResult:
    """Where one run ended, and what each round saw."""

    start: Centers
    centers: Centers
    rounds_run: int
    history: list[RunMoments]  # moments under the centres after 0, 1, ... rounds
    shifts: list[float]  # largest centre move of each round
    last_update: Update | None


def iterate(
    points: DataFrame,
    starts: Sequence[Centers],
    rounds: int,
    methods: Sequence[str] | str = "standard",
    final_moments: bool = False,
    track_moves: bool = False,
    tol: float | None = None,
    engine: str | None = None,
) -> list[RunResult]:
    """Run several k-means runs side by side for ``rounds`` rounds.

    ``points`` has columns ``point`` and ``grp`` and should be cached by the
    caller (see ``prepare_points``). Each round is one pass that serves every
    run. With ``final_moments`` one more pass measures the final centres, so
    ``history`` holds ``rounds + 1`` entries. With ``tol`` a run stops after
    the first round in which no centre moves farther than ``tol``. ``engine``
    is how the passes find nearest centres (see ``DEFAULT_ENGINE``).
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    if isinstance(methods, str):
        methods = [methods] * len(starts)
    results = [RunResult(s, s, 0, [], [], None) for s in starts]
    active = list(range(len(starts)))
    prev: list[Centers | None] = [None] * len(starts)
    for _ in range(rounds):
        if not active:
            break
        use_prev = track_moves and all(prev[i] is not None for i in active)
        moments = run_moments(
            points,
            [results[i].centers for i in active],
            [prev[i] for i in active] if use_prev else None,
            engine=engine,
        )
        still = []
        for i, m in zip(active, moments):
            res = results[i]
            res.history.append(m)
            upd = UPDATES[methods[i]](res.centers, m)
            shift = res.centers.max_shift(upd.centers)
            prev[i] = res.centers
            res.centers = upd.centers
            res.last_update = upd
            res.rounds_run += 1
            res.shifts.append(shift)
            if tol is None or shift > tol:
                still.append(i)
        active = still
    if final_moments or track_moves:
        use_prev = track_moves and all(p is not None for p in prev)
        moments = run_moments(points, [r.centers for r in results], prev if use_prev else None, engine=engine)
        for res, m in zip(results, moments):
            res.history.append(m)
    return results


# ---------------------------------------------------------------- one clustering per key


def keyed_moments(
    points: DataFrame,
    key_col: str,
    runs: Mapping[object, Centers],
    group_a: str = GROUP_A,
    group_b: str = GROUP_B,
    engine: str | None = None,
) -> dict[object, RunMoments]:
    """One pass: the moments of each key's own run, every row joining only its key's run.

    ``points`` has ``point``, ``grp`` and ``key_col``. The centres of all keys
    are one literal array indexed by the key's position, so each row computes
    distances to its own key's K centres only; rows of keys without a run are
    skipped. One grouping by (run, cluster) with partial aggregation gives
    every key's moments, however unevenly the rows fall over the keys.
    ``engine`` is ``"arrow"`` (NumPy over Arrow batches, the default) or
    ``"sql"`` (higher-order functions in the JVM); both give the same sums.
    """
    keys = sorted(runs)
    if not keys:
        return {}
    order = [runs[k] for k in keys]
    d = order[0].d
    if any(c.d != d for c in order):
        raise ValueError("every run needs centres of the same dimension")
    engine = engine or DEFAULT_ENGINE
    if engine == "arrow":
        rows = _keyed_partials_arrow(points, key_col, keys, order, group_a, group_b).collect()
        return dict(zip(keys, _moments_from_rows(rows, order)))
    if engine != "sql":
        raise ValueError(f"unknown engine {engine!r}")
    key_lit = "array(" + ", ".join(repr(k) if isinstance(k, str) else str(int(k)) for k in keys) + ")"
    cen = "array(" + ", ".join(centers_literal(c.coords) for c in order) + ")"
    ids = "array(" + ", ".join(ids_literal(c.ids) for c in order) + ")"
    own = f"element_at({cen}, _run + 1)"
    dist = f"transform({own}, c -> " + " + ".join(f"(point[{i}] - c[{i}]) * (point[{i}] - c[{i}])" for i in range(d)) + ")"
    with_run = points.select(
        "point", "grp", F.expr(f"cast(array_position({key_lit}, `{key_col}`) as int) - 1").alias("_run")
    ).where("_run >= 0")
    with_d = with_run.select("point", "grp", "_run", F.expr(dist).alias("_d"))
    with_k = with_d.select("point", "grp", "_run", "_d", F.expr(nearest_position_sql("_d")).alias("_k"))
    cols = [
        F.col("_run").alias("run"),
        F.expr(f"element_at(element_at({ids}, _run + 1), _k)").alias("cluster_id"),
        F.col("grp"),
        F.expr("element_at(_d, _k)").alias("sq_dist"),
        F.lit(0).cast("long").alias("moved"),
    ] + [F.expr(f"point[{i}] - element_at({own}, _k)[{i}]").alias(f"y{i}") for i in range(d)]
    rows = with_k.select(*cols).groupBy("run", "cluster_id").agg(*_moment_aggs(d, group_a, group_b)).collect()
    return dict(zip(keys, _moments_from_rows(rows, order)))


def iterate_keyed(
    points: DataFrame,
    key_col: str,
    starts: Mapping[object, Centers],
    rounds: int,
    method: str = "standard",
    final_moments: bool = True,
) -> dict[object, RunResult]:
    """Cluster the rows of every key on their own, all keys sharing each pass.

    Each key's run starts from its own centres and takes exactly ``rounds``
    rounds of ``method``; a key's fair update weighs its groups against that
    key's own A and B totals. With ``final_moments`` one more pass measures
    the final centres.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    results = {k: RunResult(c, c, 0, [], [], None) for k, c in starts.items()}
    for _ in range(rounds):
        moments = keyed_moments(points, key_col, {k: r.centers for k, r in results.items()})
        for k, res in results.items():
            m = moments.get(k, RunMoments())
            res.history.append(m)
            upd = UPDATES[method](res.centers, m)
            res.shifts.append(res.centers.max_shift(upd.centers))
            res.centers = upd.centers
            res.last_update = upd
            res.rounds_run += 1
    if final_moments:
        moments = keyed_moments(points, key_col, {k: r.centers for k, r in results.items()})
        for k, res in results.items():
            res.history.append(moments.get(k, RunMoments()))
    return results


def _keyed_partials_arrow(points: DataFrame, key_col: str, keys, order: Sequence[Centers], group_a, group_b) -> DataFrame:
    """Per batch, each key's rows against that key's centres with NumPy; Spark merges the partials."""
    import pyarrow as pa
    import pyarrow.compute as pc

    d = order[0].d
    coords = [np.asarray(c.coords, dtype=np.float64).reshape(c.k, d) for c in order]
    run_ids = [np.asarray(c.ids, dtype=np.int64) for c in order]
    position = {k: i for i, k in enumerate(keys)}
    names = _stat_names(d)

    def partials(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            key_arr = batch.column(key_col)
            present = pc.invert(pc.is_null(key_arr)).to_numpy(zero_copy_only=False)
            key = pc.fill_null(key_arr, 0).to_numpy(zero_copy_only=False)
            x_all = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            grp = batch.column("grp")
            a_all = pc.fill_null(pc.equal(grp, group_a), False).to_numpy(zero_copy_only=False)
            b_all = pc.fill_null(pc.equal(grp, group_b), False).to_numpy(zero_copy_only=False)
            for kv in np.unique(key[present]):
                r = position.get(kv.item())
                if r is None:
                    continue
                rows = present & (key == kv)
                x, is_a, is_b = x_all[rows], a_all[rows], b_all[rows]
                cs = coords[r]
                diff = x[:, 0:1] - cs[None, :, 0]
                dist = diff * diff
                for i in range(1, d):
                    diff = x[:, i : i + 1] - cs[None, :, i]
                    dist = dist + diff * diff
                k = np.argmin(dist, axis=1)
                sq = dist[np.arange(len(k)), k]
                y = x - cs[k]
                cols = {
                    "n": np.ones(len(k)),
                    "n_a": is_a.astype(np.float64),
                    "n_b": is_b.astype(np.float64),
                    "sum_sq": sq,
                    "sum_sq_a": np.where(is_a, sq, 0.0),
                    "sum_sq_b": np.where(is_b, sq, 0.0),
                    "moved": np.zeros(len(k)),
                }
                for i in range(d):
                    cols[f"s{i}"] = y[:, i]
                    cols[f"sa{i}"] = np.where(is_a, y[:, i], 0.0)
                    cols[f"sb{i}"] = np.where(is_b, y[:, i], 0.0)
                a = acc.setdefault(r, np.zeros((len(run_ids[r]), len(names))))
                for j, name in enumerate(names):
                    a[:, j] += np.bincount(k, weights=cols[name], minlength=len(run_ids[r]))
        out_run, out_cid, out_cols = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int32)], {n: [np.zeros(0)] for n in names}
        for r, a in acc.items():
            seen = a[:, 0] > 0
            out_run.append(np.full(int(seen.sum()), r, dtype=np.int32))
            out_cid.append(run_ids[r][seen].astype(np.int32))
            for j, name in enumerate(names):
                out_cols[name].append(a[seen, j])
        arrays = [pa.array(np.concatenate(out_run)), pa.array(np.concatenate(out_cid))]
        for name in names:
            v = np.concatenate(out_cols[name])
            arrays.append(pa.array(np.rint(v).astype(np.int64) if name in ("n", "n_a", "n_b", "moved") else v))
        yield pa.RecordBatch.from_arrays(arrays, names=["run", "cluster_id", *names])

    schema = "run int, cluster_id int, " + ", ".join(
        f"{n} bigint" if n in ("n", "n_a", "n_b", "moved") else f"{n} double" for n in names
    )
    merged = points.select(key_col, "point", "grp").mapInArrow(partials, schema)
    return merged.groupBy("run", "cluster_id").agg(*[F.sum(n).alias(n) for n in names])
