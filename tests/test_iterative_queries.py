"""Iterative clustering queries against a plain NumPy implementation of the same rounds.

The NumPy version works on the collected test points (a few thousand rows)
and follows the definitions directly: nearest centre with ties to the lowest
id, plain means, and the fair update's rules and bisection.
"""

from __future__ import annotations

import numpy as np
import pytest
from fairsketch.operators.centers import Centers
from fairsketch.operators.objectives import standard_objective
from fairsketch.plans import clustering
from fairsketch.sources import tables
from tests.support import data_dir

REL = 1e-7


def _load(spark, folder, center_set):
    pts = tables.trip_points(spark, folder).select("point", "grp").collect()
    x = np.array([r["point"] for r in pts], dtype=np.float64)
    g = np.array([r["grp"] for r in pts], dtype=object)
    cs = tables.start_centers(spark, folder, center_set).orderBy("cluster_id").collect()
    ids = [r["cluster_id"] for r in cs]
    c = np.array([r["center"] for r in cs], dtype=np.float64)
    return x, g, ids, c


def _assign(x, c):
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    k = d.argmin(axis=1)  # first minimum: ties go to the lowest position
    return k, d[np.arange(len(x)), k]


def _lloyd(x, c):
    k, _ = _assign(x, c)
    new = c.copy()
    for j in range(len(c)):
        if (k == j).any():
            new[j] = x[k == j].mean(axis=0)
    return new


def _bisect(fa0, fb0, alphas, betas, ells, rounds=10):
    g = 0.5
    xs = [0.0] * len(ells)
    for t in range(1, rounds + 1):
        fa, fb = fa0, fb0
        for j, (a, b, ell) in enumerate(zip(alphas, betas, ells)):
            xs[j] = (1 - g) * b * ell / (g * a + (1 - g) * b)
            fa += a * xs[j] ** 2
            fb += b * (ell - xs[j]) ** 2
        if t == rounds or fa == fb:
            break
        g += 2.0 ** -(t + 1) if fa > fb else -(2.0 ** -(t + 1))
    return g, xs


def _fair(x, grp, c, min_size=5):
    k, _ = _assign(x, c)
    is_a, is_b = grp == "A", grp == "B"
    tot_a, tot_b = is_a.sum(), is_b.sum()
    new = c.copy()
    for j in range(len(c)):
        inj = k == j
        if not inj.any():
            continue
        xa, xb = x[inj & is_a], x[inj & is_b]
        if len(xa) < min_size or len(xb) < min_size:
            new[j] = x[inj].mean(axis=0)
            continue
        ma, mb = xa.mean(axis=0), xb.mean(axis=0)
        ell = float(np.sqrt(((ma - mb) ** 2).sum()))
        if ell == 0:
            new[j] = ma
            continue
        va = ((xa - ma) ** 2).sum() / len(xa)
        vb = ((xb - mb) ** 2).sum() / len(xb)
        _, xs = _bisect(va, vb, [len(xa) / tot_a], [len(xb) / tot_b], [ell])
        new[j] = ma + (xs[0] / ell) * (mb - ma)
    return new


def _joint(x, grp, c):
    k, _ = _assign(x, c)
    is_a, is_b = grp == "A", grp == "B"
    tot_a, tot_b = is_a.sum(), is_b.sum()
    new = c.copy()
    joint = []
    for j in range(len(c)):
        inj = k == j
        xa, xb = x[inj & is_a], x[inj & is_b]
        if not inj.any():
            continue
        if len(xa) == 0 and len(xb) == 0:
            new[j] = x[inj].mean(axis=0)
        elif len(xa) == 0 or len(xb) == 0:
            new[j] = (xa if len(xa) else xb).mean(axis=0)
        else:
            joint.append((j, xa, xb))
    if joint:
        ma = [xa.mean(axis=0) for _, xa, _ in joint]
        mb = [xb.mean(axis=0) for _, _, xb in joint]
        fa0 = sum(((xa - m) ** 2).sum() for (_, xa, _), m in zip(joint, ma)) / tot_a
        fb0 = sum(((xb - m) ** 2).sum() for (_, _, xb), m in zip(joint, mb)) / tot_b
        ells = [float(np.sqrt(((a - b) ** 2).sum())) for a, b in zip(ma, mb)]
        _, xs = _bisect(fa0, fb0, [len(xa) / tot_a for _, xa, _ in joint], [len(xb) / tot_b for _, _, xb in joint], ells)
        for (j, _, _), a, b, xj, ell in zip(joint, ma, mb, xs, ells):
            new[j] = a if ell == 0 else a + (xj / ell) * (b - a)
    return new


def _objectives(x, grp, c):
    _, sq = _assign(x, c)
    is_a, is_b = grp == "A", grp == "B"
    cost_a = sq[is_a].mean() if is_a.any() else 0.0
    cost_b = sq[is_b].mean() if is_b.any() else 0.0
    return sq.mean(), cost_a, cost_b, max(cost_a, cost_b)


def _centers_of(df):
    rows = sorted(df.select("cluster_id", "center").collect())
    return np.array([r["center"] for r in rows])


SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_fair_kmeans(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    for _ in range(5):
        c = _fair(x, g, c)
    np.testing.assert_allclose(_centers_of(clustering.fair_kmeans(spark, folder, "k8", 5)), c, rtol=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_joint_fair_kmeans(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    for _ in range(5):
        c = _joint(x, g, c)
    got = clustering.joint_fair_kmeans(spark, folder, "k8", 5)
    np.testing.assert_allclose(_centers_of(got), c, rtol=REL)
    assert got.first()["phi"] == pytest.approx(_objectives(x, g, c)[3], rel=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_fair_and_joint_steps(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8_dup")
    np.testing.assert_allclose(_centers_of(clustering.fair_centroid_step(spark, folder, "k8_dup")), _fair(x, g, c), rtol=REL)
    np.testing.assert_allclose(_centers_of(clustering.joint_fair_centroid_step(spark, folder, "k8_dup")), _joint(x, g, c), rtol=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_compare_fairness(spark, scale):
    folder = data_dir(scale)
    x, g, _, c0 = _load(spark, folder, "k8")
    std, fair = c0.copy(), c0.copy()
    for _ in range(5):
        std, fair = _lloyd(x, std), _fair(x, g, fair)
    got = {r["method"]: r for r in clustering.compare_fairness(spark, folder, "k8", 5).collect()}
    for method, c in (("standard", std), ("fair", fair)):
        delta, ca, cb, phi = _objectives(x, g, c)
        r = got[method]
        assert (r["delta"], r["cost_a"], r["cost_b"], r["phi"]) == pytest.approx((delta, ca, cb, phi), rel=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_converged_kmeans(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    tol, rounds, run = 1e-4, 20, 0
    while run < rounds:
        new = _lloyd(x, c)
        run += 1
        shift = float(np.sqrt(((new - c) ** 2).sum(axis=1)).max())
        c = new
        if shift <= tol:
            break
    got = clustering.converged_kmeans(spark, folder, "k8", tol, rounds)
    np.testing.assert_allclose(_centers_of(got), c, rtol=REL)
    assert got.first()["rounds"] == run


@pytest.mark.parametrize("scale", SCALES)
def test_kmeans_reassignments(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    want = []
    prev = None
    for r in range(1, 6):
        new = _lloyd(x, c)
        prev, c = c, new
        k_prev, _ = _assign(x, prev)
        k_now, _ = _assign(x, c)
        want.append((r, int((k_prev != k_now).sum()), float(np.sqrt(((c - prev) ** 2).sum(axis=1)).max())))
    got = sorted(tuple(r) for r in clustering.kmeans_reassignments(spark, folder, "k8", 5).collect())
    assert [r[:2] for r in got] == [w[:2] for w in want]
    assert [r[2] for r in got] == pytest.approx([w[2] for w in want], rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_best_of_inits(spark, scale):
    folder = data_dir(scale)
    best = None
    for name in sorted(("k8", "k8_alt", "k8_dup")):
        x, g, _, c = _load(spark, folder, name)
        for _ in range(5):
            c = _lloyd(x, c)
        delta = _objectives(x, g, c)[0]
        if best is None or delta < best[0]:
            best = (delta, name, c)
    got = clustering.best_of_inits_kmeans(spark, folder)
    assert got.first()["center_set"] == best[1]
    assert got.first()["delta"] == pytest.approx(best[0], rel=REL)
    np.testing.assert_allclose(_centers_of(got), best[2], rtol=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_fair_objective_trace(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k4")
    want = [_objectives(x, g, c)]
    for _ in range(3):
        c = _fair(x, g, c)
        want.append(_objectives(x, g, c))
    got = sorted(tuple(r) for r in clustering.fair_kmeans_objective_trace(spark, folder, "k4", 3).collect())
    assert [r[0] for r in got] == [0, 1, 2, 3]
    for r, w in zip(got, want):
        assert r[1:] == pytest.approx(w, rel=REL)


def test_library_kmeans_improves_on_its_seeding(spark):
    folder = data_dir("sf0.001")
    pts = tables.trip_points(spark, folder)
    seeds = Centers.from_df(clustering.parallel_init_centroids(spark, folder, 8, 42))
    final = Centers.from_df(clustering.standard_kmeans(spark, folder, 8, 20, 42))
    assert seeds.k == final.k == 8 and seeds.d == final.d == 2
    d0 = standard_objective(pts, seeds).first()[0]
    d1 = standard_objective(pts, final).first()[0]
    assert d1 <= d0 * (1 + 1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_fair_kmeans_reassignments(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    want = []
    for r in range(1, 4):
        prev, c = c, _fair(x, g, c)
        moved = int((_assign(x, prev)[0] != _assign(x, c)[0]).sum())
        want.append((r, moved, float(np.sqrt(((c - prev) ** 2).sum(axis=1)).max())))
    got = sorted(tuple(r) for r in clustering.fair_kmeans_reassignments(spark, folder, "k8", 3).collect())
    assert [r[:2] for r in got] == [w[:2] for w in want]
    assert [r[2] for r in got] == pytest.approx([w[2] for w in want], rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_joint_fair_objective_trace(spark, scale):
    folder = data_dir(scale)
    x, g, _, c = _load(spark, folder, "k8")
    want = [_objectives(x, g, c)]
    for _ in range(3):
        c = _joint(x, g, c)
        want.append(_objectives(x, g, c))
    got = sorted(tuple(r) for r in clustering.joint_fair_kmeans_objective_trace(spark, folder, "k8", 3).collect())
    assert [r[0] for r in got] == [0, 1, 2, 3]
    for r, w in zip(got, want):
        assert r[1:] == pytest.approx(w, rel=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_zone_fairness_comparison(spark, scale):
    folder = data_dir(scale)
    x, g, _, c0 = _load(spark, folder, "k8")
    zones = np.array([r["zone_id"] for r in tables.trip_points(spark, folder).select("zone_id").collect()])
    std, fair = c0.copy(), c0.copy()
    for _ in range(5):
        std, fair = _lloyd(x, std), _fair(x, g, fair)
    got = {r["zone_id"]: r for r in clustering.zone_fairness_comparison(spark, folder, "k8", 5).collect()}
    assert sorted(got) == sorted(set(zones.tolist()))
    for z, r in got.items():
        inz = zones == z
        assert (r["n"], r["n_a"], r["n_b"]) == (int(inz.sum()), int((inz & (g == "A")).sum()), int((inz & (g == "B")).sum()))
        for name, c in (("standard", std), ("fair", fair)):
            _, sq = _assign(x[inz], c)
            ca = sq[g[inz] == "A"].mean() if (g[inz] == "A").any() else None
            cb = sq[g[inz] == "B"].mean() if (g[inz] == "B").any() else None
            for got_cost, want_cost in ((r[f"{name}_cost_a"], ca), (r[f"{name}_cost_b"], cb)):
                assert (got_cost is None) == (want_cost is None)
                assert want_cost is None or got_cost == pytest.approx(want_cost, rel=REL)
            assert r[f"{name}_phi"] == pytest.approx(max(v for v in (ca, cb) if v is not None), rel=REL)


@pytest.mark.parametrize("scale", SCALES)
def test_zone_fair_kmeans(spark, scale):
    folder = data_dir(scale)
    x, g, ids, c0 = _load(spark, folder, "k8")
    zones = np.array([r["zone_id"] for r in tables.trip_points(spark, folder).select("zone_id").collect()])
    got = {}
    for r in clustering.zone_fair_kmeans(spark, folder, "k8", 3).collect():
        got.setdefault(r["zone_id"], []).append(r)
    assert sorted(got) == sorted(set(zones.tolist()))
    for z, rows in got.items():
        inz = zones == z
        xz, gz = x[inz], g[inz]
        c = c0.copy()
        for _ in range(3):
            c = _fair(xz, gz, c)
        rows.sort(key=lambda r: r["cluster_id"])
        assert [r["cluster_id"] for r in rows] == ids
        np.testing.assert_allclose(np.array([r["center"] for r in rows]), c, rtol=REL)
        _, ca, cb, phi = _objectives(xz, gz, c)
        assert (rows[0]["cost_a"], rows[0]["cost_b"], rows[0]["phi"]) == pytest.approx((ca, cb, phi), rel=REL)
        k, _ = _assign(xz, c)
        assert [(r["n_a"], r["n_b"]) for r in rows] == [
            (int(((k == j) & (gz == "A")).sum()), int(((k == j) & (gz == "B")).sum())) for j in range(len(ids))
        ]


def test_keyed_passes_agree_between_engines(spark):
    from fairsketch.operators.lloyd import keyed_moments

    folder = data_dir("odd")
    pts = tables.trip_points(spark, folder).select("zone_id", "point", "grp")
    start = Centers.from_df(tables.start_centers(spark, folder, "k8_dup"))
    runs = {z: start for z in range(0, 40, 3)}
    a = keyed_moments(pts, "zone_id", runs, engine="arrow")
    b = keyed_moments(pts, "zone_id", runs, engine="sql")
    assert sorted(a) == sorted(b)
    for z in a:
        assert sorted(a[z].clusters) == sorted(b[z].clusters)
        for cid, m in a[z].clusters.items():
            o = b[z].clusters[cid]
            assert (m.n, m.n_a, m.n_b) == (o.n, o.n_a, o.n_b)
            np.testing.assert_allclose(m.mean, o.mean, rtol=1e-9)
            assert m.sum_sq == pytest.approx(o.sum_sq, rel=1e-9, abs=1e-12)
