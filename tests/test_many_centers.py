"""Nearest centres among many, the stops job and the weighted summary, against plain NumPy."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from fairsketch.functions.nearest import NearCenters, square_distances
from fairsketch.operators.centers import Centers
from fairsketch.operators.lloyd import iterate, prepare_points
from fairsketch.plans import clustering
from tests.support import data_dir


@pytest.mark.parametrize("k", [1, 2, 65, 1000])
@pytest.mark.parametrize("d", [1, 2, 5])
def test_same_centers_as_comparing_all(k, d):
    rng = np.random.default_rng(k + d)
    spread = rng.normal(size=(4000, d)) * rng.choice([0.01, 1, 50], size=(4000, 1))
    for x in (spread, np.round(spread), np.zeros((300, d))):  # rounded coordinates give ties and repeated centres
        centers = x[rng.integers(0, len(x), k)]
        best, least, _ = NearCenters(centers).find(x)
        distances = square_distances(x[:, None], centers[None])
        assert (best == distances.argmin(axis=1)).all()
        assert (least == distances.min(axis=1)).all()


def test_most_centers_are_skipped():
    x = np.random.default_rng(1).normal(size=(20000, 2))
    assert NearCenters(x[:1000]).find(x)[2] < len(x) * 1000 / 5


def _table(spark, folder):
    rows = spark.read.parquet(f"{folder}/trip_points.parquet").select("grp", "point").collect()
    grp = np.array([r.grp if r.grp in ("A", "B") else "other" for r in rows])
    return grp, np.array([r.point for r in rows])


def _nearest(x, centers):
    distances = square_distances(x[:, None], centers[None])
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stops_are_those_of_plain_fair_rounds(spark, scale):
    folder = data_dir(scale)
    stops = clustering.pickup_stops_job(spark, folder, k=300, rounds=2).orderBy("cluster_id").collect()
    pts = prepare_points(spark.read.parquet(f"{folder}/trip_points.parquet"))
    plain = iterate(pts, [Centers.of((r.cluster_id, r.start) for r in stops)], 2, "fair", engine="arrow")[0]
    pts.unpersist()
    assert np.allclose([r.center for r in stops], plain.centers.coords, rtol=0, atol=1e-9)
    grp, x = _table(spark, folder)
    near, least = _nearest(x, np.array([r.center for r in stops]))
    for r in stops:
        for g, n, cost in (("A", r.n_a, r.cost_a), ("B", r.n_b, r.cost_b)):
            own = least[(near == r.cluster_id) & (grp == g)]
            assert n == len(own) and (cost == pytest.approx(own.mean(), abs=1e-12) if n else cost is None)
        assert r.phi == pytest.approx(max(least[grp == g].mean() for g in "AB"))


def test_fewer_points_than_stops(spark, scratch_dir):
    for n in (0, 3):
        rows = [(i, 0, "A", [float(i), 0.0]) for i in range(n)]
        spark.createDataFrame(rows, "point_id long, zone_id int, grp string, point array<double>").write.mode(
            "overwrite"
        ).parquet(f"{scratch_dir}/trip_points.parquet")
        assert clustering.pickup_stops_job(spark, scratch_dir).count() == n
        summary = clustering.fair_point_summary(spark, scratch_dir).collect()
        assert sorted((r.grp, *r.point, r.weight) for r in summary) == [("A", float(i), 0.0, 1.0) for i in range(n)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_summary_costs_what_all_points_cost(spark, scale):
    folder = data_dir(scale)
    summary = clustering.fair_point_summary(spark, folder).collect()
    assert len(summary) <= 10_000 and min(r.weight for r in summary) > 0
    grp, x = _table(spark, folder)
    s_grp, s_x, weight = (np.array(v) for v in zip(*summary))
    sets = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/start_centers.parquet").collect():
        sets[r.center_set].append(r.center)
    rng = np.random.default_rng(5)
    tried = [np.array(c) for c in sets.values() if len(c) <= 16] + [x[rng.integers(0, len(x), k)] for k in range(1, 17)]
    for centers in tried:
        near, least = _nearest(x, centers)
        s_near, s_least = _nearest(s_x, centers)
        for g in ("A", "B", "other"):
            rows, own = grp == g, s_grp == g
            assert weight[own].sum() == pytest.approx(rows.sum(), rel=1e-6)
            assert np.average(s_least[own], weights=weight[own]) == pytest.approx(least[rows].mean(), rel=0.03)
            moved = np.bincount(s_near[own], weight[own], len(centers)) - np.bincount(near[rows], minlength=len(centers))
            assert abs(moved).max() <= 0.05 * rows.sum()
