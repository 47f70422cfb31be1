"""Exact order statistics, trimmed k-means, distance quantiles and the daily refit, against NumPy."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.operators.order_statistics import kth_smallest
from fairsketch.plans import clustering, recentering
from fairsketch.sources import tables
from tests.support import data_dir
from tests.test_iterative_queries import _assign, _fair, _load, _lloyd, _objectives

SCALES = ["sf0.001", "odd"]


def test_kth_smallest_with_ties_and_outliers(spark):
    rnd = random.Random(1)
    values = {
        "ties": [float(rnd.randrange(5)) for _ in range(300)],
        "far": [rnd.random() for _ in range(300)] + [1e12, 1e-300, 0.0],
        "one": [3.5],
    }
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, value double")
    wanted = [(k, r) for k, vs in values.items() for r in {1, len(vs) // 3 + 1, len(vs)}]
    assert kth_smallest(rows, wanted) == [sorted(values[k])[r - 1] for k, r in wanted]


@pytest.mark.parametrize("scale,keep", [("sf0.001", 999), ("sf0.001", 900), ("odd", 999), ("odd", 1000)])
def test_trimmed_kmeans(spark, scale, keep):
    x, _, ids, c = _load(spark, data_dir(scale), "k8")
    rank = -(-keep * len(x) // 1000)

    def judged(c):
        k, sq = _assign(x, c)
        cutoff = np.sort(np.sqrt(sq))[rank - 1]
        return k, np.sqrt(sq) <= cutoff, cutoff

    for _ in range(5):
        k, kept, _ = judged(c)
        c = np.array([x[(k == j) & kept].mean(axis=0) if ((k == j) & kept).any() else c[j] for j in range(len(c))])
    k, kept, cutoff = judged(c)
    found = clustering.trimmed_kmeans(spark, data_dir(scale), keep_per_thousand=keep).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in found] == ids
    assert np.allclose([r.center for r in found], c, rtol=1e-9)
    assert [(r.n_kept, r.n_dropped) for r in found] == [(((k == j) & kept).sum(), ((k == j) & ~kept).sum()) for j in range(len(c))]
    assert all(r.cutoff == pytest.approx(cutoff, rel=1e-7) for r in found)


@pytest.mark.parametrize("scale", SCALES)
def test_served_distance_quantiles(spark, scale):
    x, grp, _, c = _load(spark, data_dir(scale), "k8")
    standard, fair = c, c
    for _ in range(5):
        standard, fair = _lloyd(x, standard), _fair(x, grp, fair)
        fair = fair[0] if isinstance(fair, tuple) else fair
    found = {(r.method, r.grp): r for r in clustering.served_distance_quantiles(spark, data_dir(scale)).collect()}
    assert len(found) == 4
    for method, centers in (("standard", standard), ("fair", fair)):
        dist = np.sqrt(_assign(x, centers)[1])
        for g in "AB":
            d, r = np.sort(dist[grp == g]), found[method, g]
            assert r.n == len(d)
            want = [d[-(-q * len(d) // 100) - 1] for q in (50, 90, 99, 100)]
            assert [r.p50, r.p90, r.p99, r.max_dist] == pytest.approx(want, rel=1e-6)


def test_daily_recentering_goes_on_from_the_last_stored_day(spark, scratch_dir):
    source = data_dir("odd")
    day = F.date_format("picked_at", "yyyy-MM-dd")
    rows = tables.read_table(spark, source, "trip_points")
    days = [r.d for r in rows.where("picked_at is not null").select(day.alias("d")).distinct().orderBy("d").limit(4).collect()]
    parts = Path(scratch_dir)
    for name, upto in (("first", days[1]), ("all", days[3])):
        rows.where(day <= upto).write.parquet(str(parts / name / "trip_points.parquet"))
        tables.read_table(spark, source, "start_centers").write.parquet(str(parts / name / "start_centers.parquet"))
    state = str(parts / "state")
    first = recentering.daily_recentering_job(spark, str(parts / "first"), state_dir=state).orderBy("day").collect()
    again = recentering.daily_recentering_job(spark, str(parts / "all"), state_dir=state).orderBy("day").collect()
    assert [str(r.day) for r in first] == days[:2] and [str(r.day) for r in again] == days
    assert again[:2] == first

    _, _, _, c = _load(spark, source, "k8")
    points = rows.where("picked_at is not null").select(day.alias("d"), "grp", "point").collect()
    for r in again:
        x = np.array([p.point for p in points if p.d == str(r.day)])
        grp = np.array([p.grp for p in points if p.d == str(r.day)], dtype=object)
        start = c
        for _ in range(5):
            c = _fair(x, grp, c)
            c = c[0] if isinstance(c, tuple) else c
        before, after = _objectives(x, grp, start), _objectives(x, grp, c)
        assert (r.n, r.n_a, r.n_b) == (len(x), (grp == "A").sum(), (grp == "B").sum())
        assert r.phi_before == pytest.approx(before[-1], rel=1e-6) and r.phi_after == pytest.approx(after[-1], rel=1e-6)
        assert r.max_shift == pytest.approx(np.sqrt(((c - start) ** 2).sum(axis=1)).max(), rel=1e-6)
