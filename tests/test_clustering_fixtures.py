"""Hand-made clustering inputs with ties, empty clusters and every fair rule."""

from __future__ import annotations

import pytest

from fairsketch.operators import objectives
from fairsketch.operators.assign import assign_clusters
from fairsketch.operators.centers import Centers
from fairsketch.operators.lloyd import fair_update, iterate, joint_fair_update, lloyd_update, run_moments

SCHEMA = "point array<double>, grp string"


def points(spark, spec):
    rows = []
    for copies, x, y, g in spec:
        rows += [([float(x), float(y)], g)] * copies
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def centers(*coords):
    return Centers.of(enumerate(coords))


X1 = [(1, 0, 0, "A"), (1, 2, 0, "A"), (1, 4, 0, "B"), (1, 4, 3, "B"), (1, 5, 0, "C")]
X1_CENTERS = centers((0, 0), (4, 0), (100, 100))


def test_counts_and_assignment_with_tie(spark):
    df = points(spark, X1)
    assert tuple(objectives.group_counts(df).first()) == (5, 2, 2)
    assigned = sorted((tuple(r.point), r.cluster_id, r.sq_dist) for r in assign_clusters(df, X1_CENTERS).collect())
    assert assigned == [((0.0, 0.0), 0, 0.0), ((2.0, 0.0), 0, 4.0), ((4.0, 0.0), 1, 0.0), ((4.0, 3.0), 1, 9.0), ((5.0, 0.0), 1, 1.0)]


def test_objectives_and_cluster_statistics(spark):
    df = points(spark, X1)
    assert objectives.standard_objective(df, X1_CENTERS).first().delta == pytest.approx(2.8)
    fair = objectives.fair_objective(df, X1_CENTERS).first()
    assert (fair.cost_a, fair.cost_b, fair.phi) == pytest.approx((2.0, 4.5, 4.5))
    stats = sorted((r.cluster_id, r.n_a, r.n_b) for r in objectives.cluster_statistics(df, X1_CENTERS, spark).collect())
    assert stats == [(0, 2, 0), (1, 0, 2), (2, 0, 0)]


def test_lloyd_step_keeps_empty_centre(spark):
    moments = run_moments(points(spark, X1), [X1_CENTERS])[0]
    new = lloyd_update(X1_CENTERS, moments).centers
    assert new.coords[0] == pytest.approx((1.0, 0.0))
    assert new.coords[1] == pytest.approx((13 / 3, 1.0))
    assert new.coords[2] == (100.0, 100.0)


def test_sql_and_arrow_passes_agree(spark):
    df = points(spark, X1)
    for a, b in zip(run_moments(df, [X1_CENTERS], engine="sql"), run_moments(df, [X1_CENTERS], engine="arrow")):
        assert a.clusters.keys() == b.clusters.keys()
        for cid in a.clusters:
            x, y = a.clusters[cid], b.clusters[cid]
            assert (x.n, x.n_a, x.n_b) == (y.n, y.n_a, y.n_b)
            assert x.sum_sq == pytest.approx(y.sum_sq)
            assert x.mean == pytest.approx(y.mean)


X2_CENTERS = centers((0, 0), (1000, 1000))


@pytest.mark.parametrize(
    "spec,rule,center,gamma",
    [
        ([(4, 0, 0, "A"), (12, 4, 0, "B")], "small", (3.0, 0.0), None),
        ([(5, 1, 1, "A"), (5, 1, 1, "B")], "equal", (1.0, 1.0), None),
        ([(5, 0, 0, "A"), (15, 4, 0, "B")], "fair", (2.0, 0.0), 0.5),
        ([(3, 0, 10, "A"), (3, 0, -10, "A"), (5, 4, 0, "B")], "fair", (0.00390625, 0.0), 1023 / 1024),
    ],
)
def test_fair_update_rules(spark, spec, rule, center, gamma):
    moments = run_moments(points(spark, spec), [X2_CENTERS])[0]
    upd = fair_update(X2_CENTERS, moments)
    assert upd.rules == {0: rule, 1: "empty"}
    assert upd.centers.coords[0] == pytest.approx(center, abs=1e-12)
    assert upd.centers.coords[1] == (1000.0, 1000.0)
    assert upd.gammas[0] == (pytest.approx(gamma) if gamma is not None else None)


X3 = [(5, 0, 0, "A"), (15, 4, 0, "B"), (15, 100, 0, "A"), (5, 104, 0, "B")]
X3_CENTERS = centers((2, 0), (102, 0))


def test_per_cluster_and_joint_fair_steps(spark):
    df = points(spark, X3)
    moments = run_moments(df, [X3_CENTERS])[0]

    plain = lloyd_update(X3_CENTERS, moments).centers
    assert plain.coords == (pytest.approx((3.0, 0.0)), pytest.approx((101.0, 0.0)))
    assert objectives.fair_objective(df, plain).first().phi == pytest.approx(3.0)

    fair = fair_update(X3_CENTERS, moments)
    assert fair.centers.coords[0] == pytest.approx((2.536640, 0.0), abs=1e-6)
    assert fair.centers.coords[1] == pytest.approx((101.463360, 0.0), abs=1e-6)
    assert fair.gammas == {0: pytest.approx(649 / 1024), 1: pytest.approx(375 / 1024)}
    assert objectives.fair_objective(df, fair.centers).first().phi == pytest.approx(3.214702, abs=1e-6)

    joint = joint_fair_update(X3_CENTERS, moments)
    assert joint.centers.coords == (pytest.approx((3.0, 0.0)), pytest.approx((101.0, 0.0)))
    assert list(joint.gammas.values()) == [0.5, 0.5]
    assert set(joint.rules.values()) == {"joint"}


def test_joint_fallback_rules(spark):
    df = points(spark, [(2, 0, 0, "A"), (3, 50, 0, "C"), (2, 100, 0, "B")])
    cs = centers((0, 0), (50, 0), (100, 0), (1000, 1000))
    upd = joint_fair_update(cs, run_moments(df, [cs])[0])
    assert upd.rules == {0: "one_group", 1: "mean", 2: "one_group", 3: "empty"}
    assert upd.centers.coords[:3] == ((0.0, 0.0), (50.0, 0.0), (100.0, 0.0))


def test_lloyd_never_raises_delta_and_counts_add_up(spark):
    df = points(spark, X3 + [(4, 50, 7, "A"), (3, -20, 3, "B"), (2, 10, 10, "Z")])
    res = iterate(df, [centers((0, 0), (1, 0), (200, 0))], 4, "standard", final_moments=True)[0]
    deltas = [m.delta for m in res.history]
    assert all(b <= a + 1e-12 for a, b in zip(deltas, deltas[1:]))
    for m in res.history:
        assert (m.n, m.total_a, m.total_b) == (49, 24, 23)
        assert sum(c.n for c in m.clusters.values()) == 49


def test_delta_at_most_phi_when_every_label_is_a_or_b(spark):
    df = points(spark, X3)
    m = run_moments(df, [centers((0, 0), (1, 0), (200, 0))])[0]
    assert m.delta <= m.phi


def test_result_does_not_depend_on_partitioning(spark):
    df = points(spark, X3 + [(4, 50, 7, "A")])
    start = [centers((0, 0), (60, 0))]
    one = iterate(df.coalesce(1), start, 3, "fair")[0].centers
    many = iterate(df.repartition(7), start, 3, "fair")[0].centers
    for a, b in zip(one.coords, many.coords):
        assert a == pytest.approx(b, rel=1e-12)
