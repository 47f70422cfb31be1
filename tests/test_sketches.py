"""Count-Min and Count Sketch: a hand-worked fixture and properties on the stored stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fairsketch.operators import frequency
from fairsketch.operators.sketches import SketchSpec, estimates, load_specs, single, sketch_cells
from fairsketch.plans import frequency as plans
from fairsketch.sources import tables
from tests.support import data_dir

# Depth 2, width 4, prime 8191, with hand-chosen (a, b) pairs per row and role.
X4 = SketchSpec(
    "x4",
    width=4,
    prime=8191,
    cm=((1, 0), (4099, 7)),
    cs_bucket=((1, 1), (2731, 5)),
    cs_sign=((1, 0), (4096, 1)),
)
X4_ITEMS = [-1, 1, 1, 1, 1, 2, 2, 3, 3, 5, 8192]


def _freqs(spark, items):
    df = spark.createDataFrame([(x,) for x in items], "item long")
    return frequency.item_frequencies(df)


def _cells(df):
    return sorted(tuple(r) for r in df.collect())


def test_x4_cells(spark):
    cells = sketch_cells(_freqs(spark, X4_ITEMS), [X4])
    assert _cells(single(cells, "cm")) == [(0, 1, 6), (0, 2, 3), (0, 3, 2), (1, 0, 1), (1, 1, 2), (1, 2, 7), (1, 3, 1)]
    assert _cells(single(cells, "cs")) == [(0, 0, -1), (0, 2, -6), (0, 3, 2), (1, 0, -5), (1, 3, 4)]


def test_x4_estimates(spark):
    freqs = _freqs(spark, X4_ITEMS)
    cells = sketch_cells(freqs, [X4])
    probes = spark.createDataFrame([(x,) for x in (-1, 1, 2, 3, 4, 5, 8192)], "item long")
    got = {r["item"]: (r["cm_estimate"], r["cs_estimate"]) for r in estimates(probes, cells, [X4]).collect()}
    assert got == {-1: (1, 0), 1: (6, 6), 2: (3, 4), 3: (2, 4), 4: (0, got[4][1]), 5: (1, 6), 8192: (6, 6)}


def test_x4_heavy_hitters_and_errors(spark):
    freqs = _freqs(spark, X4_ITEMS)
    rep = plans.heavy_hitter_estimates(freqs, [X4], 2)
    assert sorted(r["item"] for r in rep.collect()) == [1, 2, 3]
    err = rep.agg(
        F.avg(F.abs(F.col("cm_estimate") - F.col("freq")) / F.col("freq")).alias("cm"),
        F.avg(F.abs(F.col("cs_estimate") - F.col("freq")) / F.col("freq")).alias("cs"),
    ).first()
    assert err["cm"] == pytest.approx(1 / 3)
    assert err["cs"] == pytest.approx(5 / 6)
    summary = frequency.item_summary(freqs).first()
    assert tuple(summary) == (11, 6, 8192)


def test_top_k_rejects_non_positive_k(spark):
    with pytest.raises(ValueError):
        frequency.heavy_hitters(_freqs(spark, X4_ITEMS), 0)


def test_top_k_above_distinct_count_returns_every_item(spark):
    assert frequency.heavy_hitters(_freqs(spark, X4_ITEMS), 50).count() == 6


# ------------------------------------------------------------------ brute force on stored data


def _py_hash(a, b, p, x):
    return (a * x + b) % p  # Python's % is non-negative, as the sketches need


def _brute_force(freqs: dict[int, int], spec: SketchSpec):
    cm = {}
    cs = {}
    for x, f in freqs.items():
        for r in range(spec.depth):
            bcm = _py_hash(*spec.cm[r], spec.prime, x) % spec.width
            cm[(r, bcm)] = cm.get((r, bcm), 0) + f
            bcs = _py_hash(*spec.cs_bucket[r], spec.prime, x) % spec.width
            sign = 1 if _py_hash(*spec.cs_sign[r], spec.prime, x) % 2 == 0 else -1
            cs[(r, bcs)] = cs.get((r, bcs), 0) + sign * f

    def estimate(x):
        cm_e = min(cm.get((r, _py_hash(*spec.cm[r], spec.prime, x) % spec.width), 0) for r in range(spec.depth))
        vals = sorted(
            (1 if _py_hash(*spec.cs_sign[r], spec.prime, x) % 2 == 0 else -1)
            * cs.get((r, _py_hash(*spec.cs_bucket[r], spec.prime, x) % spec.width), 0)
            for r in range(spec.depth)
        )
        return cm_e, vals[spec.depth // 2]

    return {k: v for k, v in cm.items() if v}, {k: v for k, v in cs.items() if v}, estimate


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_spec_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    freqs_df = plans.item_frequencies(spark, folder)
    freqs = {r["item"]: r["freq"] for r in freqs_df.collect()}
    specs = load_specs(tables.hash_params(spark, folder))
    cells = sketch_cells(freqs_df, list(specs.values()))
    probes = tables.probe_items(spark, folder).select("item").distinct()
    candidates = probes.union(freqs_df.select("item")).distinct()
    est = estimates(candidates, cells, list(specs.values())).collect()
    got_cells = {}
    for r in cells.collect():
        got_cells.setdefault((r["spec_id"], r["sketch"]), {})[(r["row_id"], r["bucket"])] = r["value"]
    for sid, spec in specs.items():
        cm, cs, estimate = _brute_force(freqs, spec)
        assert got_cells.get((sid, "cm"), {}) == cm
        assert got_cells.get((sid, "cs"), {}) == cs
        for r in (r for r in est if r["spec_id"] == sid):
            assert (r["cm_estimate"], r["cs_estimate"]) == estimate(r["item"]), (sid, r["item"])


def test_count_min_never_underestimates_and_rows_sum_to_n(spark):
    folder = data_dir("sf0.001")
    freqs = plans.item_frequencies(spark, folder)
    n = freqs.agg(F.sum("freq")).first()[0]
    specs = list(load_specs(tables.hash_params(spark, folder)).values())
    cells = sketch_cells(freqs, specs)
    row_sums = cells.where("sketch = 'cm'").groupBy("spec_id", "row_id").agg(F.sum("value").alias("s")).collect()
    assert row_sums and all(r["s"] == n for r in row_sums)
    est = estimates(freqs.select("item"), cells, specs).join(freqs, "item")
    assert est.where(F.col("cm_estimate") < F.col("freq")).count() == 0


def test_sketches_of_two_parts_add_to_the_whole(spark):
    folder = data_dir("sf0.001")
    items = plans.parse_item_stream(spark, folder).select("batch_id", "item")
    specs = list(load_specs(tables.hash_params(spark, folder)).values())
    keys = ["spec_id", "sketch", "row_id", "bucket"]

    def build(df):
        return sketch_cells(frequency.item_frequencies(df), specs)

    whole = {tuple(r[k] for k in keys): r["value"] for r in build(items).collect()}
    parts: dict[tuple, int] = {}
    for part in (items.where(F.col("batch_id") % 2 == 0), items.where(F.col("batch_id") % 2 == 1)):
        for r in build(part).collect():
            key = tuple(r[k] for k in keys)
            parts[key] = parts.get(key, 0) + r["value"]
    assert {k: v for k, v in parts.items() if v} == whole


def test_drawn_sketch_matches_brute_force(spark, scratch_dir):
    folder = data_dir("sf0.001")
    got = {r["item"]: r["estimate"] for r in plans.approx_item_frequencies(spark, folder, params_dir=f"{scratch_dir}/hp").collect()}
    spec = SketchSpec.draw("drawn", 5, 272, 7, 2_147_483_647)
    freqs = {r["item"]: r["freq"] for r in plans.item_frequencies(spark, folder).collect()}
    _, _, estimate = _brute_force(freqs, spec)
    assert set(got) == set(freqs)
    assert all(got[x] == estimate(x)[0] >= freqs[x] for x in freqs)
    saved = load_specs(spark.read.parquet(f"{scratch_dir}/hp"))["drawn"]
    assert saved == spec


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drawn_sketch_error_bound(spark, scratch_dir, scale):
    """Width 272 and depth 5 keep 98% of items within 0.01 N of their count."""
    folder = data_dir(scale)
    est = plans.approx_item_frequencies(spark, folder, params_dir=f"{scratch_dir}/hp")
    freqs = plans.item_frequencies(spark, folder)
    n = freqs.agg(F.sum("freq")).first()[0]
    j = est.join(freqs, "item", "full")
    assert j.where(F.col("estimate").isNull() | F.col("freq").isNull()).count() == 0
    assert j.where(F.col("estimate") < F.col("freq")).count() == 0
    share = j.agg(F.avg((F.col("estimate") <= F.col("freq") + 0.01 * n).cast("double"))).first()[0]
    assert share >= 0.98
