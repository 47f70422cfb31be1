"""Randomized cases against plain-Python versions of the same rules.

Each test builds many cases from a fixed seed and checks them in one Spark
job, so the comparison is broad without a Spark round trip per case.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fairsketch.functions.parsing import strict_double, strict_long
from fairsketch.operators import admission, frequency

WS = " \t\n\x0b\x0c\r"
INT_MIN, INT_MAX = -(2**63), 2**63 - 1


def _py_long(s: str):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def _random_text(rng: random.Random) -> str:
    pieces = ["", " ", "\t", "\r", "+", "-", "0", "00", "7", "12", "9223372036854775807", "9223372036854775808",
              "e3", ".", ",", "x", "1F", "٣", "Ａ", "nan", "inf"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))


def test_strict_long_matches_python(spark):
    rng = random.Random(11)
    cases = sorted({_random_text(rng) for _ in range(4000)})
    df = spark.createDataFrame([(c,) for c in cases], "v string").select("v", strict_long(F.col("v")).alias("x"))
    got = {r["v"]: r["x"] for r in df.collect()}
    assert got == {c: _py_long(c) for c in cases}


def _py_double(s: str):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return None
    v = float(t)
    return v if v not in (float("inf"), float("-inf")) else None


def test_strict_double_matches_python(spark):
    rng = random.Random(12)
    pieces = [" ", "+", "-", "1", "25", ".", "5", "e", "E", "-3", "400", "nan", "inf", ",", "x"]
    cases = sorted({"".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(3000)})
    df = spark.createDataFrame([(c,) for c in cases], "v string").select("v", strict_double(F.col("v")).alias("x"))
    got = {r["v"]: r["x"] for r in df.collect()}
    assert got == {c: _py_double(c) for c in cases}


@pytest.mark.parametrize("seed", range(6))
def test_top_k_with_ties_matches_python(spark, seed):
    rng = random.Random(seed)
    freqs = [(i, rng.choice([1, 1, 2, 3, 5, 5, 8, rng.randint(1, 50)])) for i in range(rng.randint(1, 60))]
    k = rng.randint(1, 70)
    counts = sorted((f for _, f in freqs), reverse=True)
    cut = counts[min(k, len(counts)) - 1]
    want = sorted((i, f) for i, f in freqs if f >= cut)
    df = spark.createDataFrame(freqs, "item long, freq long")
    assert sorted(tuple(r) for r in frequency.heavy_hitters(df, k).collect()) == want


@pytest.mark.parametrize("seed", range(6))
def test_admission_matches_python(spark, seed):
    rng = random.Random(100 + seed)
    n_batches = rng.randint(1, 40)
    rows = []
    sizes = {}
    for b in range(n_batches):
        size = rng.choice([0, 0, 1, 2, 5, rng.randint(1, 30)])
        if size:
            sizes[b * rng.randint(1, 3)] = size
    for b, size in sizes.items():
        rows += [(b, rng.randint(-5, 5)) for _ in range(size)]
    if not rows:
        rows, sizes = [(0, 1)], {0: 1}
    threshold = rng.randint(1, max(2, sum(sizes.values())))
    want, before = [], 0
    for b in sorted(sizes):
        want.append((b, sizes[b], before, before < threshold))
        before += sizes[b]
    items = spark.createDataFrame(rows, "batch_id long, item long")
    got = sorted(tuple(r) for r in admission.admit_batches(items, threshold).collect())
    assert got == want
    # Small blocks force the two-level running total across many blocks.
    sized = items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("size"))
    got_small = sorted(tuple(r) for r in admission.running_before(sized, "batch_id", "size", block=3).collect())
    assert got_small == sorted((b, s, p) for b, s, p, _ in want)
