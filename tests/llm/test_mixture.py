"""Source mixtures: targets, fitted lengths and the documents taken."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairsketch.llm.mixture import fit_lengths, knapsack, mix_sources


def test_knapsack_against_every_choice():
    rnd = random.Random(1)
    for _ in range(60):
        sizes = rnd.sample(range(1, 30), 4)
        counts = [rnd.randint(0, 3) for _ in sizes]
        budget = rnd.randint(0, 90)
        sums = [sum(s * c for s, c in zip(sizes, x)) for x in itertools.product(*(range(c + 1) for c in counts))]
        taken = knapsack(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(s * t for s, t in zip(sizes, taken)) == max(x for x in sums if x <= budget)


def test_lengths_meet_large_budgets():
    sizes, counts = np.arange(1, 3000), np.full(2999, 50)
    total = int((sizes * counts).sum())
    for budget in (0, 1, total // 3, total - 1, total):
        assert int((sizes * fit_lengths(sizes, counts, budget)).sum()) == budget


def test_long_documents_against_every_choice():
    assert fit_lengths(np.array([34_000, 36_000, 50_000]), np.ones(3), 70_000).tolist() == [1, 1, 0]
    rnd = random.Random(2)
    for longest, off in ((300_000, 0), (40_000_000, 0.0005)):
        for _ in range(25):
            sizes = sorted(rnd.sample(range(longest // 50, longest), 5))
            counts = [rnd.randint(1, 3) for _ in sizes]
            budget = rnd.randint(40_000, min(3 * longest, 1_000_000 if not off else 3 * longest))
            sums = [sum(s * c for s, c in zip(sizes, x)) for x in itertools.product(*(range(c + 1) for c in counts))]
            taken = fit_lengths(np.array(sizes), np.array(counts), budget)
            assert all(0 <= t <= c for t, c in zip(taken, counts))
            best = max(x for x in sums if x <= budget)
            assert best * (1 - off) <= int((np.array(sizes) * taken).sum()) <= best


def expected_targets(sizes: dict, share: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= each * weight[s]}
        if not full:
            return target | {s: each * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_mix(spark, n):
    rnd = random.Random(n)
    rows = [(None if i % 50 == 0 else i // 2, rnd.choice(["b", "a", "é", "hot", "hot", "hot", None]), rnd.choice([0, 1, 7, 7, 7, 40, 900])) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, w long").withColumn("taken", F.lit("x"))
    mixed = mix_sources(docs, F.col("w"))
    found = mixed.collect()
    assert sorted(map(str, ((r.doc_id, r.source, r.size) for r in found))) == sorted(map(str, rows))
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs, F.col("w")).collect()))
    sizes = collections.Counter()
    taken = collections.Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    want = expected_targets(sizes, 1.5) if n else {}
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert taken[r.source] == pytest.approx(r.target, abs=8 if n > 1 else 900)
