"""Frequent and trending items of the stream, against plain counts of the same lines."""

from __future__ import annotations

import collections
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fairsketch.sources import tables
from fairsketch.sources.item_lines import classify_item_lines
from fairsketch.streaming import reports
from tests.support import data_dir
from tests.test_streams import _write_stream


def _valid(spark, folder):
    lines = classify_item_lines(tables.stream_lines(spark, folder)).where("item is not null").dropDuplicates(["seq"])
    return lines.select("item", F.unix_seconds("emitted_at").alias("sent")).collect()


def _split(spark, folder: Path):
    """The stream in two halves, the later batches first."""
    src = [tuple(r) for r in spark.read.parquet(f"{data_dir('odd')}/stream_lines.parquet").collect()]
    cut = sorted(r[1] for r in src)[len(src) // 2]
    return [r for r in src if r[1] >= cut], [r for r in src if r[1] < cut]


def _check_frequent(found, items, share=0.005, slack=0.001):
    counts = collections.Counter(items)
    n = len(items)
    assert {i for i, c in counts.items() if c >= share * n} <= {r.item for r in found}
    assert len({r.item for r in found}) == len(found)
    for r in found:
        assert r.n_items == n and counts[r.item] >= (share - slack) * n
        assert counts[r.item] <= r.estimate <= counts[r.item] + slack * n


def test_frequent_items_over_two_runs(spark, scratch_dir):
    folder, state = Path(scratch_dir) / "data", f"{scratch_dir}/state"
    for k, part in enumerate(_split(spark, folder)):
        _write_stream(spark, folder, part, f"part-{k}")
        found = reports.frequent_items_job(spark, str(folder), state_dir=state).collect()
        _check_frequent(found, [r.item for r in _valid(spark, str(folder))])
    with pytest.raises(ValueError):
        reports.frequent_items_job(spark, str(folder), state_dir=state, width=64)


def test_frequent_items_of_plain_text_lines(spark, scratch_dir):
    path = f"{scratch_dir}/lines"
    spark.range(3000).select(F.when(F.col("id") % 3 == 0, "8").otherwise(F.col("id") * 8191 + 8).cast("string")).write.text(path)
    lines = spark.readStream.text(path)
    found = reports.frequent_items_job(spark, "", lines=lines).collect()
    assert [(r.item, r.n_items) for r in found] == [(8, 3000)]


def _trends(valid, k):
    counts = collections.Counter((r.sent // 600 * 600, r.item) for r in valid if r.sent is not None)
    rises = collections.defaultdict(list)
    for (w, item), n in counts.items():
        before = counts.get((w - 600, item), 0)
        if n > before:
            rises[w].append((n - before, item, n, before))
    out = set()
    for w, rows in rises.items():
        least = sorted((r[0] for r in rows), reverse=True)[:k][-1]
        out |= {(w, item, n, before, rise) for rise, item, n, before in rows if rise >= least}
    return out


def test_trends_are_corrected_by_late_lines(spark, scratch_dir):
    folder, state = Path(scratch_dir) / "data", f"{scratch_dir}/state"
    for k, part in enumerate(_split(spark, folder)):
        _write_stream(spark, folder, part, f"part-{k}")
        found = reports.trending_items_job(spark, str(folder), k=3, state_dir=state)
        assert found.columns == ["window_start", "item", "freq", "prev_freq", "rise"]
        rows = found.withColumn("window_start", F.unix_seconds("window_start")).collect()
        assert len(rows) == len(set(rows))
        assert {tuple(r) for r in rows} == _trends(_valid(spark, str(folder)), 3)
