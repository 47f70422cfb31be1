"""Live assignment of points and rolling distinct counts, against plain counts of the same lines."""

from __future__ import annotations

import collections
import shutil

import pytest
from pyspark.sql import functions as F

from fairsketch.operators.assign import assign_clusters
from fairsketch.sources import tables
from fairsketch.sources.item_lines import classify_item_lines
from fairsketch.streaming import received, rolling
from fairsketch.streaming.serving import live_assignment_job
from tests.support import data_dir


def _windows(spark, folder, span):
    valid = classify_item_lines(tables.stream_lines(spark, folder)).where("item is not null").dropDuplicates(["seq"])
    by_minute = collections.defaultdict(list)
    for r in valid.select("item", F.expr("batch_id div 60").alias("minute")).collect():
        by_minute[r.minute].append(r.item)
    held = {m: [i for k in range(m - span + 1, m + 1) for i in by_minute.get(k, [])] for m in list(by_minute)}
    return {m: (len(items), len(set(items))) for m, items in held.items()}


@pytest.mark.parametrize("span, every", [(60, 32), (7, 2)])
def test_rolling_distinct_items_over_several_runs(spark, scratch_dir, monkeypatch, span, every):
    for module in (received, rolling):
        monkeypatch.setattr(module, "SNAPSHOT_EVERY", every)
    folder, state = f"{scratch_dir}/data", f"{scratch_dir}/state"
    lines = tables.stream_lines(spark, data_dir("sf0.01"))
    for part in range(4):
        arrived = lines.where(F.least(F.expr("batch_id div 2500"), F.lit(3)) == part)
        arrived.coalesce(1).write.mode("append").parquet(f"{folder}/stream_lines.parquet")
        found = rolling.rolling_distinct_job(spark, folder, span=span, state_dir=state).collect()
    want = _windows(spark, folder, span)
    assert {r.minute: r.n_items for r in found} == {m: n for m, (n, _) in want.items()}
    assert len(found) == len(want)
    for r in found:
        assert abs(r.n_distinct - want[r.minute][1]) <= max(2, 0.05 * want[r.minute][1])
    if every == 2:
        snapshots = spark.read.option("recursiveFileLookup", True).parquet(f"{state}/minutes/merged")
        assert snapshots.agg(F.min("minute")).first()[0] > 3 * span
