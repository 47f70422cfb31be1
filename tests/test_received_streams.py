"""Streams taken in bounded steps: thresholds, any source of lines, seen numbers, stored counts, restarts."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from fairsketch.operators.sketches import SketchSpec
from fairsketch.streaming import jobs, received
from fairsketch.streaming.growth import sketch_growth_job
from tests.test_streams import _write_stream

AT = dt.datetime(2026, 3, 1)


def _lines(batch, values, first_seq):
    """Made-up received lines of one batch."""
    return [(first_seq + i, batch, AT, AT, "feed", str(v)) for i, v in enumerate(values)]


def _six_batches(spark, folder: Path):
    for b in range(6):
        _write_stream(spark, folder, _lines(b, range(b, b + 10), 10 * b), f"part-{b}")


def test_a_threshold_job_stores_one_batch_past_the_threshold_at_most(spark, scratch_dir):
    folder, state = Path(scratch_dir) / "data", f"{scratch_dir}/state"
    _six_batches(spark, folder)
    row = jobs.stream_distinct_job(spark, str(folder), threshold=10, state_dir=state).first()
    assert tuple(row) == (10, 10, 9, 1)
    assert spark.read.parquet(f"{state}/pairs/changes").agg({"c": "sum"}).first()[0] <= 20
    # What was left is there for a higher threshold.
    row = jobs.stream_distinct_job(spark, str(folder), threshold=1000, state_dir=state).first()
    assert tuple(row) == (60, 15, 14, 6)


def _write_text(folder: Path, name: str, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{x}\n" for x in lines))


def test_threshold_jobs_on_plain_text_go_on_after_a_restart(spark, scratch_dir):
    # Made-up lines without delivery or batch numbers; each run's files make a batch.
    folder, state = Path(scratch_dir) / "lines", f"{scratch_dir}/state"
    _write_text(folder, "a.txt", [1, 2, 2, "junk", " +3 "])
    run = lambda threshold, **more: jobs.stream_distinct_job(
        spark, "", threshold=threshold, state_dir=state, lines=spark.readStream.text(str(folder)), **more
    ).first()
    assert tuple(run(100)) == (4, 3, 3, 1)
    _write_text(folder, "b.txt", [7, 2])
    assert tuple(run(100)) == (6, 4, 7, 2)
    assert tuple(run(4)) == (4, 3, 3, 1)
    bad = spark.read.parquet(f"{state}/quarantine").select("value").collect()
    assert [r["value"] for r in bad] == ["junk"]


def test_drawn_hashes_are_kept_with_the_state(spark, scratch_dir):
    folder, state = Path(scratch_dir) / "lines", f"{scratch_dir}/state"
    _write_text(folder, "a.txt", [5] * 30 + list(range(20)))
    run = lambda **more: jobs.stream_sketch_job(
        spark, "", k=1, state_dir=state, lines=spark.readStream.text(str(folder)), **more
    ).collect()
    (row,) = run(depth=3, width=512)
    assert (row["item"], row["freq"], row["n_items"], row["n_distinct"]) == (5, 31, 50, 20)
    assert row["cm_estimate"] >= 31
    with pytest.raises(ValueError, match="hash parameters"):
        run(depth=4, width=512)


def test_a_live_job_reports_when_its_time_is_up(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    _six_batches(spark, folder)
    run = lambda **more: jobs.stream_distinct_job(spark, str(folder), threshold=1000, state_dir=f"{scratch_dir}/state", **more).first()
    first = run(available_now=False, seconds=0.1)
    assert first["n_items"] < 60 and first["n_items"] % 10 == 0
    assert run()["n_items"] == 60


def test_lines_count_once_in_any_order_of_delivery(spark, scratch_dir):
    """Replays, gaps and late numbers over many micro-batches; the state holds ranges, not numbers."""
    rng, folder, state = random.Random(3), Path(scratch_dir) / "data", f"{scratch_dir}/state"
    # Made-up deliveries: each number's line is always the same, a tenth of them invalid.
    line = lambda s: (s, s // 1000, AT, AT, "feed", "bad" if s % 10 == 0 else str(s % 37))
    numbers = list(range(-5000, 5000))
    late = rng.sample(numbers, 300)
    parts = [[s for s in numbers[:6000] if s not in late], numbers[5000:8000] + late[:150], numbers[8000:] + late[100:] + numbers[:50]]
    for k, part in enumerate(parts):
        rng.shuffle(part)
        _write_stream(spark, folder, [line(s) for s in part + part[:20]], f"part-{k}")
        counts = jobs.stream_item_frequencies(spark, str(folder), state_dir=state).collect()
    want = [s % 37 for s in numbers if s % 10]
    assert {r["item"]: r["freq"] for r in counts} == {i: want.count(i) for i in set(want)}
    assert all(r["last_batch"] == max(s // 1000 for s in numbers if s % 10 and s % 37 == r["item"]) for r in counts)
    bad = spark.read.parquet(f"{state}/quarantine")
    assert sorted(r["seq"] for r in bad.select("seq").collect()) == [s for s in numbers if s % 10 == 0]
    seen = received.seen_numbers(spark, f"{state}/seen").snapshot()
    blocks = {s >> received.SEQ_BITS for s in numbers}
    assert seen.count() == len(blocks)


def test_the_count_table_has_a_row_for_each_item_and_survives_half_a_snapshot(spark, scratch_dir):
    log = received.ChangeLog(spark, f"{scratch_dir}/log", "item long, freq long, last_batch long", jobs.merge_counts)
    rows = lambda *r: spark.createDataFrame(r, log.columns)
    table = lambda df: sorted(tuple(r) for r in df.collect())
    log.write(rows((1, 2, 0), (2, 1, 0)), 0)
    log.write(rows((1, 3, 1)), 1)
    assert table(log.snapshot(1)) == [(1, 5, 1), (2, 1, 0)]
    # A micro-batch that is read again after its snapshot sees the table as it was before it.
    assert table(jobs.merge_counts(log.read(1))) == [(1, 2, 0), (2, 1, 0)]
    log.write(rows((1, 3, 1)), 1)
    log.write(rows((3, 1, 2)), 2)
    # A snapshot that was cut short is written but not listed.
    rows((9, 9, 9)).write.parquet(f"{scratch_dir}/log/merged/cut-short")
    assert table(log.snapshot()) == table(log.snapshot()) == [(1, 5, 1), (2, 1, 0), (3, 1, 2)]


def test_growth_report_agrees_with_a_job_for_each_threshold(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    rng = random.Random(5)
    for b in range(4):
        _write_stream(spark, folder, _lines(b, [rng.choice([8, 8, rng.randrange(60)]) for _ in range(50)], 50 * b), f"part-{b}")
    got = sketch_growth_job(spark, str(folder), thresholds=(60, 1, 10**6), depth=3, width=16, k=4).collect()
    assert [r["threshold"] for r in got] == [1, 60, 10**6]
    assert [r["n_items"] for r in got] == [50, 100, 200]
    spec = SketchSpec.draw("drawn", 3, 16, 7)
    assert all(tuple(map(tuple, r["cm_hashes"])) == spec.cm and tuple(map(tuple, r["sign_hashes"])) == spec.cs_sign for r in got)
    for r in got[1:]:
        want = jobs.stream_sketch_job(spark, str(folder), threshold=r["threshold"], k=4, depth=3, width=16).first()
        assert all(r[c] == pytest.approx(want[c]) for c in ("n_items", "n_distinct", "n_heavy", "cm_error", "cs_error"))


def test_growth_report_of_an_empty_stream(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    _write_stream(spark, folder, [])
    (row,) = sketch_growth_job(spark, str(folder), thresholds=(10,)).collect()
    assert (row["n_items"], row["n_distinct"], row["n_heavy"], row["cm_error"], row["cs_error"]) == (0, 0, 0, None, None)
