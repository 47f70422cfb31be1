"""Large tables are worked on in parts that a task can hold, and long backlogs in few micro-batches."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fairsketch.functions import spreading
from fairsketch.operators import frequency
from fairsketch.sources.item_lines import STREAM_LINES_SCHEMA, parse_items
from fairsketch.streaming import items as stream_items
from fairsketch.streaming import jobs, received
from fairsketch.streaming.growth import sketch_growth_job
from fairsketch.streaming.rolling import rolling_distinct_job
from tests.test_received_streams import _lines
from tests.test_streams import _write_stream


def _backlog(spark, scratch_dir) -> str:
    """Eight files of one batch each, made up, the newest batch in the oldest file."""
    folder = Path(scratch_dir) / "data"
    for b in reversed(range(8)):
        _write_stream(spark, folder, _lines(b, range(b, b + 10), 10 * b), f"part-{b}")
    return str(folder)


def _micro_batches(state: str) -> int:
    return len([p for p in Path(f"{state}/checkpoints/lines/commits").iterdir() if p.name.isdigit()])


def test_a_growth_job_reads_a_backlog_of_many_files_in_few_micro_batches(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    rows = sketch_growth_job(spark, _backlog(spark, scratch_dir), thresholds=(5, 75), state_dir=state).collect()
    assert sorted((r["threshold"], r["n_items"]) for r in rows) == [(5, 10), (75, 80)]
    assert _micro_batches(state) <= 4


def test_a_distinct_job_reads_a_backlog_of_many_files_in_few_micro_batches(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    row = jobs.stream_distinct_job(spark, _backlog(spark, scratch_dir), threshold=5, state_dir=state).first()
    assert tuple(row) == (10, 10, 9, 1)
    assert _micro_batches(state) <= 4


def test_a_sketch_job_reads_a_backlog_of_many_files_in_few_micro_batches(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    row = jobs.stream_sketch_job(spark, _backlog(spark, scratch_dir), threshold=5, state_dir=state, depth=3).first()
    assert (row["n_items"], row["n_distinct"]) == (10, 10)
    assert _micro_batches(state) <= 4


@pytest.fixture()
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 20)


def _parts(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def _many_lines(spark):
    return spark.createDataFrame([x for b in range(100) for x in _lines(b, [1, 1, *range(28)], 30 * b)], STREAM_LINES_SCHEMA)


def test_a_large_stream_is_deduplicated_and_profiled_in_many_tasks(spark, few_rows_per_task):
    lines = _many_lines(spark)
    items = parse_items(lines.union(lines.where("batch_id = 7")))
    assert _parts(items) > 80
    got = frequency.batch_profile(items.select("batch_id", "item"), 3000).collect()
    assert sorted(tuple(r) for r in got) == [(b, 30, 28) for b in range(100)]


class _Started(Exception):
    """Carries the stream that a job would read."""


@pytest.mark.parametrize(
    "job",
    [
        jobs.ingest_item_stream,
        rolling_distinct_job,
        jobs.stream_batch_profile,
        jobs.stream_distinct_count,
        jobs.stream_item_frequencies,
        jobs.stream_sketches,
    ],
)
def test_stream_jobs_read_needed_columns_in_bounded_micro_batches(spark, scratch_dir, monkeypatch, job):
    def start(lines, *_, **__):
        raise _Started(lines)

    monkeypatch.setattr(received, "start", start)
    with pytest.raises(_Started) as told:
        job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", state_dir=f"{scratch_dir}/state")
    assert told.value.args[0].columns == ["seq", "batch_id", "arrived_at", "value"]
    assert stream_items.MAX_BYTES <= 256 << 20


def test_a_large_stream_is_validated_in_many_tasks(spark, few_rows_per_task, capsys):
    lines = _many_lines(spark)
    report = frequency.item_line_rejects(lines.union(lines.where("batch_id = 7")))
    assert sorted(tuple(r) for r in report.collect()) == [(b, 60 if b == 7 else 30, 30 if b == 7 else 0, 0, 30) for b in range(100)]
    report.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize("job", [jobs.stream_distinct_job, jobs.stream_sketch_job])
def test_a_low_threshold_reads_the_files_of_the_first_batches_alone(spark, scratch_dir, job):
    state, hashes = f"{scratch_dir}/state", {"depth": 3} if job is jobs.stream_sketch_job else {}
    row = job(spark, _backlog(spark, scratch_dir), threshold=15, state_dir=state, **hashes).first()
    assert (row["n_items"], row["n_distinct"]) == (20, 11)
    assert spark.read.parquet(f"{state}/ledger/changes").agg(F.sum("size")).first()[0] == 20
    assert _micro_batches(state) == 1


def test_a_reached_threshold_ends_the_search_for_files(spark, scratch_dir, monkeypatch):
    asked, find = [], jobs.files_of_first_batches
    monkeypatch.setattr(jobs, "files_of_first_batches", lambda source, n: asked.append(n) or find(source, n))
    row = jobs.stream_sketch_job(spark, _backlog(spark, scratch_dir), threshold=15, state_dir=f"{scratch_dir}/state", depth=3).first()
    assert row["n_items"] == 20
    assert len(asked) == 1


def test_seen_numbers_become_ranges_without_sorting_each_number(spark, capsys):
    seqs = [-130, -129, *range(-3, 70), 72, *range(4000, 4200), *range(8127, 8193), 2**40]
    rows = spark.createDataFrame([(s,) for s in seqs * 2], "seq long")
    ranges = received.number_ranges(rows)
    want = [(-1, -130, -129), (-1, -3, -1), (0, 0, 69), (0, 72, 72), (0, 4000, 4095), (1, 4096, 4199), (1, 8127, 8191)]
    assert sorted(map(tuple, ranges.collect())) == [*want, (2, 8192, 8192), (2**28, 2**40, 2**40)]
    ranges.explain()
    assert "Sort" not in capsys.readouterr().out.split("bit_or")[-1]


def _many_points(spark):
    return spark.range(3000, numPartitions=2).selectExpr("id AS point_id", "array(double(id % 7), double(id % 5)) AS point")


def test_replays_are_removed_without_sorting_whole_file_parts(spark, capsys):
    lines = _many_lines(spark)
    seen = spark.createDataFrame([(0, 0, 29)], "block long, lo long, hi long")
    left = received.first_deliveries(lines.union(lines.where("batch_id = 7")), seen)
    assert left.count() == 2970
    left.explain()
    plan = capsys.readouterr().out
    # Below the exchange, lines are only read.
    assert "REPARTITION_BY_COL" in plan and "Aggregate" not in plan.split("REPARTITION_BY_COL")[1].split("BroadcastExchange")[0]


def test_a_growing_table_is_merged_in_many_tasks(spark, scratch_dir, few_rows_per_task):
    counts = jobs.item_counts(spark, scratch_dir)
    rows = spark.range(2000).selectExpr("id % 1000 AS item", "1L AS freq", "id AS last_batch")
    counts.write(rows, 0)
    merged = counts.snapshot()
    assert merged.agg(F.count("*"), F.min("freq"), F.max("freq")).first()[:] == (1000, 2, 2)
    assert len(merged.inputFiles()) > 80


def test_completed_batches_are_profiled_in_many_tasks(spark, scratch_dir, few_rows_per_task, monkeypatch):
    parts, merge = [], jobs.merge_pairs
    monkeypatch.setattr(jobs, "merge_pairs", lambda rows: parts.append(_parts(rows)) or merge(rows))
    lines = [x for b in range(100) for x in _lines(b, [1, 1, *range(28)], 30 * b)]
    _write_stream(spark, Path(scratch_dir) / "data", lines, "part-0")
    got = jobs.stream_batch_profile(spark, f"{scratch_dir}/data", state_dir=f"{scratch_dir}/state").collect()
    assert sorted(map(tuple, got)) == [(b, 30, 28) for b in range(100)]
    assert min(parts) > 80
