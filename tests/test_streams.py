"""Batch admission, line parsing and the streaming jobs, including resume from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fairsketch.functions.parsing import strict_long
from fairsketch.operators import admission, frequency
from fairsketch.plans import frequency as plans
from fairsketch.sources.item_lines import STREAM_LINES_SCHEMA, parse_items
from fairsketch.streaming import jobs as stream_jobs
from tests.support import data_dir

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up stream: batches [1,2,2], (none valid), [3,1,1,9], [7,7]. Batch 1 holds
# only invalid values and batch 2 one replayed delivery (same seq, same row).
X5_VALUES = [
    (0, "1"), (0, "2"), (0, " 2"),
    (1, "abc"), (1, "1.0"), (1, ""), (1, "99999999999999999999"),
    (2, "3"), (2, "+1"), (2, "001"), (2, "9"),
    (3, "7"), (3, "7\t"),
]


def _x5_rows():
    rows = []
    for seq, (batch, value) in enumerate(X5_VALUES):
        at = START + dt.timedelta(seconds=batch)
        rows.append((seq, batch, at, at, "feed", value))
    rows.append(rows[8])  # replay of seq 8 in batch 2
    return rows


def _write_stream(spark, folder: Path, rows, name: str = "part-0"):
    """Add one Parquet file of stream rows to ``<folder>/stream_lines.parquet/``."""
    path = folder / "stream_lines.parquet"
    path.mkdir(parents=True, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in STREAM_LINES_SCHEMA.fields]
    schema = pa.schema(
        [
            ("seq", pa.int64()), ("batch_id", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")),
            ("emitted_at", pa.timestamp("us", tz="UTC")), ("source", pa.string()), ("value", pa.string()),
        ]
    )
    utc = [[None if t is None else t.replace(tzinfo=dt.timezone.utc) for t in c] for c in cols[2:4]]
    table = pa.table([list(cols[0]), list(cols[1]), *utc, list(cols[4]), list(cols[5])], schema=schema)
    target = path / f"{name}.parquet"
    pq.write_table(table, target)
    # File sources take files in modification-time order; make it strictly increasing.
    _write_stream.mtime = max(getattr(_write_stream, "mtime", 0.0), time.time()) + 2.0
    os.utime(target, (_write_stream.mtime, _write_stream.mtime))
    return path


@pytest.mark.parametrize(
    "threshold,admitted,summary",
    [(3, [0], (3, 2, 2)), (5, [0, 2], (7, 4, 9)), (100, [0, 2, 3], (9, 5, 9))],
)
def test_x5_admission_table_form(spark, threshold, admitted, summary):
    items = parse_items(spark.createDataFrame(_x5_rows(), STREAM_LINES_SCHEMA)).select("batch_id", "item")
    adm = admission.admit_batches(items, threshold).collect()
    assert sorted(r["batch_id"] for r in adm if r["admitted"]) == admitted
    taken = admission.admitted_items(items, threshold)
    assert tuple(frequency.item_summary(frequency.item_frequencies(taken)).first()) == summary
    prof = {r["batch_id"]: (r["n_items"], r["n_distinct"]) for r in frequency.batch_profile(items).collect()}
    assert prof == {0: (3, 2), 2: (4, 3), 3: (2, 1)}


@pytest.mark.parametrize("threshold,summary", [(3, (3, 2, 2)), (5, (7, 4, 9)), (100, (9, 5, 9))])
def test_x5_admission_stream_form(spark, scratch_dir, threshold, summary):
    folder = Path(scratch_dir) / "data"
    _write_stream(spark, folder, _x5_rows())
    row = stream_jobs.stream_distinct_job(spark, str(folder), threshold=threshold, state_dir=f"{scratch_dir}/state").first()
    assert (row["n_items"], row["n_distinct"], row["largest_item"]) == summary


def test_threshold_must_be_positive(spark):
    items = spark.createDataFrame([(0, 1)], "batch_id long, item long")
    with pytest.raises(ValueError):
        admission.admit_batches(items, 0)


def test_strict_long(spark):
    # Made-up received values, valid and not.
    cases = {
        " 42": 42, "+7": 7, "007": 7, "-0": 0, "\t5\r": 5,
        "9223372036854775807": 9223372036854775807, "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None, "abc": None, "1.0": None, "12e3": None, "0x1F": None,
        "1,000": None, "NaN": None, "": None, "١٢": None, "1 2": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", strict_long(F.col("v")).alias("x"))
    assert {r["v"]: r["x"] for r in df.collect()} == cases


def _table_counts(spark, folder):
    return {r["item"]: r["freq"] for r in plans.item_frequencies(spark, folder).collect()}


def test_stream_counts_resume_after_new_files(spark, scratch_dir):
    """A second run on the same state reads only the new file and counts nothing twice."""
    src = spark.read.parquet(f"{data_dir('odd')}/stream_lines.parquet").collect()
    cut = sorted(r["batch_id"] for r in src)[len(src) // 2]
    folder = Path(scratch_dir) / "data"
    state = f"{scratch_dir}/state"
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] < cut], "part-0")
    first = stream_jobs.stream_item_frequencies(spark, str(folder), state_dir=state)
    assert {r["item"]: r["freq"] for r in first.collect()} == _table_counts(spark, str(folder))
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] >= cut], "part-1")
    second = stream_jobs.stream_item_frequencies(spark, str(folder), state_dir=state)
    assert {r["item"]: r["freq"] for r in second.collect()} == _table_counts(spark, str(folder))
    again = stream_jobs.stream_item_frequencies(spark, str(folder), state_dir=state)
    assert {r["item"]: r["freq"] for r in again.collect()} == _table_counts(spark, str(folder))


def test_stream_sketch_state_refuses_other_hash_parameters(spark, scratch_dir):
    folder = data_dir("sf0.001")
    state = f"{scratch_dir}/state"
    stream_jobs.stream_sketches(spark, folder, spec_id="d5_w64", state_dir=state).collect()
    with pytest.raises(ValueError):
        stream_jobs.stream_sketches(spark, folder, spec_id="d3_w1024", state_dir=state)


def test_stream_sketches_equal_table_form(spark, scratch_dir):
    folder = data_dir("odd")
    got = sorted(tuple(r) for r in stream_jobs.stream_sketches(spark, folder, state_dir=f"{scratch_dir}/s").collect())
    cm = [("cm", *tuple(r)) for r in plans.count_min_build(spark, folder).collect()]
    cs = [("cs", *tuple(r)) for r in plans.count_sketch_build(spark, folder).collect()]
    assert got == sorted(cm + cs)


def test_stream_top_k_is_written_after_every_batch(spark, scratch_dir):
    src = spark.read.parquet(f"{data_dir('odd')}/stream_lines.parquet").collect()
    cut = sorted(r["batch_id"] for r in src)[len(src) // 2]
    folder = Path(scratch_dir) / "data"
    state = f"{scratch_dir}/state"
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] < cut], "part-0")
    first = sorted(tuple(r) for r in stream_jobs.stream_top_k(spark, str(folder), 5, state_dir=state).collect())
    assert first == sorted(tuple(r) for r in plans.heavy_hitters(spark, str(folder), 5).collect())
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] >= cut], "part-1")
    second = sorted(tuple(r) for r in stream_jobs.stream_top_k(spark, str(folder), 5, state_dir=state).collect())
    assert second == sorted(tuple(r) for r in plans.heavy_hitters(spark, str(folder), 5).collect())
    epochs = spark.read.parquet(f"{state}/top_k").select("epoch").distinct().count()
    assert epochs >= 2


def test_stream_batch_profile_writes_completed_batches(spark, scratch_dir):
    src = spark.read.parquet(f"{data_dir('odd')}/stream_lines.parquet").collect()
    batches = sorted({r["batch_id"] for r in src})
    cut = batches[len(batches) // 2]
    folder = Path(scratch_dir) / "data"
    state = f"{scratch_dir}/state"
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] < cut], "part-0")
    stream_jobs.stream_batch_profile(spark, str(folder), state_dir=state).collect()
    _write_stream(spark, folder, [tuple(r) for r in src if r["batch_id"] >= cut], "part-1")
    got = sorted(tuple(r) for r in stream_jobs.stream_batch_profile(spark, str(folder), state_dir=state).collect())
    want = sorted(tuple(r) for r in plans.batch_profile(spark, str(folder)).collect())
    assert got == want
    written = spark.read.parquet(f"{state}/batch_profile").drop("epoch").unionByName(
        spark.read.parquet(f"{state}/batch_profile_last")
    )
    assert sorted(tuple(r) for r in written.select("batch_id", "n_items", "n_distinct").collect()) == want


def test_read_item_stream_from_text_files(spark, scratch_dir):
    from fairsketch.streaming.items import read_item_stream

    src = Path(scratch_dir) / "lines"
    src.mkdir()
    # Made-up received lines, two files.
    (src / "a.txt").write_text("1\n 2\nabc\n+3\n")
    (src / "b.txt").write_text("007\n1.0\n\n-9223372036854775808\n")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    q = (
        read_item_stream(spark, "text", path=str(src))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert sorted(r["item"] for r in spark.read.parquet(out).collect()) == [-9223372036854775808, 1, 2, 3, 7]


@pytest.mark.parametrize("threshold,summary,batches", [(3, (3, 2, 2), 1), (5, (7, 4, 9), 2)])
def test_threshold_stops_across_micro_batches(spark, scratch_dir, threshold, summary, batches):
    """One file per batch and one file per micro-batch: the job stops soon after T."""
    folder = Path(scratch_dir) / "data"
    rows = _x5_rows()
    for b in range(4):
        _write_stream(spark, folder, [r for r in rows if r[1] == b], f"part-{b}")
    state = f"{scratch_dir}/state"
    row = stream_jobs.stream_distinct_job(
        spark, str(folder), threshold=threshold, state_dir=state, max_files_per_trigger=1
    ).first()
    assert (row["n_items"], row["n_distinct"], row["largest_item"], row["n_batches"]) == (*summary, batches)
    ledger = spark.read.parquet(f"{state}/ledger")
    # Batches are recorded up to the first one past the threshold, never the whole backlog.
    assert ledger.agg(F.max("batch_id")).first()[0] <= batches * 2


def _one_file_per_batch(spark, folder, order):
    rows = _x5_rows()
    for b in order:
        _write_stream(spark, folder, [r for r in rows if r[1] == b], f"part-{b}")


def test_counts_do_not_depend_on_the_order_of_files(spark, scratch_dir):
    """A file of old deliveries that comes after newer ones is counted in full."""
    folder = Path(scratch_dir) / "data"
    # Made-up deliveries: the later file arrived six hours before the earlier one; one row is a replay.
    late = [(i, 9, dt.datetime(2026, 3, 1, 12), None, "s", str(i)) for i in range(10)]
    early = [(i, 1, dt.datetime(2026, 3, 1, 6), None, "s", str(i)) for i in range(10, 20)] + late[:1]
    state = f"{scratch_dir}/state"
    _write_stream(spark, folder, late, "part-a")
    assert stream_jobs.stream_distinct_count(spark, str(folder), state_dir=state).first()["n_items"] == 10
    _write_stream(spark, folder, early, "part-b")
    assert stream_jobs.stream_distinct_count(spark, str(folder), state_dir=state).first()["n_items"] == 20


@pytest.mark.parametrize("threshold,summary,batches", [(3, (3, 2, 2), 1), (5, (7, 4, 9), 2), (100, (9, 5, 9), 4)])
def test_threshold_admits_the_first_batches_whatever_the_file_order(spark, scratch_dir, threshold, summary, batches):
    folder = Path(scratch_dir) / "data"
    _one_file_per_batch(spark, folder, [3, 2, 1, 0])
    row = stream_jobs.stream_distinct_job(
        spark, str(folder), threshold=threshold, state_dir=f"{scratch_dir}/state", max_files_per_trigger=1
    ).first()
    assert (row["n_items"], row["n_distinct"], row["largest_item"]) == summary
    assert row["n_batches"] <= batches


def test_a_higher_threshold_goes_on_from_the_same_state(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    _one_file_per_batch(spark, folder, [0, 1, 2, 3])
    for threshold, n_items in ((3, 3), (3, 3), (100, 9)):
        row = stream_jobs.stream_distinct_job(
            spark, str(folder), threshold=threshold, state_dir=f"{scratch_dir}/state", max_files_per_trigger=1
        ).first()
        assert row["n_items"] == n_items


def test_a_live_threshold_job_returns(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    _one_file_per_batch(spark, folder, [0, 1, 2, 3])
    row = stream_jobs.stream_distinct_job(
        spark, str(folder), threshold=3, state_dir=f"{scratch_dir}/state", available_now=False, max_files_per_trigger=1
    ).first()
    assert row["n_items"] == 3


def test_spec_reports_have_a_row_per_spec_on_an_empty_stream(spark, scratch_dir):
    folder = Path(scratch_dir) / "data"
    _write_stream(spark, folder, [])
    params = spark.read.parquet(f"{data_dir('sf0.001')}/hash_params.parquet")
    params.write.parquet(f"{folder}/hash_params.parquet")
    n = params.select("spec_id").distinct().count()
    compared = plans.sketch_spec_comparison(spark, str(folder)).collect()
    checked = plans.count_min_guarantee_check(spark, str(folder)).collect()
    assert len(compared) == len(checked) == n
    assert {r["n_heavy"] for r in compared} == {r["n_distinct"] for r in checked} == {0}


def test_stream_top_k_lets_items_in_by_their_whole_count(spark, scratch_dir):
    """An item enters the top-K by what it gathered in several runs, and invalid lines alone change nothing."""
    state = f"{scratch_dir}/state"
    # Made-up values per run: 5 trails at first and overtakes 9 later.
    runs = [["9"] * 4 + ["5"] * 3 + ["1"], ["abc"], ["5"] * 2 + ["7"] * 2, ["7"] * 3]
    tops = []
    for n, values in enumerate(runs):
        spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.mode("append").text(f"{scratch_dir}/lines")
        lines = spark.readStream.text(f"{scratch_dir}/lines")
        found = stream_jobs.stream_top_k(spark, "", 1, state_dir=state, lines=lines)
        tops.append(sorted(tuple(r) for r in found.select("item", "freq").collect()))
    assert tops == [[(9, 4)], [(9, 4)], [(5, 5)], [(5, 5), (7, 5)]]
