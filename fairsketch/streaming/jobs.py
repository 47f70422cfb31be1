"""Streaming jobs over the item stream.

Every job reads ``stream_lines`` from ``data_dir`` as a stream with a fixed
schema, quarantines invalid values with their ``seq``, drops replayed
deliveries, and keeps its state under ``state_dir`` (by default a fresh folder
under the shared work folder). Run again with the same ``state_dir``, a job
resumes from its checkpoints: finished micro-batches are not re-read, and a
micro-batch cut short is replayed into the same epoch folders, so nothing is
lost or counted twice.

By default a job processes what is available and stops (``availableNow``);
with ``available_now=False`` it keeps running on a processing-time trigger
until stopped (or, for threshold jobs, until the threshold is reached).
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.functions.spreading import spread
from fairsketch.operators import frequency
from fairsketch.operators.sketches import SketchSpec, count_min_cells, count_min_estimates, load_specs, sketch_cells
from fairsketch.plans.frequency import DEFAULT_K, DEFAULT_SPEC, DEFAULT_THRESHOLD, heavy_hitter_estimates
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables
from fairsketch.streaming.items import (
    EnoughRead,
    admitted_prefix,
    files_of_first_batches,
    last_epoch,
    read_item_lines,
    save_or_check_spec,
    threshold_reached,
    write_epoch,
)
from fairsketch.streaming.received import ChangeLog, each_batch


def _source(data_dir: str) -> str:
    return tables.table_path(data_dir, "stream_lines")


def _lines(spark: SparkSession, data_dir: str, lines: DataFrame | None) -> DataFrame:
    return read_item_lines(spark, _source(data_dir)) if lines is None else lines


def _state(spark: SparkSession, state_dir: str | None, job: str) -> str:
    return state_dir or new_run_dir(spark, job)


# ------------------------------------------------------------------ items table


def ingest_item_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Write valid, de-duplicated items to ``<state_dir>/items``; return that table.

    Columns ``seq, batch_id, arrived_at, item``; invalid values go to
    ``<state_dir>/quarantine``.
    """
    state_dir = _state(spark, state_dir, "ingest_item_stream")
    columns, path = ["seq", "batch_id", "arrived_at", "item"], f"{state_dir}/items"
    each_batch(
        read_item_lines(spark, _source(data_dir)),
        state_dir,
        lambda items, epoch_id: write_epoch(items.select(columns), path, epoch_id),
        available_now,
    )
    return spark.read.parquet(path).select(columns)


# ------------------------------------------------------------------ exact counts


def merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item").agg(F.sum("freq").alias("freq"), F.max("last_batch").alias("last_batch"))


def item_counts(spark: SparkSession, state_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{state_dir}/counts", "item long, freq long, last_batch long", merge_counts, ["item"])


def counts_of(items: DataFrame) -> DataFrame:
    """What a micro-batch adds to the item counts."""
    return merge_counts(items.select("item", F.lit(1).cast("long").alias("freq"), F.col("batch_id").alias("last_batch")))


def stream_item_frequencies(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Exact per-item counts of the stream, one stored row per item: ``item, freq, last_batch``.

    Each micro-batch adds its own counts to the table in ``<state_dir>/counts``;
    every so often, and when the job ends, they are merged into one snapshot.
    """
    state_dir = _state(spark, state_dir, "stream_item_frequencies")
    counts = item_counts(spark, state_dir)
    each_batch(
        _lines(spark, data_dir, lines), state_dir, lambda items, epoch_id: counts.add(counts_of(items), epoch_id), available_now
    )
    return counts.snapshot()


def stream_distinct_count(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Running exact stream length, distinct count, largest and smallest item."""
    counts = stream_item_frequencies(spark, data_dir, _state(spark, state_dir, "stream_distinct_count"), available_now)
    return counts.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest_item"),
        F.min("item").alias("smallest_item"),
    )


def stream_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Running top-K heavy hitters by exact count, ties included: ``item, freq``.

    After every micro-batch the current top-K is written to
    ``<state_dir>/top_k/epoch=<id>``. Counts only grow, so an item can enter it
    only if its count reaches what was the K-th largest before. A Count-Min
    sketch, which never underestimates, tells which of the micro-batch's items
    may have; the stored counts are read for those alone, and mostly there are none.
    """
    if k <= 0:
        raise ValueError("k must be > 0")
    state_dir = _state(spark, state_dir, "stream_top_k")
    counts, top_log, cells_log = item_counts(spark, state_dir), f"{state_dir}/top_k", f"{state_dir}/cells"
    filter_spec = SketchSpec.draw("entrants", 5, 8192, 7, 2_147_483_647)

    def entrants(fresh: DataFrame, top: DataFrame, cells: DataFrame, epoch_id: int) -> DataFrame:
        """Items outside the top-K before the micro-batch that may be in it now, with their counts."""
        n, least = top.agg(F.count("*"), F.min("freq")).first()
        others = fresh.join(F.broadcast(top), "item", "left_anti")
        if n < k:  # the top-K held every item, so the others are new
            return others
        others = count_min_estimates(others.select("item"), cells, filter_spec).where(F.col("estimate") >= least)
        write_epoch(others.select("item"), f"{state_dir}/entrants", epoch_id)
        others = spark.read.schema("item long").parquet(f"{state_dir}/entrants/epoch={int(epoch_id)}")
        if others.isEmpty():
            return fresh.limit(0)
        return counts.read(epoch_id + 1).join(others, "item", "left_semi").groupBy("item").agg(F.sum("freq").alias("freq"))

    def take(items: DataFrame, epoch_id: int) -> None:
        fresh = counts.add(counts_of(items), epoch_id).select("item", "freq")
        cells, before = count_min_cells(fresh, filter_spec), last_epoch(spark, cells_log, epoch_id)
        if before is not None:
            cells = cells.union(before).groupBy("row_id", "bucket").agg(F.sum("value").alias("value"))
        write_epoch(cells.coalesce(1), cells_log, epoch_id)
        cells, top = spark.read.parquet(f"{cells_log}/epoch={int(epoch_id)}"), last_epoch(spark, top_log, epoch_id)
        if top is not None:
            stayed = top.union(fresh.join(F.broadcast(top), "item", "left_semi")).groupBy("item").agg(F.sum("freq").alias("freq"))
            fresh = stayed.union(entrants(fresh, top, cells, epoch_id))
        write_epoch(frequency.heavy_hitters(fresh, k), top_log, epoch_id)

    each_batch(_lines(spark, data_dir, lines), state_dir, take, available_now)
    last = last_epoch(spark, top_log)
    return spark.createDataFrame([], "item bigint, freq bigint") if last is None else last


# ------------------------------------------------------------------ sketches


def stream_sketches(
    spark: SparkSession,
    data_dir: str,
    spec_id: str = DEFAULT_SPEC,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Count-Min and Count Sketch of the whole stream: the non-zero cells, ``sketch, row_id, bucket, value``.

    Sketches of parts of a stream add up to that of the whole, so each
    micro-batch stores the cells of its own items, at most 2*D*W of them.
    """
    state_dir = _state(spark, state_dir, "stream_sketches")
    spec = load_specs(tables.hash_params(spark, data_dir), [spec_id])[spec_id]
    save_or_check_spec(spark, state_dir, spec)
    cells = ChangeLog(spark, f"{state_dir}/cells", "sketch string, row_id int, bucket int, value long",
                      lambda df: df.groupBy("sketch", "row_id", "bucket").agg(F.sum("value").alias("value")))

    def take(items: DataFrame, epoch_id: int) -> None:
        found = sketch_cells(items.groupBy("item").agg(F.count("*").alias("freq")), [spec])
        cells.add(found.select("sketch", "row_id", "bucket", "value"), epoch_id)

    each_batch(_lines(spark, data_dir, lines), state_dir, take, available_now)
    return cells.snapshot().where(F.col("value") != 0)


# ------------------------------------------------------------------ threshold jobs


def merge_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("batch_id", "item").agg(F.sum("c").alias("c"))


def stored_streams(
    spark: SparkSession, data_dir: str, threshold: int, source: DataFrame, available_now: bool = True
) -> Iterator[DataFrame]:
    """The stored lines as streams for ``admit_from_stream``; ``source`` is the same as a table.

    The files may lie in any order. Of those that are there, the ones that hold
    the first batches are read first, as many as the threshold needs, and twice
    the lines each time that was too little. A live job begins file by file.
    """
    path, n_lines = _source(data_dir), threshold + threshold // 8  # some lines are invalid or replays
    if not available_now:
        yield read_item_lines(spark, path, max_files_per_trigger=1)
    while available_now and (files := files_of_first_batches(source, n_lines)) is not None:
        yield read_item_lines(spark, path, files=files)
        n_lines *= 2
    yield read_item_lines(spark, path)


def admit_from_stream(
    streams: Iterable[DataFrame],
    state_dir: str,
    threshold: int,
    available_now: bool = True,
    seconds: float | None = None,
    source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Take batches from a stream until those before hold ``threshold`` items; return what was stored.

    Gives the items of each batch (``batch_id, item, c``) and the batches' sizes
    (``batch_id, size``), both with several rows for the same where lines came
    in several micro-batches. What the stream has beyond is left for a later run
    with a higher threshold. ``streams`` are ways to read the same stream; each
    goes on where the one before ended. A live job leaves all but the last after
    two micro-batches: it takes two to reach a threshold, as a batch is complete
    once a later one has begun. ``source`` has the same lines as a table, if there
    is one and they may come in another order than their batches.
    """
    if threshold <= 0:
        raise ValueError("threshold must be > 0")
    spark, began = SparkSession.active(), time.monotonic()
    pairs = ChangeLog(spark, f"{state_dir}/pairs", "batch_id long, item long, c long", merge_pairs, ["batch_id", "item"])
    ledger = ChangeLog(spark, f"{state_dir}/ledger", "batch_id long, size long",
                       lambda df: df.groupBy("batch_id").agg(F.sum("size").alias("size")))

    def read(lines: DataFrame, n_batches: int | None, left: float | None) -> None:
        stop, taken = threading.Event(), []

        def take(items: DataFrame, epoch_id: int) -> None:
            if taken and threshold_reached(ledger.read(epoch_id), threshold, source):
                stop.set()
                raise EnoughRead
            stored = pairs.add(items.groupBy("batch_id", "item").agg(F.count(F.lit(1)).alias("c")), epoch_id)
            ledger.add(stored.groupBy("batch_id").agg(F.sum("c").alias("size")), epoch_id)
            taken.append(epoch_id)
            if len(taken) == n_batches:
                stop.set()

        each_batch(lines, state_dir, take, available_now, stop, left)

    streams, following = iter(streams), None
    while not threshold_reached(ledger.read(), threshold, source):
        # Finding out what to read next may take a scan of the whole backlog, so only once it is needed.
        lines = next(streams, None) if following is None else following
        left = None if seconds is None else seconds - (time.monotonic() - began)
        if lines is None or (left is not None and left <= 0):
            break
        following = None if available_now else next(streams, None)
        read(lines, 2 if following is not None else None, left)
    return pairs.read(), ledger.read()


def _admitted(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    threshold: int,
    available_now: bool,
    max_files_per_trigger: int | None,
    lines: DataFrame | None,
    seconds: float | None,
) -> tuple[DataFrame, DataFrame]:
    """The admitted batches (``batch_id, size, n_distinct``) and their items' counts (``batch_id, item, c``)."""
    streams, source = [lines], None
    if lines is None:
        source = tables.stream_lines(spark, data_dir)
        streams = stored_streams(spark, data_dir, threshold, source, available_now)
        if max_files_per_trigger:
            streams = [read_item_lines(spark, _source(data_dir), max_files_per_trigger)]
    pairs, ledger = admit_from_stream(streams, state_dir, threshold, available_now, seconds, source)
    admitted = admitted_prefix(ledger, threshold).where("admitted").select("batch_id")
    pairs = pairs.groupBy("batch_id", "item").agg(F.sum("c").alias("c")).join(admitted, "batch_id", "left_semi")
    batches = pairs.groupBy("batch_id").agg(F.sum("c").cast("long").alias("size"), F.count(F.lit(1)).alias("n_distinct"))
    batches.write.mode("overwrite").parquet(f"{state_dir}/admitted_batches")
    return spark.read.parquet(f"{state_dir}/admitted_batches"), pairs


def stream_distinct_job(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    state_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """Admit batches up to a threshold; report length, distinct count, largest item, batches.

    ``lines`` is any stream of text lines (column ``value``), by default the
    stored one. Of that, the files that hold the first batches are read first, so
    a low threshold takes no longer for a long backlog. With
    ``max_files_per_trigger`` micro-batches take that many files in the order
    they came. With ``seconds`` it reports what has arrived when the time is up.
    Run again with the same ``state_dir``, it goes on where it stopped.
    """
    state_dir = _state(spark, state_dir, "stream_distinct_job")
    batches, pairs = _admitted(spark, data_dir, state_dir, threshold, available_now, max_files_per_trigger, lines, seconds)
    per_item = pairs.groupBy("item").agg(F.sum("c").alias("freq"))
    summary = per_item.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest_item"),
    )
    n_batches = batches.count()
    return summary.select("*", F.lit(n_batches).cast("long").alias("n_batches"))


def with_errors(freqs: DataFrame, spec: SketchSpec, k: int) -> tuple[DataFrame, dict]:
    """The heavy hitters of stored counts with both sketches' estimates, and the totals and mean errors over them."""
    rep = heavy_hitter_estimates(freqs, [spec], k).select("item", "freq", "cm_estimate", "cs_estimate")
    totals = freqs.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_items"), F.count(F.lit(1)).alias("n_distinct"))
    errors = rep.agg(
        F.count(F.lit(1)).alias("n_heavy"),
        F.avg(F.abs(F.col("cm_estimate") - F.col("freq")) / F.col("freq")).alias("cm_error"),
        F.avg(F.abs(F.col("cs_estimate") - F.col("freq")) / F.col("freq")).alias("cs_error"),
    )
    return rep, totals.first().asDict() | errors.first().asDict()


def stream_sketch_job(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    spec_id: str = DEFAULT_SPEC,
    k: int = DEFAULT_K,
    state_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
    seconds: float | None = None,
    depth: int | None = None,
    width: int = 1024,
    seed: int = 7,
) -> DataFrame:
    """Admit batches up to a threshold; report heavy hitters with sketch estimates and errors.

    The hash parameters are those stored as ``spec_id``, or with ``depth`` and
    ``width`` drawn from ``seed``. They are kept with the state, and a run that
    asks for others is refused. For the other options see ``stream_distinct_job``.
    """
    state_dir = _state(spark, state_dir, "stream_sketch_job")
    if depth is None:
        spec = load_specs(tables.hash_params(spark, data_dir), [spec_id])[spec_id]
    else:
        spec = SketchSpec.draw("drawn", depth, width, seed)
    save_or_check_spec(spark, state_dir, spec)
    _, pairs = _admitted(spark, data_dir, state_dir, threshold, available_now, max_files_per_trigger, lines, seconds)
    freqs = pairs.groupBy("item").agg(F.sum("c").cast("long").alias("freq"))
    freqs.write.mode("overwrite").parquet(f"{state_dir}/item_counts_admitted")
    rep, found = with_errors(spark.read.parquet(f"{state_dir}/item_counts_admitted"), spec, k)
    return rep.select(
        "*",
        *[F.lit(found[c]).cast("long").alias(c) for c in ("n_items", "n_distinct", "n_heavy")],
        *[F.lit(found[c]).cast("double").alias(c) for c in ("cm_error", "cs_error")],
    )


def stream_batch_profile(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Size and distinct-item count of every batch, written as each batch completes.

    Batch ids never decrease with arrival, so a batch is complete once a
    later batch has begun. Each micro-batch stores its (batch, item) counts,
    then writes ``batch_id, n_items, n_distinct`` for the batches it
    completed to ``<state_dir>/batch_profile/epoch=<id>``; the last batch
    goes to ``<state_dir>/batch_profile_last`` when the source is drained.
    Returns every batch's row.
    """
    state_dir = _state(spark, state_dir, "stream_batch_profile")
    pairs = ChangeLog(spark, f"{state_dir}/pairs", "batch_id long, item long, c long", merge_pairs, ["batch_id", "item"])
    progress = ChangeLog(spark, f"{state_dir}/progress", "max_batch long", lambda df: df.agg(F.max("max_batch").alias("max_batch")))

    def high_water(before: int | None = None) -> int | None:
        """The largest batch id stored, or stored before a micro-batch."""
        return progress.read(before).agg(F.max("max_batch")).first()[0]

    def profile(merged: DataFrame) -> DataFrame:
        return merged.groupBy("batch_id").agg(
            F.sum("c").cast("long").alias("n_items"), F.count(F.lit(1)).alias("n_distinct")
        )

    def take(items: DataFrame, epoch_id: int) -> None:
        found = pairs.add(items.groupBy("batch_id", "item").agg(F.count("*").alias("c")), epoch_id)
        progress.add(found.agg(F.max("batch_id").alias("max_batch")), epoch_id)
        before, now = high_water(epoch_id), high_water(epoch_id + 1)
        if now is not None and (before is None or now > before):
            complete = pairs.read(epoch_id + 1).where(F.col("batch_id") < now)
            if before is not None:
                complete = complete.where(F.col("batch_id") >= before)
            complete = spread(complete, complete.count(), "batch_id", "item")
            write_epoch(profile(merge_pairs(complete)), f"{state_dir}/batch_profile", epoch_id)

    each_batch(_lines(spark, data_dir, lines), state_dir, take, available_now)
    stored = pairs.snapshot()
    profile(stored.where(F.col("batch_id") == F.lit(high_water()))).write.mode("overwrite").parquet(f"{state_dir}/batch_profile_last")
    return profile(stored)
