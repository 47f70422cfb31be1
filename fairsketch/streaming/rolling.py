"""How many distinct items a stream held lately, from one sketch per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables
from fairsketch.streaming.items import read_item_lines
from fairsketch.streaming.received import SNAPSHOT_EVERY, ChangeLog, each_batch

#: Size of a minute's sketch as a power of two, in bytes; the standard error is then about 0.8%.
SKETCH_BITS = 14


def _joined_minutes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("minute").agg(F.sum("n_items").alias("n_items"), F.hll_union_agg("items").alias("items"))


def _latest_windows(rows: DataFrame) -> DataFrame:
    # A window only ever gains items, so its last result is the one with most.
    last = F.max(F.struct("n_items", "n_distinct")).alias("last")
    return rows.groupBy("minute").agg(last).select("minute", "last.n_items", "last.n_distinct")


def window_counts(minutes: DataFrame, first: int, span: int) -> DataFrame:
    """``minute, n_items, n_distinct`` of the ``span`` minutes that end with each minute in the table from ``first`` on."""
    ends = minutes.where(F.col("minute") >= first).select("minute").distinct()
    within = minutes.select(F.explode(F.sequence("minute", F.col("minute") + span - 1)).alias("minute"), "n_items", "items")
    joined = _joined_minutes(within.join(ends, "minute", "left_semi"))
    return joined.select("minute", "n_items", F.hll_sketch_estimate("items").alias("n_distinct"))


def rolling_distinct_job(
    spark: SparkSession,
    data_dir: str,
    span: int = 60,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """Per minute with items, how many arrived in the last ``span`` minutes, and about how many different ones.

    Returns ``minute, n_items, n_distinct``. ``lines`` is any stream of received
    lines whose ``batch_id`` counts seconds; by default the stored one. A line
    counts in the minute it arrives. The state is one sketch of fixed size per
    minute, and snapshots drop the minutes that no later window reaches, so lines
    have to come in the order of their minutes, as they do from a live stream: a
    line older than ``span`` minutes may find its window closed. Invalid values
    go to the quarantine, and a run with the same ``state_dir`` goes on.
    """
    if span <= 0:
        raise ValueError("span must be > 0")
    state_dir = state_dir or new_run_dir(spark, "rolling_distinct_job")

    def needed(rows: DataFrame) -> DataFrame:
        newest = rows.agg(F.max("minute")).first()[0]
        # Lines of the last span may still come, for windows that begin a span earlier.
        return _joined_minutes(rows.where(F.col("minute") > (newest or 0) - 2 * span))

    minutes = ChangeLog(spark, f"{state_dir}/minutes", "minute long, n_items long, items binary", needed)
    windows = ChangeLog(spark, f"{state_dir}/windows", "minute long, n_items long, n_distinct long", _latest_windows)

    def per_batch(items: DataFrame, epoch_id: int) -> None:
        arrived = items.groupBy(F.expr("batch_id div 60").alias("minute")).agg(
            F.count(F.lit(1)).alias("n_items"), F.hll_sketch_agg("item", SKETCH_BITS).alias("items")
        )
        first = minutes.write(arrived, epoch_id).agg(F.min("minute")).first()[0]
        if first is not None:
            reached = minutes.read(epoch_id + 1).where(F.col("minute") > first - span)
            windows.write(window_counts(reached, first, span), epoch_id)
        if epoch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            minutes.snapshot(epoch_id)
            windows.snapshot(epoch_id)

    lines = read_item_lines(spark, tables.table_path(data_dir, "stream_lines")) if lines is None else lines
    each_batch(lines, state_dir, per_batch, available_now, seconds=seconds)
    return _latest_windows(windows.read())
