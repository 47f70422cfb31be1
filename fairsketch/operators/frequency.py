"""Exact item frequencies, heavy hitters and stream profiles.

Counting is ``groupBy(item).count()``: each map task first reduces its rows to
one per item it saw, so an item that makes up a large share of the stream
costs one row per task in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.functions.spreading import spread
from fairsketch.sources.item_lines import classify_item_lines


def item_frequencies(items: DataFrame, item_col: str = "item") -> DataFrame:
    """Exact count of every distinct item: ``item, freq``."""
    return items.groupBy(F.col(item_col).alias("item")).agg(F.count(F.lit(1)).alias("freq"))


def item_summary(freqs: DataFrame) -> DataFrame:
    """``n_items``, ``n_distinct`` and ``largest_item`` from exact frequencies."""
    return freqs.agg(
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("item").alias("largest_item"),
    )


def kth_largest(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """One row, one column: the ``k``-th largest value counting each row once.

    With fewer than ``k`` rows it is the smallest value. Spark plans the
    ``orderBy().limit(k)`` as a per-partition top-k and a merge of k rows per
    partition, so no task holds more than k rows per partition.
    """
    return df.select(value_col).orderBy(F.col(value_col).desc()).limit(k).agg(F.min(value_col).alias("kth"))


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Every row whose ``value_col`` reaches the ``k``-th largest value.

    Ties can return more than ``k`` rows. The cut is a scalar subquery, so the
    filter runs where the rows already are, however many tie.
    """
    if k <= 0:
        raise ValueError("k must be > 0")
    cut = kth_largest(df, value_col, k).scalar()
    return df.where(F.col(value_col) >= cut)


def heavy_hitters(freqs: DataFrame, k: int) -> DataFrame:
    """Items whose exact count reaches the ``k``-th largest count: ``item, freq``."""
    return top_k_with_ties(freqs, "freq", k).select("item", "freq")


def batch_profile(items: DataFrame, n_rows: int = 0) -> DataFrame:
    """Per micro-batch with items: ``batch_id, n_items, n_distinct``.

    Reduced first to one row per (batch, item), so a batch holding most of
    the stream is still split over many tasks: more of them for a large
    stream, if ``n_rows`` tells about how many items there are.
    """
    per_item = spread(items, n_rows, "batch_id", "item").groupBy("batch_id", "item").agg(F.count(F.lit(1)).alias("c"))
    return per_item.groupBy("batch_id").agg(
        F.sum("c").cast("long").alias("n_items"), F.count(F.lit(1)).alias("n_distinct")
    )


def replay_audit(lines: DataFrame) -> DataFrame:
    """Deliveries received more than once: ``seq, batch_id, copies``."""
    return (
        lines.groupBy("seq")
        .agg(F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrival_profile(lines: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per source and hour of arrival: how late deliveries arrived after emission.

    One row per delivery (rows repeating a ``seq`` are copies), valid or not.
    ``hour`` is ``batch_id div 3600``. Returns ``source, hour, n_lines``,
    ``n_timed`` (deliveries with an emission time), ``n_late`` (arrived more
    than ``late_after_seconds`` after emission), ``avg_delay_s`` and
    ``max_delay_s`` over the timed deliveries. A source holding most of the
    stream costs one row per task in the shuffle after partial aggregation.
    """
    per_seq = lines.select("seq", "batch_id", "source", "arrived_at", "emitted_at").dropDuplicates(["seq"])
    delay = (F.unix_micros("arrived_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    return (
        per_seq.select("source", F.expr("batch_id div 3600").alias("hour"), delay.alias("delay"))
        .groupBy("source", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("delay").alias("n_timed"),
            F.count_if(F.col("delay") > F.lit(float(late_after_seconds))).alias("n_late"),
            F.avg("delay").alias("avg_delay_s"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def item_line_rejects(lines: DataFrame) -> DataFrame:
    """Per batch: rows received, replayed copies, invalid and valid deliveries.

    ``n_rows = n_replayed + n_invalid + n_valid``.
    """
    per_seq = (
        spread(classify_item_lines(lines).select("batch_id", "seq", "item"), lines.count(), "batch_id", "seq")
        .groupBy("batch_id", "seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("item").isNotNull().cast("int")).alias("valid"))
    )
    return per_seq.groupBy("batch_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_replayed"),
        F.count_if(F.col("valid") == 0).alias("n_invalid"),
        F.count_if(F.col("valid") == 1).alias("n_valid"),
    )


def prime_residue_collisions(freqs: DataFrame, prime: int = 8191) -> DataFrame:
    """Residues modulo ``prime`` shared by two or more distinct items.

    Such items collide in every sketch row whatever the width. Per residue:
    ``n_items``, ``total_freq``, ``top_item`` (largest count, ties to the
    smallest item) and ``top_share``.
    """
    top = F.min_by("item", F.struct((-F.col("freq")).alias("f"), F.col("item").alias("i")))
    agg = (
        freqs.groupBy(F.pmod("item", F.lit(int(prime))).alias("residue"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("freq").cast("long").alias("total_freq"),
            top.alias("top_item"),
            F.max("freq").alias("top_freq"),
        )
        .where(F.col("n_items") >= 2)
    )
    return agg.select("residue", "n_items", "total_freq", "top_item", (F.col("top_freq") / F.col("total_freq")).alias("top_share"))
