"""Threshold admission of micro-batches.

Batches are taken in batch order; a whole batch is admitted while fewer than
T items came in the batches before it, so the admitted total may exceed T,
by less than the last admitted batch's size. Admitted batches form a prefix.

The running total over batches is computed in two levels so that no single
task has to see every batch: batches are grouped into blocks of consecutive
ids, each block is summed on its own, the (few) block totals get their own
prefix sums, and each batch adds its block's offset to its in-block prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.plans.workspace import work_root

# Consecutive batch ids per block of the two-level running total.
BLOCK = 4096


def running_before(df: DataFrame, order_col: str, value_col: str, block: int = BLOCK) -> DataFrame:
    """Add ``before``: the sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique (one row per batch).
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).alias("_blk")
    rows = df.select("*", blk)
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    totals = rows.groupBy("_blk").agg(F.sum(value_col).alias("_total"))
    prior = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_total").over(prior), F.lit(0)).alias("_offset"))
    return (
        rows.join(offsets, "_blk")
        .withColumn("before", (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_blk", "_local", "_offset")
    )


def admit_batches(items: DataFrame, threshold: int) -> DataFrame:
    """Per batch with items: ``batch_id, size, before, admitted``."""
    if threshold <= 0:
        raise ValueError("threshold must be > 0")
    # One row per batch, read twice by the two-level running total: checkpoint
    # it so the items are scanned and counted once.
    work_root(items.sparkSession)  # a clear error when no shared checkpoint folder is set
    sizes = items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("size")).checkpoint(eager=True)
    return running_before(sizes, "batch_id", "size").select(
        "batch_id", "size", "before", (F.col("before") < F.lit(int(threshold))).alias("admitted")
    )


def admitted_items(items: DataFrame, threshold: int) -> DataFrame:
    """The items of the admitted batches."""
    admitted = admit_batches(items, threshold).where("admitted").select("batch_id")
    return items.join(admitted, "batch_id", "left_semi")
