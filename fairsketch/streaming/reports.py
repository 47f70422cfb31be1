"""Stream jobs that report what stands out: frequent items from a sketch alone, and trending items.

Both take ``lines``, any streaming DataFrame of received text lines (column
``value``), and by default stream the stored ``stream_lines``. They quarantine
invalid values, keep their state under ``state_dir`` and resume from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairsketch.operators.sketches import SketchSpec, count_min_cells, count_min_estimates
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources import tables
from fairsketch.streaming.items import last_epoch, read_item_lines, save_or_check_spec, write_epoch
from fairsketch.streaming.received import ChangeLog, each_batch

PRIME = 2_147_483_647
SPAN = 600
TREND_COLUMNS = "window_start timestamp, item long, freq long, prev_freq long, rise long"


def _received(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_item_lines(spark, tables.table_path(data_dir, "stream_lines"))


def frequent_items_job(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.005,
    depth: int = 5,
    width: int = 8192,
    seed: int = 7,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Items that make up at least ``share`` of the stream: ``item, estimate, n_items``.

    Counts live in a Count-Min sketch only. After each micro-batch its items and
    the candidates so far are looked up, and those that reach the share of the
    stream yet seen stay candidates. A frequent item does so at its last
    occurrence at the latest, so none is missed; there are at most about
    ``1 / share`` candidates. Estimates are never below the true count.
    """
    state_dir = state_dir or new_run_dir(spark, "frequent_items_job")
    spec = SketchSpec.draw("drawn", depth, width, seed, PRIME)
    save_or_check_spec(spark, state_dir, spec)
    cells_log, candidates_log = f"{state_dir}/cells", f"{state_dir}/candidates"

    def frequent(items: DataFrame, cells: DataFrame) -> DataFrame:
        # Each item adds one to every row of the sketch, so a row's sum is the stream's length.
        n = cells.where("row_id = 0").agg(F.sum("value")).first()[0] or 0
        found = count_min_estimates(items, cells, spec).where(F.col("estimate") >= F.lit(share * n))
        return found.withColumn("n_items", F.lit(n).cast("long"))

    def per_batch(df: DataFrame, epoch_id: int) -> None:
        items = df.groupBy("item").agg(F.count(F.lit(1)).alias("freq")).persist()
        try:
            cells = count_min_cells(items, spec)
            before = last_epoch(spark, cells_log, epoch_id)
            if before is not None:
                cells = cells.unionByName(before).groupBy("row_id", "bucket").agg(F.sum("value").alias("value"))
            write_epoch(cells.coalesce(1), cells_log, epoch_id)
            asked, known = items.select("item"), last_epoch(spark, candidates_log, epoch_id)
            if known is not None:
                asked = asked.union(known).distinct()
            kept = frequent(asked, spark.read.parquet(f"{cells_log}/epoch={int(epoch_id)}")).select("item")
            write_epoch(kept.coalesce(1), candidates_log, epoch_id)
        finally:
            items.unpersist()

    each_batch(_received(spark, data_dir) if lines is None else lines, state_dir, per_batch, available_now)
    cells, candidates = last_epoch(spark, cells_log), last_epoch(spark, candidates_log)
    if cells is None or candidates is None:
        return spark.createDataFrame([], "item bigint, estimate bigint, n_items bigint")
    return frequent(candidates, cells)


def _shifted(spans: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds("window_start") + spans * SPAN)


def rising_items(counts: DataFrame, k: int) -> DataFrame:
    """Per window, the items whose count rose most over the window before, ties with the ``k``-th included.

    ``counts`` has ``window_start, item, freq``. Spark keeps only each task's
    best ``k`` of a window before the shuffle, however many items it has.
    """
    before = counts.select(_shifted(1).alias("window_start"), "item", F.col("freq").alias("prev_freq"))
    rises = (
        counts.join(before, ["window_start", "item"], "left")
        .withColumn("prev_freq", F.coalesce("prev_freq", F.lit(0).cast("long")))
        .withColumn("rise", F.col("freq") - F.col("prev_freq"))
        .where("rise > 0")
    )
    place = F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("rise")))
    return rises.withColumn("place", place).where(F.col("place") <= k).drop("place").select(
        "window_start", "item", "freq", "prev_freq", "rise"
    )


def _merge_windows(counts: DataFrame) -> DataFrame:
    """Counts per window and item, in order of the windows, so that readers of a span can skip the rest of a file."""
    return counts.groupBy("window_start", "item").agg(F.sum("freq").alias("freq")).sortWithinPartitions("window_start")


def _latest_trends(trends: DataFrame) -> DataFrame:
    last = F.max("as_of").over(Window.partitionBy("window_start"))
    return trends.withColumn("last", last).where(F.col("as_of") == F.col("last")).drop("last")


def trending_items_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    state_dir: str | None = None,
    available_now: bool = True,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Per ten minutes of sending time, the items whose count rose most: ``window_start, item, freq, prev_freq, rise``.

    A line counts in the window it was sent in, however late it arrives. Each
    micro-batch finds the trends of the windows it touched, and of the ones
    after them, anew; of the stored counts it reads the span around these.
    ``<state_dir>/trends`` keeps each window's latest. Lines without a sending
    time are left out.
    """
    if k <= 0:
        raise ValueError("k must be > 0")
    state_dir = state_dir or new_run_dir(spark, "trending_items_job")
    counts = ChangeLog(spark, f"{state_dir}/window_counts", "window_start timestamp, item long, freq long", _merge_windows)
    trends = ChangeLog(spark, f"{state_dir}/trends", f"{TREND_COLUMNS}, as_of long", _latest_trends)
    window = F.timestamp_seconds(F.floor(F.unix_seconds("emitted_at") / SPAN) * SPAN).alias("window_start")

    def take(items: DataFrame, epoch_id: int) -> None:
        sent = items.where("emitted_at is not null").select(window, "item", F.lit(1).cast("long").alias("freq"))
        touched = counts.add(_merge_windows(sent), epoch_id).select("window_start").distinct()
        touched = touched.union(touched.select(_shifted(1))).distinct().checkpoint()
        first, last = touched.agg(F.min(_shifted(-1)), F.max("window_start")).first()
        if first is None:
            return
        near = counts.read(epoch_id + 1).where(F.col("window_start").between(first, last))
        needed = touched.union(touched.select(_shifted(-1))).distinct()
        rising = rising_items(_merge_windows(near.join(needed, "window_start", "left_semi")), k)
        # A touched window without any rising item is kept as a row without one, which replaces its earlier trends.
        trends.add(touched.join(rising, "window_start", "left").withColumn("as_of", F.lit(epoch_id).cast("long")), epoch_id)

    each_batch(_received(spark, data_dir) if lines is None else lines, state_dir, take, available_now, keep=["emitted_at"])
    return trends.snapshot().where("item is not null").drop("as_of")
