"""One pass over a stream of received lines: each micro-batch's new items for a job, invalid lines for the quarantine.

Any streaming DataFrame of text lines (column ``value``) will do. Lines with a
delivery number ``seq`` count once however often, late or out of order they are
delivered. Lines without a ``batch_id`` get the number of the micro-batch that
first read them, which Spark's checkpoint keeps over restarts.

What was seen and counted lives in logs (``ChangeLog``) rather than in operator
state, so a micro-batch that is read again after a failure changes nothing.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.functions.spreading import spread
from fairsketch.sources.item_lines import classify_item_lines
from fairsketch.streaming.items import EnoughRead, run, start, write_epoch

#: Micro-batches whose changes are merged into one snapshot.
SNAPSHOT_EVERY = 32
#: Delivery numbers in a row that share a block: ranges of seen numbers are kept, and joined, by block.
SEQ_BITS = 12
TRIGGER = "1 second"
#: What is read of every line, and told of an invalid one.
LINE_COLUMNS = ("seq", "batch_id", "arrived_at", "value")


class ChangeLog:
    """A table that grows by what each micro-batch adds, merged now and then into a snapshot.

    ``merge`` turns rows of several micro-batches into fewer that say the same.
    Changes lie in ``<path>/changes/after=<snapshot>/epoch=<id>``, snapshots in
    folders of their own. A snapshot counts once it is listed, after all of it is
    written; readers then skip the changes it holds. A micro-batch that is read
    again writes the same rows to the same place. A table that grows with the
    stream names the ``keys`` it is merged by, to be merged in bounded parts.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, merge: Callable[[DataFrame], DataFrame], keys: Sequence[str] = ()
    ):
        self.spark, self.path, self.columns, self.merge, self.keys = spark, path, columns, merge, keys

    def _read(self, path: str, columns: str) -> DataFrame:
        try:
            return self.spark.read.schema(columns).parquet(path)
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], columns)

    def _snapshot(self, before: int | None) -> tuple[int, str | None]:
        """The last micro-batch in the latest snapshot of those below ``before``, and its folder."""
        listed = self._read(f"{self.path}/snapshots", "upto long, folder string")
        if before is not None:
            listed = listed.where(F.col("upto") < before)
        last = listed.orderBy(F.desc("upto"), "folder").first()
        return (last["upto"], last["folder"]) if last else (-1, None)

    def write(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """Store what a micro-batch adds; returns the stored rows."""
        changes = f"{self.path}/changes/after={self._snapshot(epoch_id)[0]}"
        write_epoch(rows, changes, epoch_id)
        return self.spark.read.schema(self.columns).parquet(f"{changes}/epoch={int(epoch_id)}")

    def add(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """``write``, and merge the table when enough micro-batches have added to it."""
        stored = self.write(rows, epoch_id)
        if epoch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            self.snapshot(epoch_id)
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or what it was before a micro-batch, with one or more rows for what ``merge`` joins."""
        upto, folder = self._snapshot(before)
        changes = self._read(f"{self.path}/changes/after={upto}", f"{self.columns}, epoch long")
        if before is not None:
            changes = changes.where(F.col("epoch") < before)
        changes = changes.drop("epoch")
        return changes if folder is None else self._read(f"{self.path}/{folder}", self.columns).union(changes)

    def snapshot(self, epoch_id: int | None = None) -> DataFrame:
        """Merge the table, or what it is after a micro-batch, into one snapshot and return it."""
        upto, folder = self._snapshot(None if epoch_id is None else epoch_id + 1)
        if epoch_id is None:
            changes = self._read(f"{self.path}/changes/after={upto}", f"{self.columns}, epoch long")
            epoch_id = changes.agg(F.max("epoch")).first()[0]
        if epoch_id is not None and upto < epoch_id:
            folder = f"merged/{uuid.uuid4().hex}"
            rows = self.read(epoch_id + 1)
            if self.keys:
                rows = spread(rows, rows.count(), *self.keys)
            self.merge(rows).write.parquet(f"{self.path}/{folder}")
            listed = self.spark.createDataFrame([(epoch_id, folder)], "upto long, folder string")
            listed.coalesce(1).write.mode("append").parquet(f"{self.path}/snapshots")
        return self.spark.createDataFrame([], self.columns) if folder is None else self._read(f"{self.path}/{folder}", self.columns)


def seen_numbers(spark: SparkSession, path: str) -> ChangeLog:
    """Which delivery numbers have been seen, as ranges: it grows with the gaps, not with the stream."""
    return ChangeLog(spark, path, "block long, lo long, hi long", merge_ranges)


def number_ranges(rows: DataFrame) -> DataFrame:
    """The different ``seq`` of ``rows`` as ``block, lo, hi``.

    Numbers are first gathered as bits of words of 64, which needs no sorting and
    leaves few rows where most numbers in a row are there.
    """
    bit = F.expr("shiftleft(1L, cast(seq & 63 AS int))")
    words = rows.groupBy(F.shiftright("seq", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    # A range begins at a bit that has none below it, and ends at one that has none above it.
    places = "filter(sequence(0, 63), i -> getbit({}, i) = 1)"
    first, last = places.format("bits & ~shiftleft(bits, 1)"), places.format("bits & ~shiftrightunsigned(bits, 1)")
    found = words.select("word", F.expr(f"inline(arrays_zip({first}, {last}))").alias("lo", "hi"))
    start = F.shiftleft("word", 6)
    block = F.shiftright("word", SEQ_BITS - 6).alias("block")
    return merge_ranges(found.select(block, (start + F.col("lo")).alias("lo"), (start + F.col("hi")).alias("hi")))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that touch; they never overlap, as a number is seen for the first time once."""
    order = Window.partitionBy("block").orderBy("lo")
    apart = F.coalesce((F.lag("hi").over(order) < F.col("lo") - 1).cast("int"), F.lit(0))
    runs = ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    return runs.groupBy("block", "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("run")


def first_deliveries(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """One line for each ``seq`` that no range of ``seen`` holds."""
    # Few lines are replays, so they are dealt out before they are sorted, not sorted in whole file parts first.
    lines = lines.repartition("seq").dropDuplicates(["seq"]).withColumn("_block", F.shiftright("seq", SEQ_BITS))
    held = (F.col("_block") == F.col("block")) & F.col("seq").between(F.col("lo"), F.col("hi"))
    return lines.join(seen, held, "left_anti").drop("_block")


def each_batch(
    lines: DataFrame,
    state_dir: str,
    take: Callable[[DataFrame, int], None],
    available_now: bool = True,
    stop: threading.Event | None = None,
    seconds: float | None = None,
    keep: Sequence[str] = (),
) -> None:
    """Give ``take`` the new valid items of every micro-batch, and its number.

    Items come with ``item``, those of ``LINE_COLUMNS`` that ``lines`` has and
    the further ones named in ``keep``; no others are read. Invalid lines go to
    ``<state_dir>/quarantine``, also once each. The lines are read once for
    both. The stream ends when ``stop`` is set or after ``seconds``; a
    micro-batch that begins later is left for the next run.
    """
    spark = lines.sparkSession
    lines = lines.select(*[c for c in lines.columns if c in (*LINE_COLUMNS, *keep)])
    seen = seen_numbers(spark, f"{state_dir}/seen")
    stop = stop or threading.Event()

    def per_batch(df: DataFrame, epoch_id: int) -> None:
        if stop.is_set():
            raise EnoughRead
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(epoch_id).cast("long"))
        if "seq" in df.columns:
            df = first_deliveries(df, seen.read(epoch_id))
        rows = classify_item_lines(df.withColumn("value", F.col("value").cast("string"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            take(rows.where("item is not null"), epoch_id)
            told = [c for c in LINE_COLUMNS if c in rows.columns]
            write_epoch(rows.where("item is null").select(*told), f"{state_dir}/quarantine", epoch_id)
            if "seq" in rows.columns:
                seen.add(number_ranges(rows), epoch_id)
        finally:
            rows.unpersist()

    query = start(lines, f"{state_dir}/checkpoints/lines", per_batch, available_now=available_now, processing_time=TRIGGER)
    run(query, stop, seconds=seconds)
