"""Structured Streaming building blocks for the item stream.

The stream is read from files with a fixed schema (``STREAM_LINES_SCHEMA``);
a socket or message-bus source with the same columns plugs in the same way.

State that jobs read back lives in folders under a state directory:

* Spark checkpoints (offsets and commits) under ``checkpoints``;
* logs: each micro-batch writes its rows to ``epoch=<id>``, overwriting that
  folder, so a micro-batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fairsketch.operators.admission import running_before
from fairsketch.operators.sketches import SketchSpec, specs_to_df
from fairsketch.sources.item_lines import STREAM_LINES_SCHEMA, classify_item_lines


#: Bytes of stored lines that one micro-batch takes from a backlog. What a task holds in memory grows with it.
MAX_BYTES = 256 << 20


def source_path(path: str) -> str:
    """A file-stream source path for a table stored as one file or a folder.

    Spark's file stream source needs a folder or a glob; a single
    ``name.parquet`` file is turned into a glob that matches just it.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_item_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, files: Iterable[str] | None = None
) -> DataFrame:
    """The received lines as a streaming DataFrame with a fixed schema.

    A micro-batch takes so many files, or else files of up to ``MAX_BYTES``,
    however long the backlog is. With ``files`` only those of these names are
    read; the others are left for a later run, however old they are by then.
    """
    reader = spark.readStream.schema(STREAM_LINES_SCHEMA).option("maxFileAge", "36500d")
    if files is not None:
        names = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) for name in files]
        reader = reader.option("pathGlobFilter", f"{{{','.join(names)}}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES)
    return reader.parquet(source_path(path))


def read_item_stream(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """Integer items from any streaming source of text lines: ``value, item``.

    ``fmt`` and ``options`` go to ``spark.readStream`` (``"text"`` with a
    ``path``, or a message-bus source whose lines arrive in ``value``). Lines
    that are not one signed 64-bit integer are dropped; ``item`` is the parsed
    value. Such sources carry no delivery number, so replays cannot be told
    apart here; use the table form with ``seq`` when they must be.
    """
    lines = spark.readStream.format(fmt).options(**options).load()
    parsed = classify_item_lines(lines.select(F.col("value").cast("string").alias("value")))
    return parsed.where(F.col("item").isNotNull())


def files_of_first_batches(source: DataFrame, n_lines: int) -> list[str] | None:
    """The names of the files that hold the first batches, up to ``n_lines`` lines and the end of a batch.

    None if the whole table has no more lines than that.
    """
    # Counting by file as well would be several times slower; the files are looked up for the first batches alone.
    held = source.groupBy("batch_id").agg(F.count(F.lit(1)).alias("size")).persist()
    try:
        sizes = running_before(held, "batch_id", "size")
        beyond = sizes.where(F.col("before") >= F.lit(int(n_lines))).agg(F.min("batch_id")).first()[0]
    finally:
        held.unpersist()
    if beyond is None:
        return None
    files = source.where(F.col("batch_id") < beyond).select(F.col("_metadata.file_name").alias("file")).distinct()
    return sorted(unquote(r["file"]) for r in files.collect())


# ------------------------------------------------------------------ logs


def write_epoch(df: DataFrame, log_path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{log_path}/epoch={int(epoch_id)}")


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """All epochs of a log with an ``epoch`` column, or None if nothing was written."""
    try:
        return spark.read.parquet(log_path)
    except AnalysisException:
        return None


def last_epoch(spark: SparkSession, log_path: str, before: int | None = None) -> DataFrame | None:
    """The rows of a log's latest epoch with any, below ``before`` if given, or None."""
    log = read_log(spark, log_path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("epoch") < int(before))
    last = log.agg(F.max("epoch")).first()[0]
    return None if last is None else spark.read.parquet(f"{log_path}/epoch={int(last)}")


# ------------------------------------------------------------------ running a query


class EnoughRead(Exception):
    """Raised in a micro-batch that a finished job won't use, so that it isn't committed."""


def run(
    query: StreamingQuery, stop: threading.Event | None = None, poll_seconds: float = 0.5, seconds: float | None = None
) -> None:
    """Wait for a query to end, stopping it early once ``stop`` is set, which is done after ``seconds``.

    The stop waits for the running micro-batch to finish, so no batch is cut
    short by it.
    """
    began = time.monotonic()
    try:
        while query.isActive:
            if stop is not None and seconds is not None and time.monotonic() - began > seconds:
                stop.set()
            if stop is not None and stop.is_set() and not query.status.get("isTriggerActive", False):
                query.stop()
                break
            query.awaitTermination(poll_seconds)
        failure = query.exception()
    except StreamingQueryException as exc:
        failure = exc
    if failure is not None and not (stop is not None and stop.is_set() and EnoughRead.__name__ in str(failure)):
        raise failure


def start(
    df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` function with its own checkpoint."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def save_or_check_spec(spark: SparkSession, state_dir: str, spec: SketchSpec) -> None:
    """Keep the hash parameters with the state; refuse to resume with different ones."""
    path = f"{state_dir}/spec"
    want = sorted(tuple(r.values()) for r in spec.rows())
    try:
        saved = spark.read.parquet(path)
    except AnalysisException:
        specs_to_df(spark, [spec]).coalesce(1).write.mode("errorifexists").parquet(path)
        return
    have = sorted(tuple(r) for r in saved.select("spec_id", "role", "row_id", "a", "b", "prime", "width").collect())
    if have != want:
        raise ValueError(f"state in {state_dir} was built with different hash parameters")


def admitted_prefix(ledger: DataFrame, threshold: int) -> DataFrame:
    """Admission over a per-batch ledger (``batch_id, size``), summed across micro-batches."""
    sizes = ledger.groupBy("batch_id").agg(F.sum("size").alias("size"))
    return running_before(sizes, "batch_id", "size").withColumn("admitted", F.col("before") < F.lit(int(threshold)))


def threshold_reached(ledger: DataFrame, threshold: int, source: DataFrame | None) -> bool:
    """True once no later line can change which batches are admitted.

    The admitted batches hold at least ``threshold`` items and a later batch has
    begun. Where the received lines are also there as a table, ``source``, they
    may come in any order, so it must have no item of these or of earlier
    batches that the ledger misses.
    """
    if (ledger.agg(F.sum("size")).first()[0] or 0) < threshold:
        return False
    adm = admitted_prefix(ledger, threshold)
    row = adm.agg(
        F.sum(F.when(F.col("admitted"), F.col("size"))).alias("total"),
        F.max(F.when(F.col("admitted"), F.col("batch_id"))).alias("last_admitted"),
        F.max("batch_id").alias("last_seen"),
    ).first()
    if row["total"] is None or row["total"] < threshold:
        return False
    if row["last_seen"] <= row["last_admitted"] and (
        source is None or source.where(F.col("batch_id") > row["last_admitted"]).isEmpty()
    ):
        return False
    if source is None:
        return True
    received = classify_item_lines(source.where(F.col("batch_id") <= row["last_admitted"])).where(F.col("item").isNotNull())
    # Mostly whole batches are missing, and the first line of one settles it.
    if not received.join(F.broadcast(ledger.select("batch_id").distinct()), "batch_id", "left_anti").isEmpty():
        return False
    return received.select("seq").distinct().count() == row["total"]
