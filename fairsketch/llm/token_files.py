"""Token ids of a corpus in compact files, in the order of a key.

Ids are numbered anew by how often the corpus has them, the commonest first, so
that most take one byte (see ``byte_codes``). The files are a folder of two
tables:

* ``ids``: a row for each text, in ascending order of the key over the files
  and within each: ``part`` (the file's place), ``before`` (ids of the file
  ahead of the text), ``n_tokens``, ``control`` and ``data``;
* ``ranks``: for each id in use, its ``rank``, the number it is stored as.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairsketch.llm.byte_codes import pack, unpack
from fairsketch.llm.tables import saved
from fairsketch.llm.word_ids import check_splits_at_gaps, loaded, text_encoder

#: Bytes of ids that a task hands on at a time.
BATCH = 16 << 20
CODED = "n_tokens long, control binary, data binary"


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH`` bytes, the bytes being those of field ``size`` on."""
    held, taken = [], 0
    for row in rows:
        held.append(row)
        taken += sum(map(len, row[size:]))
        if taken >= BATCH or len(held) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, taken = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _encoded(texts: DataFrame, content: bytes, end_id: int | None) -> DataFrame:
    """``key`` and the coded ids of every ``text``, ``end_id`` after the last."""
    shared = texts.sparkSession.sparkContext.broadcast(content)
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids = loaded(shared.value, text_encoder)
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                found = np.concatenate([ids(text.as_buffer().to_pybytes()), end])
                yield key.as_py(), len(found), *pack(found)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fields = [first.schema.field("key"), ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())]

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _in_batches(rows(all_batches()), pa.schema(fields), 2)

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(encode, f"key {key_type}, {CODED}")


def _counts(coded: DataFrame) -> DataFrame:
    """``id`` and ``n``, how often the coded texts have it; each task counts its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, control, data in zip(*(batch.column(c).to_pylist() for c in ("n_tokens", "control", "data"))):
                found = np.bincount(unpack(control, data, n), minlength=len(total))
                found[: len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], names=["id", "n"])

    return coded.select("n_tokens", "control", "data").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")
    )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text_col: str = "text", end_id: int | None = None
) -> None:
    """Encode every text and write its ids to the folder ``path``, which must not hold such files yet.

    ``vocabulary`` is the path, on the driver, of a ``.json`` tokenizer that
    drops white space. Special strings inside texts become their own ids, as is
    the tokenizer's default; none are added but ``end_id``, after each text. A
    null text counts as empty. Texts with the lowest keys come first, null keys
    before all; texts that share a key stand next to each other. Other columns
    are left out.
    """
    content = Path(vocabulary).read_bytes()
    check_splits_at_gaps(content)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    coded = saved(_encoded(texts, content, end_id), "encoded_texts")

    # A row for each id of the vocabulary in use, however large the corpus.
    counted = sorted(_counts(coded).collect(), key=lambda r: (-r["n"], r["id"]))
    ids = [r["id"] for r in counted]
    spark = docs.sparkSession
    spark.createDataFrame([(i, r) for r, i in enumerate(ids)], "id long, rank long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(ids, default=0) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(ranks)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, controls, contents = [], [], []
            lengths = batch.column("n_tokens").to_pylist()
            for n, control, data in zip(lengths, batch.column("control").to_pylist(), batch.column("data").to_pylist()):
                control, data = pack(shared.value[unpack(control, data, n)])
                starts.append(before)
                controls.append(control)
                contents.append(data)
                before += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(starts), pa.int32()), batch.column("key"), pa.array(starts, pa.int64()),
                 batch.column("n_tokens"), pa.array(controls, pa.binary()), pa.array(contents, pa.binary())],
                names=["part", "key", "before", "n_tokens", "control", "data"],
            )

    in_order = coded.repartitionByRange("key").sortWithinPartitions("key")
    key_type = coded.schema["key"].dataType.simpleString()
    in_order.mapInArrow(rank, f"part int, key {key_type}, before long, {CODED}").write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every text's ids from such files: ``key, start, n_tokens, ids``.

    ``start`` is the number of ids of all texts before it; ``ids`` are unsigned
    32-bit numbers, lowest byte first.
    """
    rows = spark.read.parquet(f"{path}/ids")
    # One row for each file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    ahead = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    shared = spark.sparkContext.broadcast(ranks["id"].to_numpy(np.uint32))

    @F.arrow_udf("binary")
    def decoded(n: pa.Array, control: pa.Array, data: pa.Array) -> pa.Array:
        texts = zip(n.to_pylist(), control.to_pylist(), data.to_pylist())
        return pa.array([shared.value[unpack(c, d, k)].astype("<u4", copy=False).tobytes() for k, c, d in texts], pa.binary())

    ids = rows.withColumn("ids", decoded("n_tokens", "control", "data"))
    return ids.join(F.broadcast(parts), "part").select(
        "key", (F.col("before") + F.col("ahead")).alias("start"), "n_tokens", "ids"
    )
