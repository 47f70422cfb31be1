"""Remove long strings that occur more than once, by refining buckets of string positions.

A byte is removed when some string of ``LENGTH`` bytes that covers it also starts
elsewhere. Positions are told apart as in bucket-pointer refinement: they begin
in buckets of equal q-grams and are refined by the bucket identifiers of later
offsets. An identifier of a string twice as long is made from the identifiers of
its halves, so each depth reuses the one before.

1. Every string of ``LENGTH`` bytes holds a q-gram of least identifier. Strings
   whose least q-gram is the same occurrence form a range of starts, and only
   that q-gram is put into a bucket: about one position in 137.
2. A range that shares its bucket is refined by identifiers that cover all its
   strings. If two ranges agree, all their strings are repeated.
3. What is left are the edges of repeated passages and passages that are too
   short. Where a bucket holds such a range, one range of each kind goes on, cut
   into cells of ``CELL`` starts. Cells share a bucket if what all their strings
   have in common agrees, and are refined by all that their strings cover.
4. Where a bucket still holds cells that differ, they are refined string by string.

Buckets are counted in each task before the shuffle, whatever their size. Copies
of a text share one list of repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved

LENGTH = 400
Q = 128
DEEP = 256
CELL = 16
#: Starts of strings that are handled at once; a range has at most ``LENGTH - Q + 1``.
PIECE = 1 << 19
#: Low bits of a q-gram's order that hold its position, so that the leftmost of equals is least.
PLACE = np.uint64((1 << 21) - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * ODD
    x += b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def identifiers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the strings of ``Q`` and of ``DEEP`` bytes that start at each byte."""
    ids, size, short = text.astype(np.uint64), 1, None
    while size < DEEP:
        ids = _mixed(ids[: len(ids) - size], ids[size:])
        size *= 2
        short = ids if size == Q else short
    return short, ids


def ranges(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start, bucket and refined identifier of each range of starts."""
    short, deep = identifiers(text)
    order = (short & ~PLACE) | np.arange(len(short), dtype=np.uint64)
    least, size, span = order, 1, LENGTH - Q + 1
    while 2 * size <= span:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    n = len(text) - LENGTH + 1
    least = np.minimum(least[:n], least[span - size : span - size + n]) & PLACE
    lo = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    hi = np.append(lo[1:], n) - 1
    at = least[lo].astype(np.int64)
    # Three strings that overlap and together cover the range's strings, and where its q-gram lies.
    middle, end = lo + (hi - lo) // 2 + (LENGTH - DEEP) // 2, hi + LENGTH - DEEP
    whole = _mixed(_mixed(deep[lo], deep[middle]), _mixed(deep[end], ((hi - lo) << 10 | at - lo).astype(np.uint64)))
    return lo, hi, short[at], whole


def range_pieces(text: bytes) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """The ranges of a text, piece by piece, and where each piece starts.

    The end of a piece may cut its last range, so the next piece starts with it.
    """
    data, start = np.frombuffer(text, np.uint8), 0
    while start + PIECE + LENGTH - 1 < len(data):
        found = ranges(data[start : start + PIECE + LENGTH - 1])
        yield start, tuple(f[:-1] for f in found)
        start += int(found[0][-1])
    yield start, ranges(data[start:])


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.xxhash64(text).alias("k1"), F.hash(text).alias("k2"), text.alias("text"))


def _batch(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    joined = {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in columns.items()}
    return pa.RecordBatch.from_pydict({c: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for c, v in joined.items()})


FIELDS = ("k1", "k2", "lo", "hi", "bucket", "refined")
SCHEMA = ", ".join(f"{f} long" for f in FIELDS)


def text_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list[np.ndarray]] = {f: [] for f in FIELDS}
        for k1, k2, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2).cast(pa.binary())):
            for start, (lo, hi, bucket, refined) in range_pieces(text.as_py()):
                for f, v in zip(FIELDS, (np.full(len(lo), k1), np.full(len(lo), k2), lo + start, hi + start, bucket, refined)):
                    out[f].append(v)
        yield _batch(out)


def range_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the given ranges' strings and of the cells at their ends."""
    for batch in batches:
        out: list[dict] = []
        for row in batch.set_column(2, "text", batch.column("text").cast(pa.binary())).to_pylist():
            for lo, hi in zip(row["los"], row["his"]):
                start = max(0, lo - CELL)
                part = row["text"][start : hi + LENGTH + CELL]
                out.append({"k1": row["k1"], "k2": row["k2"], "first": lo, "last": hi, "start": start, "part": part})
        yield pa.RecordBatch.from_pylist(out, CONTEXT)


CONTEXT = pa.schema([(f, pa.int64()) for f in ("k1", "k2", "first", "last", "start")] + [("part", pa.binary())])


def range_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each range, counted from its q-gram so that they fall alike in equal strings."""
    for batch in batches:
        out: dict[str, list[np.ndarray]] = {f: [] for f in ("first", *FIELDS)}
        for row in batch.to_pylist():
            first, last, start = row["first"], row["last"], row["start"]
            data = np.frombuffer(row["part"], np.uint8)
            short, deep = identifiers(data)
            at = first + int(np.argmin(short[first - start : first - start + LENGTH - Q + 1] & ~PLACE))
            number = np.arange((at - last) // CELL, (at - first) // CELL + 1)
            hi = at - CELL * number
            lo = hi - CELL + 1
            # The cell's number keeps apart the cells of neighbouring ranges that reach over each other.
            common = _mixed(_mixed(deep[hi - start], deep[lo + LENGTH - DEEP - start]), number.astype(np.uint64))
            inside = (lo >= start) & (hi + LENGTH <= start + len(data))
            x, y = np.where(inside, lo - start, 0), np.where(inside, hi + LENGTH - DEEP - start, 0)
            # A cell that reaches beyond the text agrees with no other.
            alone = _mixed(np.full(len(lo), row["k1"]).view(np.uint64), lo.astype(np.uint64))
            covered = np.where(inside, _mixed(deep[x], deep[y]), alone)
            n = len(lo)
            values = (first, row["k1"], row["k2"], np.maximum(lo, first), np.minimum(hi, last), common, covered)
            for f, v in zip(out, values):
                out[f].append(v if isinstance(v, np.ndarray) else np.full(n, v))
        yield _batch(out)


def cell_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the given cells, named by the identifiers of its first and last ``DEEP`` bytes."""
    for batch in batches:
        out: dict[str, list[np.ndarray]] = {f: [] for f in FIELDS}
        for row in batch.to_pylist():
            _, deep = identifiers(np.frombuffer(row["part"], np.uint8))
            at = np.concatenate([np.arange(lo, hi + 1) for lo, hi in zip(row["los"], row["his"])])
            x = at - row["start"]
            for f, v in zip(FIELDS, (np.full(len(at), row["k1"]), np.full(len(at), row["k2"]), at, at, deep[x], deep[x + LENGTH - DEEP])):
                out[f].append(v)
        yield _batch(out)


def _agreeing(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """Rows that agree with another one in bucket and refined identifier."""
    twice = kinds.where("n > 1").select("bucket", "refined")
    return rows.join(twice, ["bucket", "refined"], "left_semi").select("k1", "k2", "lo", "hi")


def _kinds(rows: DataFrame, place: list[str]) -> DataFrame:
    """Per kind of row: how many there are, and one of them."""
    return rows.groupBy("bucket", "refined").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one"))


def _going_on(kinds: DataFrame) -> DataFrame:
    """One row of each kind from the buckets that hold several kinds, one of them seen once only."""
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    return kinds.join(mixed.where("kinds > 1 and fewest = 1"), "bucket", "left_semi").select("one.*")


def repeated_ranges(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``k1``, ``k2`` (a text's key) and ``lo``, ``hi``: ranges of starts whose strings all occur elsewhere too."""
    lists = [F.collect_list("lo").alias("los"), F.collect_list("hi").alias("his")]
    texts = _keyed(docs, text_col).where(F.octet_length("text") >= LENGTH)
    found = saved(texts.mapInArrow(text_ranges, SCHEMA), "string_ranges")
    kinds = saved(_kinds(found, ["k1", "k2", "lo", "hi"]), "range_kinds")

    edges = _going_on(kinds).groupBy("k1", "k2").agg(*lists)
    contexts = texts.join(edges, ["k1", "k2"]).mapInArrow(
        range_contexts, "k1 long, k2 long, first long, last long, start long, part binary"
    )
    # Copies of a text have the same ranges again.
    contexts = saved(contexts.dropDuplicates(["k1", "k2", "first"]), "range_contexts")
    cells = saved(contexts.mapInArrow(range_cells, "first long, " + SCHEMA), "string_cells")
    cell_kinds = saved(_kinds(cells, ["k1", "k2", "first", "lo", "hi"]), "cell_kinds")

    last = _going_on(cell_kinds).groupBy("k1", "k2", "first").agg(*lists)
    strings = saved(contexts.join(last, ["k1", "k2", "first"]).mapInArrow(cell_strings, SCHEMA), "edge_strings")
    return (
        _agreeing(found, kinds).distinct()
        .union(_agreeing(cells, cell_kinds))
        .union(_agreeing(strings, _kinds(strings, ["lo"])))
    )


def remove_repeated_strings(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns (default: all) with what is left of each text.

    Adds ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept`` (binary, as a cut may part a character's bytes) and ``kept_sha256``.
    A null text counts as an empty one; texts under ``LENGTH`` bytes stay whole.
    Columns named like a result are replaced.
    """
    results = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
    given = [c for c in (carry or docs.columns) if c not in results]
    spans = saved(
        repeated_ranges(docs, text_col).groupBy("k1", "k2")
        .agg(F.collect_list("lo").alias("los"), F.collect_list("hi").alias("his")),
        "repeated_spans",
    )
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *given).alias("row"), F.xxhash64(text).alias("k1"), F.hash(text).alias("k2"), text.alias("text")
    ).join(spans, ["k1", "k2"], "left")
    kind = "struct<n_removed:bigint,n_spans:bigint,kept:binary,kept_sha256:string>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, los: pa.Array, his: pa.Array) -> pa.Array:
        out = []
        for t, lo, hi in zip(texts.cast(pa.binary()), los, his):
            data, n, runs = t.as_py(), 0, 0
            if lo.is_valid:
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, lo.values.to_numpy(), 1)
                np.add.at(marks, hi.values.to_numpy() + LENGTH, -1)
                gone = np.cumsum(marks)[:-1] > 0
                n, runs = int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append({"n_removed": n, "n_spans": runs, "kept": data, "kept_sha256": hashlib.sha256(data).hexdigest()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    cuts = rows.select("row", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "los", "his").alias("cut"))
    return cuts.select("row.*", "n_bytes", "cut.*").drop("_")
