"""Alignment of two tokenizers' tokens over the same bytes, and how often their tokens go together.

Each text is encoded by both, A and B. Two tokens are linked if their byte
ranges overlap, and a text is cut wherever a token of A and one of B end
together. The links of many texts are found in lockstep: one NumPy vector holds
where each text stands in A and in B, every step emits one link of each, moves
on the side whose token ends first, or both at a cut, and texts that are through
leave the vector. Long texts enter it as several stretches, so that it takes few
steps whatever the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.byte_codes import pack, unpack
from fairsketch.llm.tables import saved
from fairsketch.llm.word_ids import UNFIT, byte_level_encoder, loaded, piece_encoder, spaced_words

#: Tokens of A in a stretch, and those of the texts that go through the steps together.
STRETCH = 256
TOGETHER = 400_000
#: The commonest pairs, whose counts every task holds; the counts of others come by a join.
HELD_PAIRS = 1 << 21

FIELDS = [
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups", pa.string()), ("n_pairs", pa.int64()), ("pairs", pa.struct([
        (f"{name}_{part}", pa.binary()) for name in ("a", "b", "times") for part in ("control", "data")])),
]
PAIR_PARTS = ", ".join(f"{n}_{p}: binary" for n in ("a", "b", "times") for p in ("control", "data"))
COLUMNS = f"n_a long, n_b long, n_groups long, n_links long, groups string, n_pairs long, pairs struct<{PAIR_PARTS}>"


def link_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple:
    """Links of token sequences that cover the same bytes, as positions in A and in B, and where groups end.

    ``ends_a`` and ``ends_b`` are the byte offsets where tokens end, rising over
    all texts. Tokens ``starts`` to ``stops`` of A make a stretch, which begins
    at any token. Returns the links' positions and a flag for each token of A
    and of B, set where both end.
    """
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    # A stretch's first link is with the token of B that holds its first byte.
    begins = np.where(starts > 0, ends_a[starts - 1], 0)
    a, b, stop = starts.copy(), np.searchsorted(ends_b, begins, "right"), stops
    links_a, links_b = [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        last_a[a[cut]] = True
        last_b[b[cut]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), last_a, last_b


def _decimals(n_ids: int) -> np.ndarray:
    """The decimal digits of every id, then room for a sign, as rows of bytes with zeros before."""
    width = len(str(n_ids)) + 1
    text = "".join(f"{i}\1".rjust(width, "\0") for i in range(n_ids))
    return np.frombuffer(text.encode(), np.uint8).reshape(n_ids, width)


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray,
                 digits: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text, ``groups`` being the number of groups of each."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    rows = np.empty((len(a) + len(b), digits.shape[1]), np.uint8)
    at_a = np.arange(len(a)) + (ends_b - sizes_b)[group_a]
    at_b = np.arange(len(b)) + ends_a[group_b]
    rows[at_a], rows[at_b] = digits[a], digits[b]
    rows[at_a, -1] = np.where(last_a, ord("|"), ord(","))
    rows[at_b, -1] = np.where(last_b, ord(";"), ord(","))
    ends = (ends_a + ends_b)[np.cumsum(groups) - 1]
    return [rows[i:j][rows[i:j] > 0].tobytes()[:-1].decode() for i, j in zip([0, *ends[:-1]], ends)]


def _aligned(a: list[np.ndarray], b: list[np.ndarray], lengths_a: np.ndarray, lengths_b: np.ndarray,
             digits: np.ndarray) -> Iterator[tuple]:
    """A row for each text from its ids in A and in B, none of them empty."""
    sizes = np.array([len(x) for x in a])
    firsts = np.cumsum(sizes) - sizes
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    per_text = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(a)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = firsts[text] + nth * STRETCH
    stops = np.minimum(starts + STRETCH, (firsts + sizes)[text])
    at_a, at_b, last_a, last_b = link_in_lockstep(np.cumsum(lengths_a[ids_a]), np.cumsum(lengths_b[ids_b]), starts, stops)

    text_of = np.repeat(np.arange(len(a)), sizes)
    links = np.bincount(text_of[at_a], minlength=len(a))
    groups = np.bincount(text_of[last_a], minlength=len(a))
    written = _group_texts(ids_a, ids_b, last_a, last_b, groups, digits)

    n_b = len(lengths_b)
    pairs, times = np.unique((text_of[at_a] * len(lengths_a) + ids_a[at_a]) * n_b + ids_b[at_b], return_counts=True)
    of_text, pair_a, pair_b = pairs // n_b // len(lengths_a), pairs // n_b % len(lengths_a), pairs % n_b
    bounds = np.searchsorted(of_text, np.arange(len(a) + 1))
    for k, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])):
        steps = np.diff(pair_a[i:j], prepend=0)  # in ascending order, so mostly small
        coded = [part for numbers in (steps, pair_b[i:j], times[i:j]) for part in pack(numbers)]
        yield sizes[k], len(b[k]), groups[k], links[k], written[k], j - i, coded


def align_tokenizers(docs: DataFrame, vocabulary: str, model: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's alignment: ``key, n_a, n_b, n_groups, n_links, groups, n_pairs, pairs``.

    ``vocabulary`` is a byte-level ``.json`` file (A) and ``model`` a
    SentencePiece file (B), both on the driver. A space goes before each text,
    and special strings inside texts are plain text. ``groups`` has the ids of
    each group, as in ``a1,a2|b1;a3|b2,b3``; ``pairs`` the different pairs of
    linked ids and how often the text has each (see ``linked_pairs``). A text
    that is null or empty, or that either side's tokens don't spell, has no
    tokens. Other columns of ``docs`` are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(vocabulary).read_bytes(), Path(model).read_bytes()))
    names = [n for n, _ in FIELDS]
    pair_parts = [f.name for f in FIELDS[-1][1]]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = loaded(shared.value[0], byte_level_encoder), loaded(shared.value[1], piece_encoder)
        digits = _decimals(max(len(side_a.lengths), len(side_b.lengths)))

        def batch(keys: list, key_type: pa.DataType, found: list) -> pa.RecordBatch:
            full = [x for x in found if x is not None]
            rows = _aligned([x[0] for x in full], [x[1] for x in full], side_a.lengths, side_b.lengths, digits) if full else iter(())
            nothing = (0, 0, 0, 0, "", 0, [b""] * len(pair_parts))
            columns = list(zip(*(nothing if x is None else next(rows) for x in found)))
            parts = [pa.array(p, pa.binary()) for p in zip(*columns.pop())]
            arrays = [pa.array(keys, key_type), *(pa.array(c, t) for c, (_, t) in zip(columns, FIELDS))]
            return pa.RecordBatch.from_arrays([*arrays, pa.StructArray.from_arrays(parts, pair_parts)], ["key", *names])

        keys, found, taken, key_type = [], [], 0, None
        for texts in batches:
            key_type = texts.schema.field("key").type
            for k, text in zip(texts.column("key").to_pylist(), texts.column("text").to_pylist()):
                both = None
                if text:
                    words = spaced_words(text)
                    both = side_a(words), side_b(words)
                    if UNFIT in both[0] or UNFIT in both[1]:
                        both = None
                keys.append(k)
                found.append(both)
                taken += len(both[0]) if both else 0
                if taken >= TOGETHER or len(keys) >= 10_000:
                    yield batch(keys, key_type, found)
                    keys, found, taken = [], [], 0
        if keys:
            yield batch(keys, key_type, found)

    texts = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    return texts.mapInArrow(align, f"key {texts.schema['key'].dataType.simpleString()}, {COLUMNS}")


def linked_pairs(n: int, parts: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A's ids, B's ids and how often they are linked, from a row's ``n_pairs`` and ``pairs``."""
    steps, b, times = (unpack(parts[f"{x}_control"], parts[f"{x}_data"], n) for x in ("a", "b", "times"))
    return np.cumsum(steps, dtype=np.int64), b.astype(np.int64), times.astype(np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of linked ids ``a, b``: ``n``, the texts that hold it, and ``best``, whether no pair of ``a`` has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("n_pairs").to_pylist(), batch.column("pairs").to_pylist())
            codes = [a << 32 | b for a, b, _ in (linked_pairs(n, parts) for n, parts in rows if n)]
            if codes:
                pairs, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    counted = aligned.select("n_pairs", "pairs").mapInArrow(count, "a long, b long, n long")
    counts = saved(counted.groupBy("a", "b").agg(F.sum("n").alias("n")), "linked_pair_counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return saved(counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "linked_pairs")


def score_links(aligned: DataFrame, counts: DataFrame, held: int = HELD_PAIRS) -> DataFrame:
    """``key``, ``n_best`` and ``count_sum`` of every text that has links.

    ``n_best`` counts the links that are the commonest of their A id in the
    corpus, ties included; ``count_sum`` adds up the counts of all links. Every
    task holds the counts of the ``held`` commonest pairs; the rarer pairs of a
    text are joined with theirs, so common ones never meet in one task.
    """
    spark = aligned.sparkSession
    common = counts.orderBy(F.desc("n"), "a", "b").limit(held)
    common = common.select((F.col("a") * (1 << 32) + F.col("b")).alias("code"), "n", "best").toArrow().sort_by("code")
    shared = spark.sparkContext.broadcast([common.column(c).to_numpy() for c in ("code", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, best = shared.value
        for batch in batches:
            out = []
            for size, parts in zip(batch.column("n_pairs").to_pylist(), batch.column("pairs").to_pylist()):
                a, b, times = linked_pairs(size, parts)
                at = np.minimum(np.searchsorted(codes, a << 32 | b), len(codes) - 1)
                known = codes[at] == (a << 32 | b)
                at, rest = at[known], ~known
                out.append((int((times[known] * best[at]).sum()), int((times[known] * n[at]).sum()),
                            [{"a": x, "b": y, "times": t} for x, y, t in zip(a[rest].tolist(), b[rest].tolist(), times[rest].tolist())]))
            columns = list(zip(*out))
            rare = pa.list_(pa.struct([(c, pa.int64()) for c in ("a", "b", "times")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], rare)],
                ["key", "n_best", "count_sum", "rare"],
            )

    key_type = aligned.schema["key"].dataType.simpleString()
    linked = aligned.where("n_pairs > 0").select("key", "n_pairs", "pairs")
    scored = saved(linked.mapInArrow(
        score, f"key {key_type}, n_best long, count_sum long, rare array<struct<a: long, b: long, times: long>>"), "link_scores")
    rare = scored.select("key", F.inline("rare")).join(counts, ["a", "b"]).select(
        "key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")
    )
    both = scored.select("key", "n_best", "count_sum").union(rare)
    return both.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
