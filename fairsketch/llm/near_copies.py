"""Tell which texts are copies of one another but for a few words.

A text is sketched by the least hashes of its pairs of neighbouring words. Texts
whose sketches share a band of minima are compared with the band's first text,
and are linked if the sketches have nine tenths of their hashes in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.components import connected_components
from fairsketch.llm.tables import join_spread, saved, words

SKETCH = 64
BANDS = 8
BAND_ROWS = 3
ALIKE = 0.9
#: Keys of wanted texts (8 bytes each) up to which every executor gets them, so that others aren't sketched.
BROADCAST_KEYS = 4_000_000


def _sketch(text: Column) -> Column:
    # The words are bound to a variable, so that a text is split once.
    pairs = F.transform(F.array(words(text)), lambda w: F.transform(w, lambda x, i: F.hash(x, F.get(w, i + 1))))[0]
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def _bands(sketch: str) -> Column:
    def least(seed: Column) -> Column:
        return F.array_min(F.transform(F.col(sketch), lambda h: F.xxhash64(h, seed)))

    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, *[least(band * BAND_ROWS + k) for k in range(BAND_ROWS)]),
    )


def near_copies(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """``text_key`` and ``copy_of`` for each of the ``wanted`` text keys that is a near copy of a text of smaller key."""
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    if wanted.count() <= BROADCAST_KEYS:
        texts = texts.join(F.broadcast(wanted), "text_key", "left_semi")
    # Sketches are written first: what is shuffled later are not the texts.
    sketches = saved(texts.select("text_key", _sketch(F.col("text")).alias("sketch")), "text_sketches")
    sketches = saved(sketches.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]), "wanted_sketches")
    banded = saved(sketches.select("text_key", F.explode(_bands("sketch")).alias("band")), "sketch_bands")
    firsts = banded.groupBy("band").agg(F.min("text_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = join_spread(banded, firsts, "band", "text_key").where("text_key <> b").select("text_key", "b").distinct()
    pairs = saved(pairs, "sketch_pairs")
    others = sketches.select(F.col("text_key").alias("b"), F.col("sketch").alias("other")).join(pairs, "b", "left_semi")
    common = F.size(F.array_intersect("sketch", "other"))
    links = (
        join_spread(pairs.join(sketches, "text_key"), others, "b", "text_key")
        .where(common >= ALIKE * F.greatest(F.size("sketch"), F.size("other")))
        .select(F.col("text_key").alias("a"), "b")
    )
    return connected_components(links).select(F.col("node").alias("text_key"), F.col("component").alias("copy_of"))
