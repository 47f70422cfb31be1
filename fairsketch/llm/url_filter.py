"""Allow or block URLs by a list of canonical prefixes.

An entry of the list names a host and a path. It fits a URL on that host or on
any of its subdomains whose path starts with the entry's path, and the longest
entry that fits decides. URLs that no entry fits get the default verdict.

Every distinct canonical URL is cut into the prefixes that the list's entries
could equal. A blocked Bloom filter of the list drops prefixes that are surely
absent; an exact hash join of the rest removes the false positives. The filter
has at most ``MAX_BLOCKS`` rows, so broadcasting it is safe for a list of any
length: a longer list lets more prefixes through to the join, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import join_spread, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MAX_BLOCKS = 1 << 16
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 16


def host_of(url: Column | str) -> Column:
    """Lower-cased host of a URL; empty for null and for a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column | str) -> Column:
    """Path of a URL up to its query or fragment; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _bits(host: str, path: str) -> list[Column]:
    """One bit of each of the block's words, from five bits of a second hash each."""
    h = F.xxhash64(F.lit("bits"), F.col(host), F.col(path))
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 5 * i).bitwiseAND(F.lit(31)).cast("int"))
        for i in range(WORDS_PER_BLOCK)
    ]


def _block(host: str, path: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(host), F.col(path)), F.lit(n_blocks))


def bloom_blocks(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its eight 32-bit words ``w0`` to ``w7``."""
    bits = _bits("host", "path")
    return (
        listed.select(_block("host", "path", n_blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)])
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS_PER_BLOCK)])
    )


def judge_urls(urls: DataFrame, listed: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null when nothing fits) and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``; rows with a null in any of
    them are ignored, and of repeated entries a ``block`` wins. Columns of
    ``urls`` named like a result are replaced. Null URLs keep their row.
    """
    rules = saved(
        listed.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict")),
        "url_rules",
    )
    shapes = [
        (r.labels, r.chars)
        for r in rules.select(
            F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")
        ).distinct().collect()
    ]
    urls = urls.drop("rule", "verdict").withColumns({"host": host_of(url_col), "path": path_of(url_col)})
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    n_blocks = max(1, min(MAX_BLOCKS, -(-rules.count() // KEYS_PER_BLOCK)))
    labels = F.size(F.split("host", r"\."))
    keys = F.array(*[
        F.when(
            (labels >= n) & (F.length("path") >= size),
            F.struct(
                F.substring_index("host", ".", -n).alias("host"), F.substring("path", 1, size).alias("path")
            ),
        )
        for n, size in shapes
    ])
    prefixes = (
        urls.select("host", "path")
        .distinct()
        .select(F.col("host").alias("url_host"), F.col("path").alias("url_path"), F.explode(keys).alias("k"))
        .where("k is not null")
        .select("url_host", "url_path", "k.*")
        .withColumn("block", _block("host", "path", n_blocks))
    )
    passes = F.lit(True)
    for i, bit in enumerate(_bits("host", "path")):
        passes = passes & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    key = F.struct("host", "path").alias("key")
    possible = prefixes.join(F.broadcast(bloom_blocks(rules, n_blocks)), "block").where(passes).select(
        "url_host", "url_path", key, F.xxhash64("url_host", "url_path").alias("turn")
    )
    rule = F.concat("key.host", "key.path")
    # Most URLs may lie under one listed prefix.
    decided = (
        join_spread(possible, rules.select(key, "verdict"), "key", "turn")
        .groupBy("url_host", "url_path")
        .agg(F.max(F.struct(F.length(rule), F.length("key.host"), rule.alias("rule"), "verdict")).alias("best"))
        .select(F.col("url_host").alias("host"), F.col("url_path").alias("path"), "best.rule", "best.verdict")
    )
    return urls.join(decided, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
