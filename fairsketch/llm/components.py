"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that isn't its component's smallest.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs the
    neighbours of every node on its smallest neighbour, first the larger ones,
    then the smaller ones, which ends after about the logarithm of the longest
    chain. Rounds are written out, and only two numbers of each reach the driver.
    """

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = saved(df.where("u <> v").distinct(), "components")
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    table, state = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while state[0]:
        both = table.union(table.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        before = state
        table, state = stored(smaller)
        if state == before:
            break
    return table.select(F.col("u").alias("node"), F.col("v").alias("component"))
