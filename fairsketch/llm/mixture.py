"""Mix sources of documents to target shares of a word budget.

A source's target is met in whole passes over its documents plus a part of one
pass. A seeded hash deals the documents of a source into ``DEALS`` parts, and the
part of a pass takes whole deals while they fit. The rest of the budget, less
than a deal, is filled from the documents left: they are counted by exact length,
a bounded knapsack over the lengths finds how many of each to take, and the hash
decides which.

All of this runs on ids and lengths. The documents themselves only meet one row
per source and the few documents that the knapsack took, so texts stay where
they are. No task ranks all documents of a source or of a common length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved

WEIGHTS = (3, 1, 2)
MAX_PASSES = 2
DEALS = 4096
#: What the first try leaves to the knapsack, in words.
REST_WORDS = 1 << 15
#: Sums that the knapsack tells apart. It is exact for smaller budgets, and else keeps one sum in each of so many steps.
SUMS = 1 << 20


def knapsack(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many items of each size to take for the largest sum that fits ``budget``.

    Items of one size are offered in lots of 1, 2, 4 ... so that every number of
    them can be taken. Each sum remembers the lot that first reached it; what it
    was reached from is older, so going back never takes a lot twice.
    """
    steps = min(budget + 1, SUMS)
    sums, by = np.full(steps, -1), np.full(steps, -1)
    sums[0] = 0
    lots: list[tuple[int, int]] = []
    for k, (size, count) in enumerate(zip(sizes, counts)):
        left, lot = min(count, budget // size), 1
        while left > 0 and sums[-1] != budget:
            lot = min(lot, left)
            reached = sums[sums >= 0] + lot * size
            reached = reached[reached <= budget]
            step = (reached * (steps / (budget + 1))).astype(np.int64) if steps <= budget else reached
            new = sums[step] < 0
            sums[step[new]], by[step[new]] = reached[new], len(lots)
            lots.append((k, lot))
            left, lot = left - lot, lot * 2
    taken = [0] * len(sizes)
    at = int(np.flatnonzero(sums >= 0)[-1])
    while by[at] >= 0:
        k, lot = lots[by[at]]
        taken[k] += lot
        before = int(sums[at]) - lot * sizes[k]
        at = int(before * (steps / (budget + 1))) if steps <= budget else before
    return taken


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words come as near to ``budget`` as fits.

    The first try takes an even share of every length, then long documents, and
    leaves the rest to the knapsack. If it misses the budget, the knapsack
    chooses among all documents.
    """
    sizes, counts = [int(s) for s in sizes], [int(c) for c in counts]
    total = sum(s * c for s, c in zip(sizes, counts))
    if budget >= total or not total:
        return np.array(counts, np.int64)
    taken = [c * budget // total for c in counts]
    left = budget - sum(s * t for s, t in zip(sizes, taken))
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if left <= REST_WORDS:
            break
        if sizes[k] and sizes[k] <= left:
            more = min(counts[k] - taken[k], left // sizes[k], -(-(left - REST_WORDS) // sizes[k]))
            taken[k] += more
            left -= more * sizes[k]
    rest = [k for k in range(len(sizes)) if 0 < sizes[k] <= left and counts[k] > taken[k]]
    for k, n in zip(rest, knapsack([sizes[k] for k in rest], [counts[k] - taken[k] for k in rest], left)):
        taken[k] += n
        left -= n * sizes[k]
    if left:
        fit = [k for k in range(len(sizes)) if 0 < sizes[k] <= budget]
        chosen = knapsack([sizes[k] for k in fit], [counts[k] for k in fit], budget)
        if sum(n * sizes[k] for k, n in zip(fit, chosen)) > budget - left:
            taken = [0] * len(sizes)
            for k, n in zip(fit, chosen):
                taken[k] = n
    return np.array(taken, np.int64)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source``, ``words``.

    Sources take the weights in turn, in code point order with null last. The
    budget is shared by weight; a source stops at ``MAX_PASSES`` times its size
    and what it leaves goes to the others, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    ranged = saved(
        totals.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "sources"
    )
    # Ranks over all sources: a rank within each range plus the sources of the ranges before.
    before, start = F.lit(0), 0
    for r in ranged.groupBy("part").count().orderBy("part").collect():
        before, start = F.when(F.col("part") == r["part"], start).otherwise(before), start + r["count"]
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1 + before
    weight = F.array(*map(F.lit, weights))
    ranked = saved(
        ranged.select("source", "source_size", F.get(weight, F.pmod(rank, F.lit(len(weights)))).alias("weight")),
        "source_weights",
    )
    cap = MAX_PASSES * F.col("source_size")
    budget = budget_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:
        above = cap <= per_weight * F.col("weight")
        t = ranked.agg(
            F.count_if(above).alias("full"), F.sum(F.when(above, cap).otherwise(0)).alias("capped"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"),
        ).first()
        if t.full == full or not t.open:
            break
        full, per_weight = t.full, (budget - t.capped) / t.open
    target = F.least(cap.cast("double"), F.lit(float(per_weight)) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = 1.5,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (its source's) and ``taken``.

    ``taken`` is how many of the document's words the mix holds, repeats
    counted: 0, once or twice its size. Reruns take the same documents; rows
    that agree in source, id and size are taken together. Columns named like a
    result are replaced.
    """
    results = ("size", "source_size", "target", "taken")
    given = [c for c in docs.columns if c not in results]
    size = size.cast("long")
    turn = F.xxhash64(F.lit(seed), F.col(id_col), size)
    sized = docs.select(
        F.struct(F.lit(0).alias("_"), *given).alias("row"), F.col(source_col).alias("source"), size.alias("words"), turn.alias("turn")
    )
    # Rows that agree in id and size can't be told apart: they count as one longer document.
    units = saved(
        sized.groupBy("source", "turn").agg(F.sum("words").alias("words"))
        .withColumn("deal", F.pmod(F.shiftright("turn", 8), F.lit(DEALS))),
        "mixture_units",
    )
    targets = source_targets(units.select("source", "words"), weights, budget_share)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", whole.cast("long")).withColumn(
        "rest", F.floor(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    ).withColumnRenamed("source", "s")

    # The first deal that doesn't fit, and what the deals before it leave of the budget.
    upto = Window.partitionBy("source").orderBy("deal")
    deals = units.groupBy("source", "deal").agg(F.sum("words").alias("words")).withColumn("upto", F.sum("words").over(upto))
    fitting = deals.join(targets, F.col("source").eqNullSafe(F.col("s"))).where("upto <= rest")
    cuts = fitting.groupBy("s").agg((F.max("deal") + 1).alias("cut"), F.max("upto").alias("filled")).withColumnRenamed("s", "s2")
    plans = saved(
        targets.join(cuts, F.col("s").eqNullSafe(F.col("s2")), "left").select(
            "s", "source_size", "target", "passes", F.coalesce("cut", F.lit(0)).alias("cut"),
            (F.col("rest") - F.coalesce("filled", F.lit(0))).alias("rest"),
        ),
        "source_plans",
    )

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("words")
        quota = fit_lengths(part["words"].to_numpy(), part["n"].to_numpy(), int(part["rest"].iloc[0]))
        return part.assign(quota=quota)[["source", "words", "quota"]][quota > 0]

    left = units.join(plans, F.col("source").eqNullSafe(F.col("s"))).where("deal >= cut and rest > 0 and words > 0")
    quotas = saved(
        left.groupBy("source", "words", "rest").agg(F.count("*").alias("n")).groupBy("source")
        .applyInPandas(fit, "source string, words long, quota long"),
        "length_quotas",
    ).select(F.col("source").alias("s3"), F.col("words").alias("w"), "quota")
    of_length = left.join(quotas, F.col("source").eqNullSafe(F.col("s3")) & (F.col("words") == F.col("w")))
    before = Window.partitionBy("source", "words").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        of_length.groupBy("source", "words", "deal", "quota").agg(F.count("*").alias("n"))
        .select(F.col("source").alias("s4"), F.col("words").alias("w4"), F.col("deal").alias("d4"),
                (F.col("quota") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("places"))
        .where("places > 0")
    )
    ranked = of_length.join(
        places, F.col("source").eqNullSafe(F.col("s4")) & (F.col("words") == F.col("w4")) & (F.col("deal") == F.col("d4"))
    ).withColumn("place", F.row_number().over(Window.partitionBy("source", "words", "deal").orderBy("turn")))
    extra = saved(ranked.where("place <= places").select(F.col("source").alias("s5"), F.col("turn").alias("t5")), "knapsack_documents")

    dealt = F.pmod(F.shiftright("turn", 8), F.lit(DEALS)) < F.col("cut")
    again = (dealt | F.col("t5").isNotNull()).cast("long")
    return (
        sized.join(plans, F.col("source").eqNullSafe(F.col("s")))
        .join(extra, F.col("source").eqNullSafe(F.col("s5")) & (F.col("turn") == F.col("t5")), "left")
        .select(
            *[F.col(f"row.{c}") for c in given], F.col("words").alias("size"), "source_size", "target",
            (F.col("words") * (F.col("passes") + again)).alias("taken"),
        )
    )
