"""Shared helpers: intermediate tables in the cluster's shared folder, and word columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.plans.workspace import new_run_dir

#: A word is a run of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
#: Parts that the rows of one key are dealt to in joins, as a key may hold any share of all rows.
KEY_PARTS = 16


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so its lineage ends there.

    Later jobs read the stored rows, also after executors are lost.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column | str) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with a table of one row per key, a key's rows spread over tasks by another column."""
    part = F.pmod(spread_by, F.lit(KEY_PARTS)).cast("int")
    table = table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    return rows.withColumn("part", part).join(table, [key, "part"], how).drop("part")
