"""Prepare a training corpus from the documents table, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on; ``run`` writes every stage's result as Parquet under the shared folder and
gives it to the next one. All stages but the last keep the columns of
``documents``; the last adds how many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.benchmark_overlap import with_benchmark_items
from fairsketch.llm.host_rules import judge_documents
from fairsketch.llm.line_templates import drop_recurring_lines
from fairsketch.llm.mixture import mix_sources
from fairsketch.llm.simhash_groups import keep_one_of_each_group
from fairsketch.llm.tables import saved, words
from fairsketch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that their own rules and their source's verdict keep."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    left = drop_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = with_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words it takes of each, repeats counted."""
    return mix_sources(docs, F.size(words("text"))).where("taken > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
