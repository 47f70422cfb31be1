"""The corpus operators as queries over a folder of tables.

Each takes a session and the folder, runs one operator with its production
settings over a whole table and returns the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm import (
    benchmark_overlap,
    host_rules,
    license_scan,
    line_templates,
    mixture,
    repeated_strings,
    simhash_groups,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from fairsketch.llm.tables import saved, words
from fairsketch.plans.workspace import new_run_dir
from fairsketch.sources.tables import read_table

#: Host, path and verdict of the listed URL prefixes.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, judged by the longest listed prefix; URLs that no prefix fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources weighted 3, 1, 2 in turn."""
    docs = read_table(spark, data_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", F.size(words("text")).alias("words")), "document_sizes")
    return mixture.mix_sources(sizes, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the fewest edits it was copied with."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.with_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("hit")).select(
        "doc_id", F.col("hit.item").alias("item_id"), "hit.edits"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of the held-out fifth of the ids are never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, by default of the vocabulary ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that documents state, with the share of the notice they hold."""
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"), notices)


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents, and how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes in 400-byte strings that occur elsewhere, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_strings.remove_repeated_strings(docs, carry=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash_groups.near_duplicate_groups(docs, carry=["doc_id"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures, and whether its own rules and its source's verdict keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return host_rules.judge_documents(docs, carry=["doc_id"]).select(
        "doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_verdict", "host_fail_rate"
    )


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token files, by default of ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = new_run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), files, path, end_id=1)
    texts = token_files.read_token_files(spark, files)
    return texts.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` lie over each other in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokenizers(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = saved(aligned.select("*", digest).drop("groups"), "aligned_documents")
    scores = token_alignment.score_links(aligned, token_alignment.pair_counts(aligned))
    return aligned.join(scores, "key", "left").select(
        F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )
