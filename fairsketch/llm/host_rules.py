"""Quality rules judged together with the host a document comes from.

Each document is measured by simple rules. The share of documents that fail a
rule is taken per host and shrunk towards the share of all hosts with a beta
prior fitted to the hosts themselves, so that a host with few documents is not
judged by chance. The host's verdict then goes back to its documents:

* ``blocked``: most of the host's documents fail; all of them are rejected;
* ``trusted``: hardly any fail; a document that fails only a soft rule is kept;
* ``ordinary``: a document that fails any rule is rejected.

Everything runs as DataFrame expressions. Per-host counts are summed in each
task before the shuffle, so a host may hold any share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import WORD, saved, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _chars_removed(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in order."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        def repeated(p: Column, k: Column) -> Column:
            same = F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False)) | F.coalesce(
                F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)
            )
            return F.when(same, p["i"])

        return F.array_sort(F.array_compact(F.transform(pairs, repeated)))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    # One-element arrays bind an intermediate array, so that it is made once.
    bound = F.transform(F.array(ordered), starts)
    return F.transform(bound, covered)[0]


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the five measures; a null text has no words and measures zero."""
    kept = [F.col(f"row.{c}") for c in docs.columns if c not in MEASURES]
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumns({
        "words": words("text"),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
    })
    n = F.size("words")
    windows = F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW)])
    )
    rows = rows.withColumn("windows", F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<long>")))
    all_differ = F.size(F.array_distinct("windows")) == F.size("windows")
    measures = {
        "n_words": n.cast("long"),
        "word_chars": F.length(F.translate("text", SPACES, "")).cast("long"),
        "n_symbols": _chars_removed(F.col("text"), SYMBOLS),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.when(all_differ, F.lit(0).cast("long")).otherwise(_repeated_words(F.col("windows"))),
    }
    return rows.select(*kept, *[c.alias(name) for name, c in measures.items()])


def base_failed() -> Column:
    """Too short, or a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def soft_failed() -> Column:
    """One symbol for every four words, or a third of the text's words would fit its repeated lines."""
    return (4 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > F.col("n_words"))


def host_verdicts(measured: DataFrame, host_col: str, blocked_at: float, trusted_at: float) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and verdict.

    The prior ``beta(a, b)`` has the mean of all documents' failure rate and the
    spread of the hosts' rates beyond what their sizes explain (moments). With
    no such spread every host gets the common rate.
    """
    hosts = saved(
        measured.groupBy(host_col).agg(
            F.count("*").alias("n_docs"), F.sum((base_failed() | soft_failed()).cast("long")).alias("n_failed")
        ),
        "host_rates",
    )
    t = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"), F.count("*").alias("hosts"),
                  F.sum(F.col("n_docs") * F.col("n_docs")).alias("n2"),
                  F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("s")).first()
    mean = t.f / t.n if t.n else 0.0
    within = mean * (1 - mean)
    effective = t.n - t.n2 / t.n if t.n else 0.0
    between = max(0.0, ((t.s - t.n * mean * mean) - (t.hosts - 1) * within) / effective) if effective > 0 else 0.0
    strength = max(within / between - 1, 0.0) if between > 0 else 1e12
    rate = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    return hosts.withColumn("host_fail_rate", rate).withColumn(
        "host_verdict",
        F.when(rate >= blocked_at, "blocked").when(rate <= trusted_at, "trusted").otherwise("ordinary"),
    )


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    carry: list[str] | None = None,
    blocked_at: float = 0.5,
    trusted_at: float = 0.02,
) -> DataFrame:
    """``carry`` columns (default: all) with measures, ``base_failed``, host verdict and ``kept``.

    Documents without a host form a host of their own. Columns of ``docs``
    named like a result are replaced.
    """
    given = carry or docs.columns
    results = {*MEASURES, "base_failed", "host_fail_rate", "host_verdict", "kept"}
    row = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in given if c not in results]).alias("row")
    measured = with_measures(docs.select(row, F.col(host_col).alias("host"), F.col(text_col).alias("text")))
    measured = saved(measured.drop("text"), "host_rules")
    hosts = host_verdicts(measured, "host", blocked_at, trusted_at).select(
        F.col("host").alias("judged_host"), "host_fail_rate", "host_verdict"
    )
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    kept = ~base_failed() & (
        F.when(F.col("host_verdict") == "blocked", False).when(F.col("host_verdict") == "trusted", True)
        .otherwise(~soft_failed())
    )
    return judged.select(
        *[F.col(f"row.{c}") for c in given if c not in results],
        *MEASURES, base_failed().alias("base_failed"), "host_fail_rate", "host_verdict", kept.alias("kept"),
    )
