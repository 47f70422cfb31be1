"""Drop lines that recur across documents, found with a tree of line templates.

Lines are parsed to a fixed depth: by their number of tokens, then by their
leading tokens, with tokens that hold a digit masked. A leaf holds several
templates. Every masked line seen in enough texts is one. To find other variable
fields, each position of the leaf's lines is compared: a token that more than half
of the lines share belongs to the template, any other is a variable field. This is
done for all lines of the leaf and for those that are no template themselves.
Lines that fit a template seen in enough texts are dropped.

Lines that begin alike are no evidence of a template. One with variable fields
needs words in more than half of the positions behind the leading tokens, and
``FIELDS_FROM`` tokens; shorter lines are dropped only if the masked line itself
recurs. Where masks fill more than half of a line, as in rows of numbers, and in
lines of one or two words, it has to recur with its digits.

Lines of ``LONG`` tokens do not recur by chance: if the masked line itself recurs,
two texts are enough. Such a line is a passage rather than a frame around texts, so
it is never dropped everywhere: one of the texts that share it keeps it.

Copies and near copies of a document count as one text, so what only they have
in common stays for a document-level deduplication to judge. Lines that recur
elsewhere are dropped whatever share of a text they fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.near_copies import near_copies
from fairsketch.llm.tables import join_spread, saved, words

DEPTH = 3
#: Keys of recurring lines (8 bytes each) up to which they are sent to every executor; more are joined by shuffle.
BROADCAST_KEYS = 4_000_000
MASK = "<*>"
#: Tokens from which on a line can have variable fields other than digits.
FIELDS_FROM = 7
LONG = 50


def _parsed_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Per distinct line of each text: ``text_key``, ``line_key``, ``tokens`` (masked), ``form`` and ``leaf``."""
    text = F.coalesce(text_col, F.lit(""))

    def parsed(line: Column) -> Column:
        masked = F.transform(words(line), lambda w: F.when(w.rlike("[0-9]"), MASK).otherwise(w))
        tokens = F.when(line.rlike("[0-9]"), masked).otherwise(words(line))
        return F.struct(F.xxhash64(line).alias("line_key"), tokens.alias("tokens"))

    # Empty lines are left out inside the array: a filter after it would parse every line twice.
    lines = F.transform(F.array_distinct(F.split(text, "\n")), parsed)
    full = F.filter(lines, lambda line: F.size(line["tokens"]) > 0)
    n_words = F.size(F.array_remove("tokens", MASK))
    masked = (2 * n_words >= F.size("tokens")) & (F.size("tokens") >= DEPTH)
    return docs.select(F.xxhash64(text).alias("text_key"), F.inline(full)).withColumns({
        "form": F.when(masked, F.xxhash64("tokens")).otherwise(F.col("line_key")),
        "leaf": F.xxhash64(F.size("tokens"), *[F.get("tokens", F.lit(i)) for i in range(DEPTH)]),
    })


def _in_many(lines: DataFrame, key: str, min_texts: int) -> DataFrame:
    """Keys seen in at least ``min_texts`` different texts."""
    seen = lines.select(key, "text_key").distinct().groupBy(key).count()
    return seen.where(F.col("count") >= min_texts).select(key)


def _enough(min_texts: int) -> Column:
    """How many texts make a masked line recur."""
    return F.when(F.col("n_tokens") >= LONG, min(2, min_texts)).otherwise(min_texts)


def _join_keys(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` joined with a table of one row per key, which is sent to every executor if it is small."""
    if keys.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key, how)
    return join_spread(rows, keys, key, "text_key", how)


def recurring_lines(docs: DataFrame, text_col: str = "text", min_texts: int = 20) -> DataFrame:
    """``text_key`` and ``line_keys``: per text, its lines that fit a template seen in enough texts."""
    parsed = _parsed_lines(docs, text_col)
    keys = saved(parsed.select("text_key", "line_key", "form", "leaf", F.size("tokens").alias("n_tokens")), "line_keys")
    seen = keys.select("form", "text_key", "n_tokens").distinct().groupBy("form")
    seen = seen.agg(F.count("*").alias("texts"), F.min("n_tokens").alias("n_tokens"))
    forms = saved(seen.where(F.col("texts") >= _enough(min_texts)).select("form"), "line_forms")
    leaves = saved(_in_many(keys.where(F.col("n_tokens") >= FIELDS_FROM), "leaf", min_texts), "template_leaves")
    same = _join_keys(keys, forms, "form", "left_semi").select(
        F.col("form").alias("template"), "text_key", "line_key", "n_tokens", F.lit(True).alias("itself")
    )

    token_keys = F.transform("tokens", lambda t: F.xxhash64(t))
    lines = _join_keys(parsed, leaves, "leaf", "left_semi").select("text_key", "line_key", "form", "leaf", token_keys.alias("tokens"))
    lines = _join_keys(lines, forms.withColumn("known", F.lit(True)), "form", "left")
    parts = F.when(F.col("known"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    lines = saved(
        lines.select("text_key", "line_key", "leaf", "tokens", F.explode(parts).alias("of"))
        .select("text_key", "line_key", F.xxhash64("leaf", "of").alias("template"), "tokens"),
        "template_lines",
    )
    counts = lines.select("template", F.posexplode("tokens").alias("at", "token")).groupBy("template", "at", "token").count()
    # All lines of a leaf have the same number of tokens, so each position has as many as the leaf has lines.
    totals = lines.groupBy("template").agg(F.count("*").alias("total"))
    shared = join_spread(counts, totals, "template", "token").where(2 * F.col("count") > F.col("total"))
    is_word = (F.col("at") >= DEPTH) & (F.col("token") != F.xxhash64(F.lit(MASK)))
    templates = shared.groupBy("template").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "token"))).alias("fixed"), F.count_if(is_word).alias("n_words")
    )
    fits = F.forall(
        F.transform("tokens", lambda t, i: F.coalesce(F.try_element_at("fixed", i) == t, F.lit(True))), lambda same: same
    )
    fitting = join_spread(lines, templates, "template", "text_key").where(fits & (2 * F.col("n_words") > F.size("tokens") - DEPTH))

    fitting = fitting.select("template", "text_key", "line_key", F.size("tokens"), F.lit(False))
    fitting = saved(same.union(fitting), "fitting_lines")
    copies = near_copies(docs, text_col, fitting.select("text_key").distinct())
    fitting = fitting.join(copies, "text_key", "left").withColumn("origin", F.coalesce("copy_of", "text_key")).drop("copy_of")
    fitting = saved(fitting, "fitting_lines")
    recurring = fitting.select("template", "origin", "n_tokens", "itself").distinct().groupBy("template").agg(
        F.count("*").alias("texts"), F.min("n_tokens").alias("n_tokens"), F.min("itself").alias("itself"), F.min("origin").alias("keeper")
    )
    recurring = recurring.where(F.col("texts") >= F.when(F.col("itself"), _enough(min_texts)).otherwise(min_texts))
    keeper = F.when(F.col("n_tokens") >= LONG, F.col("keeper")).alias("keeper")
    found = _join_keys(fitting, saved(recurring.select("template", keeper), "recurring_templates"), "template", "inner")
    # A line may fit several templates; the text that keeps it for one of them keeps it.
    found = found.groupBy("text_key", "line_key").agg(F.max(F.coalesce(F.col("origin") == F.col("keeper"), F.lit(False))).alias("stays"))
    return found.where(~F.col("stays")).groupBy("text_key").agg(F.collect_set("line_key").alias("line_keys"))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", min_texts: int = 20) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text_col``, and ``n_dropped_lines``.

    Null and empty texts and empty lines stay as they are. A column of ``docs``
    named ``n_dropped_lines`` is replaced.
    """
    given = [c for c in docs.columns if c != "n_dropped_lines"]
    found = saved(recurring_lines(docs, text_col, min_texts), "recurring_lines")
    n_keys = found.agg(F.sum(F.size("line_keys") + 4)).first()[0] or 0
    if n_keys <= BROADCAST_KEYS:
        found = F.broadcast(found)
    rows = docs.select(F.struct(*given).alias("row"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("key"))
    text = F.col(f"row.{text_col}")
    rows = rows.join(found, F.col("key") == F.col("text_key"), "left").withColumns({
        "lines": F.when(F.col("line_keys").isNotNull(), F.split(text, "\n")),
    })
    kept = F.filter("lines", lambda line: ~F.array_contains("line_keys", F.xxhash64(line)))
    rows = rows.withColumn("kept", F.array_join(kept, "\n"))
    drops = F.col("lines").isNotNull()
    n = F.size("lines") - F.size(kept)

    def column(c: str) -> Column:
        return (F.when(drops, F.col("kept")).otherwise(text) if c == text_col else F.col(f"row.{c}")).alias(c)

    return rows.select(*map(column, given), F.when(drops, n).otherwise(0).cast("long").alias("n_dropped_lines"))
