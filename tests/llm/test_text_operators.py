"""Corpus operators against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fairsketch.llm import (
    benchmark_overlap,
    host_rules,
    license_scan,
    line_templates,
    repeated_strings,
    simhash_groups,
    token_counts,
    toxicity,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Nulls, empty texts, repeated rows and ids, and columns named like results.
ODD = [(1, None, "a"), (2, "", "b"), (None, " \n\t ", None), (3, "one", "a"), (3, "one", "a"), (None, None, None), (4, "é " * 900, "b")]
SCHEMA = "doc_id long, text string, source string"


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdefghikm") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def frame(spark, rows):
    clashing = ("n_words", "score", "size", "fingerprint", "kept", "n_removed", "verdict", "benchmark_items", "row", "text_key")
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in clashing})


@pytest.mark.parametrize("rows", [[], ODD])
def test_every_operator_takes_odd_and_empty_tables(spark, rows):
    docs = frame(spark, rows)
    benchmark = spark.createDataFrame([(7, "short"), (8, None)], "item_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    for result in (
        host_rules.judge_documents(docs),
        line_templates.drop_recurring_lines(docs, min_texts=2),
        simhash_groups.near_duplicate_groups(docs),
        repeated_strings.remove_repeated_strings(docs),
        benchmark_overlap.with_benchmark_items(docs, benchmark),
        toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    ):
        found = result.collect()
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
        assert "row" in result.columns and len(set(result.columns)) == len(result.columns)
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    assert license_scan.scan_licenses(docs, notices).count() == 0


def test_urls_follow_the_longest_fitting_entry(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block"), ("a.com", "/de/x", "allow")]
    urls = ["http://EXAMPLE.org/es/1?q", "https://www.example.org/es/", "http://notexample.org/es/", "x://a.com/de/x/y#f",
            "x://b.a.com/de/y", "http://com/de/", "http://example.net/", "nourl", "", None, "http://org", "a://b://c.org/"]
    urls = [*urls, *urls]
    found = url_filter.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, "host string, path string, verdict string")
    ).collect()

    def wanted(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (url, host, path, *(max(fits)[1:] if fits else (None, "allow")))

    key = lambda r: tuple(map(str, r))
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in found), key=key) == sorted(map(wanted, urls), key=key)


def test_a_long_url_list_keeps_exact_verdicts(spark):
    listed = spark.range(20_000).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    urls = spark.range(0, 60_000, 3).select(F.concat(F.lit("http://www.h"), "id", F.lit(".net/x")).alias("url"))
    found = url_filter.judge_urls(urls, listed)
    assert found.where("verdict = 'block'").count() == len(range(0, 20_000, 3))


def test_token_counts_agree_with_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rnd = random.Random(3)
    texts = ["", "x" * 5000, "a<|endoftext|>b <|endoftext|>", " \n\n  it's 12'll\u3000é\x85"]
    texts += ["".join(chr(rnd.choice((32, 10, rnd.randrange(33, 127), rnd.randrange(160, 0xD7FF)))) for _ in range(40)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for r in token_counts.with_token_counts(rows, path, limit=10).collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 10)


def test_quality_measures(spark):
    rnd = random.Random(1)
    texts = ["a b c d e " * 3, "x\nx\n\n \n x\nx", "# * a|b <c>", "a b c d e f a b c d e", " ".join(rnd.choice("ab") for _ in range(200))]
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)] + ODD
    for r in host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect():
        text = r.text or ""
        w = WORD.findall(text)
        at = collections.defaultdict(list)
        for i in range(len(w) - 4):
            at[tuple(w[i : i + 5])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[m] for m in host_rules.MEASURES) == want
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_a_host_of_mostly_failing_documents_is_blocked(spark):
    rnd = random.Random(2)
    rows = [(i, prose(rnd, 30) if i % 10 == 0 or i >= 200 else "too short", "bad" if i < 200 else f"good{i % 3}") for i in range(800)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert {(r.source, r.kept) for r in judged.collect()} == {("bad", False), ("good0", True), ("good1", True), ("good2", True)}


def test_repeated_strings_against_every_window(spark):
    rnd = random.Random(5)
    text = lambda n: "".join(rnd.choice("abcdefé ") for _ in range(n))
    p, q, z = text(700), text(450), text(395)
    texts = [None, "", p, text(100) + p + text(50), text(300) + p[50:620] + text(7) + p[100:], z + "x", "q" + z, "a" * 1500, "a" * 399,
             q + q, text(2000), p[:399], "ab" * 400 + text(5), text(30) + q[20:430], p, p[:500] + "é" + p[500:], "a" * 450 + text(20)]
    seen = collections.Counter(b[k : k + 400] for t in texts for b in [(t or "").encode()] for k in range(len(b) - 399))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_strings.remove_repeated_strings(rows).collect():
        data = (r.text or "").encode()
        gone = {x for k in range(len(data) - 399) if seen[data[k : k + 400]] > 1 for x in range(k, k + 400)}
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept) == (len(data), len(gone), runs, kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_ranges_do_not_depend_on_the_pieces_of_a_text(monkeypatch):
    text = prose(random.Random(15), 3000).encode()
    (_, whole), = repeated_strings.range_pieces(text)
    monkeypatch.setattr(repeated_strings, "PIECE", 700)
    pieces = list(repeated_strings.range_pieces(text))
    assert len(pieces) > 10
    for k in range(4):
        found = [int(v) + (start if k < 2 else 0) for start, piece in pieces for v in piece[k]]
        assert found == whole[k].tolist()


def test_a_unique_text_of_several_pieces_stays_whole(spark):
    text = prose(random.Random(16), 300_000)
    assert len(text) > 2 * repeated_strings.PIECE
    row = repeated_strings.remove_repeated_strings(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_removed, row.n_spans, row.kept) == (0, 0, text.encode())


def reference_fingerprint(text: str | None) -> int:
    w = [x.decode() for x in (text or "").encode().lower().split()]
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_against_all_pairs(spark, monkeypatch):
    rnd = random.Random(4)
    texts: list[str | None] = [None, "", "One two", "one TWO"]
    for _ in range(12):
        words = prose(rnd, 150).split()
        for _ in range(8):
            copy = list(words)
            copy[rnd.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    monkeypatch.setattr(simhash_groups, "CHUNK", 5)  # crowded anchors are split
    found = simhash_groups.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {i: reference_fingerprint(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_anchors_bring_every_near_pair_together():
    import numpy as np

    rnd = random.Random(9)
    for _ in range(300):
        a = rnd.getrandbits(64)
        b = a
        for bit in rnd.sample(range(64), 4):
            b ^= 1 << bit
        keys, rows, homes = simhash_groups.anchors(np.array([a, b], np.uint64), 4)
        assert set(keys[(rows == 0) & homes]) & set(keys[rows == 1])


def test_one_document_of_each_group_stays(spark):
    text = prose(random.Random(1), 60)
    rows = [(None, text, "a"), (5, text, "b"), (5, text, "b"), (6, "other words here", "a")]
    kept = simhash_groups.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in kept) == sorted([text, "other words here"])


def test_benchmark_passages_with_edits(spark):
    rnd = random.Random(6)
    items = [(i, prose(rnd, 50)) for i in range(5)] + [(9, "tiny"), (10, None)]
    edited = list(items[1][1])
    for k in range(10, len(edited), 30):
        edited[k] = "#"
    broken = list(items[2][1])
    for k in range(0, len(broken), 9):
        broken[k] = "#"
    texts = [prose(rnd, 40) + "\n" + items[0][1].upper() + " end", prose(rnd, 300) + "".join(edited), "".join(broken),
             prose(rnd, 30_000) + " " + items[3][1], prose(rnd, 500), items[4][1][20:180], "tiny"]
    found = benchmark_overlap.with_benchmark_items(
        spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    hits = {r.doc_id: {h["item"]: h["edits"] for h in r.benchmark_items} for r in found}
    assert {k: set(v) for k, v in hits.items()} == {0: {0}, 1: {1}, 2: set(), 3: {3}, 4: set(), 5: {4}, 6: set()}
    assert hits[0][0] == hits[3][3] == 0 < hits[1][1]


def test_benchmark_passages_that_begin_anywhere():
    rnd = random.Random(17)
    item = prose(rnd, 120)[:300].replace(" ", "z")
    index = benchmark_overlap.PassageIndex([(1, item)])
    for start in range(0, 201, 20):
        run = item[start : start + 100]
        assert index.find(f"{prose(rnd, 30)} {run} {prose(rnd, 30)}") == {1: 0}
        changed = run[:20] + "#" + run[21:50] + run[51:80] + "##" + run[80:]
        assert 0 < index.find(f"{prose(rnd, 30)} {changed} {prose(rnd, 30)}")[1] <= 4
    assert index.find(f"{prose(rnd, 30)} {item[20:110]} {prose(rnd, 30)}") == {}


def test_recurring_lines_are_dropped_with_their_variable_fields(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(40):
        who = prose(rnd, 1)
        rows.append((i, f"{prose(rnd, 40)}\nPosted by user {who} on page {i} of this site\n{prose(rnd, 30)}", "a"))
    copy = "\n".join(prose(rnd, 12) for _ in range(5))
    rows += [(100 + i, f"{copy}\n{prose(rnd, 3)}", "a") for i in range(30)]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, _ in rows:
        lines = text.split("\n")
        assert found[i].text == ("\n".join([lines[0], lines[2]]) if i < 100 else text)
        assert found[i].n_dropped_lines == (i < 100)


def dropped_lines(spark, texts, **settings):
    """Per text, the lines that are gone."""
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], SCHEMA)
    left = {r.doc_id: r.text.split("\n") for r in line_templates.drop_recurring_lines(docs, **settings).collect()}
    return [[x for x in t.split("\n") if x not in left[i]] for i, t in enumerate(texts)]


def test_recurring_lines_are_dropped_from_short_texts(spark):
    rnd = random.Random(11)
    passage = prose(rnd, 40)
    texts = [f"{prose(rnd, 15)}\n{passage}" for _ in range(30)]
    assert dropped_lines(spark, texts) == [[passage]] * 30


def test_recurring_lines_are_dropped_among_others_that_begin_alike(spark):
    rnd = random.Random(12)
    common = [f"Read more about {prose(rnd, 6)}" for _ in range(3)]
    texts = [f"{prose(rnd, 30)}\n{common[i % 3]}\nRead more about {prose(rnd, 6)}" for i in range(75)]
    assert dropped_lines(spark, texts) == [[common[i % 3]] for i in range(75)]


def test_lines_that_only_begin_alike_stay(spark):
    rnd = random.Random(13)
    texts = [f"{prose(rnd, 30)}\nI want to {prose(rnd, 4).replace(" ", "")}\nI want to {prose(rnd, 2)}\n{i} {i * 7} {i + 5}\n{i} 4 {i} {prose(rnd, 2)}" for i in range(40)]
    assert dropped_lines(spark, texts) == [[]] * 40


def test_a_long_line_stays_in_one_of_the_texts_that_share_it(spark):
    rnd = random.Random(14)
    passage, line = prose(rnd, 60), prose(rnd, 12)
    for n in (2, 5, 30):
        texts = [f"{prose(rnd, 80)}\n{passage}\n{line if n < 20 else prose(rnd, 5)}" for _ in range(n)]
        copy = "\n".join(prose(rnd, 55) for _ in range(4))
        gone = dropped_lines(spark, texts + [f"{copy}\n{prose(rnd, 4)}" for _ in range(3)])
        assert sorted(gone) == [[]] * 4 + [[passage]] * (n - 1)


def test_changed_copies_lose_no_passage_from_all_of_them(spark):
    rnd = random.Random(15)
    lines = [[w for w in prose(rnd, n).split()] for n in (70, 90, 12, 60)]
    for share in (0.02, 0.08, 0.2, 0.4):
        # Made-up copies of a text in which some words are changed.
        copies = ["\n".join(" ".join(prose(rnd, 1) if rnd.random() < share else w for w in x) for x in lines) for _ in range(2)]
        gone = [{copy.split("\n").index(x) for x in lost} for copy, lost in zip(copies, dropped_lines(spark, copies))]
        assert not gone[0] & gone[1]


def test_short_lines_that_recur_word_for_word_are_dropped(spark):
    rnd = random.Random(16)
    texts = [f"{prose(rnd, 30)}\nRead more\n\nItem {i}\n{prose(rnd, 2)}\nMenu" for i in range(100)]
    assert dropped_lines(spark, texts) == [["Read more", "Menu"]] * 100


def test_licenses_are_found_anywhere_in_a_text(spark):
    rnd = random.Random(8)
    rows = [(i, f"{prose(rnd, 3 * i)} {text}. {prose(rnd, 50 - i)}", "a") for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows.append((99, "Licensed under an oath by the General Public", "a"))
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    found = license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA), notices).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)]


def test_license_versions_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = [header.format("", 2), header.format("Lesser ", 2.1), header.format("Affero ", 3), header.format("", 3),
             header.format("", 2) + "\n" + header.format("", 3)]
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], SCHEMA)
    found = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs, notices).collect())
    assert found == [(0, "GPL-2.0"), (1, "LGPL-2.1"), (2, "AGPL-3.0"), (3, "GPL-3.0"), (4, "GPL-2.0"), (4, "GPL-3.0")]


def test_toxicity_on_texts_held_out(spark):
    rnd = random.Random(10)
    # Made-up insults: stems with changing ends.
    bad = [prose(rnd, 1) + "xq" for _ in range(15)]
    rows, labels = [], []
    for i in range(1500):
        words = prose(rnd, 60).split()
        toxic = i % 5 == 1
        for _ in range(6 * toxic):
            words[rnd.randrange(60)] = rnd.choice(bad)
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks.where(~toxicity.held_out()))
    scored = toxicity.with_toxicity(docs, model).where(toxicity.held_out()).join(marks, "doc_id").collect()
    assert len(scored) > 200
    assert sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored)
