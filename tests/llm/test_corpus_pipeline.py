"""The corpus pipeline over a small made-up corpus, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, item_id string"


def _text(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9))) for _ in range(n_words))


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch_dir):
    rng = random.Random(5)
    texts = {i: _text(rng, 60) for i in range(40)}
    passage, menu = _text(rng, 50), "read more"
    for i in range(25):
        texts[i] = f"{menu}\n{texts[i]}"  # a line that recurs in many documents
    clean = dict(texts)
    texts |= {100: texts[30], 101: texts[30], 102: f"{_text(rng, 30)} {passage} {_text(rng, 30)}"}
    texts |= {200: None, 201: "", 202: "too short", 203: "again and " * 40}
    # A column named like one of the benchmark's must not get in the way.
    rows = [(i, t, None, "one.example", None if t is None else len(t), "x") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
    items = [("q1", passage), ("q2", None), ("q3", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch_dir)
    assert found.columns[:6] == [c.split()[0] for c in DOCUMENTS.split(", ")]
    kept = {r.doc_id: r for r in found.collect()}
    copies = {30, 100, 101}
    assert len(copies & set(kept)) == 1
    assert set(kept) - copies == set(clean) - copies
    for i, row in kept.items():
        assert row.text == texts[i].removeprefix(f"{menu}\n") and row.n_chars == len(row.text)
        assert 0 < row.taken <= 2 * len(row.text.split())
