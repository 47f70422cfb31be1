"""Token files, byte codes and the alignment of two tokenizers against the libraries' own results."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fairsketch.llm import token_alignment, word_ids
from fairsketch.llm.byte_codes import pack, unpack
from fairsketch.llm.tables import saved
from fairsketch.llm.token_files import read_token_files, write_token_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])
WORDS, BYTES, PIECES = (str(FOLDER / f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

# Texts made up for these tests.
TEXTS = [
    None, "", " ", "A plain text, with words.", "THE END... It's the end,. 'll", " leads with a space", "two  spaces   three\n\nlines \n end\n",
    "tab\tand no-break   em\x1cspace\x85next 　wide", "a <|endoftext|> b<|startoftext|> </s> <s> [UNK]", "▁ drawn ▁space",
    "naïve café İstanbul ΣΙΣ ﬁ Å \U0001f600\U0001f468‍\U0001f469 你好", "x" * 5000, "same text", "same text",
    "word " * 3000 + "end", "\x00\x01 nul", "1,234.5 ... 12th", ",.,. .", "  ", "   x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "clash", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_tokens int").repartition(5)


def test_codes_come_back():
    for numbers in ([], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], list(range(0, 1 << 20, 997))):
        control, data = pack(np.array(numbers, np.uint32))
        assert unpack(control, data, len(numbers)).tolist() == numbers
        assert len(control) == -(-len(numbers) // 4)
    with pytest.raises(ValueError):
        unpack(control, data + b"x", len(numbers))


def test_files_hold_the_librarys_ids_in_key_order(spark, docs, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/f", WORDS, end_id=1)
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    got = {r["key"]: r for r in read_token_files(spark, f"{scratch_dir}/f").collect()}
    for key, text in sorted((i * 7 % 101, t) for i, t in enumerate(TEXTS)):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[key]["ids"], "<u4").tolist() == want, text
        assert (got[key]["start"], got[key]["n_tokens"]) == (start, len(want))
        start += len(want)
    ranks = spark.read.parquet(f"{scratch_dir}/f/ranks").orderBy("rank").collect()
    counts = Counter(i for r in got.values() for i in np.frombuffer(r["ids"], "<u4").tolist())
    assert [r["id"] for r in ranks] == [i for i, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))]


def test_files_of_no_texts_and_of_texts_without_a_key(spark, docs, scratch_dir):
    write_token_files(docs.where("false"), f"{scratch_dir}/none", WORDS)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0
    rows = spark.createDataFrame([(2, "b"), (None, "first text"), (2, "b")], "doc_id long, text string")
    write_token_files(rows, f"{scratch_dir}/odd", WORDS)
    got = read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    assert [(r["key"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 2), (2, 2, 1), (2, 3, 1)]


def test_a_tokenizer_that_keeps_white_space_is_refused(docs, scratch_dir):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(docs, f"{scratch_dir}/f", BYTES)


def test_forgetting_changes_no_ids(monkeypatch):
    monkeypatch.setattr(word_ids, "MEMORY", 2000)
    encode, tokenizer = word_ids.text_encoder(Path(WORDS).read_bytes()), Tokenizer.from_file(WORDS)
    for text in [t for t in TEXTS if t] * 2:
        assert encode(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def aligned_by_hand(text):
    """Ids of both sides, group texts and links, from comparing every token's byte range."""
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    ids_a, ids_b, symbols = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text), word_ids.byte_symbols()
    spelled_a = [bytes(symbols[c] for c in a.id_to_token(i)) for i in ids_a]
    spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return None
    ends_a, ends_b = (np.cumsum([len(s) for s in x]) for x in (spelled_a, spelled_b))
    starts_a, starts_b = ends_a - [len(s) for s in spelled_a], ends_b - [len(s) for s in spelled_b]
    links = [(i, ids_b[k]) for i, s, e in zip(ids_a, starts_a, ends_a) for k in np.flatnonzero((starts_b < e) & (ends_b > s))]
    groups, start = [], 0
    for cut in np.intersect1d(ends_a, ends_b):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        start = cut
    return len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups), links


@pytest.mark.parametrize("held", [1 << 20, 5])
def test_alignment_equals_comparing_all_byte_ranges(docs, held):
    aligned = saved(token_alignment.align_tokenizers(docs, BYTES, PIECES), "aligned")
    want = {i * 7 % 101: aligned_by_hand(t or "") for i, t in enumerate(TEXTS)}
    counts = Counter(pair for w in want.values() if w for pair in set(w[5]))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for r in aligned.collect():
        w = want[r["key"]] or (0, 0, 0, 0, "", [])
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == w[:5]
    scores = token_alignment.score_links(aligned, token_alignment.pair_counts(aligned), held)
    assert {r["key"]: (r["n_best"], r["count_sum"]) for r in scores.collect()} == {
        k: (sum(counts[p] == best[p[0]] for p in w[5]), sum(counts[p] for p in w[5])) for k, w in want.items() if w
    }


def test_alignment_of_no_texts(docs):
    aligned = token_alignment.align_tokenizers(docs.where("false"), BYTES, PIECES)
    assert aligned.count() == 0
    assert token_alignment.score_links(aligned, token_alignment.pair_counts(aligned)).count() == 0


def test_checksums_are_those_of_the_ids(spark, docs, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/f", WORDS)
    got = read_token_files(spark, f"{scratch_dir}/f").selectExpr("ids", "crc32(ids) as crc").collect()
    assert all(r["crc"] == zlib.crc32(r["ids"]) for r in got)
