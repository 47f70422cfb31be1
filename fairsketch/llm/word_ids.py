"""Token ids of public tokenizers, worked out once for each word a worker meets.

No token of these vocabularies reaches across the gap between two words, so the
ids of a text are those of its words, one after another. Most words of a corpus
have been met before, which spares the tokenizer most of its work.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

#: Bytes of words and ids that a memory holds before it lets go of the older half.
MEMORY = 240 << 20
#: What an entry of the memory takes besides its word and ids.
ENTRY = 180


def id_bytes(ids: Iterable[Sequence[int]]) -> list[bytes]:
    """Lists of ids as unsigned 32-bit numbers, lowest byte first."""
    return [np.array(x, "<u4").tobytes() for x in ids]


class WordIds:
    """The ids of words, from ``encode``, which takes a list of words and gives the ids of each as bytes.

    Words that were asked for lately are remembered. The result never depends
    on what is remembered.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], share: int = 1):
        self.encode = encode
        self.share = share  # of how many memories of a worker this is one
        self.recent: dict = {}
        self.older: dict = {}
        self.size = 0

    def __call__(self, words: list) -> np.ndarray:
        """The ids of all words, joined."""
        return np.frombuffer(b"".join(self.each(words)), "<u4")

    def each(self, words: list) -> list[bytes]:
        """The ids of every word, as bytes."""
        found = list(map(self.recent.get, words))
        if None in found:
            learned = self._learn({w for w, ids in zip(words, found) if ids is None})
            found = [learned[w] if ids is None else ids for w, ids in zip(words, found)]
        return found

    def _learn(self, words: set) -> dict:
        if self.size > MEMORY // 2 // self.share:
            self.older, self.recent, self.size = self.recent, {}, 0
        learned = {w: self.older.get(w) for w in words}
        new = [w for w, ids in learned.items() if ids is None]
        learned.update(zip(new, self.encode(new)))
        self.size += sum(map(len, learned)) + sum(map(len, learned.values())) + ENTRY * len(learned)
        self.recent |= learned
        return learned


_loaded: dict[str, object] = {}


def loaded(content: bytes, make: Callable[[bytes], object]) -> object:
    """What ``make`` builds from a vocabulary file's content, kept by the worker for its later tasks."""
    key = f"{make.__qualname__} {hashlib.sha256(content).hexdigest()}"
    if key not in _loaded:
        _loaded[key] = make(content)
    return _loaded[key]


def read_tokenizer(content: bytes) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check_splits_at_gaps(content: bytes) -> None:
    """Raise unless the tokenizer takes white space for nothing but a gap between words."""
    if not _same_apart(read_tokenizer(content), "It's\tone  two\n\n(three)  4 \x0b\x0c five\r\n", str.split):
        raise ValueError("the tokenizer keeps white space, so texts can't be encoded word by word")


def _same_apart(tokenizer: Tokenizer, text: str, split: Callable[[str], Iterable[str]]) -> bool:
    apart = [i for part in split(text) for i in tokenizer.encode(part, add_special_tokens=False).ids]
    return tokenizer.encode(text, add_special_tokens=False).ids == apart


#: A comma or full stop between a letter or digit and white space.
_STOP = re.compile(rb"[.,](?<=[a-z0-9].)(?=\s|\Z)")


def text_encoder(content: bytes) -> Callable[[bytes], np.ndarray]:
    """The ids of a UTF-8 text, for vocabularies that drop white space."""
    tokenizer = read_tokenizer(content)
    special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def encode(words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        return id_bytes(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    ids = WordIds(encode)
    stems = lambda t: (t.rstrip(".,").lower(), t[len(t.rstrip(".,")):])
    if not all(_same_apart(tokenizer, t, stems) for t in ("Then,", "ENDS.", "It,", "2.")):
        return lambda text: ids(text.split())

    def encode_text(text: bytes) -> np.ndarray:
        # Case makes no difference, nor does what stands behind a word: there are fewer words to learn without.
        low = text.lower()
        if any(s in low for s in special):
            return ids(text.split())
        return ids(_STOP.sub(rb" \g<0>", low).split())

    return encode_text


#: Stands for the ids of a word whose tokens don't spell it.
UNFIT = 0xFFFFFFFF
_GAP = re.compile(r"(?<! ) (?=\S)")
_ODD_GAP = re.compile(r" (?:\s|$)")


def spaced_words(text: str) -> list[str]:
    """``" " + text`` cut before the space that begins each word; that space is left out.

    White space that isn't one plain space stays with the word before it.
    """
    if not _ODD_GAP.search(text) and text[:1].strip():
        return text.split(" ")
    parts = _GAP.split(" " + text)
    return parts[1:] if parts[0] == "" else [parts[0][1:], *parts[1:]]


def byte_symbols() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {chr(b) if b in plain else chr(next(spare)): b for b in range(256)}


class SpacedIds(WordIds):
    """The ids of words that begin with a space, and how many bytes each id stands for."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], spelled: list[bytes]):
        def checked(words: list[str]) -> list[bytes]:
            fits = lambda word, ids: b"".join([spelled[i] for i in ids]) == b" " + word.encode()
            return id_bytes(ids if fits(w, ids) else [UNFIT] for w, ids in zip(words, encode(words)))

        super().__init__(checked, share=2)
        self.lengths = np.array([len(s) for s in spelled], np.int64)


def byte_level_encoder(content: bytes) -> SpacedIds:
    """For byte-level vocabularies; special strings inside texts are plain text."""
    tokenizer = read_tokenizer(content)
    tokenizer.encode_special_tokens = True
    symbols = byte_symbols()
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelled = [added[i] if i in added else bytes(symbols[c] for c in e) for i, e in enumerate(entries)]

    def encode(words: list[str]) -> Iterable[Sequence[int]]:
        texts = [" " + w for w in words]
        return (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    return SpacedIds(encode, spelled)


def piece_encoder(content: bytes) -> SpacedIds:
    """For SentencePiece models that put a space before every text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    spelled = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        spelled.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    if any(b" " in s.lstrip(b" ") for s in spelled):
        raise ValueError("the model has pieces that reach over two words")
    return SpacedIds(lambda words: _encoded(model, words), spelled)


def _encoded(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    # The library gives no ids for an empty text, though a longer one that begins so has them.
    found = iter(model.encode([w for w in words if w], num_threads=1))
    return [next(found) if w else [] for w in words]
