"""Byte-level BPE encoding of whole text batches: each distinct word is encoded once and remembered."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from tideline.llm.byte_words import WordMemory, chunks, special_pattern, split_words

# Remembered ids; beyond this the memory starts anew.
POOL_IDS = 1 << 23

_encoders: dict[str, "TextEncoder"] = {}


def tokenizer_text(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text; without a path, file ``name`` of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


LETTERS = dict(enumerate(byte_letters()))


def in_letters(word: str) -> str:
    """A word's UTF-8 bytes as vocabulary letters."""
    return word.encode("utf-8", "replace").decode("latin-1").translate(LETTERS)


def encoder_for(text: str) -> "TextEncoder":
    """The process's encoder for a tokenizer file's text; it outlives a task, and so does what it remembers."""
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(text)
    return _encoders[key]


class TextEncoder:
    """Encodes texts as the tokenizers library does, without begin or end tokens."""

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        self.model, self.special = self.tokenizer.model, special_pattern(text)
        self.memory, self.pool, self.used = WordMemory(), np.zeros(1 << 20, np.uint32), 0

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of new words go to the pool; each word's value holds their place and number."""
        tokenize = self.model.tokenize
        found = [[t.id for t in tokenize(in_letters(w))] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        places = self.used + np.cumsum(sizes) - sizes
        self.used += len(ids)
        return places << 31 | sizes

    def _encode_chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.used > POOL_IDS:
            self.memory.forget()
            self.used = 0
        words = split_words(texts)
        values = self.memory.values_of(words, self._encode_words)
        sizes, places = values & (1 << 31) - 1, values >> 31
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(places - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return np.bincount(words.owner, sizes, len(texts)).astype(np.int64), ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids one after another.  Null counts as empty."""
        texts = [t or "" for t in texts]
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        odd = {i for i, t in enumerate(texts) if self.special and self.special.search(t)}
        for i, j in chunks(texts):
            if not odd.intersection(range(i, j)):
                n, found = self._encode_chunk(texts[i:j])
                counts.append(n)
                ids.append(found)
                continue
            for k in range(i, j):  # texts with special strings go to the library whole
                one = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, np.uint32)
                counts.append(np.array([len(one)]))
                ids.append(one)
        return np.concatenate(counts).astype(np.int64), np.concatenate(ids)


def with_end(counts: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each closed by ``end_id``."""
    return counts + 1, np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32)
