"""Split whole text batches into the words of a byte-level BPE vocabulary, with array operations.

A byte-level BPE never merges across word borders, so the work of a text is the sum of the work of
its words, and most words recur.  ``WordSplitter`` finds the words of many texts at once;
``WordMemory`` computes a value for each new word once and remembers it in a table of fixed size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER, END = range(5)
# Characters handled at once; a longer text is handled alone.
CHUNK_CHARS = 1 << 20
# Longer words are not remembered, so that a few huge ones cannot fill the memory.
LONGEST_REMEMBERED = 64

_MULTIPLIER = 0x9E3779B97F4A7C15
_classes: np.ndarray | None = None
_powers: tuple[np.ndarray, np.ndarray] | None = None


def character_classes() -> np.ndarray:
    """For each code point: white space, letter, number or other."""
    global _classes
    if _classes is None:
        classes = np.full(0x110000, OTHER, dtype=np.uint8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for found in regex.finditer(pattern, every):
                classes[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
        classes[0xD800:0xE000] = OTHER
        _classes = classes
    return _classes


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        size = max(size, CHUNK_CHARS + 1)
        up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


class Words:
    """The words of some texts: character borders, the text each belongs to, and a hash of each word."""

    def __init__(self, text: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        self.text, self.starts, self.ends, self.owner = text, starts, ends, owner
        up, down = powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=sums[1:])
        keys = (sums[ends] - sums[starts]) * down[starts]
        keys ^= keys >> np.uint64(29)
        self.keys = keys * np.uint64(0xBF58476D1CE4E5B9) + (ends - starts).astype(np.uint64)

    def word(self, i: int) -> str:
        return self.text[self.starts[i]:self.ends[i]]


def split_words(texts: list[str]) -> Words:
    """Words as the usual byte-level pattern finds them.

    A word is a run of letters, of numbers or of other signs with the single space before it, an English
    ending such as ``'s``, or white space, whose last character is left to the word that follows.
    """
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    stops = np.cumsum(lengths) - 1
    kind = character_classes()[codes]
    kind[stops] = END
    n = len(codes)
    first = np.empty(n + 1, bool)  # does a word start here?
    first[0] = first[n] = True
    first[1:n] = kind[1:] != kind[:-1]
    after_space = np.flatnonzero(first[1:n] & (kind[:-1] == SPACE) & (kind[1:] != END)) + 1
    first[after_space - 1] = True
    first[after_space[codes[after_space - 1] == 32]] = False
    marks = np.flatnonzero((codes[:-1] == 39) & first[:n - 1] & (kind[1:] == LETTER))
    if len(marks):
        padded = np.append(codes, np.zeros(4, np.uint32))
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for at, size in ((marks[short], 2), (marks[long], 3)):
            first[at + 1] = False
            first[at + size] = True
    starts = np.flatnonzero(first[:n])
    ends = np.append(starts[1:], n)
    real = kind[starts] != END
    starts, ends = starts[real], ends[real]
    return Words(joined, codes, starts, ends, np.searchsorted(stops, starts))


def chunks(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


class WordMemory:
    """A table of fixed size from word hash to a number; on a clash the newer word stays."""

    def __init__(self, bits: int = 21):
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64)

    def forget(self) -> None:
        self.keys[:] = 0

    def values_of(self, words: Words, compute: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """One number for each word; ``compute`` gets the unknown ones, each once."""
        slots = (words.keys * np.uint64(_MULTIPLIER) >> self.shift).astype(np.int64)
        out = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != words.keys)
        if len(missing):
            _, at, back = np.unique(words.keys[missing], return_index=True, return_inverse=True)
            chosen = missing[at]
            long = words.ends[missing] - words.starts[missing] > LONGEST_REMEMBERED
            out[missing] = compute([words.word(i) for i in chosen])[back]
            if long.any():  # each long word is judged by its own text, not by its hash
                out[missing[long]] = compute([words.word(i) for i in missing[long]])
                chosen = chosen[words.ends[chosen] - words.starts[chosen] <= LONGEST_REMEMBERED]
            self.keys[slots[chosen]], self.values[slots[chosen]] = words.keys[chosen], out[chosen]
        return out


def special_pattern(tokenizer_json: str) -> regex.Pattern | None:
    """Finds the vocabulary's special strings, which are one token each wherever a text holds them."""
    added = [x["content"] for x in json.loads(tokenizer_json).get("added_tokens", [])]
    return regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
