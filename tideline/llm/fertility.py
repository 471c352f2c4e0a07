"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text, judged per language and length.

Clean prose of one language needs about the same number of tokens per character everywhere.  Shouted, garbled,
repeated or markup-ridden text does not: it breaks into more and shorter tokens, falls back to single bytes, or
spends its tokens on few different ones.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import and_

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.store import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
# Words whose tokens are remembered at a time.
KNOWN_WORDS = 500_000
# Groups with fewer texts have no bands of their own.
BAND_TEXTS = 30


def entropy(ids: np.ndarray) -> float:
    """Bits per token of a text's own token frequencies."""
    counts = np.unique(ids, return_counts=True)[1]
    return float(np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)) if len(ids) else 0.0


def repeated_words(words: np.ndarray) -> int:
    """Words inside a window of three words that the text holds at least twice, the first time included."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-2] * (words.max() + 1) + words[1:-1], return_inverse=True)
    _, windows, times = np.unique(pairs * (words.max() + 1) + words[2:], return_inverse=True, return_counts=True)
    again, covered = times[windows] > 1, np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


class Gauge:
    """Measures texts with the ranks of a byte-level vocabulary; each word is encoded once, as it stands after a space."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding("fertility", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)  # parts of characters that no longer token covers
        self.is_byte[[rank for token, rank in ranks.items() if len(token) == 1 and token >= b"\x80"]] = True
        self.numbers: dict[str, int] = {}
        self.tokens: list[list[int]] = []

    def measure(self, text: str) -> tuple[int | float, ...]:
        """The values of ``COUNTS`` and ``MEASURES``."""
        found = WORD.findall(text)
        if len(self.tokens) > KNOWN_WORDS:
            self.numbers, self.tokens = {}, []
        for word in dict.fromkeys(found):
            if word not in self.numbers:
                self.numbers[word] = len(self.tokens)
                self.tokens.append(self.tokenizer.encode_ordinary(" " + word))
        words = list(map(self.numbers.__getitem__, found))
        tokens = np.fromiter(chain.from_iterable(map(self.tokens.__getitem__, words)), np.int64)
        chars = sum(map(len, found))
        return (len(found), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(np.array(words, np.int64)),
                chars / max(len(tokens), 1), float(self.is_byte[tokens].mean()) if len(tokens) else 0.0, entropy(tokens))


def judge_texts(docs: DataFrame, vocabulary: str | None = None, reach: float = 2.0) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``kept``, the values of ``MEASURES`` and ``outside``.

    A text fails the base rules with fewer than 50 words, or if over half of its words lie in repeated three-word
    windows.  Others are kept unless a measure lies outside its band, which reaches ``reach`` quartile distances
    beyond the quartiles of all texts of the same ``lang`` whose number of words has the same power of two;
    ``outside`` names the measures at fault.  A group of fewer than 30 texts takes wider bands, of its language or length
    alone, and without those its texts pass.  Measures are of whole texts: characters per token, bits per token of
    the text's own token frequencies, and the share of tokens that stand for one byte of a longer character.

    A null text has no words; a null ``lang`` is a language of its own; repeated rows are each judged.  Other
    columns are ignored.  ``vocabulary`` is the path of a file of byte-level ranks, by default one for many languages
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = docs.select("doc_id", "lang", "text")
    kinds = [rows.schema[c].dataType.simpleString() for c in ("doc_id", "lang")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gauge = Gauge(path)
        for batch in batches:
            found = [gauge.measure(t or "") for t in batch.column("text").to_pylist()]
            columns = [pa.array([r[k] for r in found], pa.int64() if k < len(COUNTS) else pa.float64()) for k in range(len(COUNTS + MEASURES))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], ["doc_id", "lang", *COUNTS, *MEASURES])

    schema = [f"doc_id {kinds[0]}", f"lang {kinds[1]}", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in MEASURES)]
    sized = stored(rows.mapInArrow(measured, ", ".join(schema)), "fertility").withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000).alias(c) for c in MEASURES]

    def bands(*groups: str) -> DataFrame:
        edge = lambda c, near, far: F.col(c)[near] + reach * (F.col(c)[near] - F.col(c)[far])
        return sized.groupBy(*groups).agg(*quartiles, F.count("*").alias("texts")).filter(F.col("texts") >= BAND_TEXTS).select(
            *(F.col(g).alias(f"{g}_of_band") for g in groups),
            F.struct(*(F.struct(edge(c, 0, 1).alias("low"), edge(c, 1, 0).alias("high")).alias(c) for c in MEASURES)).alias("by_" + "_".join(groups)))

    placed = sized
    for groups in (["lang", "length"], ["lang"], ["length"]):
        own = bands(*groups)
        placed = placed.join(own, reduce(and_, (F.col(g).eqNullSafe(F.col(f"{g}_of_band")) for g in groups)), "left").drop(*(f"{g}_of_band" for g in groups))
    # In small groups, entropy goes by length and the rest by language.
    wide = {c: ("by_length", "by_lang") if c == "token_entropy" else ("by_lang", "by_length") for c in MEASURES}
    band = {c: F.coalesce(*(F.col(f"{group}.{c}") for group in ("by_lang_length", *wide[c]))) for c in MEASURES}
    at_fault = F.array_compact(F.array(*(F.when(~F.col(c).between(band[c]["low"], band[c]["high"]), F.lit(c)) for c in MEASURES)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return placed.withColumn("outside", at_fault).withColumn("base_failed", failed).select(
        "doc_id", *COUNTS, "base_failed", (~failed & (F.size("outside") == 0)).alias("kept"), *MEASURES, "outside")
