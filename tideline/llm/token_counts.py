"""Exact token counts of whole texts by byte-pair merging, without making any token."""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.byte_words import WordMemory, chunks, special_pattern, split_words
from tideline.llm.encoder import in_letters, tokenizer_text

_counters: dict[str, "MergeCounter"] = {}


class MergeCounter:
    """Counts a text's tokens under a byte-level BPE vocabulary: its bytes less the merges that apply."""

    def __init__(self, text: str):
        merges = json.loads(text)["model"]["merges"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special, self.memory = special_pattern(text), WordMemory()

    def word_tokens(self, word: str) -> int:
        """Merge the adjacent pair of lowest rank, leftmost first, until no pair of the vocabulary is left."""
        parts: list[str | None] = list(in_letters(word))
        ranks, n = self.ranks, len(parts)
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        before, after, left = list(range(-1, n - 1)), list(range(1, n + 1)), n
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] is None or after[i] >= n or ranks.get((parts[i], parts[after[i]])) != rank:
                continue  # one of the two has been merged since
            j = after[i]
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := ranks.get((parts[i], parts[after[i]]))) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := ranks.get((parts[before[i]], parts[i]))) is not None:
                heapq.heappush(heap, (r, before[i]))
            left -= 1
        return left

    def _word_counts(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.word_tokens, words), np.int64, len(words))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token.  Null counts as empty."""
        parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.special.split(text or "") if self.special else [text or ""]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        for i, j in chunks(parts):
            words = split_words(parts[i:j])
            found = self.memory.values_of(words, self._word_counts)
            extra += np.bincount(np.array(owner[i:j])[words.owner], found, len(texts)).astype(np.int64)
        return extra


def counter_for(text: str) -> MergeCounter:
    """The process's counter for a tokenizer file's text."""
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _counters:
        _counters.clear()
        _counters[key] = MergeCounter(text)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file.  Rows are neither moved nor joined: null and
    empty texts count 0, repeated rows are counted each, a null ``doc_id`` stays null, and other columns
    are ignored.  What a task remembers has a fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(shared.value)
        for batch in batches:
            counts = counter.count(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
