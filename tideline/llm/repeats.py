"""Remove every byte that belongs to a long string which the corpus holds more than once.

Each text is covered by anchors: of all grams in a window of the wanted length, the one with the smallest hash.
Equal windows have equal anchors, so a window can only recur where its anchor does.  The texts around a recurring
anchor are brought together and put in suffix order from the anchor on, by prefix hashes and binary search; the
neighbours in this order tell how far each text is shared to the left and right.

A phrase that very many different texts share would bring all of them together.  What surrounds it is therefore
anchored again, with longer grams that reach beyond the phrase, until the groups are small or a gram is a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.byte_words import powers
from tideline.llm.near_copies import mix
from tideline.llm.store import sorted_groups, stored

# Lengths of grams in shares of the wanted length; each is tried where the one before has too many surroundings.
GRAMS = (0.32, 0.64, 0.96, 1.0)
CHUNK_BYTES = 1 << 19
# Different surroundings of an anchor that are put in suffix order together.
SORTED_TEXTS = 64
_MASK = (1 << 64) - 1


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial hash sums: any substring's hash is a difference of two, times a power for its place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_anchors(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, place, the first and last window start it stands for, and hashes of gram and surroundings."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums, (_, down) = prefix_sums(data), powers(len(data) + 1)
    grams = mix((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])
    bits = np.uint64(len(data).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    place = (sliding_minimum(grams & ~low | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
    stops = np.cumsum(sizes)
    inside = np.zeros(len(place) + 1, np.int8)  # window starts whose window ends in the same text
    long = sizes >= length
    np.add.at(inside, (stops - sizes)[long], 1)
    np.add.at(inside, (stops - length + 1)[long], -1)
    inside = np.cumsum(inside[:-1]) > 0
    first = inside & np.append(True, ~inside[:-1] | (place[1:] != place[:-1]))
    last = inside & np.append(~inside[1:] | (place[1:] != place[:-1]), True)
    lo, hi = np.flatnonzero(first), np.flatnonzero(last)
    at = place[lo]
    around = mix((sums[hi + length] - sums[lo]) * down[lo] + (hi - lo).astype(np.uint64))
    owner = np.searchsorted(stops, lo, "right")
    base = (stops - sizes)[owner]
    return owner, at - base, lo - base, hi - base, grams[at].view(np.int64), around.view(np.int64)


class Surroundings:
    """The bytes around one anchor, with prefix hashes."""

    def __init__(self, data: bytes, at: int):
        self.data, self.at = data, at
        self.sums = prefix_sums(np.frombuffer(data, np.uint8)).tolist()

    def shared(self, other: "Surroundings", step: int, power: list[int]) -> int:
        """How many bytes both share from the anchor on (``step`` 1) or before it (-1), by binary search over hashes."""
        low = 0
        high = min(len(self.data) - self.at, len(other.data) - other.at) if step > 0 else min(self.at, other.at)
        while low < high:
            n = (low + high + 1) // 2
            a, b = (self.at, other.at) if step > 0 else (self.at - n, other.at - n)
            same = ((self.sums[a + n] - self.sums[a]) * power[b] - (other.sums[b + n] - other.sums[b]) * power[a]) & _MASK == 0
            low, high = (n, high) if same else (low, n - 1)
        a, b = (self.at, other.at) if step > 0 else (self.at - low, other.at - low)
        if self.data[a:a + low] != other.data[b:b + low]:  # equal hashes of different bytes
            pairs = zip(self.data[self.at:], other.data[other.at:]) if step > 0 else zip(self.data[:self.at][::-1], other.data[:other.at][::-1])
            low = next((i for i, (x, y) in enumerate(pairs) if x != y), low)
        return low


def shared_reach(texts: list[Surroundings], length: int) -> tuple[list[int], list[int]]:
    """For each text, how far left and right of the anchor it shares at least ``length`` bytes with another one."""
    power = powers(max(len(t.data) for t in texts) + 1)[0][:max(len(t.data) for t in texts) + 1].tolist()

    def compare(x: int, y: int) -> int:
        a, b = texts[x], texts[y]
        n = a.shared(b, 1, power)
        return (a.data[a.at + n:a.at + n + 1] > b.data[b.at + n:b.at + n + 1]) - (a.data[a.at + n:a.at + n + 1] < b.data[b.at + n:b.at + n + 1])

    order = sorted(range(len(texts)), key=cmp_to_key(compare))
    left, right = [0] * len(texts), [0] * len(texts)
    for i, x in enumerate(order):
        for y in order[i + 1:]:  # the further in suffix order, the less is shared to the right
            after = texts[x].shared(texts[y], 1, power)
            if after + texts[x].at < length:
                break
            before = texts[x].shared(texts[y], -1, power)
            if before + after >= length:
                for z in (x, y):
                    left[z], right[z] = max(left[z], before), max(right[z], after)
    return left, right


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def anchors(rows: DataFrame, ids: list[str], length: int, gram: int) -> DataFrame:
    """The anchors of the texts in ``data``: ``ids``, place, first and last window start, and hashes of gram and surroundings."""
    names = ["place", "first", "last", "gram", "around"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("data").to_pylist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK_BYTES):
                    size += len(texts[end])
                    end += 1
                owner, *found = find_anchors(texts[start:end], length, gram)
                take = pa.array(owner + start)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(take) for c in ids), *map(pa.array, found)], [*ids, *names])
                start = end

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ids)
    return rows.select(*ids, "data").mapInArrow(find, f"{kinds}, {', '.join(f'{n} long' for n in names)}")


def shared_surroundings(rows: DataFrame, ids: list[str], length: int, grams: list[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All anchors of ``rows``, their different surroundings with ``n`` places each, and for those that recur how far
    ``left`` and ``right`` of the anchor strings of ``length`` bytes are repeated."""
    found = stored(anchors(rows, ids, length, grams[0]), "anchors")
    one = F.min(F.struct(*ids, "place", "first", "last")).alias("one")
    distinct = stored(found.groupBy("gram", "around").agg(F.count("*").alias("n"), one), "surroundings")
    different = distinct.groupBy("gram").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = distinct.join(different, "gram").select("one.*", "gram", "around", "different").groupBy(*ids).agg(
        F.collect_list(F.struct("place", "first", "last", "gram", "around", "different")).alias("wanted"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in ids))
    texts = stored(rows.join(wanted.toDF(*(f"own_{c}" for c in ids), "wanted"), same).select("data", F.explode("wanted").alias("w")).select(
        "w.gram", "w.around", "w.different", (F.col("w.place") - F.col("w.first")).alias("at"),
        F.expr(f"substring(data, cast(w.first + 1 as int), cast(w.last - w.first + {length} as int))").alias("data")), "texts")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_of_groups in in_hundreds(sorted_groups(batches, ["gram"])):
            out: list[tuple] = []
            for group in batch_of_groups:
                members = dict(zip(group["around"].to_pylist(), map(Surroundings, group["data"].to_pylist(), group["at"].to_pylist())))
                left, right = shared_reach(list(members.values()), length)
                out += [(group["gram"][0].as_py(), a, x, y) for a, x, y in zip(members, left, right) if x + y]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(4)], ["gram", "around", "left", "right"])

    small, large = texts.filter(F.col("different") <= SORTED_TEXTS), texts.filter(F.col("different") > SORTED_TEXTS)
    whole = distinct.filter("n > 1").select("gram", "around", F.lit(1 << 40).alias("left"), F.lit(1 << 40).alias("right"))
    cover = whole.union(small.repartition("gram").sortWithinPartitions("gram").select("gram", "around", "at", "data")
                        .mapInArrow(reach, "gram long, around long, left long, right long"))
    if not large.isEmpty():
        # Every window lies in the surroundings of one anchor, so what these share is all that the texts share.
        inner = large.select(F.col("gram").alias("up_gram"), F.col("around").alias("up_around"), "at", "data")
        again, _, known = shared_surroundings(inner, ["up_gram", "up_around"], length, grams[1:])
        spans = again.join(known, ["gram", "around"]).groupBy("up_gram", "up_around").agg(
            F.min(span_start()).alias("start"), F.max(span_end(length)).alias("end"))
        cover = cover.union(inner.join(spans, ["up_gram", "up_around"]).select("up_gram", "up_around", F.col("at") - F.col("start"), F.col("end") - F.col("at")))
    return found, distinct, cover.groupBy("gram", "around").agg(F.max("left").alias("left"), F.max("right").alias("right"))


def span_start() -> Column:
    return F.greatest("first", F.col("place") - F.col("left"))


def span_end(length: int) -> Column:
    return F.least(F.col("last") + length, F.col("place") + F.col("right"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (start and end in UTF-8 bytes) of all texts that hold repeated strings."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("data"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found, distinct, cover = shared_surroundings(rows, ["doc_id", "text_hash"], length, [max(1, round(share * length)) for share in GRAMS])
    # Less than 1000 keys can each hold a thousandth of all anchors, so these may be broadcast; they recur as a whole.
    hot = distinct.filter((F.col("n") > 1) & (F.col("n") > found.count() / 1000)).select("gram", "around").collect()
    frequent = set(map(tuple, hot))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pa.array([k in frequent for k in zip(batch["gram"].to_pylist(), batch["around"].to_pylist())], pa.bool_()))
            text, start, end = own["text_hash"].to_numpy(), own["first"].to_numpy(), own["last"].to_numpy() + length
            # Anchors come in the order of their text, so one that does not start later belongs to another row.
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (start[1:] <= start[:-1]) | (start[1:] > end[:-1]))[:len(own)])
            stop = np.append(new[1:], len(own))[:len(new)] - 1
            yield pa.RecordBatch.from_arrays([own["doc_id"].take(pa.array(new)), pa.array(text[new]), pa.array(start[new]), pa.array(end[stop])],
                                             ["doc_id", "text_hash", "start", "end"])

    known = F.broadcast(docs.sparkSession.createDataFrame(hot, "gram long, around long"))
    spans = found.join(known, ["gram", "around"], "left_anti").join(cover, ["gram", "around"]).select(
        "doc_id", "text_hash", span_start().alias("start"), span_end(length).alias("end"))
    spans = spans.union(found.mapInArrow(passages, f"doc_id {id_type}, text_hash long, start long, end long"))
    return spans.distinct().groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def in_hundreds(groups: Iterator[pa.Table]) -> Iterator[list[pa.Table]]:
    waiting: list[pa.Table] = []
    for group in groups:
        waiting.append(group)
        if len(waiting) == 500:
            yield waiting
            waiting = []
    if waiting:
        yield waiting


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (the bytes that remain), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the corpus, the same
    text included; overlaps count, and all strings are judged on the texts as given, so no copy stays.  Matches
    never cross texts.  Null counts as empty; a repeated row is another place where its text occurs; rows of
    ``docs`` keep their columns but for those named above.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    base = docs.drop(*added)
    names = base.columns
    spans = repeated_spans(docs, length).toDF("id", "hash", "spans")
    packed = base.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = packed.join(spans, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select("row", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, out = batch.column("row").flatten(), []
            for text, found in zip(columns[names.index("text")].to_pylist(), batch.column("spans").to_pylist()):
                data = (text or "").encode("utf-8", "replace")
                runs = merged([s["start"] for s in found or []], [s["end"] for s in found or []])
                edges = [0, *(x for run in runs for x in run), len(data)]
                out.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(data), sum(b - a for a, b in runs), len(runs)))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds))], [*names, *added])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema)
    return joined.mapInArrow(cut, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long")
