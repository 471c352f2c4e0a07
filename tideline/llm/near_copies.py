"""Near-duplicate texts by ProbMinHash over sets of word shingles, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.byte_words import LETTER, NUMBER, character_classes, chunks, powers
from tideline.llm.components import components
from tideline.llm.store import in_blocks, sorted_groups, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band once in 30,000 times; pairs below 0.3 rarely share one.
BANDS, BAND_ROWS = 26, 5
CHUNK_CHARS = 1 << 21
# Buckets of at most so many texts yield their pairs; larger ones are compared in blocks, which yield links only.
SMALL_BUCKET = 32
BLOCK_TEXTS = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finishing steps of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (a run of letters and numbers in lower case) and the words in each text."""
    joined = "\0".join(texts).lower() + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_classes()[codes]
    inside = np.concatenate([[False], (kind == LETTER) | (kind == NUMBER), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    stops = np.cumsum(np.fromiter((len(t.lower()) + 1 for t in texts), np.int64, len(texts))) - 1
    return hashes, np.diff(np.searchsorted(starts, stops), prepend=0)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted: owner and hash.  A text of fewer words is one shingle."""
    words, n = word_hashes(texts)
    ends = np.cumsum(n)
    size = np.where(n > 0, np.maximum(1, n - SHINGLE_WORDS + 1), 0)
    owner = np.repeat(np.arange(len(texts)), size)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(ends - n, size)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = np.where(first + k < ends[owner], padded[first + k], np.uint64(0))
        total = mix(total * np.uint64(3) + word + np.uint64(1))
    keys = np.sort(owner.astype(np.uint64) << np.uint64(44) | total >> np.uint64(20))
    new = np.flatnonzero(np.diff(keys, prepend=np.uint64(1 << 63)) != 0)
    return (keys[new] >> np.uint64(44)).astype(np.int64), keys[new] & np.uint64((1 << 44) - 1)


def signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash: for each text and component, the item that arrives there first.

    Every item is a Poisson process of its weight's rate whose arrivals fall on random components; two texts
    agree on a component with the probability Jaccard similarity of their weighted items.  An item drops out
    once its next arrival comes later than all components of its text were reached.
    """
    reached, holder = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    seeds, time, number, step = mix(items + np.uint64(0x9E3779B97F4A7C15)), np.zeros(len(items)), 0, 1
    while len(owner):
        draws = mix(seeds[:, None] + np.arange(number + 1, number + step + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        gaps = -np.log(((draws >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        place = owner[:, None] * size + (mix(draws) % np.uint64(size)).astype(np.int64)
        near = times < reached[place]
        at, when = place[near], times[near]
        np.minimum.at(reached, at, when)
        won = when == reached[at]
        holder[at[won]] = np.broadcast_to(items[:, None], near.shape)[near][won]
        latest = reached.reshape(texts, size).max(axis=1)
        live = times[:, -1] < latest[owner]
        owner, items, weights, seeds, time = owner[live], items[live], weights[live], seeds[live], times[live, -1]
        number, step = number + step, min(64, 2 * step)
    return holder.reshape(texts, size)


def bands(texts: list[str]) -> tuple[list[bytes | None], np.ndarray, np.ndarray]:
    """A 16-byte key of each text's words (null without words), its number of shingles and its band hashes."""
    words, n = word_hashes(texts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(n) - n, n)
    keys = np.zeros((len(texts), 2), np.uint64)
    full = np.flatnonzero(n)
    if len(full):
        starts = (np.cumsum(n) - n)[full]
        for k in range(2):
            keys[full, k] = np.add.reduceat(mix(words + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(k))), starts)
    owner, items = shingles(texts)
    # All weigh the same, as in the similarity that links are verified by, however often a text repeats them.
    held = signatures(owner, items, np.ones(len(items)), len(texts), BANDS * BAND_ROWS) if len(owner) else np.zeros((len(texts), BANDS * BAND_ROWS), np.uint64)
    out = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
    for k in range(BAND_ROWS):
        out = mix(out * np.uint64(5) + held[:, k::BAND_ROWS])
    return [key.tobytes() if m else None for key, m in zip(keys, n)], np.bincount(owner, minlength=len(texts)), out.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for i, j in chunks(texts, CHUNK_CHARS):
            nodes, size, found = bands(texts[i:j])
            lists = pa.ListArray.from_arrays(np.arange(j - i + 1, dtype=np.int32) * BANDS, found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i:j], batch.column("text_hash")[i:j], pa.array(nodes, pa.binary()), pa.array(size), lists],
                                             ["doc_id", "text_hash", "node", "size", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for i, j in chunks(texts, CHUNK_CHARS):
            owner, items = shingles(texts[i:j])
            offsets = np.searchsorted(owner, np.arange(j - i + 1)).astype(np.int32) * 8
            packed = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))])
            yield pa.RecordBatch.from_arrays([batch.column("node")[i:j], packed], ["node", "items"])


def _explode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column("items").to_pylist()
        size = np.fromiter(map(len, items), np.int64, len(items)) // 8
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("short").to_numpy(), size)), pa.array(np.frombuffer(b"".join(items), np.int64))], ["short", "item"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared >= SIMILARITY * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all texts of a block; one link from each text to each other component that it is similar to."""
    for group in sorted_groups(batches, ["block"]):
        items = [np.frombuffer(x, np.uint64) for x in group["items"].to_pylist()]
        size = np.fromiter(map(len, items), np.int64, len(items))
        _, column, times = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
        place = np.cumsum(times > 1) - 1
        row, held = np.repeat(np.arange(len(items)), size), times[column] > 1
        row, column = row[held], place[column[held]]
        shared = np.zeros((len(items), len(items)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            has = np.zeros((len(items), 4096), np.float32)
            has[row[part], column[part] - first] = 1
            shared += has @ has.T
        _, component = np.unique(np.array(group["component"].to_pylist(), object), return_inverse=True)
        near = (shared >= SIMILARITY * (size[:, None] + size[None, :] - shared)) & (component[:, None] != component[None, :])
        a, b = np.nonzero(near)
        _, one = np.unique(a * len(items) + component[b], return_index=True)
        nodes = group["node"].combine_chunks()
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(a[one])), nodes.take(pa.array(b[one]))], ["a", "b"])


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs``: the smallest id among texts linked by near copies.

    Texts are linked if their sets of five-word shingles have a Jaccard similarity of 0.8 or more, and texts
    with the same words always are.  A text without words (or null) is alone; a null ``doc_id`` is kept, and
    its class may be null if no member has an id.  Only ``doc_id`` and ``text`` are read.

    Equal texts count once.  In each band's bucket all texts are compared with the one that has the largest
    share of shingles in common with others: of a group of copies, the least edited.  Buckets that still hold
    several components are then compared in full, large ones in blocks of bounded size.  So a bucket of very many
    similar texts does not yield all its pairs, and yet no link between components is missed.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = stored(rows.mapInArrow(_sketch, f"doc_id {id_type}, text_hash long, node binary, size long, bands array<long>"), "sketches")
    texts = sketched.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    members = texts.select("node", "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "members")
    chosen = texts.join(members.select("node").distinct(), "node").select("node", "row.*")
    sets = stored(rows.join(chosen, rows.doc_id.eqNullSafe(chosen.doc_id) & (rows.text_hash == chosen.text_hash))
                  .select("node", "text").mapInArrow(_shingle_sets, "node binary, items binary").dropDuplicates(["node"]), "shingles")

    # How many of a text's shingles other candidates have too.
    short = F.xxhash64("node").alias("short")
    alone = (sets.select(short, "items").mapInArrow(_explode_items, "short long, item long")
             .groupBy("item").agg(F.count("*").alias("n"), F.min("short").alias("short")).filter("n = 1").groupBy("short").agg(F.count("*").alias("own")))
    members = stored(members.withColumn("short", short).join(alone, "short", "left").select(
        "node", "bucket", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")), "members")

    def linked(pairs: DataFrame) -> DataFrame:
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_similar, "a binary, b binary"), "similar")

    def regrouped(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All components, and the members of the buckets that still hold several."""
        named = components(links)
        groups = members.join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = groups.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y").select("bucket")
        return named, stored(groups.join(mixed, "bucket").select("bucket", "node", "size", "common", "component"), "groups")

    # The shared shingles are at most the common ones of either text.
    most = F.least("common", "other_common")
    possible = most >= SIMILARITY * (F.col("size") + F.col("other_size") - most)
    names = {x: f"other_{x}" for x in ("node", "size", "common", "component")}

    def pairs_of(groups: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("bucket", *(F.col(x).alias(y) for x, y in names.items()))
        return groups.join(others, "bucket").filter(possible & (F.col("component") < F.col("other_component"))
                                                    ).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()

    alone = members.withColumn("component", F.col("node"))
    centre = F.min_by(F.struct(*names), F.struct(-F.col("common") / F.col("size"), "node"))
    centres = alone.groupBy("bucket").agg(centre.alias("p")).select("bucket", "p.*")
    links = linked(pairs_of(alone, centres).union(pairs_of(centres, alone)).distinct())
    named, groups = regrouped(links)
    sized = groups.join(groups.groupBy("bucket").agg(F.count("*").alias("n")), "bucket")
    small = sized.filter(F.col("n") <= SMALL_BUCKET)
    large = in_blocks(sized.filter(F.col("n") > SMALL_BUCKET).join(sets, "node"), "bucket", "n", "node", BLOCK_TEXTS)
    more = linked(pairs_of(small, small)).union(
        stored(large.select("block", "node", "component", "items").mapInArrow(_links_in_blocks, "a binary, b binary"), "similar"))
    if not more.isEmpty():
        named = components(links.union(more))
    classed = sketched.join(named, "node", "left").withColumn("class", F.coalesce("component", "node"))
    least = classed.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return classed.join(least, "class", "left").select("doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("class_id"))
