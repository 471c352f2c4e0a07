"""Token files: every document's ids in canonical Huffman code, in ascending document order.

A token folder holds ``codebook`` (the code length of each id) and ``blocks``, one row per document:
its coded ids as whole bytes, and the bit offset of every ``STRIDE``-th id, so that a reader can start
at any of them and decode many stretches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.encoder import encoder_for, tokenizer_text, with_end
from tideline.llm.store import stored

LONGEST_CODE = 16
STRIDE = 256
# Ids coded or decoded at once.
BATCH_IDS = 1 << 21


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each symbol (0 where it does not occur), optimal among codes of at most ``longest`` bits.

    Package-merge: in each of ``longest`` rounds neighbouring packages join in pairs and meet the single
    symbols again; a symbol's length is the number of times it is in the cheapest packages of the last round.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    rounds, weights = [], single
    for _ in range(longest - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        rank = np.argsort(both, kind="stable")
        rounds.append(rank < len(single))
        weights = both[rank]
    take = 2 * len(single) - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol; the lengths alone define them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    ends = np.cumsum(1 << LONGEST_CODE - sizes)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (ends - (1 << LONGEST_CODE - sizes)) >> LONGEST_CODE - sizes
    return codes


def encode_bits(ids: np.ndarray, counts: np.ndarray, codes: np.ndarray,
                lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The coded bytes of each document and the bit offsets of its stretches."""
    sizes = lengths[ids].astype(np.int64)
    ends, last = np.cumsum(sizes), np.cumsum(counts)
    bits = np.diff(np.append(0, np.append(0, ends)[last]))
    n_bytes = bits + 7 >> 3
    base = np.cumsum(n_bytes) - n_bytes
    shift = base * 8 - (np.cumsum(bits) - bits)
    at = ends - sizes + np.repeat(shift, counts)
    word, over = at >> 6, (at & 63) + sizes - 64
    code = codes[ids]
    head = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64),
                    code << np.maximum(-over, 0).astype(np.uint64))
    out = np.zeros(int(n_bytes.sum()) // 8 + 2, np.uint64)
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    if len(firsts):
        out[word[firsts]] = np.bitwise_or.reduceat(head, firsts)
    split = np.flatnonzero(over > 0)
    out[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    packed = out.astype(">u8").tobytes()
    local = (at - np.repeat(base * 8, counts)).astype("<u4")
    return ([packed[b:b + n] for b, n in zip(base.tolist(), n_bytes.tolist())],
            [local[e - n:e:STRIDE].tobytes() for e, n in zip(last.tolist(), counts.tolist())])


def decode_bits(payloads: list[bytes], marks: list[bytes], counts: np.ndarray, symbols: np.ndarray,
                sizes: np.ndarray) -> np.ndarray:
    """All ids of the documents: every stretch is decoded by table look-up, side by side with the others."""
    data = np.frombuffer(b"".join(payloads) + b"\0\0\0", np.uint8).astype(np.uint32)
    windows = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    n_bytes = np.fromiter(map(len, payloads), np.int64, len(payloads))
    lanes = -(-counts // STRIDE)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.frombuffer(b"".join(marks), "<u4") + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8, lanes)
    to = np.repeat(np.cumsum(counts) - counts, lanes) + number * STRIDE
    left = np.minimum(np.repeat(counts, lanes) - number * STRIDE, STRIDE)
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    ids = np.zeros(int(counts.sum()), np.uint32)
    for step in range(int(left[0]) if len(left) else 0):
        live = np.searchsorted(-left, -step, "left")
        at, to = at[:live], to[:live]
        seen = windows[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        ids[to + step] = symbols[seen]
        at = at + sizes[seen]
    return ids


def stretches(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive documents of about ``BATCH_IDS`` ids together."""
    ends, i = np.cumsum(counts), 0
    while i < len(counts):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + BATCH_IDS, "right")))
        yield i, j
        i = j


def slices(ids: np.ndarray, counts: np.ndarray, kind: str) -> pa.Array:
    """Each document's ids as little-endian numbers of type ``kind``."""
    packed = ids.astype(kind)
    offsets = (np.append(0, np.cumsum(counts)) * packed.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


def write_token_files(docs: DataFrame, uri: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode every text of ``docs``, close it with ``end_id`` and write a token folder at ``uri``.

    A null or empty text leaves the end id alone.  Rows of equal ``doc_id`` stay apart, ordered by content,
    and rows without one come first.  Only ``doc_id`` and ``text`` are read.  The code comes from the ids'
    counts over all documents; the driver sees one number per vocabulary entry.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            counts, ids = with_end(*encoder.encode(batch.column(1).to_pylist()), end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), slices(ids, counts, "<u2" if small else "<u4")],
                                             ["doc_id", "n_tokens", "ids"])

    raw = stored(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary"), "ids")

    def numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        counts, data = batch.column("n_tokens").to_numpy(), b"".join(batch.column("ids").to_pylist())
        return counts, np.frombuffer(data, "<u2" if len(data) == 2 * counts.sum() else "<u4")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(numbers(batch)[1], minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = raw.mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts, ids = numbers(batch)
            ends = np.append(0, np.cumsum(counts))
            for i, j in stretches(counts):
                payload, marks = encode_bits(ids[ends[i]:ends[j]], counts[i:j], codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], pa.array(counts[i:j]), pa.array(before + ends[i:j]),
                     pa.array(marks, pa.binary()), pa.array(payload, pa.binary())],
                    ["doc_id", "n_tokens", "before", "marks", "payload"])
            before += int(ends[-1])

    order = ["doc_id", F.xxhash64("ids")]
    blocks = (raw.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(pack, f"doc_id {id_type}, n_tokens long, before long, marks binary, payload binary"))
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int") \
        .coalesce(1).write.parquet(f"{uri}/codebook")
    blocks.withColumn("part", F.spark_partition_id()).write.option("compression", "none").parquet(f"{uri}/blocks")


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of a token folder.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    book = spark.read.parquet(f"{uri}/codebook").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.uint8)
    for r in book:
        lengths[r.id] = r.length
    codes = canonical_codes(lengths)
    symbols, sizes = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
    for i in np.flatnonzero(lengths).tolist():
        free = LONGEST_CODE - int(lengths[i])
        first = int(codes[i]) << free
        symbols[first:first + (1 << free)], sizes[first:first + (1 << free)] = i, lengths[i]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            for i, j in stretches(counts):
                part = batch.slice(i, j - i)
                ids = decode_bits(part.column("payload").to_pylist(), part.column("marks").to_pylist(), counts[i:j], symbols, sizes)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "part", "before", "n_tokens")),
                                                  slices(ids, counts[i:j], "<u4")], ["doc_id", "part", "before", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{uri}/blocks")
    # One row for each written part: the window and the broadcast are as short as the list of files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return (blocks.mapInArrow(unpack, f"doc_id {id_type}, part int, before long, n_tokens long, ids binary")
            .join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"))
