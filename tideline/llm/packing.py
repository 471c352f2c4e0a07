"""Best-fit packing of documents into sequences of fixed length, with as few sequences as can be.

Documents of equal token length are interchangeable, so the plan is made on the counts per length: at most
one number for each possible length, whatever the corpus size.  Pieces then find their places by their rank
within their length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.encoder import encoder_for, tokenizer_text, with_end
from tideline.llm.store import stored
from tideline.llm.token_files import slices

# A filling of one sequence (piece lengths, largest first) and how many sequences are filled so.
Filling = tuple[tuple[int, ...], int]


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fill sequence after sequence: the largest piece, then always the largest that still fits."""
    counts, out = counts.copy(), []
    while counts.any():
        out.append(repeated(counts, best_fit_around(counts, capacity)))
    return out


def best_fit_around(counts: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The best-fit filling around the largest piece."""
    room, filling, left = capacity, [], counts.copy()
    while (fits := np.flatnonzero(left[:room + 1])).size:
        filling.append(int(fits[-1]))
        left[fits[-1]] -= 1
        room -= int(fits[-1])
    return tuple(filling)


def repeated(counts: np.ndarray, filling: tuple[int, ...]) -> Filling:
    """Use ``filling`` as often as the counts allow, and take its pieces from them."""
    sizes, needed = np.unique(filling, return_counts=True)
    times = int((counts[sizes] // needed).min())
    counts[sizes] -= needed * times
    return filling, times


def fewest(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no plan can undercut, from the waste that cannot be avoided.

    Pieces above half the capacity never share.  For any least length k, those above capacity - k have no
    company among pieces of k or more, so these must fit beside the other large ones or need new sequences.
    """
    size, half = np.arange(len(counts)), capacity // 2
    number, volume = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * size))
    k = np.arange(half + 1)
    large = number[capacity + 1] - number[half + 1]
    beside = capacity * (number[capacity - k + 1] - number[half + 1]) - (volume[capacity - k + 1] - volume[half + 1])
    over = volume[half + 1] - volume[k] - beside
    return int(large + max(0, -(-int(over.max()) // capacity)))


def fillings(counts: np.ndarray, capacity: int, most: int, tries: int = 2_000) -> list[tuple[int, ...]]:
    """The ``most`` undominated fillings of least waste around the largest piece, with any number of companions.

    A filling is dominated if another piece still fits, or if some of its companions can be swapped for one
    piece at least as large: the rest then packs no worse.  Sets of companions are built for one waste after the
    other, largest piece first, and only towards sums that the pieces can make.  After ``tries`` partial sets
    those found so far are taken, or the best fit if there are none.
    """
    largest = int(np.flatnonzero(counts)[-1])
    room = capacity - largest
    sizes = [int(n) for n in np.flatnonzero(counts[:room + 1])]
    left = {n: int(counts[n]) - (n == largest) for n in sizes}
    sizes = [n for n in sizes if left[n]]
    if not sizes:
        return [(largest,)]
    if sizes[-1] == room:
        return [(largest, room)]
    # Sets of numbers are kept as the bits of an integer; sums[i] are those that the i smallest sizes can make.
    within, present, sums = (1 << room + 1) - 1, sum(1 << n for n in sizes), [1]
    for n in sizes:
        made, copies, part = sums[-1], min(left[n], room // n), 1
        while copies:
            part = min(part, copies)
            made |= made << n * part & within
            copies, part = copies - part, 2 * part
        sums.append(made)

    def dominated(chosen: tuple[int, ...], waste: int) -> bool:
        single, several = 0, 0
        for n in chosen:
            several |= (single | several) << n
            single |= 1 << n
        # Sizes from a sum of several companions, or just above a single one, up to the waste more.
        near, spread, reach = several, 0, 1
        if waste:
            near, spread = several | several << 1 | single << 1, waste - 1
        while spread:
            reach = min(reach, spread)
            near |= near << reach
            spread, reach = spread - reach, 2 * reach
        near &= present
        while near:
            n = near.bit_length() - 1
            if chosen.count(n) < left[n]:
                return True
            near ^= 1 << n
        return False

    found: list[tuple[int, ...]] = []
    for waste in range(room):
        stack = [((), len(sizes), room - waste)] if sums[-1] >> room - waste & 1 else []
        while stack and tries and len(found) < most:
            chosen, usable, rest = stack.pop()
            tries -= 1
            if dominated(chosen, waste):
                continue
            if not rest:
                if all(n > waste or chosen.count(n) == left[n] for n in sizes):
                    found.append((largest, *chosen))
                continue
            after = []
            for i in range(min(usable, bisect_right(sizes, rest)), 0, -1):
                if not sums[i] >> rest & 1:
                    break
                n = sizes[i - 1]
                after += [((*chosen, *[n] * k), i - 1, rest - n * k) for k in range(min(left[n], rest // n), 0, -1) if sums[i - 1] >> rest - n * k & 1]
            stack += reversed(after)
        if not tries or len(found) >= most:
            break
    return found or [best_fit_around(counts, capacity)]


def plan_sequences(counts: np.ndarray, capacity: int, branches: int = 4, steps: int = 3_000) -> list[Filling]:
    """Bin completion: ``counts[n]`` pieces of each length ``n`` into as few sequences as can be found.

    Depth-first over the fillings around the largest piece that is left.  A branch ends when the sequences
    so far and the waste-free bound of the rest reach the best plan known; best-fit plans are the first
    and later incumbents.  The search ends at the bound, or after ``steps`` fillings with the best plan so far.
    """
    whole = int(counts[capacity])
    counts = counts.copy()
    counts[capacity] = 0
    fixed = [((capacity,), whole)] if whole else []

    total = lambda plan: sum(times for _, times in plan)
    best = best_fit(counts, capacity)
    least, stack = fewest(counts, capacity), [(counts, [], 0)]
    while stack and steps and total(best) > least:
        left, plan, used = stack.pop()
        if not left.any():
            best = plan if used < total(best) else best
            continue
        if used + fewest(left, capacity) >= total(best):
            continue
        steps -= 1
        if steps % 64 == 0 and used + total(rest := best_fit(left, capacity)) < total(best):
            best = plan + rest
        for filling in reversed(fillings(left, capacity, branches)):
            after = left.copy()
            step = repeated(after, filling)
            stack.append((after, [*plan, step], used + step[1]))
    return fixed + best


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: list[Filling]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for filling, times in plan:
            offset = 0
            for length in filling:
                rows.append((length << 44 | taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + times
                offset += length
            sequence += times
        rows.sort()
        self.keys, self.sequences, self.offsets = np.array(rows, np.int64).reshape(-1, 3).T.copy()

    def of(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = lengths.astype(np.int64) << 44 | ranks
        row = np.searchsorted(self.keys, keys, "right") - 1
        return self.sequences[row] + keys - self.keys[row], self.offsets[row]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's ids, closed by ``end_id``, into sequences of at most ``capacity`` ids.

    Only longer documents are cut: into full pieces behind a first one that takes the remainder.  One row
    for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id``, and ``offset`` within the sequence.
    Null and empty texts are the end id alone; repeated rows are packed each; other columns are ignored.
    The driver sees one count for each length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            counts, ids = with_end(*encoder.encode(batch.column(1).to_pylist()), end_id)
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            length = np.where(piece == 0, first[doc], capacity)
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            order = np.argsort(length, kind="stable")
            here = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(here) - here, here)
            nth += seen[length]
            seen += here
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 slices(ids, length, "<u4"), pa.array(np.full(len(doc), part, np.int32)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary, part int, nth long"), "pieces")
    here = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in here.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts, capacity)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = here.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.of(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")
