"""Near-duplicate embeddings by collision counting on one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import components
from tideline.llm.store import in_blocks, sorted_groups, stored

# A pair at the threshold is missed at most this often because no cell holds both.
MISS = 0.002
# Width of a cell and mean number of vectors in it; more vectors mean more projections to a cell.
CELL_WIDTH, CELL_VECTORS = 2.0, 100
# Of 20 windows two standard deviations of a linked pair wide, such a pair falls into 15 or more all but once in 3,000 times.
WINDOWS, COLLISIONS = 20, 15
BLOCK_VECTORS = 1024
# Rows that are compared at once with those in their window.
WINDOW_ROWS = 64


def usable(vector: str) -> Column:
    """Not null or empty, all components finite, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose rows are equally long, as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; dividing by the largest component first keeps squares in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(dimensions: int, number: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, number))


def colliding_pairs(values: np.ndarray, reach: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that lie within ``reach`` of each other in at least ``least`` columns.

    Rows are taken in the order of the first column, so that a block of them meets only the rows around it: up to twice
    ``reach`` away there, which all but one in 15,000 linked pairs are.
    """
    order = np.argsort(values[:, 0])
    ranked = np.ascontiguousarray(values[order].T.astype(np.float32))
    reach = np.float32(reach * (1 + 1e-5))  # for rounding
    stops, found = np.searchsorted(ranked[0], ranked[0] + 2 * reach, "right"), []
    for start in range(0, len(values), WINDOW_ROWS):
        end = min(start + WINDOW_ROWS, len(values))
        times = np.zeros((end - start, stops[end - 1] - start), np.int8)
        for column in ranked:
            times += np.abs(column[start:end, None] - column[None, start:stops[end - 1]]) <= reach
        a, b = np.nonzero(times >= least)
        found.append(np.stack([a, b])[:, a < b] + start)
    pairs = np.sort(order[np.concatenate(found, axis=1)], axis=0)
    return pairs[0], pairs[1]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the smallest row reachable over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if the cosine of their embeddings, in double precision, is at least ``cosine``.  The
    component is the smallest id reachable over links, and the row with this id is kept.  A vector that is null,
    zero, or holds a null or non-finite component links with nothing, and so does a row without an id; vectors
    of different length never link.  Other columns are ignored.

    Equal vectors count once.  The rest is dealt to cells of a few projections each, in as many tables as the
    threshold's recall needs.  In a cell, pairs that collide in enough windows over sorted projections are
    verified; a pair that several tables hold together counts in the first.  A cell yields one row for each
    of its vectors, never its pairs.
    """
    rows = vectors.select("vec_id", "embedding").withColumn("node", F.when(
        usable("embedding") & F.col("vec_id").isNotNull(),
        F.concat(F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding")))))
    distinct = stored(rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    distance = math.sqrt(2 - 2 * cosine)
    per_cell = max(2, math.ceil(math.log2(max(distinct.count(), 1) / CELL_VECTORS)))
    together = (1 - distance * math.sqrt(2 / math.pi) / CELL_WIDTH) ** per_cell
    tables = math.ceil(math.log(MISS) / math.log(1 - together))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                shift = np.random.default_rng(1).uniform(0, CELL_WIDTH, tables * per_cell)
                at = np.floor((unit(matrix(part.column("embedding"))) @ directions(size, tables * per_cell, 2) + shift) / CELL_WIDTH).astype(np.int64)
                cell = np.zeros((len(part), tables), np.int64) + np.arange(tables) + size * 1_000_003
                for k in range(per_cell):
                    cell = cell * 0x5851F42D4C957F2D + at[:, k::per_cell]
                    cell ^= cell >> 31
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * tables, cell.ravel())],
                                                 ["node", "copies", "embedding", "cells"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(distinct.mapInArrow(cells, f"node string, copies long, embedding {kind}, cells array<long>"), "cells")
    dealt = placed.select("node", F.posexplode("cells").alias("number", "cell"))
    full = dealt.groupBy("number", "cell").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = in_blocks(dealt.join(full, ["number", "cell"]).join(placed, "node"), "cell", "n", "node", BLOCK_VECTORS)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["block"]):
            rows, halves, part = unit(matrix(group["embedding"])), group["halves"].to_numpy(), group["slice"].to_numpy()
            a, b = colliding_pairs(rows @ directions(rows.shape[1], WINDOWS, 3), 2 * distance, COLLISIONS)
            cell, number = matrix_of_longs(group["cells"]), int(group["number"][0].as_py())
            keep = (np.einsum("ij,ij->i", rows[a], rows[b]) >= cosine) & (~halves[a] | (part[a] != part[b]))
            a, b = a[keep], b[keep]
            for earlier in range(number):
                new = cell[a, earlier] != cell[b, earlier]
                a, b = a[new], b[new]
            copies = group["copies"].to_numpy()
            n = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
            linked = np.flatnonzero(n)
            nodes = group["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(smallest_linked(len(rows), a, b)[linked])),
                                              pa.array(n[linked].astype(np.int64))], ["a", "b", "n"])

    found = stored(blocks.select("block", "number", "slice", "halves", "node", "copies", "embedding", "cells")
                   .mapInArrow(links, "a string, b string, n long"), "links")
    named = components(found.select("a", "b"))
    totals = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    classed = rows.join(distinct.select("node", "copies"), "node", "left").join(totals, "node", "left").join(named, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = classed.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return classed.join(least, "component", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def matrix_of_longs(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)
