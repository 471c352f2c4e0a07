"""Hard negatives for contrastive training, by range search in multiway hyperplane trees.

Vectors are dealt to blocks, and every block has a tree.  A node of the tree has a few split points; each row goes to
the nearest one, and the node stores how near and far the rows of every subtree lie from every split point.  A query
asks for a window of inner products, which is a ring around it: subtrees whose distances cannot meet the ring are
left out, and the leaves are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.store import stored
from tideline.llm.vectors import matrix

BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024
SPLITS, LEAF_ROWS = 8, 256


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


@dataclass
class Node:
    """Rows of a leaf, or split points with subtrees and the least and greatest distance of their rows from each point."""

    rows: np.ndarray
    points: np.ndarray | None = None
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def grow(lifted: np.ndarray, rows: np.ndarray) -> Node:
    """The tree of ``rows``; split points are each as far as possible from those before."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    own, chosen = lifted[rows], [0]
    away = distances(own, own[:1])
    while len(chosen) < SPLITS and away.min(axis=1).max() > 1e-6 * (1 + away.max()):
        chosen.append(int(away.min(axis=1).argmax()))
        away = np.hstack([away, distances(own, own[chosen[-1:]])])
    nearest = away.argmin(axis=1)
    parts = [p for p in (np.flatnonzero(nearest == k) for k in range(len(chosen))) if len(p)]
    if len(parts) < 2:  # all rows are equal
        return Node(rows)
    return Node(rows, own[chosen], np.stack([away[p].min(axis=0) for p in parts]), np.stack([away[p].max(axis=0) for p in parts]),
                [grow(lifted, rows[p]) for p in parts])


class Block:
    """Rows with ids, labels and whole-number components, and their tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        square = (vectors * vectors).sum(axis=1)
        self.square = square.max()
        # One more component gives all rows the same length, so that distance depends on the inner product alone.
        self.tree = grow(np.hstack([vectors, np.sqrt(self.square - square)[:, None]]), np.arange(len(ids)))

    def search(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """Query number, row id and score of the ``k`` best rows for each query whose scores lie from ``low`` to ``high``.

        Rows have the query's label if ``same`` is true, another one otherwise, and never its id.
        """
        whole = np.abs(queries).max(initial=0) * np.abs(self.vectors).max(initial=0) * queries.shape[1] < 2 ** 53
        raised = np.hstack([queries, np.zeros((len(queries), 1))])
        reach = (queries * queries).sum(axis=1) + self.square
        slack = 1e-7 * (1 + reach)
        inner, floor = np.sqrt(np.maximum(reach - 2.0 * high - slack, 0)), low.copy()
        best = np.zeros((0, 3), np.int64)

        def score(node: Node, q: np.ndarray) -> None:
            nonlocal best
            rows = node.rows
            scores = (queries[q] @ self.vectors[rows].T).astype(np.int64) if whole else queries[q].astype(np.int64) @ self.vectors[rows].T.astype(np.int64)
            fit = (scores >= floor[q][:, None]) & (scores <= high[q][:, None])
            a, b = np.nonzero(fit)
            right = ((labels[q[a]] == self.labels[rows[b]]) == same) & (ids[q[a]] != self.ids[rows[b]])
            a, b = a[right], b[right]
            best = np.concatenate([best, np.stack([q[a], self.ids[rows[b]], scores[a, b]], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < k]
            last = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) == k - 1
            floor[best[last, 0]] = best[last, 2]

        def visit(node: Node, q: np.ndarray) -> None:
            if not node.children:
                return score(node, q)
            away = distances(raised[q], node.points)
            for child, near, far in sorted(zip(node.children, node.near, node.far), key=lambda part: -len(part[0].rows)):
                outer = np.sqrt(np.maximum(reach[q] - 2.0 * floor[q] + slack[q], 0))[:, None]
                meets = (away - far <= outer) & (near - away <= outer) & (away + far >= inner[q][:, None])
                if (live := meets.all(axis=1)).any():
                    visit(child, q[live])

        visit(self.tree, np.arange(len(ids)))
        return best[:, 0], best[:, 1], best[:, 2]


def blocks(rows: DataFrame, columns: list[str], most: int, name: str) -> DataFrame:
    """Rows of at most ``most`` vectors of equal length: ``dimensions``, ``numbers`` (of ``columns``) and ``components``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}

        def row(size: int, table: pa.Table) -> pa.RecordBatch:
            numbers = np.stack([table[c].to_numpy().astype("<i8") for c in columns])
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([numbers.tobytes()]), pa.array([matrix(table["embedding"]).astype("<f8").tobytes()])],
                                              ["dimensions", "numbers", "components"])

        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                waiting.setdefault(size, []).append(batch.filter(pa.array(lengths == size)))
                if sum(map(len, waiting[size])) >= most:
                    table = pa.Table.from_batches(waiting.pop(size))
                    yield from (row(size, table.slice(start, most)) for start in range(0, len(table), most))
        yield from (row(size, pa.Table.from_batches(parts)) for size, parts in waiting.items())

    return stored(rows.select(*columns, "embedding").mapInArrow(pack, "dimensions long, numbers binary, components binary"), name)


def search_all(held: DataFrame, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all blocks ``held`` for each query (``vec_id``, ``mark``): ``vec_id``, ``mark``, ``found``, ``score``, ``rank``."""
    asked = blocks(queries, ["vec_id", "mark", "label", "low", "high"], BLOCK_QUERIES, "queries").toDF("size", "asked", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for i in range(len(batch)):
                size, numbers, vectors, asked, queries = (batch.column(c)[i].as_py() for c in ("dimensions", "numbers", "components", "asked", "queries"))
                if numbers != last:  # query blocks come one after another for each block of rows
                    last, block = numbers, Block(*np.frombuffer(numbers, "<i8").reshape(2, -1), np.frombuffer(vectors, "<f8").reshape(-1, size))
                ids, marks, labels, low, high = np.frombuffer(asked, "<i8").reshape(5, -1)
                q, found, score = block.search(ids, labels, np.frombuffer(queries, "<f8").reshape(-1, size), low, high, same, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[q], marks[q], found, score)], ["vec_id", "mark", "found", "score"])

    # Blocks of a stated query set against blocks of all rows: few packed rows meet, not the vectors themselves.
    met = held.crossJoin(asked).filter("size = dimensions").select("dimensions", "numbers", "components", "asked", "queries")
    rank = F.row_number().over(Window.partitionBy("vec_id", "mark").orderBy(F.desc("score"), "found"))
    return met.mapInArrow(search, "vec_id long, mark long, found long, score long").withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows of ``vectors`` that meet the condition ``anchors``.  The positives of an anchor are the
    ``positives`` best other rows of its label.  For each, the ``negatives`` best rows of other labels are returned
    whose score is ``low`` to ``high`` percent of the positive's: close enough to be hard, far enough not to be
    unmarked positives.  All rows are searched.

    Scores are inner products of floor(``scale`` * x), taken in double precision; ties go to the smaller id.  Rows
    with a null id, label or vector, an empty vector, or a null or non-finite component take no part; labels are whole
    numbers; vectors meet only those of their length.  Of rows that share an id, the one with the smallest label
    and vector counts.  Other columns are ignored.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.filter(fit & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("one")).select(
        "vec_id", "one.label", F.transform("one.embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding"))
    rows = stored(rows, "rows")
    held, asked, widest = blocks(rows, ["vec_id", "label"], BLOCK_ROWS, "vectors"), rows.filter(anchors), 1 << 60
    found = search_all(held, asked.select("*", F.lit(0).alias("mark"), F.lit(-widest).alias("low"), F.lit(widest).alias("high")), True, positives)
    pairs = stored(found.select("vec_id", F.col("found").alias("mark"), F.col("score").alias("positive_score")), "positives")
    # Percentages of whole numbers, rounded inwards; a negative positive score leaves an empty window.
    windows = pairs.join(asked, "vec_id").withColumn("low", -F.floor(-F.col("positive_score") * low / 100)).withColumn("high", F.floor(F.col("positive_score") * high / 100))
    return search_all(held, windows.filter("low <= high"), False, negatives).join(pairs, ["vec_id", "mark"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("mark").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
