"""Exact top-k search by inner product, with bounds from segment means and deviations, coarse to fine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.store import stored
from tideline.llm.vectors import matrix

# Vectors to a packed row, and queries to a packed row.
PACK_VECTORS, PACK_QUERIES = 4096, 256
SEGMENTS = (1, 4, 16)


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and standard deviation of each segment, scaled so that products of two rows bound their inner product.

    Within a segment of n components, x.y = n (mean x mean y + covariance), and the covariance is at most the
    product of the deviations.  The same statistics bound the distance from below.
    """
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each query: query number, row number, score.  A row with the query's id is no candidate."""
    other = query_ids[:, None] != ids[None, :]
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2 ** 53

    def scores(q: np.ndarray, r: np.ndarray) -> np.ndarray:
        if exact:  # sums of whole numbers below 2**53 are exact in doubles
            return np.einsum("ij,ij->i", queries[q], rows[r]).astype(np.int64)
        return np.einsum("ij,ij->i", queries[q].astype(np.int64), rows[r].astype(np.int64))

    live, floor = other, np.full(len(queries), -np.inf)
    for segments in SEGMENTS:
        bound = segment_statistics(queries, segments) @ segment_statistics(rows, segments).T
        bound += 1e-9 * np.abs(bound) + 1e-6  # for rounding
        bound[~live] = -np.inf
        if rows.shape[0] > k:  # the exact scores of the most promising rows give a floor for the k-th best
            top = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            q = np.repeat(np.arange(len(queries)), k)
            found = np.where(live[q, top.ravel()], scores(q, top.ravel()), -np.inf).reshape(-1, k)
            floor = np.maximum(floor, found.min(axis=1))
        live = live & (bound >= floor[:, None])
    q, r = np.nonzero(live)
    found = scores(q, r)
    order = np.lexsort((ids[r], -found, q))
    q, r, found = q[order], r[order], found[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], r[rank < k], found[rank < k]


def packed(vectors: DataFrame, most: int, name: str) -> DataFrame:
    """Rows of at most ``most`` vectors of equal length: ``dimensions``, ``ids`` and their components one after another."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}

        def row(size: int, table: pa.Table) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([table["vec_id"].to_numpy().astype("<i8").tobytes()]),
                                               pa.array([matrix(table["embedding"]).astype("<f8").tobytes()])], ["dimensions", "ids", "components"])

        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                waiting.setdefault(size, []).append(batch.filter(pa.array(lengths == size)))
                if sum(map(len, waiting[size])) >= most:
                    table = pa.Table.from_batches(waiting.pop(size))
                    for start in range(0, len(table), most):
                        yield row(size, table.slice(start, most))
        for size, parts in waiting.items():
            yield row(size, pa.Table.from_batches(parts))

    return stored(vectors.mapInArrow(pack, "dimensions long, ids binary, components binary"), name)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` highest integer inner products of each query.

    Components are taken as floor(``scale`` * x) in double precision.  Ties go to the smaller id; a query's own
    id is no candidate, and a query with fewer candidates gets them all.  Vectors that are null, empty or hold
    a null or non-finite component take no part, nor do rows without an id; vectors meet only those of their length.
    Repeated queries of one id answer as one, with the best over all of them.

    Both sides are packed, so that every block of queries meets every block of vectors in a task of bounded size.
    """
    def whole(rows: DataFrame) -> DataFrame:
        fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
        return rows.select("vec_id", "embedding").filter(fit & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("embedding"))

    asked = packed(whole(queries), PACK_QUERIES, "queries").toDF("size", "query_ids", "queries")
    held = packed(whole(vectors), PACK_VECTORS, "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(len(batch)):
                size, query_ids, q, ids, rows = (batch.column(c)[one].as_py() for c in ("size", "query_ids", "queries", "ids", "components"))
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                a, b, score = best_of(np.frombuffer(q, "<f8").reshape(-1, size), query_ids, np.frombuffer(rows, "<f8").reshape(-1, size), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[a]), pa.array(ids[b]), pa.array(score)], ["query_id", "vec_id", "score"])

    # Blocks of a stated query set against blocks of all rows: few packed rows meet, not the vectors themselves.
    met = asked.crossJoin(held).filter("size = dimensions")
    found = met.select("size", "query_ids", "queries", "ids", "components").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
