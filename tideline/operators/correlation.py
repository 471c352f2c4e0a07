"""Pearson correlations of many columns at once, per key, without exploding pairs.

Each task reduces its rows of a key to co-moment matrices of the columns
(counts, sums and products over the rows where both columns are present) in
NumPy; the small per-task matrices are summed per key in Spark.  Values are
first shifted by each key's minimum of the column, which keeps constant
columns exactly constant (zero variance) and limits cancellation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.cleaning import q


def _partials(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    d = len(columns)
    pivots = df.groupBy(*[q(k) for k in keys]).agg(*[F.min(q(c).cast("double")).alias(f"_p{i}")
                                                     for i, c in enumerate(columns)])
    shifted = df.join(pivots, keys).select(*[q(k) for k in keys], *[
        (q(c).cast("double") - F.col(f"_p{i}")).alias(f"_x{i}") for i, c in enumerate(columns)])
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(n, T.ArrayType(T.DoubleType()))
                                        for n in ("cnt", "sa", "saa", "sab")])

    def reduce(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, grp in pdf.groupby(keys, sort=False, dropna=False):
                x = grp[[f"_x{i}" for i in range(d)]].to_numpy(dtype=float)
                present = ~np.isnan(x)
                m = present.astype(float)
                x0 = np.where(present, x, 0.0)
                parts = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
                k = key if isinstance(key, tuple) else (key,)
                if k in acc:
                    acc[k] = tuple(a + b for a, b in zip(acc[k], parts))
                else:
                    acc[k] = parts
        rows = [list(k) + [p.ravel().tolist() for p in parts] for k, parts in acc.items()]
        yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return shifted.mapInPandas(reduce, schema)


def comoments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per (keys, a, b): pair count, sums, sums of squares and cross products (a != b)."""
    d = len(columns)
    parts = _partials(df, keys, columns)
    cells = parts.select(*keys, F.posexplode(F.arrays_zip("cnt", "sa", "saa", "sab")).alias("idx", "v"))
    summed = cells.groupBy(*keys, "idx").agg(
        F.sum("v.cnt").alias("n"), F.sum("v.sa").alias("sa"), F.sum("v.saa").alias("saa"), F.sum("v.sab").alias("sab"))
    names = F.array(*[F.lit(c) for c in columns])
    a = (F.col("idx") / d).cast("int")
    b = (F.col("idx") % d).cast("int")
    return summed.select(*keys, a.alias("_a"), b.alias("_b"), F.element_at(names, a + 1).alias("feature_a"),
                         F.element_at(names, b + 1).alias("feature_b"), "n", "sa", "saa", "sab")


def pair_correlations(df: DataFrame, keys: list[str], columns: list[str], pairs: str = "upper",
                      target: str | None = None) -> DataFrame:
    """|Pearson correlation| per key and column pair over rows where both are present.

    ``pairs='upper'`` gives each unordered pair of ``columns`` once (a before
    b); ``pairs='target'`` gives every column against ``target``.  The result
    is null with fewer than 2 rows or a constant side.  ``n`` is the pair count.
    """
    cols = list(columns) + ([target] if target and target not in columns else [])
    m = comoments(df, keys, cols)
    other = m.select(*keys, F.col("_a").alias("_b"), F.col("_b").alias("_a"), F.col("sa").alias("sb"),
                     F.col("saa").alias("sbb"))
    j = m.join(other, keys + ["_a", "_b"])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    corr = F.when((n >= 2) & (va > 0) & (vb > 0), F.least(F.lit(1.0), F.abs(cov) / F.sqrt(va * vb)))
    out = j.select(*keys, "_a", "_b", "feature_a", "feature_b", n.cast("bigint").alias("n"), corr.alias("corr"))
    if pairs == "target":
        t = len(cols) - 1 if target not in columns else columns.index(target)
        return out.filter((F.col("_b") == t) & (F.col("_a") != t)).select(
            *keys, F.col("feature_a").alias("feature"), "n", "corr", F.col("_a").alias("_position"))
    return out.filter(F.col("_a") < F.col("_b")).select(*keys, "feature_a", "feature_b", "corr", "_a", "_b")
