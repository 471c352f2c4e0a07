"""Exact quantiles by linear interpolation between order statistics.

The quantile at level q of n sorted values uses position ``(n - 1) * q``, its
floor ``lo`` and the fraction ``g`` above it, interpolated as
``a + (b - a) * g`` for ``g < 0.5`` and ``b - (b - a) * (1 - g)`` otherwise
(``a``, ``b`` the values at ``lo`` and ``lo + 1``), which is the common
numerical-library convention.

Ranks are exact without sorting a whole key in one task: values are first
counted per (key, value), which collapses ties; each key's distinct values are
split into ``buckets`` ranges by approximate quantiles; cumulative counts come
from per-bucket totals (a small per-key prefix sum) plus a running sum inside
each bucket.  Only the distinct values that hold a needed rank survive, and a
map of at most two entries per level is built per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.cleaning import q


def even_levels(bins: int) -> list[float]:
    """``0, 1/bins, ..., 1`` computed as ``i * (1 / bins)`` with the last level exactly 1."""
    step = 1.0 / bins
    return [i * step for i in range(bins)] + [1.0]


def _positions(n: Column, level: float):
    pos = (n - 1).cast("double") * F.lit(float(level))
    lo = F.floor(pos).cast("long")
    return pos, lo


def running_counts(distinct: DataFrame, keys: list[str], x: str, counts: list[str], buckets: int = 256,
                   bucket_rows: int = 1_000_000) -> DataFrame:
    """Running sums of ``counts`` in ``x`` order within each key, without one task per key.

    ``distinct`` has one row per (key, x).  A key with more than
    ``bucket_rows`` distinct values is split into up to ``buckets`` ranges
    (about ``bucket_rows`` values each) by approximate quantiles; smaller keys
    stay whole.  Per-bucket totals give each bucket's offset (a small per-key
    prefix sum) and a window inside each bucket adds the rest.  Adds
    ``cum_<count>`` columns (inclusive) and the key's ``total_<count>``.
    """
    part = [q(k) for k in keys]
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(*part).agg(F.percentile_approx(q(x), cuts, 10_000).alias("_all"),
                                         F.count(F.lit(1)).alias("_nd"),
                                         *[F.sum(c).alias(f"total_{c}") for c in counts])
    nb = F.least(F.lit(buckets), F.ceil(F.col("_nd") / F.lit(bucket_rows)).cast("int"))
    thinned = F.filter("_all", lambda b, i: F.floor((i + 1) * nb / buckets) > F.floor(i * nb / buckets))
    bounds = bounds.withColumn("_bounds", F.when(nb > 1, thinned).otherwise(F.array().cast("array<double>"))) \
        .drop("_all", "_nd")
    placed = distinct.join(bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < q(x)))).drop("_bounds")
    totals = placed.groupBy(*part, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in counts])
    ordered = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*part, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(ordered), F.lit(0)).alias(f"_b_{c}")
                                               for c in counts])
    inside = Window.partitionBy(*part, "_bucket").orderBy(q(x)).rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    out = placed.join(totals, keys + ["_bucket"])
    for c in counts:
        out = out.withColumn(f"cum_{c}", F.col(f"_b_{c}") + F.sum(c).over(inside))
    return out.drop("_bucket", *[f"_b_{c}" for c in counts])


def quantile_table(df: DataFrame, keys: list[str], value_col: str, levels: list[float],
                   out_col: str = "quantiles", count_col: str = "n", buckets: int = 256,
                   bucket_rows: int = 1_000_000) -> DataFrame:
    """Per key: the non-null count and an array of quantiles at ``levels``."""
    part = [q(k) for k in keys]
    vals = df.select(*part, q(value_col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    distinct = vals.groupBy(*part, "_x").agg(F.count(F.lit(1)).alias("_c"))
    cum = (running_counts(distinct, keys, "_x", ["_c"], buckets, bucket_rows).withColumnRenamed("total__c", "_n")
           .withColumn("_hi", F.col("cum__c")).withColumn("_lo", F.col("_hi") - F.col("_c")))
    needed = []
    for lv in levels:
        _, lo = _positions(F.col("_n"), lv)
        needed += [lo, F.least(lo + 1, F.col("_n") - 1)]
    needed.append(F.col("_n") - 1)
    ranks = F.array(*needed)
    held = F.filter(ranks, lambda r: (r >= F.col("_lo")) & (r < F.col("_hi")))
    hits = (cum.withColumn("_held", held).filter(F.size("_held") > 0)
            .select(*part, "_n", F.explode(F.array_distinct("_held")).alias("_r"), "_x"))
    picked = hits.groupBy(*part).agg(F.first("_n").alias("_n"),
                                     F.map_from_entries(F.collect_list(F.struct("_r", "_x"))).alias("_m"))
    values = []
    for lv in levels:
        pos, lo = _positions(F.col("_n"), lv)
        g = pos - lo.cast("double")
        a = F.col("_m")[lo]
        b = F.col("_m")[F.least(lo + 1, F.col("_n") - 1)]
        interp = F.when(g >= 0.5, b - (b - a) * (F.lit(1.0) - g)).otherwise(a + (b - a) * g)
        top = F.col("_m")[F.col("_n") - 1]
        values.append(F.when(pos >= (F.col("_n") - 1).cast("double"), top).otherwise(interp))
    return picked.select(*part, F.col("_n").alias(count_col), F.array(*values).alias(out_col))
