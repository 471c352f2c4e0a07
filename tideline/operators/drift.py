"""Distribution drift between a baseline and a current sample, per key.

Inputs are long tables ``(keys..., side, x)`` with side ``baseline`` or
``current``; one pass handles every series (and every column, when the column
name is one of the keys).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tideline.operators.cleaning import q
from tideline.operators.quantiles import even_levels, quantile_table, running_counts

BASELINE, CURRENT = "baseline", "current"
# Added to both shares inside the logarithm of the stability index.
PSI_EPS = 1e-6
# Sample sizes up to which the two-sample KS p-value is computed exactly.
KS_EXACT_MAX = 10_000


def psi_edges(values: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Bin edges per key: distinct baseline quantiles at ``0, 1/bins, ..., 1``.

    With fewer than 3 distinct quantiles the edges are ``bins + 1`` equal
    steps over the range of both sides.  Also returns both side counts and
    whether that range is a single point.
    """
    base = values.filter(F.col("side") == BASELINE)
    quant = quantile_table(base, keys, "x", even_levels(bins), "_q", "_nq")
    stats = values.groupBy(*[q(k) for k in keys]).agg(
        F.count_if(F.col("side") == BASELINE).alias("baseline_n"),
        F.count_if(F.col("side") == CURRENT).alias("current_n"),
        F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    j = stats.join(quant, keys, "left")
    distinct = F.array_distinct(F.col("_q"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    uniform = F.transform(F.sequence(F.lit(0), F.lit(bins)),
                          lambda i: F.when(i == bins, F.col("_hi")).otherwise(i.cast("double") * step + F.col("_lo")))
    edges = F.when(F.size(distinct) >= 3, distinct).otherwise(uniform)
    return j.select(*keys, "baseline_n", "current_n", edges.alias("edges"),
                    ((F.size(distinct) < 3) & (F.col("_lo") == F.col("_hi"))).alias("_point"))


def bin_index(x, edges):
    """0-based bin of ``x`` in ``[e_i, e_i+1)`` bins (last closed), null outside."""
    idx = F.size(F.filter(edges, lambda e: e <= x))
    k = F.size(edges) - 1
    inside = (x >= F.element_at(edges, 1)) & (x <= F.element_at(edges, -1))
    return F.when(inside, F.least(idx, k) - 1)


def psi(values: DataFrame, keys: list[str], bins: int = 10) -> DataFrame:
    """Population stability index of current against baseline values per key.

    Null when either side has fewer than 2 values, 0 when the fallback range
    is a point.  Values outside the edges are dropped; ``n_dropped`` counts the
    current ones.  The per-key edge table is joined back to the values (one
    small row per key), bins are counted with a grouped aggregate, and the at
    most ``bins + 1`` counts of a key are folded into the index with array
    functions, every bin of the grid included so empty bins contribute too.
    """
    edges = psi_edges(values, keys, bins)
    valid = edges.filter((F.col("baseline_n") >= 2) & (F.col("current_n") >= 2) & ~F.col("_point"))
    binned = (values.join(valid.select(*keys, "edges"), keys)
              .withColumn("bin", bin_index(F.col("x"), F.col("edges"))))
    counts = binned.groupBy(*[q(k) for k in keys], "bin").agg(
        F.count_if(F.col("side") == BASELINE).alias("b"), F.count_if(F.col("side") == CURRENT).alias("c"))
    cells = counts.groupBy(*[q(k) for k in keys]).agg(F.collect_list(F.struct("bin", "b", "c")).alias("_cells"))
    out = edges.join(cells, keys, "left")
    inside = F.filter("_cells", lambda x: x["bin"].isNotNull())
    tb = F.aggregate(inside, F.lit(0).cast("long"), lambda a, x: a + x["b"])
    tc = F.aggregate(inside, F.lit(0).cast("long"), lambda a, x: a + x["c"])
    dropped = F.aggregate(F.filter("_cells", lambda x: x["bin"].isNull()), F.lit(0).cast("long"),
                          lambda a, x: a + x["c"])

    def share(i, field, total):
        hit = F.aggregate(F.filter(inside, lambda x: x["bin"] == i), F.lit(0).cast("long"), lambda a, x: a + x[field])
        return hit / F.greatest(total, F.lit(1))

    grid = F.sequence(F.lit(0), F.size("edges") - 2)
    terms = F.transform(grid, lambda i: F.struct(share(i, "b", tb).alias("bs"), share(i, "c", tc).alias("cs")))
    index = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + (t["cs"] - t["bs"])
                        * F.log((t["cs"] + PSI_EPS) / (t["bs"] + PSI_EPS)))
    enough = (F.col("baseline_n") >= 2) & (F.col("current_n") >= 2)
    value = F.when(~enough, F.lit(None).cast("double")).when(F.col("_point"), F.lit(0.0)).otherwise(index)
    return out.select(*keys, value.alias("psi"),
                      F.when(enough & ~F.col("_point"), F.coalesce(dropped, F.lit(0))).otherwise(F.lit(0))
                      .cast("bigint").alias("n_dropped"),
                      "baseline_n", "current_n")


def drift_status(psi_col, warning: float = 0.1, critical: float = 0.25):
    """``critical`` at or above ``critical``, ``warning`` at or above ``warning``, else ``ok``."""
    return (F.when(psi_col >= critical, "critical").when(psi_col >= warning, "warning").otherwise("ok"))


def ks_statistic(values: DataFrame, keys: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov gap per key, exactly.

    Values are first counted per (key, value), so ties collapse; bucketed
    running sums over the distinct values (no whole key in one task) give both
    empirical distribution functions.  The
    gap is kept as the integer ``gap_units = max |C_b * m - C_c * n|`` (n, m
    the side sizes), so ``d = gap_units / (n * m)`` has no rounding in it.
    """
    per_value = values.groupBy(*[q(k) for k in keys], "x").agg(
        F.count_if(F.col("side") == BASELINE).alias("nb"), F.count_if(F.col("side") == CURRENT).alias("nc"))
    run = (running_counts(per_value, keys, "x", ["nb", "nc"]).withColumnRenamed("total_nb", "n")
           .withColumnRenamed("total_nc", "m"))
    gap = F.abs(F.col("cum_nb") * F.col("m") - F.col("cum_nc") * F.col("n"))
    return run.groupBy(*keys).agg(F.max(gap).alias("gap_units"), F.first("n").alias("baseline_n"),
                                  F.first("m").alias("current_n"))


def _exact_ks_pvalue(n: int, m: int, k: int) -> float:
    """P(max |i*m - j*n| >= k) for a uniformly random lattice path to (n, m).

    Probability mass moves one step at a time (a step is a baseline value with
    probability proportional to the baseline values left); mass reaching a
    point at or beyond the gap is absorbed and summed.
    """
    if k <= 0:
        return 1.0
    i = np.arange(n + 1)
    mass = np.zeros(n + 1)
    mass[0] = 1.0
    hit = 0.0
    for s in range(1, n + m + 1):
        left = n + m - (s - 1)
        prev_i = i[: n + 1]
        j_prev = (s - 1) - prev_i
        ok = (j_prev >= 0) & (j_prev <= m)
        p_base = np.where(ok, (n - prev_i) / left, 0.0)
        new = np.zeros(n + 1)
        new[1:] += (mass * p_base)[:-1]
        new += mass * np.where(ok, 1.0 - p_base, 0.0)
        j = s - i
        valid = (j >= 0) & (j <= m)
        new[~valid] = 0.0
        outside = valid & (np.abs(i * m - j * n) >= k)
        hit += new[outside].sum()
        new[outside] = 0.0
        mass = new
    return float(min(1.0, max(0.0, hit)))


def _kolmogorov_sf(lam: float) -> float:
    """Survival function of the Kolmogorov distribution."""
    if lam <= 0:
        return 1.0
    total = 0.0
    for j in range(1, 101):
        term = 2.0 * (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam)
        total += term
        if abs(term) < 1e-16:
            break
    return float(min(1.0, max(0.0, total)))


def ks_pvalue(n: int, m: int, gap_units: int) -> float:
    """Two-sided p-value: exact up to ``KS_EXACT_MAX`` values a side, else asymptotic."""
    if n <= 0 or m <= 0:
        return float("nan")
    if n <= KS_EXACT_MAX and m <= KS_EXACT_MAX:
        return _exact_ks_pvalue(int(n), int(m), int(gap_units))
    d = gap_units / (n * m)
    return _kolmogorov_sf(math.sqrt(n * m / (n + m)) * d)


@pandas_udf(T.DoubleType())
def ks_pvalue_udf(n: pd.Series, m: pd.Series, gap: pd.Series) -> pd.Series:
    """Vectorised wrapper: one call per batch of keys (three integers per key)."""
    return pd.Series([ks_pvalue(int(a), int(b), int(c)) for a, b, c in zip(n, m, gap)], dtype="float64")


def ks_test(values: DataFrame, keys: list[str], min_size: int = 2) -> DataFrame:
    """``d`` and two-sided ``p_value`` per key with at least ``min_size`` values a side."""
    stat = ks_statistic(values, keys).filter((F.col("baseline_n") >= min_size) & (F.col("current_n") >= min_size))
    d = F.col("gap_units").cast("double") / (F.col("baseline_n").cast("double") * F.col("current_n").cast("double"))
    return stat.select(*keys, d.alias("d"), ks_pvalue_udf("baseline_n", "current_n", "gap_units").alias("p_value"),
                       F.col("baseline_n").cast("bigint"), F.col("current_n").cast("bigint"))


def category_shares(values: DataFrame, keys: list[str], warn_delta: float = 0.2) -> DataFrame:
    """Share of each category on each side, its absolute change and a per-group warning.

    ``values`` is ``(keys..., side, value)``; a null value is a category of its
    own.  Side totals come from the same counts, so one shuffle builds them.
    """
    counts = values.groupBy(*[q(k) for k in keys], "value").agg(
        F.count_if(F.col("side") == BASELINE).alias("b"), F.count_if(F.col("side") == CURRENT).alias("c"))
    group = Window.partitionBy(*[q(k) for k in keys])
    shares = (counts.withColumn("tb", F.sum("b").over(group)).withColumn("tc", F.sum("c").over(group))
              .withColumn("base_share", F.when(F.col("tb") > 0, F.col("b") / F.col("tb")).otherwise(F.lit(0.0)))
              .withColumn("cur_share", F.when(F.col("tc") > 0, F.col("c") / F.col("tc")).otherwise(F.lit(0.0)))
              .withColumn("delta", F.abs(F.col("cur_share") - F.col("base_share"))))
    return shares.withColumn("column_warning", F.max("delta").over(group) >= warn_delta).select(
        *keys, "value", "base_share", "cur_share", "delta", "column_warning")
