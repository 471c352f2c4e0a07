"""Feature engineering over ordered series: lags, rolling statistics,
calendar parts, seasonal terms and per-series standardisation.

All window features of one series share a single window specification, so
Spark sorts each series once for all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.cleaning import q

DEFAULT_LAGS = (1, 2, 7)
DEFAULT_WINDOWS = (3, 7, 30)


def _window(keys: list[str], order: str):
    return Window.partitionBy(*[q(k) for k in keys]).orderBy(q(order))


def lag_columns(keys: list[str], order: str, col: str, lags, name: str) -> list:
    """``name.format(k=k)``: the value ``k`` rows earlier in the series."""
    w = _window(keys, order)
    return [F.lag(q(col), k).over(w).alias(name.format(k=k)) for k in lags]


def rolling_columns(keys: list[str], order: str, col: str, windows, mean_name: str | None,
                    std_name: str | None, complete: bool = True) -> list:
    """Mean and sample deviation over the ``w`` previous rows (the current row excluded).

    With ``complete`` the value is null unless all ``w`` previous values exist
    and are non-null; otherwise one non-null value is enough for the mean.
    """
    out = []
    for w in windows:
        frame = _window(keys, order).rowsBetween(-w, -1)
        present = F.count(q(col)).over(frame)
        ok = present == w if complete else present >= 1
        if mean_name:
            out.append(F.when(ok, F.avg(q(col)).over(frame)).alias(mean_name.format(w=w)))
        if std_name:
            out.append(F.when(ok, F.stddev_samp(q(col)).over(frame)).alias(std_name.format(w=w)))
    return out


def target_window_features(df: DataFrame, keys: list[str], order: str, target: str,
                           lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS, lag_name: str = "target_lag_{k}",
                           mean_name: str = "target_rolling_mean_{w}",
                           std_name: str = "target_rolling_std_{w}") -> DataFrame:
    """Row lags and trailing rolling mean and deviation of the target."""
    cols = lag_columns(keys, order, target, lags, lag_name)
    for w in windows:
        cols += rolling_columns(keys, order, target, [w], mean_name, std_name)
    return df.select("*", *cols)


def calendar_columns(date_col: str) -> list:
    """Day of week (Monday 0), day of month, month, quarter, month start and end flags."""
    d = q(date_col)
    return [F.weekday(d).alias("day_of_week"), F.dayofmonth(d).alias("day_of_month"),
            F.month(d).alias("month"), F.quarter(d).alias("quarter"),
            (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
            (d == F.last_day(d)).cast("int").alias("is_month_end")]


def seasonal_columns(date_col: str) -> list:
    """Sine and cosine of the weekday (period 7) and month (period 12)."""
    d = q(date_col)
    dow, month = F.weekday(d).cast("double"), F.month(d).cast("double")
    two_pi = 2.0 * math.pi
    return [F.sin(dow * two_pi / 7).alias("day_of_week_sin"), F.cos(dow * two_pi / 7).alias("day_of_week_cos"),
            F.sin(month * two_pi / 12).alias("month_sin"), F.cos(month * two_pi / 12).alias("month_cos")]


def weekday_dummies(date_col: str, prefix: str = "dow_") -> list:
    """Seven 0/1 weekday columns, Monday first; no level is dropped."""
    d = F.weekday(q(date_col))
    return [(d == i).cast("int").alias(f"{prefix}{i}") for i in range(7)]


def scaling_params(df: DataFrame, keys: list[str], columns: list[str], min_distinct: int = 3) -> DataFrame:
    """Per (keys, feature): distinct non-null count, whether it is scaled, mean and
    population deviation over non-null values.

    A column is scaled when it has at least ``min_distinct`` distinct values.
    The values are unpivoted once (``stack``-style explode) and aggregated per
    (keys, feature); the exact distinct count is a two-phase aggregate.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), q(c).cast("double").alias("x"))
                                for c in columns]))
    long = df.select(*[q(k) for k in keys], pairs.alias("p")).select(*keys, "p.feature", "p.x")
    out = long.groupBy(*keys, "feature").agg(
        F.count_distinct("x").alias("n_distinct"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return out.select(*keys, "feature", "n_distinct", (F.col("n_distinct") >= min_distinct).alias("scaled"),
                      "mean", "std")


def apply_scaling(df: DataFrame, params: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``(x - mean) / std`` for scaled columns, others unchanged; all as DOUBLE.

    The parameter table is pivoted to one row per key (two numbers per column)
    and joined on the keys; it is as small as the number of series.
    """
    wide = params.groupBy(*keys).agg(*[
        x for c in columns for x in (
            F.max(F.when((F.col("feature") == c) & F.col("scaled"), F.col("mean"))).alias(f"_m_{c}"),
            F.max(F.when((F.col("feature") == c) & F.col("scaled"), F.col("std"))).alias(f"_s_{c}"))])
    joined = df.join(wide, keys, "left")
    out = []
    for c in df.columns:
        if c in columns:
            x = q(c).cast("double")
            m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
            out.append(F.when(m.isNull(), x).otherwise(F.try_divide(x - m, s)).alias(c))
        else:
            out.append(q(c))
    return joined.select(*out)
