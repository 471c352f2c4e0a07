"""Laws: results do not depend on row order or partitioning, corrections touch only their day,
features at a day ignore values on or after it, and a panel equals its series run one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from tideline.operators.features import lag_columns, rolling_columns
from tideline.plans.positions import clean_positions, read_positions
from tideline.sources.tables import load


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_features_at_a_day_ignore_that_day_and_later(spark):
    rows = [("s", i, float(i * i % 17)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, t int, y double")
    feats = lag_columns(["k"], "t", "y", (1, 2, 7), "lag_{k}") + rolling_columns(["k"], "t", "y", (3, 7, 30), "m{w}", "s{w}")
    base = {r["t"]: r for r in df.select("t", *feats).collect()}
    changed = df.withColumn("y", F.when(F.col("t") >= 40, F.col("y") * 100 + 1).otherwise(F.col("y")))
    after = {r["t"]: r for r in changed.select("t", *feats).collect()}
    assert all(base[t] == after[t] for t in range(41))


def test_panel_equals_series_one_by_one(spark, small_dir):
    raw = read_positions(spark, small_dir, file_order=True)
    whole = _rows(clean_positions(raw)[0])
    keys = [r[0] for r in raw.select("portfolio_code").distinct().collect()]
    parts = []
    for k in keys:
        parts += _rows(clean_positions(raw.filter(F.col("portfolio_code") == k))[0])
    assert sorted(parts) == whole
