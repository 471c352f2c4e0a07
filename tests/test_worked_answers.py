"""Worked answers for the metric, profit, summary and backtest formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tideline.operators.evaluation import backtest_blocks
from tideline.plans.forecast_log import summary_stats


def test_prediction_summary(spark):
    df = spark.createDataFrame([("s", float(v)) for v in (1, 2, 3, 4, 100)], "k string, x double")
    r = summary_stats(df, ["k"], "x").first()
    assert r["n"] == 5 and r["mean"] == 22 and r["median"] == 3
    assert r["std"] == pytest.approx(43.617657, abs=1e-6) and r["outlier_share"] == pytest.approx(0.2)
    single = summary_stats(spark.createDataFrame([("s", 5.0)], "k string, x double"), ["k"], "x").first()
    assert single["std"] == 0.0 and single["outlier_share"] == 0.0


@pytest.mark.parametrize("n,sizes", [(40, [13, 13, 14]), (25, [10, 10]), (9, [])])
def test_backtest_block_sizes(spark, n, sizes):
    df = spark.createDataFrame([("s", i, float(i), float(i) + 1) for i in range(n)], "k string, t int, actual double, prediction double")
    out = backtest_blocks(df, ["k"], "t").orderBy("block").collect()
    assert [r["rows"] for r in out] == sizes
    assert all(r["mae"] == pytest.approx(1.0) for r in out)
