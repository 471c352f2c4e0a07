"""Feature-table jobs against DuckDB statements, plus worked examples."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from tideline.plans import features
from tideline.plans import features_sql as sql

CASES = [
    (features.exogenous_scaling_params, sql.SCALING_PARAMS_SQL, ["portfolio_code", "feature"]),
    (features.build_feature_table, sql.BUILD_FEATURE_TABLE_SQL, ["portfolio_code", "date"]),
    (features.split_assignment, sql.SPLIT_ASSIGNMENT_SQL, ["portfolio_code", "date"]),
    (features.expanding_fold_rows, sql.EXPANDING_FOLDS_SQL, ["portfolio_code", "fold", "date"]),
    (features.research_flow_features, sql.RESEARCH_FEATURES_SQL, ["portfolio_code", "date"]),
    (features.fill_usd_rate_forward, sql.FILL_USD_SQL, ["portfolio_code", "date"]),
    (features.moving_average_baseline_report, sql.MOVING_AVERAGE_REPORT_SQL, ["portfolio_code"]),
    (features.moving_average_backtest_blocks, sql.BACKTEST_BLOCKS_SQL, ["portfolio_code", "block"]),
]


@pytest.mark.parametrize("job,stmt,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, stmt, keys):
    data_dir = request.getfixturevalue(which)
    n = assert_matches(job(spark, data_dir), duck(data_dir), stmt, keys)
    assert n > 0


def test_worked_window_examples(spark):
    from pyspark.sql import functions as F
    from tideline.operators.features import rolling_columns, scaling_params, apply_scaling
    df = spark.createDataFrame([("k", i, float(v)) for i, v in enumerate([1, 2, 4, 8, 16])], "k string, t int, y double")
    full = df.select("t", *rolling_columns(["k"], "t", "y", [3], "m", "s")).orderBy("t").collect()
    assert [r["m"] for r in full][:3] == [None] * 3
    assert full[3]["m"] == pytest.approx(2.333333, abs=1e-6) and full[4]["s"] == pytest.approx(3.055050, abs=1e-6)
    part = df.select("t", *rolling_columns(["k"], "t", "y", [3], "m", None, complete=False)).orderBy("t").collect()
    assert [r["m"] for r in part][1:] == pytest.approx([1, 1.5, 2.333333, 4.666667], abs=1e-6)
    x = spark.createDataFrame([("k", 1.0, 0.0), ("k", 2.0, 1.0), ("k", 3.0, 0.0)], "k string, a double, b double")
    out = apply_scaling(x, scaling_params(x, ["k"], ["a", "b"]), ["k"], ["a", "b"]).collect()
    assert [r["a"] for r in out] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert [r["b"] for r in out] == [0.0, 1.0, 0.0]


def test_asof_and_forward_fill_examples(spark):
    import datetime as dt
    from tideline.operators.joins import asof_join, forward_fill
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    left = spark.createDataFrame([("g", x) for x in d], "g string, day date")
    right = spark.createDataFrame([("g", d[1], 10.0), ("g", d[3], None)], "g string, rday date, v double")
    got = [r["m_v"] for r in asof_join(left, right, ["g"], "day", "rday", ["v"], prefix="m_").orderBy("day").collect()]
    assert got == [None, 10.0, 10.0, None, None]
    joined = left.join(right.withColumnRenamed("rday", "day"), ["g", "day"], "left")
    filled = [r["v"] for r in forward_fill(joined, ["g"], "day", ["v"]).orderBy("day").collect()]
    assert filled == [None, 10.0, 10.0, 10.0, 10.0]


def test_split_sizes(spark):
    from tideline.operators.splits import expanding_folds, holdout_split, three_way_split
    rows = spark.createDataFrame([("p", i) for i in range(103)], "k string, t int")
    hs = {r["split"]: r["count"] for r in holdout_split(rows, ["k"], ["t"], 0.2).groupBy("split").count().collect()}
    assert hs == {"train": 82, "validation": 21}
    ts = {r["split"]: r["count"] for r in three_way_split(rows, ["k"], ["t"]).groupBy("split").count().collect()}
    assert ts == {"train": 63, "validation": 20, "test": 20}
    twenty = spark.createDataFrame([("p", i) for i in range(20)], "k string, t int")
    folds = expanding_folds(twenty, ["k"], ["t"], 3).groupBy("fold", "role").count().collect()
    got = {(r["fold"], r["role"]): r["count"] for r in folds}
    assert [got[(i, "train")] for i in range(3)] == [5, 10, 15] and all(got[(i, "test")] == 5 for i in range(3))


def test_tail_align_labels(spark):
    from tideline.operators.joins import tail_align_labels
    feats = spark.createDataFrame([("p", i) for i in range(3)], "k string, i int")
    src = spark.createDataFrame([("p", t, float(t)) for t in range(5)], "k string, t int, y double")
    got = sorted((r["i"], r["y"]) for r in tail_align_labels(feats, src, ["k"], "i", "t", ["y"]).collect())
    assert got == [(0, 2.0), (1, 3.0), (2, 4.0)]
    with pytest.raises(ValueError):
        short = spark.createDataFrame([("p", 0, 1.0)], "k string, t int, y double")
        tail_align_labels(feats, short, ["k"], "i", "t", ["y"])
