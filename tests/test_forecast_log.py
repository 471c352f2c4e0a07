"""Forecast-log jobs against DuckDB statements, and the drift kernels on known answers."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from tideline.operators import drift
from tideline.plans import forecast_log as fl
from tideline.plans import forecast_log_sql as sql

CASES = [
    (fl.upsert_actuals_into_log, sql.UPSERT_ACTUALS_SQL, ["prediction_id"]),
    (fl.forecast_log_accuracy, sql.ACCURACY_SQL, ["series_code", "model_version"]),
    (fl.forecast_log_profit, sql.PROFIT_SQL, ["series_code", "day"]),
    (fl.mae_degradation_ratio, sql.MAE_DEGRADATION_SQL, ["series_code"]),
    (fl.promotion_by_series, sql.PROMOTION_SQL, ["series_code"]),
    (fl.prediction_psi, sql.PSI_SQL, ["series_code"]),
    (fl.prediction_summary_daily, sql.SUMMARY_DAILY_SQL, ["series_code", "log_date"]),
    (fl.log_categorical_drift, sql.CATEGORICAL_DRIFT_SQL, ["series_code", "column", "value"]),
    (fl.log_monitoring_date, sql.MONITORING_DATE_SQL, ["prediction_id"]),
    (fl.read_log_days, sql.READ_LOG_DAYS_SQL, None),
    (fl.validate_logged_features, sql.VALIDATE_FEATURES_SQL, ["prediction_id"]),
]


@pytest.mark.parametrize("job,stmt,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, stmt, keys):
    data_dir = request.getfixturevalue(which)
    n = assert_matches(job(spark, data_dir), duck(data_dir), stmt, keys)
    assert n > 0


def _values(spark, base, cur):
    rows = [("s", "baseline", float(x)) for x in base] + [("s", "current", float(x)) for x in cur]
    return spark.createDataFrame(rows, "k string, side string, x double")


def test_psi_known_answers(spark):
    out = drift.psi(_values(spark, range(1, 101), range(201, 301)), ["k"], 10).first()
    assert out["psi"] == pytest.approx(11.512935, abs=1e-6)
    assert out["n_dropped"] == 100
    two = drift.psi(_values(spark, [1, 2, 3, 4], [1, 1, 2, 3]), ["k"], 2).first()
    assert two["psi"] == pytest.approx(0.274652, abs=1e-6)
    shifted = drift.psi(_values(spark, [1, 2, 3, 4], [1, 1, 2, 3, 99]), ["k"], 2).first()
    assert shifted["psi"] == pytest.approx(0.274652, abs=1e-6)
    point = drift.psi(_values(spark, [5, 5], [5, 5, 5]), ["k"], 10).first()
    assert point["psi"] == 0.0
    short = drift.psi(_values(spark, [5], [5, 6]), ["k"], 10).first()
    assert short["psi"] is None


def _brute_pvalue(a, b):
    """P(D >= d_observed) by enumerating every split of the pooled sample."""
    pooled = sorted(a + b)
    n, m = len(a), len(b)

    def gap(xs, ys):
        return max(abs(sum(v <= t for v in xs) / n - sum(v <= t for v in ys) / m) for t in pooled)

    d0 = gap(a, b)
    hits = total = 0
    for idx in itertools.combinations(range(n + m), n):
        xs = [pooled[i] for i in idx]
        ys = [pooled[i] for i in range(n + m) if i not in idx]
        total += 1
        hits += gap(xs, ys) >= d0 - 1e-12
    return d0, hits / total


@pytest.mark.parametrize("a,b", [([1, 2, 3, 4], [3, 4, 5, 6]), ([1, 5, 9], [2, 3, 4, 10, 11]),
                                 ([0.5, 1.5, 2.5, 8.0, 9.0], [3.0, 4.0, 5.0])])
def test_ks_matches_brute_force(spark, a, b):
    out = drift.ks_test(_values(spark, a, b), ["k"]).first()
    d0, p0 = _brute_pvalue([float(x) for x in a], [float(x) for x in b])
    assert out["d"] == pytest.approx(d0, abs=1e-12)
    assert out["p_value"] == pytest.approx(p0, abs=1e-9)


def test_ks_gap_example(spark):
    out = drift.ks_test(_values(spark, [1, 2, 3, 4], [3, 4, 5, 6]), ["k"]).first()
    assert out["d"] == 0.5


def test_read_log_days_prunes_partitions(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/forecast_log.parquet")
    log.write.partitionBy("log_date").parquet(str(tmp_path / "log"))
    df = fl.read_log_range(spark, str(tmp_path / "log"), "2024-10-01", "2024-10-07")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    want = log.filter(F.col("log_date").between("2024-10-01", "2024-10-07")).count()
    assert df.count() == want


def test_quantiles_match_numpy_with_ties_and_buckets(spark):
    import numpy as np
    from tideline.operators.quantiles import even_levels, quantile_table
    rng = np.random.default_rng(4)
    vals = {"a": np.round(rng.normal(size=1000), 1), "b": np.array([5.0]), "c": np.array([2.0, 2.0, 2.0, 7.0])}
    rows = [(k, float(v)) for k, arr in vals.items() for v in arr]
    df = spark.createDataFrame(rows, "k string, x double")
    levels = even_levels(10) + [0.25, 0.75]
    got = {r["k"]: (r["n"], r["q"]) for r in quantile_table(df, ["k"], "x", levels, "q", "n", buckets=8, bucket_rows=10).collect()}
    for k, arr in vals.items():
        n, q = got[k]
        assert n == len(arr)
        assert q == pytest.approx(list(np.quantile(arr, levels)), abs=1e-12)


def test_summary_approx_within_rank_tolerance(spark, mid_dir):
    import numpy as np
    out = {r["series_code"]: r for r in fl.prediction_summary_approx(spark, mid_dir).collect()}
    vals = fl.unique_log(spark, mid_dir).filter("prediction IS NOT NULL").select("series_code", "prediction").toPandas()
    for key, grp in vals.groupby("series_code"):
        x = np.sort(grp["prediction"].to_numpy())
        n = len(x)
        r = out[key]
        assert r["n"] == n and r["mean"] == pytest.approx(x.mean())
        for level, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.flatnonzero(x == r[name])
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - level * n)) <= 0.001 * n + 1
        iqr = r["q3"] - r["q1"]
        share = 0.0 if iqr == 0 else np.mean((x < r["q1"] - 1.5 * iqr) | (x > r["q3"] + 1.5 * iqr))
        assert r["outlier_share"] == pytest.approx(share)


def test_ks_exact_and_asymptotic_agree_for_large_samples():
    import math
    n = m = 1500
    for k_units in (n * m // 20, n * m // 30):
        exact = drift._exact_ks_pvalue(n, m, k_units)
        d = k_units / (n * m)
        asym = drift._kolmogorov_sf(math.sqrt(n * m / (n + m)) * d)
        assert abs(exact - asym) < 0.02
    assert drift.ks_pvalue(20_000, 20_000, 0) == 1.0
    assert 0.0 <= drift.ks_pvalue(20_000, 15_000, 20_000 * 15_000 // 50) <= 1.0
