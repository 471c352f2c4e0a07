"""Selection jobs: correlations against DuckDB, pruning rule, MI against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_matches, duck
from tideline.plans import selection, selection_sql


@pytest.mark.parametrize("job,stmt,keys", [
    (selection.feature_target_correlation, selection_sql.TARGET_CORRELATION_SQL, ["portfolio_code", "feature"]),
    (selection.feature_correlation_pairs, selection_sql.CORRELATION_PAIRS_SQL, ["portfolio_code", "feature_a", "feature_b"]),
], ids=["target", "pairs"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_correlations_match_sql(spark, request, which, job, stmt, keys):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(job(spark, data_dir), duck(data_dir), stmt, keys, rel=1e-6) > 0


def test_selection_report_shape(spark, small_dir):
    rep = selection.select_features_job(spark, small_dir).collect()
    assert rep
    for r in rep:
        assert r["kept"] == (r["drop_reason"] is None)
        assert 0.0 <= r["score"] <= 1.0
        if r["drop_reason"] == "constant":
            assert r["n_distinct"] <= 1


def test_feature_limit_uses_both_scores_and_spares_protected(spark):
    rng = np.random.default_rng(5)
    balance, noise, other = rng.normal(size=(3, 100))
    rows = [("p", day, float(b + 0.5 * n), float(n), float(o), float(b) if day else None)
            for day, (b, n, o) in enumerate(zip(balance, noise, other))]
    table = spark.createDataFrame(rows, "portfolio_code string, day int, near double, noise double, other double, balance double") \
        .selectExpr("portfolio_code", "date_add(date'2024-01-01', day) as date", "near", "noise", "other", "balance")
    information = spark.createDataFrame([("p", "near", 1.0), ("p", "noise", 0.0), ("p", "other", 0.5)],
                                        "portfolio_code string, feature string, mi double")
    report = selection.selection_report(table, ["other"], information=information, max_features=1).collect()
    assert {r["feature"]: r["drop_reason"] for r in report} == {"near": None, "noise": "low_score", "other": None}
    assert {r["feature"]: r["score"] for r in report}["near"] == 1.0


def test_written_selection_sets_unknown_balances_apart(spark, odd_dir, tmp_path):
    report = selection.run_select_features_job(spark, odd_dir, str(tmp_path))
    selected, apart = (spark.read.parquet(str(tmp_path / f"{name}.parquet")) for name in ("selected", "set_apart"))
    kept = {r["feature"] for r in report.filter("kept").collect()}
    assert set(selected.columns) == kept | {"portfolio_code", "date", "balance"}
    assert selected.filter("balance is null").count() == 0 and apart.filter("balance is not null").count() == 0
    assert selected.count() + apart.count() == selection.build_feature_table(spark, odd_dir).count()
