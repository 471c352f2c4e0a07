"""Detector jobs against recursive DuckDB statements, and the recursions on worked examples."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_matches, duck
from tideline.plans import detectors, detectors_sql

CASES = [
    (detectors.shiryaev_roberts_balance, detectors_sql.SHIRYAEV_ROBERTS_SQL, ["portfolio_code", "date"]),
    (detectors.cusum_balance, detectors_sql.CUSUM_SQL, ["portfolio_code", "date"]),
    (detectors.ew_moments_predictions, detectors_sql.EW_MOMENTS_SQL, ["prediction_id"]),
]


@pytest.mark.parametrize("job,stmt,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, stmt, keys):
    data_dir = request.getfixturevalue(which)
    assert assert_matches(job(spark, data_dir), duck(data_dir), stmt, keys, rel=1e-5) > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_change_point_reports_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    assert assert_matches(detectors.change_point_report_predictions(spark, data_dir), con,
                          detectors_sql.CHANGE_POINT_PREDICTIONS_SQL, ["series_code"]) > 0
    assert assert_matches(detectors.ledger_flow_change_points(spark, data_dir), con,
                          detectors_sql.LEDGER_CHANGE_POINTS_SQL, ["series_code"]) > 0
