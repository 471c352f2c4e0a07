"""Model releases: promotion against its SQL, and both release streams against plain results after a restart with late rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from tideline.operators.pipeline import FeatureSettings
from tideline.plans import releases
from tideline.plans.reference_data import tax_event_dates
from tideline.streaming import forecast, release_log

RELEASE = "model_version string, model_name string, released_at timestamp, intercept double, weights array<struct<feature string, weight double>>"


def _release(version, month, weights, intercept=1.0):
    return (version, "m", dt.datetime(2024, month, 1), intercept, weights)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_promotion_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = releases.promote_best_release(spark, data_dir)
    assert assert_matches(got, duck(data_dir), releases.PROMOTE_RELEASES_SQL, ["model_version"]) == 7


def test_promotion_walks_through_releases_in_order(spark):
    stored = spark.createDataFrame([_release(v, m, []) for v, m in (("9", 1), ("10", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5))], RELEASE)
    columns = "model_version string, mae double, rows long, rmse double, mape double, r2 double, profit double"
    errors = spark.createDataFrame([(v, e, 1, e, e, e, e) for v, e in (("9", 5.0), ("10", 6.0), ("b", 5.5), ("c", 5.0), ("e", 7.0))], columns)
    got = {r.model_version: (r.promoted, r.is_production) for r in releases.promoted(stored, errors).collect()}
    # Equal times go by version as text, so "10" comes before "9"; "d" was not usable.
    assert got == {"10": (True, False), "9": (True, False), "b": (False, False), "c": (True, True), "d": (False, False), "e": (False, False)}


def test_promotion_job_stores_production_and_portfolio_errors(spark, small_dir, tmp_path):
    decided = releases.run_promote_best_release(spark, small_dir, str(tmp_path)).collect()
    production = spark.read.parquet(str(tmp_path / "production.parquet")).collect()
    assert [r.model_version for r in production] == [r.model_version for r in decided if r.is_production] and production[0]["weights"]
    errors = spark.read.parquet(str(tmp_path / "portfolio_errors.parquet")).groupBy("model_version").agg(F.sum("rows").alias("n")).collect()
    assert {r.model_version: r.n for r in errors} == {r.model_version: r.rows for r in decided if r.rows}


@pytest.mark.parametrize("feature", ["target_rolling_std_3", "close", "unheard_of"])
def test_forecast_stream_equals_batch_with_late_days_and_a_restart(spark, small_dir, tmp_path, feature):
    rng = random.Random(7)
    table = spark.read.parquet(f"{small_dir}/position_days.parquet")
    template = table.first().asDict()
    day = lambda d: (dt.date(2024, 1, 1) + dt.timedelta(days=d)).isoformat()
    make = lambda p, d: template | {"portfolio_code": p, "position_date": day(d), "balance": rng.choice([None, *[rng.gauss(0, 9) for _ in range(30)]]),
                                    "close": rng.choice([1.0, 2.0, 5.5]), "income": "3.5"}
    rows = [make(p, d) for d in range(0, 90, 2) for p in "ab"] + [make("a", 91) | {"position_date": "2024-02-30"}]
    late = [make(p, d) for d in (1, 33, 34, 80) for p in "ac"]  # new days between old ones, revised days, and a new portfolio
    data_dir, source = str(tmp_path / "data"), str(tmp_path / "source")
    spark.createDataFrame(rows + late, table.schema).coalesce(1).write.parquet(f"{data_dir}/position_days.parquet")
    weights = [("target_lag_1", 0.5), ("target_rolling_mean_7", -1.0), ("day_of_week", 2.0), (feature, 3.0)]
    stored = spark.createDataFrame([_release("1", 1, [("month", 9.0)]), _release("2", 3, weights), _release("3", 4, []), _release("4", 5, [(None, 1.0)])], RELEASE)
    stored.write.parquet(f"{data_dir}/model_releases.parquet")
    spark.read.parquet(f"{small_dir}/tax_events.parquet").write.parquet(f"{data_dir}/tax_events.parquet")
    for part in (rows[:50], rows[50:], late):
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(source)
        forecast.start_forecast_stream(spark, source, table.schema, stored, tax_event_dates(spark, data_dir), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                       FeatureSettings(keys=["portfolio_code"]), "position_date").awaitTermination()
    key = lambda r: (r.portfolio_code, r.date)
    got, want = (sorted(df.collect(), key=key) for df in (forecast.read_forecasts(spark, str(tmp_path / "out")), releases.forecast_positions(spark, data_dir)))
    assert [key(r) for r in got] == [key(r) for r in want] and len(got) == len({(r["portfolio_code"], r["position_date"]) for r in rows + late}) - 1
    assert [(r.model_version, r.errors) for r in got] == [(r.model_version, r.errors) for r in want]
    assert all(a.prediction == b.prediction or math.isclose(a.prediction, b.prediction, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got, want))
    assert any(r.prediction is not None for r in got) == (feature != "unheard_of")
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()] == ["invalid_date"]


def test_requests_are_scored_once_by_the_release_of_their_time(spark, tmp_path):
    schema = "prediction_id string, series_code string, created_at timestamp, features string"
    # Made-up requests for the test; some payloads are damaged on purpose.
    payloads = {"a": '{"x": 2, "y": "3"}', "b": "{'x': 2.5, 'y': null}", "c": '{"x": NaN}', "d": None, "e": "[1]", "f": '{"x": 1, "y'}
    row = lambda name, month: (f"{name}{month}", "s", dt.datetime(2024, month, 15, 23, 30), payloads[name])
    first, second = [row(n, m) for n in "abcde" for m in (1, 3)], [row(n, m) for n in "abf" for m in (3, 5, 7)] + [row("a", 2)]
    old = [_release("1", 2, [("x", 10.0)]), _release("2", 3, [("x", 1.0), ("y", 2.0), ("y", 0.5)]), _release("3", 4, [("x", float("nan"))])]
    new = [*old, _release("4", 6, [("x", -1.0)], 0.0)]
    source, models = str(tmp_path / "source"), str(tmp_path / "models.parquet")
    for part, known in ((first, old), (second, new)):
        os.makedirs(source, exist_ok=True)
        spark.createDataFrame(known, RELEASE).write.mode("overwrite").parquet(models)
        spark.createDataFrame(part * 2, schema).coalesce(1).write.mode("append").parquet(source)
        release_log.start_release_scoring_stream(spark, source, spark.createDataFrame([], schema).schema, models, str(tmp_path / "out"),
                                                 str(tmp_path / "ckpt")).awaitTermination()
    got = release_log.read_scored_requests(spark, str(tmp_path / "out")).collect()
    assert len(got) == len({r[0] for r in first + second})
    found = {r.prediction_id: (r.model_version, r.prediction, r.errors) for r in got}
    assert found["a1"] == (None, None, ["model"]) and found["a2"] == ("1", 21.0, []) and found["a3"] == ("2", 1 + 2 + 7.5, [])
    assert found["b3"] == ("2", None, ["y"]) and found["c3"] == ("2", None, ["x", "y"]) and found["a5"] == ("2", 10.5, [])
    assert found["d3"] == found["e3"] == ("2", None, ["features"]) and found["a7"] == ("4", -2.0, []) and found["b7"] == ("4", -2.5, [])
    log = spark.read.parquet(str(tmp_path / "out" / "records"))
    assert {r.request_source for r in log.collect()} == {"stream"} and log.filter("actual is not null").isEmpty()
