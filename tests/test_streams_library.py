"""The score-and-log stream: every valid row is logged once per batch, rejects are kept,
and a replaced model is picked up by later batches."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tideline.streaming import change_points, daily_monitor
from tideline.streaming.score_and_log import save_scoring_model, start_score_and_log_stream


def _model(spark, slope):
    df = spark.createDataFrame([(float(x), slope * float(x)) for x in range(20)], "a double, y double")
    vec = VectorAssembler(inputCols=["a"], outputCol="features_vec").transform(df)
    return LinearRegression(featuresCol="features_vec", labelCol="y", solver="normal").fit(vec)


def test_score_and_log(spark, tmp_path):
    src = tmp_path / "src"
    os.makedirs(src)
    schema = "series string, d date, a double"
    first = spark.createDataFrame([("s", None, 1.0), ("s", None, float("inf")), ("t", None, 2.0)], schema)
    first.withColumn("d", F.current_date()).coalesce(1).write.parquet(str(src / "f1"))
    model_dir = str(tmp_path / "model")
    save_scoring_model(spark, _model(spark, 2.0), "linear", ["a"], "1", model_dir)
    q = start_score_and_log_stream(spark, str(src / "f1"), first.schema, model_dir, str(tmp_path / "log"),
                                   str(tmp_path / "ckpt"), "series", "d", "demo")
    q.awaitTermination()
    log = spark.read.parquet(str(tmp_path / "log" / "records"))
    preds = sorted(round(r["prediction"], 6) for r in log.collect())
    assert preds == [2.0, 4.0] and {r["model_version"] for r in log.collect()} == {"1"}
    rejected = spark.read.parquet(str(tmp_path / "log" / "rejected")).collect()
    assert len(rejected) == 1 and rejected[0]["errors"] == ["a"]
    save_scoring_model(spark, _model(spark, 3.0), "linear", ["a"], "2", model_dir)
    q = start_score_and_log_stream(spark, str(src / "f1"), first.schema, model_dir, str(tmp_path / "log2"),
                                   str(tmp_path / "ckpt2"), "series", "d", "demo")
    q.awaitTermination()
    log2 = spark.read.parquet(str(tmp_path / "log2" / "records")).collect()
    assert sorted(round(r["prediction"], 6) for r in log2) == [3.0, 6.0] and {r["model_version"] for r in log2} == {"2"}


def _log(spark, rows):
    return spark.createDataFrame([(s, f"{s}-{d}-{n}", dt.datetime(2024, 10, d, 12, n), float(x), dt.date(2024, 10, d)) for s, d, n, x in rows],
                                 "series_code string, prediction_id string, created_at timestamp, prediction double, log_date date")


def test_late_rows_count_after_a_restart(spark, tmp_path):
    """Rows ten days late, in a second run of each stream, end in the tables that one run over all rows gives."""
    rng = random.Random(3)
    rows = [(s, d, n, rng.gauss(0, 1) + 5 * (d > 12)) for s in "ab" for d in range(1, 21) for n in range(4)]
    late = [r for r in rows if r[1] == 8 and r[2] > 1]
    first, second = _log(spark, [r for r in rows if r not in late]), _log(spark, [*late, rows[-1]])
    sigmas = spark.createDataFrame([("a", 0.5)], "series_code string, sigma double")
    edges = spark.createDataFrame([("a", [-1.0, 0.0, 1.0])], "series_code string, edges array<double>")
    for start, read, static in ((change_points.start_change_point_stream, change_points.read_alarms, sigmas),
                                (daily_monitor.start_daily_monitor_stream, daily_monitor.read_daily_monitor, edges)):
        work = tmp_path / start.__name__
        for part in (first, second):
            part.coalesce(1).write.mode("append").parquet(str(work / "source"))
            start(spark, str(work / "source"), part.schema, static, str(work / "out"), str(work / "ckpt")).awaitTermination()
        _log(spark, rows).coalesce(1).write.parquet(str(work / "whole"))
        start(spark, str(work / "whole"), first.schema, static, str(work / "out2"), str(work / "ckpt2")).awaitTermination()
        got, want = (sorted(map(str, read(spark, str(work / out)).collect())) for out in ("out", "out2"))
        assert got == want and len(got) in (len(rows), 40)


def test_alarms_equal_a_plain_recursion(spark, tmp_path):
    rng = random.Random(4)
    rows = [("a", d, n, rng.gauss(0, 1) + 5 * (d > 12)) for d in range(1, 21) for n in range(4)]
    _log(spark, rows).write.parquet(str(tmp_path / "source"))
    sigmas = spark.createDataFrame([("a", 0.5)], "series_code string, sigma double")
    change_points.start_change_point_stream(spark, str(tmp_path / "source"), _log(spark, rows[:1]).schema, sigmas,
                                            str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = change_points.read_alarms(spark, str(tmp_path / "out")).orderBy("created_at").collect()
    sm = wm = sv = wv = r = 0.0
    for row, (_, _, _, x) in zip(got, rows, strict=True):
        u = (x - (sm / wm if wm else 0)) ** 2
        r = min(1e6, (1 + r) * math.exp(min(700, 0.5 * (u - (sv / wv if wv else 1) - 0.25))))
        sm, wm, sv, wv = 0.95 * sm + x, 0.95 * wm + 1, 0.95 * sv + u, 0.95 * wv + 1
        assert math.isclose(row.statistic, r, rel_tol=1e-9) and row.state == (r > 2)
