"""Corrections and restarts leave stored tables as one run over all the data would."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from tideline.plans import forecast_log
from tideline.sources.tables import load
from tideline.streaming import actuals_merge

POSTING = ("posting_id long, series_code string, booked_at timestamp, value_date string, direction string, "
           "amount decimal(18,2), currency string, channel string, counterparty string, purpose string, ingested_at timestamp")


def posting(spark, number, day, amount, hour):
    """A made-up posting, ingested at ``hour``."""
    at = dt.datetime(2024, 1, 6, hour)
    return spark.createDataFrame([(number, "a", at, day, "in", None, "RUB", "x", "y", "z", at)], POSTING).withColumn(
        "amount", F.lit(amount).cast("decimal(18,2)"))


def test_restarted_actuals_stream_equals_the_batch_merge(spark, small_dir, tmp_path):
    source, out, marks = (str(tmp_path / name) for name in ("source", "out", "marks"))
    log, actuals = forecast_log.unique_log(spark, small_dir), load(spark, small_dir, "forecast_actuals")
    late = F.pmod(F.xxhash64("prediction_id", "series_code", "obs_date"), F.lit(2)) == 1
    for part in (actuals.filter(~late), actuals.filter(late), actuals.limit(0)):
        part.coalesce(1).write.mode("append").parquet(source)
        actuals_merge.start_actuals_stream(spark, log, source, actuals.schema, out, marks).awaitTermination()
    streamed = sorted(map(str, actuals_merge.read_merged(spark, out).collect()))
    assert streamed == sorted(map(str, forecast_log.upsert_actuals_into_log(spark, small_dir).collect()))


def test_written_log_keeps_its_columns(spark, small_dir, tmp_path):
    written = forecast_log.run_upsert_actuals_into_log(spark, small_dir, str(tmp_path / "out"))
    assert set(written.columns) == {*load(spark, small_dir, "forecast_log").columns, "actual_source"}
