"""The pooled next-day forecast: one row per series, an honest holdout, and calendar effects that the moving average misses."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import functions as F
from tideline.plans.ledger_forecast import forecast_ledger_next_day


def _folder(spark, small_dir, tmp_path, flows):
    """A data folder whose postings give the daily ``flows`` (series, day, amount), beside the stored calendars."""
    now = dt.datetime(2024, 12, 31)
    rows = [(i, s, now, d.isoformat(), "in" if x > 0 else "out", round(abs(x), 2), now) for i, (s, d, x) in enumerate(flows)]
    spark.createDataFrame(rows, "posting_id long, series_code string, booked_at timestamp, value_date string, direction string, amount double, ingested_at timestamp") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)")).write.parquet(str(tmp_path / "ledger_postings.parquet"))
    for name in ("work_calendar", "tax_events"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_a_single_posting_gets_a_forecast(spark, small_dir, tmp_path):
    data_dir = _folder(spark, small_dir, tmp_path, [("only", dt.date(2024, 5, 1), 9.0)])
    assert [tuple(r) for r in forecast_ledger_next_day(spark, data_dir).collect()] == [("only", dt.date(2024, 5, 2), 0.0, 0, None, None)]


def test_forecasts_beat_the_moving_average(spark, mid_dir):
    rows = [r for r in forecast_ledger_next_day(spark, mid_dir).collect() if r.holdout_rows]
    assert sum(r.holdout_rows * r.holdout_mae for r in rows) < sum(r.holdout_rows * r.baseline_mae for r in rows)
