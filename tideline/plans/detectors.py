"""Change-point jobs over portfolio balances, logged predictions and ledger flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_day
from tideline.operators.block_scan import change_point_report_blocked, moments_blocked
from tideline.operators.detectors import change_point_report, detector_trace, standardise
from tideline.plans import forecast_log as fl
from tideline.plans.ledger import daily_balance
from tideline.plans.positions import DATE, KEYS, TARGET, clean_position_export
from tideline.session import stored


def standardised_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned balances per portfolio, standardised by the portfolio's mean and deviation."""
    clean = clean_position_export(spark, data_dir).select(*KEYS, DATE, TARGET).filter(F.col(TARGET).isNotNull())
    return standardise(clean, KEYS, TARGET, "x")


def shiryaev_roberts_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shiryaev-Roberts statistic, alarm state and regime of each portfolio's standardised balance."""
    return detector_trace(standardised_balances(spark, data_dir), KEYS, [DATE], "x", kind="sr")


def cusum_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided CUSUM statistic, alarm state and regime of each portfolio's standardised balance."""
    return detector_trace(standardised_balances(spark, data_dir), KEYS, [DATE], "x", kind="cusum")


def daily_blocks(predictions: DataFrame) -> DataFrame:
    """Predictions with their UTC day, stored because a scan reads them several times."""
    return stored(predictions.withColumn("_day", utc_day("created_at")), "predictions")


def ordered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique non-null predictions with their baseline/current side."""
    log = fl.unique_log(spark, data_dir).filter(F.col("prediction").isNotNull())
    return log.select(*fl.KEYS, "prediction_id", "created_at", "prediction", fl.side_of().alias("side"))


def ew_moments_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean and variance of each series' earlier predictions.

    A log series can be very long, so runs of its days are scanned in
    parallel and stitched by a fold over their summaries.
    """
    p = daily_blocks(ordered_predictions(spark, data_dir))
    out = moments_blocked(p, fl.KEYS, "_day", ["created_at", "prediction_id"], "prediction")
    return out.select(*fl.KEYS, "prediction_id", "created_at", "m", "v")


def change_point_report_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms of the Shiryaev-Roberts detector over each series' current predictions (daily blocks)."""
    p = daily_blocks(ordered_predictions(spark, data_dir))
    return change_point_report_blocked(p, fl.KEYS, "_day", ["created_at", "prediction_id"], "prediction", "side")


def ledger_flow_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-point alarms on every account series' daily net flow since July 2024."""
    d = daily_balance(spark, data_dir).withColumn(
        "side", F.when(F.col("value_day") < F.lit("2024-07-01").cast("date"), "baseline").otherwise("current"))
    return change_point_report(d, ["series_code"], ["value_day"], "balance", "side")
