"""Writing and reading the prediction log, one folder per UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.dates import utc_day

LOG_COLUMNS = ["prediction_id", "created_at", "log_date", "series_code", "model_name", "model_version",
               "model_stage_or_alias", "request_source", "features", "prediction", "actual"]


def prediction_log_rows(scored: DataFrame, features: list[str], series_col: str, model_name: str,
                        model_version: str, alias: str | None, source: str, date_col: str | None = None) -> DataFrame:
    """Log records of scored rows: id, time, model identity, features as JSON, prediction, null actual.

    The payload holds the feature values and, when ``date_col`` is given, the
    row's ISO date, so monitoring can file it under the day it forecasts.
    """
    payload = [F.col(f"`{c}`") for c in features]
    if date_col:
        payload = [F.date_format(F.col(date_col), "yyyy-MM-dd").alias("date")] + payload
    created = F.current_timestamp()
    return scored.select(
        F.expr("uuid()").alias("prediction_id"), created.alias("created_at"), utc_day(created).alias("log_date"),
        F.col(series_col).alias("series_code"), F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"), F.lit(alias).cast("string").alias("model_stage_or_alias"),
        F.lit(source).alias("request_source"), F.to_json(F.struct(*payload)).alias("features"),
        F.col("prediction").cast("double").alias("prediction"), F.lit(None).cast("double").alias("actual"))


def append_prediction_log(records: DataFrame, log_uri: str) -> None:
    """Append records to the log, partitioned by ``log_date`` (no file is rewritten)."""
    records.select(*LOG_COLUMNS).write.mode("append").partitionBy("log_date").parquet(log_uri)
