"""Scoring arriving feature rows and logging every prediction.

Each micro-batch loads the model currently stored at ``model_dir`` (so a new
model can replace the old one while the stream runs), validates and scores
the rows, and writes log records under the batch's id, replacing a replay of
the same batch.  Rejected rows go to their own folder with the faulty
column names.
"""

from __future__ import annotations

import json

from pyspark.ml.regression import (DecisionTreeRegressionModel, GBTRegressionModel, LinearRegressionModel,
                                   RandomForestRegressionModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tideline.operators.scoring import score_features
from tideline.sources.prediction_log import LOG_COLUMNS, prediction_log_rows
from tideline.streaming.sinks import write_batch

MODEL_KINDS = {"linear": LinearRegressionModel, "forest": RandomForestRegressionModel,
               "boosting": GBTRegressionModel, "tree": DecisionTreeRegressionModel}


def save_scoring_model(spark: SparkSession, model, kind: str, features: list[str], version: str, model_dir: str) -> None:
    """Store a model with the description the stream needs to load and apply it."""
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame([(json.dumps({"kind": kind, "features": features, "version": version}),)],
                          "value string").coalesce(1).write.mode("overwrite").text(f"{model_dir}/meta")


def load_scoring_model(spark: SparkSession, model_dir: str):
    meta = json.loads(spark.read.text(f"{model_dir}/meta").first()["value"])
    return MODEL_KINDS[meta["kind"]].load(f"{model_dir}/model"), meta


def start_score_and_log_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model_dir: str,
                               log_dir: str, checkpoint_dir: str, series_col: str, date_col: str | None,
                               model_name: str, alias: str | None = None, max_files_per_trigger: int = 1,
                               available_now: bool = True):
    """Start scoring feature files arriving in ``source_dir`` and logging the predictions."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        model, meta = load_scoring_model(spark, model_dir)
        keep = [series_col] + ([date_col] if date_col else [])
        feats = meta["features"]
        scored, rejected = score_features(batch, model, feats, keep, meta["version"])
        with_inputs = scored.select(*keep, *feats, "prediction")
        records = prediction_log_rows(with_inputs, feats, series_col, model_name, meta["version"], alias, "stream",
                                      date_col)
        write_batch(records.select(*LOG_COLUMNS), f"{log_dir}/records", batch_id, ["log_date"])
        write_batch(rejected, f"{log_dir}/rejected", batch_id)

    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
