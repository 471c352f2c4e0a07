"""Realised values merged into the stored forecast log as they are loaded.

State per match key (a prediction id, or a series and day for id-less loads)
holds the latest-loaded actual; only keys whose kept value changes leave the
stateful step.  The sink stores those changes by batch id, finds the log days
of the predictions they touch, and rewrites only those days of the merged log
from the log and every kept actual.  The result after the last batch equals
the batch merge of the whole tables, for any batch split and across restarts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tideline.functions.dates import utc_day
from tideline.operators.actuals import merged_log
from tideline.streaming.sinks import overwrite_partitions, table_exists, write_batch

STATE_SCHEMA = T.StructType([T.StructField("loaded_at", T.StringType()), T.StructField("actual", T.DoubleType()),
                             T.StructField("has_actual", T.BooleanType())])
CHANGE_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.StringType()), T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("actual", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType())])


def _rank(loaded: str, actual) -> tuple:
    return (loaded, (0,) if actual is None or pd.isna(actual) else (1, float(actual)))


def kept_changes(key, batches, state):
    """Emit the kept actual of a match key when a later load replaces it."""
    best = None
    if state.exists:
        loaded, actual, has = state.get
        best = (loaded, actual if has else None, None)
    changed = False
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            actual = None if pd.isna(row.actual) else float(row.actual)
            if best is None or _rank(row.loaded_text, actual) > _rank(best[0], best[1]):
                best = (row.loaded_text, actual, row)
                changed = True
    if not changed:
        return
    loaded, actual, row = best
    state.update((loaded, actual if actual is not None else 0.0, actual is not None))
    yield pd.DataFrame([(row.prediction_id, row.series_code, row.obs_date, actual, row.loaded_at)],
                       columns=[f.name for f in CHANGE_SCHEMA.fields])


def make_sink(log: DataFrame, out_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{out_dir}/kept", batch_id)
        changes = spark.read.parquet(f"{out_dir}/kept/batch_id={batch_id}")
        by_id = changes.filter(F.col("prediction_id").isNotNull()).select("prediction_id")
        by_day = changes.filter(F.col("prediction_id").isNull()).select("series_code", F.col("obs_date").alias("_day"))
        hit_id = log.join(by_id, "prediction_id", "left_semi").select("log_date")
        hit_day = (log.withColumn("_day", utc_day("created_at")).join(by_day, ["series_code", "_day"], "left_semi")
                   .select("log_date"))
        days = [r[0] for r in hit_id.unionByName(hit_day).distinct().collect()]
        if not days:
            return
        kept = spark.read.parquet(f"{out_dir}/kept").drop("batch_id")
        merged = merged_log(log.filter(F.col("log_date").isin(days)), kept)
        overwrite_partitions(merged, f"{out_dir}/log", "log_date")
    return sink


def start_actuals_stream(spark: SparkSession, log: DataFrame, source_dir: str, schema: T.StructType, out_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start merging actuals arriving in ``source_dir`` into ``log`` (one row per prediction id).

    Every start first writes the merged log from the log and the actuals kept
    by earlier runs.  So rows never matched keep their own values, rows logged
    since the last run appear, and a restart loses nothing.
    """
    kept = f"{out_dir}/kept"
    earlier = spark.read.parquet(kept).drop("batch_id") if table_exists(spark, kept) else spark.createDataFrame([], CHANGE_SCHEMA)
    overwrite_partitions(merged_log(log, earlier), f"{out_dir}/log", "log_date")
    actuals = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    match = F.when(F.col("prediction_id").isNotNull(), F.concat(F.lit("id\x1f"), F.col("prediction_id"))).otherwise(
        F.concat_ws("\x1f", F.lit("day"), F.col("series_code"), F.col("obs_date").cast("string")))
    loaded_text = F.date_format(F.to_utc_timestamp(F.col("loaded_at"), F.current_timezone()),
                                "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    changes = (actuals.select(match.alias("_match"), "prediction_id", "series_code", "obs_date", "actual", "loaded_at",
                              loaded_text.alias("loaded_text"))
               .groupBy("_match")
               .applyInPandasWithState(kept_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    writer = changes.writeStream.foreachBatch(make_sink(log, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/log").select("prediction_id", "series_code", "created_at", "prediction",
                                                       "actual", "actual_source")
