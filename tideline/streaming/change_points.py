"""Shiryaev-Roberts alarms per series, fed by a stream of logged predictions.

The detector takes rows in time order, but they may arrive late by any span.  Every micro-batch stores its rows by
UTC day, then recomputes all days from its earliest one on: each series starts with the detector state stored for its
last day before, and its rows pass through in order, one at a time.  Alarms and end-of-day states are replaced day
by day, so a replayed batch or a restarted stream ends with the same tables.  Usual batches touch the last few days.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.dates import utc_day
from tideline.operators.detectors import ALPHA, BETA, CEILING, REGIME_ALARMS, REGIME_WINDOW, THRESHOLD
from tideline.streaming.sinks import overwrite_partitions, table_exists, write_batch

STATE = "sm double, wm double, sv double, wv double, r double, recent array<int>"
STATE_COLUMNS = ["sm", "wm", "sv", "wv", "r", "recent"]
OUT_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()), T.StructField("prediction_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("statistic", T.DoubleType()),
    T.StructField("state", T.IntegerType()), T.StructField("regime", T.StringType())])


def _step(snap, x: float, sigma: float):
    sm, wm, sv, wv, r, recent = snap
    m = sm / wm if wm > 0 else 0.0
    v = sv / wv if wv > 0 else 1.0
    u = (x - m) ** 2
    log_r = math.log1p(r) + sigma * (u - v - sigma / 2.0)
    r = CEILING if log_r >= math.log(CEILING) else math.exp(log_r)
    state = 1 if r > THRESHOLD else 0
    window = (recent + [state])[-REGIME_WINDOW:]
    regime = "red" if sum(window) > REGIME_ALARMS else "blue"
    snap = ((1 - ALPHA) * sm + x, (1 - ALPHA) * wm + 1, (1 - BETA) * sv + u, (1 - BETA) * wv + 1, r,
            window[-(REGIME_WINDOW - 1):])
    return snap, r, state, regime


def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass rows, sorted by series and time, through the detector; each comes out with the state after it."""
    series, snap = object(), None
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.series_code != series:
                series = row.series_code
                snap = (0.0, 0.0, 0.0, 0.0, 0.0, []) if row.recent is None else (row.sm, row.wm, row.sv, row.wv, row.r, list(row.recent))
            snap, r, state, regime = _step(snap, row.prediction, row.sigma)
            out.append((series, row.prediction_id, row.created_at, r, state, regime, row.day, *snap))
        yield pd.DataFrame(out, columns=[*OUT_SCHEMA.names, "day", *STATE_COLUMNS])


def make_sink(sigmas: DataFrame, out_dir: str):
    """Store a batch's rows and recompute the alarms from its earliest day on."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("series_code", "prediction_id", "created_at", "prediction", utc_day("created_at").alias("day")).persist()
        first = rows.agg(F.min("day")).first()[0]
        if first is not None:
            write_batch(rows, f"{out_dir}/rows", batch_id, partition_by=["day"])
            recompute(spark, sigmas, out_dir, first)
        rows.unpersist()
    return sink


def recompute(spark: SparkSession, sigmas: DataFrame, out_dir: str, first) -> None:
    """Replace alarms and end-of-day states of all days from ``first`` on."""
    alarms, states = f"{out_dir}/alarms", f"{out_dir}/states"
    rows = spark.read.parquet(f"{out_dir}/rows").filter(F.col("day") >= first).dropDuplicates(["prediction_id"])
    if table_exists(spark, states):
        before = spark.read.parquet(states).filter(F.col("day") < first)
        start = before.groupBy(F.col("series_code").alias("_series")).agg(F.max_by(F.struct(*STATE_COLUMNS), "day").alias("s")).select("_series", "s.*")
    else:
        start = spark.createDataFrame([], f"_series string, {STATE}")
    ready = (rows.join(sigmas, "series_code", "left").join(start, F.col("series_code").eqNullSafe(F.col("_series")), "left")
             .select("series_code", "prediction_id", "created_at", "prediction", "day", F.coalesce("sigma", F.lit(1.0)).alias("sigma"), *STATE_COLUMNS)
             .repartition("series_code").sortWithinPartitions("series_code", "created_at", "prediction_id"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OUT_SCHEMA)
    overwrite_partitions(ready.mapInPandas(detect, f"{kinds}, day date, {STATE}"), alarms, "day")
    ends = spark.read.parquet(alarms).filter(F.col("day") >= first).groupBy("series_code", "day").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.struct("created_at", "prediction_id")).alias("s"))
    overwrite_partitions(ends.select("series_code", "s.*", "day"), states, "day")


def start_change_point_stream(spark: SparkSession, source_dir: str, schema: T.StructType, sigmas: DataFrame,
                              out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                              available_now: bool = True):
    """Start the detector over log files arriving in ``source_dir``.

    ``sigmas`` is a small static table ``(series_code, sigma)``; series absent
    from it use sigma 1.  Rows without a prediction or a time have no place in the sequence.
    """
    log = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    rows = log.filter(F.col("prediction").isNotNull() & F.col("created_at").isNotNull())
    writer = rows.writeStream.foreachBatch(make_sink(sigmas, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def baseline_sigmas(log: DataFrame, current_from) -> DataFrame:
    """``1 / max(s, 1e-6)`` per series, s the population deviation of its baseline predictions (1 if 0)."""
    base = log.dropDuplicates(["prediction_id"]).filter(
        F.col("prediction").isNotNull() & (F.col("created_at") < current_from))
    dev = base.groupBy("series_code").agg(F.stddev_pop("prediction").alias("s"))
    s = F.when((F.col("s") == 0) | F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s"))
    return dev.select("series_code", (F.lit(1.0) / F.greatest(s, F.lit(1e-6))).alias("sigma"))


def read_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alarms").select(*[f.name for f in OUT_SCHEMA.fields])
