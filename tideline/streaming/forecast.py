"""Forecasts of a stream of raw portfolio days, equal to those of the batch job however the days arrive.

The stream keeps each portfolio's days and values as state.  A late or re-sent day takes its place among them, and
comes out again together with every later day whose lags or rolling windows reach back to it.  Each micro-batch
scores what came out and stores it under its batch id; of a day's forecasts, the latest batch's counts.  A replayed
batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tideline.functions.dates import iso_day
from tideline.operators import releases as rel
from tideline.operators.cleaning import normalize_columns, q
from tideline.operators.features import calendar_columns
from tideline.operators.joins import day_flag
from tideline.operators.pipeline import CALENDAR, FeatureSettings
from tideline.plans.releases import latest_release, release_forecast_columns
from tideline.streaming.sinks import write_batch

ARRIVAL = ["_file_time", "_file", "_row"]
STATE = T.StructType([T.StructField("days", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType()))])
FORECAST = "date date, model_version string, prediction double, errors array<string>"


def window_values(target: np.ndarray, rows: np.ndarray, lags: list[int], windows: list[int]) -> dict[str, np.ndarray]:
    """Lags and trailing rolling statistics of ``rows`` (positions in ``target``); NaN stands for a missing value."""
    reach = max([*lags, *windows])
    padded = np.concatenate([np.full(reach, np.nan), target])
    before = padded[rows[:, None] + np.arange(reach)]  # the last column is the row before
    out = {f"target_lag_{k}": before[:, -k] for k in lags}
    for w in windows:
        out[f"target_rolling_mean_{w}"] = before[:, -w:].mean(axis=1)
        out[f"target_rolling_std_{w}"] = before[:, -w:].std(axis=1, ddof=1) if w > 1 else np.full(len(rows), np.nan)
    return out


def standardised(values: np.ndarray) -> np.ndarray:
    """Values less their mean, in population deviations; unchanged with fewer than three different ones."""
    known = values[~np.isnan(values)]
    return (values - known.mean()) / known.std() if len(np.unique(known)) > 2 else values


def start_forecast_stream(spark: SparkSession, source_dir: str, schema: T.StructType, releases: DataFrame, tax_days: DataFrame,
                          out_dir: str, checkpoint_dir: str, settings: FeatureSettings, date_text: str,
                          max_files_per_trigger: int = 1, available_now: bool = True):
    """Start forecasting the raw days that arrive as Parquet files in ``source_dir``.

    The latest usable release at the start is applied.  ``date_text`` is the column that holds the day as ISO text;
    rows without a valid day are stored under ``rejected``.  Of rows for one day, the one that arrives last counts,
    by the modification time of its file and its place there.  Other raw columns are features of the release only
    if it names them; they are standardised over all days of the series, so each new day then revises all.
    """
    release = latest_release(releases).persist()
    chosen = release.first()
    named = {w["feature"] for w in chosen["release"]["weights"]} if chosen and chosen["release"] else set()
    windowed = settings.window_features()
    target, keys, reach = settings.target_col, settings.keys, int(max([*settings.lags, *settings.windows]))
    raw = normalize_columns(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir).select(
        "*", *(F.col(f"_metadata.{a}").alias(b) for a, b in zip(("file_modification_time", "file_path", "row_index"), ARRIVAL))))
    own = {*keys, target, date_text, *ARRIVAL, *windowed, *CALENDAR, "is_tax_day"}
    exogenous = sorted(c for c in raw.columns if c in named - own)
    columns = [target, *exogenous]
    day = iso_day(date_text)
    rows = raw.select(*map(q, keys), *ARRIVAL, F.unix_date(day).alias("_day"), *(q(c).try_cast("double").alias(c) for c in columns),
                      F.when(day.isNull(), F.to_json(F.struct(*(q(c) for c in raw.columns if c not in ARRIVAL)))).alias("_rejected"))
    out_schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("_day", T.IntegerType()), T.StructField("_rejected", T.StringType()),
                               *(T.StructField(c, T.DoubleType()) for c in [*windowed, *exogenous])])

    def revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL)
        valid = new[new["_day"].notna()].drop_duplicates("_day", keep="last").astype({"_day": int}).set_index("_day")[columns].astype(float)
        series = valid.sort_index()
        if state.exists:
            days, values = state.get
            held = pd.DataFrame(np.array(values, float).reshape(-1, len(columns)), index=list(days), columns=columns)
            series = valid.reindex(held.index.union(valid.index))
            series.loc[~series.index.isin(valid.index)] = held[~held.index.isin(valid.index)]
        state.update((series.index.astype(int).tolist(), series.to_numpy().ravel().tolist()))
        if len(valid):
            places = np.flatnonzero(series.index.isin(valid.index))
            touched = np.unique((places[:, None] + np.arange(reach + 1)).ravel())
            touched = np.arange(len(series)) if exogenous else touched[touched < len(series)]
            out = pd.DataFrame(window_values(series[target].to_numpy(), touched, settings.lags, settings.windows))
            out = out.assign(_day=series.index[touched].astype("int32"), _rejected=None, **dict(zip(keys, key)),
                             **{c: standardised(series[c].to_numpy())[touched] for c in exogenous})
            yield out[out_schema.names]
        rejected = new[new["_day"].isna()]
        if len(rejected):
            yield pd.DataFrame({"_rejected": rejected["_rejected"]}).assign(**dict(zip(keys, key))).reindex(columns=out_schema.names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        write_batch(rows.filter("_rejected is not null").select(*keys, F.col("_rejected").alias("row"), F.lit("invalid_date").alias("reason")),
                    f"{out_dir}/rejected", batch_id)
        dated = rows.filter("_rejected is null").withColumn("date", F.date_from_unix_date("_day"))
        full = day_flag(dated.select("*", *calendar_columns("date")), "date", tax_days, "date", "is_tax_day")
        values = rel.value_map([*windowed, *CALENDAR, "is_tax_day", *exogenous])
        scored = full.select(*keys, "date", values.alias("values")).join(release).select(*keys, "date", *release_forecast_columns(F.col("release"), F.col("values")))
        write_batch(scored, f"{out_dir}/forecasts", batch_id)
        rows.unpersist()

    features = rows.groupBy(*keys).applyInPandasWithState(revise, out_schema, STATE, "update", GroupStateTimeout.NoTimeout)
    writer = features.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_forecasts(spark: SparkSession, out_dir: str, keys: str = "portfolio_code string") -> DataFrame:
    """The valid forecast of every day: the one that the latest batch stored."""
    stored = spark.read.schema(f"{keys}, {FORECAST}, batch_id long").parquet(f"{out_dir}/forecasts")
    fields = stored.columns[:-1]
    latest = stored.groupBy(*fields[:-3]).agg(F.max_by(F.struct(*fields[-3:]), "batch_id").alias("latest"))
    return latest.select(*fields[:-3], "latest.*")
