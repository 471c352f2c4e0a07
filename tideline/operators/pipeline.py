"""The model feature pipeline: fitted per-series state plus a transform.

``fit`` learns, per series, which exogenous columns are scaled and with what
mean and deviation; ``transform`` builds row lags, trailing rolling statistics,
calendar parts, the tax-day flag and scaled exogenous columns.  The fitted
state is DataFrames plus a small settings record, saved as Parquet and JSON.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.cleaning import drop_incomplete, numeric_columns, q
from tideline.operators.features import (DEFAULT_LAGS, DEFAULT_WINDOWS, apply_scaling, calendar_columns,
                                         scaling_params, target_window_features)
from tideline.operators.joins import day_flag

CALENDAR = ["day_of_week", "day_of_month", "month", "quarter", "is_month_start", "is_month_end"]


@dataclass
class FeatureSettings:
    keys: list[str]
    date_col: str = "date"
    target_col: str = "balance"
    lags: list[int] = field(default_factory=lambda: list(DEFAULT_LAGS))
    windows: list[int] = field(default_factory=lambda: list(DEFAULT_WINDOWS))
    exog_cols: list[str] = field(default_factory=list)
    exclude_cols: list[str] = field(default_factory=list)

    def window_features(self) -> list[str]:
        out = [f"target_lag_{k}" for k in self.lags]
        for w in self.windows:
            out += [f"target_rolling_mean_{w}", f"target_rolling_std_{w}"]
        return out

    def feature_columns(self) -> list[str]:
        return self.window_features() + CALENDAR + ["is_tax_day"] + self.exog_cols


class FeaturePipelineModel:
    """Fitted state: settings, per-series scaling table and the tax calendar."""

    def __init__(self, settings: FeatureSettings, scaling: DataFrame, tax_days: DataFrame | None):
        self.settings, self.scaling, self.tax_days = settings, scaling, tax_days

    def transform(self, df: DataFrame, drop_incomplete_rows: bool = False) -> DataFrame:
        s = self.settings
        out = target_window_features(df, s.keys, s.date_col, s.target_col, s.lags, s.windows)
        out = out.select("*", *calendar_columns(s.date_col))
        if self.tax_days is not None:
            out = day_flag(out, s.date_col, self.tax_days, "date", "is_tax_day")
        else:
            out = out.withColumn("is_tax_day", F.lit(0))
        out = apply_scaling(out, self.scaling, s.keys, s.exog_cols)
        cols = s.keys + [s.date_col, s.target_col] + s.feature_columns()
        out = out.select(*[q(c) for c in cols])
        if drop_incomplete_rows:
            out = drop_incomplete(out, s.feature_columns())
        return out

    def save(self, path: str) -> None:
        spark = self.scaling.sparkSession
        self.scaling.write.mode("overwrite").parquet(f"{path}/scaling")
        if self.tax_days is not None:
            self.tax_days.write.mode("overwrite").parquet(f"{path}/tax_days")
        payload = {"settings": asdict(self.settings), "features": self.settings.feature_columns(),
                   "has_tax_days": self.tax_days is not None}
        spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeaturePipelineModel":
        payload = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        settings = FeatureSettings(**payload["settings"])
        tax = spark.read.parquet(f"{path}/tax_days") if payload["has_tax_days"] else None
        return cls(settings, spark.read.parquet(f"{path}/scaling"), tax)


class FeaturePipeline:
    """Estimator of :class:`FeaturePipelineModel`.

    Without explicit ``exog_cols`` every numeric column other than the target
    (and ``exclude_cols``) is exogenous.  A column is standardised for a
    series when it has more than 2 distinct non-null values there.
    """

    def __init__(self, settings: FeatureSettings):
        self.settings = settings

    def fit(self, df: DataFrame, tax_days: DataFrame | None = None) -> FeaturePipelineModel:
        s = FeatureSettings(**asdict(self.settings))
        if not s.exog_cols:
            skip = set(s.keys) | {s.target_col, s.date_col} | set(s.exclude_cols)
            s.exog_cols = numeric_columns(df, exclude=skip)
        params = scaling_params(df, s.keys, s.exog_cols)
        return FeaturePipelineModel(s, params, tax_days)

    def fit_transform(self, df: DataFrame, tax_days: DataFrame | None = None) -> tuple[FeaturePipelineModel, DataFrame]:
        model = self.fit(df, tax_days)
        return model, model.transform(df, drop_incomplete_rows=True)
