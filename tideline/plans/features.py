"""Feature tables, splits and folds built from the cleaned position export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.cleaning import drop_incomplete
from tideline.operators.evaluation import backtest_blocks, evaluation_report, latest_share, moving_average_forecast
from tideline.operators.features import (apply_scaling, lag_columns, rolling_columns, scaling_params,
                                         seasonal_columns, weekday_dummies)
from tideline.operators.joins import day_flag, densify_daily, forward_fill
from tideline.operators.pipeline import FeaturePipeline, FeaturePipelineModel, FeatureSettings
from tideline.operators.splits import expanding_folds, three_way_split, with_positions
from tideline.plans.positions import DATE, KEYS, TARGET, clean_position_export
from tideline.plans.reference_data import INDICATORS, tax_event_dates
from tideline.sources.payloads import latest_revision
from tideline.sources.tables import load

# Exogenous columns of the research feature table.
RESEARCH_EXOG = INDICATORS + ["trade_balance", "close", "usd_rate"]
FLOW_COLUMNS = ["balance", "income", "outcome"]
RESEARCH_LAGS = (1, 2, 3, 7)
RESEARCH_WINDOWS = (3, 7, 30)


def fit_feature_pipeline(spark: SparkSession, data_dir: str) -> tuple[FeaturePipelineModel, DataFrame]:
    """Fit the model feature pipeline on the cleaned export and build its table."""
    clean = clean_position_export(spark, data_dir)
    pipeline = FeaturePipeline(FeatureSettings(keys=KEYS, date_col=DATE, target_col=TARGET))
    return pipeline.fit_transform(clean, tax_event_dates(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features per portfolio and day, rows with any null feature dropped."""
    return fit_feature_pipeline(spark, data_dir)[1]


def run_build_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save the fitted pipeline state and the feature schema, and write the table."""
    model, table = fit_feature_pipeline(spark, data_dir)
    model.save(f"{out_dir}/pipeline")
    table.write.mode("overwrite").parquet(f"{out_dir}/features.parquet")
    spark.createDataFrame([(table.schema.json(),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{out_dir}/feature_schema")
    return spark.read.parquet(f"{out_dir}/features.parquet")


def feature_columns(table: DataFrame) -> list[str]:
    """Feature columns of a feature table, in order."""
    return [c for c in table.columns if c not in KEYS + [DATE, TARGET]]


def supervised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a known target."""
    return build_feature_table(spark, data_dir).filter(F.col(TARGET).isNotNull())


def exogenous_scaling_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and exogenous column: distinct count, whether scaled, mean, deviation."""
    model, _ = fit_feature_pipeline(spark, data_dir)
    return model.scaling


def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test by time for each portfolio's supervised rows."""
    rows = supervised_rows(spark, data_dir).select(*KEYS, DATE)
    return three_way_split(rows, KEYS, [DATE], 0.2, 0.2, rn="rn").select(*KEYS, DATE, F.col("rn").cast("int"), "split")


def expanding_fold_rows(spark: SparkSession, data_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window time folds per portfolio: train on a prefix, test on the next block."""
    rows = supervised_rows(spark, data_dir).select(*KEYS, DATE)
    return expanding_folds(rows, KEYS, [DATE], n_splits).select(*KEYS, "fold", DATE, "role")


def dense_positions(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """The cleaned export on a full daily grid; close is 0 on gap days."""
    cols = FLOW_COLUMNS + ["close"] + (extra or [])
    clean = clean_position_export(spark, data_dir).select(*KEYS, DATE, *cols)
    return densify_daily(clean, KEYS, DATE, fill={"close": 0.0}, gap_col="is_gap")


def research_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-grid research features: day lags, partial moving averages, seasonal terms,
    weekday dummies, scaled indicators and tax day, forward-filled per portfolio."""
    indicators = [c for c in RESEARCH_EXOG if c != "close"]
    dense = dense_positions(spark, data_dir, indicators).drop("is_gap")
    cols = []
    for c in FLOW_COLUMNS:
        cols += lag_columns(KEYS, DATE, c, RESEARCH_LAGS, c + "_lag{k}")
    for c in FLOW_COLUMNS:
        cols += rolling_columns(KEYS, DATE, c, RESEARCH_WINDOWS, c + "_ma{w}", None, complete=False)
    feats = dense.select("*", *cols, F.month(DATE).alias("month"), *seasonal_columns(DATE), *weekday_dummies(DATE))
    params = scaling_params(dense, KEYS, RESEARCH_EXOG)
    feats = apply_scaling(feats, params, KEYS, RESEARCH_EXOG)
    feats = day_flag(feats, DATE, tax_event_dates(spark, data_dir), "date", "tax_day")
    lagged = [f"{c}_lag{k}" for c in FLOW_COLUMNS for k in RESEARCH_LAGS]
    averaged = [f"{c}_ma{w}" for c in FLOW_COLUMNS for w in RESEARCH_WINDOWS]
    calendar = ["month", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"] + [f"dow_{i}" for i in range(7)]
    features = lagged + averaged + calendar + RESEARCH_EXOG + ["tax_day"]
    out = feats.select(*KEYS, DATE, "balance", *features)
    out = forward_fill(out, KEYS, DATE, features)
    return drop_incomplete(out, features + ["balance"])


def fill_usd_rate_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official USD rate on every portfolio day, the last known rate carried forward."""
    dense = dense_positions(spark, data_dir).select(*KEYS, DATE, "balance")
    usd = (latest_revision(load(spark, data_dir, "fx_rates")).filter(F.col("currency") == "USD")
           .select(F.col("rate_date").alias(DATE), F.col("rate").alias("usd_rate")))
    j = dense.join(usd, DATE, "left").withColumn("rate_date", F.when(F.col("usd_rate").isNotNull(), F.col(DATE)))
    return forward_fill(j, KEYS, DATE, ["usd_rate", "rate_date"]).select(*KEYS, DATE, "balance", "usd_rate", "rate_date")


def moving_average_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated rows of the 7-row moving-average forecast: the latest fifth of each portfolio."""
    clean = clean_position_export(spark, data_dir).select(*KEYS, DATE, TARGET)
    scored = moving_average_forecast(clean, KEYS, DATE, TARGET, 7).filter(
        F.col("prediction").isNotNull() & F.col(TARGET).isNotNull())
    return latest_share(scored, KEYS, DATE)


def moving_average_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and profit of the 7-row moving average on each portfolio's latest fifth."""
    return evaluation_report(moving_average_rows(spark, data_dir), KEYS, actual=TARGET)


def moving_average_backtest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving-average forecast scored over three consecutive time blocks."""
    rows = moving_average_rows(spark, data_dir)
    return backtest_blocks(rows, KEYS, DATE, actual=TARGET).select(
        *KEYS, "block", "rows", "first_date", "last_date", "mae", "rmse", "mape", "r2")
