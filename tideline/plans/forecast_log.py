"""Jobs over the forecast log and the realised values loaded after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_day, utc_instant
from tideline.functions.metrics import liquidity_profit, regression_aggs
from tideline.operators.actuals import merged_log, upsert_actuals
from tideline.operators.drift import BASELINE, CURRENT, category_shares, ks_test, psi
from tideline.operators.payload_checks import parse_payload, payload_day, payload_errors
from tideline.operators.quantiles import quantile_table
from tideline.sources.tables import load, write_table

KEYS = ["series_code"]
# Predictions created before this UTC day form the baseline; the rest are current.
CURRENT_FROM = "2024-10-01"
# Text columns of the log whose category mix is watched.
CATEGORY_COLUMNS = ["model_name", "model_version", "model_stage_or_alias", "request_source"]
# Values every logged feature payload must carry for the model to score it.
REQUIRED_FEATURES = ["target_lag_1", "target_lag_2", "target_lag_7", "target_rolling_mean_3",
                     "target_rolling_mean_7", "target_rolling_std_7", "target_rolling_mean_30",
                     "day_of_week", "day_of_month", "month", "is_tax_day"]


def unique_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with retried writes folded: rows sharing a prediction id are copies."""
    return load(spark, data_dir, "forecast_log").dropDuplicates(["prediction_id"])


def side_of(created_at: str = "created_at"):
    """``baseline`` for rows created before the current period, else ``current``."""
    return F.when(F.col(created_at) < utc_instant(CURRENT_FROM), F.lit(BASELINE)).otherwise(F.lit(CURRENT))


def prediction_values(log: DataFrame) -> DataFrame:
    """``(series_code, side, x)`` over non-null predictions."""
    return (log.filter(F.col("prediction").isNotNull())
            .select(*KEYS, side_of().alias("side"), F.col("prediction").alias("x")))


def attached_log(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The unique log with realised values merged in."""
    return upsert_actuals(unique_log(spark, data_dir), load(spark, data_dir, "forecast_actuals"), keep)


def upsert_actuals_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised values merged into the log by prediction id, else by series and day."""
    return attached_log(spark, data_dir)


def run_upsert_actuals_into_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the merged log with all its columns, partitioned by log day; rows without a match keep their values."""
    merged = merged_log(unique_log(spark, data_dir), load(spark, data_dir, "forecast_actuals"))
    write_table(merged, f"{out_dir}/log", partition_by=["log_date"])
    return spark.read.parquet(f"{out_dir}/log")


def _pairs(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return attached_log(spark, data_dir, keep).filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull())


def forecast_log_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of logged forecasts per series and model version."""
    pairs = _pairs(spark, data_dir, keep=["model_version"])
    return pairs.groupBy(*KEYS, "model_version").agg(
        F.count(F.lit(1)).alias("n"), *regression_aggs("actual", "prediction", with_r2=False))


def forecast_log_profit(spark: SparkSession, data_dir: str, key_rate: float = 0.21) -> DataFrame:
    """Daily profit from acting on the logged forecasts, per series."""
    pairs = _pairs(spark, data_dir)
    return pairs.groupBy(*KEYS, utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(liquidity_profit("actual", "prediction", key_rate)).alias("profit"))


def mae_by_side(pairs: DataFrame) -> DataFrame:
    """Current and baseline MAE per series."""
    err = F.abs(F.col("actual") - F.col("prediction"))
    return pairs.groupBy(*KEYS).agg(
        F.avg(F.when(side_of() == CURRENT, err)).alias("current_mae"),
        F.avg(F.when(side_of() == BASELINE, err)).alias("baseline_mae"))


def mae_degradation_ratio(spark: SparkSession, data_dir: str, threshold: float = 1.2) -> DataFrame:
    """Current over baseline MAE per series; fires at or above ``threshold``."""
    m = mae_by_side(_pairs(spark, data_dir))
    ratio = F.when(F.col("baseline_mae") != 0, F.try_divide("current_mae", "baseline_mae"))
    return m.select(*KEYS, "current_mae", "baseline_mae", ratio.alias("ratio"),
                    F.coalesce(ratio >= threshold, F.lit(False)).alias("fires"))


def promotion_by_series(spark: SparkSession, data_dir: str, min_improvement: float = 0.0) -> DataFrame:
    """Whether each series' newest model version should replace the previous one, by MAE.

    The versions of one series are few, so they are sorted inside one
    aggregate per series.
    """
    acc = forecast_log_accuracy(spark, data_dir)
    ranked = acc.groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct(
        F.col("model_version").try_cast("double").alias("v"), F.col("model_version").alias("version"),
        F.col("mae").alias("mae"))), asc=False).alias("vs"))
    cand, inc = F.col("vs")[0], F.col("vs")[1]
    promote = inc.isNull() | (cand["mae"] <= inc["mae"] - F.lit(min_improvement))
    return ranked.select(*KEYS, cand["version"].alias("candidate_version"), inc["version"].alias("incumbent_version"),
                         cand["mae"].alias("candidate_mae"), inc["mae"].alias("incumbent_mae"),
                         F.coalesce(promote, F.lit(False)).alias("promote"))


def prediction_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of current predictions against the baseline, per series."""
    return psi(prediction_values(unique_log(spark, data_dir)), KEYS, bins=10)


def prediction_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS statistic and p-value of current against baseline predictions."""
    return ks_test(prediction_values(unique_log(spark, data_dir)), KEYS)


def summary_stats(values: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Count, mean, median, sample deviation (0 for one value) and the share strictly
    outside the 1.5 IQR fences (0 when the IQR is 0), per key."""
    base = values.groupBy(*keys).agg(F.count(value_col).alias("n"), F.avg(value_col).alias("mean"),
                                     F.stddev_samp(value_col).alias("_sd"))
    quart = quantile_table(values, keys, value_col, [0.25, 0.5, 0.75], "_q", "_nq")
    fenced = (values.join(quart, keys)
              .withColumn("_iqr", F.col("_q")[2] - F.col("_q")[0])
              .groupBy(*keys).agg(
                  F.first("_q").alias("_q"),
                  F.count_if((F.col(value_col) < F.col("_q")[0] - 1.5 * F.col("_iqr"))
                             | (F.col(value_col) > F.col("_q")[2] + 1.5 * F.col("_iqr"))).alias("_out"),
                  F.first("_iqr").alias("_iqr")))
    j = base.join(fenced, keys)
    share = F.when(F.col("_iqr") == 0, F.lit(0.0)).otherwise(F.col("_out") / F.col("n"))
    return j.select(*keys, "n", "mean", F.col("_q")[1].alias("median"),
                    F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("_sd")).alias("std"),
                    share.alias("outlier_share"))


def prediction_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, spread and outlier share per series and log day."""
    vals = unique_log(spark, data_dir).filter(F.col("prediction").isNotNull()).select(*KEYS, "log_date", "prediction")
    return summary_stats(vals, KEYS + ["log_date"], "prediction")


def prediction_summary_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per series: exact count and mean, approximate quartiles, exact outlier share.

    ``percentile_approx`` keeps a bounded sketch per series, so this scales
    to series far larger than one task's memory; with ``accuracy`` 10,000 a
    reported quartile's rank is within n / 10,000 of the exact one.
    """
    vals = unique_log(spark, data_dir).filter(F.col("prediction").isNotNull()).select(*KEYS, "prediction")
    agg = vals.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean"),
                                  F.percentile_approx("prediction", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    outside = (F.col("prediction") < F.col("_q")[0] - 1.5 * iqr) | (F.col("prediction") > F.col("_q")[2] + 1.5 * iqr)
    counted = vals.join(agg.select(*KEYS, "_q"), KEYS).groupBy(*KEYS).agg(F.count_if(outside).alias("_out"))
    j = agg.join(counted, KEYS)
    return j.select(*KEYS, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"),
                    F.when(iqr == 0, F.lit(0.0)).otherwise(F.col("_out") / F.col("n")).alias("outlier_share"))


def log_categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in category shares of the log's text columns, baseline against current."""
    log = unique_log(spark, data_dir)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in CATEGORY_COLUMNS]))
    long = log.select(*KEYS, side_of().alias("side"), cells.alias("cell")).select(
        *KEYS, F.col("cell.column").alias("column"), "side", F.col("cell.value").alias("value"))
    return category_shares(long, KEYS + ["column"])


def monitoring_days(log: DataFrame) -> DataFrame:
    """The day each prediction is monitored under, chosen per series.

    If any row of a series carries a valid payload date, every row of it uses
    its payload date (null where it has none); otherwise every row uses the
    UTC day of ``created_at``.  The per-series choice is a small aggregate
    joined back, not a window over the series.
    """
    dated = log.withColumn("_payload_day", payload_day(parse_payload("features")))
    choice = dated.groupBy(*KEYS).agg(F.bool_or(F.col("_payload_day").isNotNull()).alias("_use_payload"))
    j = dated.join(choice, KEYS)
    day = F.when(F.col("_use_payload"), F.col("_payload_day")).otherwise(utc_day("created_at"))
    source = F.when(F.col("_use_payload"), F.lit("features")).otherwise(F.lit("created_at"))
    return j.withColumn("monitoring_day", day).withColumn("day_source", source).drop("_payload_day", "_use_payload")


def log_monitoring_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring day and its source for every logged prediction."""
    return monitoring_days(unique_log(spark, data_dir)).select("prediction_id", *KEYS, "monitoring_day", "day_source")


def validate_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each logged payload carries every required value, naming the faults."""
    log = unique_log(spark, data_dir)
    errors = payload_errors(parse_payload("features"), REQUIRED_FEATURES)
    return log.select("prediction_id", *KEYS, errors.alias("errors")).select(
        "prediction_id", *KEYS, (F.size("errors") == 0).alias("valid"), "errors")


def run_validate_logged_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write valid and rejected payload rows to separate outputs."""
    log = unique_log(spark, data_dir)
    checked = log.withColumn("errors", payload_errors(parse_payload("features"), REQUIRED_FEATURES))
    write_table(checked.filter(F.size("errors") == 0).drop("errors"), f"{out_dir}/valid.parquet")
    write_table(checked.filter(F.size("errors") > 0), f"{out_dir}/rejected.parquet")
    return validate_logged_features(spark, data_dir)


def read_log_range(spark: SparkSession, log_uri: str, first_day: str, last_day: str) -> DataFrame:
    """Rows of a log whose ``log_date`` lies in ``[first_day, last_day]``, unchanged.

    On a log stored partitioned by ``log_date`` the filter prunes partitions,
    so only the requested days are read; on a single file it is pushed to the
    Parquet reader's row-group statistics.
    """
    df = spark.read.parquet(log_uri)
    day = F.col("log_date")
    return df.filter((day >= F.lit(first_day).cast("date")) & (day <= F.lit(last_day).cast("date")))


def read_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's rows for 2024-10-01 to 2024-10-07, repeated rows kept."""
    log = read_log_range(spark, f"{data_dir.rstrip('/')}/forecast_log.parquet", "2024-10-01", "2024-10-07")
    return log.select("prediction_id", "created_at", "log_date", *KEYS, "model_name", "model_version",
                      "model_stage_or_alias", "request_source", "features", "prediction", "actual")
