"""The next day's net flow of every account series, by one model learned over all of them."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.evaluation import latest_share, moving_average_forecast
from tideline.operators.features import calendar_columns, lag_columns, rolling_columns, weekday_dummies
from tideline.operators.joins import day_flag
from tideline.operators.models import assembled
from tideline.plans.ledger import DAY, KEYS, daily_balance
from tideline.plans.reference_data import decode_work_calendar, tax_event_dates
from tideline.session import scratch_dir
from tideline.sources.tables import write_table

LAGS, WINDOWS = (1, 2, 7), (3, 7, 30)
FLOWS = [*(f"lag_{k}" for k in LAGS), *(f"mean_{w}" for w in WINDOWS), "mean_before", "mean_weekday"]
CALENDAR = [*(f"dow_{i}" for i in range(6)), "is_working_day", "is_tax_day", "is_month_start", "is_month_end"]
# Flows are taken in units of the series' usual size, and never as more than so many.
MOST = 10.0


def in_units(flow: Column) -> Column:
    """A flow in units of the series' mean absolute flow so far; 0 if unknown or nothing has flowed."""
    return F.coalesce(F.greatest(F.least(F.try_divide(flow, F.col("usual")), F.lit(MOST)), F.lit(-MOST)), F.lit(0.0))


def next_day_rows(daily: DataFrame, work_days: DataFrame, tax_days: DataFrame) -> DataFrame:
    """Every day of every series, and the day after its last, with what is known when the day begins.

    Flows (lags, means of the days before, mean of the same weekday before) are in units of ``usual``, the mean
    absolute flow before the day, so that series of any size share one model; the target is ``units``.
    """
    coming = daily.groupBy(*KEYS).agg(F.date_add(F.max(DAY), 1).alias(DAY)).withColumn("balance", F.lit(None).cast("double"))
    rows = daily.select(*KEYS, DAY, "balance").unionByName(coming).withColumn("weekday", F.weekday(DAY))
    before = Window.partitionBy(*KEYS).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    same_weekday = Window.partitionBy(*KEYS, "weekday").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    flows = rows.select("*", *lag_columns(KEYS, DAY, "balance", LAGS, "lag_{k}"),
                        *rolling_columns(KEYS, DAY, "balance", WINDOWS, "mean_{w}", None, complete=False),
                        F.avg("balance").over(before).alias("mean_before"), F.avg("balance").over(same_weekday).alias("mean_weekday"),
                        F.avg(F.abs("balance")).over(before).alias("usual"))
    scaled = flows.select(*KEYS, DAY, "balance", "usual", *(in_units(F.col(c)).alias(c) for c in FLOWS), in_units(F.col("balance")).alias("units"),
                          *weekday_dummies(DAY), *(c for c in calendar_columns(DAY)))
    return day_flag(day_flag(scaled, DAY, work_days, "date", "is_working_day"), DAY, tax_days, "date", "is_tax_day")


def fitted(rows: DataFrame) -> LinearRegressionModel | None:
    """A linear model of ``units`` under Huber's loss, which the rare very large flows cannot bend.

    There is none if no day follows another with a flow.
    """
    known = assembled(rows.filter("balance is not null and usual > 0"), FLOWS + CALENDAR)
    if known.isEmpty():
        return None
    return LinearRegression(featuresCol="features_vec", labelCol="units", loss="huber", epsilon=1.1, regParam=0.01).fit(known)


def forecasts(model: LinearRegressionModel | None, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` in money: 0 without a model, or where nothing has flowed."""
    scored = model.transform(assembled(rows, FLOWS + CALENDAR)).drop("features_vec") if model else rows.withColumn("prediction", F.lit(0.0))
    return scored.withColumn("prediction", F.col("prediction") * F.coalesce("usual", F.lit(0.0)))


def evaluated_days(daily: DataFrame) -> DataFrame:
    """The latest fifth of each series' days with a 7-day moving average, which is ``baseline``."""
    averaged = moving_average_forecast(daily, KEYS, DAY, "balance", 7).filter("prediction is not null and balance is not null")
    return latest_share(averaged, KEYS, DAY).select(*KEYS, DAY, F.col("prediction").alias("baseline"))


def train_and_forecast(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, LinearRegressionModel | None]:
    """The coming day's forecasts, the evaluated days with both forecasts, and the model fitted on all days.

    The evaluated days are forecast by a model that was fitted without any of them.
    """
    folder = scratch_dir(spark, "ledger-forecast")
    write_table(daily_balance(spark, data_dir), f"{folder}/daily.parquet")
    daily = spark.read.parquet(f"{folder}/daily.parquet")
    work_days = decode_work_calendar(spark, data_dir).filter("is_working = 1")
    rows = next_day_rows(daily, work_days, tax_event_dates(spark, data_dir)).join(evaluated_days(daily), [*KEYS, DAY], "left")
    write_table(rows, f"{folder}/rows.parquet")
    rows = spark.read.parquet(f"{folder}/rows.parquet")
    held_out = forecasts(fitted(rows.filter("baseline is null")), rows.filter("baseline is not null"))
    model = fitted(rows)
    coming = forecasts(model, rows.filter("balance is null"))
    return coming.select(*KEYS, F.col(DAY).alias("forecast_date"), "prediction"), held_out.select(*KEYS, DAY, "balance", "prediction", "baseline"), model


def with_past_errors(coming: DataFrame, held_out: DataFrame) -> DataFrame:
    errors = held_out.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("holdout_rows"), F.avg(F.abs(F.col("balance") - F.col("prediction"))).alias("holdout_mae"),
                                         F.avg(F.abs(F.col("balance") - F.col("baseline"))).alias("baseline_mae"))
    return coming.join(errors, KEYS, "left").withColumn("holdout_rows", F.coalesce("holdout_rows", F.lit(0)))


def forecast_ledger_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The net flow expected on the day after each series' last, with the model's past error and the moving average's."""
    coming, held_out, _ = train_and_forecast(spark, data_dir)
    return with_past_errors(coming, held_out)


def run_forecast_ledger_next_day(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save the fitted model, write the evaluated days' forecasts beside their actual flows, and write the report."""
    coming, held_out, model = train_and_forecast(spark, data_dir)
    if model:
        model.write().overwrite().save(f"{out_dir}/model")
    write_table(held_out, f"{out_dir}/holdout.parquet")
    write_table(with_past_errors(coming, spark.read.parquet(f"{out_dir}/holdout.parquet")), f"{out_dir}/forecasts.parquet")
    return spark.read.parquet(f"{out_dir}/forecasts.parquet")
