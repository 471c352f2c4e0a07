"""Jobs over stored model releases: choosing the one for production and forecasting positions with the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.metrics import liquidity_profit, regression_aggs
from tideline.operators import releases as rel
from tideline.operators.evaluation import backtest_blocks
from tideline.operators.splits import three_way_split
from tideline.plans.features import feature_columns, fit_feature_pipeline, supervised_rows
from tideline.plans.features_sql import BUILD_FEATURE_TABLE_SQL, SPLIT_ASSIGNMENT_SQL
from tideline.plans.positions import DATE, KEYS, TARGET, clean_position_export
from tideline.sources.tables import load, write_table

METRICS = ["mae", "rmse", "mape", "r2", "profit"]


def release_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every usable release for every test row, all releases in one pass over the rows."""
    rows = supervised_rows(spark, data_dir)
    features = feature_columns(rows)
    test = three_way_split(rows, KEYS, [DATE], 0.2, 0.2).filter("split = 'test'")
    listed = rel.release_list(load(spark, data_dir, "model_releases").filter(rel.usable(features)))
    scored = test.select(*KEYS, DATE, TARGET, rel.value_map(features).alias("values")).join(listed)
    release = F.col("release")
    return scored.withColumn("release", F.explode("releases")).select(
        "release.model_version", *KEYS, DATE, TARGET, rel.forecast(release, F.col("values")).alias("prediction"))


def release_errors(forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, errors, R² and profit for each of ``keys``; R² is null where all actual values are equal."""
    sst = F.var_pop(TARGET) * F.count(TARGET)
    sse = F.sum(F.pow(F.col(TARGET) - F.col("prediction"), F.lit(2)))
    return forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *regression_aggs(TARGET, "prediction", with_r2=False),
        F.when(sst > 0, 1 - sse / sst).alias("r2"), F.sum(liquidity_profit(TARGET, "prediction")).alias("profit"))


def promoted(releases: DataFrame, errors: DataFrame) -> DataFrame:
    """Every release with its errors, whether it was promoted, and whether it is the one in production.

    Usable releases are visited in order of release.  One is promoted if none was before it, or if its mean absolute
    error is not above that of the last one promoted, which is the least error so far.
    """
    version = F.col("model_version").cast("string").alias("model_version")
    known = releases.select(version, "released_at").join(errors.withColumn("usable", F.lit(True)), "model_version", "left")
    place = F.struct("released_at", "model_version")
    # The history of all usable releases is one short list.
    history = known.filter("usable").agg(F.array_sort(F.collect_list(F.struct("released_at", "model_version", "mae"))).alias("history"))
    earlier = F.filter("history", lambda r: F.struct(r["released_at"].alias("released_at"), r["model_version"].alias("model_version")) < place)
    ranked = known.join(history).withColumn("earlier", earlier).withColumn("promoted", F.coalesce(
        F.col("usable") & ((F.size("earlier") == 0) | (F.col("mae") <= F.array_min(F.transform("earlier", lambda r: r["mae"])))), F.lit(False)))
    last = ranked.filter("promoted").agg(F.max_by("model_version", place).alias("last"))
    return ranked.join(last).select(
        "model_version", "released_at", F.coalesce("rows", F.lit(0)).alias("rows"), *METRICS, "promoted",
        F.coalesce(F.col("promoted") & (F.col("model_version") == F.col("last")), F.lit(False)).alias("is_production"))


def promote_best_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored release with its errors on the test days, whether it was promoted, and the one in production.

    A release that names unknown features, or lacks finite numbers, is not scored and never promoted.
    """
    releases = load(spark, data_dir, "model_releases")
    errors = release_errors(release_forecasts(spark, data_dir), ["model_version"])
    features = feature_columns(supervised_rows(spark, data_dir))
    unscored = releases.filter(rel.usable(features)).select(F.col("model_version").cast("string").alias("model_version")).join(
        errors, "model_version", "left")
    return promoted(releases, unscored.withColumn("rows", F.coalesce("rows", F.lit(0))))


def run_promote_best_release(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the decision, the release in production with its weights, and each release's errors and backtest blocks per portfolio."""
    write_table(promote_best_release(spark, data_dir), f"{out_dir}/releases.parquet")
    decided = spark.read.parquet(f"{out_dir}/releases.parquet")
    write_table(load(spark, data_dir, "model_releases").join(decided.filter("is_production").select("model_version"), "model_version", "left_semi"),
                f"{out_dir}/production.parquet")
    write_table(release_forecasts(spark, data_dir), f"{out_dir}/forecasts.parquet")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts.parquet")
    write_table(release_errors(forecasts, ["model_version", *KEYS]), f"{out_dir}/portfolio_errors.parquet")
    write_table(backtest_blocks(forecasts, ["model_version", *KEYS], DATE, actual=TARGET), f"{out_dir}/backtest.parquet")
    return decided


def latest_release(releases: DataFrame) -> DataFrame:
    """One row with the usable release released last in column ``release``, null if there is none."""
    return rel.release_list(releases).select(F.try_element_at("releases", F.lit(-1)).alias("release"))


def release_forecast_columns(release: Column, values: Column) -> list[Column]:
    """``model_version``, ``prediction`` and ``errors`` of rows with a feature map; rows with errors have no prediction."""
    errors = rel.faulty_features(release, values)
    return [release["model_version"].alias("model_version"), F.when(F.size(errors) == 0, rel.forecast(release, values)).alias("prediction"), errors.alias("errors")]


def forecast_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast of every cleaned portfolio day from the days before it, by the latest usable release.

    Days that lack one of its features have no forecast, and ``errors`` names the features.
    """
    pipeline, _ = fit_feature_pipeline(spark, data_dir)
    rows = pipeline.transform(clean_position_export(spark, data_dir))
    values = rel.value_map(pipeline.settings.feature_columns())
    release = latest_release(load(spark, data_dir, "model_releases"))
    return rows.select(*KEYS, DATE, values.alias("values")).join(release).select(*KEYS, DATE, *release_forecast_columns(F.col("release"), F.col("values")))


_FEATURES = """target_lag_1, target_lag_2, target_lag_7, target_rolling_mean_3, target_rolling_std_3, target_rolling_mean_7,
  target_rolling_std_7, target_rolling_mean_30, target_rolling_std_30, day_of_week, day_of_month, month, quarter, is_month_start,
  is_month_end, is_tax_day, income, outcome, is_working_day, tax_vat, tax_personal_income, tax_excise, tax_insurance, tax_profit,
  tax_property, tax_transport, tax_land, digitalization_level, age_0_14, age_15_64, age_65_plus, population_density, gdp_per_capita,
  unemployment_rate, consumer_confidence_index, inflation_rate, trade_balance, close, usd_rate"""

PROMOTE_RELEASES_SQL = f"""
WITH RECURSIVE b AS MATERIALIZED ({BUILD_FEATURE_TABLE_SQL}),
t AS MATERIALIZED (SELECT b.* FROM b JOIN ({SPLIT_ASSIGNMENT_SQL}) s USING (portfolio_code, date) WHERE s.split = 'test'),
v AS (SELECT portfolio_code, date, balance, feature, value::DOUBLE AS value FROM
      (SELECT portfolio_code, date, balance, {", ".join(f"{f.strip()}::DOUBLE AS {f.strip()}" for f in _FEATURES.split(","))} FROM t)
      UNPIVOT (value FOR feature IN ({_FEATURES}))),
w AS (SELECT model_version, released_at, intercept, u.feature, u.weight FROM (SELECT *, unnest(weights) AS u FROM model_releases)),
ok AS (SELECT model_version FROM w GROUP BY ALL
       HAVING bool_and(isfinite(intercept) AND weight IS NOT NULL AND isfinite(weight) AND feature IS NOT NULL AND feature IN (SELECT DISTINCT feature FROM v))),
p AS (SELECT model_version, any_value(balance) AS a, any_value(intercept) + sum(weight * value) AS p
      FROM w JOIN ok USING (model_version) JOIN v USING (feature) GROUP BY model_version, portfolio_code, date),
m AS (SELECT model_version, count(*) AS rows, avg(abs(a - p)) AS mae, sqrt(avg((a - p) ** 2)) AS rmse,
        avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS mape,
        CASE WHEN var_pop(a) > 0 THEN 1 - avg((a - p) ** 2) / var_pop(a) END AS r2,
        sum(0.215 * greatest(p, 0) + CASE WHEN a > p THEN 0.201 ELSE 0.22 END * (a - p)) AS profit
      FROM p GROUP BY model_version),
o AS (SELECT model_version, mae, row_number() OVER (ORDER BY released_at, model_version) AS k FROM m JOIN model_releases USING (model_version)),
walk AS (SELECT k, model_version, mae AS best, true AS promoted FROM o WHERE k = 1
         UNION ALL SELECT o.k, o.model_version, CASE WHEN o.mae <= best THEN o.mae ELSE best END, o.mae <= best
         FROM walk JOIN o ON o.k = walk.k + 1)
SELECT r.model_version, r.released_at, coalesce(m.rows, 0) AS rows, mae, rmse, mape, r2, profit, coalesce(promoted, false) AS promoted,
       coalesce(promoted AND k = (SELECT max(k) FROM walk WHERE promoted), false) AS is_production
FROM model_releases r LEFT JOIN m USING (model_version) LEFT JOIN walk USING (model_version)
"""
