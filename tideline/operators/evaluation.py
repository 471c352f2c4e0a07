"""Forecast evaluation: error metrics, profit, backtest blocks and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.metrics import DEFAULT_KEY_RATE, liquidity_profit, regression_aggs
from tideline.operators.cleaning import q
from tideline.operators.splits import holdout_train_size, with_positions


def moving_average_forecast(df: DataFrame, keys: list[str], order: str, target: str,
                            window: int = 7, out_col: str = "prediction") -> DataFrame:
    """Mean of the ``window`` previous rows' target; null unless all are present."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(q(order)).rowsBetween(-window, -1)
    return df.withColumn(out_col, F.when(F.count(q(target)).over(w) == window, F.avg(q(target)).over(w)))


def latest_share(df: DataFrame, keys: list[str], order: str, validation_size: float = 0.2) -> DataFrame:
    """Keep the rows after the first ``max(1, floor(0.8 n))`` of each series (at most n - 1).

    Series with fewer than 2 rows give nothing.  Adds ``rn`` (1-based, over the
    kept rows' series) for later blocking.
    """
    p = with_positions(df, keys, [order], "_rn", "_n").filter(F.col("_n") >= 2)
    train = holdout_train_size(F.col("_n"), validation_size)
    return (p.filter(F.col("_rn") > train).withColumn("rn", (F.col("_rn") - train).cast("int"))
            .drop("_rn", "_n"))


def evaluation_report(df: DataFrame, keys: list[str], actual: str = "actual", prediction: str = "prediction",
                      key_rate: float = DEFAULT_KEY_RATE) -> DataFrame:
    """Per key: rows, MAE, RMSE, MAPE, R², total profit and the key rate."""
    return df.groupBy(*[q(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"), *regression_aggs(actual, prediction),
        F.sum(liquidity_profit(actual, prediction, key_rate)).alias("profit"),
        F.lit(float(key_rate)).alias("key_rate"))


def backtest_blocks(df: DataFrame, keys: list[str], order: str, actual: str = "actual",
                    prediction: str = "prediction", n_windows: int = 3, min_window: int = 10) -> DataFrame:
    """Metrics over consecutive time blocks of ``max(min_window, n // n_windows)`` rows.

    The last block takes the remainder and blocks shorter than ``min_window``
    are left out.  No refit: the given predictions are scored per block.
    """
    p = with_positions(df, keys, [order], "_rn", "_n")
    size = F.greatest(F.lit(min_window), F.floor(F.col("_n") / n_windows))
    block = F.least(F.floor((F.col("_rn") - 1) / size), F.lit(n_windows - 1)) + 1
    blocked = p.withColumn("block", block.cast("int"))
    out = blocked.groupBy(*[q(k) for k in keys], "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min(q(order)).alias("first_date"), F.max(q(order)).alias("last_date"),
        *regression_aggs(actual, prediction))
    return out.filter(F.col("rows") >= min_window)


def promotion_decision(candidate: DataFrame, incumbent: DataFrame, keys: list[str], metric: str = "mae",
                       min_improvement: float = 0.0) -> DataFrame:
    """Promote when there is no incumbent or ``candidate <= incumbent - min_improvement``.

    Only error metrics where lower is better (MAE, RMSE, MAPE) qualify.
    """
    if metric not in ("mae", "rmse", "mape"):
        raise ValueError(f"promotion needs an error metric, got {metric}")
    c = candidate.select(*keys, F.col(metric).alias("candidate_" + metric))
    i = incumbent.select(*keys, F.col(metric).alias("incumbent_" + metric))
    j = c.join(i, keys, "left")
    promote = (F.col("incumbent_" + metric).isNull()
               | (F.col("candidate_" + metric) <= F.col("incumbent_" + metric) - F.lit(min_improvement)))
    return j.withColumn("promote", F.coalesce(promote, F.lit(False)))
