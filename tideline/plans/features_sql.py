"""DuckDB statements stating what the feature-table jobs return."""

from __future__ import annotations

from tideline.plans.ledger import moving_average_report_sql
from tideline.plans.positions import CLEAN_EXPORT_SQL, DENSIFY_SQL
from tideline.plans.reference_data import TAX_EVENT_DATES_SQL
from tideline.plans.sql_blocks import iso

EXOG = ["income", "outcome", "is_working_day", "tax_vat", "tax_personal_income", "tax_excise", "tax_insurance",
        "tax_profit", "tax_property", "tax_transport", "tax_land", "digitalization_level", "age_0_14",
        "age_15_64", "age_65_plus", "population_density", "gdp_per_capita", "unemployment_rate",
        "consumer_confidence_index", "inflation_rate", "trade_balance", "close", "usd_rate"]
_IND = ["digitalization_level", "age_0_14", "age_15_64", "age_65_plus", "population_density", "gdp_per_capita",
        "unemployment_rate", "consumer_confidence_index", "inflation_rate", "trade_balance"]
RESEARCH_EXOG = _IND + ["close", "usd_rate"]


def _params_sql(src: str, cols: list[str]) -> str:
    parts = " UNION ALL ".join(f"SELECT portfolio_code, '{c}' AS feature, {c}::DOUBLE AS x FROM s" for c in cols)
    return f"""
(WITH s AS ({src}), l AS ({parts})
 SELECT portfolio_code, feature, count(DISTINCT x) AS n_distinct, count(DISTINCT x) > 2 AS scaled,
        avg(x) AS mean, stddev_pop(x) AS std FROM l GROUP BY ALL)"""


SCALING_PARAMS_SQL = f"SELECT * FROM {_params_sql(CLEAN_EXPORT_SQL, EXOG)}"


def _scaled(c: str, alias: str | None = None) -> str:
    return (f"CASE WHEN p_{c}.scaled THEN ({c}::DOUBLE - p_{c}.mean) / p_{c}.std ELSE {c}::DOUBLE END "
            f"AS {alias or c}")


def _param_joins(cols: list[str], src_alias: str) -> str:
    return "\n".join(f"LEFT JOIN pr p_{c} ON p_{c}.portfolio_code = {src_alias}.portfolio_code AND p_{c}.feature = '{c}'"
                     for c in cols)


_WINDOW_COLS = ",\n".join(
    ["lag(balance, 1) OVER w AS target_lag_1", "lag(balance, 2) OVER w AS target_lag_2",
     "lag(balance, 7) OVER w AS target_lag_7"]
    + [f"CASE WHEN count(balance) OVER w{n} = {n} THEN avg(balance) OVER w{n} END AS target_rolling_mean_{n},\n"
       f"CASE WHEN count(balance) OVER w{n} = {n} THEN stddev_samp(balance) OVER w{n} END AS target_rolling_std_{n}"
       for n in (3, 7, 30)])

_FEATURES = (["target_lag_1", "target_lag_2", "target_lag_7"]
             + [f"target_rolling_{s}_{n}" for n in (3, 7, 30) for s in ("mean", "std")]
             + ["day_of_week", "day_of_month", "month", "quarter", "is_month_start", "is_month_end", "is_tax_day"]
             + EXOG)

BUILD_FEATURE_TABLE_SQL = f"""
WITH c AS ({CLEAN_EXPORT_SQL}),
pr AS {_params_sql(CLEAN_EXPORT_SQL, EXOG)},
t AS ({TAX_EVENT_DATES_SQL}),
f AS (
  SELECT c.portfolio_code, c.date, c.balance,
  {_WINDOW_COLS},
  isodow(c.date)::INTEGER - 1 AS day_of_week, day(c.date)::INTEGER AS day_of_month, month(c.date)::INTEGER AS month,
  quarter(c.date)::INTEGER AS quarter, (day(c.date) = 1)::INTEGER AS is_month_start,
  (c.date = last_day(c.date))::INTEGER AS is_month_end,
  (c.date IN (SELECT date FROM t))::INTEGER AS is_tax_day,
  {", ".join(_scaled(x) for x in EXOG)}
  FROM c {_param_joins(EXOG, 'c')}
  WINDOW w AS (PARTITION BY c.portfolio_code ORDER BY c.date),
         w3 AS (PARTITION BY c.portfolio_code ORDER BY c.date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY c.portfolio_code ORDER BY c.date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY c.portfolio_code ORDER BY c.date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT * FROM f WHERE {" AND ".join(f"{x} IS NOT NULL" for x in _FEATURES)}
"""

_SUPERVISED = f"SELECT portfolio_code, date FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE balance IS NOT NULL"

SPLIT_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY portfolio_code ORDER BY date) AS rn,
                  count(*) OVER (PARTITION BY portfolio_code) AS n FROM ({_SUPERVISED})),
s AS (SELECT *, greatest(1, floor(n * 0.2::DOUBLE))::BIGINT AS k FROM r WHERE n >= 5)
SELECT portfolio_code, date, rn::INTEGER AS rn,
       CASE WHEN rn > n - k THEN 'test' WHEN rn > n - 2 * k THEN 'validation' ELSE 'train' END AS split
FROM s
"""

EXPANDING_FOLDS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY portfolio_code ORDER BY date) AS rn,
                  count(*) OVER (PARTITION BY portfolio_code) AS n FROM ({_SUPERVISED})),
f AS (SELECT r.*, i AS fold, n // 6 AS t, n - (5 - i) * (n // 6) AS e FROM r, range(0, 5) AS g(i) WHERE n // 6 > 0)
SELECT portfolio_code, fold::INTEGER AS fold, date, CASE WHEN rn <= e THEN 'train' ELSE 'test' END AS role
FROM f WHERE rn <= e + t
"""

_DENSE_RESEARCH = f"""
WITH c AS ({CLEAN_EXPORT_SQL}), d AS ({DENSIFY_SQL})
SELECT d.portfolio_code, d.date, d.balance, d.income, d.outcome, d.close,
       {", ".join("c." + x for x in _IND)}, c.usd_rate
FROM d LEFT JOIN c USING (portfolio_code, date)
"""

_RESEARCH_FEATURES = ([f"{c}_lag{k}" for c in ("balance", "income", "outcome") for k in (1, 2, 3, 7)]
                      + [f"{c}_ma{w}" for c in ("balance", "income", "outcome") for w in (3, 7, 30)]
                      + ["month", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"]
                      + [f"dow_{i}" for i in range(7)] + RESEARCH_EXOG + ["tax_day"])

RESEARCH_FEATURES_SQL = f"""
WITH d AS ({_DENSE_RESEARCH}),
pr AS {_params_sql(_DENSE_RESEARCH, RESEARCH_EXOG)},
t AS ({TAX_EVENT_DATES_SQL}),
f AS (
  SELECT d.portfolio_code, d.date, d.balance,
  {", ".join(f"lag({c}, {k}) OVER w AS {c}_lag{k}" for c in ("balance", "income", "outcome") for k in (1, 2, 3, 7))},
  {", ".join(f"avg({c}) OVER w{n} AS {c}_ma{n}" for c in ("balance", "income", "outcome") for n in (3, 7, 30))},
  month(d.date)::INTEGER AS month,
  sin((isodow(d.date) - 1)::DOUBLE * 2 * pi() / 7) AS day_of_week_sin, cos((isodow(d.date) - 1)::DOUBLE * 2 * pi() / 7) AS day_of_week_cos,
  sin(month(d.date)::DOUBLE * 2 * pi() / 12) AS month_sin, cos(month(d.date)::DOUBLE * 2 * pi() / 12) AS month_cos,
  {", ".join(f"(isodow(d.date) - 1 = {i})::INTEGER AS dow_{i}" for i in range(7))},
  {", ".join(_scaled(x) for x in RESEARCH_EXOG)},
  (d.date IN (SELECT date FROM t))::INTEGER AS tax_day
  FROM d {_param_joins(RESEARCH_EXOG, 'd')}
  WINDOW w AS (PARTITION BY d.portfolio_code ORDER BY d.date),
         w3 AS (PARTITION BY d.portfolio_code ORDER BY d.date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY d.portfolio_code ORDER BY d.date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY d.portfolio_code ORDER BY d.date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
ff AS (SELECT portfolio_code, date, balance,
  {", ".join(f"last_value({x} IGNORE NULLS) OVER wf AS {x}" for x in _RESEARCH_FEATURES)}
  FROM f WINDOW wf AS (PARTITION BY portfolio_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM ff WHERE balance IS NOT NULL AND {" AND ".join(f"{x} IS NOT NULL" for x in _RESEARCH_FEATURES)}
"""

FILL_USD_SQL = f"""
WITH d AS ({DENSIFY_SQL}),
u AS (SELECT rate_date, rate FROM fx_rates WHERE currency = 'USD'
      QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY published_at DESC, rate DESC NULLS LAST) = 1),
j AS (SELECT d.portfolio_code, d.date, d.balance, u.rate, CASE WHEN u.rate IS NOT NULL THEN d.date END AS rd
      FROM d LEFT JOIN u ON u.rate_date = d.date)
SELECT portfolio_code, date, balance,
       last_value(rate IGNORE NULLS) OVER wf AS usd_rate, last_value(rd IGNORE NULLS) OVER wf AS rate_date
FROM j WINDOW wf AS (PARTITION BY portfolio_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_CLEAN_BALANCE = f"SELECT portfolio_code, date, balance FROM ({CLEAN_EXPORT_SQL})"

MOVING_AVERAGE_REPORT_SQL = moving_average_report_sql(_CLEAN_BALANCE, "portfolio_code", "date")

BACKTEST_BLOCKS_SQL = f"""
WITH s AS ({_CLEAN_BALANCE}),
p AS (SELECT portfolio_code, date, balance,
        CASE WHEN count(balance) OVER w = 7 THEN avg(balance) OVER w END AS prediction
      FROM s WINDOW w AS (PARTITION BY portfolio_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, row_number() OVER (PARTITION BY portfolio_code ORDER BY date) AS rn0, count(*) OVER (PARTITION BY portfolio_code) AS n0
      FROM p WHERE prediction IS NOT NULL AND balance IS NOT NULL),
e AS (SELECT * FROM k WHERE n0 >= 2 AND rn0 > least(greatest(1, floor(n0 * 0.8::DOUBLE)), n0 - 1)),
b AS (SELECT *, row_number() OVER (PARTITION BY portfolio_code ORDER BY date) AS rn, count(*) OVER (PARTITION BY portfolio_code) AS n FROM e),
g AS (SELECT *, (least(floor((rn - 1) / greatest(10, floor(n / 3))), 2) + 1)::INTEGER AS block FROM b)
SELECT portfolio_code, block, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       avg(abs(balance - prediction)) AS mae, sqrt(avg((balance - prediction) * (balance - prediction))) AS rmse,
       avg(CASE WHEN balance <> 0 THEN abs(balance - prediction) / abs(balance) END) AS mape,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(balance) = 0 THEN CASE WHEN sum((balance - prediction) * (balance - prediction)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((balance - prediction) * (balance - prediction)) / (var_pop(balance) * count(*)) END AS r2
FROM g GROUP BY ALL HAVING count(*) >= 10
"""
