"""DuckDB statements stating what the data-monitoring jobs return."""

from __future__ import annotations

from tideline.plans.ledger import ROLLUP_SQL
from tideline.plans.sql_blocks import iso, psi_sql

NUMERIC = ["balance", "income", "outcome", "is_working_day", "tax_vat", "tax_personal_income", "tax_excise",
           "tax_insurance", "tax_profit", "tax_property", "tax_transport", "tax_land", "digitalization_level",
           "age_0_14", "age_15_64", "age_65_plus", "population_density", "gdp_per_capita", "unemployment_rate",
           "consumer_confidence_index", "inflation_rate", "trade_balance", "close", "usd_rate"]

_ROWS = f"""SELECT *, CASE WHEN {iso('position_date')} < DATE '2024-07-01' THEN 'baseline' ELSE 'current' END AS side
FROM position_days"""

LONG_VALUES = " UNION ALL ".join(
    f"SELECT portfolio_code, '{c}' AS \"column\", side, try_cast({c} AS DOUBLE) AS x FROM ({_ROWS}) WHERE {c} IS NOT NULL"
    for c in NUMERIC)

DISTRIBUTION_SHIFT_SQL = f"""
WITH l AS ({LONG_VALUES}),
a AS (SELECT portfolio_code, "column",
        count(*) FILTER (WHERE side = 'baseline') AS nb, count(*) FILTER (WHERE side = 'current') AS nc,
        avg(x) FILTER (WHERE side = 'baseline') AS mb, avg(x) FILTER (WHERE side = 'current') AS mc,
        stddev_samp(x) FILTER (WHERE side = 'baseline') AS sb, stddev_samp(x) FILTER (WHERE side = 'current') AS sc
      FROM l GROUP BY ALL),
r AS (SELECT portfolio_code, "column",
        CASE WHEN nb >= 2 AND nc >= 2 THEN abs(mc - mb) / greatest(sb, 1e-6) END AS mean_shift,
        CASE WHEN nb >= 2 AND nc >= 2 THEN sc / greatest(sb, 1e-6) END AS std_ratio FROM a)
SELECT *, coalesce(mean_shift >= 3, false) AS shift_warning FROM r
"""

_PSI = psi_sql(LONG_VALUES, ["portfolio_code", '"column"'], 10)

NUMERIC_DRIFT_SQL = f"""
WITH l AS ({LONG_VALUES}),
p AS ({_PSI}),
c AS (SELECT portfolio_code, "column", x, count(*) FILTER (WHERE side = 'baseline') AS nb,
             count(*) FILTER (WHERE side = 'current') AS nc FROM l GROUP BY ALL),
k AS (SELECT *, sum(nb) OVER w AS cb, sum(nc) OVER w AS cc, sum(nb) OVER g AS n, sum(nc) OVER g AS m
      FROM c WINDOW w AS (PARTITION BY portfolio_code, "column" ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    g AS (PARTITION BY portfolio_code, "column")),
ks AS (SELECT portfolio_code, "column", CASE WHEN any_value(n) >= 2 AND any_value(m) >= 2
              THEN max(abs(cb * m - cc * n))::DOUBLE / (any_value(n)::DOUBLE * any_value(m)::DOUBLE) END AS ks_d
       FROM k GROUP BY ALL),
mo AS (SELECT portfolio_code, "column", avg(x) FILTER (WHERE side = 'baseline') AS base_mean,
              avg(x) FILTER (WHERE side = 'current') AS cur_mean,
              stddev_samp(x) FILTER (WHERE side = 'baseline') AS base_std,
              stddev_samp(x) FILTER (WHERE side = 'current') AS cur_std FROM l GROUP BY ALL)
SELECT mo.portfolio_code, mo."column", p.psi, ks.ks_d, base_mean, cur_mean, base_std, cur_std,
       CASE WHEN p.psi >= 0.25 THEN 'critical' WHEN p.psi >= 0.1 THEN 'warning' ELSE 'ok' END AS status
FROM mo LEFT JOIN p USING (portfolio_code, "column") LEFT JOIN ks USING (portfolio_code, "column")
"""

_FLOW_VALUES = f"""SELECT series_code, CASE WHEN value_day < DATE '2024-07-01' THEN 'baseline' ELSE 'current' END AS side,
balance::DOUBLE AS x FROM ({ROLLUP_SQL}) WHERE value_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

LEDGER_FLOW_DRIFT_SQL = f"""
WITH p AS ({psi_sql(_FLOW_VALUES, ['series_code'], 10)})
SELECT series_code, baseline_n, current_n, psi,
       CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' ELSE 'ok' END AS status FROM p
"""

_ALL_COLUMNS = ["portfolio_code", "position_date", "balance", "income", "outcome", "day_type"] + NUMERIC[3:]
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _ALL_COLUMNS)
_DAY = iso("position_date")

MONITOR_DATA_SQL = f"""
WITH rows AS (SELECT *, {_DAY} AS day,
                CASE WHEN {_DAY} < DATE '2024-07-01' THEN 'baseline' ELSE 'current' END AS side FROM position_days),
base AS (SELECT portfolio_code,
           count(*) FILTER (WHERE side = 'current') AS current_rows,
           count(*) FILTER (WHERE side = 'baseline') AS baseline_rows,
           count(*) FILTER (WHERE side = 'current' AND day IS NULL) AS invalid,
           count(*) FILTER (WHERE side = 'current' AND ({_ANY_NULL})) AS missing
         FROM rows GROUP BY ALL),
dups AS (SELECT portfolio_code, max(n) AS most FROM (
           SELECT portfolio_code, day, count(*) AS n FROM rows WHERE side = 'current' AND day IS NOT NULL GROUP BY ALL)
         GROUP BY ALL),
shift AS (SELECT portfolio_code, min("column") AS shift_col FROM ({DISTRIBUTION_SHIFT_SQL}) WHERE shift_warning GROUP BY ALL),
drift AS (SELECT * FROM ({NUMERIC_DRIFT_SQL})),
fc AS (SELECT portfolio_code, min("column") FILTER (WHERE psi >= 0.25) AS first_crit,
              count(*) FILTER (WHERE psi >= 0.1 AND psi < 0.25) AS n_warn FROM drift GROUP BY ALL),
dr AS (SELECT d.portfolio_code,
              list('data_drift:' || d."column" || ':psi>critical') FILTER (WHERE d.psi >= 0.25) AS crit,
              list('data_drift:' || d."column" || ':psi>threshold')
                FILTER (WHERE d.psi >= 0.1 AND d.psi < 0.25 AND (fc.first_crit IS NULL OR d."column" < fc.first_crit)) AS warn
       FROM drift d JOIN fc USING (portfolio_code) GROUP BY ALL),
cc AS (SELECT portfolio_code, day_type, count(*) FILTER (WHERE side = 'baseline') AS b,
              count(*) FILTER (WHERE side = 'current') AS c FROM rows GROUP BY ALL),
cs AS (SELECT portfolio_code, max(abs(CASE WHEN tc > 0 THEN c / tc ELSE 0 END - CASE WHEN tb > 0 THEN b / tb ELSE 0 END)) AS cat_delta
       FROM (SELECT *, sum(b) OVER (PARTITION BY portfolio_code) AS tb, sum(c) OVER (PARTITION BY portfolio_code) AS tc FROM cc)
       GROUP BY ALL),
j AS (SELECT base.*, coalesce(dups.most >= 2, false) AS dup, shift.shift_col, fc.first_crit, coalesce(fc.n_warn, 0) AS n_warn,
             coalesce(dr.crit, []) AS crit, coalesce(dr.warn, []) AS warn, coalesce(cs.cat_delta >= 0.2, false) AS cat_warn
      FROM base LEFT JOIN dups USING (portfolio_code) LEFT JOIN shift USING (portfolio_code)
      LEFT JOIN fc USING (portfolio_code) LEFT JOIN dr USING (portfolio_code) LEFT JOIN cs USING (portfolio_code)),
f AS (SELECT *, current_rows < 30 AS few, invalid > 0 AS bad_dates, missing > 0 AS has_missing, baseline_rows > 0 AS has_base,
             (current_rows < 30 OR invalid > 0 OR dup) AS qc FROM j),
g AS (SELECT *, has_base AND NOT qc AND NOT has_missing AND shift_col IS NOT NULL AS shift_reason,
             has_base AND first_crit IS NOT NULL AS dc, has_base AND (n_warn > 0 OR cat_warn) AS dw FROM f),
h AS (SELECT *,
        CASE WHEN qc THEN 2 WHEN has_missing OR shift_reason THEN 1 ELSE 0 END AS q_rank,
        CASE WHEN dc THEN 2 WHEN dw OR NOT has_base THEN 1 ELSE 0 END AS d_rank,
        list_concat(
          CASE WHEN few THEN ['data_quality:row_count<min_rows'] ELSE [] END,
          CASE WHEN bad_dates THEN ['data_quality:invalid_dates'] ELSE [] END,
          CASE WHEN dup THEN ['data_quality:duplicate_dates'] ELSE [] END,
          CASE WHEN NOT qc AND has_missing THEN ['data_quality:missing_values'] ELSE [] END,
          CASE WHEN shift_reason THEN ['data_quality:' || shift_col || ':mean_shift'] ELSE [] END,
          CASE WHEN qc THEN ['alert:data_quality_critical'] ELSE [] END,
          CASE WHEN has_base THEN list_concat(crit, warn,
                 CASE WHEN cat_warn THEN ['data_drift:day_type:category_share_delta'] ELSE [] END)
               ELSE ['data_drift:missing_reference_data'] END) AS all_reasons
      FROM g)
SELECT portfolio_code,
       CASE greatest(q_rank, d_rank) WHEN 2 THEN 'critical' WHEN 1 THEN 'warning' ELSE 'ok' END AS status,
       dc AND NOT qc AS need_retrain, list_sort(list_distinct(all_reasons)) AS reasons, current_rows, baseline_rows
FROM h
"""

RETRAIN_DATA_ONLY_SQL = f"""
WITH m AS ({MONITOR_DATA_SQL}),
d AS (SELECT *,
        status = 'critical' AND len(list_filter(reasons, lambda r: starts_with(r, 'data_quality:') OR starts_with(r, 'alert:'))) > 0 AS bad,
        current_rows < 30 OR len(list_filter(reasons, lambda r: contains(r, 'row_count<min_rows'))) > 0 AS few,
        need_retrain OR (status = 'critical' AND len(list_filter(reasons, lambda r: starts_with(r, 'data_drift:'))) > 0) AS drift
      FROM m)
SELECT portfolio_code,
       CASE WHEN bad THEN 'blocked' WHEN few THEN 'skip' WHEN drift THEN 'retrain' ELSE 'skip' END AS decision,
       NOT bad AND NOT few AND drift AS need_retrain,
       list_sort(list_distinct(list_concat(reasons,
         CASE WHEN bad THEN ['blocked:data_quality_critical', 'blocked:retrain_on_bad_data_forbidden']
              WHEN few THEN ['skip:not_enough_rows'] WHEN drift THEN ['data_drift:critical'] ELSE [] END))) AS reasons,
       ['data'] AS reports_used
FROM d
"""
