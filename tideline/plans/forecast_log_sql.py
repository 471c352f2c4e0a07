"""DuckDB statements stating what the forecast-log jobs return."""

from __future__ import annotations

from tideline.plans.sql_blocks import iso, psi_sql, quantiles_sql, utc_day

UNIQUE_LOG = "SELECT * FROM forecast_log QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY created_at) = 1"
_SIDE = "CASE WHEN created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'baseline' ELSE 'current' END"

_UPSERT_WITH_VERSION = f"""
WITH l AS ({UNIQUE_LOG}),
ida AS (SELECT prediction_id, actual FROM forecast_actuals WHERE prediction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY loaded_at DESC, actual DESC NULLS LAST) = 1),
da AS (SELECT series_code, obs_date, actual FROM forecast_actuals WHERE prediction_id IS NULL
       QUALIFY row_number() OVER (PARTITION BY series_code, obs_date ORDER BY loaded_at DESC, actual DESC NULLS LAST) = 1)
SELECT l.prediction_id, l.series_code, l.created_at, l.prediction,
       CASE WHEN l.actual IS NOT NULL THEN l.actual WHEN ida.prediction_id IS NOT NULL THEN ida.actual
            WHEN da.series_code IS NOT NULL THEN da.actual END AS actual,
       CASE WHEN l.actual IS NOT NULL THEN 'log' WHEN ida.prediction_id IS NOT NULL THEN 'id'
            WHEN da.series_code IS NOT NULL THEN 'date' END AS actual_source,
       l.model_version
FROM l LEFT JOIN ida USING (prediction_id)
LEFT JOIN da ON da.series_code = l.series_code AND da.obs_date = {utc_day('l.created_at')}
"""

UPSERT_ACTUALS_SQL = f"""
SELECT prediction_id, series_code, created_at, prediction, actual, actual_source FROM ({_UPSERT_WITH_VERSION})
"""

_PAIRS = f"SELECT * FROM ({_UPSERT_WITH_VERSION}) WHERE prediction IS NOT NULL AND actual IS NOT NULL"

ACCURACY_SQL = f"""
SELECT series_code, model_version, count(*) AS n, avg(abs(actual - prediction)) AS mae,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
       avg(CASE WHEN actual <> 0 THEN abs(actual - prediction) / abs(actual) END) AS mape
FROM ({_PAIRS}) GROUP BY ALL
"""

PROFIT_SQL = f"""
SELECT series_code, {utc_day('created_at')} AS day, count(*) AS n,
       sum(0.215 * greatest(prediction, 0) + CASE WHEN actual - prediction > 0 THEN 0.201 ELSE 0.22 END * (actual - prediction)) AS profit
FROM ({_PAIRS}) GROUP BY ALL
"""

MAE_DEGRADATION_SQL = f"""
WITH m AS (SELECT series_code,
             avg(abs(actual - prediction)) FILTER (WHERE {_SIDE} = 'current') AS current_mae,
             avg(abs(actual - prediction)) FILTER (WHERE {_SIDE} = 'baseline') AS baseline_mae
           FROM ({_PAIRS}) GROUP BY ALL)
SELECT series_code, current_mae, baseline_mae,
       CASE WHEN baseline_mae <> 0 THEN current_mae / baseline_mae END AS ratio,
       coalesce(CASE WHEN baseline_mae <> 0 THEN current_mae / baseline_mae END >= 1.2, false) AS fires
FROM m
"""

PROMOTION_SQL = f"""
WITH a AS ({ACCURACY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY try_cast(model_version AS DOUBLE) DESC) AS k FROM a)
SELECT c.series_code, c.model_version AS candidate_version, i.model_version AS incumbent_version,
       c.mae AS candidate_mae, i.mae AS incumbent_mae, (i.mae IS NULL OR c.mae <= i.mae - 0) AS promote
FROM r c LEFT JOIN r i ON i.series_code = c.series_code AND i.k = 2 WHERE c.k = 1
"""

_VALUES = f"SELECT series_code, {_SIDE} AS side, prediction AS x FROM ({UNIQUE_LOG}) WHERE prediction IS NOT NULL"

PSI_SQL = psi_sql(_VALUES, ["series_code"], 10)

_DAILY_VALUES = f"SELECT series_code, log_date, prediction FROM ({UNIQUE_LOG}) WHERE prediction IS NOT NULL"

SUMMARY_DAILY_SQL = f"""
WITH v AS ({_DAILY_VALUES}),
q AS {quantiles_sql(_DAILY_VALUES, ['series_code', 'log_date'], 'prediction', [0.25, 0.5, 0.75])},
w AS (SELECT series_code, log_date, max(qv) FILTER (WHERE lvl = 0.25) AS q1, max(qv) FILTER (WHERE lvl = 0.5) AS med,
             max(qv) FILTER (WHERE lvl = 0.75) AS q3 FROM q GROUP BY ALL)
SELECT series_code, log_date, count(*) AS n, avg(prediction) AS mean, any_value(med) AS median,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(prediction) END AS std,
       CASE WHEN any_value(q3 - q1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE prediction < q1 - 1.5 * (q3 - q1) OR prediction > q3 + 1.5 * (q3 - q1))::DOUBLE / count(*) END AS outlier_share
FROM v JOIN w USING (series_code, log_date) GROUP BY ALL
"""

CATEGORICAL_DRIFT_SQL = f"""
WITH l AS (SELECT series_code, {_SIDE} AS side, model_name, model_version, model_stage_or_alias, request_source FROM ({UNIQUE_LOG})),
long AS (SELECT series_code, side, 'model_name' AS "column", model_name AS value FROM l
         UNION ALL SELECT series_code, side, 'model_version', model_version FROM l
         UNION ALL SELECT series_code, side, 'model_stage_or_alias', model_stage_or_alias FROM l
         UNION ALL SELECT series_code, side, 'request_source', request_source FROM l),
c AS (SELECT series_code, "column", value, count(*) FILTER (WHERE side = 'baseline') AS b,
             count(*) FILTER (WHERE side = 'current') AS c FROM long GROUP BY ALL),
s AS (SELECT *, sum(b) OVER g AS tb, sum(c) OVER g AS tc FROM c WINDOW g AS (PARTITION BY series_code, "column")),
d AS (SELECT series_code, "column", value,
             CASE WHEN tb > 0 THEN b / tb ELSE 0.0 END AS base_share,
             CASE WHEN tc > 0 THEN c / tc ELSE 0.0 END AS cur_share FROM s)
SELECT *, abs(cur_share - base_share) AS delta,
       max(abs(cur_share - base_share)) OVER (PARTITION BY series_code, "column") >= 0.2 AS column_warning
FROM d
"""

# Payloads may use single quotes; the statement reads them as JSON after swapping quotes.
_FIXED = "replace(features, chr(39), chr(34))"
_PAYLOAD_DAY = iso(f"json_extract_string({_FIXED}, '$.date')")

MONITORING_DATE_SQL = f"""
WITH l AS (SELECT prediction_id, series_code, created_at,
                  CASE WHEN json_valid({_FIXED}) AND json_type({_FIXED}) = 'OBJECT' THEN {_PAYLOAD_DAY} END AS pday
           FROM ({UNIQUE_LOG})),
c AS (SELECT series_code, bool_or(pday IS NOT NULL) AS use_payload FROM l GROUP BY ALL)
SELECT prediction_id, series_code,
       CASE WHEN use_payload THEN pday ELSE {utc_day('created_at')} END AS monitoring_day,
       CASE WHEN use_payload THEN 'features' ELSE 'created_at' END AS day_source
FROM l JOIN c USING (series_code)
"""

READ_LOG_DAYS_SQL = """
SELECT * FROM forecast_log WHERE log_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-07'
"""


def _validate_sql() -> str:
    from tideline.plans.forecast_log import REQUIRED_FEATURES

    checks = []
    for name in sorted(REQUIRED_FEATURES):
        v = f"try_cast(json_extract_string(j, '$.{name}') AS DOUBLE)"
        checks.append(f"CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN '{name}' END")
    listed = "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"
    return f"""
WITH p AS (SELECT prediction_id, series_code, {_FIXED} AS j FROM ({UNIQUE_LOG})),
e AS (SELECT prediction_id, series_code,
        CASE WHEN j IS NULL OR NOT json_valid(j) OR json_type(j) <> 'OBJECT' THEN ['features'] ELSE {listed} END AS errors
      FROM p)
SELECT prediction_id, series_code, len(errors) = 0 AS valid, errors FROM e
"""


VALIDATE_FEATURES_SQL = _validate_sql()


def _daily_monitor_sql() -> str:
    from tideline.operators.quantiles import even_levels

    base = f"SELECT series_code, prediction FROM ({UNIQUE_LOG}) WHERE prediction IS NOT NULL AND {_SIDE} = 'baseline'"
    return f"""
WITH q AS {quantiles_sql(base, ['series_code'], 'prediction', even_levels(10))},
e AS (SELECT series_code, CASE WHEN any_value(n) >= 2 AND len(list_distinct(list(qv))) >= 2
                               THEN list_sort(list_distinct(list(qv))) END AS edges FROM q GROUP BY ALL),
l AS (SELECT u.series_code, u.log_date, u.prediction, e.edges,
             CASE WHEN e.edges IS NOT NULL AND u.prediction >= e.edges[1] AND u.prediction <= e.edges[-1]
                  THEN least(len(list_filter(e.edges, lambda z: z <= u.prediction)), len(e.edges) - 1) - 1 END AS bin
      FROM ({UNIQUE_LOG}) u LEFT JOIN e USING (series_code)),
g AS (SELECT series_code, log_date, count(prediction) AS n, avg(prediction) AS mean,
             CASE WHEN count(prediction) >= 2 THEN stddev_samp(prediction) END AS std,
             any_value(edges) AS edges, list(bin) FILTER (WHERE bin IS NOT NULL) AS bins_seen,
             count(*) FILTER (WHERE prediction IS NOT NULL AND edges IS NOT NULL AND bin IS NULL) AS n_outside
      FROM l GROUP BY ALL)
SELECT series_code, log_date, n, mean, std,
       CASE WHEN edges IS NOT NULL THEN list_transform(range(0, len(edges) - 1),
            lambda i: len(list_filter(coalesce(bins_seen, []), lambda b: b = i))::BIGINT) END AS bins,
       n_outside
FROM g
"""


DAILY_MONITOR_SQL = _daily_monitor_sql()
