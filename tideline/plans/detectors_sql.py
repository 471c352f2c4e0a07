"""DuckDB statements (recursive) stating what the detector jobs return."""

from __future__ import annotations

from tideline.plans.forecast_log_sql import UNIQUE_LOG
from tideline.plans.positions import CLEAN_EXPORT_SQL

_STD_BALANCE = f"""
SELECT portfolio_code AS k, date AS t, CASE WHEN stddev_pop(balance) OVER g = 0 THEN 0.0
       ELSE (balance - avg(balance) OVER g) / stddev_pop(balance) OVER g END AS x
FROM ({CLEAN_EXPORT_SQL}) WHERE balance IS NOT NULL WINDOW g AS (PARTITION BY portfolio_code)
"""


def _recursion(src: str, kind: str) -> str:
    """Recursive CTE over ``src(k, t, x)`` giving ``(k, t, stat)`` for ``sr`` or ``cusum``."""
    if kind == "sr":
        step = """least(1e6, CASE WHEN ln(1 + r.stat) + ((s.x - r.m) ^ 2 - r.v - 0.5) >= ln(1e6) THEN 1e6
                    ELSE (1 + r.stat) * exp((s.x - r.m) ^ 2 - r.v - 0.5) END)"""
        u = "(s.x - r.m) ^ 2"
    else:
        step = "greatest(0.0, r.stat + (CASE WHEN r.v > 0 THEN (s.x - r.m) / sqrt(r.v) ELSE 0.0 END) - 0.5)"
        u = "((CASE WHEN r.v > 0 THEN (s.x - r.m) / sqrt(r.v) ELSE 0.0 END) - r.m) ^ 2"
    return f"""
WITH RECURSIVE s AS (SELECT k, t, x, row_number() OVER (PARTITION BY k ORDER BY t) AS i FROM ({src})),
r(k, i, t, stat, m, v, sm, wm, sv, wv) AS (
  SELECT k, 0::BIGINT, NULL::DATE, 0.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  FROM (SELECT DISTINCT k FROM s)
  UNION ALL
  SELECT s.k, s.i, s.t, {step},
         (0.95 * r.sm + s.x) / (0.95 * r.wm + 1),
         (0.95 * r.sv + {u}) / (0.95 * r.wv + 1),
         0.95 * r.sm + s.x, 0.95 * r.wm + 1, 0.95 * r.sv + {u}, 0.95 * r.wv + 1
  FROM r JOIN s ON s.k = r.k AND s.i = r.i + 1)
SELECT k AS portfolio_code, t AS date, stat AS statistic, (stat > 2)::INTEGER AS state,
       CASE WHEN sum((stat > 2)::INTEGER) OVER (PARTITION BY k ORDER BY i ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) > 5
            THEN 'red' ELSE 'blue' END AS regime
FROM r WHERE i > 0
"""


SHIRYAEV_ROBERTS_SQL = _recursion(_STD_BALANCE, "sr")
CUSUM_SQL = _recursion(_STD_BALANCE, "cusum")

EW_MOMENTS_SQL = f"""
WITH RECURSIVE s AS (SELECT series_code AS k, prediction_id, created_at, prediction AS x,
                            row_number() OVER (PARTITION BY series_code ORDER BY created_at, prediction_id) AS i
                     FROM ({UNIQUE_LOG}) WHERE prediction IS NOT NULL),
r(k, i, pid, ts, m, v, sm, wm, sv, wv) AS (
  SELECT k, 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMPTZ, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  FROM (SELECT DISTINCT k FROM s)
  UNION ALL
  SELECT s.k, s.i, s.prediction_id, s.created_at,
         CASE WHEN r.wm > 0 THEN r.sm / r.wm ELSE 0.0 END, CASE WHEN r.wv > 0 THEN r.sv / r.wv ELSE 1.0 END,
         0.95 * r.sm + s.x, 0.95 * r.wm + 1,
         0.95 * r.sv + (s.x - CASE WHEN r.wm > 0 THEN r.sm / r.wm ELSE 0.0 END) ^ 2, 0.95 * r.wv + 1
  FROM r JOIN s ON s.k = r.k AND s.i = r.i + 1)
SELECT k AS series_code, pid AS prediction_id, ts AS created_at, m, v FROM r WHERE i > 0
"""


def change_point_report_sql(src: str) -> str:
    """Report over ``src(k, i, x, side)`` (i the 1-based order) as in ``change_point_report``."""
    return f"""
WITH RECURSIVE s0 AS ({src}),
st AS (SELECT k, count(*) AS n_values, count(*) FILTER (WHERE side = 'current') AS win,
              1.0 / greatest(CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END, 1e-6) AS sg
       FROM s0 GROUP BY k),
s AS (SELECT s0.*, st.sg FROM s0 JOIN st USING (k) WHERE st.n_values >= 10),
r(k, i, stat, m, v, sm, wm, sv, wv) AS (
  SELECT k, 0::BIGINT, 0.0::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
  FROM (SELECT DISTINCT k FROM s)
  UNION ALL
  SELECT s.k, s.i,
         CASE WHEN ln(1 + r.stat) + s.sg * ((s.x - r.m) ^ 2 - r.v - s.sg / 2) >= ln(1e6) THEN 1e6
              ELSE least(1e6, (1 + r.stat) * exp(s.sg * ((s.x - r.m) ^ 2 - r.v - s.sg / 2))) END,
         (0.95 * r.sm + s.x) / (0.95 * r.wm + 1), (0.95 * r.sv + (s.x - r.m) ^ 2) / (0.95 * r.wv + 1),
         0.95 * r.sm + s.x, 0.95 * r.wm + 1, 0.95 * r.sv + (s.x - r.m) ^ 2, 0.95 * r.wv + 1
  FROM r JOIN s ON s.k = r.k AND s.i = r.i + 1),
t AS (SELECT r.k, r.i, (r.stat > 2)::INTEGER AS state,
             sum((r.stat > 2)::INTEGER) OVER (PARTITION BY r.k ORDER BY r.i ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) > 5 AS red
      FROM r WHERE r.i > 0),
w AS (SELECT t.k, sum(state)::BIGINT AS alarm_count, bool_or(state = 1) AS any_alarm, bool_or(red) AS any_red
      FROM t JOIN st USING (k) WHERE st.win = 0 OR t.i > st.n_values - st.win GROUP BY t.k)
SELECT st.k, st.n_values::BIGINT AS "values", st.win::BIGINT AS "window", st.n_values < 10 AS skipped,
       w.alarm_count, w.any_alarm, w.any_red
FROM st LEFT JOIN w USING (k)
"""


CHANGE_POINT_PREDICTIONS_SQL = change_point_report_sql(f"""
SELECT series_code AS k, row_number() OVER (PARTITION BY series_code ORDER BY created_at, prediction_id) AS i,
       prediction AS x,
       CASE WHEN created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 'baseline' ELSE 'current' END AS side
FROM ({UNIQUE_LOG}) WHERE prediction IS NOT NULL""").replace("SELECT st.k,", "SELECT st.k AS series_code,", 1)


def _ledger_cp_sql() -> str:
    from tideline.plans.ledger import ROLLUP_SQL
    return change_point_report_sql(f"""
SELECT series_code AS k, row_number() OVER (PARTITION BY series_code ORDER BY value_day) AS i, balance::DOUBLE AS x,
       CASE WHEN value_day < DATE '2024-07-01' THEN 'baseline' ELSE 'current' END AS side
FROM ({ROLLUP_SQL})""").replace("SELECT st.k,", "SELECT st.k AS series_code,", 1)


LEDGER_CHANGE_POINTS_SQL = _ledger_cp_sql()
