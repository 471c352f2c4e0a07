"""DuckDB statements stating what the correlation jobs return."""

from __future__ import annotations

from tideline.plans.features_sql import BUILD_FEATURE_TABLE_SQL, _FEATURES

FEATURES = _FEATURES

TARGET_CORRELATION_SQL = f"""
WITH t AS ({BUILD_FEATURE_TABLE_SQL}),
l AS (SELECT portfolio_code, balance AS y, unnest([{", ".join(f"{{'f': '{c}', 'x': {c}::DOUBLE}}" for c in FEATURES)}]) AS c FROM t)
SELECT portfolio_code, c.f AS feature, regr_count(y, c.x) AS n,
       CASE WHEN regr_count(y, c.x) >= 2 AND regr_sxx(y, c.x) > 0 AND regr_syy(y, c.x) > 0
            THEN least(1.0, abs(regr_sxy(y, c.x)) / sqrt(regr_sxx(y, c.x) * regr_syy(y, c.x))) END AS corr
FROM l GROUP BY ALL
"""

_PAIRS = ", ".join(f"{{'a': '{a}', 'b': '{b}', 'xa': {a}::DOUBLE, 'xb': {b}::DOUBLE}}"
                   for i, a in enumerate(FEATURES) for b in FEATURES[i + 1:])

CORRELATION_PAIRS_SQL = f"""
WITH t AS ({BUILD_FEATURE_TABLE_SQL}),
l AS (SELECT portfolio_code, unnest([{_PAIRS}]) AS p FROM t)
SELECT portfolio_code, p.a AS feature_a, p.b AS feature_b,
       CASE WHEN regr_count(p.xb, p.xa) >= 2 AND regr_sxx(p.xb, p.xa) > 0 AND regr_syy(p.xb, p.xa) > 0
            THEN least(1.0, abs(regr_sxy(p.xb, p.xa)) / sqrt(regr_sxx(p.xb, p.xa) * regr_syy(p.xb, p.xa))) END AS corr
FROM l GROUP BY ALL
"""
