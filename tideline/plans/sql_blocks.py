"""Building blocks for the DuckDB statements that state what some jobs return.

The statements are written independently of the Spark plans and only share
the definitions: ISO days, linear-interpolated quantiles and the stability
index on baseline quantile bins.
"""

from __future__ import annotations

from tideline.operators.quantiles import even_levels


def iso(c: str) -> str:
    """ISO ``yyyy-MM-dd`` day of trimmed text, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_cast(trim({c}) AS DATE) END")


def utc_day(c: str) -> str:
    """UTC calendar day of a TIMESTAMPTZ."""
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _levels_sql(levels: list[float]) -> str:
    return "[" + ", ".join(repr(float(v)) + "::DOUBLE" for v in levels) + "]"


def quantiles_sql(src: str, keys: list[str], x: str, levels: list[float]) -> str:
    """``(keys..., lvl, qv)``: the quantile of ``x`` at each level, per key."""
    k = ", ".join(keys)
    on = " AND ".join(f"o.{c} = p.{c}" for c in keys)
    return f"""
(WITH o AS (SELECT {k}, {x} AS x, row_number() OVER (PARTITION BY {k} ORDER BY {x}) - 1 AS r,
                   count(*) OVER (PARTITION BY {k}) AS n FROM ({src}) WHERE {x} IS NOT NULL),
 p AS (SELECT DISTINCT {k}, n, lvl, (n - 1)::DOUBLE * lvl AS pos, floor((n - 1)::DOUBLE * lvl)::BIGINT AS lo
       FROM o, (SELECT unnest({_levels_sql(levels)}) AS lvl)),
 a AS (SELECT p.*, o.x AS xa FROM p JOIN o ON {on} AND o.r = p.lo),
 b AS (SELECT a.*, o.x AS xb FROM a JOIN o ON {on.replace('p.', 'a.')} AND o.r = least(a.lo + 1, a.n - 1)),
 t AS (SELECT b.*, o.x AS xt FROM b JOIN o ON {on.replace('p.', 'b.')} AND o.r = b.n - 1)
 SELECT {k}, lvl, n,
        CASE WHEN pos >= (n - 1)::DOUBLE THEN xt
             WHEN pos - lo >= 0.5 THEN xb - (xb - xa) * (1 - (pos - lo))
             ELSE xa + (xb - xa) * (pos - lo) END AS qv
 FROM t)"""


def psi_sql(values: str, keys: list[str], bins: int = 10) -> str:
    """``(keys..., psi, n_dropped, baseline_n, current_n)`` over ``values(keys..., side, x)``."""
    k = ", ".join(keys)
    using = ", ".join(keys)
    base = f"SELECT {k}, x FROM ({values}) WHERE side = 'baseline'"
    return f"""
WITH v AS ({values}),
q AS {quantiles_sql(base, keys, 'x', even_levels(bins))},
qe AS (SELECT {k}, list_sort(list_distinct(list(qv))) AS qe FROM q GROUP BY ALL),
s AS (SELECT {k}, count(*) FILTER (WHERE side = 'baseline') AS baseline_n,
             count(*) FILTER (WHERE side = 'current') AS current_n, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY ALL),
e AS (SELECT s.*, qe.qe,
        CASE WHEN len(qe.qe) >= 3 THEN qe.qe
             ELSE list_transform(range(0, {bins + 1}), lambda i: CASE WHEN i = {bins} THEN hi
                    ELSE i::DOUBLE * ((hi - lo) / {float(bins)}::DOUBLE) + lo END) END AS edges,
        coalesce(len(qe.qe), 0) < 3 AND lo = hi AS point
      FROM s LEFT JOIN qe USING ({using})),
ok AS (SELECT * FROM e WHERE baseline_n >= 2 AND current_n >= 2 AND NOT point),
bv AS (SELECT v.*, CASE WHEN v.x >= ok.edges[1] AND v.x <= ok.edges[-1]
                        THEN least(len(list_filter(ok.edges, lambda z: z <= v.x)), len(ok.edges) - 1) - 1 END AS bin
       FROM v JOIN ok USING ({using})),
tot AS (SELECT {k}, count(*) FILTER (WHERE side = 'baseline' AND bin IS NOT NULL) AS tb,
               count(*) FILTER (WHERE side = 'current' AND bin IS NOT NULL) AS tc,
               count(*) FILTER (WHERE side = 'current' AND bin IS NULL) AS n_dropped FROM bv GROUP BY ALL),
c AS (SELECT {k}, bin, count(*) FILTER (WHERE side = 'baseline') AS b, count(*) FILTER (WHERE side = 'current') AS c
      FROM bv WHERE bin IS NOT NULL GROUP BY ALL),
g AS (SELECT {k}, unnest(range(0, len(edges) - 1)) AS bin FROM ok),
sh AS (SELECT g.*, coalesce(c.b, 0)::DOUBLE / greatest(coalesce(tot.tb, 0), 1) AS bs,
              coalesce(c.c, 0)::DOUBLE / greatest(coalesce(tot.tc, 0), 1) AS cs
       FROM g LEFT JOIN c USING ({using}, bin) LEFT JOIN tot USING ({using})),
idx AS (SELECT {k}, sum((cs - bs) * ln((cs + 1e-6) / (bs + 1e-6))) AS psi FROM sh GROUP BY ALL)
SELECT e.{k.replace(', ', ', e.')},
       CASE WHEN NOT (e.baseline_n >= 2 AND e.current_n >= 2) THEN NULL WHEN e.point THEN 0.0 ELSE idx.psi END AS psi,
       CASE WHEN e.baseline_n >= 2 AND e.current_n >= 2 AND NOT e.point THEN coalesce(tot.n_dropped, 0) ELSE 0 END::BIGINT AS n_dropped,
       e.baseline_n, e.current_n
FROM e LEFT JOIN idx USING ({using}) LEFT JOIN tot USING ({using})
"""
