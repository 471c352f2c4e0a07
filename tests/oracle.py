"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join(sorted(str(_norm(x)) for x in v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}")
                 for v in row)


def _same(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, con, sql: str, keys: list[str] | None = None, rel: float = 1e-6) -> int:
    """Assert the Spark result and the DuckDB statement give the same rows.

    Rows are matched on ``keys`` when given (else on the whole sorted row);
    doubles compare with a relative tolerance.  Returns the row count.
    """
    columns = spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = _rows([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if keys:
        idx = [columns.index(k) for k in keys]
        gmap = {tuple(r[i] for i in idx): r for r in got}
        assert len(gmap) == len(got), "keys are not unique in the Spark result"
        for w in want:
            k = tuple(w[i] for i in idx)
            assert k in gmap, f"missing key {k}"
            g = gmap[k]
            for c, a, b in zip(columns, g, w):
                assert _same(a, b, rel), f"key {k} column {c}: {a!r} != {b!r}"
    else:
        for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
            for c, a, b in zip(columns, g, w):
                assert _same(a, b, rel), f"column {c}: {a!r} != {b!r} in {g} / {w}"
    return len(got)
