"""Cleaning: column names, dates, repeated rows and numeric text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.dates import iso_day

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """Column by exact name; names may hold spaces, brackets or slashes."""
    return F.col(f"`{name}`")


def normalize_name(name: str) -> str:
    """Strip, lower-case and turn each space into an underscore."""
    return str(name).strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; a collision is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen, clashes = set(), []
    for n in names:
        if n in seen:
            clashes.append(n)
        seen.add(n)
    if clashes:
        raise ValueError(f"duplicate columns after normalisation: {sorted(set(clashes))}")
    return df.toDF(*names)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of numeric columns (booleans excluded), in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]


def coerce_numeric(df: DataFrame, exclude=()) -> DataFrame:
    """Turn text columns into DOUBLE where every non-null value parses.

    A column converts only if it has at least one non-null value and none of
    them fails to parse.  The decision needs one aggregate over the table (two
    counts per text column, a single small row on the driver).
    """
    text_cols = [f.name for f in df.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)]
    if not text_cols:
        return df
    aggs = []
    for i, c in enumerate(text_cols):
        aggs.append(F.count(q(c)).alias(f"n{i}"))
        aggs.append(F.count_if(q(c).isNotNull() & q(c).try_cast("double").isNull()).alias(f"b{i}"))
    counts = df.agg(*aggs).first()
    convert = {c for i, c in enumerate(text_cols) if counts[f"n{i}"] > 0 and counts[f"b{i}"] == 0}
    if not convert:
        return df
    return df.select([q(c).try_cast("double").alias(c) if c in convert else q(c) for c in df.columns])


def dedup_keep_last(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per ``keys``, the row with the largest ``order_col``.

    A grouped ``max_by`` rather than a window: it aggregates map-side before
    the shuffle and never sorts a whole key group.  Column order is preserved
    and ``order_col`` is dropped.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(*[q(c) for c in rest]) if rest else F.lit(None)
    out = df.groupBy(*[q(k) for k in keys]).agg(F.max_by(packed, q(order_col)).alias("_row"))
    return out.select([q(c) if c in keys else F.col("_row")[c].alias(c)
                       for c in df.columns if c != order_col])


def parse_day(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Replace ``text_col`` by ``out_col``, its ISO day (null when invalid), in place."""
    return df.select([iso_day(q(c)).alias(out_col) if c == text_col else q(c) for c in df.columns])


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    if not columns:
        return df
    cond = None
    for c in columns:
        term = q(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond)
