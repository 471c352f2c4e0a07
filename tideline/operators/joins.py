"""Joins and resampling: daily grid, as-of join, forward fill, date flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.cleaning import q


def densify_daily(df: DataFrame, keys: list[str], date_col: str, fill: dict | None = None,
                  gap_col: str | None = None) -> DataFrame:
    """One row per calendar day between each series' first and last day.

    The grid comes from ``sequence`` over each key's span (a small per-key
    aggregate), then an equi-join on (keys, day) brings the rows back.  Gap days
    hold nulls, or the values in ``fill``; ``gap_col`` marks them.
    """
    fill = fill or {}
    spans = df.groupBy(*[q(k) for k in keys]).agg(F.min(q(date_col)).alias("_lo"), F.max(q(date_col)).alias("_hi"))
    grid = spans.select(*[q(k) for k in keys],
                        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    marked = df.withColumn("_present", F.lit(True))
    joined = grid.join(marked, keys + [date_col], "left")
    cols = []
    for c in df.columns:
        if c in fill:
            cols.append(F.when(F.col("_present").isNull(), F.lit(fill[c])).otherwise(q(c)).alias(c))
        else:
            cols.append(q(c))
    if gap_col:
        cols.append(F.col("_present").isNull().alias(gap_col))
    return joined.select(*cols)


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
              right_cols: list[str], prefix: str = "") -> DataFrame:
    """Backward as-of join: attach the latest right row dated on or before the left date.

    No tolerance.  The right side must have one row per (by, right_on).  The
    match is resolved once per distinct (by, left date) instead of per left row:
    those pairs are unioned with the right rows, a running ``last`` over a
    window partitioned by ``by`` picks the match (right rows sort before left
    rows on the same date), and the small resolved table is equi-joined back.
    Nulls inside the matched row stay null.  ``right_on`` is returned as
    ``prefix + right_on``.
    """
    keys = left.select(*[q(b) for b in by], q(left_on).alias("_d")).distinct()
    payload = [right_on] + [c for c in right_cols if c != right_on]
    r = right.select(*[q(b) for b in by], q(right_on).alias("_d"),
                     F.struct(*[q(c).alias(c) for c in payload]).alias("_m"), F.lit(0).alias("_side"))
    l = keys.select("*", F.lit(None).cast(r.schema["_m"].dataType).alias("_m"), F.lit(1).alias("_side"))
    w = (Window.partitionBy(*[q(b) for b in by]).orderBy("_d", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = (r.unionByName(l).withColumn("_hit", F.last("_m", ignorenulls=True).over(w))
                .filter(F.col("_side") == 1)
                .select(*[q(b) for b in by], F.col("_d").alias(left_on),
                        *[F.col("_hit")[c].alias(prefix + c) for c in payload]))
    return left.join(resolved, by + [left_on], "left")


def forward_fill(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """Replace nulls by the last earlier non-null value of the same series."""
    w = (Window.partitionBy(*[q(k) for k in keys]).orderBy(q(order_col))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select([F.last(q(c), ignorenulls=True).over(w).alias(c) if c in columns else q(c)
                      for c in df.columns])


def day_flag(df: DataFrame, date_col: str, days: DataFrame, day_col: str, out_col: str) -> DataFrame:
    """Add a 0/1 column that is 1 when ``date_col`` is one of ``days``.

    A semi-join expressed as a left join on the distinct days, so every input
    row stays; a calendar is one row per day and small enough for the planner
    to broadcast.
    """
    marks = days.select(q(day_col).alias("_flag_day")).filter(F.col("_flag_day").isNotNull()).distinct()
    joined = df.join(marks, F.col(f"`{date_col}`") == F.col("_flag_day"), "left")
    return joined.withColumn(out_col, F.col("_flag_day").isNotNull().cast("int")).drop("_flag_day")


def yearly_to_daily(df: DataFrame, year_col: str, date_col: str = "date") -> DataFrame:
    """Repeat each yearly row on every calendar day of its year (365 or 366)."""
    days = F.sequence(F.make_date(q(year_col), F.lit(1), F.lit(1)),
                      F.make_date(q(year_col), F.lit(12), F.lit(31)), F.expr("INTERVAL 1 DAY"))
    return df.select("*", F.explode(days).alias(date_col))


def combine_on_date(series: DataFrame, required: dict[str, DataFrame], date_col: str = "date") -> tuple[DataFrame, DataFrame]:
    """Join a daily series with per-day tables (calendars, indicators, rates), and set apart the days that one lacks.

    Returns the complete rows with all columns, and the others as they were, with the names of the tables that lack
    their day in ``missing``.  Each table has at most one row per day, so the planner broadcasts it where it is small.
    """
    out = series
    for name, table in required.items():
        out = out.join(table.withColumn(f"_has_{name}", F.lit(True)), date_col, "left")
    missing = F.array_compact(F.array(*(F.when(F.col(f"_has_{name}").isNull(), F.lit(name)) for name in required)))
    marked = out.withColumn("missing", missing).drop(*(f"_has_{name}" for name in required))
    return marked.filter(F.size("missing") == 0).drop("missing"), marked.filter(F.size("missing") > 0).select(*series.columns, "missing")


def tail_align_labels(features: DataFrame, source: DataFrame, keys: list[str], feature_order: str,
                      source_order: str, label_cols: list[str]) -> DataFrame:
    """Pair each series' n unlabelled feature rows with its last n source rows, in order.

    Both sides are numbered from the end by their order column and joined on
    (keys, position).  A series whose source is shorter than its features is
    an error.
    """
    from tideline.operators.cleaning import q as _q

    wf = Window.partitionBy(*[_q(k) for k in keys]).orderBy(F.col(feature_order).desc())
    ws = Window.partitionBy(*[_q(k) for k in keys]).orderBy(F.col(source_order).desc())
    f = features.withColumn("_pos", F.row_number().over(wf))
    s = source.select(*keys, *label_cols, F.row_number().over(ws).alias("_pos"))
    short = (f.groupBy(*keys).agg(F.max("_pos").alias("_nf"))
             .join(s.groupBy(*keys).agg(F.max("_pos").alias("_ns")), keys, "left")
             .filter(F.coalesce(F.col("_ns"), F.lit(0)) < F.col("_nf")))
    if short.limit(1).count() > 0:
        raise ValueError("a source series is shorter than its feature rows")
    return f.join(s, keys + ["_pos"], "left").drop("_pos")
