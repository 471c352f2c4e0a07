"""Scoring tables of features with a fitted model, and the latest-day forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.cleaning import q

# Signature type names and the Spark types scoring casts them to.
SIGNATURE_TYPES = {"integer": T.IntegerType(), "long": T.LongType(), "float": T.DoubleType(),
                   "double": T.DoubleType()}


def align_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None, strict: bool = False,
                  fill_type: str = "double") -> DataFrame:
    """Project to ``columns`` in that order, extras dropped.

    A missing column is an error when ``strict`` (scoring) and a typed null
    otherwise (pipelines).  ``keep`` columns (keys, dates) are carried in front.
    """
    keep = keep or []
    missing = [c for c in columns if c not in df.columns]
    if missing and strict:
        raise ValueError(f"missing feature columns: {missing}")
    return df.select(*[q(k) for k in keep],
                     *[q(c) if c in df.columns else F.lit(None).cast(fill_type).alias(c) for c in columns])


def cast_to_signature(df: DataFrame, signature: dict[str, str]) -> DataFrame:
    """Cast columns named in ``signature`` (integer, long, float, double) to the stored types."""
    return df.select(*[q(c).cast(SIGNATURE_TYPES[signature[c]]).alias(c) if c in signature else q(c)
                       for c in df.columns])


def row_errors(columns: list[str]) -> Column:
    """Sorted names of columns that are null, not numeric, NaN or infinite on a row."""
    probs = []
    for c in sorted(columns):
        x = q(c).cast("string").try_cast("double")
        probs.append(F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(c)))
    return F.array_compact(F.array(*probs))


def validate_rows(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``columns`` are all usable numbers, and the others with the faulty column names."""
    checked = df.withColumn("errors", row_errors(columns))
    return checked.filter(F.size("errors") == 0).drop("errors"), checked.filter(F.size("errors") > 0)


def score_features(df: DataFrame, model, features: list[str], keep: list[str], model_version: str,
                   signature: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate, align, cast and score ready-made feature rows.

    Returns ``(scored, rejected)``.  Scored rows carry ``prediction``,
    ``model_version`` and ``scored_at``; a null prediction is a rejection too.
    """
    from pyspark.ml.feature import VectorAssembler

    aligned = align_columns(df, features, keep, strict=True)
    if signature:
        aligned = cast_to_signature(aligned, signature)
    valid, rejected = validate_rows(aligned, features)
    vec = VectorAssembler(inputCols=features, outputCol="features_vec").transform(
        valid.select(*[q(k) for k in keep], *[q(c).cast("double").alias(c) for c in features]))
    scored = model.transform(vec).drop("features_vec").withColumn("model_version", F.lit(model_version)) \
        .withColumn("scored_at", F.current_timestamp())
    bad = scored.filter(F.col("prediction").isNull()).withColumn("errors", F.array(F.lit("prediction")))
    return scored.filter(F.col("prediction").isNotNull()), rejected.unionByName(
        bad.select(*rejected.columns), allowMissingColumns=True)


def latest_rows(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """The row of each series with the latest date (a grouped max, then a key join)."""
    last = df.groupBy(*[q(k) for k in keys]).agg(F.max(q(date_col)).alias("_last"))
    return df.join(last, keys).filter(q(date_col) == F.col("_last")).drop("_last")
