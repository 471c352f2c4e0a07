"""Stored linear models ("releases"): which of them can be used, which is in use at a time, and their forecasts.

A release is a row with ``model_version``, ``model_name``, ``released_at``, ``intercept`` and ``weights``, a list of features with
their weights.  Rows to be scored carry their feature values as a map, so that releases with different features score
the same rows, and a release is applied by JVM-side expressions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(x: Column) -> Column:
    """True for a number, false for null, NaN and infinities."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))


def usable(known_features: list[str] | None = None) -> Column:
    """Whether a release has weights, and neither a nameless feature nor a weight or intercept that is no finite number.

    With ``known_features``, it may also name no other feature.
    """
    def right(w: Column) -> Column:
        named = w["feature"].isNotNull() if known_features is None else F.coalesce(w["feature"].isin(known_features), F.lit(False))
        return named & finite(w["weight"])

    return F.coalesce(finite(F.col("intercept")) & (F.size("weights") > 0) & F.forall("weights", right), F.lit(False))


def release_list(releases: DataFrame) -> DataFrame:
    """All usable releases in one row, ``releases``, from the earliest; ties by version as text.

    It holds the models themselves, a few kilobytes each, so it may travel to every task.
    """
    fields = F.struct("released_at", F.col("model_version").cast("string").alias("model_version"), "model_name", "intercept", "weights")
    return releases.filter(usable()).agg(F.array_sort(F.collect_list(fields)).alias("releases"))


def in_use_at(moment: Column, releases: str = "releases") -> Column:
    """The last of the listed releases that is not later than ``moment``, or null."""
    return F.try_element_at(F.filter(releases, lambda r: r["released_at"] <= moment), F.lit(-1))


def faulty_features(release: Column, values: Column) -> Column:
    """Features of ``release`` that the map ``values`` lacks or holds as no finite number; distinct and sorted."""
    faulty = F.filter(release["weights"], lambda w: ~finite(F.try_element_at(values, w["feature"])))
    return F.array_sort(F.array_distinct(F.transform(faulty, lambda w: w["feature"])))


def forecast(release: Column, values: Column) -> Column:
    """Intercept plus the sum of weight x value; null if a feature has no value."""
    return F.aggregate(release["weights"], release["intercept"].cast("double"),
                       lambda total, w: total + w["weight"] * F.try_element_at(values, w["feature"]))


def value_map(columns: list[str]) -> Column:
    """Feature columns as a map from name to DOUBLE."""
    return F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*(F.col(f"`{c}`").cast("double") for c in columns)))
