"""Time-ordered splits: holdout, train/validation/test and expanding folds.

Positions come from ``row_number`` and ``count`` over one window per series,
so every split is decided by time order inside its own series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.cleaning import q


def with_positions(df: DataFrame, keys: list[str], order: list[str], rn: str = "rn", n: str = "n") -> DataFrame:
    """Add the 1-based row number ``rn`` and the series length ``n``."""
    part = [q(k) for k in keys]
    ordered = Window.partitionBy(*part).orderBy(*[q(o) for o in order])
    whole = Window.partitionBy(*part)
    return df.withColumn(rn, F.row_number().over(ordered)).withColumn(n, F.count(F.lit(1)).over(whole))


def holdout_train_size(n: Column, validation_size: float = 0.2) -> Column:
    """Training rows of a holdout split: ``max(1, floor(n * (1 - v)))``, at most n - 1.

    The share is multiplied as a double, so 90 rows at 0.3 give 62.
    """
    train = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(1.0 - validation_size)))
    return F.least(train, n - 1).cast("int")


def holdout_split(df: DataFrame, keys: list[str], order: list[str], validation_size: float = 0.2,
                  split_col: str = "split") -> DataFrame:
    """Label each row ``train`` or ``validation``; series shorter than 2 rows are dropped."""
    p = with_positions(df, keys, order, "_rn", "_n").filter(F.col("_n") >= 2)
    train = holdout_train_size(F.col("_n"), validation_size)
    return (p.withColumn(split_col, F.when(F.col("_rn") <= train, "train").otherwise("validation"))
            .drop("_rn", "_n"))


def share_rows(n: Column, share: float) -> Column:
    """``max(1, floor(n * share))`` computed in doubles."""
    return F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(float(share)))).cast("int")


def three_way_split(df: DataFrame, keys: list[str], order: list[str], validation_size: float = 0.2,
                    test_size: float = 0.2, split_col: str = "split", rn: str | None = None) -> DataFrame:
    """Train, validation and test by time; test is last.  Series under 5 rows are dropped."""
    if validation_size + test_size >= 0.8:
        raise ValueError("validation_size + test_size must be below 0.8")
    p = with_positions(df, keys, order, "_rn", "_n").filter(F.col("_n") >= 5)
    n_test, n_val = share_rows(F.col("_n"), test_size), share_rows(F.col("_n"), validation_size)
    split = (F.when(F.col("_rn") > F.col("_n") - n_test, "test")
             .when(F.col("_rn") > F.col("_n") - n_test - n_val, "validation").otherwise("train"))
    out = p.withColumn(split_col, split)
    if rn:
        out = out.withColumnRenamed("_rn", rn)
    return out.drop("_rn", "_n")


def expanding_folds(df: DataFrame, keys: list[str], order: list[str], n_splits: int = 5,
                    fold_col: str = "fold", role_col: str = "role") -> DataFrame:
    """Expanding-window folds: fold i trains on a prefix and tests on the next block.

    With ``t = n // (k + 1)``, fold ``i`` trains on the first ``n - (k - i) * t``
    rows and tests on the ``t`` after them.  Rows appear once per fold that
    uses them; series with ``t = 0`` get no rows.
    """
    k = n_splits
    p = with_positions(df, keys, order, "_rn", "_n").withColumn("_t", F.floor(F.col("_n") / (k + 1)))
    p = p.filter(F.col("_t") > 0).withColumn(fold_col, F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    end = F.col("_n") - (F.lit(k) - F.col(fold_col)) * F.col("_t")
    role = (F.when(F.col("_rn") <= end, "train")
            .when(F.col("_rn") <= end + F.col("_t"), "test"))
    return (p.withColumn(role_col, role).filter(F.col(role_col).isNotNull())
            .withColumn(fold_col, F.col(fold_col).cast("int")).drop("_rn", "_n", "_t"))
