"""Feature-selection jobs over the model feature table, per portfolio."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.correlation import pair_correlations
from tideline.operators.selection import MAX_CORRELATION, MAX_MISSING, minmax_score, mutual_information, prune_correlated
from tideline.operators.splits import holdout_train_size, with_positions
from tideline.plans.features import build_feature_table, feature_columns
from tideline.plans.positions import DATE, KEYS, TARGET
from tideline.sources.tables import write_table


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson correlation| of every model feature with the balance, per portfolio."""
    table = build_feature_table(spark, data_dir)
    out = pair_correlations(table, KEYS, feature_columns(table), pairs="target", target=TARGET)
    return out.select(*KEYS, "feature", "n", "corr")


def feature_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson correlation| of every pair of model features, per portfolio."""
    table = build_feature_table(spark, data_dir)
    return pair_correlations(table, KEYS, feature_columns(table)).select(*KEYS, "feature_a", "feature_b", "corr")


def feature_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information of every model feature with the balance."""
    table = build_feature_table(spark, data_dir)
    return mutual_information(table, KEYS, feature_columns(table), TARGET)


def profile_rows(table: DataFrame, validation_size: float = 0.2) -> DataFrame:
    """Each portfolio's first ``max(1, floor(0.8 n))`` rows by date (at most n - 1)."""
    p = with_positions(table, KEYS, [DATE], "_rn", "_n")
    return p.filter(F.col("_rn") <= holdout_train_size(F.col("_n"), validation_size)).drop("_rn", "_n")


def selection_report(table: DataFrame, always_keep: list[str] | None = None,
                     max_missing: float = MAX_MISSING, max_corr: float = MAX_CORRELATION,
                     information: DataFrame | None = None, max_features: int | None = None) -> DataFrame:
    """Scores and drop reason of every candidate feature, per portfolio.

    Missing share and distinct count come from one long aggregate, the target
    and pairwise correlations from co-moment matrices, and the greedy pruning
    from a per-portfolio fold over the pairs above the threshold.  Correlations
    use the rows where both values are known.

    ``score`` is the target correlation scaled to 0-1 per portfolio; given
    ``information`` (mutual information ``mi`` per portfolio and feature), it
    is the mean of both scaled values.  With ``max_features`` the features
    left after pruning are cut to the best by score, ties by position, and
    ``always_keep`` stays in any case; the others go as ``low_score``.
    """
    feats = feature_columns(table)
    keep = set(always_keep or [])
    rows = profile_rows(table)
    cells = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                                         F.col(f"`{c}`").cast("double").alias("x")) for i, c in enumerate(feats)]))
    long = rows.select(*KEYS, cells.alias("c")).select(*KEYS, "c.position", "c.feature", "c.x")
    prof = long.groupBy(*KEYS, "position", "feature").agg(
        (F.count_if(F.col("x").isNull()) / F.count(F.lit(1))).alias("missing_rate"),
        F.count_distinct("x").alias("n_distinct"))
    tc = pair_correlations(rows, KEYS, feats, pairs="target", target=TARGET).select(
        *KEYS, "feature", F.col("corr").alias("target_corr"))
    prof = prof.join(tc, KEYS + ["feature"], "left")
    protect = F.col("feature").isin(*keep) if keep else F.lit(False)
    first = (F.when(~protect & (F.col("missing_rate") > max_missing), "high_missing")
             .when(~protect & (F.col("n_distinct") <= 1), "constant"))
    prof = prof.withColumn("_early", first)
    remaining = prof.filter(F.col("_early").isNull()).select(*KEYS, "feature")
    pairs = pair_correlations(rows, KEYS, feats).filter(F.col("corr") > max_corr)
    pairs = (pairs.join(remaining.withColumnRenamed("feature", "feature_a"), KEYS + ["feature_a"])
             .join(remaining.withColumnRenamed("feature", "feature_b"), KEYS + ["feature_b"]))
    dropped = prune_correlated(pairs, prof.select(*KEYS, "feature", "target_corr"), KEYS, max_corr, list(keep))
    dropped = dropped.withColumn("_pruned", F.lit(True))
    out = prof.join(dropped, KEYS + ["feature"], "left")
    reason = F.coalesce(F.col("_early"), F.when(F.col("_pruned"), F.lit("high_correlation")))
    out = out.withColumn("drop_reason", reason).withColumn("kept", F.col("drop_reason").isNull())
    out = minmax_score(out, KEYS, "target_corr")
    if information is not None:
        out = minmax_score(out.join(information.select(*KEYS, "feature", "mi"), KEYS + ["feature"], "left"), KEYS, "mi", "_mi")
        out = out.withColumn("score", (F.col("score") + F.col("_mi")) / 2)
    if max_features is not None:
        rank = F.row_number().over(Window.partitionBy(*KEYS, "kept").orderBy(F.desc("score"), "position"))
        out = out.withColumn("_rank", rank)
        low = F.col("kept") & ~protect & (F.col("_rank") > max_features)
        out = out.withColumn("drop_reason", F.when(low, "low_score").otherwise(F.col("drop_reason")))
        out = out.withColumn("kept", F.col("drop_reason").isNull())
    return out.select(*KEYS, "feature", F.col("position").cast("int"), "missing_rate", "n_distinct", "target_corr",
                      "kept", "drop_reason", "score")


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and candidate feature: profile, target correlation, kept flag and drop reason."""
    return selection_report(build_feature_table(spark, data_dir))


def ranked_by_relevance(kept: DataFrame, most: int = 15) -> DataFrame:
    """Kept features with ``combined_score``, ``rank`` and whether they are among the ``most`` best of their portfolio.

    Target correlation and mutual information are each scaled to 0-1 over the portfolio's kept features (1 if all are
    equal); the score is the mean of those that exist, 0 if neither does.  Ties go by position.
    """
    own = Window.partitionBy(*KEYS)

    def scaled(c: str) -> Column:
        low, high = F.min(c).over(own), F.max(c).over(own)
        return F.when(F.col(c).isNotNull(), F.when(high == low, F.lit(1.0)).otherwise((F.col(c) - low) / (high - low)))

    parts = kept.withColumn("parts", F.array_compact(F.array(scaled("target_corr"), scaled("mi"))))
    score = F.when(F.size("parts") > 0, F.aggregate("parts", F.lit(0.0), lambda a, x: a + x) / F.size("parts")).otherwise(0.0)
    ranked = parts.withColumn("combined_score", score).withColumn("rank", F.row_number().over(own.orderBy(F.desc("combined_score"), "position")))
    return ranked.withColumn("selected", F.col("rank") <= most).drop("parts")


def relevance_report(table: DataFrame) -> DataFrame:
    """The features of a feature table that survive its selection, ranked by relevance."""
    kept = selection_report(table).filter("kept").select(*KEYS, "feature", "position", "target_corr")
    information = mutual_information(profile_rows(table), KEYS, feature_columns(table), TARGET)
    return ranked_by_relevance(kept.join(information, [*KEYS, "feature"], "left"))


def top_features_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's surviving features, ranked by correlation and mutual information with the balance together."""
    return relevance_report(build_feature_table(spark, data_dir)).select(
        *KEYS, "feature", "target_corr", "mi", "combined_score", "rank", "selected")


def run_top_features_by_relevance(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the ranking and the table of selected features."""
    write_table(build_feature_table(spark, data_dir), f"{out_dir}/features.parquet")
    table = spark.read.parquet(f"{out_dir}/features.parquet")
    write_table(relevance_report(table), f"{out_dir}/ranking.parquet")
    ranking = spark.read.parquet(f"{out_dir}/ranking.parquet")
    write_table(selected_table(table, ranking.withColumn("kept", F.col("selected"))), f"{out_dir}/selected.parquet")
    return ranking


def selected_table(table: DataFrame, report: DataFrame) -> DataFrame:
    """Portfolio, date, features and balance; a feature is null where its portfolio dropped it, and gone if all did."""
    kept = report.filter("kept").groupBy(*KEYS).agg(F.collect_set("feature").alias("_kept"))
    anywhere = {r["feature"] for r in report.filter("kept").select("feature").distinct().collect()}
    features = [F.when(F.array_contains("_kept", F.lit(c)), F.col(f"`{c}`")).alias(c)
                for c in feature_columns(table) if c in anywhere]
    return table.join(kept, KEYS, "left").select(*KEYS, DATE, *features, TARGET)


def run_select_features_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the report, the selector state and the selected table; rows without a balance are set apart."""
    table = build_feature_table(spark, data_dir).checkpoint()
    report = selection_report(table)
    report.write.mode("overwrite").parquet(f"{out_dir}/report.parquet")
    stored = spark.read.parquet(f"{out_dir}/report.parquet")
    known = F.col(TARGET).isNotNull()
    selected_table(table.filter(known), stored).write.mode("overwrite").parquet(f"{out_dir}/selected.parquet")
    table.filter(~known).withColumn("reason", F.lit("null_target")).write.mode("overwrite").parquet(f"{out_dir}/set_apart.parquet")
    settings = {"max_missing": MAX_MISSING, "max_correlation": MAX_CORRELATION, "candidates": feature_columns(table)}
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/selector")
    return stored


def feature_transfer_entropy(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Transfer entropy from every model feature to the balance per portfolio, with share-based selection."""
    from tideline.operators.selection import entropy_shares, transfer_entropies

    table = build_feature_table(spark, data_dir).filter(F.col(TARGET).isNotNull())
    te = transfer_entropies(table, KEYS, DATE, feature_columns(table), TARGET, k=k)
    return entropy_shares(te, KEYS).select(*KEYS, "feature", "te", "share", "selected")
