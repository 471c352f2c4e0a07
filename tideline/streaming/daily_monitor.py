"""Daily per-series prediction statistics kept current as the log streams in.

Bin edges are fixed per series from the baseline (a small static table).  Every micro-batch stores its rows by log day
and recomputes the days it touches from all rows stored for them, so rows count however late they arrive, and
retried writes count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.drift import bin_index
from tideline.operators.quantiles import even_levels, quantile_table
from tideline.streaming.sinks import overwrite_partitions, write_batch

MAX_BINS = 10


def baseline_edges(log: DataFrame, current_from, bins: int = MAX_BINS) -> DataFrame:
    """Distinct baseline quantiles per series; null when fewer than 2 values or 2 distinct edges."""
    base = (log.dropDuplicates(["prediction_id"])
            .filter(F.col("prediction").isNotNull() & (F.col("created_at") < current_from)))
    qt = quantile_table(base, ["series_code"], "prediction", even_levels(bins), "_q", "_n")
    edges = F.array_distinct(F.col("_q"))
    return qt.select("series_code", F.when((F.col("_n") >= 2) & (F.size(edges) >= 2), edges).alias("edges"))


def daily_statistics() -> list:
    """Aggregates shared by the stream and its batch twin."""
    x = F.col("prediction")
    has_edges = F.col("edges").isNotNull()
    b = F.col("_bin")
    return [F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_sd"),
            *[F.sum(F.when(b == i, 1).otherwise(0)).alias(f"_b{i}") for i in range(MAX_BINS)],
            F.sum(F.when(x.isNotNull() & has_edges & b.isNull(), 1).otherwise(0)).alias("n_outside"),
            F.max(F.size("edges")).alias("_ne")]


def finish(agg: DataFrame) -> DataFrame:
    bins = F.slice(F.array(*[F.col(f"_b{i}").cast("bigint") for i in range(MAX_BINS)]), 1, F.col("_ne") - 1)
    return agg.select("series_code", "log_date", F.col("n").cast("bigint"), "mean",
                      F.when(F.col("n") >= 2, F.col("_sd")).alias("std"),
                      F.when(F.col("_ne") >= 2, bins).alias("bins"), F.col("n_outside").cast("bigint"))


def with_bins(log: DataFrame, edges: DataFrame) -> DataFrame:
    j = log.join(edges, "series_code", "left")
    return j.withColumn("_bin", F.when(F.col("edges").isNotNull() & F.col("prediction").isNotNull(),
                                       bin_index(F.col("prediction"), F.col("edges"))))


def batch_daily_monitor(log: DataFrame, edges: DataFrame) -> DataFrame:
    """The same table computed from a static log (one row per prediction id)."""
    rows = with_bins(log.dropDuplicates(["prediction_id"]), edges)
    agg = rows.groupBy("series_code", "log_date").agg(*daily_statistics())
    return finish(agg)


def make_sink(edges: DataFrame, out_dir: str):
    """Store a batch's rows and replace the statistics of the days it touches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("series_code", "prediction_id", "prediction", "log_date").persist()
        days = [r.log_date for r in rows.select("log_date").distinct().collect()]
        if days:
            write_batch(rows, f"{out_dir}/rows", batch_id, partition_by=["log_date"])
            touched = F.col("log_date").isin([d for d in days if d])
            touched = touched | F.col("log_date").isNull() if None in days else touched
            stored = batch.sparkSession.read.parquet(f"{out_dir}/rows").filter(touched)
            overwrite_partitions(batch_daily_monitor(stored, edges), f"{out_dir}/daily", "log_date")
        rows.unpersist()
    return sink


def start_daily_monitor_stream(spark: SparkSession, source_dir: str, schema: T.StructType, edges: DataFrame,
                               out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                               available_now: bool = True):
    """Start the monitor over log files arriving in ``source_dir``."""
    log = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = log.writeStream.foreachBatch(make_sink(edges, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/daily").select("series_code", "log_date", "n", "mean", "std", "bins",
                                                         "n_outside")

