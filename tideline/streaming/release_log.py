"""Scoring a stream of logged requests with the model release that is valid at each request's own time.

The stored releases are read anew for every micro-batch, so a new one takes effect without a restart, and since the
time of the request decides, late and replayed rows get the same forecast as they would have had in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.dates import utc_day
from tideline.operators import releases as rel
from tideline.operators.payload_checks import parse_payload
from tideline.sources.prediction_log import LOG_COLUMNS
from tideline.sources.tables import read_table
from tideline.streaming.sinks import table_exists, write_batch

RESULT = ["prediction_id", "series_code", "created_at", "model_version", "prediction", "errors"]
STORED = ("prediction_id string, created_at timestamp, series_code string, model_name string, model_version string, model_stage_or_alias string, "
          "request_source string, features string, prediction double, actual double, errors array<string>, batch_id long, log_date date")


def score_requests(requests: DataFrame, releases: DataFrame) -> DataFrame:
    """Log records, with ``errors``, of all ``requests``, each scored by the release in use when it was created.

    ``features`` is a JSON object; single quotes are accepted.  Errors are ``model`` if no usable release is that old,
    ``features`` if there is no such object, or else the features of the release that are absent, null or no finite
    number; rows with errors have no prediction.  Requests that share a ``prediction_id`` are copies and count once.
    """
    payload = F.transform_values(parse_payload("features"), lambda _, text: F.trim(F.regexp_replace(text, '"', "")).try_cast("double"))
    ready = requests.dropDuplicates(["prediction_id"]).withColumn("values", payload).join(rel.release_list(releases)) \
        .withColumn("release", rel.in_use_at(F.col("created_at")))
    release, values = F.col("release"), F.col("values")
    errors = F.when(release.isNull(), F.array(F.lit("model"))).when(values.isNull(), F.array(F.lit("features"))).otherwise(rel.faulty_features(release, values))
    scored = ready.withColumn("errors", errors)
    made = {"log_date": utc_day("created_at"), "model_name": release["model_name"], "model_version": release["model_version"],
            "request_source": F.lit("stream"), "model_stage_or_alias": F.lit(None).cast("string"), "actual": F.lit(None).cast("double"),
            "prediction": F.when(F.size("errors") == 0, rel.forecast(release, values))}
    return scored.select(*(made.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS), "errors")


def stored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored and rejected records of all batches so far."""
    found = [spark.read.schema(STORED).parquet(f"{out_dir}/{name}") for name in ("records", "rejected") if table_exists(spark, f"{out_dir}/{name}")]
    return found[0].union(found[1]) if len(found) == 2 else (found or [spark.createDataFrame([], STORED)])[0]


def start_release_scoring_stream(spark: SparkSession, source_dir: str, schema: T.StructType, releases_uri: str, out_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start scoring the request files that arrive in ``source_dir`` with the releases stored at ``releases_uri``.

    Every request is appended once to the log of its UTC day (``records``), or to ``rejected`` with its errors.  A copy
    that arrives later is known by its id among the records of its day, so no state grows with the stream.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(utc_day("created_at")).distinct().collect()]
        known = stored_requests(spark, out_dir).filter(F.col("log_date").isin(days) & (F.col("batch_id") != batch_id))
        fresh = batch.join(known.select("prediction_id"), "prediction_id", "left_anti")
        scored = score_requests(fresh, read_table(spark, releases_uri)).persist()
        for name, rows in (("records", scored.filter(F.size("errors") == 0)), ("rejected", scored.filter(F.size("errors") > 0))):
            write_batch(rows.hint("rebalance", "log_date"), f"{out_dir}/{name}", batch_id, ["log_date"])
        scored.unpersist()

    requests = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per request, scored or rejected."""
    return stored_requests(spark, out_dir).select(*RESULT)
