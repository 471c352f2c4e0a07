"""Reading and writing tables by location and suffix."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column holding a row's position in its source file: (file path, row index).
FILE_ORDER = "_file_order"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, file_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    With ``file_order`` the result carries ``_file_order``, a struct of the file
    path and the row's index inside its file, which orders rows by arrival when
    files are written in arrival order.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if file_order:
        df = df.withColumn(FILE_ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))
    return df


def _has_json_lines(spark: SparkSession, uri: str) -> bool:
    """Whether the first line with text is a whole JSON object, as in JSON Lines."""
    line = spark.read.text(uri).filter(F.length(F.trim("value")) > 0).first()
    try:
        return line is not None and isinstance(json.loads(line[0]), dict)
    except ValueError:
        return False


def read_table(spark: SparkSession, uri: str, schema=None) -> DataFrame:
    """Read a file or folder by its suffix: Parquet, CSV with a header, or JSON.

    A JSON file may hold one object per line or one document (a list of rows or
    a single object); its first line tells which.  ``s3://`` becomes ``s3a://``.
    Any other suffix is an error.
    """
    if uri.startswith("s3://"):
        uri = "s3a://" + uri[len("s3://"):]
    lower = uri.lower().rstrip("/")
    reader = spark.read if schema is None else spark.read.schema(schema)
    if lower.endswith(".parquet"):
        return reader.parquet(uri)
    if lower.endswith(".csv"):
        return reader.option("header", "true").option("inferSchema", schema is None).csv(uri)
    if lower.endswith(".json"):
        return reader.option("multiLine", not _has_json_lines(spark, uri)).json(uri)
    raise ValueError(f"unsupported table suffix: {uri}")


def write_table(df: DataFrame, uri: str, partition_by: list[str] | None = None, whole: bool = False) -> None:
    """Overwrite ``uri`` with ``df`` as Parquet or CSV (chosen by suffix).

    ``whole`` also removes stored partitions that ``df`` has no rows for, whatever the session's overwrite mode.
    """
    writer = df.write.mode("overwrite")
    if whole:
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if uri.lower().rstrip("/").endswith(".csv"):
        writer.option("header", "true").csv(uri)
    else:
        writer.parquet(uri)


def write_json_records(df: DataFrame, uri: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``uri`` with one JSON record per row; nulls are written as null."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(uri)
