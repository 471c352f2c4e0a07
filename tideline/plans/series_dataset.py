"""Datasets put together from several raw sources: workbooks of positions, and series with their calendars and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import iso_day
from tideline.operators.cleaning import dedup_keep_last
from tideline.operators.joins import combine_on_date, yearly_to_daily
from tideline.plans import reference_data as ref
from tideline.plans.ledger import ROLLUP_SQL, rollup_ledger_daily
from tideline.plans.positions import DATE, DATE_TEXT, KEYS
from tideline.sources.tables import load, write_table
from tideline.sources.workbooks import workbook_rows

TAXES = [column for _, column in ref.TAX_TYPES]
# Columns of the cleaned export that are not of type DOUBLE.
OTHER_TYPES = {"day_type": "string", "is_working_day": "int", **dict.fromkeys(TAXES, "int")}
VALUES = ["balance", "income", "outcome", "day_type", "is_working_day", *TAXES, *ref.INDICATORS, "trade_balance", "close", "usd_rate"]


def clean_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per portfolio and day from workbooks, and the rejected files and rows with their reason.

    Of rows for the same day, that of the file delivered last counts (then the larger name, then the lower row).
    """
    rows = workbook_rows(files, [*KEYS, DATE_TEXT, *VALUES], DATE_TEXT).withColumn(DATE, iso_day(DATE_TEXT))
    reason = F.when(F.col("unreadable"), F.lit("unreadable_file")).when(F.col(DATE).isNull(), F.lit("invalid_date"))
    typed = [F.col(c) if OTHER_TYPES.get(c) == "string" else F.col(c).try_cast("double").cast(OTHER_TYPES.get(c, "double")).alias(c) for c in VALUES]
    valid = rows.filter(reason.isNull()).select(*KEYS, DATE, *typed, F.struct("delivered_at", "file_name", "row").alias("_place"))
    rejected = rows.withColumn("reason", reason).filter("reason is not null").drop("unreadable", DATE)
    return dedup_keep_last(valid, [*KEYS, DATE], "_place").select(*KEYS, DATE, *VALUES), rejected


def read_position_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily positions from the export that was delivered as workbooks."""
    return clean_workbooks(load(spark, data_dir, "position_workbooks"))[0]


def run_read_position_workbooks(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned table, and the unreadable files and rejected rows."""
    clean, rejected = clean_workbooks(load(spark, data_dir, "position_workbooks"))
    write_table(clean, f"{out_dir}/clean.parquet")
    write_table(rejected, f"{out_dir}/rejects.parquet")
    return spark.read.parquet(f"{out_dir}/clean.parquet")


def combined_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The daily flows of all account series with what each day's sources say, and the days that a source lacks."""
    flows = rollup_ledger_daily(spark, data_dir).withColumnRenamed("value_day", "date").drop("n_postings")
    yearly = ref.indicator_pivot_yearly(spark, data_dir).dropna(subset=[*ref.INDICATORS, "exports", "imports"])
    usd = ref.fx_latest_revision(spark, data_dir).filter("currency = 'USD'").select(F.col("rate_date").alias("date"), F.col("rate").alias("usd_rate"))
    complete, dropped = combine_on_date(flows, {
        "work_calendar": ref.decode_work_calendar(spark, data_dir).withColumnRenamed("is_working", "is_working_day"),
        "indicators": yearly_to_daily(yearly, "year").select("date", *ref.INDICATORS, "trade_balance"), "usd_rate": usd})
    close = ref.decode_index_pages(spark, data_dir).filter("instrument = 'IDX-MAIN'").select(F.col("trade_date").alias("date"), "close")
    full = complete.join(ref.tax_event_flags(spark, data_dir), "date", "left").join(close, "date", "left").fillna(0, subset=TAXES).fillna(0.0, subset=["close"])
    return full.select("series_code", "date", *VALUES), dropped


def assemble_series_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily modelling dataset of every account series, with calendars, indicators, market index and exchange rate."""
    return combined_series(spark, data_dir)[0]


def run_assemble_series_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the dataset, and the dropped days with the sources that lack them."""
    full, dropped = combined_series(spark, data_dir)
    write_table(full, f"{out_dir}/dataset.parquet")
    write_table(dropped, f"{out_dir}/dropped.parquet")
    return spark.read.parquet(f"{out_dir}/dataset.parquet")


SERIES_DATASET_SQL = f"""
SELECT f.series_code, f.value_day AS date, f.balance, f.income, f.outcome, w.day_type, w.is_working AS is_working_day,
       {", ".join(f"coalesce(t.{c}, 0) AS {c}" for c in TAXES)}, {", ".join(f"i.{c}" for c in ref.INDICATORS)}, i.trade_balance,
       coalesce(m.close, 0) AS close, x.rate AS usd_rate
FROM ({ROLLUP_SQL}) f JOIN ({ref.WORK_CALENDAR_SQL}) w ON w.date = f.value_day
JOIN ({ref.INDICATOR_PIVOT_SQL}) i ON i.year = year(f.value_day) AND {" AND ".join(f"i.{c} IS NOT NULL" for c in [*ref.INDICATORS, "exports", "imports"])}
JOIN ({ref.FX_LATEST_REVISION_SQL}) x ON x.rate_date = f.value_day AND x.currency = 'USD'
LEFT JOIN ({ref.TAX_EVENT_FLAGS_SQL}) t ON t.date = f.value_day
LEFT JOIN ({ref.DECODE_INDEX_PAGES_SQL}) m ON m.trade_date = f.value_day AND m.instrument = 'IDX-MAIN'
"""
