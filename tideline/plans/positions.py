"""Jobs over the daily position export: cleaning, profiles and the daily grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import iso_day
from tideline.operators.cleaning import (coerce_numeric, dedup_keep_last, normalize_columns,
                                         parse_day, q)
from tideline.operators.joins import densify_daily
from tideline.sources.tables import FILE_ORDER, load, write_table

KEYS = ["portfolio_code"]
DATE_TEXT = "position_date"
DATE = "date"
TARGET = "balance"
# Columns the cleaned daily table carries from the grid onto gap days.
GRID_COLUMNS = ["balance", "income", "outcome", "close"]


def read_positions(spark: SparkSession, data_dir: str, file_order: bool = False) -> DataFrame:
    """The export as delivered, names normalised and numeric text converted."""
    raw = normalize_columns(load(spark, data_dir, "position_days", file_order=file_order))
    return coerce_numeric(raw, exclude=KEYS + [DATE_TEXT, FILE_ORDER])


def clean_positions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into cleaned rows and rejected rows.

    ``raw`` carries ``_file_order``.  A row whose date does not read as an ISO
    day is rejected with reason ``invalid_date``; for a repeated
    (portfolio, day) the row delivered last wins.
    """
    parsed = raw.withColumn("_day", iso_day(DATE_TEXT))
    rejects = (parsed.filter(F.col("_day").isNull())
               .select(*[q(c) for c in raw.columns if c != FILE_ORDER],
                       F.lit("invalid_date").alias("reason")))
    valid = parse_day(parsed.filter(F.col("_day").isNotNull()).drop("_day"), DATE_TEXT, DATE)
    clean = dedup_keep_last(valid, KEYS + [DATE], FILE_ORDER)
    return clean, rejects


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per portfolio: rows before and after, invalid dates, surplus repeats,
    date range and the non-zero null counts of the cleaned rows."""
    before = (raw.withColumn("_day", iso_day(DATE_TEXT))
              .groupBy(*KEYS)
              .agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(F.col("_day").isNull()).alias("invalid_dates"),
                   F.count("_day").alias("_valid")))
    value_cols = [c for c in clean.columns if c not in KEYS]
    null_aggs = [F.count_if(q(c).isNull()).alias(c) for c in value_cols]
    after = clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows_after"),
                                     F.min(DATE).alias("first_date"),
                                     F.max(DATE).alias("last_date"), *null_aggs)
    nulls = F.map_filter(F.create_map(*[x for c in value_cols for x in (F.lit(c), F.col(c))]),
                         lambda k, v: v > 0)
    after = after.select(*KEYS, "rows_after", "first_date", "last_date", nulls.alias("null_counts"))
    return (before.join(after, KEYS, "left")
            .select(*KEYS, "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    "invalid_dates", (F.col("_valid") - F.coalesce("rows_after", F.lit(0)))
                    .alias("duplicate_rows"), "first_date", "last_date", "null_counts"))


def clean_position_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per portfolio and day from the raw export."""
    clean, _ = clean_positions(read_positions(spark, data_dir, file_order=True))
    return clean


def run_clean_position_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the export and write the cleaned table, the rejects and the report."""
    raw = read_positions(spark, data_dir, file_order=True)
    clean, rejects = clean_positions(raw)
    write_table(clean, f"{out_dir}/clean.parquet")
    write_table(rejects, f"{out_dir}/rejects.parquet")
    stored = spark.read.parquet(f"{out_dir}/clean.parquet")
    write_table(cleaning_report(raw, stored), f"{out_dir}/report.parquet")
    return stored


def position_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column per portfolio, over delivered rows.

    One wide aggregate (a count per column) and an unpivot of its small result,
    rather than one pass per column.
    """
    raw = normalize_columns(load(spark, data_dir, "position_days"))
    cols = [c for c in raw.columns if c not in KEYS]
    wide = raw.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                  *[F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
                                  for i, c in enumerate(cols)]))
    return (wide.select(*KEYS, "rows", stacked.alias("s"))
            .select(*KEYS, F.col("s.column").alias("column"), "rows", F.col("s.nulls").alias("nulls"),
                    (F.col("s.nulls") / F.col("rows")).alias("null_share")))


def position_date_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid days, date range and rows that share a day, per portfolio."""
    raw = load(spark, data_dir, "position_days").select(*KEYS, iso_day(DATE_TEXT).alias("day"))
    per_day = raw.groupBy(*KEYS, "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(*KEYS).agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("invalid_dates"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(*KEYS, F.col("rows").cast("bigint").alias("rows"), "invalid_dates", "first_date", "last_date",
             "duplicate_rows")


def series_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid day, row count and column count per portfolio."""
    raw = load(spark, data_dir, "position_days")
    n_cols = len(raw.columns)
    return (raw.groupBy(*KEYS)
            .agg(F.min(iso_day(DATE_TEXT)).alias("first_date"), F.max(iso_day(DATE_TEXT)).alias("last_date"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("columns", F.lit(n_cols).cast("int")))


def densify_position_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio on a full daily calendar from its first to its last day."""
    clean = clean_position_export(spark, data_dir).select(*KEYS, DATE, *GRID_COLUMNS)
    return densify_daily(clean, KEYS, DATE, fill={"close": 0.0}, gap_col="is_gap")


MISSING_PROFILE_SQL = """
WITH t AS (SELECT * FROM position_days)
SELECT portfolio_code, name AS "column", count(*) AS rows,
       sum(CASE WHEN is_null THEN 1 ELSE 0 END)::BIGINT AS nulls,
       sum(CASE WHEN is_null THEN 1 ELSE 0 END)::DOUBLE / count(*) AS null_share
FROM (
  SELECT portfolio_code, unnest(map_keys(m)) AS name, unnest(map_values(m)) AS is_null FROM (
    SELECT portfolio_code, MAP {
      'position_date': position_date IS NULL, 'balance': balance IS NULL, 'income': income IS NULL,
      'outcome': outcome IS NULL, 'day_type': day_type IS NULL, 'is_working_day': is_working_day IS NULL,
      'tax_vat': tax_vat IS NULL, 'tax_personal_income': tax_personal_income IS NULL,
      'tax_excise': tax_excise IS NULL, 'tax_insurance': tax_insurance IS NULL,
      'tax_profit': tax_profit IS NULL, 'tax_property': tax_property IS NULL,
      'tax_transport': tax_transport IS NULL, 'tax_land': tax_land IS NULL,
      'digitalization_level': digitalization_level IS NULL, 'age_0_14': age_0_14 IS NULL,
      'age_15_64': age_15_64 IS NULL, 'age_65_plus': age_65_plus IS NULL,
      'population_density': population_density IS NULL, 'gdp_per_capita': gdp_per_capita IS NULL,
      'unemployment_rate': unemployment_rate IS NULL,
      'consumer_confidence_index': consumer_confidence_index IS NULL,
      'inflation_rate': inflation_rate IS NULL, 'trade_balance': trade_balance IS NULL,
      'close': close IS NULL, 'usd_rate': usd_rate IS NULL} AS m
    FROM t)
)
GROUP BY portfolio_code, name
"""

# ISO day of a text column in DuckDB: the same rule as ``iso_day``.
_ISO = "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(trim({c}) AS DATE) END"

DATE_INTEGRITY_SQL = f"""
WITH d AS (SELECT portfolio_code, {_ISO.format(c='position_date')} AS day FROM position_days),
g AS (SELECT portfolio_code, day, count(*) AS n FROM d GROUP BY ALL)
SELECT portfolio_code, sum(n)::BIGINT AS rows,
       coalesce(sum(CASE WHEN day IS NULL THEN n END), 0)::BIGINT AS invalid_dates,
       min(day) AS first_date, max(day) AS last_date,
       coalesce(sum(CASE WHEN n >= 2 THEN n END), 0)::BIGINT AS duplicate_rows
FROM g GROUP BY portfolio_code
"""

SERIES_DATE_RANGES_SQL = f"""
SELECT portfolio_code, min({_ISO.format(c='position_date')}) AS first_date,
       max({_ISO.format(c='position_date')}) AS last_date, count(*) AS rows, 27::INTEGER AS columns
FROM position_days GROUP BY portfolio_code
"""

CLEAN_EXPORT_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS _rn FROM position_days),
v AS (SELECT *, {_ISO.format(c='position_date')} AS date FROM t),
k AS (SELECT * FROM v WHERE date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY portfolio_code, date ORDER BY _rn DESC) = 1)
SELECT portfolio_code, date, balance, try_cast(income AS DOUBLE) AS income, outcome, day_type,
       is_working_day, tax_vat, tax_personal_income, tax_excise, tax_insurance, tax_profit,
       tax_property, tax_transport, tax_land, digitalization_level, age_0_14, age_15_64,
       age_65_plus, population_density, gdp_per_capita, unemployment_rate,
       consumer_confidence_index, inflation_rate, trade_balance, close, usd_rate
FROM k
"""

DENSIFY_SQL = f"""
WITH c AS ({CLEAN_EXPORT_SQL}),
r AS (SELECT portfolio_code, min(date) AS lo, max(date) AS hi FROM c GROUP BY ALL),
g AS (SELECT portfolio_code, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM r)
SELECT g.portfolio_code, g.date, c.balance, c.income, c.outcome,
       CASE WHEN c.date IS NULL THEN 0.0 ELSE c.close END AS close, c.date IS NULL AS is_gap
FROM g LEFT JOIN c USING (portfolio_code, date)
"""
