"""Jobs over the fixed reference tables: calendars, indicators, market pages, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.joins import yearly_to_daily
from tideline.sources.listing import latest_dataset
from tideline.sources.payloads import (decode_indicator_series, decode_paged_history,
                                       decode_work_calendar as _decode_calendar, event_days,
                                       latest_revision)
from tideline.sources.tables import load, read_table

# Indicator columns of the yearly table, in the order the feature tables use.
INDICATORS = ["digitalization_level", "age_0_14", "age_15_64", "age_65_plus", "population_density",
              "gdp_per_capita", "unemployment_rate", "consumer_confidence_index", "inflation_rate"]


def tax_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tax calendar as the set of valid tax days."""
    return event_days(load(spark, data_dir, "tax_events"))


def decode_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close and volume per instrument from stored market-history pages."""
    return decode_paged_history(load(spark, data_dir, "index_pages"))


def decode_indicator_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly values of each indicator from its latest stored response."""
    return decode_indicator_series(load(spark, data_dir, "indicator_payloads"))


def indicator_pivot_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly indicators side by side, with trade balance = exports - imports."""
    long = decode_indicator_payloads(spark, data_dir)
    names = INDICATORS + ["exports", "imports"]
    wide = long.groupBy("year").pivot("indicator", names).agg(F.first("value"))
    return wide.select(F.col("year").cast("int"), *[F.col(n).cast("double") for n in names],
                       (F.col("exports") - F.col("imports")).alias("trade_balance"))


def indicators_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null yearly indicator value repeated on every day of its year."""
    long = decode_indicator_payloads(spark, data_dir).filter(F.col("value").isNotNull())
    return yearly_to_daily(long, "year").select("indicator", "date", "value")


def decode_work_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of the official work calendar, with day type and working flag."""
    return _decode_calendar(load(spark, data_dir, "work_calendar"))


def fx_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published exchange rate for each day and currency."""
    return latest_revision(load(spark, data_dir, "fx_rates"))


def latest_raw_drop_per_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw-drop folder, the newest non-empty data file, Parquet preferred."""
    return latest_dataset(load(spark, data_dir, "object_listing"))


def read_latest_drops(spark: SparkSession, chosen: DataFrame, base_uri: str) -> dict[str, DataFrame]:
    """Read each chosen object under ``base_uri`` by its suffix.

    The chosen keys are one per folder, so this is a short list of paths.
    """
    keys = [r["key"] for r in chosen.select("key").toLocalIterator()]
    return {k: read_table(spark, f"{base_uri.rstrip('/')}/{k}") for k in keys}


_ISO = "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast(trim({c}) AS DATE) END"

TAX_EVENT_DATES_SQL = f"""
SELECT DISTINCT {_ISO.format(c='event_date')} AS date FROM tax_events
WHERE {_ISO.format(c='event_date')} IS NOT NULL
"""

WORK_CALENDAR_SQL = """
SELECT (make_date(year, 1, 1) + (i - 1)::INTEGER)::DATE AS date,
       CASE WHEN substr(codes, i, 1) = '0' THEN 'Рабочий' ELSE 'Выходной' END AS day_type,
       CASE WHEN substr(codes, i, 1) = '0' THEN 1 ELSE 0 END::INTEGER AS is_working
FROM work_calendar, range(1, length(codes) + 1) AS r(i)
"""

FX_LATEST_REVISION_SQL = """
WITH d AS (SELECT DISTINCT rate_date, currency, rate, published_at FROM fx_rates)
SELECT rate_date, currency, rate, published_at,
       count(*) OVER (PARTITION BY rate_date, currency) AS n_versions
FROM d
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY published_at DESC, rate DESC NULLS LAST) = 1
"""

LATEST_RAW_DROP_SQL = """
WITH c AS (
  SELECT split_part(key, '/', 1) || '/' || split_part(key, '/', 2) || '/' || split_part(key, '/', 3) || '/' AS prefix,
         key, size, last_modified, split_part(key, '/', -1) = 'positions.parquet' AS pref
  FROM object_listing
  WHERE starts_with(key, 'raw/positions/') AND size > 0 AND len(string_split(key, '/')) > 3
    AND (suffix(key, '.parquet') OR suffix(key, '.csv') OR suffix(key, '.json')))
SELECT prefix, key, size, last_modified FROM c
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY pref DESC, last_modified DESC, key DESC) = 1
"""

DECODE_INDICATORS_SQL = """
WITH l AS (SELECT indicator, arg_max(body, fetched_at) AS body FROM indicator_payloads GROUP BY indicator),
r AS (SELECT indicator, unnest(from_json(json_extract(regexp_replace(body, 'np\\.\\w+\\(([^()]*)\\)', '\\1', 'g'), '$[1]'), '[{"date":"VARCHAR","value":"DOUBLE"}]')) AS rec FROM l)
SELECT indicator, try_cast(rec.date AS INTEGER) AS year, max(rec.value) AS value FROM r
WHERE try_cast(rec.date AS INTEGER) IS NOT NULL GROUP BY ALL
"""

INDICATOR_PIVOT_SQL = f"""
WITH d AS ({DECODE_INDICATORS_SQL})
SELECT year,
""" + ",\n".join(f"  max(CASE WHEN indicator = '{n}' THEN value END) AS {n}"
                  for n in INDICATORS + ["exports", "imports"]) + """,
  max(CASE WHEN indicator = 'exports' THEN value END) - max(CASE WHEN indicator = 'imports' THEN value END) AS trade_balance
FROM d GROUP BY year
"""

INDICATORS_TO_DAILY_SQL = f"""
WITH d AS ({DECODE_INDICATORS_SQL})
SELECT indicator, unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date, value
FROM d WHERE value IS NOT NULL
"""

DECODE_INDEX_PAGES_SQL = """
WITH p AS (
  SELECT instrument, fetched_at, page_start,
         from_json(body, '{"history":{"columns":["VARCHAR"],"data":[["VARCHAR"]]}}') AS j FROM index_pages),
r AS (SELECT instrument, fetched_at, page_start, j.history.columns AS cols, unnest(j.history.data) AS row FROM p),
v AS (SELECT instrument, fetched_at, page_start,
        CASE WHEN regexp_full_match(trim(row[list_position(cols, 'TRADEDATE')]), '\\d{4}-\\d{2}-\\d{2}')
             THEN try_cast(trim(row[list_position(cols, 'TRADEDATE')]) AS DATE) END AS trade_date,
        try_cast(row[list_position(cols, 'CLOSE')] AS DOUBLE) AS close,
        try_cast(try_cast(row[list_position(cols, 'VOLUME')] AS DOUBLE) AS BIGINT) AS volume
      FROM r)
SELECT instrument, trade_date, close, volume FROM v WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, trade_date ORDER BY fetched_at DESC, page_start DESC) = 1
"""


# Tax types of the payment calendar and the flag column each one gets, in order.
TAX_TYPES = [("НДС", "tax_vat"), ("НДФЛ", "tax_personal_income"), ("Акцизы", "tax_excise"),
             ("Страховые взносы", "tax_insurance"), ("Налог на прибыль", "tax_profit"),
             ("Налог на имущество организаций", "tax_property"), ("Транспортный налог", "tax_transport"),
             ("Налог на землю", "tax_land")]


def tax_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per tax type for every day of the calendar's years.

    Rows of the same day are merged; days without events are all 0.  The
    grid spans 1 January of the first year to 31 December of the last year
    with a valid event day, so it is bounded by the calendar, not the data.
    """
    from tideline.functions.dates import iso_day

    events = load(spark, data_dir, "tax_events").select(iso_day("event_date").alias("date"), "events")
    per_day = (events.filter(F.col("date").isNotNull())
               .groupBy("date").agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce(
                   "events", F.array().cast("array<string>"))))).alias("types")))
    years = per_day.agg(F.min(F.year("date")).alias("y0"), F.max(F.year("date")).alias("y1"))
    grid = years.select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)),
                                             F.expr("INTERVAL 1 DAY"))).alias("date"))
    j = grid.join(per_day, "date", "left")
    return j.select("date", *[F.coalesce(F.array_contains("types", name), F.lit(False)).cast("int").alias(col)
                              for name, col in TAX_TYPES])


TAX_EVENT_FLAGS_SQL = f"""
WITH e AS (SELECT {_ISO.format(c='event_date')} AS date, coalesce(events, []::VARCHAR[]) AS events FROM tax_events),
d AS (SELECT date, list_distinct(flatten(list(events))) AS types FROM e WHERE date IS NOT NULL GROUP BY date),
g AS (SELECT unnest(generate_series(make_date(min(year(date)), 1, 1), make_date(max(year(date)), 12, 31), INTERVAL 1 DAY))::DATE AS date FROM d)
SELECT g.date, """ + ", ".join(f"coalesce(list_contains(d.types, '{n}'), false)::INTEGER AS {c}" for n, c in TAX_TYPES) + """
FROM g LEFT JOIN d USING (date)
"""
