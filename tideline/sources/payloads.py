"""Decoders for stored service responses and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.dates import iso_day

# Day-type labels of the official work calendar: working day and day off.
WORKING_DAY = "Рабочий"
DAY_OFF = "Выходной"

# Numbers some stored responses carry in a typed wrapper, such as np.float64(4.5).
_WRAPPED_NUMBER = r"np\.\w+\(([^()]*)\)"

_PAGE_SCHEMA = "struct<history:struct<columns:array<string>,data:array<array<string>>>>"
_INDICATOR_SCHEMA = "array<struct<date:string,value:double>>"


def decode_paged_history(pages: DataFrame, key_col: str = "instrument") -> DataFrame:
    """Rows of paged ``{history: {columns, data}}`` bodies, one row per (key, trade day).

    Each data row is read by column name.  Empty pages add nothing.  A day
    stored on several pages keeps the row of the latest-fetched page.
    """
    parsed = pages.select(key_col, "fetched_at", "page_start",
                          F.from_json("body", _PAGE_SCHEMA)["history"].alias("h"))
    rows = parsed.select(key_col, "fetched_at", "page_start",
                         F.explode(F.col("h.data")).alias("r"), F.col("h.columns").alias("cols"))
    named = rows.select(key_col, "fetched_at", "page_start",
                        F.map_from_arrays("cols", F.slice("r", 1, F.size("cols"))).alias("m"))
    values = named.select(
        key_col, "fetched_at", "page_start",
        iso_day(F.col("m")["TRADEDATE"]).alias("trade_date"),
        F.col("m")["CLOSE"].try_cast("double").alias("close"),
        F.col("m")["VOLUME"].try_cast("double").cast("bigint").alias("volume"),
    ).filter(F.col("trade_date").isNotNull())
    best = values.groupBy(key_col, "trade_date").agg(
        F.max_by(F.struct("close", "volume"), F.struct("fetched_at", "page_start")).alias("v"))
    return best.select(key_col, "trade_date", F.col("v.close").alias("close"), F.col("v.volume").alias("volume"))


def decode_indicator_series(payloads: DataFrame, name_col: str = "indicator") -> DataFrame:
    """``(name, year, value)`` from ``[meta, [{date, value}, ...]]`` bodies.

    Only each indicator's latest-fetched payload is used.  Null values stay as
    rows with a null value.  Numbers stored in a typed wrapper are unwrapped
    before the JSON is parsed.
    """
    latest = payloads.groupBy(name_col).agg(F.max_by("body", "fetched_at").alias("body"))
    body = F.regexp_replace("body", _WRAPPED_NUMBER, "$1")
    records = latest.select(name_col, F.explode(F.from_json(F.get_json_object(body, "$[1]"),
                                                            _INDICATOR_SCHEMA)).alias("r"))
    out = records.select(name_col, F.col("r.date").try_cast("int").alias("year"),
                         F.col("r.value").alias("value")).filter(F.col("year").isNotNull())
    return out.groupBy(name_col, "year").agg(F.max("value").alias("value"))


def decode_work_calendar(calendar: DataFrame) -> DataFrame:
    """One row per character of each year's code string: date, day type, flag."""
    chars = calendar.select("year", F.posexplode(F.split("codes", "")).alias("pos", "code"))
    return chars.select(
        F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("pos")).alias("date"),
        F.when(F.col("code") == "0", F.lit(WORKING_DAY)).otherwise(F.lit(DAY_OFF)).alias("day_type"),
        (F.col("code") == "0").cast("int").alias("is_working"),
    )


def event_days(events: DataFrame, date_col: str = "event_date") -> DataFrame:
    """The distinct valid ISO days of an event calendar."""
    return events.select(iso_day(date_col).alias("date")).filter(F.col("date").isNotNull()).distinct()


def latest_revision(rates: DataFrame) -> DataFrame:
    """Latest published rate per (rate_date, currency).

    Identical rows count once; a remaining tie on ``published_at`` takes the
    larger rate.  ``n_versions`` counts distinct rows of the pair.
    """
    return (rates.groupBy("rate_date", "currency")
            .agg(F.max_by(F.struct("rate", "published_at"), F.struct("published_at", "rate")).alias("w"),
                 F.count_distinct(F.struct("rate", "published_at")).alias("n_versions"))
            .select("rate_date", "currency", F.col("w.rate").alias("rate"),
                    F.col("w.published_at").alias("published_at"), "n_versions"))


def read_event_calendar(spark, uri: str) -> DataFrame:
    """Distinct valid days of an event calendar stored as JSON or as a table.

    JSON may be a list of dates, or an object holding the list under
    ``tax_dates``, ``dates`` or ``date``.  A table gives its ``date`` column, or
    its only column.  Invalid dates are ignored.
    """
    from tideline.sources.tables import read_table

    if uri.lower().endswith(".json"):
        text = spark.read.text(uri, wholetext=True)
        as_list = F.from_json("value", "array<string>")
        as_obj = F.from_json("value", "map<string,array<string>>")
        days = F.coalesce(as_list, as_obj["tax_dates"], as_obj["dates"], as_obj["date"])
        col = text.select(F.explode(days).alias("raw")).select(iso_day(F.col("raw")).alias("date"))
    else:
        table = read_table(spark, uri)
        name = "date" if "date" in table.columns else (table.columns[0] if len(table.columns) == 1 else None)
        if name is None:
            raise ValueError(f"calendar table needs a date column or a single column: {uri}")
        col = table.select(iso_day(F.col(name).cast("string")).alias("date"))
    return col.filter(F.col("date").isNotNull()).distinct()
