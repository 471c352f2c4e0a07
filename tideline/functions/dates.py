"""Date parsing and UTC-day helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written as ISO text: four-digit year, two-digit month and day.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(c) -> Column:
    """Trimmed text read as an ISO ``yyyy-MM-dd`` calendar day, else null.

    Null, empty, malformed and impossible days (``2023-02-30``) all give null,
    so the result never raises under ANSI mode.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_instant(day: str) -> Column:
    """Literal timestamp for midnight UTC at the start of ``day`` (ISO text)."""
    d = _dt.date.fromisoformat(day)
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))
