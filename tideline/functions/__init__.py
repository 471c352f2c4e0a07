"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tideline.functions.dates import iso_day, utc_day, utc_instant

__all__ = ["iso_day", "utc_day", "utc_instant"]
