"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
BLOCK_DAYS = 16


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def year_of(d: Column) -> Column:
    return F.year(d).cast("int")


def month_of(d: Column) -> Column:
    return F.month(d).cast("int")


def in_year(d: Column, year: int) -> Column:
    """``d`` falls in calendar ``year``; a date range, so Parquet can prune it."""
    return (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def block_of(d: Column) -> Column:
    """First day of the block of ``BLOCK_DAYS`` days that ``d`` lies in, in days since 1970."""
    return F.unix_date(d) - F.pmod(F.unix_date(d), F.lit(BLOCK_DAYS))
