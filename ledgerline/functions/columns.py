"""Column expressions shared by the jobs (all built-in, so they stay in codegen)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MAX_TEXT_LENGTH


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sku(raw: Column | str) -> Column:
    """Integer SKU from a SKU cell as typed.

    The first maximal run of ASCII digits, read as a base-10 number.  Null when
    the text is null, holds no ASCII digit, or the number exceeds the integer
    range.  Prefixes (``SKU_``, ``SKU-``), case, padding and leading zeros do
    not matter; ``'101.0'`` gives 101 and ``'B2-SKU_22'`` gives 2.
    """
    digits = F.regexp_extract(col_or_name(raw), "([0-9]+)", 1)
    return digits.try_cast("int")


def half_year(month: Column | str) -> Column:
    """1 for January to June, 2 for July to December, null for other values."""
    m = col_or_name(month)
    return F.when(m.between(1, 6), F.lit(1)).when(m.between(7, 12), F.lit(2))


def quarter(month: Column | str) -> Column:
    """Calendar quarter of a month 1..12, null for other values."""
    m = col_or_name(month)
    return F.when(m.between(1, 12), ((m + 2) / 3).cast("int"))


def valid_month(month: Column | str) -> Column:
    return col_or_name(month).between(1, 12)


def too_long(text: Column | str) -> Column:
    """True when a text cell exceeds the warehouse's text limit (in code points)."""
    return F.length(col_or_name(text)) > MAX_TEXT_LENGTH


def fits_text_limit(columns: list[str]) -> Column:
    """True when none of ``columns`` is over the text limit (nulls fit)."""
    if not columns:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.coalesce(~too_long(c), F.lit(True)) for c in columns])


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time, whatever the session zone."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def utc_year_month_index(ts: Column | str) -> Column:
    """12 * year + month of a timestamp's calendar month in UTC."""
    utc = F.convert_timezone(None, F.lit("UTC"), col_or_name(ts).cast("timestamp_ntz"))
    return F.year(utc) * 12 + F.month(utc)


def text_key(value: Column | str) -> Column:
    """A key value as text (integers in decimal digits, strings unchanged)."""
    return col_or_name(value).cast("string")
