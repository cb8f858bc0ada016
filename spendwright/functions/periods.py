"""Fiscal calendar helpers. Fiscal year N runs from 1 October of N-1 to 30 September of N."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year(day: str) -> Column:
    """Return the fiscal year of a date."""
    return F.expr(f"year(add_months({day}, 3))")


def fiscal_quarter(day: str) -> Column:
    """Return the fiscal quarter, from 1 (October to December) to 4 (July to September)."""
    return F.expr(f"quarter(add_months({day}, 3))")


def fiscal_year_label(day: str) -> Column:
    """Format a date as a fiscal year label, such as ``FY2025``."""
    return F.concat(F.lit("FY"), fiscal_year(day).cast("string"))


def month_label(day: str) -> Column:
    """Format a date as a month label, such as ``Sep 2025``, in English regardless of locale."""
    return F.expr(f"concat(monthname({day}), ' ', year({day}))")


def is_fiscal_year_end(month: str) -> Column:
    """Return true for September, whose trailing twelve months are exactly one fiscal year."""
    return F.expr(f"month({month}) = 9")


def month_index(day: str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return F.expr(f"year({day}) * 12 + month({day})")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates covering ``start`` through ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the period starts on {start}, after its end on {end}")
    return F.sequence(
        F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH")
    )
