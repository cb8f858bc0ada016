"""Strict parsers for string columns. Values that do not match the expected format become null.

A plain cast is too permissive for the source data: it accepts ``1e5`` as an amount and ``2024`` as
a date, and it interprets timestamps without an offset in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[+-]?\d{1,15}+(?:\.\d++)?"
_YEAR_PATTERN = r"\d{4}"
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?(?:[+-]\d\d)?"
)


def _when_matches(column: str, pattern: str, value_expr: str) -> Column:
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'^ *{pattern} *\z' THEN {value_expr} END"
    )


def parse_number(column: str, data_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero to the scale of ``data_type``."""
    return _when_matches(column, _NUMBER_PATTERN, f"try_cast({column} AS {data_type})")


def amount(column: str) -> Column:
    """Parse a dollar amount, rounded to cents."""
    return parse_number(column, "decimal(18,2)")


def whole_number(column: str) -> Column:
    """Parse a number as an integer, rounding rather than truncating: ``2.5`` becomes 3."""
    return parse_number(column, "decimal(16,0)").cast("bigint")


def year(column: str) -> Column:
    """Parse a four-digit year."""
    return _when_matches(column, _YEAR_PATTERN, f"try_cast({column} AS int)")


def day(column: str) -> Column:
    """Parse the date part, ignoring any time and UTC offset."""
    return _when_matches(
        column, _TIMESTAMP_PATTERN, f"try_cast(left(ltrim({column}), 10) AS date)"
    )


def instant(column: str) -> Column:
    """Parse a timestamp. The time defaults to midnight and the offset defaults to UTC."""
    trimmed = f"trim({column})"
    length = f"octet_length({trimmed})"
    local_time = f"if({length} < 19, left({trimmed}, 10) || ' 00:00:00', left({trimmed}, 19)) || 'Z'"
    offset_hours = f"if({length} IN (13, 22), try_cast(right({trimmed}, 3) AS int), 0)"
    epoch_seconds = (
        f"unix_seconds(try_cast({local_time} AS timestamp)) - 3600 * {offset_hours}"
    )
    # Fast path: nearly all values have a time and an offset, and a plain cast is much faster.
    fast_path = f"if({length} = 22, try_cast({column} AS timestamp), NULL)"
    return _when_matches(
        column,
        _TIMESTAMP_PATTERN,
        f"coalesce({fast_path}, timestamp_seconds({epoch_seconds}))",
    )


def standard_name(column: str) -> Column:
    """Trim and uppercase a name."""
    return F.expr(f"upper(trim({column}))")


def program_name(column: str) -> Column:
    """Standardize an acquisition program name, mapping the source's ``NONE`` sentinel to null."""
    return F.nullif(standard_name(column), F.lit("NONE"))
