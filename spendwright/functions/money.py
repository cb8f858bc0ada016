"""Money arithmetic: sums are exact decimals, and only the final division is floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_DECIMAL_TYPE = "decimal(28,2)"


def _sum_sql(amount: str, where: str | None) -> str:
    return (
        f"sum({amount})" if where is None else f"sum({amount}) FILTER (WHERE {where})"
    )


def _cents_sql(amount: str) -> str:
    return (
        f"double(CAST(CAST({amount} AS {TOTAL_DECIMAL_TYPE}) * 100 AS decimal(30,0)))"
    )


def total(amount: str, where: str | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning null if none match."""
    return F.expr(f"CAST({_sum_sql(amount, where)} AS {TOTAL_DECIMAL_TYPE})")


def sum_or_zero(amount: str, where: str | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning zero if none match."""
    return zero_if_null(_sum_sql(amount, where))


def net_obligation() -> Column:
    """Sum ``obligation_amount`` as ``net_obligation``, the column name used by all reports."""
    return total("obligation_amount").alias("net_obligation")


def zero_if_null(amount: str) -> Column:
    """Replace a null amount with zero."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS {TOTAL_DECIMAL_TYPE})")


def difference(amount: str, other: str) -> Column:
    """Subtract ``other`` from ``amount``."""
    return F.expr(f"CAST(({amount}) - ({other}) AS {TOTAL_DECIMAL_TYPE})")


def to_cents(amount: str) -> Column:
    """Convert an amount to cents as a double, which is exact up to 90 trillion dollars."""
    return F.expr(_cents_sql(amount))


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero.

    Dividing whole cents gives identical doubles for equal fractions, so they tie when ranked.
    Adding zero normalizes -0.0 to 0.0.
    """
    return F.expr(
        f"try_divide({_cents_sql(numerator)}, {_cents_sql(denominator)}) + 0D"
    )


def hhi(net_amount: str, where: str = "true") -> Column:
    """Aggregate one row per entity into the Herfindahl-Hirschman index (0 to 10,000).

    Only entities with a positive net amount are included; the index is null if there are none.
    Floating-point error is rounded off first so that exact halves always round up.
    """
    condition = f"({where}) AND {net_amount} > 0"
    sum_of_squares = _sum_sql(f"pow(double({net_amount}), 2)", condition)
    index = (
        f"10000 * {sum_of_squares} / pow(double({_sum_sql(net_amount, condition)}), 2)"
    )
    return F.expr(f"int(round(round({index}, 8)))")
