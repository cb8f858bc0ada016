"""Trailing twelve-month windows over monthly totals, without a range join.

A month's window covers that month and the eleven calendar months before it. A *report month* is a
month with any activity; other months get no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.operators.joins import semi_join, repartition_by_keys

WINDOW_MONTHS = 12
MONTH = "month_start"
SPAN_COLUMNS = (MONTH, "months")
IN_OWN_MONTH = "_age = 0"
ACTIVE = "_active"


def _explode_month_offsets(df: DataFrame, end_offset: int | str) -> DataFrame:
    offsets_df = df.selectExpr("*", f"explode(sequence(0, {end_offset})) AS _age")
    return offsets_df.withColumn(MONTH, F.expr(f"add_months({MONTH}, _age)"))


def explode_to_trailing_windows(monthly_df: DataFrame) -> DataFrame:
    """Explode each row into one row per trailing window that contains its month."""
    return _explode_month_offsets(monthly_df, WINDOW_MONTHS - 1)


def explode_window_months(windows_df: DataFrame) -> DataFrame:
    """Explode each row into one row per month of its own trailing window."""
    return _explode_month_offsets(windows_df, 1 - WINDOW_MONTHS)


def aggregate_trailing_windows(
    monthly_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate trailing windows, returning one row per key and month with a non-empty window.

    ``monthly_df`` should be pre-aggregated by key and month. It is repartitioned before the
    explode to avoid shuffling twelve times as many rows. Aggregates can filter on
    ``IN_OWN_MONTH``, and the added ``ACTIVE`` column flags whether the month itself had a row.
    """
    is_active = F.expr(f"bool_or({IN_OWN_MONTH}) AS {ACTIVE}")
    return (
        explode_to_trailing_windows(repartition_by_keys(monthly_df, *keys))
        .groupBy(*keys, MONTH)
        .agg(*aggregates, is_active)
    )


def compute_trailing_spans(
    monthly_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return trailing sums of ``amount_col`` per key as spans of ``months`` with a constant ``net``.

    A window's sum changes only when a month enters or leaves it, so a running total over those two
    events gives all windows from two rows a month instead of twelve. Use it for high-cardinality
    keys, and drop the keys or filter to the top ones before :func:`explode_spans_to_months`.
    """
    events_expr = f"""
        inline(array(
            struct({MONTH}, {amount_col}, 1),
            struct(add_months({MONTH}, {WINDOW_MONTHS}) AS {MONTH}, -{amount_col} AS {amount_col}, -1)))
        AS (_month, _amount, _rows)"""
    keys_sql = ", ".join(keys)
    window_spec = f"PARTITION BY _hash, {keys_sql} ORDER BY _month"
    return (
        repartition_by_keys(
            monthly_df.selectExpr(
                *keys, MONTH, amount_col, f"hash({keys_sql}) AS _hash"
            ),
            "_hash",
        )
        .selectExpr("_hash", *keys, events_expr)
        .selectExpr(
            *keys,
            f"_month AS {MONTH}",
            f"lead(_month) OVER ({window_spec}) AS _next",
            f"sum(_amount) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS net",
            f"sum(_rows) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _held",
        )
        .filter(f"_next > {MONTH} AND _held > 0")
        .selectExpr(
            *keys,
            MONTH,
            f"12 * (year(_next) - year({MONTH})) + month(_next) - month({MONTH}) AS months",
            "net",
        )
    )


def explode_spans_to_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per month."""
    return _explode_month_offsets(spans, "months - 1")


def drop_inactive_months(windows_df: DataFrame) -> DataFrame:
    """Filter a table at category-month grain to report months, without a second scan."""
    flagged_df = windows_df.withColumn(
        ACTIVE, F.expr(f"bool_or({ACTIVE}) OVER (PARTITION BY {MONTH})")
    )
    return flagged_df.filter(ACTIVE).drop(ACTIVE)


def filter_to_report_months(windows_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Filter a table of any size to the months present in ``monthly_df``.

    Four-digit years allow at most 120,000 distinct months, which bounds the broadcast size.
    """
    return semi_join(windows_df, F.broadcast(monthly_df.select(MONTH).distinct())).drop(
        ACTIVE
    )
