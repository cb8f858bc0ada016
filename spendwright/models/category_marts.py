"""Trailing twelve-month category marts at two levels: individual codes and code groups.

Both marts are built from one additive aggregate of the fact table, so the fact table is scanned
once and a refresh can recompute individual windows without rereading it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, keys, money
from spendwright.models.facts import is_extension
from spendwright.operators.ranking import prepend_key_hash, top_per_key
from spendwright.operators.trailing import (
    ACTIVE,
    IN_OWN_MONTH,
    MONTH,
    SPAN_COLUMNS,
    drop_inactive_months,
    explode_spans_to_months,
    aggregate_trailing_windows,
    compute_trailing_spans,
)
from spendwright.settings import Thresholds

CATEGORY_KEYS = ("category_level", "category_code")
CATEGORY_MONTH_KEYS = (*CATEGORY_KEYS, MONTH)
ACTIVITY_KEYS = ("psc_key", "supplier_key", MONTH)


def _spend_aggregates() -> list[Column]:
    return [
        money.net_obligation(),
        money.sum_or_zero("obligation_amount", "is_not_competed").alias("not_competed"),
    ]


def aggregate_monthly_activity(
    fact: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Aggregate additive spend totals and action counts by code, supplier and month."""
    return fact.groupBy(
        "psc_key", "supplier_key", F.expr(f"action_month AS {MONTH}")
    ).agg(
        F.expr("count(*) AS actions"),
        *_spend_aggregates(),
        F.expr("count_if(NOT is_modification) AS new_awards"),
        F.expr("count_if(is_modification) AS modifications"),
        F.count_if(is_extension(thresholds)).alias("extensions"),
    )


def aggregate_monthly_spend(staged: DataFrame) -> DataFrame:
    """Aggregate only the spend columns of monthly activity, which need no per-award sort."""
    group_cols = (
        F.expr("psc_code AS psc_key"),
        "supplier_name",
        F.expr(f"action_month AS {MONTH}"),
    )
    totals = staged.groupBy(*group_cols).agg(*_spend_aggregates())
    return totals.select(
        "psc_key", keys.supplier_key(), MONTH, "net_obligation", "not_competed"
    )


def explode_category_levels(activity: DataFrame) -> DataFrame:
    """Explode each row into a code row and a group row, so both levels share every shuffle."""
    group = categories.psc_group("psc_key")
    levels = F.create_map(F.lit("psc"), "psc_key", F.lit("psc_group"), group)
    return activity.select(F.explode(levels).alias(*CATEGORY_KEYS), "*")


def select_category_level(mart: DataFrame, level: str) -> DataFrame:
    """Filter a mart to one level and rename ``category_code`` to ``psc_code`` or ``psc_group``."""
    column_name = {"psc": "psc_code", "psc_group": "psc_group"}[level]
    level_rows = mart.filter(F.col("category_level") == level).drop("category_level")
    return level_rows.withColumnRenamed("category_code", column_name)


def _aggregate_category_months(cells: DataFrame, *columns: str) -> DataFrame:
    return cells.groupBy(*CATEGORY_MONTH_KEYS).agg(
        *[F.sum(name).alias(name) for name in columns]
    )


def _filter_reported_windows(windows: DataFrame, only: DataFrame | None) -> DataFrame:
    if only is None:
        return drop_inactive_months(windows)
    return windows.join(only, list(CATEGORY_MONTH_KEYS), "left_semi").drop(ACTIVE)


def _sum_top_four_holdings(holdings: DataFrame) -> DataFrame:
    """Sum the top four supplier net amounts per window. Only each span's top four can qualify."""
    order_by = [F.desc("net")]
    candidates = top_per_key(
        holdings, prepend_key_hash(*CATEGORY_KEYS, *SPAN_COLUMNS), order_by, 4, "place"
    )
    top_four = top_per_key(
        explode_spans_to_months(candidates),
        prepend_key_hash(*CATEGORY_MONTH_KEYS),
        order_by,
        4,
        "place",
    )
    return top_four.groupBy(*CATEGORY_MONTH_KEYS).agg(
        F.expr("sum(net) AS four_largest")
    )


def metrics(cells: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Compute spend, supplier concentration and competition by category and report month.

    A supplier's share is its net obligation divided by the sum of all positive net obligations;
    suppliers with a negative net have no share. Sums and top-N rankings are both reduced map-side,
    so no task holds all suppliers of a category. ``cells`` is stored or materialized activity at
    both levels. If it is a subset of the activity, ``only`` lists the windows it fully covers.
    """
    spend = aggregate_trailing_windows(
        _aggregate_category_months(cells, "net_obligation", "not_competed"),
        CATEGORY_KEYS,
        money.sum_or_zero("net_obligation", IN_OWN_MONTH).alias("month_obligation"),
        money.total("net_obligation").alias("t12m_obligation"),
        money.share("sum(not_competed)", "sum(net_obligation)").alias(
            "not_competed_share"
        ),
    )
    spans = compute_trailing_spans(
        cells, [*CATEGORY_KEYS, "supplier_key"], "net_obligation"
    )
    holdings = spans.filter("net > 0").select(
        *CATEGORY_KEYS, *SPAN_COLUMNS, money.to_cents("net").alias("net")
    )
    concentration = (
        explode_spans_to_months(holdings)
        .groupBy(*CATEGORY_MONTH_KEYS)
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("sum(net) AS held"),
            F.expr("max(net) AS largest"),
            money.hhi("net").alias("hhi"),
        )
    )
    return (
        _filter_reported_windows(spend, only)
        .join(concentration, list(CATEGORY_MONTH_KEYS), "left")
        .join(_sum_top_four_holdings(holdings), list(CATEGORY_MONTH_KEYS), "left")
        .selectExpr(
            *CATEGORY_MONTH_KEYS,
            "month_obligation",
            "t12m_obligation",
            "coalesce(holders, 0) AS t12m_supplier_count",
            "hhi",
            "four_largest / held AS top4_share",
            "largest / held AS top_supplier_share",
            "not_competed_share",
        )
    )


def behavior(cells: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Compute modification and extension rates by category. See :func:`metrics` for arguments."""
    count_cols = ("new_awards", "modifications", "extensions")
    sums = [F.sum(name).alias(f"t12m_{name}") for name in count_cols]
    return _filter_reported_windows(
        aggregate_trailing_windows(
            _aggregate_category_months(cells, *count_cols), CATEGORY_KEYS, *sums
        ),
        only,
    ).selectExpr(
        "*",
        "try_divide(t12m_modifications, t12m_new_awards) AS modifications_per_new_award",
        "try_divide(t12m_extensions, t12m_modifications) AS extension_rate",
    )
