"""Data marts for the supplier page and the award drilldown."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwright.functions import categories, keys, money, periods
from spendwright.models import dimensions
from spendwright.operators.joins import with_group_totals
from spendwright.operators.trailing import MONTH, WINDOW_MONTHS


def supplier_months(staged: DataFrame) -> DataFrame:
    """Aggregate by supplier, category group and month. Months with no activity are omitted."""
    totals = staged.groupBy(
        "supplier_name", "psc_group", F.expr(f"action_month AS {MONTH}")
    ).agg(
        money.net_obligation(),
        F.expr("count(DISTINCT award_key) AS contract_count"),
        F.expr("count_if(is_modification) AS modification_count"),
        money.total("obligation_amount", "is_not_competed").alias(
            "not_competed_obligation"
        ),
    )
    return totals.select(keys.supplier_key(), "*")


def compute_supplier_metrics(monthly_totals: DataFrame) -> DataFrame:
    """Add each supplier's share of its category group's monthly total and trailing 12-month sum."""
    trailing_window = (
        Window.partitionBy("supplier_name", "psc_group")
        .orderBy(periods.month_index(MONTH))
        .rangeBetween(1 - WINDOW_MONTHS, 0)
    )
    trailing_sum = (
        F.sum("net_obligation").over(trailing_window).cast(money.TOTAL_DECIMAL_TYPE)
    )
    # The key is an incompressible hash, so drop it and recompute it after the shuffles.
    metrics = monthly_totals.drop("supplier_key").withColumn(
        "trailing_12m_obligation", trailing_sum
    )
    group_total = money.total("net_obligation").alias("group_month_obligation")
    with_totals = with_group_totals(
        metrics, ["psc_group", MONTH], group_total, over=monthly_totals
    )
    return with_totals.select("*", keys.supplier_key()).select(
        *monthly_totals.columns,
        "group_month_obligation",
        money.share("net_obligation", "group_month_obligation").alias(
            "share_of_group_month"
        ),
        "trailing_12m_obligation",
    )


def build_contract_summary(
    dim_contract: DataFrame, dim_product_service: DataFrame, group_names: DataFrame
) -> DataFrame:
    """Build one row per award with its supplier, category, cost growth and schedule slippage."""
    awards = dim_contract.withColumns(
        {
            "psc_code": F.col("psc_key"),
            "psc_group": categories.psc_group("psc_key"),
            "growth": money.difference("net_obligation", "first_action_obligation"),
        }
    )
    enriched = dimensions.with_category_name(awards, group_names)
    return dimensions.with_psc_description(enriched, dim_product_service).selectExpr(
        "contract_key",
        "award_piid",
        "supplier_name",
        "psc_code",
        "psc_description",
        "category_name",
        "acquisition_program",
        "award_type",
        "pricing_type",
        "extent_competed",
        "is_not_competed",
        "offers_received",
        "first_action_date",
        "last_action_date",
        "first_recorded_end_date",
        "latest_end_date",
        "end_date_movement_days",
        "first_action_obligation",
        "net_obligation",
        "growth AS obligation_change_since_first_action",
        "action_count",
        "modification_count",
        "has_base_action_in_window",
        "permalink",
    )
