"""Dashboard visuals that need more than a single measure evaluation: rankings and trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.operators.joins import ALL
from spendwright.operators.ranking import top_per_key
from spendwright.reports.measures import CODES, Dashboard, Filters
from spendwright.session import materialize

SLICE = ("fiscal_year_label", "category_name")
EXECUTIVE_CARDS = (
    "total_obligation",
    "t12m_obligation",
    "concentrated_obligation",
    "concentrated_share",
    "not_competed_share",
    "cost_escalation_exposure",
    "tier1_obligation",
    "tier1_categories",
    "tier1_share",
)
_SUPPLIER_MEASURES = ("supplier_obligation", "supplier_share")


def _order_by_obligation_desc() -> list:
    return [F.desc("net_obligation"), "supplier_name"]


def tier_summary(dashboard: Dashboard) -> DataFrame:
    """Summarize material codes per month and tier: their count, spend and new entrants."""
    tier_window = "PARTITION BY psc_code, priority_tier ORDER BY month_start"
    same_tier_sql = (
        f"lag(month_start) OVER ({tier_window}) <=> add_months(month_start, -1)"
    )
    material_df = dashboard.rows(CODES, {"is_material": [True]}).selectExpr(
        "*", f"{same_tier_sql} AS stayed"
    )
    tiers_df = material_df.groupBy("month_start", "priority_tier").agg(
        F.expr("count(*) AS categories"),
        money.total("t12m_obligation").alias("t12m_obligation"),
        F.expr("avg(risk_score) AS mean_risk_score"),
        F.expr("count_if(NOT stayed) AS entered"),
    )
    month_total_sql = "sum(t12m_obligation) OVER (PARTITION BY month_start)"
    return tiers_df.select(
        "month_start",
        "priority_tier",
        "categories",
        "t12m_obligation",
        money.share("t12m_obligation", month_total_sql).alias("share_of_material"),
        "mean_risk_score",
        "entered",
    )


def tier_one_codes(dashboard: Dashboard) -> DataFrame:
    """Rank each month's tier 1 codes by spend and include their risk indicators."""
    spend_window = "PARTITION BY month_start ORDER BY t12m_obligation DESC, psc_code"
    return dashboard.rows(CODES, {"priority_rank": [1]}).selectExpr(
        "month_start",
        "psc_code",
        f"row_number() OVER ({spend_window}) AS spend_rank",
        "psc_description",
        "t12m_obligation",
        "hhi",
        "not_competed_share",
        "extension_rate",
        "risk_score",
    )


def top_suppliers(
    dashboard: Dashboard, count: int, filters: Filters | None = None
) -> DataFrame:
    """Return the largest suppliers per fiscal year and category, including ``(all)`` subtotals."""
    spend_df = dashboard.evaluate(
        _SUPPLIER_MEASURES, [*SLICE, "supplier_name"], filters, SLICE
    )
    spend_df = spend_df.withColumnRenamed("supplier_obligation", "net_obligation")
    return top_per_key(
        spend_df, SLICE, _order_by_obligation_desc(), count, "supplier_rank"
    ).select(
        *SLICE, "supplier_rank", "supplier_name", "net_obligation", "supplier_share"
    )


def share_trend(
    dashboard: Dashboard, count: int, filters: Filters | None = None
) -> DataFrame:
    """Return the yearly market share of each category's top suppliers, ranked across all years."""
    supplier_keys = ["category_name", "supplier_name"]
    group_cols = [*supplier_keys, "fiscal_year"]
    yearly_df = dashboard.evaluate(
        _SUPPLIER_MEASURES, group_cols, filters, ["category_name"]
    )
    yearly_df = materialize(
        yearly_df.withColumnRenamed("supplier_obligation", "net_obligation")
    )
    totals_df = yearly_df.groupBy(*supplier_keys).agg(
        money.total("net_obligation").alias("net_obligation")
    )
    top_df = top_per_key(
        totals_df, ["category_name"], _order_by_obligation_desc(), count, "overall_rank"
    )
    return yearly_df.join(top_df.drop("net_obligation"), supplier_keys).select(
        *group_cols, "overall_rank", "net_obligation", "supplier_share"
    )


def all_measures(dashboard: Dashboard, filters: Filters | None = None) -> DataFrame:
    """Evaluate every measure per month, category and supplier, with filtered ``(all)`` subtotals.

    Category and contract measures have no supplier dimension, so they appear only on the ``(all)``
    supplier rows. Contract measures also have no month, so they repeat across a category's months.
    """
    market_keys = ["month_label", "category_name"]
    group_cols = [*market_keys, "supplier_name"]
    category_measures = [*EXECUTIVE_CARDS, "group_hhi"]
    count_measures = ["supplier_modifications", "active_suppliers"]
    supplier_measures = [
        *_SUPPLIER_MEASURES,
        "supplier_not_competed_share",
        *count_measures,
    ]
    contract_measures = ["contract_value", "contract_count"]

    contracts_df = dashboard.evaluate(
        contract_measures, ["category_name"], filters, ["category_name"]
    )
    totals_df = (
        dashboard.evaluate(category_measures, market_keys, filters, market_keys)
        .join(contracts_df, "category_name", "left")
        .fillna(0, ["contract_count"])
        .withColumn("supplier_name", F.lit(ALL))
    )
    cube_df = dashboard.evaluate(
        supplier_measures, group_cols, filters, group_cols
    ).join(totals_df, group_cols, "full")
    return cube_df.fillna(0, count_measures).select(
        *group_cols, *category_measures, *supplier_measures, *contract_measures
    )
