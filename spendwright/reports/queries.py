"""Queries for the dashboard's visuals. ``location`` is a store or a folder of input tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from spendwright.models.category_marts import select_category_level
from spendwright.reports import pages, tables
from spendwright.reports.measures import CODES, CONTRACTS, GROUPS, Dashboard, Filters
from spendwright.warehouse import Warehouse

NO_PROGRAM = "(none)"
SOLE_SOURCE = ("NOT COMPETED", "NOT AVAILABLE FOR COMPETITION")
RECENT_CORE_PRODUCTS = {
    "fiscal_year_label": ("FY2024", "FY2025"),
    "is_core_product": (True,),
}

_SCORES = "category_risk_scores"
_PRODUCTS = "dim_product_service"
_AWARDS = "contract_risk_summary"


def _open_dashboard(
    spark: SparkSession, location: str, *from_staging: str
) -> Dashboard:
    return Dashboard.over(Warehouse.open(spark, location).staging_once(*from_staging))


def _dashboard_from_table(
    warehouse: Warehouse, table: str, rows: DataFrame
) -> Dashboard:
    return Dashboard(
        {table: rows}, warehouse["psc_group_names"], warehouse.settings.scope
    )


def _open_unscored_dashboard(spark: SparkSession, location: str) -> Dashboard:
    """Open a dashboard limited to spend and concentration, which need no prices or risk scores."""
    warehouse = Warehouse.open(spark, location)
    groups_df = select_category_level(
        warehouse["category_monthly_metrics"], "psc_group"
    )
    metrics_df = groups_df.select(
        "psc_group", "month_start", "month_obligation", "t12m_obligation", "hhi"
    )
    return _dashboard_from_table(warehouse, GROUPS, metrics_df)


def report_month_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's month dimension, with fiscal periods and labels."""
    return tables.months(Warehouse.open(spark, location))


def report_category_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return the dashboard's category group dimension."""
    return tables.category_groups(Warehouse.open(spark, location))


def executive_kpis_by_month(
    spark: SparkSession, location: str, filters: Filters | None = None
) -> DataFrame:
    """Return monthly KPIs: spend, concentration, competition, price exposure and tier 1 spend."""
    warehouse = (
        Warehouse.open(spark, location)
        .staging_once(_SCORES, _PRODUCTS)
        .reusing(_SCORES)
    )
    return Dashboard.over(warehouse).evaluate(
        pages.EXECUTIVE_CARDS, ["month_start"], filters
    )


def dashboard_measures(
    spark: SparkSession, location: str, filters: Filters | None = RECENT_CORE_PRODUCTS
) -> DataFrame:
    """Evaluate all seventeen measures per month, category and supplier, with subtotals.

    Supports filters on ``month_label``, ``fiscal_year_label``, ``category_name`` and
    ``is_core_product``.
    """
    warehouse = Warehouse.open(spark, location).reusing(_SCORES)
    warehouse.staging_once(_SCORES, _AWARDS, "supplier_monthly_metrics")
    group_names = warehouse["psc_group_names"]
    scope = warehouse.settings.scope
    dashboard = Dashboard(
        tables.ReportTables(warehouse), group_names, scope, tables.months(warehouse)
    )
    return pages.all_measures(dashboard, filters)


def snapshot_measures_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Return spend per period, summing monthly values and nulling multi-month trailing metrics."""
    measures = ["month_count", "total_obligation", "t12m_obligation", "group_hhi"]
    dashboard = _open_unscored_dashboard(spark, location)
    return dashboard.evaluate(measures, ["period", "psc_group"], with_all=["psc_group"])


def risk_spend_scatter(spark: SparkSession, location: str) -> DataFrame:
    """Return the risk score and spend per material code and month, for the scatter plot."""
    points_df = _open_dashboard(spark, location, _SCORES, _PRODUCTS).rows(
        CODES, {"is_material": [True]}
    )
    axes = "risk_score", "t12m_obligation"
    return points_df.select(
        "month_start", "psc_code", "psc_description", *axes, "priority_tier"
    )


def risk_spend_quadrants(spark: SparkSession, location: str) -> DataFrame:
    """Return the category count, spend and number of new entrants per month and priority tier."""
    return pages.tier_summary(_open_dashboard(spark, location, _SCORES, _PRODUCTS))


def tier_one_categories(spark: SparkSession, location: str) -> DataFrame:
    """Rank each month's tier 1 (highest priority) categories by spend."""
    return pages.tier_one_codes(_open_dashboard(spark, location, _SCORES, _PRODUCTS))


def core_concentration_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly concentration index (HHI) of each core product category."""
    return _open_unscored_dashboard(spark, location).evaluate(
        ["t12m_obligation", "group_hhi"],
        ["category_name", "month_start"],
        {"is_core_product": [True]},
    )


def category_cost_matrix(
    spark: SparkSession, location: str, filters: Filters | None = None
) -> DataFrame:
    """Return spend, concentration, competition and price exposure per category name and month."""
    measures = [
        "has_core_product",
        "t12m_obligation",
        "group_hhi",
        "not_competed_share",
        "cost_escalation_exposure",
    ]
    group_cols = ["category_name", "month_start"]
    matrix_df = _open_dashboard(spark, location, _SCORES).evaluate(
        measures, group_cols, filters
    )
    return matrix_df.withColumnRenamed("has_core_product", "is_core_product")


def price_change_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean year-over-year price change per series name and month."""
    measures = ["observations", "mean_yoy_change"]
    return _open_dashboard(spark, location).evaluate(
        measures, ["series_name", "month_start"]
    )


def top_suppliers_by_slice(
    spark: SparkSession, location: str, count: int = 15, filters: Filters | None = None
) -> DataFrame:
    """Return the largest suppliers for every combination of fiscal year and category."""
    return pages.top_suppliers(_open_dashboard(spark, location), count, filters)


def top_supplier_share_trend(
    spark: SparkSession, location: str, count: int = 6, filters: Filters | None = None
) -> DataFrame:
    """Return the yearly market share of each category's top suppliers, which reveals mergers."""
    return pages.share_trend(_open_dashboard(spark, location), count, filters)


def supplier_scorecard(
    spark: SparkSession, location: str, filters: Filters | None = None
) -> DataFrame:
    """Return supplier spend, share, uncompeted share and modifications by year and category."""
    column_aliases = {
        "supplier_obligation": "net_obligation",
        "supplier_share": "supplier_share",
        "supplier_not_competed_share": "not_competed_share",
        "supplier_modifications": "modifications",
    }
    group_cols = ["fiscal_year", "category_name", "supplier_name"]
    scorecard_df = _open_dashboard(spark, location).evaluate(
        list(column_aliases), group_cols, filters
    )
    return scorecard_df.withColumnsRenamed(column_aliases)


def active_suppliers_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of exact total and active supplier counts by year and category."""
    measures = ["suppliers", "active_suppliers", "supplier_obligation"]
    cube_df = _open_dashboard(spark, location).evaluate(
        measures, pages.SLICE, with_all=pages.SLICE
    )
    return cube_df.withColumnRenamed("supplier_obligation", "net_obligation")


def contract_drilldown(
    spark: SparkSession,
    location: str,
    category_name: Collection[str] | None = None,
    supplier_name: Collection[str] | None = None,
    acquisition_program: Collection[str] | None = None,
    extent_competed: Collection[str] | None = SOLE_SOURCE,
) -> DataFrame:
    """Return large awards matching all four filters, each a set of exact values or None for any."""
    filters = {
        "category_name": category_name,
        "supplier_name": supplier_name,
        "acquisition_program": acquisition_program,
        "extent_competed": extent_competed,
    }
    awards_df = _open_dashboard(spark, location, _AWARDS).rows(CONTRACTS, filters)
    return awards_df.select(
        "contract_key",
        "award_piid",
        "supplier_name",
        "psc_group",
        "psc_description",
        "acquisition_program",
        "pricing_type",
        "extent_competed",
        "net_obligation",
        "modification_count",
        "end_date_movement_days",
        "first_action_date",
        "latest_end_date",
        "permalink",
    )


def contract_value_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of the count and value of large awards over the drilldown's filter columns."""
    warehouse = Warehouse.open(spark, location)
    awards_df = tables.listed_contracts(warehouse).fillna(
        NO_PROGRAM, ["acquisition_program"]
    )
    group_cols = [
        "category_name",
        "supplier_name",
        "acquisition_program",
        "extent_competed",
    ]
    dashboard = _dashboard_from_table(warehouse, CONTRACTS, awards_df)
    return dashboard.evaluate(
        ["contract_count", "contract_value"], group_cols, with_all=group_cols
    )
