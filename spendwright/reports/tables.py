"""The dashboard's seven tables, built from the marts and never from the transaction fact table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money, periods
from spendwright.models.category_marts import select_category_level
from spendwright.models.dimensions import with_psc_description
from spendwright.warehouse import Warehouse

_CATEGORY_COLUMNS = (
    "month_start",
    "month_obligation",
    "t12m_obligation",
    "t12m_supplier_count",
    "hhi",
    "top4_share",
    "top_supplier_share",
    "not_competed_share",
    "t12m_new_awards",
    "t12m_modifications",
    "t12m_extensions",
    "modifications_per_new_award",
    "extension_rate",
    "price_series_id",
    "price_yoy_change",
    "cost_escalation_exposure",
    "is_material",
    "concentration_band",
    "risk_score",
    "priority_tier",
    "share_of_total_obligation",
    "priority_rank",
)


def months(warehouse: Warehouse) -> DataFrame:
    """Return one row per calendar month, with its fiscal periods and labels."""
    month_starts_df = warehouse["dim_date"].filter("date_key = month_start")
    return month_starts_df.select(
        "month_start",
        "fiscal_year",
        "fiscal_quarter",
        periods.fiscal_year_label("month_start").alias("fiscal_year_label"),
        periods.month_label("month_start").alias("month_label"),
    )


def category_groups(warehouse: Warehouse) -> DataFrame:
    """Return one row per category group in use."""
    attribute_cols = ("category_name", "category_type", "is_core_product")
    grouped_codes = warehouse["dim_product_service"].groupBy("psc_group")
    return grouped_codes.agg(*[F.max(name).alias(name) for name in attribute_cols])


def group_months(warehouse: Warehouse) -> DataFrame:
    """Return all indicators and the risk score per category group and month."""
    groups_df = select_category_level(warehouse["category_risk_scores"], "psc_group")
    return groups_df.select("psc_group", *_CATEGORY_COLUMNS)


def code_months(warehouse: Warehouse) -> DataFrame:
    """Return all indicators and the risk score per product or service code and month."""
    codes_df = select_category_level(warehouse["category_risk_scores"], "psc")
    return with_psc_description(codes_df, warehouse["dim_product_service"]).select(
        "psc_code",
        "psc_description",
        categories.psc_group("psc_code").alias("psc_group"),
        *_CATEGORY_COLUMNS,
    )


def supplier_months(warehouse: Warehouse) -> DataFrame:
    """Return the supplier mart with null uncompeted spend replaced by zero."""
    mart_df = warehouse["supplier_monthly_metrics"]
    return mart_df.withColumn(
        "not_competed_obligation", money.zero_if_null("not_competed_obligation")
    )


def listed_contracts(warehouse: Warehouse) -> DataFrame:
    """Return awards that meet the drilldown threshold, including large net deobligations."""
    min_obligation = warehouse.settings.thresholds.listed_contract_obligation
    awards_df = warehouse["contract_risk_summary"].filter(
        F.abs("net_obligation") >= min_obligation
    )
    return awards_df.withColumn("psc_group", categories.psc_group("psc_code"))


def prices(warehouse: Warehouse) -> DataFrame:
    """Return the price index history, including price changes."""
    return warehouse["fact_price_index"]


_TABLE_BUILDERS = {
    "month": months,
    "category_group": category_groups,
    "category_group_monthly": group_months,
    "category_detail_monthly": code_months,
    "supplier_monthly": supplier_months,
    "contracts": listed_contracts,
    "price_index": prices,
}


class ReportTables(Mapping[str, DataFrame]):
    """The report tables of a warehouse, keyed by export name."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        return _TABLE_BUILDERS[name](self._warehouse)

    def __iter__(self) -> Iterator[str]:
        return iter(_TABLE_BUILDERS)

    def __len__(self) -> int:
        return len(_TABLE_BUILDERS)
