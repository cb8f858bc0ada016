"""Query functions for warehouse tables. ``location`` is a store or a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spendwright.models.category_marts import CATEGORY_MONTH_KEYS
from spendwright.models.risk import SCORE_COLUMNS
from spendwright.settings import Settings
from spendwright.warehouse import Warehouse


def _get_table_with_shared_staging(
    spark: SparkSession, location: str, table: str, settings: Settings | None = None
) -> DataFrame:
    return Warehouse.open(spark, location, settings).staging_once(table)[table]


def stage_transaction_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged transaction's scope, competition, program, date and value fields."""
    return Warehouse.open(spark, location)["stage_transactions"].select(
        "transaction_key",
        "action_month",
        "performance_start_date",
        "performance_potential_end_date",
        "base_and_all_options_value",
        "current_total_value_of_award",
        "potential_total_value_of_award",
        "last_modified_at",
        "recipient_name",
        "scope_basis",
        "extent_competed",
        "offers_received",
        "acquisition_program",
    )


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the date dimension, with fiscal years and quarters."""
    return Warehouse.open(spark, location)["dim_date"]


def dim_supplier(spark: SparkSession, location: str) -> DataFrame:
    """Return consolidated suppliers with their identifier counts, home state and active period."""
    return Warehouse.open(spark, location).reusing("supplier_sites")["dim_supplier"]


def dim_product_service(spark: SparkSession, location: str) -> DataFrame:
    """Return product and service codes with their latest description, group name and type."""
    return Warehouse.open(spark, location)["dim_product_service"]


def dim_agency(spark: SparkSession, location: str) -> DataFrame:
    """Return the awarding office dimension."""
    return Warehouse.open(spark, location)["dim_agency"]


def dim_location(spark: SparkSession, location: str) -> DataFrame:
    """Return the place of performance dimension."""
    return Warehouse.open(spark, location)["dim_location"]


def dim_contract(spark: SparkSession, location: str) -> DataFrame:
    """Return the award dimension, built from each award's first and latest actions and totals."""
    return Warehouse.open(spark, location)["dim_contract"].drop("supplier_name")


def fact_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions with their dimension keys and the change in award end date, in days."""
    return _get_table_with_shared_staging(spark, location, "fact_transactions")


def fact_price_index(spark: SparkSession, location: str) -> DataFrame:
    """Return producer prices with their year-over-year change."""
    return Warehouse.open(spark, location)["fact_price_index"]


def category_monthly_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return trailing 12-month supplier concentration and competition metrics per category."""
    return Warehouse.open(spark, location)["category_monthly_metrics"]


def category_monthly_behavior(spark: SparkSession, location: str) -> DataFrame:
    """Return trailing 12-month modification and extension metrics per category."""
    return _get_table_with_shared_staging(spark, location, "category_monthly_behavior")


def supplier_monthly_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly spend per supplier and category group, with its share and trailing sum."""
    return Warehouse.open(spark, location).reusing("supplier_months")[
        "supplier_monthly_metrics"
    ]


def contract_risk_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each award's supplier, category, growth, modifications and schedule changes."""
    return _get_table_with_shared_staging(spark, location, "contract_risk_summary")


def category_price_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return the exposure of each category's trailing spend to rising producer prices."""
    return Warehouse.open(spark, location)["priced_metrics"].select(
        *CATEGORY_MONTH_KEYS,
        "t12m_obligation",
        "price_series_id",
        "price_yoy_change",
        "cost_escalation_exposure",
    )


def category_risk_scores(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the five-indicator risk score and priority tier for each category and month.

    If ``settings`` is given, scores are recomputed with its thresholds and indicator weights.
    """
    return _get_table_with_shared_staging(
        spark, location, "category_risk_scores", settings
    ).select(*SCORE_COLUMNS)
