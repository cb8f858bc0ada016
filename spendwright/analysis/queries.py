"""Analysis query entry points. ``location`` is the path to a store or a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spendwright.analysis import sensitivity, sourcing, spend
from spendwright.warehouse import Warehouse


def supplier_trailing_shares(spark: SparkSession, location: str) -> DataFrame:
    """Return each supplier's trailing 12-month share and rank per category group."""
    return spend.compute_trailing_shares(
        Warehouse.open(spark, location)["supplier_months"]
    )


def limited_competition_share(spark: SparkSession, location: str) -> DataFrame:
    """Return each group's trailing spend that was not competed or received a single offer."""
    return spend.compute_limited_competition_spend(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def supplier_state_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return net obligations and subtotals by supplier, category group and place of performance."""
    return spend.compute_state_exposure(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def category_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each group's annual spend, growth, non-competed share and top supplier."""
    warehouse = Warehouse.open(spark, location)
    first_year = warehouse.settings.scope.first_fiscal_year
    return spend.category_growth(warehouse["stage_transactions"], first_year)


def program_spend_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return annual spend and top-supplier share for each named acquisition program."""
    return spend.build_program_profile(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def ownership_concentration_effect(spark: SparkSession, location: str) -> DataFrame:
    """Return the effect of mergers and name normalization on each group's annual concentration."""
    return sensitivity.compute_ownership_sensitivity(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def largest_award_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Return the effect of the largest award on each group's trailing concentration (HHI)."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    return sensitivity.compute_largest_award_sensitivity(
        staged, warehouse.settings.thresholds
    )


def risk_weight_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Return the sensitivity of priority tiers to the weights of the five risk indicators."""
    warehouse = Warehouse.open(spark, location).staging_once("category_risk_scores")
    scores = warehouse["category_risk_scores"]
    return sensitivity.compute_weight_sensitivity(scores, warehouse.settings.thresholds)


def second_source_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return potential new suppliers for highly concentrated codes, by spend in related codes."""
    warehouse = Warehouse.open(spark, location)
    return sourcing.find_alternative_suppliers(
        warehouse["stage_transactions"], warehouse.settings.thresholds
    )


def trace_category_spend(spark: SparkSession, location: str) -> DataFrame:
    """Trace each year's five highest-risk codes to their transactions and source files."""
    warehouse = Warehouse.open(spark, location)
    warehouse.staging_once("category_risk_scores", also=["_source_file", "permalink"])
    return sourcing.trace_top_risk_transactions(
        warehouse["category_risk_scores"],
        warehouse["stage_transactions"],
        warehouse["contract_transactions"],
    )


def concentration_movers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top three suppliers driving each group's year-over-year HHI change."""
    return sensitivity.concentration_movers(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def constant_dollar_spend(spark: SparkSession, location: str) -> DataFrame:
    """Return each group's inflation-adjusted annual spend at the latest producer prices."""
    warehouse = Warehouse.open(spark, location)
    return spend.constant_dollar_spend(
        warehouse["stage_transactions"],
        warehouse["fact_price_index"],
        warehouse["price_index_map"],
    )


def expiring_awards(spark: SparkSession, location: str) -> DataFrame:
    """Return large awards expiring within a year, with their code's risk and price trend."""
    warehouse = Warehouse.open(spark, location).staging_once(
        "dim_contract", "category_risk_scores"
    )
    return sourcing.expiring_awards(
        warehouse["dim_contract"],
        warehouse["category_risk_scores"],
        warehouse.settings.thresholds,
    )
