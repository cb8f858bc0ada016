"""Query entry points for estimates. ``location`` is a store or a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendwright.estimates import distributions, extensions, forecast
from spendwright.session import scratch_table
from spendwright.warehouse import Warehouse


def approx_trailing_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct award and supplier counts per group and window from stored sketches.

    A built warehouse persists the sketches as a table, which avoids scanning transactions.
    """
    warehouse = Warehouse.open(spark, location)
    sketches = warehouse["monthly_sketches"]
    if not warehouse.is_at_hand("monthly_sketches"):
        sketches = scratch_table(sketches, "monthly-sketches")
    return distributions.estimate_trailing_distinct_counts(sketches)


def approx_obligation_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of new award sizes per group and year."""
    staged = Warehouse.open(spark, location)["stage_transactions"]
    return distributions.compute_award_size_percentiles(staged)


def approx_reporting_lag(spark: SparkSession, location: str) -> DataFrame:
    """Estimate reporting lag per sub-agency, which indicates the lookback a refresh needs."""
    warehouse = Warehouse.open(spark, location)
    late_days = warehouse.settings.thresholds.late_report_days
    return distributions.compute_reporting_lag(
        warehouse["stage_transactions"], late_days
    )


def predict_award_extension(
    spark: SparkSession,
    location: str,
    train_before: date = date(2022, 10, 1),
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2025, 8, 31),
) -> DataFrame:
    """Return each recent award's predicted first-year extension probability and actual outcome."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    thresholds = warehouse.settings.thresholds
    return extensions.backtest(staged, train_before, first_day, last_day, thresholds)


def forecast_group_obligation(
    spark: SparkSession, location: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Return forecast and actual action counts and spend per group for the year from ``start``."""
    return forecast.backtest(
        Warehouse.open(spark, location)["stage_transactions"], start
    )
