"""Summaries of staged rows that analysts use to check totals, coverage and supplier names.

Summaries use the fiscal year as reported, so that incorrectly reported years remain visible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models.staging import NOT_REPORTED
from spendwright.settings import Thresholds


def yearly_totals(staged_df: DataFrame) -> DataFrame:
    """Count transactions, awards and suppliers and sum obligations per year and scope rule."""
    return staged_df.groupBy("fiscal_year", "scope_basis").agg(
        F.expr("count(*) AS transactions"),
        F.expr("count(DISTINCT award_key) AS contracts"),
        F.expr("count(DISTINCT supplier_name) AS suppliers"),
        money.net_obligation(),
        money.total("obligation_amount", "obligation_amount < 0").alias(
            "deobligations"
        ),
        F.expr("count_if(obligation_amount = 0) AS zero_dollar_rows"),
    )


def field_coverage(staged_df: DataFrame) -> DataFrame:
    """Measure the completeness of the competition, offer and program fields per year."""
    program_sum_sql = (
        "sum(obligation_amount) FILTER (WHERE acquisition_program IS NOT NULL)"
    )
    return staged_df.groupBy("fiscal_year").agg(
        F.expr("count(*) AS transactions"),
        F.expr(
            f"avg(int(extent_competed = '{NOT_REPORTED}')) AS competition_not_reported_share"
        ),
        F.expr("avg(int(offers_received IS NULL)) AS offers_missing_share"),
        money.share(program_sum_sql, "sum(obligation_amount)").alias(
            "program_named_dollar_share"
        ),
    )


def top_suppliers(staged_df: DataFrame, count: int = 200) -> DataFrame:
    """Return the largest suppliers, with the number of parent IDs and names merged into each."""
    suppliers_df = staged_df.groupBy("supplier_name").agg(
        F.expr("count(DISTINCT parent_uei) AS parent_uei_count"),
        F.expr("count(DISTINCT recipient_name) AS recipient_name_count"),
        money.net_obligation(),
    )
    top_df = suppliers_df.orderBy(F.desc("net_obligation"), "supplier_name").limit(
        count
    )
    # The unpartitioned window is safe because it runs after the limit.
    return top_df.selectExpr(
        "supplier_name",
        "row_number() OVER (ORDER BY net_obligation DESC, supplier_name) AS supplier_rank",
        "parent_uei_count",
        "recipient_name_count",
        "net_obligation",
    )


def _large_totals(
    staged_df: DataFrame, keys: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    totals_df = staged_df.groupBy(*keys).agg(money.net_obligation())
    return totals_df.filter(
        F.abs("net_obligation") >= thresholds.large_supplier_obligation
    )


def large_supplier_years(
    staged_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return large yearly supplier totals, to check the timing of ownership changes."""
    return _large_totals(staged_df, ["supplier_name", "fiscal_year"], thresholds)


def large_reported_names(
    staged_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return large yearly totals by supplier, reported parent and recipient, to find mislabels."""
    keys = [
        "fiscal_year",
        "supplier_name",
        "reported_name",
        "parent_uei",
        "recipient_name",
    ]
    return _large_totals(staged_df, keys, thresholds)


def aggregate_name_spellings(staged_df: DataFrame) -> DataFrame:
    """Sum net obligations per distinct combination of IDs and names."""
    name_cols = [
        "recipient_name",
        "recipient_name_raw",
        "reported_name",
        "supplier_name",
    ]
    return staged_df.groupBy("parent_uei", "recipient_uei", *name_cols).agg(
        money.net_obligation()
    )


def count_name_variants(spellings_df: DataFrame) -> DataFrame:
    """Count distinct recipients, names and recipients with multiple spellings per parent ID."""
    count_cols = ["recipient_uei", "recipient_name", "reported_name", "supplier_name"]
    parents_df = spellings_df.groupBy("parent_uei").agg(
        *[F.expr(f"count(DISTINCT {name}) AS {name}s") for name in count_cols],
        money.total("net_obligation").alias("net_obligation"),
    )
    inconsistent_df = (
        spellings_df.filter("recipient_uei IS NOT NULL")
        .groupBy("parent_uei", "recipient_uei")
        .agg(F.expr("min(recipient_name_raw) != max(recipient_name_raw) AS varies"))
        .groupBy("parent_uei")
        .agg(F.expr("count_if(varies) AS varying"))
    )
    return parents_df.join(inconsistent_df, "parent_uei", "left").selectExpr(
        "parent_uei",
        *[f"{name}s" for name in count_cols],
        "coalesce(varying, 0) AS ueis_with_several_raw_names",
        "net_obligation",
    )
