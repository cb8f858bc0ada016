"""The two fact tables: contract transactions and producer prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import keys, periods
from spendwright.operators.sequences import with_previous_value
from spendwright.settings import Thresholds

# Sort order for an award's actions. Modification numbers compare as strings, with nulls last.
ACTION_ORDER = (
    "action_date",
    "isnull(modification_number)",
    "modification_number",
    "transaction_key",
)


def with_end_date_changes(actions: DataFrame) -> DataFrame:
    """Add the end date of the award's previous action and the change from it in days."""
    lagged = with_previous_value(
        actions, ["award_key"], ACTION_ORDER, "end_date", "previous_end_date"
    )
    return lagged.selectExpr(
        "*", "datediff(end_date, previous_end_date) AS end_date_moved_days"
    )


def is_extension(thresholds: Thresholds) -> Column:
    """Flag modifications that extend the end date by more than ``thresholds.extension_days``."""
    return F.expr(
        f"is_modification AND end_date_moved_days > {thresholds.extension_days:d}"
    )


def build_keyed_actions(staged: DataFrame) -> DataFrame:
    """Add end date changes, ``supplier_key`` and ``psc_key`` to staged rows."""
    psc_key = F.expr("psc_code AS psc_key")
    return with_end_date_changes(staged).select("*", keys.supplier_key(), psc_key)


def transactions(staged: DataFrame) -> DataFrame:
    """Build one fact row per staged row, with foreign keys to the six dimensions."""
    keyed_actions = build_keyed_actions(staged).select(
        "*", keys.agency_key(), keys.location_key()
    )
    return keyed_actions.selectExpr(
        "transaction_key",
        "award_key AS contract_key",
        "supplier_key",
        "agency_key",
        "psc_key",
        "location_key",
        "action_date AS date_key",
        "action_month",
        "fiscal_year",
        "modification_number",
        "is_modification",
        "action_type",
        "scope_basis",
        "is_not_competed",
        "obligation_amount",
        "end_date",
        "end_date_moved_days",
    )


def compute_yoy_price_changes(price_index: DataFrame) -> DataFrame:
    """Compute the year-over-year change for each observation.

    ``yoy_change`` lags by twelve observations, so a gap moves its baseline further back.
    ``calendar_yoy_change`` uses the latest observation of the same month a year earlier.
    A series has at most one row per day, which bounds the window partition size.
    """

    def relative_change_sql(baseline: str) -> str:
        # Scale to integer millionths so that equal ratios produce the same double.
        return f"try_divide(double(index_value * 1000000), double({baseline} * 1000000)) - 1"

    lagged_value = (
        "lag(index_value, 12) OVER (PARTITION BY series_id ORDER BY observation_date)"
    )
    prior_year_value = """
        max_by(index_value, observation_date) OVER (
            PARTITION BY series_id ORDER BY _month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""
    return price_index.withColumn(
        "_month", periods.month_index("observation_date")
    ).selectExpr(
        "series_id",
        "observation_date",
        "series_name",
        "trunc(observation_date, 'month') AS month_start",
        "index_value",
        f"{relative_change_sql(lagged_value)} AS yoy_change",
        f"{relative_change_sql(prior_year_value)} AS calendar_yoy_change",
    )
