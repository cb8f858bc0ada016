"""Reconciliation of the marts with the fact table, and of loaded rows with publisher totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models.facts import ACTION_ORDER
from spendwright.operators.joins import build_placeholder_rows, union_all
from spendwright.operators.ranking import prepend_key_hash

_WITHIN_A_CENT = "abs(difference) <= 0.01"


def reconcile_marts_with_fact(
    supplier_metrics: DataFrame, category_metrics: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare the supplier mart and both category mart levels to the fact total, one row each."""
    mart_expr = "if(category_level = 'psc', 'category', 'group') AS mart"
    amounts = [
        supplier_metrics.selectExpr(
            "'supplier' AS mart", "1 AS one", "net_obligation AS amount"
        ),
        category_metrics.selectExpr(
            mart_expr, "1 AS one", "month_obligation AS amount"
        ),
        build_placeholder_rows(
            fact.sparkSession, "mart", ["supplier", "category", "group"]
        ),
    ]
    by_mart = union_all(amounts).groupBy("mart")
    totals = by_mart.agg(
        F.expr("count(one) AS mart_rows"),
        money.sum_or_zero("amount").alias("mart_total"),
    )
    return (
        totals.withColumn(
            "fact_total", fact.agg(money.sum_or_zero("obligation_amount")).scalar()
        )
        .withColumn("difference", money.difference("mart_total", "fact_total"))
        .withColumn("matches", F.expr(_WITHIN_A_CENT))
    )


def reconcile_staging_with_search(
    staged: DataFrame, requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Compare counts and net obligations between staging and search results, per code and month.

    Only staged rows covered by a request are included. They are aggregated by day before the join,
    and a semi join avoids double counting days that are covered by multiple requests.
    """
    daily_totals = staged.groupBy("psc_code", "action_date").agg(
        F.expr("count(*) AS staged_count"),
        money.total("obligation_amount").alias("staged_net"),
    )
    date_ranges = requests.groupBy(
        F.expr("psc_code AS requested_code"), "start_date"
    ).agg(F.expr("max(end_date) AS end_date"))
    join_condition = F.expr(
        "psc_code = requested_code AND action_date BETWEEN start_date AND end_date"
    )
    search_rows = results.selectExpr("*", "1L AS search_count", "amount AS search_net")
    combined = union_all(
        [search_rows, daily_totals.join(date_ranges, join_condition, "left_semi")]
    )
    monthly_totals = combined.groupBy(
        "psc_code", F.trunc("action_date", "month").alias("month_start")
    ).agg(
        F.expr("coalesce(sum(search_count), 0) AS search_count"),
        money.sum_or_zero("search_net").alias("search_net"),
        F.expr("coalesce(sum(staged_count), 0) AS staged_count"),
        money.sum_or_zero("staged_net").alias("staged_net"),
    )
    compared = monthly_totals.withColumn(
        "difference", money.difference("staged_net", "search_net")
    )
    return compared.selectExpr(
        "*", f"search_count = staged_count AND {_WITHIN_A_CENT} AS matches"
    )


def reconcile_awards_with_running_totals(staged: DataFrame) -> DataFrame:
    """Reconcile each award's loaded actions with the publisher's running total.

    The opening balance, obligated before the loaded history, is the first action's running total
    minus its amount. The unexplained amount is the last action's running total minus the opening
    balance and all loaded actions.
    """
    action_struct = (
        f"struct({', '.join(ACTION_ORDER)}, running_total, obligation_amount)"
    )
    awards = staged.groupBy(*prepend_key_hash("award_key")).agg(
        F.expr("count(*) AS action_count"),
        money.net_obligation(),
        F.expr(f"min({action_struct}) AS first"),
        F.expr(f"max({action_struct}).running_total AS reported_total"),
    )
    opening_balance = money.difference("first.running_total", "first.obligation_amount")
    unexplained = money.difference(
        "reported_total", "opening_obligation + net_obligation"
    )
    status_expr = """
        CASE WHEN unexplained IS NULL THEN 'unknown'
             WHEN abs(unexplained) > 0.01 THEN 'mismatch'
             WHEN abs(opening_obligation) > 0.01 THEN 'starts earlier'
             ELSE 'complete' END AS status"""
    award_balances = awards.withColumn("opening_obligation", opening_balance)
    return award_balances.withColumn("unexplained", unexplained).selectExpr(
        "award_key AS contract_key",
        "action_count",
        "net_obligation",
        "opening_obligation",
        "reported_total",
        "unexplained",
        status_expr,
    )
