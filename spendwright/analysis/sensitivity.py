"""Sensitivity of results to name normalization, individual awards or suppliers, and weights."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models import risk
from spendwright.models.category_marts import CATEGORY_MONTH_KEYS
from spendwright.models.staging import with_action_fiscal_year
from spendwright.operators.joins import broadcast_if_small, union_all, with_group_totals
from spendwright.operators.ranking import first_per_key, prepend_key_hash, top_per_key
from spendwright.operators.trailing import (
    ACTIVE,
    IN_OWN_MONTH,
    MONTH,
    SPAN_COLUMNS,
    drop_inactive_months,
    explode_spans_to_months,
    explode_to_trailing_windows,
    aggregate_trailing_windows,
    compute_trailing_spans,
)
from spendwright.session import materialize
from spendwright.settings import RiskWeights, Thresholds

# Supplier identifiers, ordered from least to most normalized.
_SUPPLIER_ID_COLUMNS = {
    "uei": "parent_uei",
    "reported_name": "reported_name",
    "supplier": "supplier_name",
}

EQUAL_WEIGHTS_SCENARIO = "equal"
SCENARIOS = {
    EQUAL_WEIGHTS_SCENARIO: RiskWeights(),
    **{name: replace(RiskWeights(), **{name: 2}) for name in risk.INDICATORS},
}


def compute_ownership_sensitivity(staged: DataFrame) -> DataFrame:
    """Compute each group's annual HHI by parent UEI, reported name and resolved supplier."""
    year_keys = ["psc_group", "fiscal_year"]
    grouped = with_action_fiscal_year(staged).groupBy(
        *year_keys, *_SUPPLIER_ID_COLUMNS.values()
    )
    id_map_args = ", ".join(
        f"'{id_type}', {column}" for id_type, column in _SUPPLIER_ID_COLUMNS.items()
    )
    supplier_totals = (
        grouped.agg(money.total("obligation_amount").alias("net"))
        .selectExpr("*", f"explode(map({id_map_args})) AS (way, holder)")
        .groupBy(*year_keys, "way", "holder")
        .agg(
            money.total("net").alias("net"),
            money.total("net", "supplier_name != reported_name").alias("reassigned"),
        )
    )
    annual_hhi = supplier_totals.groupBy(*year_keys).agg(
        money.total("net", "way = 'supplier'").alias("net_obligation"),
        money.sum_or_zero("reassigned", "way = 'supplier'").alias(
            "reassigned_obligation"
        ),
        *[
            money.hhi("net", f"way = '{id_type}'").alias(f"hhi_by_{id_type}")
            for id_type in _SUPPLIER_ID_COLUMNS
        ],
    )
    return annual_hhi.selectExpr(
        "*", "hhi_by_supplier - hhi_by_reported_name AS ownership_effect"
    )


def _get_largest_awards(award_supplier_months: DataFrame) -> DataFrame:
    """Return the award with the highest net obligation per group and trailing window."""
    award_keys = ["psc_group", "award_key"]
    monthly = award_supplier_months.groupBy(*award_keys, MONTH).agg(
        money.total("net").alias("amount")
    )
    order_by = [F.desc("net"), "award_key"]
    spans = compute_trailing_spans(monthly, award_keys, "amount")
    candidates = first_per_key(
        spans, prepend_key_hash("psc_group", *SPAN_COLUMNS), order_by
    )
    largest_awards = first_per_key(
        explode_spans_to_months(candidates), ["psc_group", MONTH], order_by
    )
    return largest_awards.select(
        *award_keys, MONTH, money.zero_if_null("net").alias("award_obligation")
    )


def compute_largest_award_sensitivity(
    staged: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each group's trailing HHI with and without the window's largest award."""
    award_keys = ["psc_group", "award_key"]
    supplier_keys = ["psc_group", "supplier_name"]
    grouped = staged.groupBy(
        *award_keys, "supplier_name", F.expr(f"action_month AS {MONTH}")
    )
    award_supplier_months = materialize(
        grouped.agg(money.total("obligation_amount").alias("net"))
    )
    largest_awards = broadcast_if_small(
        materialize(_get_largest_awards(award_supplier_months))
    )

    monthly = award_supplier_months.groupBy(*supplier_keys, MONTH).agg(
        money.total("net").alias("net")
    )
    excluded_amounts = (
        explode_to_trailing_windows(
            award_supplier_months.join(largest_awards, award_keys, "left_semi")
        )
        .join(largest_awards, [*award_keys, MONTH], "left_semi")
        .selectExpr(*supplier_keys, MONTH, "net AS left_out")
    )
    # Excluded amounts are already keyed by window month, so count them only in that month.
    supplier_totals = aggregate_trailing_windows(
        union_all([monthly, excluded_amounts]),
        supplier_keys,
        money.total("net").alias("net"),
        money.sum_or_zero("left_out", IN_OWN_MONTH).alias("left_out"),
        F.expr(f"bool_or({IN_OWN_MONTH} AND left_out IS NULL) AS has_actions"),
    )
    trailing_hhi = supplier_totals.groupBy("psc_group", MONTH).agg(
        money.hhi("net").alias("hhi"),
        money.hhi("(net - left_out)").alias("hhi_without"),
        F.bool_or("has_actions").alias(ACTIVE),
    )
    return (
        drop_inactive_months(trailing_hhi)
        .join(largest_awards, ["psc_group", MONTH])
        .selectExpr(
            "psc_group",
            MONTH,
            "award_key",
            "award_obligation",
            "hhi",
            "hhi_without",
            "hhi - hhi_without AS hhi_shift",
            f"abs(hhi - hhi_without) > {thresholds.fragile_hhi_shift} AS is_fragile",
        )
    )


def concentration_movers(staged: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the suppliers that contributed most to each group's year-over-year HHI change.

    HHI is a sum of squared shares, so its change decomposes exactly into one term per supplier,
    including entrants and exits. A year is included only if both it and the prior year have an HHI.
    """
    year_keys = ["psc_group", "fiscal_year"]
    supplier_totals = (
        with_action_fiscal_year(staged)
        .groupBy(*year_keys, "supplier_name")
        .agg(money.net_obligation())
    )
    positive_totals = materialize(supplier_totals.filter("net_obligation > 0"))
    share_inputs = with_group_totals(
        positive_totals, year_keys, money.total("net_obligation").alias("held")
    )
    stack_expr = "stack(2, fiscal_year, 0D, part, fiscal_year + 1, part, 0D) AS (year, before, after)"
    contributions = materialize(
        share_inputs.withColumn("part", money.share("net_obligation", "held"))
        .selectExpr("psc_group", "supplier_name", stack_expr)
        .groupBy("psc_group", F.expr("year AS fiscal_year"), "supplier_name")
        .agg(F.expr("max(before) AS prior_share"), F.expr("max(after) AS share"))
        .selectExpr(
            "*",
            "round(10000 * (share * share - prior_share * prior_share), 4) AS points",
        )
    )
    hhi_changes = contributions.groupBy(*year_keys).agg(
        F.expr("round(sum(points), 4) AS hhi_change"),
        F.expr("max(prior_share) > 0 AND max(share) > 0 AS comparable"),
    )
    order_by = [F.abs("points").desc(), "supplier_name"]
    top_contributors = top_per_key(
        contributions, year_keys, order_by, top_n, "mover_rank"
    )
    return top_contributors.join(hhi_changes.filter("comparable"), year_keys).select(
        *year_keys,
        "mover_rank",
        "supplier_name",
        "prior_share",
        "share",
        "points",
        "hhi_change",
    )


def compute_weight_sensitivity(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Rescore material categories with equal weights and with each weight doubled in turn."""
    scenarios = [
        F.struct(F.lit(name).alias("scenario"), risk.raw_score(weights).alias("score"))
        for name, weights in SCENARIOS.items()
    ]
    rescored = scores.filter("is_material").select(
        *CATEGORY_MONTH_KEYS,
        "t12m_obligation",
        risk.raw_score(SCENARIOS[EQUAL_WEIGHTS_SCENARIO]).alias("equal_score"),
        F.inline(F.array(*scenarios)),
    )
    tier, baseline_tier = (
        risk.priority_rank(score_col, thresholds)
        for score_col in ("score", "equal_score")
    )
    return rescored.select(
        *CATEGORY_MONTH_KEYS,
        "scenario",
        F.expr("score AS raw_score"),
        tier.alias("priority_rank"),
        (tier != baseline_tier).alias("tier_changed"),
    )
