"""Sourcing analyses: alternative suppliers, lineage for high-risk codes, and expiring awards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money, periods
from spendwright.models.category_marts import select_category_level
from spendwright.models.staging import KEY, RAW_KEY, with_action_fiscal_year
from spendwright.operators.key_sets import KeySet
from spendwright.operators.ranking import top_per_key
from spendwright.session import materialize
from spendwright.settings import Thresholds


def find_alternative_suppliers(
    staged: DataFrame, thresholds: Thresholds = Thresholds(), top_n: int = 5
) -> DataFrame:
    """Rank potential new suppliers for codes that are material and highly concentrated at year end.

    Candidates are the group's largest suppliers with no positive net obligation in the target code.
    Suppliers with the same set of codes qualify for the same targets, so only the top ``top_n`` per
    set are joined. In the worst case, every supplier has a distinct set and joins to every target
    in its group. The number of targets is bounded by the PSC code list.
    """
    market_keys = ["fiscal_year", "psc_group"]
    supplier_totals = materialize(
        with_action_fiscal_year(staged)
        .groupBy(*market_keys, "psc_code", "supplier_name")
        .agg(
            money.total("obligation_amount").alias("net"),
            F.bool_or(periods.is_fiscal_year_end("action_date")).alias("in_last_month"),
        )
    )
    target_codes = (
        supplier_totals.groupBy(*market_keys, "psc_code")
        .agg(
            F.expr("sum(net) AS spend"),
            money.hhi("net").alias("hhi"),
            F.expr("bool_or(in_last_month) AS in_last_month"),
        )
        .selectExpr(
            "*", "bool_or(in_last_month) OVER (PARTITION BY fiscal_year) AS year_ended"
        )
        .filter(f"year_ended AND spend >= {thresholds.material_obligation}")
        .filter(f"hhi >= {thresholds.high_hhi}")
    )
    portfolios = (
        supplier_totals.filter("net > 0")
        .groupBy(*market_keys, "supplier_name")
        .agg(
            # The array size is bounded by the number of PSC codes in the group.
            F.expr("sort_array(collect_list(psc_code)) AS codes"),
            money.total("net").alias("related_obligation"),
        )
    )
    order_by = [F.desc("related_obligation"), "supplier_name"]
    top_suppliers = top_per_key(
        portfolios, [*market_keys, "codes"], order_by, top_n, "place"
    )
    candidates = target_codes.join(top_suppliers, market_keys).filter(
        "NOT array_contains(codes, psc_code)"
    )
    ranked = top_per_key(
        candidates, ["fiscal_year", "psc_code"], order_by, top_n, "candidate_rank"
    )
    return ranked.selectExpr(
        "fiscal_year",
        "psc_code",
        "candidate_rank",
        "supplier_name",
        "hhi",
        "bigint(size(codes)) AS related_codes",
        "related_obligation",
    )


def get_top_risk_categories(scores: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top material codes at each fiscal year end, by priority tier and then spend."""
    year_end_scores = select_category_level(scores, "psc").filter(
        periods.is_fiscal_year_end("month_start")
    )
    material_scores = year_end_scores.filter("is_material").selectExpr(
        "*", "year(month_start) AS fiscal_year"
    )
    order_by = ["priority_rank", F.desc("t12m_obligation"), "psc_code"]
    ranked = top_per_key(
        material_scores, ["fiscal_year"], order_by, top_n, "exposure_rank"
    )
    return ranked.select("fiscal_year", "exposure_rank", "psc_code")


def trace_top_risk_transactions(
    scores: DataFrame, staged: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return transactions for the highest-risk codes, with their source file and permalink."""
    # Safe to broadcast: at most five rows per fiscal year.
    top_risk_codes = F.broadcast(materialize(get_top_risk_categories(scores)))
    detail_cols = (
        "award_key",
        "supplier_name",
        "action_date",
        "obligation_amount",
        "_source_file",
    )
    transactions = with_action_fiscal_year(staged).select(
        KEY, "fiscal_year", "psc_code", *detail_cols, "permalink"
    )
    top_risk_transactions = materialize(
        transactions.join(top_risk_codes, ["fiscal_year", "psc_code"])
    )
    raw_matches = KeySet.of(top_risk_transactions, KEY).pick(
        raw.withColumnRenamed(RAW_KEY, KEY)
    )
    file_counts = raw_matches.groupBy(KEY).agg(
        F.expr("count(DISTINCT _source_file) AS files")
    )
    return top_risk_transactions.join(file_counts, KEY).select(
        KEY,
        "fiscal_year",
        "exposure_rank",
        "psc_code",
        *detail_cols,
        "files",
        "permalink",
    )


def expiring_awards(
    contracts: DataFrame,
    scores: DataFrame,
    thresholds: Thresholds = Thresholds(),
    horizon_months: int = 12,
) -> DataFrame:
    """Return large awards expiring within ``horizon_months`` after the latest reporting month.

    Each award includes its code's latest risk metrics. Follow-on purchases are the next opportunity
    to introduce competition or challenge prices.
    """
    risk_cols = "hhi", "price_yoy_change", "priority_tier"
    code_scores = select_category_level(scores, "psc").selectExpr(
        "psc_code AS psc_key", "month_start", *risk_cols
    )
    code_scores = materialize(code_scores)
    latest_month = code_scores.agg(F.max("month_start")).scalar()
    months_to_expiry = F.months_between(
        F.trunc("latest_end_date", "month"), latest_month
    )
    large_awards = contracts.filter(
        F.col("net_obligation") >= thresholds.listed_contract_obligation
    )
    expiring = large_awards.filter(months_to_expiry.between(1, horizon_months))
    return expiring.join(
        code_scores.filter(F.col("month_start") == latest_month), "psc_key", "left"
    ).selectExpr(
        "contract_key",
        "supplier_name",
        "psc_key AS psc_code",
        "latest_end_date",
        "net_obligation",
        "is_not_competed OR offers_received <=> 1 AS had_one_source",
        *risk_cols,
    )
