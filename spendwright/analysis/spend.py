"""Spend analysis by supplier, competition, place of performance, year and acquisition program.

Fiscal years are derived from the action date rather than the reported fiscal year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money, periods
from spendwright.models import risk
from spendwright.models.staging import with_action_fiscal_year
from spendwright.operators.joins import broadcast_if_small
from spendwright.operators.ranking import top_per_key
from spendwright.operators.sequences import with_running_totals
from spendwright.operators.trailing import (
    ACTIVE,
    IN_OWN_MONTH,
    MONTH,
    drop_inactive_months,
    aggregate_trailing_windows,
)
from spendwright.session import materialize


def compute_trailing_shares(supplier_months: DataFrame) -> DataFrame:
    """Compute each supplier's trailing share and rank per group, including its inactive months.

    Ranking is done in segments because it covers all suppliers, not just the top N.
    """
    market_keys = ["psc_group", MONTH]
    trailing_totals = materialize(
        aggregate_trailing_windows(
            supplier_months,
            ["psc_group", "supplier_name"],
            money.total("net_obligation", IN_OWN_MONTH).alias("month_obligation"),
            money.total("net_obligation").alias("t12m_obligation"),
        )
    )
    ranked = with_running_totals(
        trailing_totals, market_keys, ["-t12m_obligation", "supplier_name"], {"n": "1"}
    )
    positive_total = money.total("t12m_obligation", "t12m_obligation > 0").alias("held")
    markets = drop_inactive_months(
        trailing_totals.groupBy(*market_keys).agg(
            positive_total, F.bool_or(ACTIVE).alias(ACTIVE)
        )
    )
    return ranked.join(broadcast_if_small(materialize(markets)), market_keys).select(
        *market_keys,
        "supplier_name",
        "month_obligation",
        "t12m_obligation",
        money.share("greatest(t12m_obligation, 0)", "held").alias("supplier_share"),
        F.expr("int(n) AS supplier_rank"),
    )


def compute_limited_competition_spend(staged: DataFrame) -> DataFrame:
    """Compute each group's trailing spend that was not competed or was competed with one offer."""
    measure_filters = {
        "t12m_obligation": None,
        "not_competed_obligation": "is_not_competed",
        "one_offer_obligation": "NOT is_not_competed AND offers_received = 1",
    }
    monthly = staged.groupBy("psc_group", F.expr(f"action_month AS {MONTH}")).agg(
        *[
            money.total("obligation_amount", condition).alias(name)
            for name, condition in measure_filters.items()
        ]
    )
    agg_exprs = [money.sum_or_zero(name).alias(name) for name in measure_filters]
    limited_share = money.share(
        "not_competed_obligation + one_offer_obligation", "t12m_obligation"
    )
    trailing_totals = drop_inactive_months(
        aggregate_trailing_windows(monthly, ["psc_group"], *agg_exprs)
    )
    return trailing_totals.withColumn("limited_competition_share", limited_share)


def compute_state_exposure(staged: DataFrame) -> DataFrame:
    """Roll up net obligations by supplier, group and place of performance.

    Includes group subtotals and a total for each supplier. Window partitions are bounded because a
    supplier has at most one row per group and place.
    """
    keys = ["supplier_name", "psc_group", "country_code", "state_code"]
    level_expr = """
        CASE WHEN grouping(psc_group) = 1 THEN 'supplier'
             WHEN grouping(country_code) = 1 THEN 'group'
             ELSE 'place' END AS level"""
    place_totals = staged.groupBy(*keys).agg(
        F.expr("count(*) AS transactions"), money.net_obligation()
    )
    totals = place_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.expr(level_expr),
        F.expr("sum(transactions) AS transactions"),
        money.total("net_obligation").alias("net_obligation"),
    )
    supplier_total_expr = "max(if(level = 'supplier', net_obligation, NULL)) OVER (PARTITION BY supplier_name)"
    share = money.share("net_obligation", supplier_total_expr).alias(
        "share_of_supplier"
    )
    return totals.select("level", *keys, "transactions", "net_obligation", share)


def _growth_rate(base_col: str) -> Column:
    return F.when(
        F.expr(f"{base_col} > 0"), money.share("net_obligation", base_col) - 1
    )


def category_growth(staged: DataFrame, first_year: int) -> DataFrame:
    """Compute each group's annual spend, top supplier, and growth vs. the first and prior years."""
    year_keys = ["psc_group", "fiscal_year"]
    supplier_totals = materialize(
        with_action_fiscal_year(staged)
        .groupBy(*year_keys, "supplier_name")
        .agg(
            money.total("obligation_amount").alias("net"),
            money.sum_or_zero("obligation_amount", "is_not_competed").alias(
                "not_competed"
            ),
        )
    )
    top_suppliers = (
        top_per_key(
            supplier_totals, year_keys, [F.desc("net"), "supplier_name"], 2, "place"
        )
        .groupBy(*year_keys)
        .agg(
            F.expr("min_by(supplier_name, place) AS top_supplier"),
            F.expr("sum(net) AS top_two"),
        )
    )
    totals = supplier_totals.groupBy(*year_keys).agg(
        money.total("net").alias("net_obligation"),
        money.share("sum(not_competed)", "sum(net)").alias("not_competed_share"),
    )
    partition_clause = "PARTITION BY psc_group"
    prior_year_frame = "ORDER BY fiscal_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    with_baselines = totals.join(top_suppliers, year_keys).selectExpr(
        "*",
        f"max(if(fiscal_year = {first_year:d}, net_obligation, NULL)) OVER ({partition_clause}) AS first_net",
        f"max(net_obligation) OVER ({partition_clause} {prior_year_frame}) AS prior_net",
    )
    return with_baselines.select(
        *year_keys,
        "net_obligation",
        _growth_rate("first_net").alias(f"growth_since_{first_year}"),
        _growth_rate("prior_net").alias("growth_on_prior_year"),
        "not_competed_share",
        "top_supplier",
        money.share("top_two", "net_obligation").alias("top_two_share"),
    )


def build_program_profile(staged: DataFrame) -> DataFrame:
    """Compute each named program's annual spend, share of the annual total and top-supplier share.

    Supplier and award totals come from one grouping-sets aggregation. Rows with a null program only
    contribute to the annual total, so they collapse to one row per year before the shuffle.
    """
    program_keys = ["acquisition_program", "fiscal_year"]
    detail_cols = ["supplier_name", "award_key"]
    transactions = with_action_fiscal_year(staged).withColumns(
        {
            name: F.expr(f"if(acquisition_program IS NULL, '', {name})")
            for name in detail_cols
        }
    )
    grouped = transactions.groupingSets(
        [[*program_keys, name] for name in detail_cols], *program_keys, *detail_cols
    )
    is_supplier_row = "supplier_name IS NOT NULL"
    top_supplier_expr = f"min(struct(-net AS loss, supplier_name, net)) FILTER (WHERE {is_supplier_row}) AS top"
    program_totals = (
        grouped.agg(money.total("obligation_amount").alias("net"))
        .groupBy(*program_keys)
        .agg(
            F.expr("count(award_key) AS awards"),
            F.expr("count(supplier_name) AS suppliers"),
            money.total("net", is_supplier_row).alias("net_obligation"),
            F.expr(top_supplier_expr),
        )
        .selectExpr(
            "*", "sum(net_obligation) OVER (PARTITION BY fiscal_year) AS year_net"
        )
    )
    return program_totals.filter("acquisition_program IS NOT NULL").select(
        *program_keys,
        "awards",
        "suppliers",
        "net_obligation",
        money.share("net_obligation", "year_net").alias("share_of_year"),
        F.expr("top.supplier_name AS top_supplier"),
        money.share("top.net", "net_obligation").alias("top_supplier_share"),
    )


def constant_dollar_spend(
    staged: DataFrame, fact_price_index: DataFrame, series_map: DataFrame
) -> DataFrame:
    """Restate each group's annual spend at its series' latest prices to show real growth.

    Each month is as-of joined to the latest positive index observation at month end. Spend that
    predates the series cannot be adjusted and is reported as ``unpriced_obligation``.
    """
    series_window = f"PARTITION BY series_id ORDER BY {MONTH}"
    inflation_factors = (
        fact_price_index.filter("index_value > 0")
        .groupBy("series_id", MONTH)
        .agg(F.expr("double(max_by(index_value, observation_date)) AS level"))
        .selectExpr(
            "series_id AS priced_series",
            f"{MONTH} AS priced_from",
            f"lead({MONTH}, 1, DATE '9999-12-31') OVER ({series_window}) AS priced_until",
            f"first(level) OVER ({series_window} DESC) / level AS rise",
        )
    )
    monthly = staged.groupBy("psc_group", "action_month").agg(money.net_obligation())
    join_condition = """
        series_id = priced_series AND priced_from <= action_month AND action_month < priced_until"""
    joined = risk.with_price_series(monthly, series_map).join(
        inflation_factors, F.expr(join_condition), "left"
    )
    fiscal_year = periods.fiscal_year("action_month").alias("fiscal_year")
    return joined.groupBy(
        "psc_group", fiscal_year, F.expr("series_id AS price_series_id")
    ).agg(
        money.total("net_obligation").alias("net_obligation"),
        F.expr("sum(net_obligation * rise) AS obligation_at_latest_prices"),
        money.sum_or_zero("net_obligation", "rise IS NULL").alias(
            "unpriced_obligation"
        ),
    )
