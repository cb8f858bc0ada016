"""Price exposure and the composite risk score.

The score prioritizes categories for review; it does not measure supplier performance. Only
*material* categories are scored, because a single award can distort a small category's shares.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money
from spendwright.models.category_marts import CATEGORY_MONTH_KEYS
from spendwright.models.dimensions import with_category_name
from spendwright.operators.joins import repartition_by_keys
from spendwright.settings import RiskWeights, Settings, Thresholds

DEFAULT_SERIES_ROW = "DEFAULT"

# Maps each weight name to its indicator column.
INDICATORS = {
    "concentration": "hhi",
    "competition": "not_competed_share",
    "modifications": "modifications_per_new_award",
    "extensions": "extension_rate",
    "price": "price_yoy_change",
}

# Labels for priority tiers 1 to 4.
TIERS = (
    "1 Act first: large and high score",
    "2 Watch: large, lower score",
    "3 Review: smaller, high score",
    "4 Monitor",
)

# Columns exposed to consumers. The stored table also includes the indicators and their ranks.
SCORE_COLUMNS = (
    *CATEGORY_MONTH_KEYS,
    "category_name",
    "month_obligation",
    "t12m_obligation",
    "t12m_supplier_count",
    "hhi",
    "top4_share",
    "top_supplier_share",
    "not_competed_share",
    "is_material",
    "concentration_band",
    "risk_score",
    "priority_tier",
    "share_of_total_obligation",
)


def with_price_series(df: DataFrame, series_map: DataFrame) -> DataFrame:
    """Add the ``series_id`` for each row's ``psc_group``, falling back to the default series."""
    lookup = series_map.filter("series_id IS NOT NULL").selectExpr(
        "psc_group AS _row", "series_id"
    )
    joined = df.join(lookup, F.expr("psc_group = _row"), "left").drop("series_id")
    return (
        joined.fillna(DEFAULT_SERIES_ROW, ["_row"])
        .join(lookup, "_row", "left")
        .drop("_row")
    )


def with_price_exposure(
    metrics: DataFrame, fact_price_index: DataFrame, series_map: DataFrame
) -> DataFrame:
    """Add the year-over-year price change and trailing spend exposure per category and month.

    Both are null for months in which the category's series has no observation.
    """
    monthly_prices = fact_price_index.groupBy(
        F.expr("series_id AS price_series_id"), F.expr("month_start AS _month")
    ).agg(F.expr("max_by(yoy_change, observation_date) AS price_yoy_change"))
    join_condition = F.expr("series_id = price_series_id AND month_start = _month")
    metrics_with_group = metrics.withColumn(
        "psc_group", categories.psc_group("category_code")
    )
    return (
        with_price_series(metrics_with_group, series_map)
        .join(monthly_prices, join_condition, "left")
        .selectExpr(
            "*", "t12m_obligation * price_yoy_change AS cost_escalation_exposure"
        )
        .drop("psc_group", "series_id", "_month")
    )


def raw_score(weights: RiskWeights) -> Column:
    """Return the weighted mean of the five percentile ranks, from 0 to 100.

    Ranks stay integer counts until a single final division, to avoid rounding errors at thresholds.
    """
    weight_map = {name: float(weight) for name, weight in asdict(weights).items()}
    rank_sum = " + ".join(
        f"{weight}D * {name}_outranks" for name, weight in weight_map.items()
    )
    return F.expr(
        f"100 * ({rank_sum}) / ({sum(weight_map.values())}D * greatest(peers, 1))"
    )


def priority_rank(score_column: str, thresholds: Thresholds) -> Column:
    """Return the tier number, based on both score and spend because the score ignores size."""
    is_high = f"{score_column} >= {thresholds.high_score}"
    is_large = f"t12m_obligation >= {thresholds.large_obligation}"
    return F.expr(f"4 - int({is_high}) - 2 * int({is_large})")


def _with_peer_ranks(indicators: DataFrame) -> DataFrame:
    """Count each material row's ``peers`` and, per indicator, the peers with a lower value.

    Each window partition has one row per category, so it is bounded by the number of category
    codes. Material rows sort first, so other rows do not affect their ranks.
    """
    window = "PARTITION BY month_start, category_level"
    counts = {"peers": f"count_if(is_material) OVER ({window})"}
    for name, column in INDICATORS.items():
        value = f"if(is_material, coalesce({column}, 0), NULL)"
        counts[f"{name}_outranks"] = (
            f"rank() OVER ({window} ORDER BY {value} NULLS LAST)"
        )
    return repartition_by_keys(indicators, "month_start").selectExpr(
        "*",
        f"sum(t12m_obligation) OVER ({window}) AS _total",
        *[
            f"if(is_material, {count} - 1, NULL) AS {name}"
            for name, count in counts.items()
        ],
    )


def compute_risk_scores(
    priced_metrics: DataFrame,
    behavior: DataFrame,
    group_names: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the five indicators, risk score and priority tier for each category and month."""
    thresholds = settings.thresholds
    indicators = priced_metrics.join(
        behavior, list(CATEGORY_MONTH_KEYS), "left"
    ).withColumns(
        {
            "not_competed_share": F.expr("least(greatest(not_competed_share, 0), 1)"),
            "is_material": F.expr(
                f"t12m_obligation >= {thresholds.material_obligation}"
            ),
            "psc_group": categories.psc_group("category_code"),
        }
    )
    band_expr = f"""
        CASE WHEN hhi >= {thresholds.high_hhi} THEN 'High'
             WHEN hhi >= {thresholds.moderate_hhi} THEN 'Moderate'
             WHEN hhi < {thresholds.moderate_hhi} THEN 'Low' END"""
    return (
        _with_peer_ranks(with_category_name(indicators, group_names))
        .withColumn("raw_score", raw_score(settings.weights))
        .withColumn("priority_rank", priority_rank("raw_score", thresholds))
        .withColumns(
            {
                "concentration_band": F.expr(band_expr),
                "risk_score": F.expr("int(rint(raw_score))"),
                "priority_tier": F.elt("priority_rank", *map(F.lit, TIERS)),
                "share_of_total_obligation": money.share("t12m_obligation", "_total"),
            }
        )
        .drop("psc_group", "_total")
    )
