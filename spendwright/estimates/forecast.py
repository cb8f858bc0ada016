"""Twelve-month forecast of monthly actions and spend per category group.

Each forecast is a group's level multiplied by the month's seasonal factor. Seasonality is pooled
across groups because they share a budget calendar and most are too small for their own estimate.
Both forecasts target the median rather than the mean: a few awards with unpredictable timing
account for most spend, so a year's forecasts sum to routine spend, not the full budget.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.operators.trailing import MONTH
from spendwright.session import materialize

HORIZON_MONTHS = 12
# Yearly exponential decay factors for a group's long-run level and median spend, respectively.
YEARLY_DECAY = 0.5
SPEND_DECAY = 0.7
# Action count at which a group's last year and its long-run level are weighted equally.
CREDIBLE_ACTIONS = 500
# Fraction of the difference between the recent and long-run levels extrapolated as a trend.
TREND_DAMPING = 0.5


def aggregate_monthly_actuals(staged: DataFrame) -> DataFrame:
    """Aggregate action counts and net spend by group and month."""
    grouped = staged.groupBy("psc_group", F.expr(f"action_month AS {MONTH}"))
    return grouped.agg(
        F.expr("count(*) AS actions"), money.total("obligation_amount").alias("net")
    )


def _build_monthly_history(past_actuals: DataFrame, start: date) -> DataFrame:
    """Build a zero-filled group-by-month history with each month's age and seasonal factor.

    Months with no activity in any group are treated as missing data and excluded.
    """
    groups = past_actuals.select("psc_group").distinct()
    grid = groups.withColumn("months", past_actuals.agg(F.collect_set(MONTH)).scalar())
    zero_filled = (
        grid.selectExpr("psc_group", f"explode(months) AS {MONTH}")
        .join(past_actuals, ["psc_group", MONTH], "left")
        .fillna(0, ["actions", "net"])
    )
    return zero_filled.selectExpr(
        "*",
        f"int(months_between(DATE '{start}', {MONTH})) AS age",
        f"avg(actions) OVER (PARTITION BY month({MONTH})) AS season",
    )


def _with_spend_rank(history: DataFrame) -> DataFrame:
    """Add seasonally adjusted ``spend`` and flag months at or above the group's weighted median."""
    weight = f"CAST(pow({SPEND_DECAY}, (age - 1) DIV 12) AS decimal(20,19))"
    cum_weight = f"sum({weight}) OVER (PARTITION BY psc_group ORDER BY spend)"
    in_upper_half = f"2 * {cum_weight} >= sum({weight}) OVER (PARTITION BY psc_group) AS in_upper_half"
    return history.selectExpr("*", "double(net) / season AS spend").selectExpr(
        "*", in_upper_half
    )


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Estimate each group's seasonally adjusted action and spend levels.

    The more recent actions a group has, the more weight its last year gets over its long-run level.
    """
    weight = f"pow({YEARLY_DECAY}, (age - 1) DIV 12)"
    last_year_filter = "FILTER (WHERE age <= 12)"
    group_stats = (
        _with_spend_rank(history)
        .groupBy("psc_group")
        .agg(
            F.expr(
                f"try_divide(sum({weight} * actions), sum({weight} * season)) AS long_run"
            ),
            F.expr(
                f"sum(actions) {last_year_filter} / sum(season) {last_year_filter} AS recent"
            ),
            F.expr(f"sum(actions) {last_year_filter} AS recent_actions"),
            F.expr("min(spend) FILTER (WHERE in_upper_half) AS spend"),
            F.expr("avg(season) AS usual_season"),
        )
    )
    credibility = f"recent_actions / (recent_actions + {CREDIBLE_ACTIONS})"
    adjustment = f"{1 + TREND_DAMPING} * {credibility} * (recent - long_run)"
    level = f"greatest(long_run + coalesce({adjustment}, 0), 0) AS level"
    return group_stats.selectExpr("psc_group", level, "spend", "usual_season")


def forecast(actuals: DataFrame, start: date) -> DataFrame:
    """Forecast the twelve months from ``start`` using only earlier months."""
    start = start.replace(day=1)
    past_actuals = actuals.filter(F.col(MONTH) < start)
    history = materialize(_build_monthly_history(past_actuals, start))
    seasonality = history.groupBy(F.month(MONTH).alias("month")).agg(
        F.expr("max(season) AS season")
    )
    seasonal_factor = "coalesce(season, usual_season)"
    # The median of a Poisson distribution is approximately floor(mean + 1/3).
    median_count = f"floor(round(level * {seasonal_factor} + 1 / 3, 6))"
    return (
        past_actuals.select("psc_group")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS - 1})) AS ahead")
        .selectExpr("psc_group", f"add_months(DATE '{start}', ahead) AS {MONTH}")
        .join(_estimate_levels(history), "psc_group", "left")
        .join(seasonality, F.expr(f"month = month({MONTH})"), "left")
        .selectExpr(
            "psc_group",
            MONTH,
            f"coalesce(double({median_count}), 0) AS forecast_transactions",
            f"coalesce(spend * {seasonal_factor}, 0) AS forecast_obligation",
        )
    )


def backtest(staged: DataFrame, start: date) -> DataFrame:
    """Return forecasts and actuals for the twelve months from ``start``."""
    actuals = materialize(aggregate_monthly_actuals(staged))
    joined = forecast(actuals, start).join(actuals, ["psc_group", MONTH], "left")
    return joined.select(
        "psc_group",
        MONTH,
        F.expr("coalesce(actions, 0) AS actual_transactions"),
        money.zero_if_null("net").alias("actual_obligation"),
        "forecast_transactions",
        "forecast_obligation",
    )
