"""Distinct counts and percentiles from compact sketches that support map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import periods
from spendwright.models.staging import with_action_fiscal_year
from spendwright.operators.joins import expand_with_all_level
from spendwright.operators.trailing import (
    MONTH,
    drop_inactive_months,
    aggregate_trailing_windows,
)
from spendwright.session import scratch_table

PERCENTILES = (50, 90, 99)

# 2^14 registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000
# Dollar amounts below this limit retain cent precision when cast to double.
_DOUBLE_PRECISION_LIMIT = 10**13

_SKETCH_COLUMNS = {"awards": "award_key", "suppliers": "supplier_name"}


def monthly_sketches(staged: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of awards and suppliers per group and month."""
    sketch_exprs = [
        F.expr(f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}) AS {name}")
        for name, column in _SKETCH_COLUMNS.items()
    ]
    grouped = staged.groupBy("psc_group", F.expr(f"action_month AS {MONTH}"))
    return grouped.agg(F.expr("count(*) AS transactions"), *sketch_exprs)


def estimate_trailing_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 12-month distinct award and supplier counts, per group and overall.

    Distinct counts are not additive, but sketches can be merged without rescanning transactions.
    """
    agg_exprs = [
        F.expr("sum(transactions) AS transactions"),
        *[F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS],
    ]
    trailing_sketches = aggregate_trailing_windows(
        expand_with_all_level(sketches, "psc_group"), ["psc_group"], *agg_exprs
    )
    estimates = trailing_sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )
    return drop_inactive_months(estimates)


def compute_award_size_percentiles(staged: DataFrame) -> DataFrame:
    """Estimate percentiles of new award obligations by fiscal year, per group and overall."""
    year_keys = ["psc_group", "fiscal_year"]
    new_awards = with_action_fiscal_year(
        staged.filter("NOT is_modification AND obligation_amount > 0")
    )
    award_sizes = new_awards.selectExpr(*year_keys, "obligation_amount AS amount")
    amounts = expand_with_all_level(
        scratch_table(award_sizes, "award-sizes"), "psc_group"
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    percentile_cols = [f"p{percentile}" for percentile in PERCENTILES]
    summary = amounts.groupBy(*year_keys).agg(
        F.expr("count(*) AS base_actions"),
        *[
            F.percentile_approx("amount", quantiles, PERCENTILE_ACCURACY)[i].alias(name)
            for i, name in enumerate(percentile_cols)
        ],
        F.expr("max(amount) AS max_amount"),
    )
    # The sketch stores doubles, so very large estimates lose precision and are matched back to
    # actual amounts. File statistics let Spark skip amounts below the limit.
    large_amounts = amounts.filter(F.col("amount") >= _DOUBLE_PRECISION_LIMIT)
    matched_amount_exprs = [
        F.expr(
            f"coalesce(min(if(double(amount) = double({name}), amount, NULL)), {name})"
        )
        for name in percentile_cols
    ]
    grouped = summary.join(large_amounts, year_keys, "left").groupBy(*summary.columns)
    matched = grouped.agg(F.array(*matched_amount_exprs).alias("exact"))
    corrected_cols = {name: F.col("exact")[i] for i, name in enumerate(percentile_cols)}
    return matched.withColumns(corrected_cols).drop("exact")


def compute_reporting_lag(staged: DataFrame, late_days: int) -> DataFrame:
    """Compute percentiles of days from action to first report, per sub-agency and fiscal year.

    Lags are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    year_keys = ["sub_agency_name", "fiscal_year"]
    lag_days = F.datediff(
        periods.to_utc_date("first_reported_at"), "action_date"
    ).alias("lag")
    reported = with_action_fiscal_year(staged.filter("first_reported_at IS NOT NULL"))
    partition_clause = f"PARTITION BY {', '.join(year_keys)}"
    histogram = reported.groupBy(*year_keys, lag_days).count()
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(count) OVER ({partition_clause} ORDER BY lag) AS so_far",
        f"sum(count) OVER ({partition_clause}) AS total",
    )
    return cumulative_counts.groupBy(*year_keys).agg(
        F.expr("sum(count) AS transactions"),
        F.expr(f"sum(if(lag > {late_days:d}, count, 0)) AS over_{late_days:d}_days"),
        *[
            F.expr(
                f"min(lag) FILTER (WHERE 100 * so_far >= {percentile} * total) AS p{percentile}_days"
            )
            for percentile in PERCENTILES
        ],
    )
