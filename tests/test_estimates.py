"""Tests comparing approximations with exact results and predictions with held-out outcomes."""

from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from spendwright.estimates import distributions, extensions, forecast, queries
from tests.builders import make_df, make_record, make_warehouse
from tests.compare import assert_tables_equal, run_reference_query, values


def test_approx_distinct_counts_are_within_five_percent(
    spark, sample_store, sample_data
):
    estimated = values(queries.approx_trailing_distinct(spark, sample_store.root))
    exact = values(
        spark.createDataFrame(
            run_reference_query(sample_data, "exact_trailing_distinct")
        )
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_awards_are_counted_once_across_months_and_groups(spark):
    staged_df = spark.range(600_000).selectExpr(
        "string(id % 7) AS psc_group",
        "add_months(DATE '2024-01-01', int(id % 3)) AS action_month",
        "string(id % 100000) AS award_key",
        "'' AS supplier_name",
    )
    counts_df = distributions.estimate_trailing_distinct_counts(
        distributions.monthly_sketches(staged_df)
    )
    last_window = counts_df.where(
        "psc_group = '(all)' AND month_start = '2024-03-01'"
    ).first()
    assert (last_window.transactions, last_window.suppliers) == (600_000, 1)
    assert last_window.awards == pytest.approx(100_000, rel=0.05)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, large_data
):
    sizes = run_reference_query(large_data, "sorted_award_sizes").to_pylist()
    exact = {(row["psc_group"], row["fiscal_year"]): row["amounts"] for row in sizes}
    estimated = queries.approx_obligation_quantiles(spark, large_data).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        amounts = exact[row.psc_group, row.fiscal_year]
        assert (row.base_actions, row.max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            rank_error = min(abs(rank - quantile * len(amounts)) for rank in ranks)
            assert rank_error <= 0.005 * len(amounts) + 1


def test_percentiles_preserve_decimal_precision_for_large_amounts(spark):
    staged_df = make_warehouse(spark, [make_record("a", amount="999999999999999.93")])[
        "stage_transactions"
    ]
    medians = values(distributions.compute_award_size_percentiles(staged_df), "p50")
    assert medians == [(Decimal("999999999999999.93"),)] * 2


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_extension_model_beats_group_rate_baseline_on_holdout(
    spark, sample_store, sample_data
):
    awards = (
        run_reference_query(sample_data, "award_outcomes")
        .to_pandas()
        .set_index("award_key")
    )
    training = awards[awards.base_date < date(2022, 10, 1)]
    holdout = awards[
        awards.base_date.between(date(2023, 10, 1), date(2025, 8, 31))
    ].sort_index()
    group_rates = training.groupby("psc_group").extended.mean()
    baseline = holdout.psc_group.map(group_rates).fillna(training.extended.mean())

    predictions, rerun_predictions = (
        queries.predict_award_extension(spark, location)
        .toPandas()
        .set_index("award_key")
        for location in (sample_store.root, sample_data)
    )
    assert predictions.extended.sort_index().equals(holdout.extended)
    assert predictions.probability.between(0, 1).all()
    assert (predictions.probability - rerun_predictions.probability).abs().max() < 1e-6
    model_auc = area_under_curve(predictions.extended, predictions.probability)
    assert model_auc > area_under_curve(holdout.extended, baseline)


def test_extension_probability_defaults_to_half_without_training_data(spark):
    records = [
        make_record("base", award="A", day="2024-01-01", end="2024-06-01"),
        make_record(
            "last day", award="A", day="2024-12-31", mod="P1", end="2024-07-02"
        ),
        make_record("other base", award="B", day="2024-01-01", end="2024-06-01"),
        make_record(
            "too late", award="B", day="2025-01-01", mod="P1", end="2026-01-01"
        ),
        make_record("no base", award="C", mod="P1"),
    ]
    staged_df = make_warehouse(spark, records)["stage_transactions"]
    predictions_df = extensions.backtest(
        staged_df, date(2020, 1, 1), date(2024, 1, 1), date(2024, 12, 31)
    )
    actual = values(predictions_df, "award_key", "extended", "probability")
    assert actual == [("A", True, 0.5), ("B", False, 0.5)]


@pytest.mark.parametrize("year", [2022, 2023, 2024])
def test_forecast_beats_seasonal_naive_baseline(sample_store, year):
    staged_df = sample_store["stage_transactions"]
    actuals = {
        row[:2]: row[2:]
        for row in values(forecast.aggregate_monthly_actuals(staged_df))
    }
    rows = forecast.backtest(staged_df, date(year, 10, 1)).collect()
    known_groups = {group for group, month in actuals if month < date(year, 10, 1)}
    assert len(rows) == 12 * len(known_groups)

    for i, measure in enumerate(["transactions", "obligation"]):
        error = baseline_error = 0
        for row in rows:
            prior_year_month = row.month_start.replace(year=row.month_start.year - 1)
            baseline = actuals.get((row.psc_group, prior_year_month), (0, 0))[i]
            error += abs(row[f"forecast_{measure}"] - float(row[f"actual_{measure}"]))
            baseline_error += abs(baseline - row[f"actual_{measure}"])
        assert error < baseline_error, measure


def test_forecast_handles_sparse_history_without_data_leakage(spark):
    schema = "psc_group string, month_start date, actions bigint, net bigint"
    past_rows = [
        ("ancient", date(2001, 1, 1), 3, 30),
        ("new", date(2024, 9, 1), 4, -40),
    ]
    future_rows = [
        ("new", date(2024, 10, 1), 900, 900),
        ("unborn", date(2025, 1, 1), 1, 1),
    ]
    start = date(2024, 10, 1)
    forecast_df = forecast.forecast(
        make_df(spark, schema, past_rows + future_rows), start
    )
    assert_tables_equal(
        forecast_df, forecast.forecast(make_df(spark, schema, past_rows), start)
    )
    assert values(forecast_df.groupBy("psc_group").count()) == [
        ("ancient", 12),
        ("new", 12),
    ]
    september_df = forecast_df.where("month_start = '2025-09-01'").drop("month_start")
    assert values(september_df) == [("ancient", 0, 0), ("new", 4, -40)]


def test_older_history_affects_forecast(spark):
    schema = "psc_group string, month_start date, actions bigint, net bigint"
    net_amounts = [10, 10, 90, 90, 90, 90]
    recent_rows = [
        ("15", date(2024 - age, 1, 1), 5, net + age)
        for age, net in enumerate(net_amounts)
    ]

    def forecast_next_january(old_actions: int, old_net: int) -> tuple:
        old_rows = [
            ("15", date(year, 1, 1), old_actions, old_net) for year in range(2010, 2019)
        ]
        forecast_df = forecast.forecast(
            make_df(spark, schema, recent_rows + old_rows), date(2024, 10, 1)
        )
        return values(forecast_df.where("month(month_start) = 1"))[0][2:]

    recent_rows[1] = ("15", date(2023, 1, 1), 5, 100)
    assert forecast_next_january(5, 0) == (5, 92)
    assert forecast_next_january(5, 1000) == (5, 93)
    assert forecast_next_january(1000, 0)[0] > 5
