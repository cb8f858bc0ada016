"""Test staging, the star schema and the marts against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from spendwright.models import risk
from spendwright.models.category_marts import select_category_level
from spendwright.settings import RiskWeights, Settings, Thresholds
from tests.builders import (
    make_df,
    utc_timestamp,
    make_record,
    make_ownership_rule,
    make_warehouse,
)
from tests.compare import values


def stage_records(spark, records, *columns, **tables) -> list[tuple]:
    staged_df = make_warehouse(spark, records, **tables)["stage_transactions"]
    return values(staged_df, "transaction_key", *columns)


def test_deduplication_keeps_latest_by_modified_time_load_time_and_file_name(spark):
    later_load_time = utc_timestamp("2024-09-01")
    duplicates = [
        make_record("a", file="1", modified="2024-06-01", loaded=later_load_time),
        make_record("a", file="2", modified="2024-07-01"),
        make_record("a", file="3", modified="unknown", loaded=later_load_time),
        make_record(
            "b", file="1", modified="2024-05-31 19:00:00-05", loaded=later_load_time
        ),
        make_record("b", file="2", modified="2024-06-01"),
        make_record("c", file="1"),
        *[make_record("c", file="2")] * 2,
    ]
    assert stage_records(spark, duplicates, "_source_file") == [
        ("a", "2"),
        ("b", "1"),
        ("c", "2"),
    ]


def test_quarantined_record_does_not_fall_back_to_older_version(spark):
    invalid_record = make_record(
        "a", file="2", modified="2024-07-01", day="2023-02-30", amount="N/A"
    )
    warehouse = make_warehouse(
        spark,
        [
            make_record("a", file="1"),
            invalid_record,
            make_record(None),
            make_record(None),
        ],
    )
    assert warehouse["stage_transactions"].isEmpty()
    assert values(
        warehouse["quarantine"], "transaction_key", "reasons", "action_date"
    ) == [
        ("a", "action_date,obligation_amount", "2023-02-30"),
        (None, "transaction_key", "2024-01-15"),
    ]


def test_supplier_resolves_to_acquirer_from_effective_date(spark):
    rules = [
        make_ownership_rule("ALDER", "BIRCH", "2020-04-03"),
        make_ownership_rule("ALDER", "ELM", "2022-01-01", "2023-01-01"),
        make_ownership_rule("ALDER", "CEDAR", "2022-01-01", "2023-01-01"),
        make_ownership_rule("BIRCH", "FIR"),
    ]
    days = ["2020-04-02", "2020-04-03", "2022-12-31", "2023-01-01"]
    records = [make_record(day, day=day, parent=" alder ") for day in days]
    owners = stage_records(spark, records, "supplier_name", supplier_ownership=rules)
    assert owners == list(zip(days, ["ALDER", "BIRCH", "CEDAR", "BIRCH"]))


def test_whitespace_is_trimmed_for_display_but_not_for_competition_flag(spark):
    labels = {"a": "NOT COMPETED", "b": " NOT COMPETED ", "c": " ", "d": None}
    records = [make_record(key, extent_competed=label) for key, label in labels.items()]
    assert stage_records(spark, records, "extent_competed", "is_not_competed") == [
        ("a", "NOT COMPETED", True),
        ("b", "NOT COMPETED", False),
        ("c", "NOT REPORTED", False),
        ("d", "NOT REPORTED", False),
    ]


def test_award_modifications_propagate_to_fact_summary_and_behavior_tables(spark):
    records = [
        make_record(
            "c", award="A", day="2024-01-01", mod="0", end="2024-06-30", amount="100"
        ),
        make_record(
            "b", award="A", day="2024-03-01", mod="P1", end="2024-08-15", amount="50"
        ),
        make_record(
            "a", award="A", day="2024-03-01", mod="P2", end="2024-08-15", amount="-20"
        ),
    ]
    warehouse = make_warehouse(spark, records)
    end_date_changes = values(
        warehouse["fact_transactions"], "transaction_key", "end_date_moved_days"
    )
    assert end_date_changes == [("a", 0), ("b", 46), ("c", None)]

    metric_columns = (
        "end_date_movement_days",
        "net_obligation",
        "obligation_change_since_first_action",
    )
    summary_df = warehouse["contract_risk_summary"]
    assert values(summary_df, *metric_columns, "modification_count") == [
        (46, 130, 30, 2)
    ]

    behavior_df = select_category_level(warehouse["category_monthly_behavior"], "psc")
    assert values(
        behavior_df, "month_start", "modifications_per_new_award", "extension_rate"
    ) == [
        (date(2024, 1, 1), 0.0, None),
        (date(2024, 3, 1), 2.0, 0.5),
    ]


def test_trailing_metrics_span_twelve_months_and_omit_inactive_months(spark):
    records = [
        make_record(
            "1",
            day="2024-01-10",
            parent="A",
            amount="60",
            extent_competed="NOT COMPETED",
        ),
        make_record("2", day="2024-12-10", parent="B", amount="40"),
        make_record("3", day="2025-01-10", parent="B", amount="10"),
        make_record("4", day="9999-12-31", parent="C", amount="-5"),
    ]
    metrics_df = select_category_level(
        make_warehouse(spark, records)["category_monthly_metrics"], "psc"
    )
    assert values(metrics_df.drop("psc_code")) == [
        (date(2024, 1, 1), 60, 60, 1, 10000, 1.0, 1.0, 1.0),
        (date(2024, 12, 1), 40, 100, 2, 5200, 1.0, 0.6, 0.6),
        (date(2025, 1, 1), 10, 50, 1, 10000, 1.0, 1.0, 0.0),
        (date(9999, 12, 1), -5, -5, 0, None, None, None, 0.0),
    ]


def test_missing_month_shifts_row_based_yoy_but_not_calendar_yoy(spark):
    months = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(14) if n != 5]
    levels = [50, 100, *[105] * 10, 110]
    prices = [
        dict(series_id="S", observation_date=month, index_value=Decimal(level))
        for month, level in zip(months, levels)
    ]
    price_index_df = make_warehouse(spark, [], price_index=prices)["fact_price_index"]
    latest_row = price_index_df.filter("index_value = 110").first()
    assert (latest_row.yoy_change, latest_row.calendar_yoy_change) == pytest.approx(
        (1.2, 0.1)
    )


def compute_scores(spark, rows: list[tuple], settings=Settings()):
    """Compute one month's risk scores from (code, spend, hhi, other) rows.

    The value of `other` is used for all four remaining indicators.
    """
    input_df = make_df(
        spark, "category_code string, spend bigint, hhi int, other double", rows
    )
    keyed_df = input_df.selectExpr(
        "*", "'psc' AS category_level", "DATE '2025-09-01' AS month_start"
    )
    keys = "category_level", "category_code", "month_start"
    metrics_df = keyed_df.selectExpr(
        *keys,
        "spend t12m_obligation",
        "hhi",
        "other not_competed_share",
        "other price_yoy_change"
    )
    behavior_df = keyed_df.selectExpr(
        *keys, "other modifications_per_new_award", "other extension_rate"
    )
    group_names_df = make_df(spark, "psc_group string, category_name string", [])
    return risk.compute_risk_scores(metrics_df, behavior_df, group_names_df, settings)


def test_scores_only_material_categories_and_assigns_tiers_by_score_and_spend(spark):
    rows = [
        ("a", 10**8, 1499, None),
        ("b", 10**9, 1500, 0.2),
        ("c", 10**9, 2499, 0.3),
        ("d", 10**9 - 1, 2500, 0.4),
        ("e", 10**10, 9000, 1.3),
        ("f", 10**8 - 1, None, -0.2),
    ]
    columns = "risk_score", "priority_rank", "concentration_band", "not_competed_share"
    assert values(compute_scores(spark, rows), "category_code", *columns) == [
        ("a", 0, 4, "Low", 0.0),
        ("b", 25, 2, "Moderate", 0.2),
        ("c", 50, 1, "Moderate", 0.3),
        ("d", 75, 3, "High", 0.4),
        ("e", 100, 1, "High", 1.0),
        ("f", None, None, None, 0.0),
    ]


def test_score_rounds_half_to_even_and_tier_uses_raw_score(spark):
    settings = Settings(
        weights=RiskWeights(99, 101, 0, 0, 0),
        thresholds=Thresholds(material_obligation=1),
    )
    scores_df = compute_scores(
        spark, [("a", 5, 9000, 0.1), ("b", 5, 1000, 0.9)], settings
    )
    actual = values(
        scores_df, "category_code", "raw_score", "risk_score", "priority_rank"
    )
    assert actual == [("a", 49.5, 50, 4), ("b", 50.5, 50, 3)]
