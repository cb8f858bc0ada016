"""Check query plans for performance problems that small datasets would not reveal."""

import re

import pytest

from spendwright.cli import QUERIES
from tests.compare import assert_tables_equal, run_reference_query


def get_physical_plan(spark, name: str, location: str) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return (
            QUERIES[name](spark, location)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.mark.parametrize(
    "name",
    [
        "fact_transactions",
        "category_risk_scores",
        "contract_risk_summary",
        "ownership_rule_overlaps",
        "reconcile_search_totals",
        "second_source_candidates",
        "similar_supplier_names",
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, sample_data, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Arrow", get_physical_plan(spark, name, sample_data)
    )


def test_plan_deduplicates_before_shuffle_and_prunes_unused_data(spark, sample_data):
    plan = get_physical_plan(spark, "dim_location", sample_data)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("Exchange") == 2
    assert "description" not in plan and "supplier_ownership" not in plan


def test_report_on_built_warehouse_reads_only_marts(spark, sample_store):
    plan = get_physical_plan(spark, "executive_kpis_by_month", sample_store.root)
    assert "category_risk_scores" in plan and "_transactions" not in plan


def test_distinct_counts_on_built_warehouse_use_stored_sketches(spark, sample_store):
    plan = get_physical_plan(spark, "approx_trailing_distinct", sample_store.root)
    assert "monthly_sketches" in plan and "_transactions" not in plan


def test_month_filter_prunes_fact_table_partitions(sample_store):
    month_df = sample_store["fact_transactions"].filter("action_month = '2024-03-01'")
    plan = month_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-03-01", plan)


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_marts_to_fact",
        "tier_one_categories",
        "trace_category_spend",
        "expiring_awards",
        "fact_transactions",
        "category_monthly_behavior",
        "category_risk_scores",
        "contract_risk_summary",
        "contract_drilldown",
        "award_transfers",
    ],
)
def test_deduplication_runs_once_per_query(spark, tangled_data, monkeypatch, name):
    plans = []

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().analyzed().toString())
            return action(df, *args)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    assert_tables_equal(
        QUERIES[name](spark, tangled_data), run_reference_query(tangled_data, name)
    )
    assert (
        len(re.findall(r"row_number.* last_modified_at#\d+ DESC", "".join(plans))) == 1
    )
