"""Tests for dashboard measures evaluated with slicer filters."""

from datetime import date

import pytest

from spendwright.reports.measures import Dashboard
from spendwright.reports.tables import ReportTables
from spendwright.sources.csv_tables import export_csv
from spendwright.warehouse import Warehouse
from tests.compare import assert_tables_equal, run_reference_query


@pytest.fixture(scope="module")
def dashboard(sample_store) -> Dashboard:
    return Dashboard.over(Warehouse(sample_store))


def test_snapshot_measure_requires_single_month(dashboard, sample_data):
    months = [date(2025, 8, 1), date(2025, 9, 1)]
    rows = (
        run_reference_query(sample_data, "executive_kpis_by_month")
        .sort_by("month_start")
        .to_pylist()
    )
    august, september = (row for row in rows if row["month_start"] in months)
    measures = ["total_obligation", "t12m_obligation"]

    single_month = dashboard.evaluate(
        measures, filters={"month_label": ["Sep 2025"]}
    ).first()
    assert tuple(single_month) == (
        september["total_obligation"],
        september["t12m_obligation"],
    )
    multi_month = dashboard.evaluate(measures, filters={"month_start": months}).first()
    assert tuple(multi_month) == (
        august["total_obligation"] + september["total_obligation"],
        None,
    )


def test_supplier_share_denominator_ignores_supplier_filter(dashboard, sample_data):
    top_supplier = next(
        row
        for row in run_reference_query(
            sample_data, "top_suppliers_by_slice"
        ).to_pylist()
        if (row["fiscal_year_label"], row["category_name"]) == ("FY2024", "(all)")
    )
    filters = {"fiscal_year": [2024], "supplier_name": [top_supplier["supplier_name"]]}
    share = dashboard.evaluate(["supplier_share"], filters=filters).first()[0]
    assert share == pytest.approx(top_supplier["supplier_share"])


def test_rejects_filter_on_unknown_column(dashboard):
    with pytest.raises(ValueError, match="colour"):
        dashboard.evaluate(["contract_count"], filters={"colour": ["red"]})


def test_measures_from_csv_export_match_warehouse(
    spark, dashboard, sample_store, tmp_path
):
    export = export_csv(spark, ReportTables(Warehouse(sample_store)), str(tmp_path))
    csv_dashboard = Dashboard(export, export["category_group"])
    query_args = ["tier1_share", "not_competed_share", "active_suppliers"], [
        "month_start"
    ]
    assert_tables_equal(
        csv_dashboard.evaluate(*query_args), dashboard.evaluate(*query_args)
    )
