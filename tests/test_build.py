"""End-to-end tests for builds, data quality checks, exports and refreshes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spendwright.plans import build, exports, ingest, queries
from spendwright.plans.ingest import RAW_TABLE
from spendwright.quality import data_tests
from spendwright.quality.queries import reconcile_search_totals
from spendwright.sources.csv_tables import CsvExport
from spendwright.warehouse import MissingTableError, Warehouse
from tests import plain_loading as plain
from tests.builders import (
    make_arrow_table,
    build_store,
    utc_timestamp,
    read_input,
    make_record,
    make_ownership_rule,
    make_archive_rows,
    make_warehouse,
    write_inputs,
    zip_records,
)
from tests.compare import assert_tables_equal, run_reference_query, values

SUMMARY_COLUMNS = "table_name", "row_count", "net_obligation"


def total(table, column: str):
    return sum(table[column].to_pylist()) if column in table.column_names else None


def test_build_writes_fourteen_tables_with_reconciled_totals(spark, tangled_data):
    table_stats = queries.build_warehouse(spark, tangled_data).collect()
    assert len(table_stats) == 14
    for stats in table_stats:
        assert (
            stats.row_count
            == run_reference_query(tangled_data, stats.table_name).num_rows
        )
        assert stats.layer == build.LAYERS[stats.table_name] and stats.stored_bytes > 0
    staged_total = total(
        run_reference_query(tangled_data, "stage_transactions"), "obligation_amount"
    )
    assert [
        row.net_obligation for row in table_stats if row.net_obligation is not None
    ] == [staged_total] * 7


def test_empty_input_builds_passes_data_tests_and_exports(spark, tmp_path):
    store = build_store(spark, write_inputs(tmp_path), tmp_path / "store")
    assert values(
        build.compute_stored_table_stats(store, build.LAYERS), *SUMMARY_COLUMNS
    ) == [
        (name, 0, 0 if name in build.CONTROL_AMOUNTS else None)
        for name in sorted(build.LAYERS)
    ]
    assert store["test_results"].filter("passed").count() == len(data_tests.ALL_TESTS)
    stats_df = exports.compute_report_export_stats(
        exports.export_report(store, Warehouse(store))
    )
    assert values(stats_df, "row_count") == [(0,)] * 7


def test_report_export_preserves_row_counts_and_totals(spark, tangled_data):
    def get_reference_rows(name: str) -> list[dict]:
        return run_reference_query(tangled_data, name).to_pylist()

    levels = [
        row["category_level"] for row in get_reference_rows("category_risk_scores")
    ]
    award_amounts = [
        row["net_obligation"] for row in get_reference_rows("dim_contract")
    ]
    large_amounts = [net for net in award_amounts if abs(net) >= 1_000_000]
    assert values(
        queries.export_report_tables(spark, tangled_data), *SUMMARY_COLUMNS
    ) == [
        ("category_detail_monthly", levels.count("psc"), sum(award_amounts)),
        ("category_group", len(get_reference_rows("report_category_groups")), None),
        ("category_group_monthly", levels.count("psc_group"), sum(award_amounts)),
        ("contracts", len(large_amounts), sum(large_amounts)),
        ("month", len(get_reference_rows("report_month_table")), None),
        ("price_index", len(get_reference_rows("fact_price_index")), None),
        (
            "supplier_monthly",
            len(get_reference_rows("supplier_monthly_metrics")),
            sum(award_amounts),
        ),
    ]


def test_analyst_export_preserves_row_counts_and_totals(spark, tangled_data):
    table_stats = values(
        queries.export_marts_and_qa(spark, tangled_data), *SUMMARY_COLUMNS
    )
    assert len(table_stats) == 11
    for name, row_count, net in table_stats:
        expected = run_reference_query(tangled_data, name)
        assert (row_count, net) == (
            expected.num_rows,
            total(expected, "net_obligation"),
        ), name


def test_monthly_refresh_uses_reloaded_year_and_new_prices(spark, tangled_data):
    deliveries = plain.parse_deliveries(read_input(tangled_data, "source_archives"))
    raw_rows = plain.reload_year(read_input(tangled_data, RAW_TABLE), deliveries, 2026)
    expected = run_reference_query(
        tangled_data,
        "category_detail_monthly",
        contract_transactions=make_arrow_table(RAW_TABLE, raw_rows),
        price_index=run_reference_query(tangled_data, "load_price_index"),
    )
    assert_tables_equal(queries.monthly_refresh(spark, tangled_data), expected)


def test_data_tests_detect_corrupted_tables(tangled_store):
    store = tangled_store
    corrupted_tables = {
        "stage_transactions": store["stage_transactions"].withColumn(
            "scope_basis", F.lit("?")
        ),
        "fact_transactions": store["fact_transactions"].unionByName(
            store["fact_transactions"]
        ),
        "dim_supplier": store["dim_supplier"].limit(0),
        "dim_location": store["dim_location"].unionByName(
            store["dim_location"].limit(1)
        ),
        "category_monthly_metrics": store[build.METRICS].withColumn(
            "hhi", F.lit(10001)
        ),
        "category_risk_scores": store[build.SCORES].withColumn("risk_score", F.lit(50)),
    }
    results_df = data_tests.summarize_test_results(
        data_tests.find_failing_rows(Warehouse(corrupted_tables, store))
    )
    baseline = set(values(store["test_results"], "test_name", "failures"))
    transaction_count = store["fact_transactions"].count()
    new_failures = dict(set(values(results_df, "test_name", "failures")) - baseline)
    assert new_failures == {
        "accepted:scope_basis": transaction_count,
        "unique:transaction_key": transaction_count,
        "unique:location_key": 1,
        "relationship:supplier_key": 2 * transaction_count,
        "relationship:date_key": 2 * dict(baseline)["relationship:date_key"],
        "hhi_bounds": store[build.METRICS].count(),
        "score_bounds": store[build.SCORES].filter("NOT is_material").count(),
        "marts_reconcile": 3,
    }


def test_build_error_names_missing_input_table(store):
    with pytest.raises(
        MissingTableError, match="contract_transactions has not been loaded"
    ):
        build.build_warehouse(store, Warehouse())


def test_scheduled_runs_publish_only_when_no_input_is_rejected(spark, tmp_path):
    def make_delivery(version: int, fetched_at: str, amount: str | None) -> tuple:
        content = zip_records(make_record("a", amount=amount)) if amount else b""
        return f"FY2026_1_Contracts_Full_{version}.zip", fetched_at, content

    def make_price_download(fetched_at: str, content: str) -> dict:
        return dict(
            download_id=1,
            series_id="S",
            fetched_at=utc_timestamp(fetched_at),
            content=content,
        )

    delivery_specs = [
        (1, "2026-02-08 23:59:59", "5"),
        (2, "2026-02-09", None),
        (3, "2026-04-01", "7"),
    ]
    input_dir = write_inputs(
        tmp_path,
        source_archives=make_archive_rows(
            *(make_delivery(*spec) for spec in delivery_specs)
        ),
        price_downloads=[
            make_price_download("2026-01-01", ""),
            make_price_download("2026-02-01", "d,v\n2024-01-01,1"),
            make_price_download("2026-04-01", "d,v,w\n"),
        ],
    )
    january, february, march, april = run_dates = [
        date(2026, month, 8) for month in range(1, 5)
    ]
    runs_df = queries.publish_scheduled_runs(
        spark, input_dir, run_dates[::-1], str(tmp_path / "report")
    )
    assert values(runs_df) == [
        (january, "none", "refused", False, None, None, None, None),
        (february, "loaded", "loaded", True, february, 1, 5, 1),
        (march, "refused", "loaded", False, february, 1, 5, 1),
        (april, "loaded", "refused", False, february, 1, 5, 1),
    ]
    assert len(list(tmp_path.glob("report/current/*.csv/part-00000.csv"))) == 7


def test_analyst_export_includes_size_of_every_stored_table(tangled_store):
    sizes_df = exports.export_for_analysts(tangled_store, Warehouse(tangled_store))[
        "qa_table_sizes"
    ]
    assert values(sizes_df, "table_name", "row_count", "stored_bytes") == [
        (name, tangled_store[name].count(), tangled_store.stored_bytes(name))
        for name in sorted(tangled_store)
    ]


def test_staging_stores_overlapping_ownership_rules(spark, store):
    rules = [
        make_ownership_rule("ALDER", "ELM"),
        make_ownership_rule("ALDER", "FIR", "2024-01-01"),
        make_ownership_rule("BIRCH", "ELM"),
    ]
    build.build_staging(
        store, make_warehouse(spark, [make_record("a")], supplier_ownership=rules)
    )
    (overlap,) = values(store["ownership_overlaps"])
    assert {"ALDER", "ELM", "FIR", date(2024, 1, 1)} <= set(overlap)


def test_invalid_search_pages_are_quarantined(spark, store, tmp_path):
    # The truncated body and the error response are synthetic.
    bodies = ['{"results": []}', '{"results": [', '{"detail": "try again"}']
    pages = [{"page_id": i, "body": body} for i, body in enumerate(bodies)]
    input_dir = write_inputs(tmp_path, search_pages=pages)
    table_names = RAW_TABLE, "supplier_ownership", "search_pages"
    ingest.register_external_tables(
        store, {name: f"{input_dir}/{name}.parquet" for name in table_names}
    )
    reconcile_search_totals(spark, store.root)
    quarantined_df = CsvExport(spark, f"{store.root}/exports/search")["unusable_pages"]
    assert values(quarantined_df, "page_id", "body") == [(1, bodies[1]), (2, bodies[2])]
