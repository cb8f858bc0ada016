"""Test that incremental merges and ownership restatements match a full warehouse rebuild."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from spendwright.estimates.distributions import (
    monthly_sketches,
    estimate_trailing_distinct_counts,
)
from spendwright.models.members import SMALL_DIMENSIONS, monthly_members
from spendwright.models.queries import category_risk_scores
from spendwright.plans import build, incremental, ingest, queries
from spendwright.plans.build import (
    ACTIVITY,
    BEHAVIOR,
    FACT,
    METRICS,
    QUARANTINE,
    STAGED,
)
from spendwright.settings import Settings, Thresholds
from spendwright.sources.schemas import INPUT_SCHEMAS
from spendwright.sources.store import Store
from spendwright.warehouse import MissingTableError, Warehouse
from tests import plain_loading as plain
from tests import tangled
from tests.builders import (
    make_arrow_table,
    build_store,
    make_input_df,
    utc_timestamp,
    make_record,
    make_ownership_rule,
    make_warehouse,
)
from tests.compare import assert_tables_equal, run_reference_query, values


def test_tables_match_full_rebuild_after_new_files_prices_and_rules(
    spark, tangled_data, tmp_path
):
    store = build_store(spark, tangled_data, tmp_path / "merged")
    ingest.load_deliveries(store, store["source_archives"])
    ingest.load_prices(store, store["price_downloads"])
    with store.change() as change:
        change.replace(
            "lookups",
            ingest.RULES,
            store[ingest.RULES].filter("supplier_name != 'FIR'"),
        )
    assert incremental.merge_new_loads(store, Warehouse())
    assert not incremental.merge_new_loads(Store(spark, store.root), Warehouse())
    assert store["dim_supplier"].filter("supplier_name = 'FIR'").isEmpty()

    rules_df = make_input_df(
        spark,
        "supplier_ownership",
        [*tangled.rules()[2:], make_ownership_rule("U3", "CEDAR")],
    )
    assert not incremental.restate_ownership(store, Warehouse(), rules_df).isEmpty()
    assert incremental.restate_ownership(store, Warehouse(), rules_df).isEmpty()

    rebuilt_store = Store(spark, str(tmp_path / "fresh"))
    build.build_warehouse(
        rebuilt_store, Warehouse({name: store[name] for name in INPUT_SCHEMAS})
    )
    for name in {*build.LAYERS, QUARANTINE, "test_results"} - {build.SKETCHES}:
        assert_tables_equal(store[name], rebuilt_store[name])
    assert_tables_equal(
        *(
            estimate_trailing_distinct_counts(tables[build.SKETCHES])
            for tables in (store, rebuilt_store)
        )
    )

    unused_prefixes = tuple(
        f"{urlparse(folder).path}/" for folder in store.unused_folders()
    )
    referenced_files = [
        urlparse(file).path for table in store.values() for file in table.inputFiles()
    ]
    assert unused_prefixes and not any(
        file.startswith(unused_prefixes) for file in referenced_files
    )


def test_merge_rewrites_only_old_and_new_partitions_of_moved_transaction(
    spark, store, monkeypatch
):
    initial_records = [
        make_record("far", day="2019-03-01", code="2840"),
        make_record("near", day="2024-01-01", code="1610"),
        make_record("moved", day="2024-02-01", code="1510"),
    ]
    moved_record = make_record(
        "moved",
        day="2024-05-01",
        code="1520",
        file="z",
        loaded=utc_timestamp("2025-01-01"),
    )
    tables = [
        STAGED,
        FACT,
        ACTIVITY,
        METRICS,
        BEHAVIOR,
        build.SUPPLIER_METRICS,
        build.SKETCHES,
    ]
    build.build_tables(store, make_warehouse(spark, initial_records), tables)
    entries_before = dict(store.entries)
    full_warehouse = make_warehouse(spark, [*initial_records, moved_record])
    monkeypatch.setattr(
        incremental, "monthly_sketches", sketches_spy := Mock(wraps=monthly_sketches)
    )
    incremental.merge_new_loads(store, full_warehouse)

    def get_changed_partitions(name: str) -> list[str]:
        changed_folders = set(entries_before[name].folders) ^ set(
            store.entries[name].folders
        )
        return sorted(folder.rpartition("=")[2] for folder in changed_folders)

    assert (
        get_changed_partitions(STAGED)
        == get_changed_partitions(FACT)
        == ["2024-02-01", "2024-05-01"]
    )
    assert get_changed_partitions(ACTIVITY) == ["2024", "2024"]
    assert values(sketches_spy.call_args.args[0], "transaction_key") == [("moved",)]
    for name in (FACT, METRICS, BEHAVIOR, build.SUPPLIER_METRICS, build.SKETCHES):
        assert_tables_equal(store[name], full_warehouse[name])


def test_merge_updates_dimensions_and_award_mart_from_affected_months(
    spark, store, monkeypatch
):
    def make_action(
        key: str, day: str, code: str, description: str, **overrides
    ) -> dict:
        award_fields = {
            "contract_award_unique_key": key,
            "product_or_service_code_description": description,
        }
        return make_record(key, day=day, code=code, **overrides) | award_fields

    initial_records = [
        make_action("untouched", "2019-03-01", "2840", "ENGINES"),
        make_action("relabelled", "2021-03-01", "1510", "OLD WORDING"),
        make_action("recoded", "2024-02-01", "1610", "PROPELLERS"),
    ]
    load_metadata = {"file": "z", "loaded": utc_timestamp("2025-01-01")}
    recoded_record = make_action(
        "recoded", "2024-01-01", "1510", "NEW WORDING", **load_metadata
    )
    derived_tables = [*SMALL_DIMENSIONS, "dim_contract", build.AWARD_MART]
    build.build_tables(
        store,
        make_warehouse(spark, initial_records),
        [STAGED, FACT, build.MEMBERS, *derived_tables],
    )
    folders_before = set(store.entries[build.AWARD_MART].folders)
    full_warehouse = make_warehouse(spark, [*initial_records, recoded_record])
    monkeypatch.setattr(
        incremental, "monthly_members", members_spy := Mock(wraps=monthly_members)
    )
    incremental.merge_new_loads(store, full_warehouse)

    unchanged_folders = folders_before.intersection(
        store.entries[build.AWARD_MART].folders
    )
    assert [folder.rpartition("=")[2] for folder in unchanged_folders] == ["2019"]
    assert values(members_spy.call_args.args[0], "transaction_key") == [("recoded",)]
    assert values(store["dim_product_service"], "psc_code") == [("1510",), ("2840",)]
    assert values(store[build.AWARD_MART], "contract_key", "psc_description") == [
        ("recoded", "NEW WORDING"),
        ("relabelled", "NEW WORDING"),
        ("untouched", "ENGINES"),
    ]
    for name in derived_tables:
        assert_tables_equal(store[name], full_warehouse[name])


def test_rebuilding_staging_invalidates_member_summary(spark, store):
    build.build_tables(
        store, make_warehouse(spark, [make_record("a")]), [STAGED, build.MEMBERS]
    )
    updated_warehouse = make_warehouse(spark, [make_record("a", code="2915")])
    build.build_staging(store, updated_warehouse)
    build.build_tables(store, updated_warehouse, ["dim_product_service"])
    assert values(store["dim_product_service"], "psc_code") == [("2915",)]


def test_threshold_overrides_apply_to_built_warehouse_and_merge(
    spark, store, tangled_data
):
    ingest.register_external_tables(
        store, {name: f"{tangled_data}/{name}.parquet" for name in INPUT_SCHEMAS}
    )
    build.build_tables(
        store, Warehouse(), [STAGED, FACT, ACTIVITY, BEHAVIOR, build.SCORES]
    )
    custom_settings = Settings(thresholds=Thresholds(extension_days=36_500))
    expected = category_risk_scores(spark, tangled_data, custom_settings).toArrow()
    with pytest.raises(AssertionError):
        assert_tables_equal(category_risk_scores(spark, store.root), expected)
    assert_tables_equal(
        category_risk_scores(spark, store.root, custom_settings), expected
    )

    assert incremental.merge_new_loads(store, Warehouse(settings=custom_settings))
    assert_tables_equal(store[build.SCORES].select(expected.column_names), expected)
    assert not incremental.merge_new_loads(
        Store(spark, store.root), Warehouse(settings=custom_settings)
    )


def test_fact_changes_from_reloaded_files_match_full_rebuild(spark, tangled_data):
    raw_records = plain.reload_files(
        tangled.generate_records(), plain.parse_deliveries(tangled.archives())
    )
    changes_df = queries.merge_reloaded_files(spark, tangled_data)
    columns = changes_df.drop("change").columns

    def get_fact_rows_by_key(**table_overrides) -> dict[str, tuple]:
        rows = (
            run_reference_query(tangled_data, FACT, **table_overrides)
            .select(columns)
            .to_pylist()
        )
        return {row["transaction_key"]: tuple(row.values()) for row in rows}

    before = get_fact_rows_by_key()
    after = get_fact_rows_by_key(
        contract_transactions=make_arrow_table(ingest.RAW_TABLE, raw_records)
    )
    expected = [
        (
            *row,
            "delete" if key not in after else "update" if key in before else "insert",
        )
        for key, row in sorted((before | after).items())
        if before.get(key) != after.get(key)
    ]
    assert {change for *_, change in expected} == {"insert", "update", "delete"}
    assert values(changes_df, *columns, "change") == expected


def test_merge_into_unbuilt_store_raises(store):
    with pytest.raises(MissingTableError, match="not been built"):
        incremental.merge_new_loads(store, Warehouse())
