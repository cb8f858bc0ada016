"""Test archive and price ingestion. The corrupt files are synthetic test data."""

import zipfile
from datetime import date
from decimal import Decimal

import pytest

from spendwright.plans import ingest, queries
from spendwright.plans.ingest import LOAD_LOG, PRICES, RAW_TABLE
from spendwright.quality.queries import archive_scope_profile
from spendwright.sources.archives import read_zip_files
from spendwright.sources.schemas import SOURCE_COLUMNS
from spendwright.sources.store import Store
from tests import plain_loading as plain
from tests import tangled
from tests.builders import (
    make_arrow_table,
    csv_text,
    make_input_df,
    utc_timestamp,
    read_input,
    make_record,
    make_archive_rows,
    zip_records,
    zip_members,
)
from tests.compare import assert_tables_equal, values

KEY = "contract_transaction_unique_key"


@pytest.fixture(params=["sample_data", "tangled_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_deliveries(folder: str) -> plain.Deliveries:
    return plain.parse_deliveries(read_input(folder, "source_archives"))


def load(store: Store, *volumes: tuple[str, str, bytes]):
    archives_df = make_input_df(
        store.spark, "source_archives", make_archive_rows(*volumes)
    )
    return ingest.load_deliveries(store, archives_df)


def test_load_report_includes_every_delivery(spark, folder):
    def summarize_delivery(rows: list[dict] | None) -> tuple:
        if rows is None:
            return "rejected", None, None, None, True
        in_scope_rows = plain.filter_in_scope(rows)
        return (
            "loaded",
            len(rows),
            len(in_scope_rows),
            plain.net_obligation(in_scope_rows),
            False,
        )

    report_df = queries.load_archives(spark, folder)
    expected = [
        (*delivery, *summarize_delivery(rows))
        for delivery, rows in read_deliveries(folder).items()
    ]
    assert values(report_df, *report_df.columns[:-1], "error IS NOT NULL") == expected


def test_reload_replaces_all_rows_of_each_source_file(spark, folder):
    actual_df = queries.reload_source_files(spark, folder)
    expected = make_arrow_table(
        RAW_TABLE,
        plain.reload_files(read_input(folder, RAW_TABLE), read_deliveries(folder)),
    )
    assert_tables_equal(actual_df, expected.select(actual_df.columns))


def test_splitting_volumes_by_member_loads_same_rows(
    spark, store, sample_data, monkeypatch
):
    monkeypatch.setattr("spendwright.sources.archives.MAX_WHOLE_VOLUME_BYTES", 0)
    ingest.load_deliveries(
        store, spark.read.parquet(f"{sample_data}/source_archives.parquet")
    )
    assert_tables_equal(
        store[RAW_TABLE],
        make_arrow_table(
            RAW_TABLE, plain.reload_files([], read_deliveries(sample_data))
        ),
    )


def test_reads_members_of_large_zip_file_in_place(spark, store, tmp_path):
    path = tmp_path / "vast [1].zip"
    with path.open("wb") as file:
        # The file is sparse, so the first 5 GiB use no disk space.
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            for key in "ab":
                archive.writestr(f"{key}.csv", csv_text([make_record(key)]))
    archives_df = read_zip_files(spark, [path])
    ingest.load_deliveries(store, archives_df)
    assert values(store[RAW_TABLE], KEY, "_source_file") == [
        ("a", path.name),
        ("b", path.name),
    ]

    missing_archives_df = archives_df.selectExpr(
        "file_name", "fetched_at", "path || '.gone' AS path"
    )
    with pytest.raises(Exception, match="StorageError"):
        ingest.load_deliveries(store, missing_archives_df)


def test_fiscal_year_reload_replaces_all_file_versions(spark, folder):
    rows_by_file: dict[str, list[dict]] = {}
    for row in plain.reload_year(
        read_input(folder, RAW_TABLE), read_deliveries(folder), 2026
    ):
        rows_by_file.setdefault(row["_source_file"], []).append(row)
    assert values(queries.reload_fiscal_year(spark, folder)) == [
        (
            name,
            len(rows),
            len({row[KEY] for row in rows} - {None}),
            plain.net_obligation(rows),
            max(row["_loaded_at"] for row in rows),
        )
        for name, rows in sorted(rows_by_file.items())
    ]


def expected_backfill_report(deliveries: plain.Deliveries) -> list[tuple]:
    report = []
    for year in range(2018, 2027):
        latest_deliveries = list(plain.latest_by_agency(deliveries, year).values())
        rejected_count = latest_deliveries.count(None)
        in_scope_rows = [
            row
            for rows in latest_deliveries
            for row in plain.filter_in_scope(rows or [])
        ]
        report.append(
            (
                year,
                len(latest_deliveries) - rejected_count,
                rejected_count,
                len(in_scope_rows),
                plain.net_obligation(in_scope_rows),
            )
        )
    return report


def test_backfill_loads_latest_file_per_agency(spark, sample_data):
    report_df = queries.backfill_fiscal_years(spark, sample_data)
    assert values(report_df) == expected_backfill_report(read_deliveries(sample_data))


def test_resumed_backfill_skips_completed_years(spark, store):
    archives_df = make_input_df(spark, "source_archives", tangled.archives())
    ingest.backfill(store, archives_df, 2018, 2021)
    loaded_files = store.entries[RAW_TABLE].source_files

    resumed_store = Store(spark, store.root)
    report = values(ingest.backfill(resumed_store, archives_df, 2018, 2026))
    assert report == expected_backfill_report(
        plain.parse_deliveries(tangled.archives())
    )
    assert (
        loaded_files
        and loaded_files.items()
        <= resumed_store.entries[RAW_TABLE].source_files.items()
    )
    assert resumed_store[RAW_TABLE].count() == sum(
        rows_loaded for *_, rows_loaded, _ in report
    )


def test_scope_profile_counts_latest_accepted_delivery_per_file(spark, folder):
    records = [
        row
        for rows in plain.latest_accepted(read_deliveries(folder)).values()
        for row in rows
    ]
    slice_predicates = {
        "all": lambda product, industry: True,
        "in scope": lambda product, industry: product or industry,
        "industry only": lambda product, industry: industry and not product,
        "out of scope": lambda product, industry: not product and not industry,
        "product and industry": lambda product, industry: product and industry,
        "product only": lambda product, industry: product and not industry,
    }

    def profile_slice(name: str) -> tuple:
        rows = [
            row
            for row in records
            if slice_predicates[name](*plain.evaluate_scope_rules(row))
        ]
        id_columns = (
            "contract_award_unique_key",
            "recipient_uei",
            "recipient_parent_uei",
        )
        distinct_counts = [
            len({row[column] for row in rows} - {None}) for column in id_columns
        ]
        amounts = [amount for amount in map(plain.amount, rows) if amount is not None]
        deobligations = [amount for amount in amounts if amount < 0]
        return (
            name,
            len(rows),
            *distinct_counts,
            sum(amounts),
            len(deobligations),
            sum(deobligations),
            amounts.count(0),
        )

    assert values(archive_scope_profile(spark, folder)) == list(
        map(profile_slice, slice_predicates)
    )


def test_load_preserves_source_text(store):
    description = ' say "é",\r\nthen\\ \\"' + "x" * 200_000
    edge_case_record = make_record(
        "a", transaction_description=description, recipient_name="NA", cage_code=""
    )
    columns = ["product_or_service_code", KEY, "extra", *reversed(SOURCE_COLUMNS[1:])]
    members = {
        "one.CSV": "\ufeff"
        + csv_text([edge_case_record], list(dict.fromkeys(columns)))
        + "\n1510,short\n",
        "two.csv": csv_text([]),
        "readme.txt": b"\xff not text",
    }
    load(store, ("odd name [1]*.zip", "2026-01-01", zip_members(members)))
    selected_columns = KEY, "transaction_description", "recipient_name", "cage_code"
    assert values(store[RAW_TABLE], *selected_columns) == [
        ("a", description, "NA", None),
        ("short", None, None, None),
    ]
    assert len(store[RAW_TABLE].columns) == 62


def test_one_corrupt_volume_rejects_entire_delivery(store):
    valid_csv = csv_text([make_record("a")])
    corrupt_volumes = {
        "cut": zip_records(make_record("a"))[:-25],
        "empty": zip_members({"a.csv": ""}),
        "latin": zip_members({"a.csv": csv_text([make_record("é")]).encode("latin-1")}),
        "narrow": zip_members(
            {"a.csv": valid_csv, "b.csv": valid_csv.replace("cage_code", "other")}
        ),
        "unclosed": zip_members({"a.csv": valid_csv + '"never closed'}),
    }
    volumes = [
        (name, content)
        for name, corrupt in corrupt_volumes.items()
        for content in (zip_records(make_record("b")), corrupt)
    ]
    report_df = load(
        store, *[(name, "2026-01-01", content) for name, content in volumes]
    )
    errors = dict(values(report_df.filter("status = 'rejected'"), "file_name", "error"))
    assert errors.keys() == corrupt_volumes.keys()
    assert errors["narrow"] == "b.csv: the header lacks cage_code"
    assert store[RAW_TABLE].isEmpty() and store[LOAD_LOG].isEmpty()


def test_orphaned_files_from_rejected_delivery_are_listed_as_unused(spark, store):
    volumes = [
        ("a", zip_records(make_record("kept"))),
        ("b", zip_records(make_record("refused"))),
        ("b", b"no zip"),
    ]
    load(store, *[(name, "2026-01-01", content) for name, content in volumes])
    orphaned_df = spark.read.parquet(*store.unused_folders()).dropna(subset=KEY)
    assert (values(store[RAW_TABLE], KEY), values(orphaned_df, KEY)) == (
        [("kept",)],
        [("refused",)],
    )


def test_load_is_idempotent_and_empty_delivery_clears_its_file(store):
    deliveries = [
        (name, "2026-01-01", zip_records(make_record(name), make_record(name)))
        for name in ("a", "b")
    ]
    load(store, *deliveries)
    load(store, *deliveries)
    assert (store[RAW_TABLE].count(), store[LOAD_LOG].count()) == (4, 2)

    load(store, ("a", "2026-02-01", zip_records(make_record("a", code="9999"))))
    assert values(store[RAW_TABLE], KEY) == [("b",), ("b",)]
    assert values(store[LOAD_LOG], "source_file", "rows_loaded") == [
        ("a", 0),
        ("a", 2),
        ("b", 2),
    ]


def test_rejected_price_load_preserves_existing_table(spark, store):
    def load_price_files(*contents: str):
        metadata = dict(series_name="Parts", fetched_at=utc_timestamp("2026-01-01"))
        downloads = [
            dict(download_id=index, series_id=f"S{index}", content=text, **metadata)
            for index, text in enumerate(contents)
        ]
        return ingest.load_prices(
            store, make_input_df(spark, "price_downloads", downloads)
        )

    assert load_price_files(
        '\n"day, of month",v\r\n"2024-01-01","1.0000005"\r\n2024-02-01,.\n2024-03-01'
    )
    for invalid_csv in (
        "d,v,w\n2024-01-01,1,2",
        "d\n2024-01-01",
        "d,v\n2024-02-30,1",
        "",
    ):
        assert not load_price_files("d,v\n2025-01-01,9", invalid_csv)
    stored_prices = values(store[PRICES], "observation_date", "index_value")
    assert stored_prices == [(date(2024, 1, 1), Decimal("1.000001"))]
