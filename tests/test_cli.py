"""End-to-end CLI tests, from source files to exported tables. All inputs are synthetic."""

import pyarrow.parquet as pq
import pytest

from spendwright.cli import FINDINGS, QUERIES, SUCCESS, main
from spendwright.sources.csv_tables import CsvExport
from spendwright.sources.store import Store
from tests.builders import make_record, zip_records
from tests.compare import values

OWNERSHIP_CSV_HEADER = "reported_parent_name,valid_from,valid_to,supplier_name,reason\n"
LOOKUPS = {
    "lookups/supplier_ownership.csv": OWNERSHIP_CSV_HEADER
    + 'ALDER,2024-01-01,2999-12-31,"ELM, INC.",sold\n',
    "lookups/psc_group_names.csv": "psc_group,category_name\n15,Aircraft\n",
    "lookups/price_index_map.csv": "psc_group,series_id,basis\nDEFAULT,S1,\n",
}


def make_action(key: str, **overrides: object) -> dict:
    return make_record(
        key, awarding_agency_name="East", awarding_sub_agency_name="Air", **overrides
    )


def make_cli_runner(base_dir, files: dict):
    """Write files under ``base_dir`` and return a function that runs CLI commands on its store."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return lambda command: main(
        [str(base_dir / "store"), *command.format(base_dir).split()]
    )


def test_warehouse_setup_refresh_and_query(spark, tmp_path, capsys):
    files = {
        "store/settings.toml": "[thresholds]\nmaterial_obligation = 1\n",
        "prices/S1.csv": "date,S1\n2024-01-01,100\n",
        "zips/FY2023_1_Contracts_Full_1.zip": zip_records(
            make_action("a", day="2023-01-15")
        ),
        "zips/FY2024_1_Contracts_Full_1.zip": zip_records(
            make_action("b"), make_action("withdrawn")
        ),
        "newer/FY2024_1_Contracts_Full_2.zip": zip_records(
            make_action("b", amount="250")
        ),
        "newest/FY2024_1_Contracts_Full_3.zip": zip_records(
            make_action("c", amount="7")
        ),
        "bad/east_2024-01.zip": b"no zip",
    }
    run = make_cli_runner(tmp_path, LOOKUPS | files)
    assert run("load-lookups {0}/lookups") == SUCCESS
    assert run("backfill {0}/zips --first-year 2023 --agency 1") == SUCCESS
    assert run("load {0}/bad/east_2024-01.zip") == FINDINGS
    capsys.readouterr()

    price_args = " --prices {0}/prices --series S1=Parts"
    assert (
        run("monthly-refresh {0}/newer --run-date 2024-02-08" + price_args) == SUCCESS
    )
    export = CsvExport(spark, str(tmp_path / "store/exports/report"))
    assert capsys.readouterr().out.strip() == export.folder
    spend = values(export["supplier_monthly"], "supplier_name", "net_obligation")
    assert spend == [("ALDER", 100), ("ELM, INC.", 250)]
    assert values(export["price_index"], "series_name") == [("Parts",)]

    assert (
        run("monthly-refresh {0}/newest --run-date 2024-03-08 --merge" + price_args)
        == SUCCESS
    )
    merged_df = CsvExport(spark, str(tmp_path / "store/exports/report"))[
        "supplier_monthly"
    ]
    assert values(merged_df, "supplier_name", "net_obligation") == [
        ("ALDER", 100),
        ("ELM, INC.", 7),
    ]

    assert run("test") == SUCCESS
    assert run("query category_risk_scores --output {0}/scores") == SUCCESS
    assert (
        pq.read_table(tmp_path / "scores")["priority_tier"].to_pylist()
        == ["4 Monitor"] * 4
    )

    filter_args = "--filter fiscal_year 2022 2023 --filter is_core_product true"
    assert run("query supplier_scorecard --output {0}/card " + filter_args) == SUCCESS
    assert pq.read_table(tmp_path / "card")["supplier_name"].to_pylist() == ["ALDER"]
    assert run("query dim_date " + filter_args) == FINDINGS

    (tmp_path / "newest/FY2024_1_Contracts_Full_4.zip").touch()
    assert (
        run("monthly-refresh {0}/newest --run-date 2024-04-08 --merge" + price_args)
        == FINDINGS
    )
    (tmp_path / "prices/S2.csv").touch()
    assert run("full-refresh" + price_args) == FINDINGS


def test_rejects_empty_files_and_preserves_existing_rows(spark, tmp_path):
    files = {
        "prices/A.csv": "date,A\n2024-01-01,1\n",
        "prices/B b.csv": "date,B\n2024-01-01,2\n",
        "zips/FY2026_1_Contracts_Full_1.zip": zip_records(make_action("loaded")),
    }
    run = make_cli_runner(tmp_path, LOOKUPS | files)
    price_args = " --prices {0}/prices"
    commands = (
        "load-lookups {0}/lookups",
        "load-prices" + price_args,
        "backfill {0}/zips",
    )
    assert list(map(run, commands)) == [SUCCESS] * 3

    latest_archive = "zips/FY2026_1_Contracts_Full_3.zip"
    empty_files = dict.fromkeys(
        ["lookups/supplier_ownership.csv", "prices/B b.csv", latest_archive], ""
    )
    make_cli_runner(
        tmp_path,
        empty_files
        | {"zips/FY2026_1_Contracts_Full_2.zip": zip_records(make_action("old"))},
    )
    publish_command = "publish {0}/zips --run-dates 2999-01-01" + price_args
    assert (
        list(map(run, [*commands, "load {0}/" + latest_archive, publish_command]))
        == [FINDINGS] * 5
    )
    store = Store(spark, str(tmp_path / "store"))
    raw_df = store["contract_transactions"]
    assert values(raw_df, "contract_transaction_unique_key") == [("loaded",)]
    assert (store["supplier_ownership"].count(), store["price_index"].count()) == (1, 2)


def test_stream_ingests_zip_files_from_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    command = [str(tmp_path / "store"), "stream", "deliveries", str(tmp_path / "inbox")]
    for name in ("a %.zip", "b.ZIP", "empty.zip"):
        content = b"" if name == "empty.zip" else zip_records(make_action(name))
        (tmp_path / "inbox" / name).write_bytes(content)
        assert main(command) == (SUCCESS if content else FINDINGS)
    store = Store(spark, command[0])
    assert values(store["contract_transactions"], "_source_file") == [
        ("a %.zip",),
        ("b.ZIP",),
    ]
    assert values(store["deliveries"].filter("error IS NOT NULL"), "file_name") == [
        ("empty.zip",)
    ]


def test_reports_missing_input_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main([str(tmp_path), "build"])
    assert "contract_transactions has not been loaded" in capsys.readouterr().err


def test_lists_all_queries_with_descriptions(spark, tmp_path, capsys):
    assert main([str(tmp_path), "queries"]) == SUCCESS
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())
