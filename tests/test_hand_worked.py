"""Test analyses, reports and summaries on an input folder against hand-calculated results.

The nine synthetic transactions cover a tie (BIRCH and CEDAR), a negative net obligation (ELM),
groups that net to zero (J, AC), nulls, an acquisition (DOGWOOD) and a transaction that drops out
of the trailing window (a0).
"""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from spendwright.cli import QUERIES
from spendwright.reports.measures import Dashboard
from spendwright.warehouse import Warehouse
from tests.builders import utc_timestamp, make_record, make_ownership_rule, write_inputs
from tests.compare import values

SEP23 = date(2023, 9, 1)
JAN = date(2024, 1, 1)
SEP = date(2024, 9, 1)
ALL = "(all)"
RESEARCH = "Other research and development"
TIER_1 = "1 Act first: large and high score"
TIER_2 = "2 Watch: large, lower score"
END = date(2025, 3, 1)
SETTINGS = """[thresholds]
material_obligation = 100
large_obligation = 1000
listed_contract_obligation = 100
large_supplier_obligation = 160
"""


def make_action(
    key: str, parent: str, code: str, amount: int, **overrides: object
) -> dict:
    defaults = {
        "day": "2024-09-10",
        "action_date_fiscal_year": "2024",
        "uei": f"U{parent[0]}",
    }
    fields = {
        "award": key[0].upper(),
        "parent": parent,
        "code": code,
        "amount": str(amount),
    }
    return make_record(key, **fields, **(defaults | overrides))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    total_col = "total_dollars_obligated"
    year_col = "action_date_fiscal_year"
    jet_fields = {
        "extent_competed": "NOT COMPETED",
        "primary_place_of_performance_country_code": "USA",
        "primary_place_of_performance_state_code": "TX",
        "awarding_agency_name": "East",
        "awarding_sub_agency_name": "Air",
    }
    base_award = jet_fields | {
        year_col: "2023",
        total_col: "650",
        "recipient_name": " alder works",
    }
    base_award |= {"end": "2024-01-01"}
    modification = jet_fields | {
        total_col: "1850",
        "recipient_name": "ALDER WORKS",
        "awarding_office_name": "Wing",
    }
    modification |= {
        "product_or_service_code_description": "Jets",
        "end": str(END),
        "mod": "P1",
    }
    single_offer = {
        "extent_competed": "FULL AND OPEN",
        "offers": "1",
        total_col: "400.01",
    }
    records = [
        make_action(
            "a0", "ALDER", "1510", 600, day="2023-09-10", program=" jet", **base_award
        ),
        make_action("a1", "ALDER", "1510", 1200, program="JET", **modification),
        make_action(
            "a1",
            "ALDER",
            "1510",
            7,
            file="older.zip",
            loaded=utc_timestamp("2024-01-01"),
        ),
        make_action(
            "b0", "BIRCH", "1510", 400, day="2024-01-10", program="Jet", **single_offer
        ),
        make_action(
            "c0",
            "CEDAR",
            "1560",
            200,
            offers="3",
            recipient_state_code="WA",
            **{year_col: None},
        ),
        make_action(
            "d0", "DOGWOOD", "1560", 200, recipient_state_code="OH", program="NONE"
        ),
        make_action("e0", "ELM", "1560", -100, mod="P2", **{total_col: "N/A"}),
        make_action("f0", "ALDER", "J015", 60, program="KIT", **{total_col: "60"}),
        make_action(
            "f1", "ELM", "J015", -60, program="KIT", mod="P1", **{total_col: "-5"}
        ),
        make_action("g0", "BIRCH", "AC11", 0, mod=None),
    ]
    months = [date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(8, 21)]
    series = {"series_id": "S1", "series_name": "Parts"}
    prices = [
        series
        | {
            "observation_date": month,
            "index_value": Decimal(110 if month == SEP else 100),
        }
        for month in months
    ]
    path = tmp_path_factory.mktemp("hand-worked")
    (path / "settings.toml").write_text(SETTINGS)
    return write_inputs(
        path,
        contract_transactions=records,
        supplier_ownership=[make_ownership_rule("DOGWOOD", "CEDAR")],
        psc_group_names=[
            {"psc_group": "15", "category_name": "Aircraft"},
            {"psc_group": "J"},
        ],
        price_index=prices,
        price_index_map=[{"psc_group": "DEFAULT", "series_id": "S1"}],
    )


def hash_key(text: str) -> str:
    return md5(text.encode()).hexdigest()


# Query name -> (filter condition, selected columns, expected rows).
CASES = {
    "supplier_trailing_shares": (
        "true",
        "*",
        [
            ("15", SEP23, "ALDER", 600, 600, 1, 1),
            ("15", JAN, "ALDER", None, 600, 0.6, 1),
            ("15", JAN, "BIRCH", 400, 400, 0.4, 2),
            ("15", SEP, "ALDER", 1200, 1200, 0.6, 1),
            ("15", SEP, "BIRCH", None, 400, 0.2, 2),
            ("15", SEP, "CEDAR", 400, 400, 0.2, 3),
            ("15", SEP, "ELM", -100, -100, 0, 4),
            ("AC", SEP, "BIRCH", 0, 0, None, 1),
            ("J", SEP, "ALDER", 60, 60, 1, 1),
            ("J", SEP, "ELM", -60, -60, 0, 2),
        ],
    ),
    "limited_competition_share": (
        "true",
        "*",
        [
            ("15", SEP23, 600, 600, 0, 1),
            ("15", JAN, 1000, 600, 400, 1),
            ("15", SEP, 1900, 1200, 400, 16 / 19),
            ("AC", SEP, 0, 0, 0, None),
            ("J", SEP, 0, 0, 0, None),
        ],
    ),
    "supplier_state_exposure": (
        "supplier_name = 'ALDER'",
        "* EXCEPT (supplier_name)",
        [
            ("group", "15", None, None, 2, 1800, 30 / 31),
            ("group", "J", None, None, 1, 60, 1 / 31),
            ("place", "15", "USA", "TX", 2, 1800, 30 / 31),
            ("place", "J", None, None, 1, 60, 1 / 31),
            ("supplier", None, None, None, 3, 1860, 1),
        ],
    ),
    "category_growth": (
        "true",
        "*",
        [
            ("15", 2023, 600, None, None, 1, "ALDER", 1),
            ("15", 2024, 1900, None, 13 / 6, 12 / 19, "ALDER", 16 / 19),
            ("AC", 2024, 0, None, None, None, "BIRCH", None),
            ("J", 2024, 0, None, None, None, "ALDER", None),
        ],
    ),
    "program_spend_profile": (
        "true",
        "*",
        [
            ("JET", 2023, 1, 1, 600, 1, "ALDER", 1),
            ("JET", 2024, 2, 2, 1600, 16 / 19, "ALDER", 0.75),
            ("KIT", 2024, 1, 2, 0, 0, "ALDER", None),
        ],
    ),
    "ownership_concentration_effect": (
        "true",
        "*",
        [
            ("15", 2023, 600, 0, 10000, 10000, 10000, 0),
            ("15", 2024, 1900, 200, 4200, 4200, 4400, 200),
            ("AC", 2024, 0, 0, None, None, None, None),
            ("J", 2024, 0, 0, 10000, 10000, 10000, 0),
        ],
    ),
    "largest_award_sensitivity": (
        "true",
        "*",
        [
            ("15", SEP23, "A", 600, 10000, None, None, None),
            ("15", JAN, "A", 600, 5200, 10000, -4800, True),
            ("15", SEP, "A", 1200, 4400, 5000, -600, False),
            ("AC", SEP, "G", 0, None, None, None, None),
            ("J", SEP, "F", 0, 10000, None, None, None),
        ],
    ),
    "risk_weight_sensitivity": (
        f"category_code = '1510' AND month_start = '{SEP}'",
        "* EXCEPT (category_level, category_code, month_start)",
        [
            ("competition", 200 / 3, 1, False),
            ("concentration", 50, 1, False),
            ("equal", 60, 1, False),
            ("extensions", 200 / 3, 1, False),
            ("modifications", 200 / 3, 1, False),
            ("price", 50, 1, False),
        ],
    ),
    "second_source_candidates": (
        "true",
        "*",
        [
            (2024, "1510", 1, "CEDAR", 6250, 1, 400),
            (2024, "1560", 1, "ALDER", 10000, 1, 1200),
            (2024, "1560", 2, "BIRCH", 10000, 1, 400),
        ],
    ),
    "trace_category_spend": (
        "true",
        "transaction_key; fiscal_year; exposure_rank; files",
        [
            ("a0", 2023, 1, 1),
            ("a1", 2024, 1, 2),
            ("b0", 2024, 1, 1),
            ("c0", 2024, 2, 1),
            ("d0", 2024, 2, 1),
            ("e0", 2024, 2, 1),
        ],
    ),
    "concentration_movers": (
        "true",
        "*",
        [
            ("15", 2024, 1, "ALDER", 1, 0.6, -6400, -5600),
            ("15", 2024, 2, "BIRCH", 0, 0.2, 400, -5600),
            ("15", 2024, 3, "CEDAR", 0, 0.2, 400, -5600),
        ],
    ),
    "constant_dollar_spend": (
        "psc_group = '15'",
        "*",
        [
            ("15", 2023, "S1", 600, 660, 0),
            ("15", 2024, "S1", 1900, 1940, 0),
        ],
    ),
    "expiring_awards": (
        "true",
        "*",
        [("A", "ALDER", "1510", END, 1800, True, 6250, 0.1, TIER_1)],
    ),
    "qa_yearly_totals": (
        "true",
        "*",
        [
            (2023, "product only", 1, 1, 1, 600, None, 0),
            (2024, "industry only", 3, 2, 3, 0, -60, 1),
            (2024, "product only", 4, 4, 4, 1700, -100, 0),
            (None, "product only", 1, 1, 1, 200, None, 0),
        ],
    ),
    "qa_field_coverage": (
        "true",
        "*",
        [
            (2023, 1, 0, 1, 1),
            (2024, 7, 5 / 7, 6 / 7, 16 / 17),
            (None, 1, 1, 0, None),
        ],
    ),
    "qa_top_suppliers": (
        "true",
        "*",
        [
            ("ALDER", 1, 1, 1, 1860),
            ("BIRCH", 2, 1, 0, 400),
            ("CEDAR", 3, 2, 0, 400),
            ("ELM", 4, 1, 0, -160),
        ],
    ),
    "qa_supplier_by_year": (
        "supplier_name > 'BIRCH'",
        "*",
        [
            ("CEDAR", 2024, 200),
            ("CEDAR", None, 200),
            ("ELM", 2024, -160),
        ],
    ),
    "qa_reported_names": (
        "fiscal_year = 2024",
        "* EXCEPT (fiscal_year)",
        [
            ("ALDER", "ALDER", "UA", "ALDER WORKS", 1200),
            ("BIRCH", "BIRCH", "UB", None, 400),
            ("CEDAR", "DOGWOOD", "UD", None, 200),
            ("ELM", "ELM", "UE", None, -160),
        ],
    ),
    "reconcile_award_totals": (
        "contract_key IN ('A', 'B', 'E', 'F')",
        "*",
        [
            ("A", 2, 1800, 50, 1850, 0, "starts earlier"),
            ("B", 1, 400, 0.01, 400.01, 0, "complete"),
            ("E", 1, -100, None, None, None, "unknown"),
            ("F", 2, 0, 0, -5, -5, "mismatch"),
        ],
    ),
    "dim_date": (
        "date_key < '2017-10-02' OR date_key > '2024-09-29'",
        "*",
        [
            (date(2017, 10, 1), date(2017, 10, 1), 2017, 10, 2018, 1),
            (date(2024, 9, 30), SEP, 2024, 9, 2024, 4),
        ],
    ),
    "dim_supplier": (
        "supplier_name = 'CEDAR'",
        "*",
        [
            (
                hash_key("CEDAR"),
                "CEDAR",
                2,
                2,
                0,
                "OH",
                None,
                date(2024, 9, 10),
                date(2024, 9, 10),
            ),
        ],
    ),
    "dim_product_service": (
        "true",
        "* EXCEPT (psc_code)",
        [
            ("1510", "Jets", "15", "Aircraft", "Products", True),
            ("1560", None, "15", "Aircraft", "Products", True),
            ("AC11", None, "AC", RESEARCH, "Research and development", False),
            ("J015", None, "J", "Unclassified", "Services", False),
        ],
    ),
    "dim_agency": (
        "true",
        "*",
        [(hash_key("East|Air|"), "East", "Air", None, "Wing"), (None,) * 5],
    ),
    "dim_location": (
        "true",
        "country_code; state_code; is_domestic; location_key",
        [
            ("USA", "TX", True, hash_key("USA|TX")),
            (None, None, False, hash_key("|")),
        ],
    ),
    "report_month_table": (
        "month_start IN ('2023-10-01', '2024-10-01')",
        "*",
        [
            (date(2023, 10, 1), 2024, 1, "FY2024", "Oct 2023"),
        ],
    ),
    "report_category_groups": (
        "psc_group != 'AC'",
        "*",
        [
            ("15", "Aircraft", "Products", True),
            ("J", "Unclassified", "Services", False),
        ],
    ),
    "executive_kpis_by_month": (
        "true",
        "*",
        [
            (SEP23, 600, 600, 600, 1, 1, None, None, 0, None),
            (JAN, 400, 1000, 1000, 1, 0.6, None, None, 0, None),
            (SEP, 1500, 1900, 1900, 1, 12 / 19, 190, 1600, 1, 16 / 19),
        ],
    ),
    "snapshot_measures_by_period": (
        f"psc_group = '{ALL}' AND period LIKE 'FY2024%'",
        "*",
        [
            ("FY2024", ALL, 2, 1900, None, None),
            ("FY2024-Q2", ALL, 1, 400, 1000, 5200),
            ("FY2024-Q4", ALL, 1, 1500, 1900, 7200),
        ],
    ),
    "risk_spend_scatter": (
        f"month_start = '{SEP}'",
        "*",
        [
            (SEP, "1510", "Jets", 60, 1600, TIER_1),
            (SEP, "1560", None, 20, 300, "4 Monitor"),
        ],
    ),
    "risk_spend_quadrants": (
        "true",
        "*",
        [
            (SEP23, "4 Monitor", 1, 600, 1, 0, 1),
            (JAN, TIER_2, 1, 1000, 1, 0, 1),
            (SEP, TIER_1, 1, 1600, 16 / 19, 60, 1),
            (SEP, "4 Monitor", 1, 300, 3 / 19, 20, 1),
        ],
    ),
    "tier_one_categories": (
        "true",
        "*",
        [(SEP, "1510", 1, "Jets", 1600, 6250, 0.75, 1, 60)],
    ),
    "core_concentration_trend": (
        "true",
        "*",
        [
            ("Aircraft", SEP23, 600, 10000),
            ("Aircraft", JAN, 1000, 5200),
            ("Aircraft", SEP, 1900, 4400),
        ],
    ),
    "category_cost_matrix": (
        f"month_start = '{SEP}'",
        "*",
        [
            ("Aircraft", SEP, True, 1900, 4400, 12 / 19, 190),
            (RESEARCH, SEP, False, 0, None, None, 0),
            ("Unclassified", SEP, False, 0, 10000, None, 0),
        ],
    ),
    "price_change_trend": (
        "month_start > '2024-07-01'",
        "*",
        [
            ("Parts", date(2024, 8, 1), 1, None),
            ("Parts", SEP, 1, 0.1),
        ],
    ),
    "top_suppliers_by_slice": (
        f"fiscal_year_label = '{ALL}' AND category_name = '{ALL}'",
        "*",
        [
            (ALL, ALL, 1, "ALDER", 1860, 0.744),
            (ALL, ALL, 2, "BIRCH", 400, 0.16),
            (ALL, ALL, 3, "CEDAR", 400, 0.16),
            (ALL, ALL, 4, "ELM", -160, -0.064),
        ],
    ),
    "top_supplier_share_trend": (
        f"supplier_name = 'ALDER' AND category_name != '{ALL}'",
        "*",
        [
            ("Aircraft", "ALDER", 2023, 1, 600, 1),
            ("Aircraft", "ALDER", 2024, 1, 1200, 12 / 19),
            ("Unclassified", "ALDER", 2024, 1, 60, None),
        ],
    ),
    "supplier_scorecard": (
        "fiscal_year = 2024 AND supplier_name = 'ELM'",
        "*",
        [
            (2024, "Aircraft", "ELM", -100, -1 / 19, 0, 1),
            (2024, "Unclassified", "ELM", -60, None, 0, 1),
        ],
    ),
    "active_suppliers_cube": (
        "fiscal_year_label = 'FY2024'",
        "* EXCEPT (fiscal_year_label)",
        [
            (ALL, 4, 3, 1900),
            ("Aircraft", 4, 3, 1900),
            (RESEARCH, 1, 0, 0),
            ("Unclassified", 2, 1, 0),
        ],
    ),
    "contract_drilldown": (
        "true",
        "contract_key; net_obligation; end_date_movement_days",
        [
            ("A", 1800, 425),
        ],
    ),
    "contract_value_cube": (
        f"category_name = '{ALL}' AND supplier_name = '{ALL}' AND extent_competed = '{ALL}'",
        "acquisition_program; contract_count; contract_value",
        [(ALL, 5, 2500), ("(none)", 3, 300), ("JET", 2, 2200)],
    ),
    "dashboard_measures": (
        f"category_name = '{ALL}' AND supplier_name IN ('{ALL}', 'BIRCH')",
        "month_label; supplier_name; t12m_obligation; tier1_categories; supplier_share; "
        "active_suppliers; contract_count",
        [
            (ALL, ALL, None, None, 1, 3, 5),
            (ALL, "BIRCH", None, None, 4 / 19, 1, None),
            ("Jan 2024", ALL, 1000, 0, 1, 1, 5),
            ("Jan 2024", "BIRCH", None, None, 1, 1, None),
            ("Sep 2024", ALL, 1900, 1, 1, 2, 5),
        ],
    ),
}


def assert_rows(rows: list[tuple], expected: list[tuple]) -> None:
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("name", CASES)
def test_query(spark, folder, side_by_side, name):
    def collect_rows(query_name: str) -> list[tuple]:
        condition, columns, _ = CASES[query_name]
        return values(
            QUERIES[query_name](spark, folder).filter(condition), *columns.split(";")
        )

    assert_rows(side_by_side(collect_rows), CASES[name][2])


@pytest.fixture(scope="module")
def dashboard(spark, folder) -> Dashboard:
    warehouse = Warehouse.open(spark, folder)
    return Dashboard.over(
        warehouse.reusing("category_risk_scores", "supplier_monthly_metrics")
    )


def test_month_rollup_has_snapshot_measure_only_for_single_month(dashboard):
    def collect_total(filters: dict):
        measures = ["month_count", "total_obligation", "t12m_obligation"]
        group_cols = ["month_label"]
        return values(
            dashboard.evaluate(measures, group_cols, filters, group_cols).filter(
                f"{group_cols[0]} = '{ALL}'"
            )
        )

    assert_rows(collect_total({}), [(ALL, 3, 2500, None)])
    assert_rows(collect_total({"month_label": ["Jan 2024"]}), [(ALL, 1, 400, 1000)])


def test_supplier_rollup_sums_selected_suppliers_as_share_of_total_market(dashboard):
    def collect_total(filters: dict):
        measures = ["supplier_obligation", "supplier_share"]
        group_cols = ["supplier_name"]
        return values(
            dashboard.evaluate(measures, group_cols, filters, group_cols).filter(
                f"{group_cols[0]} = '{ALL}'"
            )
        )

    assert_rows(collect_total({}), [(ALL, 2500, 1)])
    assert_rows(collect_total({"supplier_name": ["BIRCH", "ELM"]}), [(ALL, 240, 0.096)])
