"""Generate a small input dataset of edge cases. All data, including corrupt inputs, is synthetic.

Values have low cardinality, so ties, zero sums, duplicates, nulls and cycles are common.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import (
    csv_text,
    utc_timestamp,
    make_record,
    make_ownership_rule,
    make_archive_rows,
    write_inputs,
    zip_records,
    zip_members,
)

NAMES = [
    "ALDER AERO INC",
    "ALDER AERO, INC.",
    " alder aero llc ",
    "ALDERS AERO",
    "ALDER AÉRO CO",
    "BIRCH  WORKS LTD",
    "BIRCH WORK",
    "CEDAR",
    "CEDAR CO",
    "U3",
    "NA",
    " ",
]
CODES = [
    "1510",
    "1520",
    "1560",
    "2840",
    "J015",
    "J016",
    "AC12",
    "7A20",
    "j015",
    " 151",
    "A",
]
AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "5",
    "-5",
    " 60000000 ",
    "-60000000",
    "+240000000",
    "1200000000",
]
DAYS = [
    "2017-09-30",
    "2018-09-01",
    "2021-12-31",
    "2022-01-01",
    "2023-09-30",
    "2023-10-01",
    "2024-02-29",
    "2024-08-31 23:00:00-05",
    "2024-09-15",
    " 2024-10-01 ",
    "2025-09-30",
    "2026-01-31",
]
TIMES = [
    "2024-06-01",
    "2024-05-31 19:00:00-05",
    "2024-12-01 23:30:00-05",
    "unknown",
    None,
]
COMPETITION = [
    "NOT COMPETED",
    " NOT COMPETED ",
    "NOT AVAILABLE FOR COMPETITION",
    "OPEN",
    " ",
    None,
]
LOADS = {
    "FY2024_1_Contracts_Full_20241006.zip": "2024-10-08 23:30",
    "FY2026_1_Contracts_Full_20260106.zip": "2026-01-08",
    "FY2026_2_Contracts_Full_20260106.zip": "2026-01-08",
    "east_2025-01.zip": "2025-02-08",
    "west_2025-01.zip": "2025-02-08",
    "east_2025-09.zip": "2025-10-01",
    "east_2026-08.zip": "2026-09-08",
}


def generate_records(seed: int = 1, num_transactions: int = 400) -> list[dict]:
    """Generate raw rows with up to three versions per transaction, some duplicated within a file."""
    rng = Random(seed)

    def weighted_choice(common_values: list, *rare_values: object) -> object:
        return rng.choice(rare_values if rng.random() < 0.04 else common_values)

    def make_version(key: str, file: str) -> dict:
        contractor_id = rng.randrange(30)
        return make_record(
            key,
            award=weighted_choice(
                [f"award {i}" for i in range(50)] + ["big"] * 25, None
            ),
            mod=rng.choice(["0", "0", "P1", "P1", "P10", "12", "a1", None]),
            amount=weighted_choice(AMOUNTS, "1,250.00", "1e5", None),
            day=weighted_choice(DAYS, "2023-02-30", "2019-05-05", None),
            end=weighted_choice(DAYS, "TBD", None),
            code=weighted_choice(CODES, None),
            uei=weighted_choice([f"U{contractor_id}"], None),
            parent_uei=weighted_choice(
                [f"U{(contractor_id**2 + 1) % 33}"], None, f"U{contractor_id}"
            ),
            parent=weighted_choice([NAMES[contractor_id % len(NAMES)]], None),
            recipient_name=weighted_choice(NAMES, None),
            recipient_name_raw=rng.choice(["Alder", "alder", None]),
            recipient_state_code=rng.choice(["ZA", "ZB", None]),
            recipient_country_code=rng.choice(["USA", "NA", None]),
            primary_place_of_performance_country_code=rng.choice(["USA", "NA", None]),
            primary_place_of_performance_state_code=rng.choice(["ZA", None]),
            action_date_fiscal_year=weighted_choice(["2024", "2025"], "24", None),
            awarding_agency_code=rng.choice(["1", "2", None]),
            awarding_agency_name=weighted_choice(["East", "West"], None),
            awarding_sub_agency_name=weighted_choice(["Air", "Sea"], None),
            awarding_office_code=rng.choice(["O1", "O2", None]),
            awarding_office_name=rng.choice(["Desk", "desk", None]),
            award_type=rng.choice(["ORDER", "CALL", None]),
            type_of_contract_pricing=rng.choice(["SET PRICE", "COST", None]),
            product_or_service_code_description=rng.choice(
                ['a "b",\r\nc\\', " é ", None]
            ),
            naics_code=rng.choice(["336411", "541715", None]),
            extent_competed=rng.choice(COMPETITION),
            offers=rng.choice(["1", "0.5", "2.5", "N/A", None]),
            program=rng.choice([" none ", "kite", "KITE ", "Lark", " ", None]),
            current_total_value_of_award=rng.choice([*AMOUNTS, "999999999999999.995"]),
            initial_report_date=rng.choice(TIMES),
            modified=rng.choice(TIMES),
            file=file,
            loaded=utc_timestamp(LOADS[file]),
        )

    rows = [
        make_version(f"T{i}", file)
        for i in range(num_transactions)
        for file in rng.sample(list(LOADS), rng.choice([1, 1, 2, 3]))
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def rules() -> list[dict]:
    return [
        make_ownership_rule("ALDER AERO, INC.", "ALDER AERO INC"),
        make_ownership_rule("ALDER AERO, INC.", "ALDER AERO INC"),
        make_ownership_rule("ALDER AERO INC", "CEDAR", "2022-01-01"),
        make_ownership_rule("CEDAR", "BIRCH WORK", "2023-10-01", "2025-09-30"),
        make_ownership_rule("CEDAR", "ALDERS AERO", "2023-10-01", "2024-09-15"),
        make_ownership_rule("BIRCH WORK", "ALDER AERO INC", "2024-02-29"),
        make_ownership_rule("ALDERS AERO", "ALDERS AERO"),
        make_ownership_rule("CEDAR CO", "ELM", "2018-09-01", "2022-01-01"),
        make_ownership_rule("CEDAR CO", "FIR", "2022-01-01"),
        make_ownership_rule("CEDAR CO", None, "2024-01-01"),
        make_ownership_rule("NA", "FIR", "2024-01-01", "2020-01-01"),
        make_ownership_rule("NA", "FIR", "2020-01-01", None),
        make_ownership_rule("cedar", "FIR"),
        make_ownership_rule(None, "FIR"),
    ]


def archives() -> list[dict]:
    new_records = list(
        {
            row["contract_transaction_unique_key"]: row
            for row in generate_records(2, 150)
        }.values()
    )
    volumes = [zip_records(*new_records[start::10]) for start in range(10)]
    missing_columns_zip = zip_members(
        {"a.csv": csv_text(new_records[:3], ["contract_transaction_unique_key"])}
    )
    return make_archive_rows(
        ("FY2026_1_Contracts_Full_20261006.zip", "2026-10-08", volumes[0]),
        ("FY2026_1_Contracts_Full_20261006.zip", "2026-10-08", volumes[1]),
        (
            "FY2026_1_Contracts_Full_20261006.zip",
            "2026-10-08",
            zip_records(make_record(None)),
        ),
        ("FY2026_1_Contracts_Full_20260906.zip", "2026-10-09", volumes[2]),
        ("FY2026_2_Contracts_Full_20261006.zip", "2026-10-07", volumes[3]),
        ("FY2026_2_Contracts_Full_20261006.zip", "2026-10-08", volumes[4]),
        ("FY2026_2_Contracts_Full_20261006.zip", "2026-10-08", volumes[5][:-30]),
        ("FY2020_1_Contracts_Full_20261006.zip", "2026-10-08", volumes[6]),
        ("FY2017_1_Contracts_Full_20261006.zip", "2026-10-08", volumes[7]),
        ("east_2025-01.zip", "2026-10-08", volumes[8]),
        ("east_2025-01.zip", "2026-10-09", zip_records(make_record("T1", code="9999"))),
        ("east_2025-09.zip", "2024-01-01", volumes[9]),
        ("west_2025-01.zip", "2026-10-08", missing_columns_zip),
    )


def _make_prices() -> list[dict]:
    days = [
        date(2016, 10, 1) + timedelta(days=28 * step)
        for step in range(115)
        if step % 17
    ]
    return [
        dict(
            series_id=series,
            observation_date=day,
            index_value=Decimal(i * factor % 7),
            series_name="Parts",
            _loaded_at=utc_timestamp("2026-01-01"),
        )
        for series, factor in (("S1", 1), ("S2", 3))
        for i, day in enumerate(days)
    ]


def _make_price_downloads() -> list[dict]:
    lines = [
        f"{2022 + month // 12}-{month % 12 + 1:02}-01,{100 + month}"
        for month in range(48)
    ]
    valid_csv = "\r\n".join(
        ["DATE,S1", *lines, "", "2024-09-01,0.0000005", "2024-10-01,."]
    )
    contents = {
        "2026-02-01": "d,v\n2020-01-01,1",
        "2026-03-01": valid_csv,
        "2026-04-01": "d,v\nsoon,1",
    }
    return [
        dict(
            download_id=i,
            series_id="S1",
            series_name="New",
            fetched_at=utc_timestamp(fetched_at),
            content=text,
        )
        for i, (fetched_at, text) in enumerate(contents.items())
    ]


def _make_search_pages() -> list[dict]:
    rng = Random(3)

    def make_body() -> str:
        results = [
            {
                "internal_id": rng.choice([*range(25), "7", 1.5, None]),
                "Action Date": rng.choice([*DAYS[4:9], "TBD", None]),
                "Transaction Amount": rng.choice([5, 1.005, -1.005, 6e7, "5", None]),
            }
            for _ in range(8)
        ]
        return json.dumps({"results": results, "page_metadata": {"page": 1}})

    bodies = [
        *(make_body() for _ in range(8)),
        make_body()[:-1],
        '{"detail": "busy"}',
        "[]",
        None,
    ]
    return [
        dict(
            page_id=i,
            psc_code=rng.choice(CODES[:4]),
            start_date=rng.choice([date(2023, 10, 1), date(2024, 2, 29)]),
            end_date=rng.choice([date(2024, 2, 29), date(2024, 9, 15)]),
            fetched_at=utc_timestamp(rng.choice(["2026-10-01", "2026-10-02"])),
            body=text,
        )
        for i, text in enumerate(bodies)
    ]


def _make_load_log() -> list[dict]:
    loads = [*LOADS.items(), ("FY2024_1_Contracts_Full_20231006.zip", "2026-01-08")]
    loads += [(name, "2024-10-08") for name in list(LOADS)[:2]]
    entries = [
        dict(
            source_file=name,
            rows_read=10,
            rows_loaded=i % 3,
            net_obligation_loaded=Decimal(i),
            loaded_at=utc_timestamp(loaded_at),
        )
        for i, (name, loaded_at) in enumerate(loads)
    ]
    return entries + entries[:2]


def write(folder: Path, seed: int = 1) -> str:
    group_names = {
        "15": "Aircraft",
        "28": "Aircraft",
        "J": 'Repair, "all"',
        "AC": None,
        "99": "X",
    }
    series_by_group = {"DEFAULT": "S1", "28": "S2", "J": None, "AC": "absent"}
    return write_inputs(
        folder,
        contract_transactions=generate_records(seed),
        supplier_ownership=rules(),
        source_archives=archives(),
        search_pages=_make_search_pages(),
        load_log=_make_load_log(),
        price_index=_make_prices(),
        price_downloads=_make_price_downloads(),
        psc_group_names=[
            dict(psc_group=g, category_name=name) for g, name in group_names.items()
        ],
        price_index_map=[
            dict(psc_group=g, series_id=name) for g, name in series_by_group.items()
        ],
    )
