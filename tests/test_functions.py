from datetime import date
from decimal import Decimal

import pytest

from spendwright.functions import categories, money, parsing, periods
from spendwright.settings import RiskWeights, Scope, Settings
from tests.builders import make_df, utc_timestamp


def apply_to_values(spark, function, inputs, data_type="string") -> dict:
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    table = df.select("given", function("given").alias("result")).toArrow()
    return dict(zip(table["given"].to_pylist(), table["result"].to_pylist()))


def test_amount_rounds_to_cents_half_away_from_zero(spark):
    cases = {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        " +7 ": Decimal("7"),
        "0." + "4" * 60: Decimal("0.44"),
        "999999999999999.995": Decimal(10**15),
    }
    assert apply_to_values(spark, parsing.amount, cases) == cases


def test_invalid_amounts_parse_to_null(spark):
    invalid_inputs = [
        "",
        " ",
        "N/A",
        "1,250.00",
        "1e5",
        ".5",
        "5.",
        "1" * 16,
        "5\n",
        "\t5",
        "٥",
        None,
    ]
    assert set(apply_to_values(spark, parsing.amount, invalid_inputs).values()) == {
        None
    }


def test_integer_parsing_rounds_instead_of_truncating(spark):
    cases = {"3": 3, "2.5": 3, "-2.5": -3, "2.49": 2, "": None, "9" * 15 + ".5": 10**15}
    assert apply_to_values(spark, parsing.whole_number, cases) == cases


def test_date_parsing_ignores_offset_and_rejects_invalid_input(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        " 2024-08-31 23:00:00-05 ": date(2024, 8, 31),
        "2024-08-31+02": date(2024, 8, 31),
        "9999-12-31": date(9999, 12, 31),
        **dict.fromkeys(
            ["2023-02-30", "2024", "2024-1-5", "0000-01-01", "2024-01-01T10:00:00"]
        ),
        **dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01 10:00", "TBD"]),
    }
    assert apply_to_values(spark, parsing.day, cases) == cases


def test_timestamp_parsing_defaults_to_utc_without_offset(spark):
    cases = {
        "2024-06-01": utc_timestamp("2024-06-01"),
        "2024-06-01-05": utc_timestamp("2024-06-01 05:00"),
        "2024-06-01 10:00:00": utc_timestamp("2024-06-01 10:00"),
        "2024-05-31 19:00:00-05": utc_timestamp("2024-06-01"),
        "2024-06-01 20:00:00+20": utc_timestamp("2024-06-01"),
        "2024-06-31 10:00:00": None,
    }
    assert apply_to_values(spark, parsing.instant, cases) == cases


def test_psc_group_is_idempotent(spark):
    cases = {
        "1510": "15",
        "AC12": "AC",
        "J015": "J",
        "j015": "j0",
        "A": "A",
        None: None,
    }
    assert apply_to_values(spark, categories.psc_group, cases) == cases
    groups = list(cases.values())
    assert apply_to_values(spark, categories.psc_group, groups) == dict(
        zip(groups, groups)
    )


def test_fiscal_year_starts_in_october(spark):
    dates = date(2024, 9, 30), date(2024, 10, 1), date(2024, 11, 30)
    assert apply_to_values(spark, periods.fiscal_year, dates, "date") == dict(
        zip(dates, [2024, 2025, 2025])
    )
    assert apply_to_values(spark, periods.fiscal_quarter, dates, "date") == dict(
        zip(dates, [4, 1, 1])
    )
    assert apply_to_values(spark, periods.month_label, dates[:1], "date") == {
        dates[0]: "Sep 2024"
    }


@pytest.mark.parametrize(
    ("nets", "index"),
    [
        (["60", "40", "-10"], 5200),
        (["-5", "0"], None),
        (["0.07", "0.49"], 7813),
        (["999999999999999.99"] * 4, 2500),
    ],
)
def test_hhi_uses_only_positive_amounts_and_rounds_half_up(spark, nets, index):
    amounts_df = make_df(spark, "net decimal(18,2)", [(Decimal(net),) for net in nets])
    assert amounts_df.agg(money.hhi("net")).first()[0] == index


def test_run_date_fiscal_year_is_clamped_to_scope():
    run_dates = (
        date(2001, 1, 1),
        date(2024, 9, 30),
        date(2024, 10, 1),
        date(2026, 11, 8),
    )
    assert [Scope().fiscal_year_of(run_date) for run_date in run_dates] == [
        2018,
        2024,
        2025,
        2026,
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="negative"):
        RiskWeights(price=-1)
    with pytest.raises(ValueError, match="limits"):
        Settings.from_mapping({"limits": {}})
