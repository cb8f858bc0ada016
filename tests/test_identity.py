"""Test fuzzy name matching, ownership chains and rule proposals. All companies are fictional."""

from datetime import date
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from spendwright.identity import chains, names, proposals
from spendwright.quality.checks import find_overlapping_rules
from spendwright.warehouse import Warehouse
from tests.builders import make_df, make_record, make_ownership_rule, make_warehouse
from tests.compare import values


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_similar_names_are_exactly_the_pairs_within_edit_distance_one(spark):
    rng = Random(1)
    base_names = {
        "".join(rng.choices("AAAB𝒳", k=rng.randint(7, 9))) for _ in range(250)
    }
    base_by_name = {base: base for base in base_names}
    base_by_name |= {f"{base},  L.L.C.": base for base in sorted(base_names)[::9]}
    base_by_name |= {
        "AAAA  AAA CO INC": "AAAA AAA CO",
        "AAAA AAA C": "AAAA AAA C",
        "INC": "",
    }
    eligible_names = sorted(
        name for name, base in base_by_name.items() if len(base) >= 8
    )
    distances = [
        (a, b, edit_distance(base_by_name[a], base_by_name[b]))
        for a, b in combinations(eligible_names, 2)
    ]

    names_df = make_df(
        spark, "name string, net_obligation int", [(name, 1) for name in base_by_name]
    )
    expected = [(*pair, 2) for pair in distances if pair[2] <= 1]
    assert (
        len(expected) > 100 and values(names.find_similar_names(names_df)) == expected
    )


def test_names_match_only_their_most_frequent_variants(spark):
    rng = Random(2)
    base_names = sorted(
        {"".join(rng.choices("AAAB", k=rng.randint(8, 9))) for _ in range(120)}
    )
    base_by_name = {
        f"{base}{suffix}": base for base in base_names for suffix in ("", " INC")
    }
    base_by_name |= {
        base_names[0] + "." * dot_count: base_names[0] for dot_count in range(300)
    }
    sort_keys = {name: (-rng.randint(1, 4), name) for name in base_by_name}
    distances = {
        (left, right): edit_distance(left, right)
        for left in base_names
        for right in base_names
    }
    expected = set()
    for name, base in base_by_name.items():
        for max_distance in (0, 1):
            candidates = (
                other
                for other in base_by_name
                if distances[base, base_by_name[other]] <= max_distance
            )
            if (best_match := min(candidates, key=sort_keys.get)) != name:
                expected.add(
                    (name, best_match, distances[base, base_by_name[best_match]])
                )

    rows = [(name, -negated_count) for negated_count, name in sort_keys.values()]
    matches_df = names.find_canonical_name_matches(
        make_df(spark, "name string, actions long", rows)
    )
    assert values(matches_df) == sorted(expected)


def test_detects_cycle_in_long_ownership_chain_from_effective_date(spark):
    rules = [make_ownership_rule(f"N{step}", f"N{step + 1}") for step in range(20)]
    rules += [
        make_ownership_rule("N20", "N5", "2024-01-01"),
        make_ownership_rule("N9", "N9", "2020-01-01", "2021-01-01"),
    ]
    days = "2020-06-01", "2023-12-31", "2024-01-01"
    records = [make_record(day, day=day, parent="N0") for day in days] + [
        make_record("x", parent="FREE")
    ]
    warehouse = make_warehouse(spark, records, supplier_ownership=rules)
    spend_df = chains.aggregate_spend_by_final_owner(
        warehouse["stage_transactions"], warehouse["ownership_spans"]
    )
    assert values(
        spend_df, "reported_name", "final_owner", "steps", "ends_in_loop"
    ) == [
        ("FREE", "FREE", 0, False),
        ("N0", "N20", 20, False),
        ("N0", "N20", 20, True),
        ("N0", "N9", 9, False),
    ]


def make_contractor_history(
    uei: str, parent_uei: str, parent: str, years: range
) -> list[dict]:
    """Build two transactions per year for one contractor under one reported parent."""
    return [
        make_record(
            f"{uei} {parent} {day}",
            uei=uei,
            parent_uei=parent_uei,
            parent=parent,
            day=day,
        )
        for year in years
        for day in (f"{year}-03-01", f"{year}-09-01")
    ]


def test_proposals_distinguish_takeovers_mislabels_units_and_spelling_variants(spark):
    all_years = range(2018, 2026)
    records = [
        *make_contractor_history("oak", "oak", "OAKFIELD SYSTEMS INC", all_years),
        *make_contractor_history(
            "oak", "oak", "OAKFELD SYSTEMS, INC.", range(2019, 2020)
        ),
        *make_contractor_history(
            "bought", "bought", "BIRCHWOOD TOOLS", range(2018, 2022)
        ),
        *make_contractor_history(
            "bought", "oak", "OAKFIELD SYSTEMS INC", range(2022, 2026)
        ),
        *make_contractor_history(
            "plant", "oak", "OAKFIELD SYSTEMS INC", range(2018, 2021)
        ),
        *make_contractor_history(
            "plant", "stray", "FAR AWAY WATERWORKS", range(2021, 2022)
        ),
        *make_contractor_history(
            "plant", "oak", "OAKFIELD SYSTEMS INC", range(2022, 2026)
        ),
        *make_contractor_history("unit", "oak", "OAKFIELD SYSTEMS INC", all_years),
        *make_contractor_history(
            "unit", "unit", "TEST RANGE SERVICES", range(2019, 2025, 2)
        ),
        *make_contractor_history(
            "twin", "twin", "OAKFIELD SYSTEMS LLC", range(2024, 2025)
        ),
        *make_contractor_history("alone", "alone", "CEDAR OPTICS", all_years),
        *make_contractor_history(
            "alone", "alone", "CEDAR OPTICS CO", range(2020, 2021)
        ),
        *make_contractor_history("apart", "apart", "MAPLE FORGE", all_years),
        *make_contractor_history(
            "apart", "apart", "MAPLE FORGE LTD", range(2020, 2021)
        ),
    ]
    existing_rules = [
        make_ownership_rule("CEDAR OPTICS CO", "CEDAR OPTICS"),
        make_ownership_rule("MAPLE FORGE", "MAPLE FORGE LTD"),
    ]
    warehouse = make_warehouse(spark, records, supplier_ownership=existing_rules)
    proposals_df = proposals.propose_rules(
        warehouse["stage_transactions"], warehouse["supplier_ownership"]
    )
    columns = "kind", "reported_parent_name", "valid_from", "valid_to", "transactions"
    start = date(1900, 1, 1)
    end = date(2999, 12, 31)
    owner = "OAKFIELD SYSTEMS INC"
    assert values(proposals_df, *columns, "supplier_name") == [
        ("look-alike", "OAKFIELD SYSTEMS LLC", start, end, 2, owner),
        (
            "mislabel",
            "FAR AWAY WATERWORKS",
            date(2021, 3, 1),
            date(2021, 9, 2),
            2,
            owner,
        ),
        ("spelling", "OAKFELD SYSTEMS, INC.", start, end, 2, owner),
        ("takeover", "BIRCHWOOD TOOLS", date(2022, 3, 1), end, 0, owner),
        ("unit", "TEST RANGE SERVICES", date(2018, 3, 1), end, 6, owner),
    ]


def test_appending_proposals_adds_no_overlapping_rules(sample_store):
    rules_df = sample_store["supplier_ownership"]
    proposals_table = proposals.propose_rules(
        sample_store["stage_transactions"], rules_df
    ).toArrow()
    assert proposals_table.num_rows > 20
    assert all(
        0 < confidence <= 1 for confidence in proposals_table["confidence"].to_pylist()
    )
    combined_df = rules_df.unionByName(
        rules_df.sparkSession.createDataFrame(proposals_table.select(rules_df.columns))
    )
    assert (
        find_overlapping_rules(combined_df).count()
        == find_overlapping_rules(rules_df).count()
    )


def test_proposals_recover_held_out_rules(spark, large_data):
    warehouse = Warehouse.open(spark, large_data)
    staged_df = warehouse["stage_transactions"]
    held_out_df = warehouse["supplier_ownership"]
    proposals_df = proposals.propose_rules(staged_df, held_out_df.limit(0))
    proposed_pairs = values(proposals_df, "reported_parent_name", "supplier_name")

    expected_owners: dict[str, set] = {}
    used_rules_df = held_out_df.join(
        staged_df, F.expr("reported_name = reported_parent_name"), "left_semi"
    )
    for name, owner in values(used_rules_df, "reported_parent_name", "supplier_name"):
        expected_owners.setdefault(name, set()).add(owner)
    predicted_names = {name for name, _ in proposed_pairs if name in expected_owners}
    correct_names = {
        name for name, owner in proposed_pairs if owner in expected_owners.get(name, ())
    }
    assert len(correct_names) >= 0.8 * len(predicted_names)
    assert len(correct_names) >= 0.7 * len(expected_owners)


def test_proposal_confidence_decreases_as_more_companies_share_a_brand(spark):
    rng = Random(5)
    brand_sizes = {"ASHGROVE": 2, "BIRCHGATE": 11, "CEDARHOLM": 1000, "ELM": 2}
    companies = [
        f"{brand} {''.join(rng.choices('ABCDEFGHIJKLMNOP', k=16))}"
        for brand, size in brand_sizes.items()
        for _ in range(size)
    ]
    warehouse = make_warehouse(
        spark, [make_record(name, uei=name, parent=name) for name in companies]
    )
    staged_df = warehouse["stage_transactions"]
    rules_df = warehouse["supplier_ownership"]
    proposals_df = proposals.propose_rules(staged_df, rules_df)
    brand_counts_df = proposals_df.groupBy(
        F.substring_index("supplier_name", " ", 1), "confidence"
    ).count()
    _, confidence, counts = zip(*values(brand_counts_df))
    assert counts == (1, 10, 999, 1)
    assert confidence[0] > confidence[3] > confidence[1] > confidence[2] > 0
