"""Data tests that every build runs on staging, the star schema and the marts.

All tests form a single query plan that returns their failing rows, so one failure never masks
another, and tests of the same table share a scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions.categories import SCOPE_BASES
from spendwright.models.dimensions import DIMENSION_KEYS
from spendwright.models.staging import KEY, REQUIRED_COLUMNS
from spendwright.operators.joins import build_placeholder_rows, union_all
from spendwright.quality import checks, reconciliation
from spendwright.warehouse import Warehouse

# The tests shown on the scorecard.
HEADLINE_TESTS = (
    *(f"required:{column}" for column in REQUIRED_COLUMNS),
    *(
        f"{test_type}:{key}"
        for test_type in ("unique", "not_null", "relationship")
        for key in DIMENSION_KEYS.values()
    ),
    f"unique:{KEY}",
    "hhi_bounds",
    "score_bounds",
    "ownership_overlap",
    "named_groups",
    "marts_reconcile",
)
ALL_TESTS = (
    *HEADLINE_TESTS,
    f"required:{KEY}",
    f"not_null:{KEY}",
    "unique:staged_key",
    "not_null:staged_key",
    "accepted:scope_basis",
    "not_null:extent_competed",
    "not_null:index_value",
)

_CATEGORY_MONTH = "category_level, category_code, month_start"


def _to_failure_rows(
    df: DataFrame, name_expr: str, columns: str = "*", count: str = "1"
) -> DataFrame:
    """Format rows as failures of the test named by the SQL expression ``name_expr``."""
    return df.selectExpr(
        f"{name_expr} AS test_name",
        f"to_json(struct({columns})) AS failing_row",
        f"bigint({count}) AS failures",
    )


def _find_violations(
    df: DataFrame, conditions: Mapping[str, str], columns: str
) -> DataFrame:
    """Return one failure per row for each failure condition that it matches."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    failing = df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    violations = failing.selectExpr(
        "*", f"explode(array_compact(array({name_exprs}))) AS broken"
    )
    return _to_failure_rows(violations, "broken", columns)


def _row_failures(warehouse: Warehouse) -> list[DataFrame]:
    staging_rules = {
        **{f"required:{column}": f"{column} IS NULL" for column in REQUIRED_COLUMNS},
        "accepted:scope_basis": f"scope_basis NOT IN ({', '.join(map(repr, SCOPE_BASES))})",
        "not_null:extent_competed": "extent_competed IS NULL",
    }
    hhi_rule = "hhi NOT BETWEEN 0 AND 10000 OR top4_share NOT BETWEEN 0 AND 1.000001"
    score_rule = "risk_score NOT BETWEEN 0 AND 100 OR (risk_score IS NOT NULL AND NOT is_material)"
    quarantined = warehouse["quarantine"].selectExpr(
        "*", "explode(split(reasons, ',')) AS reason"
    )
    return [
        _to_failure_rows(quarantined, "'required:' || reason", f"{KEY}, _source_file"),
        _find_violations(
            warehouse["stage_transactions"], staging_rules, f"{KEY}, _source_file"
        ),
        _find_violations(
            warehouse["fact_price_index"],
            {"not_null:index_value": "index_value IS NULL"},
            "series_id, observation_date",
        ),
        _find_violations(
            warehouse["category_monthly_metrics"],
            {"hhi_bounds": hhi_rule},
            f"{_CATEGORY_MONTH}, hhi, top4_share",
        ),
        _find_violations(
            warehouse["category_risk_scores"],
            {"score_bounds": score_rule},
            f"{_CATEGORY_MONTH}, risk_score, is_material",
        ),
    ]


def _key_failures(warehouse: Warehouse) -> list[DataFrame]:
    fact = warehouse["fact_transactions"]
    dimensions = {key: warehouse[table] for table, key in DIMENSION_KEYS.items()}
    staged = warehouse["stage_transactions"].withColumnRenamed(KEY, "staged_key")
    keys = checks.extract_key_values({**dimensions, KEY: fact, "staged_key": staged})
    invalid_keys = checks.find_null_or_duplicate_keys(keys)
    test_prefix = "if(key_value IS NULL, 'not_null:', 'unique:')"
    orphan_keys = checks.find_orphan_keys(fact, dimensions)
    return [
        _to_failure_rows(
            invalid_keys,
            f"{test_prefix} || key_name",
            count="if(key_value IS NULL, count, 1)",
        ),
        _to_failure_rows(orphan_keys, "'relationship:' || key_name", count="fact_rows"),
    ]


def find_failing_rows(warehouse: Warehouse) -> DataFrame:
    """Return all test failures: ``test_name``, the failing row as JSON, and its failure count."""
    metrics = warehouse["category_monthly_metrics"]
    unnamed_groups = checks.find_unnamed_groups(
        metrics, warehouse["psc_group_names"], warehouse.settings.thresholds
    )
    reconciled = reconciliation.reconcile_marts_with_fact(
        warehouse["supplier_monthly_metrics"], metrics, warehouse["fact_transactions"]
    )
    overlaps = checks.find_overlapping_rules(warehouse["supplier_ownership"])
    return union_all(
        [
            *_row_failures(warehouse),
            *_key_failures(warehouse),
            _to_failure_rows(overlaps, "'ownership_overlap'"),
            _to_failure_rows(unnamed_groups, "'named_groups'"),
            _to_failure_rows(reconciled.filter("NOT matches"), "'marts_reconcile'"),
        ]
    )


def summarize_test_results(failures: DataFrame) -> DataFrame:
    """Return one row per test, with its failure count and whether it passed."""
    placeholders = build_placeholder_rows(failures.sparkSession, "test_name", ALL_TESTS)
    by_test = union_all([failures, placeholders]).groupBy("test_name")
    failure_counts = by_test.agg(F.expr("coalesce(sum(failures), 0) AS failures"))
    return failure_counts.selectExpr("*", "failures = 0 AS passed")
