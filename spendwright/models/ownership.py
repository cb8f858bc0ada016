"""Effective-dated ownership rules that map a reported parent name to a supplier on a given date.

A company keeps its own name until its acquisition date and takes the acquirer's from then on. The
rules are maintained manually, a few per name, so they may be incomplete, duplicated or overlapping.
Joins use no broadcast hint: Spark auto-broadcasts the rules while their files are small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALL_TIME_BOUNDS = "array(DATE '0001-01-01', DATE '9999-12-31' + 1)"


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with non-null names and a non-empty ``[valid_from, valid_to)`` interval."""
    return rules.filter(
        "reported_parent_name IS NOT NULL AND supplier_name IS NOT NULL AND valid_from < valid_to"
    ).selectExpr(
        "reported_parent_name AS reported_name",
        "valid_from",
        "valid_to",
        "supplier_name",
    )


def ownership_spans(rules: DataFrame) -> DataFrame:
    """Split the full timeline of each name with a rule into disjoint spans with at most one owner.

    Where rules overlap, the latest ``valid_from`` wins, with ties broken by the smallest supplier
    name. Resolving overlaps on the small side prevents the join from duplicating transactions.
    """
    rules_by_priority = """
        sort_array(collect_set(struct(
            -unix_date(valid_from) AS age, supplier_name, valid_from, valid_to))) AS rules"""
    bounds = f"sort_array(array_distinct(rules.valid_from || rules.valid_to || {_ALL_TIME_BOUNDS}))"
    active_rules = (
        "filter(rules, rule -> rule.valid_from <= bound AND bound < rule.valid_to)"
    )
    return (
        filter_valid_rules(rules)
        .groupBy("reported_name")
        .agg(F.expr(rules_by_priority))
        .selectExpr("*", f"{bounds} AS bounds")
        .selectExpr(
            "*", "posexplode(slice(bounds, 1, size(bounds) - 1)) AS (place, bound)"
        )
        .selectExpr(
            "reported_name",
            "bound AS valid_from",
            "bounds[place + 1] AS valid_to",
            f"get({active_rules}, 0).supplier_name AS supplier_name",
        )
    )


def join_ownership_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each row to the span in effect for its ``reported_name`` on its ``action_date``."""
    join_condition = (
        "reported_name = _name AND valid_from <= action_date AND action_date < valid_to"
    )
    joined = df.join(
        spans.withColumnRenamed("reported_name", "_name"),
        F.expr(join_condition),
        "left",
    )
    return joined.drop("_name", "valid_from", "valid_to")


def with_supplier(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``supplier_name``: the owner on the action date, falling back to the reported name."""
    owner = F.expr("coalesce(supplier_name, reported_name)")
    return join_ownership_spans(df, spans).withColumn("supplier_name", owner)
