"""Resolve ownership rules transitively, for owners that were themselves acquired.

Chains are resolved on the rules per validity span, and only the result is joined to transactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models import ownership
from spendwright.session import scratch_table


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each open chain with its last owner's chains over their overlapping date ranges."""
    next_chains = chains.selectExpr("struct(*) AS next")
    join_condition = """
        element_at(path, -1) = next.reported_name
        AND valid_from < next.valid_to AND next.valid_from < valid_to"""
    # A name has one owner on any date, so a path gains no new names once it revisits one.
    has_cycle = "size(array_intersect(path, next.path)) > 1"
    extended = chains.filter("is_open").join(
        next_chains, F.expr(join_condition), "left"
    )
    return chains.filter("NOT is_open").unionByName(
        extended.selectExpr(
            "reported_name",
            "greatest(valid_from, next.valid_from) AS valid_from",
            "least(valid_to, next.valid_to) AS valid_to",
            "coalesce(array_union(path, next.path), path) AS path",
            f"next IS NOT NULL AND next.is_open AND NOT {has_cycle} AS is_open",
            f"next IS NOT NULL AND (next.ends_in_loop OR {has_cycle}) AS ends_in_loop",
        )
    )


def resolve_ownership_chains(spans: DataFrame) -> DataFrame:
    """Resolve the ``final_owner`` and hop count (``steps``) for each name and span in the rules.

    A chain with a cycle stops before the first repeated name and is flagged with ``ends_in_loop``.
    """
    chains = spans.selectExpr(
        "reported_name",
        "valid_from",
        "valid_to",
        "array_distinct(array(reported_name, coalesce(supplier_name, reported_name))) AS path",
        "coalesce(supplier_name != reported_name, false) AS is_open",
        "false AS ends_in_loop",
    )
    while not chains.filter("is_open").isEmpty():
        chains = scratch_table(_extend_chains(chains), "chains")
    return chains.selectExpr(
        "reported_name",
        "valid_from",
        "valid_to",
        "element_at(path, -1) AS final_owner",
        "size(path) - 1 AS steps",
        "ends_in_loop",
    )


def aggregate_spend_by_final_owner(staged: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate spend by reported name and its final owner as of the action date."""
    resolved = ownership.join_ownership_spans(staged, resolve_ownership_chains(spans))
    return resolved.groupBy(
        "reported_name",
        F.expr("coalesce(final_owner, reported_name) AS final_owner"),
        F.expr("coalesce(steps, 0) AS steps"),
        F.expr("coalesce(ends_in_loop, false) AS ends_in_loop"),
    ).agg(
        F.expr("count(*) AS transactions"),
        money.net_obligation(),
        F.expr("min(action_date) AS first_action_date"),
        F.expr("max(action_date) AS last_action_date"),
    )
