"""Change detection between snapshots of a keyed table, and incremental updates to totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.operators.key_sets import KeySet, Lookup
from spendwright.session import materialize

REMOVED = "_removed"


def get_upserts(edits: DataFrame) -> DataFrame:
    """Return the rows that ``edits`` inserts or updates."""
    return edits.filter(f"NOT {REMOVED}").drop(REMOVED)


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots, returning ``before`` and ``after`` structs and a ``change`` per key.

    ``change`` is ``insert``, ``delete``, ``update`` or ``same``. Row comparison is null-safe.
    """
    row_struct = f"struct({', '.join(after.columns)})"
    joined = before.selectExpr(*keys, f"{row_struct} AS before").join(
        after.selectExpr(*keys, f"{row_struct} AS after"), list(keys), "full"
    )
    change_type = """
        CASE WHEN before IS NULL THEN 'insert'
             WHEN after IS NULL THEN 'delete'
             WHEN before <=> after THEN 'same'
             ELSE 'update' END AS change"""
    return joined.selectExpr("before", "after", change_type)


def select_change_side(changes: DataFrame, side: str) -> DataFrame:
    """Expand the ``before`` or ``after`` struct into columns, skipping rows where it is null."""
    return changes.filter(f"{side} IS NOT NULL").select(f"{side}.*")


def get_last_known_rows(changes: DataFrame) -> DataFrame:
    """Return each key's ``after`` row, or its ``before`` row if deleted, with its ``change``."""
    return changes.selectExpr("coalesce(after, before) AS row", "change").select(
        "row.*", "change"
    )


def to_merge_edits(changes: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn the earlier snapshot into the later one."""
    changed = get_last_known_rows(changes.filter("change != 'same'"))
    return changed.withColumn(REMOVED, F.expr("change = 'delete'")).drop("change")


def compute_total_adjustments(
    lookup_existing: Lookup, added: DataFrame, retracted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute merge edits that add ``added`` to additive totals and subtract ``retracted``.

    Only keys with a nonzero delta are read. A row whose totals all reach zero is marked for
    deletion, so the totals should include a row count.
    """
    measures = [
        (name, data_type) for name, data_type in added.dtypes if name not in keys
    ]
    sums = [
        F.expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
        for name, data_type in measures
    ]
    all_zero = F.expr(" AND ".join(f"{name} = 0" for name, _ in measures))

    negated = retracted.selectExpr(
        *keys, *[f"-{name} AS {name}" for name, _ in measures]
    )
    deltas = materialize(
        added.unionByName(negated).groupBy(*keys).agg(*sums).filter(~all_zero)
    )
    totals = (
        lookup_existing(KeySet.of(deltas, *keys))
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*sums)
    )
    return totals.withColumn(REMOVED, all_zero)
