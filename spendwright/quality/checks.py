"""Data quality checks that span multiple rows or tables. Each returns its violations, if any."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money
from spendwright.models import ownership
from spendwright.models.category_marts import select_category_level
from spendwright.models.dimensions import with_category_name
from spendwright.operators.joins import union_all
from spendwright.operators.key_sets import KeySet
from spendwright.settings import Thresholds


def extract_key_values(tables_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named key column of each table into ``key_name`` and ``key_value`` rows."""
    return union_all(
        df.selectExpr(f"'{key}' AS key_name", f"string({key}) AS key_value")
        for key, df in tables_by_key.items()
    )


def find_null_or_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the null or duplicate keys in ``extract_key_values`` output, with their ``count``.

    Only compact hashes are shuffled for all keys. The few that share a hash are compared in full.
    """
    hashed = keys.withColumn("_hash", F.xxhash64("key_name", "key_value"))
    weight = F.expr("sum(if(key_value IS NULL, 2, 1)) AS weight")
    candidate_hashes = KeySet.of(
        hashed.groupBy("_hash").agg(weight).filter("weight > 1"), "_hash"
    )
    key_counts = candidate_hashes.pick(hashed).groupBy("key_name", "key_value").count()
    return key_counts.filter("key_value IS NULL OR count > 1")


def find_orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, in one scan of the fact table."""
    stack_args = ", ".join(f"'{key}', string({key})" for key in dimensions)
    foreign_keys = (
        fact.selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (key_name, key_value)", "*"
        )
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value")
        .agg(
            F.expr("count(*) AS fact_rows"),
            money.net_obligation(),
        )
    )
    return foreign_keys.join(
        extract_key_values(dimensions), ["key_name", "key_value"], "left_anti"
    )


def find_overlapping_rules(rules: DataFrame) -> DataFrame:
    """Return each pair of rules for one name whose date ranges overlap, including equal starts.

    Rules are maintained manually, with only a few per name, so the self-join stays small.
    """
    window_spec = (
        "PARTITION BY reported_name ORDER BY valid_from, valid_to, supplier_name"
    )
    row_number = F.expr(f"row_number() OVER ({window_spec})")
    numbered = ownership.filter_valid_rules(rules).withColumn("place", row_number)
    rule_pairs = numbered.alias("a").join(numbered.alias("b"), "reported_name")
    return rule_pairs.filter(
        "a.place < b.place AND b.valid_from < a.valid_to"
    ).selectExpr(
        "reported_name AS reported_parent_name",
        "a.supplier_name AS first_supplier",
        "b.supplier_name AS second_supplier",
        "b.valid_from AS overlap_from",
        "least(a.valid_to, b.valid_to) AS overlap_to",
    )


def with_overlap_spend(overlaps: DataFrame, staged: DataFrame) -> DataFrame:
    """Add the transaction count and net obligation within each overlap's date range."""
    overlap_keys = ["reported_parent_name", "overlap_from", "overlap_to"]
    affected_names = KeySet.of(
        overlaps, F.expr("reported_parent_name AS reported_name")
    )
    daily_totals = (
        affected_names.pick(staged)
        .groupBy("reported_name", "action_date")
        .agg(
            F.expr("count(*) AS actions"), money.total("obligation_amount").alias("net")
        )
    )
    join_condition = """
        reported_name = reported_parent_name
        AND overlap_from <= action_date AND action_date < overlap_to"""
    overlap_totals = (
        daily_totals.join(
            overlaps.select(*overlap_keys).distinct(), F.expr(join_condition)
        )
        .groupBy(*overlap_keys)
        .agg(F.expr("sum(actions) AS actions"), money.total("net").alias("net"))
    )
    return overlaps.join(overlap_totals, overlap_keys, "left").select(
        *overlaps.columns,
        F.expr("coalesce(actions, 0) AS transactions"),
        money.zero_if_null("net").alias("net_obligation"),
    )


def find_unnamed_groups(
    metrics: DataFrame, group_names: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return category groups that reach material spend but would be shown as unclassified."""
    material_months = select_category_level(metrics, "psc_group").filter(
        F.col("t12m_obligation") >= thresholds.material_obligation
    )
    with_names = with_category_name(material_months, group_names)
    return (
        with_names.filter(F.col("category_name") == categories.UNCLASSIFIED)
        .groupBy("psc_group")
        .agg(
            F.expr("count(*) AS material_months"),
            F.expr("min(month_start) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("max(t12m_obligation) AS peak_t12m_obligation"),
        )
    )
