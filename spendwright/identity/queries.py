"""Supplier identity query entry points. ``location`` is a store or a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spendwright.identity import chains, clusters, names, parents, proposals
from spendwright.warehouse import Warehouse


def recipient_parent_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the effective-dated history of each contractor's reported parent."""
    return parents.build_parent_history(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def recipient_ultimate_parent(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each contractor's ultimate parent by traversing the reported parent hierarchy."""
    return parents.resolve_ultimate_parents(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def supplier_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster supplier names by shared IDs to find companies split across multiple names."""
    return clusters.build_identity_clusters(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def ownership_chain_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate spend by final owner as of the action date, resolving ownership transitively."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    return chains.aggregate_spend_by_final_owner(staged, warehouse["ownership_spans"])


def similar_supplier_names(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of supplier names that are likely spelling variants of the same company."""
    return names.find_similar_suppliers(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def propose_ownership_rules(spark: SparkSession, location: str) -> DataFrame:
    """Propose effective-dated ownership rules, each with its evidence type and affected spend."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    return proposals.propose_rules(staged, warehouse["supplier_ownership"])


def award_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Find actions where an award changed supplier, flagging whether the contractor is the same."""
    warehouse = Warehouse.open(spark, location).staging_once(
        also=parents.TRANSFER_COLUMNS
    )
    return parents.award_transfers(warehouse["stage_transactions"])
