"""Cluster supplier names that are linked, directly or transitively, by shared entity IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.operators import graphs
from spendwright.operators.joins import with_group_totals
from spendwright.session import materialize, scratch_table


def build_identity_clusters(staged: DataFrame) -> DataFrame:
    """Return each supplier name with its cluster's alphabetically first name, size and spend.

    Each ID is represented by the alphabetically first name that uses it, and its other names link
    to that one. This gives a much smaller name-only graph in which most nodes are isolated.
    """
    grouped = staged.groupBy("supplier_name", "parent_uei", "recipient_uei")
    unpivot_ids = (
        "stack(2, parent_uei, net_obligation, recipient_uei, NULL) AS (uei, net)"
    )
    supplier_ids = scratch_table(
        grouped.agg(money.net_obligation())
        .selectExpr("supplier_name", unpivot_ids)
        .filter("uei IS NOT NULL")
        .groupBy("supplier_name", "uei")
        .agg(money.total("net").alias("net")),
        "ids",
    )
    edges = with_group_totals(
        supplier_ids, ["uei"], F.expr("min(supplier_name) AS keeper")
    )
    components = graphs.find_connected_components(
        edges.select("supplier_name", "keeper")
    )
    labeled_names = materialize(
        edges.groupBy("supplier_name")
        .agg(
            F.expr("count_if(supplier_name = keeper) AS ueis"),
            money.total("net").alias("net"),
        )
        .join(components, F.expr("supplier_name = node"), "left")
        .selectExpr(
            "supplier_name", "coalesce(label, supplier_name) AS label", "ueis", "net"
        )
    )
    clustered = with_group_totals(
        labeled_names,
        ["label"],
        F.expr("min(supplier_name) AS cluster_name"),
        F.expr("count(*) AS cluster_suppliers"),
        F.expr("sum(ueis) AS cluster_ueis"),
        money.total("net").alias("cluster_obligation"),
    )
    return clustered.drop("label", "ueis", "net")
