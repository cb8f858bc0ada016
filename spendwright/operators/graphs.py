"""Connected components and root finding in O(log n) iterations, for a longest path of length n.

Each iteration runs a few joins and an aggregation, then writes the result to shared storage. This
truncates the query plan and limits recomputation after executor loss to part of one iteration.
Adjacency lists are never collected: a high-degree node's edges are aggregated map-side, and
adaptive query execution splits its skewed join partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.session import scratch_table


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one."""
    joined = df.join(labels.toDF("_old", "_new"), F.expr(f"{column} = _old"), "left")
    return joined.withColumn(column, F.expr(f"coalesce(_new, {column})")).drop(
        "_old", "_new"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    ``edges`` has two node columns. Nodes with only self-loops are omitted. Each iteration merges
    every node into its lowest-hash neighbor, itself included. The hash is salted per iteration,
    so the graph shrinks by a constant fraction regardless of topology. This is randomized
    contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    symmetric_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbor)"
    )
    active_edges = scratch_table(
        symmetric_edges.filter("node != neighbor").distinct(), "links"
    )
    label_maps: list[DataFrame] = []
    while not label_maps or not active_edges.isEmpty():
        hashed_node, hashed_neighbor = (
            f"struct(xxhash64('pass {len(label_maps)}', {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in ("node", "neighbor")
        )
        label = F.expr(f"least({hashed_node}, min({hashed_neighbor})).node AS label")
        label_map = scratch_table(active_edges.groupBy("node").agg(label), "labels")
        label_maps.append(label_map)
        contracted = _relabel_nodes(
            _relabel_nodes(active_edges, "node", label_map), "neighbor", label_map
        )
        active_edges = scratch_table(
            contracted.filter("node != neighbor").distinct(), "links"
        )

    # Later label maps are smaller, so compose them in reverse order, joining each table only once.
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), "label", labels)
    return labels


def _run_pointer_jumping(parents: DataFrame) -> DataFrame:
    """Double each node's jump distance until it reaches a root or a cycle is detected.

    ``smallest`` is the minimum node that a jump starts from or skips. If two consecutive jumps
    have the same minimum, the path has revisited that node, and it is the minimum of its cycle.
    """
    jumps = parents.selectExpr(
        "*",
        "parent AS root",
        "int(parent != node) AS depth",
        "node AS smallest",
        "parent = node AS settled",
        "false AS in_loop",
    )
    while True:
        next_jumps = jumps.selectExpr("node AS root", "struct(*) AS next")
        closes_cycle = "(NOT next.settled AND next.smallest = smallest)"
        doubled = jumps.filter("NOT settled").join(next_jumps, "root", "left")
        doubled = doubled.selectExpr(
            *parents.columns,
            f"if({closes_cycle}, smallest, coalesce(next.root, root)) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "least(smallest, next.smallest) AS smallest",
            f"coalesce(next.settled OR {closes_cycle}, true) AS settled",
            f"coalesce(next.in_loop OR {closes_cycle}, false) AS in_loop",
        )
        jumps = scratch_table(jumps.filter("settled").unionByName(doubled), "jumps")
        if jumps.filter("NOT settled").isEmpty():
            return jumps.drop("smallest", "settled")


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``parent`` pointer, adding ``root``, ``depth`` and ``in_loop``.

    A root is its own parent or has no row. A path that enters a cycle ends at the cycle's smallest
    node. The input is read several times, so it should be stored or materialized.
    """
    resolved = _run_pointer_jumping(parents)
    cyclic = resolved.filter("in_loop")
    if cyclic.isEmpty():
        return resolved
    # Pointer jumping overcounts depth in cycles, so break each cycle at its root and recompute.
    acyclic = cyclic.selectExpr("node", "if(node = root, node, parent) AS parent")
    corrected = cyclic.drop("depth").join(
        _run_pointer_jumping(acyclic).select("node", "depth"), "node"
    )
    return resolved.filter("NOT in_loop").unionByName(corrected)
