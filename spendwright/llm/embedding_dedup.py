"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are deduplicated before the search. Spark partitions each label's vectors into
cells that form the top level of its tree, and routes a vector only to the cells that cannot be
pruned (see ``vector_cells``). Each task traverses the tree of a cell's members against the trees of
its *probes*: vectors routed from other cells (visitors) and members outside the core. Edges within
a core are counted without comparisons, and tasks return edge counts and a spanning forest, so the
pairs of a dense cluster are never all materialized.

Pruning depends on how clustered the data is. With uniformly distributed high-dimensional
directions, each vector is near many cell boundaries and the work is superlinear in a label's size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import merge_components
from spendwright.llm.components import find_connected_components
from spendwright.llm.cover_tree import CoverTree, find_similar_pairs
from spendwright.llm.frames import Columns, map_groups, deduplicate_by_key, materialize
from spendwright.llm.salting import salted_join
from spendwright.llm.text import MEGABYTE
from spendwright.llm.vector_cells import assign_cells, normalize_vectors
from spendwright.operators.joins import broadcast_if_small

MIN_COSINE = 0.98
CELL_ROWS = 2048
CENTER_BYTES = 32 * MEGABYTE
_CELL_KEYS = ["space", "cell"]


def _split_cells_into_tiles(assignments: DataFrame, cell_rows: int) -> DataFrame:
    """Route members and probes to each cell, splitting oversized cells into tiles.

    Every (member, probe) pair of a cell appears in exactly one tile.
    """
    vector_cols = "node", "copies", "vector"
    routed = assignments.selectExpr(
        "*", "posexplode(cells) AS (visit, cell)"
    ).selectExpr(
        *_CELL_KEYS,
        *vector_cols,
        "visit > 0 AS is_visitor",
        "is_core AND visit = 0 AS is_core",
    )
    grid_sizes = routed.groupBy(*_CELL_KEYS).agg(
        F.expr(f"ceil(count_if(NOT is_visitor) / {2 * cell_rows}) AS height"),
        F.expr(f"ceil(count_if(NOT is_core) / {8 * cell_rows}) AS width"),
    )
    oversized_cells = materialize(
        grid_sizes.filter("height > 1 OR width > 1"), "crowded-cells"
    )
    grid = routed.join(broadcast_if_small(oversized_cells), _CELL_KEYS, "left")
    grid = grid.withColumns(
        {dim: F.expr(f"greatest({dim}, 1)") for dim in ("height", "width")}
    )
    grid = grid.selectExpr(
        "*", "pmod(hash(node), height) AS y", "pmod(hash(node), width) AS x"
    )
    member_tiles = "if(is_visitor, array(), sequence(y * width, (y + 1) * width - 1))"
    probe_tiles = "if(is_core, array(), sequence(x, height * width - 1, width))"
    return grid.selectExpr(
        "*", f"explode(array_union({member_tiles}, {probe_tiles})) AS tile"
    ).selectExpr(
        *routed.columns,
        "tile",
        "NOT is_visitor AND tile DIV width = y AS is_member",
        "NOT is_core AND tile % width = x AS is_probe",
    )


def _find_tile_components(
    tile: pa.Table, min_cosine: float, max_tree_rows: int
) -> Columns:
    """Return the edge count and smallest reachable node for each non-isolated node in a tile."""
    tile = tile.sort_by("node")
    nodes, copies, is_core, is_visitor = (
        tile[name].to_numpy() for name in ("node", "copies", "is_core", "is_visitor")
    )
    members, probes = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_member", "is_probe")
    )
    degrees = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    if len(members) and len(probes):
        points = normalize_vectors(tile["vector"])
        member_tree = CoverTree.of(points[members])
        for chunk in np.array_split(probes, -(-len(probes) // max_tree_rows)):
            probe_tree = (
                member_tree
                if np.array_equal(chunk, members)
                else CoverTree.of(points[chunk])
            )
            for left, right in find_similar_pairs(member_tree, probe_tree, min_cosine):
                left, right = members[left], chunk[right]
                # Non-core members probe each other, so their pairs appear twice. Count them once.
                should_count = is_core[left] | is_visitor[right] | (left < right)
                left = left[should_count]
                right = right[should_count]
                np.add.at(degrees, left, copies[right])
                np.add.at(degrees, right, copies[left])
                labels = merge_components(labels, left, right)
    has_edges = degrees > 0
    return {
        "node": nodes[has_edges],
        "links": degrees[has_edges],
        "other": nodes[labels[has_edges]],
    }


def _summarize_core_edges(assignments: DataFrame) -> DataFrame:
    """Return each core node's edge count within its core, and the smallest node of that core."""
    members = assignments.filter("is_core").selectExpr(
        "space", "cells[0] AS cell", "node", "copies"
    )
    cores = members.groupBy(*_CELL_KEYS).agg(
        F.sum("copies").alias("size"), F.min("node").alias("other")
    )
    # There are no more cores than centers, which bounds the broadcast size.
    connected_members = members.join(F.broadcast(cores), _CELL_KEYS).filter(
        "size > copies"
    )
    return connected_members.selectExpr("node", "size - copies AS links", "other")


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    center_bytes: int = CENTER_BYTES,
) -> DataFrame:
    """Cluster vectors by linking same-label pairs with cosine similarity >= ``min_cosine``.

    Reads only ``vec_id``, ``embedding`` and ``label``. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the greatest row.

    Returns each vector's ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``
    (whether it represents its component). Similarity is computed in double precision, and identical
    vectors are always linked. A vector has no links if its label is null, or if it is null, empty,
    all zeros or contains a null or non-finite value. Vectors of different sizes are never linked.

    A task holds at most about ``10 * cell_rows`` vectors, and the centers are a sample of at most
    ``center_bytes``. Neither setting affects the result.
    """
    element_type = (
        "float"
        if dict(embeddings.dtypes).get("embedding") == "array<float>"
        else "double"
    )
    vector_expr = f"cast(embedding AS array<{element_type}>) AS vector"
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr, "label")
    vectors = deduplicate_by_key(vectors, "vec_id", ["vector", "label"])
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    nodes = valid_vectors.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-vectors")

    assignments = assign_cells(nodes, min_cosine, cell_rows, center_bytes)
    edges = map_groups(
        _split_cells_into_tiles(assignments, cell_rows),
        [*_CELL_KEYS, "tile"],
        lambda tile: _find_tile_components(tile, min_cosine, 2 * cell_rows),
        "node long, links long, other long",
    )
    edges = materialize(
        edges.unionByName(_summarize_core_edges(assignments)), "vector-links"
    )
    components = find_connected_components(
        edges.filter("node != other").select("node", "other")
    )
    node_stats = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )

    # Join node stats before expanding nodes to their duplicates, so node is never a hot join key.
    duplicated_nodes = nodes.filter("copies > 1").join(node_stats, "node", "left")
    duplicates = salted_join(
        valid_vectors, duplicated_nodes, ["label", "vector"], "vec_id"
    )
    own_stats = node_stats.toDF("vec_id", "own_links", "own_component")
    joined = (
        vectors.select("vec_id")
        .join(duplicates, "vec_id", "left")
        .join(own_stats, "vec_id", "left")
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(links, own_links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component_id, own_component, node, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id = component_id"))
