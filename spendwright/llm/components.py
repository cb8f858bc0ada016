"""Cluster near-duplicates by finding the connected components of a graph of integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import merge_components, hash64
from spendwright.llm.frames import Batches, Columns, map_batches, materialize
from spendwright.llm.salting import salted_join

EDGES_PER_TASK = 1_000_000


def _contract_local_components(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` to the root (``hub``) of its component within each partition.

    The root is the node with the lowest rank (``draw``). A node's rank is its hash under ``seed``,
    or its id if ``seed`` is None.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        if batches := list(batches):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(batches)]
            )
            endpoint_ranks = (
                endpoints if seed is None else hash64(endpoints, seed).view(np.int64)
            )
            ranks, first_indices, inverse = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            roots = merge_components(np.arange(len(ranks)), *inverse.reshape(2, -1))
            yield {
                "node": endpoints[first_indices],
                "hub": endpoints[first_indices][roots],
                "draw": ranks[roots],
            }

    return map_batches(edges_df, contract_partition, "node long, hub long, draw long")


def _relabel_nodes(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots_df.toDF("old", "new"), F.col(column) == F.col("old"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).drop("old", "new")


def _propagate_roots(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each root in the materialized ``members_df`` with its own root from ``roots_df``.

    The join is salted because a root can have arbitrarily many members.
    """
    joined_df = salted_join(
        members_df, roots_df.toDF("hub", "new"), ["hub"], "node", "left"
    )
    return joined_df.select("node", F.coalesce("new", "hub").alias("hub"))


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its smallest reachable id, ``component_id``.

    In each iteration, every task contracts about ``links_per_task`` edges with union-find, and
    every node merges into the lowest-ranked root that any task assigned it. Ranks are rehashed on
    each iteration, so the graph shrinks by a constant fraction regardless of its topology, until
    it fits in one task. Edges are partitioned by both endpoints to avoid skew from high-degree
    nodes.
    """
    edges_df = materialize(edges_df.toDF("node", "hub"), "links")
    root_mappings: list[DataFrame] = []
    while (num_tasks := -(-edges_df.count() // links_per_task)) > 1:
        stars_df = materialize(
            _contract_local_components(
                edges_df.repartition(num_tasks, "node", "hub"), len(root_mappings)
            ),
            "stars",
        )
        roots_df = materialize(
            stars_df.groupBy("node").agg(F.min_by("hub", "draw").alias("hub")), "hubs"
        )
        relabeled_df = _relabel_nodes(
            _relabel_nodes(stars_df.drop("draw"), "node", roots_df), "hub", roots_df
        )
        edges_df = materialize(relabeled_df.filter("node != hub").distinct(), "links")
        root_mappings.append(roots_df)

    roots_df = materialize(
        _contract_local_components(edges_df.repartition(1), None).drop("draw"), "hubs"
    )
    if root_mappings:
        for mapping_df in reversed(root_mappings):
            roots_df = _propagate_roots(mapping_df, roots_df)
        roots_df = materialize(roots_df, "hubs")
        roots_df = _propagate_roots(
            roots_df, materialize(roots_df.groupBy("hub").agg(F.min("node")), "least")
        )
    return roots_df.toDF("node", "component_id")
