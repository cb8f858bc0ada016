"""Partition vectors into cells, forming the top level of a cover tree too large for one task.

Vectors that may match share a *space*. In a large space, some vectors are sampled as *centers* and
each vector is assigned to the Voronoi *cell* of its nearest center. It also *probes* other cells
that could contain a near-duplicate: those whose covering ball and whose boundary with its own cell
are both within the distance threshold. Members within half the threshold of their center form the
cell's *core*, and all match each other.

The choice of centers affects only performance. With any centers, or none, every near-duplicate
pair shares a cell.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import lengths_to_offsets, run_starts
from spendwright.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    cosine_to_distance,
    select_separated_points,
)
from spendwright.llm.frames import Batches, Columns, map_batches, materialize
from spendwright.operators.joins import broadcast_if_small

ArraysBySpace = dict[int, np.ndarray]

_COSINES_PER_BATCH = 1 << 20
# Upper bound on the floating-point difference between two computations of the same cosine.
_ROUNDING_TOLERANCE = 1e-10


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension as float64, rescaling first to avoid overflow."""
    points = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _sample_centers(
    nodes: DataFrame,
    spaces: DataFrame,
    max_distance: float,
    cell_rows: int,
    center_bytes: int,
) -> ArraysBySpace:
    """Sample about one in ``cell_rows`` vectors per large space, up to ``center_bytes`` in total.

    No two centers are within ``max_distance``, so a dense near-duplicate cluster stays in one cell.
    """
    is_large = F.col("rows") > 2 * cell_rows
    total_bytes, max_dim = (
        spaces.filter(is_large).selectExpr("8 * sum(rows * size)", "max(size)").first()
    )
    if not total_bytes:
        return {}
    sample_modulus = max(cell_rows, 2 * total_bytes // center_bytes)
    sample = nodes.filter(is_large).filter(
        f"pmod(xxhash64(node), {sample_modulus}) = 0"
    )
    sample = (
        sample.select("space", "vector").limit(center_bytes // (8 * max_dim)).toArrow()
    )
    sample = sample.sort_by("space")
    starts = run_starts(sample["space"].to_numpy())
    centers = {}
    for start, count in zip(starts, np.diff(starts, append=len(sample))):
        points = normalize_vectors(sample["vector"].slice(start, count))
        centers[sample["space"][start].as_py()] = select_separated_points(
            points, max_distance
        )
    return centers


def _iter_center_similarities(
    batch: pa.RecordBatch, centers: ArraysBySpace
) -> Iterator[tuple]:
    """Yield (space, row indices, cosines to centers) in chunks, for each space that has centers."""
    spaces = batch["space"].to_numpy()
    for space in centers.keys() & set(spaces.tolist()):
        rows = np.flatnonzero(spaces == space)
        chunk_size = _COSINES_PER_BATCH // len(centers[space]) + 1
        for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            yield space, chunk, normalize_vectors(
                batch["vector"].take(chunk)
            ) @ centers[space].T


def _compute_covering_radii(nodes: DataFrame, centers: Broadcast) -> ArraysBySpace:
    """Return each center's distance to its farthest member. Tied vectors count in both cells."""

    def compute_partition_radii(batches: Batches) -> Iterator[Columns]:
        min_cosines: ArraysBySpace = {}
        for batch in batches:
            for space, _, cosines in _iter_center_similarities(batch, centers.value):
                is_nearest = (
                    cosines >= cosines.max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
                )
                chunk_min = cosines.min(axis=0, where=is_nearest, initial=1)
                min_cosines[space] = np.minimum(min_cosines.get(space, 1), chunk_min)
        for space, cosines in min_cosines.items():
            cells = np.flatnonzero(cosines < 1)
            yield {
                "space": [space] * len(cells),
                "cell": cells,
                "radius": cosine_to_distance(cosines[cells]),
            }

    radii = {space: np.zeros(len(points)) for space, points in centers.value.items()}
    if radii:
        partial_radii = map_batches(
            nodes, compute_partition_radii, "space long, cell long, radius double"
        )
        for space, cell, radius in (
            partial_radii.groupBy("space", "cell").max("radius").collect()
        ):
            radii[space][cell] = radius
    return radii


def _compute_probe_mask(
    cosines: np.ndarray, centers: np.ndarray, radii: np.ndarray, max_distance: float
) -> np.ndarray:
    """Return a mask of the cells each vector probes. Each cell pair is probed in one direction."""
    nearest_cell = cosines.argmax(axis=1)
    cells = np.arange(len(centers))
    # The cosine margin between two centers, divided by their separation, is the boundary distance.
    margin = cosines.max(axis=1, keepdims=True) - cosines
    near_boundary = (
        margin
        <= max_distance * cosine_to_distance(centers[nearest_cell] @ centers.T)
        + DISTANCE_TOLERANCE
    )
    near_ball = cosine_to_distance(cosines) <= radii + max_distance + DISTANCE_TOLERANCE
    index_diff = cells - nearest_cell[:, None]
    return (
        near_boundary
        & near_ball
        & np.where(index_diff & 1, index_diff > 0, index_diff < 0)
    )


def assign_cells(
    nodes: DataFrame, min_cosine: float, cell_rows: int, center_bytes: int
) -> DataFrame:
    """Assign materialized distinct vectors (``node``, ``copies``, ``vector``, ``label``) to cells.

    Replaces ``label`` with ``space`` (one per label and dimension), and adds ``cells`` (the
    vector's own cell followed by those it probes) and the ``is_core`` flag.
    """
    sc = nodes.sparkSession.sparkContext
    max_distance = float(cosine_to_distance(min_cosine))
    nodes = nodes.withColumn("size", F.size("vector"))
    aggregates = F.min("node").alias("space"), F.count("*").alias("rows")
    spaces = materialize(
        nodes.groupBy("label", "size").agg(*aggregates), "vector-spaces"
    )
    nodes = nodes.join(broadcast_if_small(spaces), ["label", "size"])
    centers = sc.broadcast(
        _sample_centers(nodes, spaces, max_distance, cell_rows, center_bytes)
    )
    radii = sc.broadcast(
        _compute_covering_radii(nodes.select("space", "vector"), centers)
    )

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        nearest_cell = np.zeros(len(batch), np.int64)
        is_core = np.zeros(len(batch), bool)
        probes = []
        for space, rows, cosines in _iter_center_similarities(batch, centers.value):
            nearest_cell[rows] = cosines.argmax(axis=1)
            is_core[rows] = (
                cosine_to_distance(cosines.max(axis=1))
                <= max_distance / 2 - DISTANCE_TOLERANCE
            )
            probe_mask = _compute_probe_mask(
                cosines, centers.value[space], radii.value[space], max_distance
            )
            probe_indices, cells = np.nonzero(probe_mask)
            probes.append([rows[probe_indices], cells])
        rows, cells = np.concatenate(
            [[np.arange(len(batch)), nearest_cell], *probes], axis=1
        )
        offsets = lengths_to_offsets(np.bincount(rows))
        cells = pa.LargeListArray.from_arrays(
            offsets, cells[np.argsort(rows, kind="stable")]
        )
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "cells": cells,
            "is_core": is_core,
        }

    nodes = nodes.select("space", "node", "copies", "vector")
    schema = ", ".join(
        [*map(" ".join, nodes.dtypes), "cells array<int>", "is_core boolean"]
    )
    return materialize(
        map_batches(nodes, lambda batches: map(assign_batch, batches), schema),
        "vector-cells",
    )
