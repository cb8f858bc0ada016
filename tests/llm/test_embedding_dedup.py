"""Test cover trees and embedding clustering against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from spendwright.llm import queries
from spendwright.llm.cover_tree import CoverTree, find_similar_pairs
from spendwright.llm.embedding_dedup import CENTER_BYTES, cluster_embeddings
from spendwright.llm.vector_cells import assign_cells
from tests.builders import make_df
from tests.llm.corpora import (
    index_by_id,
    reference_connected_components,
    read_sample_table,
)


def make_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate clustered unit vectors, with some duplicates and many cosine similarities near 0.98."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count // 12, dim))[rng.integers(count // 12, size=count)]
    points += rng.normal(size=points.shape) * rng.choice(
        [0, 1e-9, 0.1, 0.2, 1], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def reference_groups(rows: list[tuple]) -> dict[int, tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels == labels[:, None]
    )
    edges = [
        (src, dst) for src, dst in ids[np.argwhere(is_similar)].tolist() if src != dst
    ]
    degrees = Counter(src for src, _ in edges)
    components = reference_connected_components(ids.tolist(), edges)
    return {
        vec_id: (degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    }


@pytest.mark.parametrize("size", [1, 2, 3, 64])
@pytest.mark.parametrize("min_cosine", [0.5, 0.98])
def test_traversal_finds_each_similar_pair_once(size, min_cosine):
    left, right = np.split(make_clustered_vectors(size, 700, size), [300])
    batches = find_similar_pairs(
        CoverTree.of(left), CoverTree.of(right), min_cosine, nodes_at_once=7
    )
    actual = sorted(
        pair for batch in batches for pair in np.stack(batch, axis=1).tolist()
    )
    assert actual == np.argwhere(left @ right.T >= min_cosine).tolist()


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree = CoverTree.of(make_clustered_vectors(1, 500, 3))
    assert sorted(tree.centers[tree.fanout == 0]) == list(range(500))
    for node in np.flatnonzero(tree.radii > 1e-5):
        children = tree.below(np.array([node]))
        assert len(children) > 1 and tree.centers[children[0]] == tree.centers[node]
        assert (
            tree.radii[children].max()
            <= 2 ** np.ceil(np.log2(tree.radii[node])) / 2 + 1e-9
        )


@pytest.mark.parametrize(
    ("size", "cell_rows", "center_bytes"),
    [(3, 8, CENTER_BYTES), (3, 5, 300), (32, 2048, CENTER_BYTES)],
)
def test_clustering_handles_edge_cases_for_any_cell_size(
    spark, size, cell_rows, center_bytes
):
    points = make_clustered_vectors(size, 600, size)
    points[:200] = points[0]
    rows = [
        (i - 5, (point * (1 + i % 3)).tolist(), i % 2) for i, point in enumerate(points)
    ]
    first_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * size,
        *([invalid, *first_vector[1:]] for invalid in (None, np.nan, -np.inf)),
    ]
    singletons = (
        [(vector, 0) for vector in invalid_vectors] * 2
        + [(first_vector, None)] * 2
        + [([*first_vector, 0.0], 0)]
    )
    singleton_rows = [(1000 + i, *singleton) for i, singleton in enumerate(singletons)]
    extreme_rows = [(2000, [1e300] * size, 7), (2001, [1e-300] * size, 7)]
    embeddings = [
        *rows,
        *singleton_rows,
        *extreme_rows,
        rows[9],
        (None, first_vector, 0),
    ]
    embeddings = make_df(
        spark, "vec_id long, embedding array<double>, label int", embeddings
    )
    embeddings = embeddings.selectExpr("*", "1 AS node", "2 AS vector")
    result_df = cluster_embeddings(embeddings, 0.98, cell_rows, center_bytes)
    expected = reference_groups(rows) | {
        row[0]: (0, row[0], True) for row in singleton_rows
    }
    expected |= {2000: (1, 2000, True), 2001: (1, 2000, False)}
    assert index_by_id(result_df, "n_links", "component_id", "kept") == expected


def test_cells_colocate_similar_pairs_once_with_low_replication_and_one_dense_core(
    spark,
):
    points = make_clustered_vectors(7, 3000, 16)
    points[:1000] = points[0] + np.random.default_rng(7).normal(size=(1000, 16)) / 1000
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(i, 1, point.tolist(), 0) for i, point in enumerate(points)]
    nodes_df = make_df(
        spark, "node long, copies long, vector array<double>, label int", rows
    )
    assignments = (
        assign_cells(nodes_df, 0.98, 20, CENTER_BYTES).toPandas().sort_values("node")
    )

    primary_cells = np.array([cells[0] for cells in assignments.cells])
    replicas = np.zeros((len(points), primary_cells.max() + 1), int)
    for i, cells in enumerate(assignments.cells):
        replicas[i, cells[1:]] = 1
    left, right = np.nonzero(
        (points @ points.T >= 0.98) & (primary_cells != primary_cells[:, None])
    )
    assert (
        len(left)
        and (
            replicas[left, primary_cells[right]] + replicas[right, primary_cells[left]]
            == 1
        ).all()
    )
    assert replicas.mean() < 0.1
    assert len(set(primary_cells[:1000])) == 1 and assignments.is_core.iloc[:1000].all()


def test_clusters_match_reference_on_sample_data(spark, large_data):
    embeddings = read_sample_table(large_data, "embeddings")
    rows = [(row["vec_id"], row["embedding"], row["label"]) for row in embeddings]
    result_df = queries.embedding_near_copies(spark, large_data)
    assert index_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == reference_groups(rows)
