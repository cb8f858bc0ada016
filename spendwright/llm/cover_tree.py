"""Cover trees over one block of unit vectors (Beygelzimer, Kakade and Langford, 2006)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendwright.llm.arrays import concat_ranges

# Distances come from dot products and are accurate to about 1e-8. Bounds are relaxed by this much.
DISTANCE_TOLERANCE = 1e-6
_CENTERS_PER_BATCH = 128


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert the cosine similarity of unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_greedy_cover(points: np.ndarray, members: np.ndarray, radius: float):
    """Greedily partition ``members`` into balls of at most ``radius``.

    Yields each ball's members, center first, and its actual radius. The first member becomes the
    first center, so each level's centers include those of the levels above.
    """
    member_points = points[members]
    min_cosine = 1 - radius**2 / 2
    while len(members):
        cosines = member_points[:_CENTERS_PER_BATCH] @ member_points.T
        uncovered = np.ones(len(members), bool)
        np.fill_diagonal(cosines, 1)
        within_radius = cosines >= min_cosine
        for center, is_singleton in enumerate(
            np.count_nonzero(within_radius, axis=1) == 1
        ):
            if uncovered[center]:
                ball = (
                    [center]
                    if is_singleton
                    else np.flatnonzero(within_radius[center] & uncovered)
                )
                uncovered[ball] = False
                yield members[ball], (
                    0.0
                    if is_singleton
                    else cosine_to_distance(cosines[center, ball].min())
                )
        member_points = member_points[uncovered]
        members = members[uncovered]


def select_separated_points(points: np.ndarray, radius: float) -> np.ndarray:
    """Select points more than ``radius`` apart that cover all other points within that radius."""
    return points[
        [
            ball[0]
            for ball, _ in _build_greedy_cover(points, np.arange(len(points)), radius)
        ]
    ]


@dataclass(frozen=True)
class CoverTree:
    """A tree of nested balls whose radii halve at each level. Node 0 is the root.

    All points under node ``n`` lie within ``radii[n]`` of point ``centers[n]``. Its children are
    the ``fanout[n]`` nodes starting at ``first_child[n]``. Each point maps to exactly one leaf.
    """

    points: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    fanout: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """Build the tree top-down, skipping levels at which a ball would not split."""
        balls = [
            (
                np.arange(len(points)),
                float(cosine_to_distance((points @ points[0]).min())),
            )
        ]
        first_child, fanout = [], []
        for members, radius in balls:
            first_child.append(len(balls))
            if len(members) > 1 and radius < DISTANCE_TOLERANCE:
                balls.extend((member, 0.0) for member in members[:, None])
            elif len(members) > 1:
                level = np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) - 1
                balls.extend(_build_greedy_cover(points, members, 2.0**level))
            fanout.append(len(balls) - first_child[-1])
        centers, radii = zip(*((members[0], radius) for members, radius in balls))
        return cls(points, *map(np.array, (centers, radii, first_child, fanout)))

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``. Leaf nodes are returned unchanged."""
        fanout = self.fanout[nodes]
        return np.append(
            nodes[fanout == 0], concat_ranges(self.first_child[nodes], fanout)
        )


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float, nodes_at_once: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, each left-right point pair with similarity >= ``min_cosine`` exactly once.

    Uses a dual-tree traversal. A pair of nodes is pruned when the distance between their centers
    exceeds the sum of their covering radii and the maximum distance of a matching pair.
    """
    max_distance = cosine_to_distance(min_cosine) + DISTANCE_TOLERANCE
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > nodes_at_once:
            stack.append((left_nodes[nodes_at_once:], right_nodes))
            left_nodes = left_nodes[:nodes_at_once]
        cosines = (
            left.points[left.centers[left_nodes]]
            @ right.points[right.centers[right_nodes]].T
        )
        is_candidate = (
            2 - 2 * cosines
            <= (
                left.radii[left_nodes, None] + (right.radii[right_nodes] + max_distance)
            )
            ** 2
        )
        is_left_leaf = left.fanout[left_nodes] == 0
        is_right_leaf = right.fanout[right_nodes] == 0

        rows, columns = np.nonzero(
            (cosines >= min_cosine) & is_left_leaf[:, None] & is_right_leaf
        )
        if len(rows):
            yield left.centers[left_nodes[rows]], right.centers[right_nodes[columns]]
        for row in np.flatnonzero(~is_left_leaf & is_candidate.any(axis=1)):
            stack.append(
                (
                    left.below(left_nodes[[row]]),
                    right.below(right_nodes[is_candidate[row]]),
                )
            )
        is_candidate &= is_left_leaf[:, None]
        for column in np.flatnonzero(~is_right_leaf & is_candidate.any(axis=0)):
            stack.append(
                (
                    left_nodes[is_candidate[:, column]],
                    right.below(right_nodes[[column]]),
                )
            )
