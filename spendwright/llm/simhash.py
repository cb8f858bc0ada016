"""SimHash near-duplicate detection with multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within a small Hamming distance are within an even smaller distance on at least
one segment. Each fingerprint therefore probes a small Hamming ball around each of its segments,
and candidates are verified on all 64 bits. A segment's leading bits select a *cell*, which is the
shuffle key; flips of the remaining bits are probed locally in that cell's task.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import merge_components, lengths_to_offsets, concat_ranges
from spendwright.llm.components import find_connected_components
from spendwright.llm.frames import (
    Columns,
    prepare_corpus,
    map_groups,
    map_texts,
    materialize,
    exclude_documents,
)
from spendwright.llm.salting import salted_join
from spendwright.llm.text import WordBatch
from spendwright.operators.joins import broadcast_if_small, union_all

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 2048
_TARGET_CELL_ROWS = 256
_MAX_CELL_BITS = 20
_PAIRS_PER_BATCH = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's ``fingerprint`` by strict bitwise majority of XXH64 shingle hashes.

    A text shorter than one shingle is treated as a single shingle. A text with no words has
    fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"])
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.first[:-1], n_shingles)
        stops = np.minimum(
            starts + shingle_words, np.repeat(words.first[1:], n_shingles)
        )
        slices = map(
            slice, words.bounds[starts].tolist(), (words.bounds[stops] - 1).tolist()
        )
        shingles = map(words.data.tobytes().__getitem__, slices)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = [
            bits[a:b].sum(axis=0, dtype=np.uint32)
            for a, b in pairwise(lengths_to_offsets(n_shingles))
        ]
        majority = np.packbits(np.array(bit_counts) > n_shingles[:, None] // 2)
        return {"doc_id": batch["doc_id"], "fingerprint": majority.view("<i8")}

    return map_texts(
        prepare_corpus(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def _generate_flip_masks(n_bits: int, n_flips: int) -> list[int]:
    """Return all masks with exactly ``n_flips`` of the lowest ``n_bits`` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(n_bits), n_flips)
    ]


@dataclass(frozen=True)
class _Segment:
    """A fingerprint bit range, searched within Hamming distance ``radius``.

    It starts at bit ``shift``, with ``local_bits`` low bits followed by ``cell_bits`` high bits.
    """

    shift: int
    local_bits: int
    cell_bits: int
    radius: int


def _plan_segments(
    n_rows: int, max_distance: int, n_segments: int | None
) -> list[_Segment]:
    """Plan segments of about log2(n_rows) bits, with the smallest radii that give full recall."""
    n_segments = n_segments or (2 if n_rows > 1 << 26 else 3)
    segments = []
    for segment_idx, (low, high) in enumerate(
        pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ):
        cell_bits = min(
            (n_rows // _TARGET_CELL_ROWS).bit_length(), _MAX_CELL_BITS, high - low
        )
        radius = (max_distance - segment_idx) // n_segments
        segments.append(_Segment(low, high - low - cell_bits, cell_bits, radius))
    return [segment for segment in segments if segment.radius >= 0]


def _route_to_cells(nodes: DataFrame, segment_idx: int, segment: _Segment) -> DataFrame:
    """Route each fingerprint to its own cell and to higher-numbered cells within the radius."""
    masks_by_distance = (
        _generate_flip_masks(segment.cell_bits, n_flips)
        for n_flips in range(segment.radius + 1)
    )
    flip_masks = [mask for masks in masks_by_distance for mask in masks]
    home_cell = F.shiftrightunsigned("fingerprint", segment.shift + segment.local_bits)
    home_cell = home_cell.bitwiseAND((1 << segment.cell_bits) - 1)
    exploded = nodes.withColumn("mask", F.explode(F.lit(flip_masks))).withColumn(
        "home", home_cell
    )
    return exploded.filter("home ^ mask >= home").selectExpr(
        f"{segment_idx} AS segment",
        "home ^ mask AS cell",
        "bit_count(mask) AS flips",
        *nodes.columns,
    )


def _split_cells_into_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Assign rows to each cell's table and probe sides, splitting oversized cells into tiles.

    Every (probe row, table row) pair in a cell appears in exactly one tile.
    """
    block_counts = routed.groupBy("segment", "cell").agg(
        F.expr(f"ceil(count_if(flips = 0) / {tile_rows}) AS table_blocks"),
        F.expr(f"ceil(count(*) / {4 * tile_rows}) AS probe_blocks"),
    )
    oversized = materialize(
        block_counts.filter("table_blocks > 1 OR probe_blocks > 1"), "crowded-cells"
    )
    with_block_counts = routed.join(
        broadcast_if_small(oversized), ["segment", "cell"], "left"
    )
    is_probe_expr = "explode(if(flips = 0, array(false, true), array(true)))"
    tiled = with_block_counts.withColumn("is_probe", F.expr(is_probe_expr))
    for side, is_own_side in (("table", "NOT is_probe"), ("probe", "is_probe")):
        n_blocks = f"greatest({side}_blocks, 1)"
        hashed_block = f"array(pmod(xxhash64(node), {n_blocks}))"
        all_blocks = f"sequence(0, {n_blocks} - 1)"
        tiled = tiled.selectExpr(
            "*",
            f"explode(if({is_own_side}, {hashed_block}, {all_blocks})) AS {side}_block",
        )
    return tiled.drop("table_blocks", "probe_blocks")


def _find_tile_edges(
    tile: pa.Table, segments: list[_Segment], max_distance: int
) -> Columns:
    """Return a spanning forest of a tile's matching pairs, so edges never outnumber input rows."""
    segment = segments[tile["segment"][0].as_py()]
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    keys = fingerprints >> segment.shift & (1 << segment.local_bits) - 1
    is_probe = tile["is_probe"].to_numpy()
    cell_flips = tile["flips"].to_numpy()
    table_idx = np.flatnonzero(~is_probe)
    table_idx = table_idx[np.argsort(keys[table_idx])]
    table_keys = keys[table_idx]
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    for local_flips in range(segment.radius + 1):
        masks = np.array(
            _generate_flip_masks(segment.local_bits, local_flips), np.uint64
        )
        probe_idx = np.flatnonzero(
            is_probe & (cell_flips + local_flips <= segment.radius)
        )
        max_pairs = len(probe_idx) * max(len(table_idx), len(masks))
        for probe_batch in np.array_split(probe_idx, max_pairs // _PAIRS_PER_BATCH + 1):
            probe_keys = (keys[probe_batch, None] ^ masks).ravel()
            starts = np.searchsorted(table_keys, probe_keys)
            n_matches = np.searchsorted(table_keys, probe_keys, "right") - starts
            left = np.repeat(probe_batch, len(masks)).repeat(n_matches)
            right = table_idx[concat_ranges(starts, n_matches)]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            labels = merge_components(
                labels, node_idx[left[is_match]], node_idx[right[is_match]]
            )
    is_non_root = nodes[labels] != nodes
    return {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}


def cluster_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in each cluster.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search. ``n_segments`` and ``tile_rows`` tune
    performance and do not affect the result.
    """
    fingerprints = materialize(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct",
    )
    segments = _plan_segments(n_rows := nodes.count(), max_distance, n_segments)
    routed = union_all(
        _route_to_cells(nodes, i, segment) for i, segment in enumerate(segments)
    )
    edges = map_groups(
        _split_cells_into_tiles(routed, max(tile_rows, 4 * n_rows >> _MAX_CELL_BITS)),
        ["segment", "cell", "table_block", "probe_block"],
        lambda tile: _find_tile_edges(tile, segments, max_distance),
        "node long, other long",
    )
    clusters = nodes.join(find_connected_components(edges), "node", "left")
    clusters = clusters.selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    members = salted_join(fingerprints, clusters, ["fingerprint"], "doc_id")
    return members.select("doc_id", "fingerprint", "component_id")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum id in its cluster.

    Null, empty and blank texts all have fingerprint 0, so they belong to the same cluster.
    """
    return cluster_by_hamming_distance(
        compute_fingerprints(docs, shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all columns."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))
