"""Best-fit packing of tokenized documents into fixed-capacity training sequences.

Pieces of equal length are interchangeable, so one global plan is computed from the length
histogram, whose size depends only on the capacity. Each piece is then joined to the plan by its
rank among pieces of the same length. Partition boundaries do not reduce packing efficiency.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwright.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from spendwright.llm.frames import Columns, prepare_corpus, map_texts, materialize
from spendwright.llm.text import MEGABYTE, to_binary_array
from spendwright.llm.tokens import Vocabulary

CAPACITY = 4096
PIECES_PER_GROUP = 256
_MAX_GROUPS_PER_LENGTH = 100_000


class Placement(NamedTuple):
    """Maps ``pieces`` of equal ``length``, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


class _Planner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._open: list[_SequenceRun] = []
        self._sequences = 0
        self.placements: list[Placement] = []

    def _new_run(self, size: int) -> _SequenceRun:
        self._sequences += size
        return _SequenceRun(self._capacity, self._sequences - size, size)

    def _fill(
        self, run: _SequenceRun, length: int, per_sequence: int = 1
    ) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        n_pieces = run.size * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, n_pieces, run.first, per_sequence, offset)
        )
        self._left[length] -= n_pieces
        return run._replace(gap=run.gap - length * per_sequence)

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest piece that still fits."""
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self._left[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            run = self._new_run(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._fill(run, length)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._open, run)

    def best_fit(self, length: int) -> None:
        """Assign each piece of this length to the fullest sequence it fits in, or to a new one."""
        while remaining := self._left[length]:
            best_idx = bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                run = self._open.pop(best_idx)
            else:
                run = self._new_run(max(1, remaining // (self._capacity // length)))
            per_sequence = min(remaining, run.gap // length)
            n_used = min(run.size, remaining // per_sequence)
            insort(
                self._open, self._fill(run._replace(size=n_used), length, per_sequence)
            )
            if n_used < run.size:
                insort(
                    self._open,
                    _SequenceRun(run.gap, run.first + n_used, run.size - n_used),
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths. Sequence ids start at 0.

    At most two pieces longer than a third of the capacity fit in a sequence, so those are paired
    greedily. The rest are packed by best-fit decreasing. Each length adds a constant number of
    runs, and filling a run at least halves its gap, so the plan has O(capacity log capacity)
    entries.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    planner = _Planner(histogram, capacity)
    planner.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.placements


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents, splitting those over ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the
    end token.
    """
    encode = vocabulary.encoder(docs.sparkSession)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encode(batch["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_idx = offsets_to_segment_ids(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(token_ids))
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_array(token_ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(prepare_corpus(docs), tokenize_batch, schema, 4 * MEGABYTE)


def _rank_pieces(
    pieces: DataFrame, histogram: Mapping[int, int], group_size: int
) -> DataFrame:
    """Rank pieces from 0 within each length. Frequent lengths are salted to avoid skew."""
    group_counts = [
        (length, min(-(-count // group_size), _MAX_GROUPS_PER_LENGTH))
        for length, count in histogram.items()
    ]
    salted = pieces.join(
        _build_lookup_table(pieces, group_counts, ("length", "groups")), "length"
    )
    salted = salted.withColumn(
        "salt", F.expr("pmod(xxhash64(row.doc_id, row.piece), groups)")
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    rank_offsets = salted.groupBy("length", "salt").count().withColumn("before", offset)
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(group_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "row", "length", rank.alias("rank")
    )


def _build_lookup_table(
    df: DataFrame, rows: list[tuple], col_names: tuple[str, ...]
) -> DataFrame:
    """Build an integer table to broadcast. Its size is bounded by the capacity, not the data."""
    columns = np.array(rows, np.int64).reshape(-1, len(col_names)).T
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(list(columns), col_names))
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack pieces contiguously, assigning each a 0-based ``sequence_id`` and an ``offset``.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered by their
    ids and a hash of those ids, so the result is independent of partitioning. Empty input returns
    an empty DataFrame.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = _build_lookup_table(
        pieces, plan_sequences(histogram, capacity), Placement._fields
    )
    ranked = _rank_pieces(
        pieces.selectExpr("struct(*) AS row", "length"), histogram, pieces_per_group
    )
    assigned = ranked.join(plan, "length").filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (front, ids) -> concat(front, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
