"""Exact substring deduplication using longest previous factors, keeping the first occurrence.

A *window* is a ``min_length``-byte substring of a document. It is a duplicate if its longest
previous factor, computed from a suffix array, reaches that length. A corpus-wide suffix array does
not fit on one machine, so it is built in buckets, with identical windows in the same bucket:

1. Each window's *anchor* is its minimizer, the substring with the smallest hash. Adjacent windows
   with the same anchor form a *run*. A run whose anchor is unique in the corpus cannot contain a
   duplicate and is dropped.
2. The text of each remaining run is extracted as a *fragment*. Fragments are deduplicated map-side,
   keeping the earliest, so a passage costs the same regardless of how often it occurs.
3. Fragments are bucketed by the bytes shared by all their windows, initially the anchor. Runs in
   oversized buckets are split, which lengthens the shared substring, until the buckets fit.
4. Tasks sort the suffixes of complete buckets and emit the windows with no previous occurrence.
   All other windows in the runs from step 1 are duplicates.

Hashes only determine which suffixes are compared. Equality is always checked on the bytes.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwright.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    hash64,
    sliding_argmin,
)
from spendwright.llm.frames import (
    Batches,
    Columns,
    prepare_corpus,
    restore_column_order,
    map_batches,
    deduplicate_by_key,
    materialize,
)
from spendwright.llm.suffix_array import longest_previous_factors
from spendwright.llm.text import (
    MEGABYTE,
    flatten_texts,
    to_struct_lists,
    split_text_batches,
)
from spendwright.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    union_all,
)

MIN_LENGTH = 100
MAX_BUCKET_FRAGMENTS = 2000
_FRAGMENTS_PER_BATCH = 1000
_RUNS_PER_BATCH = 20_000
_REMEMBERED_ANCHORS = 1 << 20
# Number of possible anchor offsets within a window. A run is bit-packed into one integer: the start
# of its first window, the anchor offset in that window (one byte) and the window count (one byte).
_ANCHOR_DISTANCES = 64


def _unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs >> 16, runs >> 8 & 0xFF, runs & 0xFF


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    return lists.flatten(), offsets_to_segment_ids(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )


def _check_and_cache_anchors(anchors: np.ndarray, cache: np.ndarray) -> np.ndarray:
    """Flag anchors already seen in this batch or in ``cache``, and add all anchors to the cache.

    The cache is a fixed-size hash table; a collision evicts the existing entry.
    """
    distinct, first_idx = np.unique(anchors, return_index=True)
    slots = hash64(distinct) % len(cache)
    seen = np.ones(len(anchors), bool)
    seen[first_idx] = cache[slots] == distinct
    cache[slots] = distinct
    return seen


def _extract_anchored_runs(
    docs: DataFrame, min_length: int, n_anchor_offsets: int
) -> DataFrame:
    """Return each ``run`` with its ``anchor`` hash, or a synthetic key if flagged ``shared``."""

    def extract_runs(batch: pa.RecordBatch, caches: np.ndarray) -> Columns:
        data, offsets = flatten_texts(batch["text"])
        hashes = hash_ngrams(data, min_length - n_anchor_offsets + 1)
        anchors = sliding_argmin(hashes, n_anchor_offsets)
        starts = np.sort(
            np.concatenate([run_starts(anchors), offsets[offsets < len(anchors)]])
        )
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[doc_idx + 1] - min_length + 1
        )
        starts, stops, doc_idx = (
            values[stops > starts] for values in (starts, stops, doc_idx)
        )
        keys = hashes[anchors[starts]] | 1  # Never 0, which marks an empty cache slot.
        # The first two runs of an anchor keep its hash so they match each other and runs from other
        # tasks. Later runs are known to be shared, so they get synthetic keys to avoid skew.
        shared = _check_and_cache_anchors(keys, caches[0])
        doc_ids = batch["doc_id"].take(doc_idx)
        shared[shared] = _check_and_cache_anchors(keys[shared], caches[1])
        synthetic_keys = hash64(doc_ids.to_numpy()) + starts.view(np.uint64)
        return {
            "anchor": np.where(shared, synthetic_keys, keys).view(np.int64),
            "doc_id": doc_ids,
            "run": starts - offsets[doc_idx] << 16
            | anchors[starts] - starts << 8
            | stops - starts,
            "shared": shared,
        }

    def process_partition(batches: Batches) -> Iterator[Columns]:
        caches = np.zeros((2, _REMEMBERED_ANCHORS), np.uint64)
        return (
            extract_runs(batch, caches)
            for batch in split_text_batches(batches, MEGABYTE // 2)
        )

    return map_batches(
        docs, process_partition, "anchor long, doc_id long, run long, shared boolean"
    )


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` that share an anchor with another run."""
    is_shared = F.col("shared") | (F.count("*").over(Window.partitionBy("anchor")) > 1)
    candidates = runs.withColumn("shared", is_shared).filter("shared")
    return materialize(
        candidates.groupBy("doc_id").agg(F.collect_list("run").alias("runs")),
        "suspects",
    )


def _extract_fragments(
    docs: DataFrame, candidates: DataFrame, min_length: int
) -> DataFrame:
    """Extract each run's text in bounded batches, as periodic text has nearly one run per byte."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, MEGABYTE):
            (data, offsets), (runs, run_doc_idx) = flatten_texts(
                batch["text"]
            ), _flatten_lists(batch["runs"])
            data, runs = data.tobytes(), runs.to_numpy()
            for i in range(0, len(runs), _RUNS_PER_BATCH):
                doc_idx = run_doc_idx[i : i + _RUNS_PER_BATCH]
                start, anchor_offset, n_windows = _unpack_runs(
                    runs[i : i + _RUNS_PER_BATCH]
                )
                data_start = offsets[doc_idx] + start
                slices = map(
                    slice,
                    data_start.tolist(),
                    (data_start + n_windows + min_length - 1).tolist(),
                )
                doc_ids = batch["doc_id"].take(doc_idx)
                fragments = list(map(data.__getitem__, slices))
                yield {
                    "doc_id": doc_ids,
                    "start": start,
                    "lead": anchor_offset,
                    "bytes": fragments,
                }

    schema = "doc_id long, start int, lead int, bytes binary"
    return map_batches(docs.join(candidates, "doc_id"), process_partition, schema)


def _bucket_fragments(fragments: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split fragments into bands of ``width`` anchor offsets and deduplicate, keeping the earliest.

    ``bucket`` is a hash of the bytes shared by every window in the band. Identical windows have
    the same anchor offset, so they get the same band and bucket.
    """
    last_anchor_offset = f"lead - length(bytes) + {min_length}"
    bands = f"sequence(({last_anchor_offset}) DIV {width} * {width}, lead, {width})"
    banded = fragments.selectExpr("*", f"explode({bands}) AS band").selectExpr(
        "*",
        f"greatest(0, lead - band - {width - 1}) AS first",
        f"least(lead - band, length(bytes) - {min_length}) AS last",
    )
    shared_bytes = f"substring(bytes, int(lead - band + 1), {min_length - width + 1})"
    bucketed = banded.selectExpr(
        f"xxhash64(band, {shared_bytes}) AS bucket",
        "int(lead - first) AS lead",
        f"substring(bytes, int(first + 1), int(last - first + {min_length})) AS bytes",
        "struct(doc_id, int(start + first) AS start) AS place",
    )
    deduplicated = bucketed.groupBy("bucket", "lead", "bytes").agg(
        F.min("place").alias("place")
    )
    return materialize(
        deduplicated.select("bucket", "lead", "bytes", "place.*"), "fragments"
    )


def _build_bounded_buckets(
    fragments: DataFrame, min_length: int, width: int, max_size: int
) -> DataFrame:
    """Build buckets of at most ``max_size`` fragments. At width 1, a bucket is a single window."""
    finalized = []
    pending = _bucket_fragments(fragments, min_length, width)
    while width > 1:
        sizes = pending.groupBy("bucket").count()
        oversized = materialize(
            sizes.filter(F.col("count") > max_size).select("bucket"), "crowded-buckets"
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        width = -(-width // 8)
        finalized.append(pending.join(oversized, "bucket", "left_anti"))
        pending = _bucket_fragments(
            pending.join(oversized, "bucket", "left_semi"), min_length, width
        )
    return union_all([*finalized, pending]).drop("lead")


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _FRAGMENTS_PER_BATCH):
            rows = pa.concat_batches(
                [*buffered, batch.slice(start, _FRAGMENTS_PER_BATCH)]
            )
            if last_bucket_start := run_starts(rows["bucket"].to_numpy())[-1]:
                yield rows.slice(0, last_bucket_start)
            buffered = [rows.slice(last_bucket_start)]
    yield from buffered


def _find_first_occurrences(fragments: DataFrame, min_length: int) -> DataFrame:
    """Collect each document's start-offset ranges of first-occurrence windows as ``firsts``."""

    def search_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten_texts(batch["bytes"])
        suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
        first_positions = suffixes[
            longest_previous_factors(data, suffixes, min_length) < min_length
        ]
        fragment_idx = np.searchsorted(offsets, first_positions, "right") - 1
        range_starts = run_starts(
            first_positions + fragment_idx - np.arange(len(first_positions))
        )
        fragment_idx = fragment_idx[range_starts]
        start = (
            batch["start"].to_numpy()[fragment_idx]
            + first_positions[range_starts]
            - offsets[fragment_idx]
        )
        stop = start + np.diff(range_starts, append=len(first_positions))
        return {
            "doc_id": batch["doc_id"].take(fragment_idx),
            "start": start,
            "stop": stop,
        }

    first_ranges = map_batches(
        fragments.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: map(search_batch, _rebatch_by_bucket(batches)),
        "doc_id long, start long, stop long",
    )
    return first_ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("firsts")
    )


def _compute_duplicate_spans(batch: pa.RecordBatch, min_length: int) -> Columns:
    """Merge candidate windows that are not first occurrences into maximal byte spans."""
    (runs, run_doc_idx), (first_ranges, first_doc_idx) = _flatten_lists(
        batch["runs"]
    ), _flatten_lists(batch["firsts"])
    start, _, n_windows = _unpack_runs(runs.to_numpy())
    # Sweep line, with the document index in the high bits to keep documents disjoint. First
    # occurrences lie within runs, so every boundary toggles the state and equal boundaries cancel.
    bounds = [(run_doc_idx << 32) + start, (run_doc_idx << 32) + start + n_windows]
    bounds += [
        (first_doc_idx << 32) + endpoints.to_numpy()
        for endpoints in first_ranges.flatten()
    ]
    bounds, counts = np.unique(np.concatenate(bounds), return_counts=True)
    starts, stops = (bounds[counts % 2 == 1].reshape(-1, 2) + [0, min_length - 1]).T
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > stops[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
    spans = to_struct_lists(offsets, start=starts & 0xFFFFFFFF, stop=stops & 0xFFFFFFFF)
    return {"doc_id": batch["doc_id"], "spans": spans}


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that contain duplicate passages.

    A byte is a duplicate if it is covered by a ``min_length``-byte substring that also occurs in a
    document with a smaller id or earlier in the same document, including overlapping occurrences.
    Spans (``start``, ``stop`` in UTF-8 bytes) are maximal and ascending. Texts that are null, empty
    or shorter than ``min_length`` have none. ``max_bucket_fragments`` limits how much a task sorts
    at once and does not affect the result.
    """
    docs = prepare_corpus(docs)
    n_anchor_offsets = min(_ANCHOR_DISTANCES, 2 * min_length // 3 + 1)
    candidates = _find_candidate_runs(
        _extract_anchored_runs(docs, min_length, n_anchor_offsets)
    )
    fragments = _extract_fragments(docs, candidates, min_length)
    fragments = _build_bounded_buckets(
        fragments, min_length, n_anchor_offsets, max_bucket_fragments
    )
    spans = map_batches(
        candidates.join(
            _find_first_occurrences(fragments, min_length), "doc_id", "left"
        ),
        lambda batches: (
            _compute_duplicate_spans(batch, min_length) for batch in batches
        ),
        "doc_id long, spans array<struct<start: long, stop: long>>",
    )
    return materialize(spans.filter("size(spans) > 0"), "repeated-spans")


def _broadcast_if_small(spans: DataFrame) -> DataFrame:
    """Broadcast ``spans`` if the total span count is small, to avoid shuffling the texts again."""
    (n_spans,) = spans.selectExpr("coalesce(sum(size(spans)), 0)").first()
    return F.broadcast(spans) if n_spans <= MAX_BROADCAST_ROWS else spans


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, doc_spans in zip(texts.fill_null(b""), spans.to_pylist()):
        text = text.as_py()
        bounds = [
            0,
            *(bound for span in doc_spans or () for bound in span.values()),
            len(text),
        ]
        yield [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts, spans)], pa.binary()
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        [part.decode(errors="ignore") for part in parts]
        for parts in _iter_retained_parts(texts, spans)
    )
    return pa.array(list(map("".join, decoded)), pa.string())


def split_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each document's ``n_bytes``, duplicate ``spans`` and exact retained bytes (``kept``)."""
    duplicates = _broadcast_if_small(repeated_spans(docs, min_length))
    joined = prepare_corpus(docs).join(duplicates, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.expr("bigint(length(text)) AS n_bytes"),
        F.expr("coalesce(spans, array()) AS spans"),
        F.arrow_udf(_remove_spans_from_bytes, "binary")("text", "spans").alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping first occurrences and all other columns.

    Partial characters at span boundaries are also removed, so texts remain valid UTF-8. Fully
    duplicated documents are dropped. Documents without duplicates, including null and empty ones,
    are unchanged.
    """
    spans_col = f"spans_{uuid.uuid4().hex}"
    duplicates = _broadcast_if_small(
        repeated_spans(docs, min_length)
    ).withColumnRenamed("spans", spans_col)
    joined = deduplicate_by_key(docs).join(duplicates, "doc_id", "left")
    has_spans = F.col(spans_col).isNotNull()
    text = F.col("text").cast("string")
    cleaned_text = F.arrow_udf(_remove_spans_from_text, "string")(
        F.when(has_spans, text.cast("binary")), spans_col
    )
    is_full_duplicate = F.expr(
        f"{spans_col}[0].stop - {spans_col}[0].start"
    ) == F.octet_length(text)
    retained = joined.filter(~has_spans | ~is_full_duplicate)
    return restore_column_order(
        docs,
        retained.withColumn("text", F.when(has_spans, cleaned_text).otherwise(text)),
    )
