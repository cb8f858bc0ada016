"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Both sides keep the minimum k-gram hash of each window of words. Identical windows select the same
k-gram, so joining on these fingerprints finds every shared window. Each match is then extended in
both directions by comparing the actual words, which also rules out hash collisions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import (
    hash_ngrams,
    concat_ranges,
    run_starts,
    hash64,
    sliding_argmin,
)
from spendwright.llm.frames import (
    Columns,
    prepare_corpus,
    map_texts,
    materialize,
    exclude_documents,
)
from spendwright.llm.salting import salted_join
from spendwright.llm.text import (
    MEGABYTE,
    SPLIT_AT_PUNCTUATION,
    WordBatch,
    to_binary_array,
    to_struct_lists,
)

WINDOW_WORDS = 10
GRAM_WORDS = 5
BROADCAST_BYTES = 128 * MEGABYTE
_FINGERPRINT_SCHEMA = "struct<fingerprint: long, span: int, position: int, reach_back: int, at: int, reach: int>"


def _winnow(words: WordBatch, spans: Sequence[int], gram_words: int) -> pa.Array:
    """Compute each text's fingerprints for every window length in ``spans``.

    A fingerprint starts at word index ``position`` and byte offset ``at``. Every window that
    contains it lies between the byte offsets ``reach_back`` and ``reach``.
    """
    word_hashes, selected = words.hashes(), []
    for span in spans:
        gram_size = min(gram_words, span)
        hashes = hash64(hash_ngrams(word_hashes, gram_size), span)
        window_starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - span + 1, 0)
        )
        min_indices = sliding_argmin(hashes, span - gram_size + 1)[window_starts]
        min_indices = min_indices[run_starts(min_indices)]
        selected.append(
            [
                min_indices,
                hashes[min_indices].view(np.int64),
                np.full(len(min_indices), span),
            ]
        )
    selected = np.concatenate(selected, axis=1)
    word_index, fingerprint, span = selected[:, np.argsort(selected[0], kind="stable")]
    offsets = np.searchsorted(word_index, words.first)
    first_word, end_word = (
        np.repeat(bounds, np.diff(offsets))
        for bounds in (words.first[:-1], words.first[1:])
    )
    context_start = np.maximum(
        word_index - np.maximum(span - gram_words, 0), first_word
    )
    text_start = words.bounds[first_word]
    return to_struct_lists(
        offsets,
        fingerprint=fingerprint,
        span=span,
        position=word_index - first_word,
        reach_back=words.bounds[context_start] - text_start,
        at=words.bounds[word_index] - text_start,
        reach=words.bounds[np.minimum(word_index + span, end_word)] - text_start,
    )


def _compute_fingerprints(
    texts_df: DataFrame, id_col: str, spans: Sequence[int], gram_words: int
) -> DataFrame:
    """Return a row per fingerprint with its index (``number``) and context (``before``, ``onward``).

    A text without fingerprints produces one row of nulls. Every row includes the text's ``n_words``.
    """

    def winnow_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], SPLIT_AT_PUNCTUATION)
        return {
            id_col: batch[id_col],
            "n_words": words.counts,
            "words": to_binary_array(words.data, words.bounds[words.first]),
            "prints": _winnow(words, spans, gram_words),
        }

    schema = f"{id_col} {dict(texts_df.dtypes)[id_col]}, n_words long, words binary, prints array<{_FINGERPRINT_SCHEMA}>"
    fingerprints_df = map_texts(texts_df, winnow_batch, schema)
    fingerprints_df = fingerprints_df.selectExpr(
        id_col, "n_words", "words", "posexplode_outer(prints) AS (number, p)"
    )
    return fingerprints_df.selectExpr(
        id_col,
        "n_words",
        "number",
        "p.fingerprint",
        "p.span",
        "p.position",
        "string(substring(words, p.reach_back + 1, p.at - p.reach_back - 1)) AS before",
        "string(substring(words, p.at + 1, p.reach - p.at - 1)) AS onward",
    )


def _compute_benchmark_fingerprints(
    benchmark_df: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's distinct fingerprints and context, capping the window at the item's length."""
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "binary(string(text)) AS text"
    )
    fingerprints_df = _compute_fingerprints(
        items_df.dropna(), "item_id", range(1, window_words + 1), gram_words
    )
    filtered_df = fingerprints_df.filter(
        F.col("span") == F.least("n_words", F.lit(window_words))
    ).selectExpr(
        "fingerprint",
        "item_id",
        "span AS item_span",
        "before AS item_before",
        "onward AS item_onward",
    )
    return materialize(filtered_df.distinct(), "benchmark-fingerprints")


def _matching_word_count_sql(left: str, right: str, backward: bool = False) -> str:
    """Build SQL that counts the words in two strings' common prefix, or suffix if ``backward``."""
    left, right = (f"split({column}, ' ')" for column in (left, right))
    if backward:
        left, right = f"reverse({left})", f"reverse({right})"
    matches_sql = f"zip_with({left}, {right}, (a, b) -> a <=> b AND a != '')"
    return f"int(array_position(array_append({matches_sql}, false), false) - 1)"


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, ``hit_words`` (positions) and matched ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is a
    hit if it is part of a sequence matching ``window_words`` consecutive words of a benchmark item
    (``item_id``, ``text``), or all the words of a shorter item. Both lists are sorted; item ids
    are strings. Null and empty texts have no words, and items with a null id are ignored. Rows
    with duplicate ids are each matched.

    If the benchmark fingerprints fit in ``broadcast_bytes``, they are broadcast, so the corpus is
    scanned once and only its hits are shuffled. Otherwise both sides are shuffled, and the
    fingerprints of common phrases are salted to avoid skew.
    """
    items_df = _compute_benchmark_fingerprints(benchmark_df, window_words, gram_words)
    size_bytes = "sum(64 + octet_length(concat(item_id, item_before, item_onward)))"
    spans, size_bytes = items_df.selectExpr(
        "collect_set(item_span)", f"coalesce({size_bytes}, 0)"
    ).first()
    fingerprints_df = _compute_fingerprints(
        prepare_corpus(docs_df), "doc_id", sorted(spans) or [window_words], gram_words
    )
    if size_bytes <= broadcast_bytes:
        joined_df = fingerprints_df.join(F.broadcast(items_df), "fingerprint", "left")
    else:
        joined_df = salted_join(
            materialize(fingerprints_df, "winnowed"),
            items_df,
            ["fingerprint"],
            "doc_id",
            "left",
        )
    # Keep each document's first row so that documents without hits still appear in the result.
    extended_df = joined_df.filter(
        "item_id IS NOT NULL OR coalesce(number, 0) = 0"
    ).selectExpr(
        "*",
        f"position - {_matching_word_count_sql('before', 'item_before', backward=True)} AS start",
        f"position + {_matching_word_count_sql('onward', 'item_onward')} AS stop",
    )
    is_hit_sql = "stop - start >= item_span"
    hits_df = extended_df.groupBy("doc_id", "n_words").agg(
        F.expr(f"collect_set(struct(start, stop)) FILTER (WHERE {is_hit_sql}) AS hits"),
        F.expr(f"collect_set(item_id) FILTER (WHERE {is_hit_sql}) AS item_ids"),
    )
    hit_words_sql = "array_distinct(flatten(transform(hits, hit -> sequence(hit.start, hit.stop - 1))))"
    return hits_df.selectExpr(
        "doc_id",
        "n_words",
        f"sort_array({hit_words_sql}) AS hit_words",
        "sort_array(item_ids) AS item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that share a window of words with the benchmark, preserving all columns."""
    overlap_df = compute_benchmark_overlap(docs_df, benchmark_df, window_words)
    return exclude_documents(docs_df, overlap_df.filter("size(item_ids) > 0"))
