"""Quality filtering by importance resampling (Xie et al., "Data selection for language models via
importance resampling", 2023).

Two generative bag-of-hashed-n-grams models are fitted over all documents: one for the target text
and one for the raw corpus. A document's importance weight is the ratio of its probabilities under
the two. Taking the top k log weights after adding Gumbel noise samples k documents without
replacement in proportion to their weights.

The features are unigrams and bigrams of both words and *word shapes*. A shape encodes a word's
first and last character classes and whether it repeats the previous word. Shapes distinguish prose
from noise even for out-of-vocabulary words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwright.llm.arrays import GOLDEN_GAMMA, hash64, segment_sums
from spendwright.llm.frames import (
    Batches,
    Columns,
    prepare_corpus,
    map_texts,
    materialize,
    sum_partition_tables,
    exclude_documents,
)
from spendwright.llm.text import (
    MEGABYTE,
    WordBatch,
    build_translation_table,
    split_text_batches,
)
from spendwright.operators.joins import broadcast_if_small

BUCKET_BITS = 13
# Pseudocounts per bucket for each feature family, which smooth the target model toward the raw
# corpus distribution. A small target then keeps word ratios near 1 instead of penalizing every word
# it happens to lack. Shapes are so few that any target estimates them well.
_PRIOR_PER_BUCKET = np.array([[50], [50], [0.1], [0.1]])
_NUM_FEATURE_FAMILIES = len(_PRIOR_PER_BUCKET)
_SPLIT_PRESERVING_CASE = build_translation_table(rb"[\x20\x09-\x0D]", lower=False)


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: lowercase or non-ASCII, uppercase, digit. Others map to themselves."""
    table = bytes(range(256))
    for pattern, byte_class in (
        (rb"[a-z\x80-\xFF]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        table = re.sub(pattern, byte_class, table)
    return np.frombuffer(table, np.uint8).astype(np.uint64)


_BYTE_CLASSES = _build_byte_classes()


def _hash_features(words: WordBatch, bucket_bits: int) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram ending at each word, for each feature family."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.first[:-1][words.counts > 0]] = 0
        return shifted

    hashes = words.hashes()
    first_bytes = words.data[words.bounds[:-1]]
    last_bytes = words.data[words.bounds[1:] - 2]
    is_repeat = hashes == (prev_hashes := lag(hashes))
    shapes = hash64(
        _BYTE_CLASSES[first_bytes] << 9 | _BYTE_CLASSES[last_bytes] << 1 | is_repeat
    )
    ngrams = (
        hashes,
        prev_hashes * GOLDEN_GAMMA + hashes,
        shapes,
        lag(shapes) * GOLDEN_GAMMA + shapes,
    )
    return [(ngram >> 64 - bucket_bits).view(np.int64) for ngram in ngrams]


@dataclass(frozen=True)
class ImportanceModel:
    """Natural log of the target-to-raw probability ratio for each feature family and bucket."""

    log_ratios: np.ndarray
    bucket_bits: int

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, bucket_bits: int = BUCKET_BITS
    ) -> ImportanceModel:
        """Fit the raw model on all ``docs`` and the target model on those listed in ``target``.

        Documents are matched on ``doc_id``. With no target text, the two models are identical and
        every weight is 1.
        """
        num_buckets = 1 << bucket_bits

        def count_features(table: np.ndarray, batches: Batches) -> None:
            for batch in split_text_batches(batches, MEGABYTE):
                words = WordBatch.of(batch["text"], _SPLIT_PRESERVING_CASE)
                offsets = np.repeat(
                    batch["side"].to_numpy() * num_buckets, words.counts
                )
                families = table.reshape(_NUM_FEATURE_FAMILIES, -1)
                for family_counts, bucket_ids in zip(
                    families, _hash_features(words, bucket_bits)
                ):
                    family_counts += np.bincount(
                        offsets + bucket_ids, minlength=2 * num_buckets
                    )

        target_ids = materialize(
            target.selectExpr("doc_id", "1 AS side").distinct(), "target"
        )
        labeled_docs = (
            prepare_corpus(docs)
            .join(broadcast_if_small(target_ids), "doc_id", "left")
            .fillna({"side": 0})
        )
        counts = sum_partition_tables(
            labeled_docs,
            count_features,
            _NUM_FEATURE_FAMILIES * 2 * num_buckets,
            np.int64,
        )
        counts = counts.reshape(_NUM_FEATURE_FAMILIES, 2, num_buckets)
        target_counts = counts[:, 1]
        raw_freqs = counts.sum(axis=1) + 1
        raw_freqs = raw_freqs / raw_freqs.sum(axis=1, keepdims=True)
        prior = _PRIOR_PER_BUCKET * num_buckets
        ratios = (target_counts / raw_freqs + prior) / (
            target_counts.sum(axis=1, keepdims=True) + prior
        )
        return cls(np.log(ratios), bucket_bits)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``n_words`` and ``log_weight`` (0 for a text with no words)."""
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)
        bucket_bits = self.bucket_bits

        def compute_log_weights(batch: pa.RecordBatch) -> Columns:
            words = WordBatch.of(batch["text"], _SPLIT_PRESERVING_CASE)
            word_log_ratios = sum(
                map(np.take, broadcast_ratios.value, _hash_features(words, bucket_bits))
            )
            log_weights = segment_sums(word_log_ratios, words.first)
            return {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "log_weight": log_weights,
            }

        return map_texts(
            prepare_corpus(docs),
            compute_log_weights,
            "doc_id long, n_words long, log_weight double",
        )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add each document's ``sample_key``, its 1-based ``rank`` by key, and ``kept`` for the top k.

    The noise is a hash of ``doc_id`` and ``seed``, so task retries are deterministic. Ties go to
    the smaller id. Ranks are computed per range partition, so no task sorts more than its own key
    range. The input is scanned twice, so pass a materialized DataFrame.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, {seed:d}), 12) + 0.5D) / {2**52}"
    )
    keyed = weights.withColumn(
        "sample_key", F.expr(f"log_weight - ln(-ln({uniform_expr}))")
    )
    order = [F.desc("sample_key"), F.asc("doc_id")]
    partitioned = keyed.repartitionByRange(*order).withColumn(
        "key_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "sample-keys")
    rank_offset = F.sum("count").over(Window.orderBy("key_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("key_range")
        .count()
        .select("key_range", rank_offset.alias("before"))
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("key_range").orderBy(*order)
    )
    ranked = partitioned.join(F.broadcast(offsets), "key_range").withColumn(
        "rank", rank
    )
    return ranked.withColumn("kept", F.col("rank") <= k).drop("key_range", "before")


def resample(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents by importance weight relative to those listed in ``target``.

    Returns ``doc_id``, ``n_words``, ``log_weight``, ``sample_key``, ``rank`` and ``kept``. By
    default k is the number of documents that are at least half as likely under the target model as
    under the raw model, so a clean corpus is fully retained. Null and empty texts have weight 1.
    Duplicate texts have equal weights and are sampled independently.
    """
    weights = materialize(
        ImportanceModel.fit(docs, target).weigh(docs), "importance-weights"
    )
    if k is None:
        k = weights.filter("log_weight >= -ln(2)").count()
    return gumbel_top_k(weights, k, seed)


def filter_by_importance(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`resample`, with all their columns."""
    return exclude_documents(docs, resample(docs, target, k, seed).filter("NOT kept"))
