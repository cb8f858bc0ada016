"""Document likelihood scoring with language models fitted on a training corpus.

``ContextMixingModel`` predicts text bit by bit (see ``context_mixing``). ``compute_unigram_scores``
provides a word-level baseline. Both are trained on every byte of every training document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import chunk_slices, run_starts
from spendwright.llm.context_mixing import (
    GRAMS_PER_BATCH,
    BitModel,
    Mixer,
    Scorer,
    count_bits,
    compute_evidence,
    extract_grams,
    train_mixer,
)
from spendwright.llm.frames import (
    Batches,
    Columns,
    prepare_corpus,
    map_batches,
    map_texts,
    materialize,
    sum_partition_tables,
)
from spendwright.llm.text import MEGABYTE, WordBatch, split_text_batches
from spendwright.llm.vocabulary import BROADCAST_BYTES, count_words, sum_word_values

TABLE_BITS = 23
_GRAMS_PER_TASK = 250_000
_SLOTS_PER_BATCH = 1 << 16
_BATCH_BYTES = 4 * MEGABYTE
_SCORING_BATCH_BYTES = 2 * MEGABYTE
_TALLIED_GRAMS = 1 << 20


def _iter_partial_counts(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-grams and counts aggregated across batches, flushing past a size limit."""
    grams, counts = empty = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in split_text_batches(batches, _BATCH_BYTES):
        batch_grams = extract_grams(batch["text"])[0]
        batch_grams.sort()
        starts = run_starts(batch_grams)
        batch_grams, counts = batch_grams[starts], np.append(
            counts, np.diff(starts, append=len(batch_grams))
        )
        # Both arrays are already sorted, so a stable sort only has to merge them.
        order = np.argsort(grams := np.append(grams, batch_grams), kind="stable")
        starts = run_starts(grams := grams[order])
        grams = grams[starts]
        counts = np.add.reduceat(counts[order], starts)
        if len(grams) > _TALLIED_GRAMS:
            yield grams, counts
            grams, counts = empty
    yield grams, counts


def _count_grams(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        for grams, counts in _iter_partial_counts(batches):
            for chunk in chunk_slices(len(grams)):
                yield {"gram": grams[chunk].view(np.int64), "times": counts[chunk]}

    # Counts are pre-aggregated per task, so repartition first to skip map-side aggregation.
    partial_counts = map_batches(
        docs, count_partition, "gram long, times long"
    ).repartition("gram")
    return materialize(
        partial_counts.groupBy("gram").agg(F.sum("times").alias("times")), "byte-grams"
    )


def _iter_gram_arrays(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), GRAMS_PER_BATCH):
            chunk = batch.slice(start, GRAMS_PER_BATCH)
            yield chunk["gram"].to_numpy().view(np.uint64), chunk["times"].to_numpy()


@dataclass(frozen=True)
class ContextMixingModel:
    """Per-slot log ``odds`` and evidence ``levels``, plus trained mixer deltas in ``changes``.

    The tables use three bytes per slot, regardless of corpus size.
    """

    odds: np.ndarray
    levels: np.ndarray
    changes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, table_bits: int = TABLE_BITS) -> ContextMixingModel:
        """Count all corpus n-grams, fill at most ``2**table_bits`` slots, and train the mixer.

        Tasks train the mixer online on disjoint partitions of the n-grams, and their results are
        averaged. With no training text, every bit has probability 0.5.
        """
        grams = _count_grams(prepare_corpus(docs))
        num_grams = grams.count()
        num_slots = 1 << min(table_bits, (256 * num_grams + 256).bit_length())
        num_partitions = num_grams // _GRAMS_PER_TASK + 1
        partitioned = grams.repartitionById(
            num_partitions, F.expr(f"pmod(hash(gram), {num_partitions})")
        )

        def count_partition(table: np.ndarray, batches: Batches) -> None:
            for batch_grams, gram_counts in _iter_gram_arrays(batches):
                count_bits(table, batch_grams, gram_counts)

        bit_counts = sum_partition_tables(
            partitioned, count_partition, 2 * num_slots, np.float32
        ).reshape(num_slots, 2)
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(bit_counts)

        def train_partition(table: np.ndarray, batches: Batches) -> None:
            deltas, usage_counts = train_mixer(
                broadcast_counts.value, _iter_gram_arrays(batches)
            )
            table[:] = np.append(deltas * usage_counts, usage_counts)

        shuffled = partitioned.sortWithinPartitions(F.xxhash64("gram"))
        deltas, usage_counts = sum_partition_tables(
            shuffled, train_partition, 2 * Mixer.SIZE, np.float64
        ).reshape(2, -1)
        broadcast_counts.destroy()
        odds = np.empty(num_slots, np.float16)
        levels = np.empty(num_slots, np.uint8)
        for start in range(0, num_slots, _SLOTS_PER_BATCH):
            chunk = slice(start, start + _SLOTS_PER_BATCH)
            odds[chunk], levels[chunk] = compute_evidence(*bit_counts[chunk].T)
        return cls(odds, levels, deltas / np.maximum(usage_counts, 1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return per-document ``n_bytes``, ``bits``, ``bits_per_byte`` and ``score``.

        The score is the log10 probability of the normalized text: its words with A-Z lowercased,
        each followed by a space, then an end-of-text marker. A null or empty text is scored as the
        marker alone. Identical texts get identical scores.
        """
        model = BitModel(self.odds, self.levels, Mixer.changed_by(self.changes))
        broadcast_state = docs.sparkSession.sparkContext.broadcast({"model": model})

        def score_batch(batch: pa.RecordBatch) -> Columns:
            # Workers reuse broadcast values across tasks, so cache the scorer in this one.
            worker_cache = broadcast_state.value
            if "scorer" not in worker_cache:
                worker_cache["scorer"] = Scorer(worker_cache["model"])
            bits, lengths = worker_cache["scorer"].bits(batch["text"])
            return {"doc_id": batch["doc_id"], "n_bytes": lengths, "bits": bits}

        schema = "doc_id long, n_bytes long, bits double"
        scored = materialize(
            map_texts(prepare_corpus(docs), score_batch, schema, _SCORING_BATCH_BYTES),
            "code-lengths",
        )
        return scored.selectExpr(
            "*", "bits / n_bytes AS bits_per_byte", "-bits * log10(2) AS score"
        )


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score documents with an add-one smoothed unigram model fitted on ``train_docs``.

    Returns each document's log10 probability as ``base_score``, along with ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``train_tokens``. Tokens are the words plus one
    end-of-text marker, so a null or empty text has one token.
    """
    train_docs = prepare_corpus(train_docs)
    word_counts = count_words(
        train_docs.selectExpr("text", "0 AS group"), WordBatch.of, 1
    )
    num_words, vocab_size = word_counts.selectExpr(
        "coalesce(sum(total), 0)", "count(*)"
    ).first()
    num_end_tokens = train_docs.count()
    log_total = math.log10(
        num_words + num_end_tokens + vocab_size + (num_end_tokens > 0) + 1
    )
    word_values = word_counts.withColumn(
        "values", F.expr("array(log10(total + 1), 1D)")
    )
    return sum_word_values(
        prepare_corpus(docs), WordBatch.of, word_values, 2, None, broadcast_bytes
    ).selectExpr(
        "doc_id",
        "n_words + 1 AS n_tokens",
        f"bigint(sums[1]) + {int(num_end_tokens > 0)} AS n_known",
        f"{num_words + num_end_tokens}L AS train_tokens",
        f"sums[0] + {math.log10(num_end_tokens + 1)}D - (n_words + 1) * {log_total}D AS base_score",
    )
