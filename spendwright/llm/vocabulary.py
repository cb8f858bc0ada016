"""Count the words in a corpus and sum per-word values for each document.

A vocabulary grows with its corpus, so it stays in a Spark table. Only the most frequent words,
which make up nearly all of any text, are broadcast; the rest are joined. The join is salted against
skew, since a word that is very long or was rare in training may still be in a third of documents.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.llm.arrays import segment_sums
from spendwright.llm.frames import Columns, map_texts, materialize
from spendwright.llm.salting import salted_join
from spendwright.llm.text import MEGABYTE, WordBatch

Splitter = Callable[[pa.Array], WordBatch]

BROADCAST_BYTES = 48 * MEGABYTE
_MAX_BROADCAST_WORD_LENGTH = 48
_BATCH_BYTES = 6 * MEGABYTE


def count_words(docs: DataFrame, split: Splitter, num_groups: int) -> DataFrame:
    """Return each ``word`` with its ``counts`` per zero-based document ``group`` and ``total``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split(batch["text"])
        distinct_words, word_indices = words.distinct()
        keys = word_indices * np.int64(num_groups) + np.repeat(
            batch["group"].to_numpy(), words.counts
        )
        keys, counts = np.unique(keys, return_counts=True)
        return {
            "word": distinct_words.take(keys // num_groups),
            "group": keys % num_groups,
            "n": counts,
        }

    partial_counts = map_texts(
        docs, count_batch, "word binary, group int, n long", _BATCH_BYTES
    )
    counts = F.array(
        *(F.expr(f"sum(if(group = {group}, n, 0))") for group in range(num_groups))
    )
    totals = partial_counts.groupBy("word").agg(
        counts.alias("counts"), F.sum("n").alias("total")
    )
    return materialize(totals, "word-counts")


def _collect_frequent_words(word_values: DataFrame, max_words: int) -> pa.Table:
    """Collect all short words above a frequency cutoff chosen to return at most ``max_words``."""
    short_words = word_values.filter(F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    banded_words = short_words.withColumn("band", F.expr("int(8 * log2(total))"))
    min_band = np.iinfo(np.int32).max
    for band, word_count in sorted(
        banded_words.groupBy("band").count().collect(), reverse=True
    ):
        if (max_words := max_words - word_count) >= 0:
            min_band = band
    return (
        banded_words.filter(F.col("band") >= min_band)
        .select("word", "values")
        .toArrow()
    )


def sum_word_values(
    docs: DataFrame,
    split: Splitter,
    word_values: DataFrame,
    width: int,
    oov_handler: Callable[[DataFrame], DataFrame] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``n_words`` and the element-wise ``sums`` of its word values.

    ``word_values`` has a ``word``, its frequency ``total`` and ``width`` doubles in ``values``.
    Out-of-vocabulary words contribute zero unless ``oov_handler`` maps a DataFrame of them to one
    with ``values``. ``broadcast_bytes`` caps the broadcast size and does not affect the result.
    """
    frequent_words = _collect_frequent_words(
        word_values, broadcast_bytes // (_MAX_BROADCAST_WORD_LENGTH + 8 + 8 * width)
    )
    values = pc.list_flatten(frequent_words["values"]).to_numpy().reshape(-1, width)
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        (frequent_words["word"].combine_chunks().cast(pa.large_binary()), values)
    )

    def sum_frequent_values(batch: pa.RecordBatch) -> Columns:
        lookup_words, lookup_values = lookup_broadcast.value
        words = split(batch["text"])
        distinct_words, word_indices = words.distinct()
        match_indices = (
            pc.index_in(lookup_words, distinct_words).fill_null(-1).to_numpy()
        )
        rows = np.flatnonzero(match_indices >= 0)
        values_by_word = np.zeros((width, len(distinct_words)))
        is_rare = np.ones(len(distinct_words), bool)
        values_by_word[:, match_indices[rows]], is_rare[match_indices[rows]] = (
            lookup_values[rows].T,
            False,
        )
        sums = np.stack(
            [
                segment_sums(column[word_indices], words.first)
                for column in values_by_word
            ],
            axis=1,
        )
        rare_positions = np.flatnonzero(is_rare[word_indices])
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "sums": pa.FixedSizeListArray.from_arrays(sums.ravel(), width),
            "rare": pa.LargeListArray.from_arrays(
                np.searchsorted(rare_positions, words.first),
                distinct_words.take(word_indices[rare_positions]),
            ),
        }

    schema = "doc_id long, n_words long, sums array<double>, rare array<binary>"
    partial_sums = materialize(
        map_texts(docs, sum_frequent_values, schema, _BATCH_BYTES), "word-sums"
    )
    lookup_broadcast.destroy()

    rare_words = partial_sums.select("doc_id", F.explode("rare").alias("word"))
    word_values = word_values.select("word", "values")
    if oov_handler:
        word_values = word_values.union(
            oov_handler(
                rare_words.select("word")
                .distinct()
                .join(word_values, "word", "left_anti")
            )
        )
    rare_sums = F.array(*(F.sum(F.col("values")[i]) for i in range(width)))
    rare_sums = (
        salted_join(rare_words, word_values, ["word"], "doc_id")
        .groupBy("doc_id")
        .agg(rare_sums.alias("rest"))
    )
    sums_expr = "coalesce(zip_with(sums, rest, (a, b) -> a + b), sums) AS sums"
    return partial_sums.join(rare_sums, "doc_id", "left").selectExpr(
        "doc_id", "n_words", sums_expr
    )
