"""Language identification by word-first backoff (the HeLI method; Jauhiainen et al., 2016).

A word's cost in a language is the negative log of its relative frequency in that language. A word
unseen in all languages backs off to the mean cost of its known character n-grams, using the largest
n with a match. The language with the lowest mean cost per word is predicted. No word or n-gram is
pruned from the model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.llm.frames import prepare_corpus, materialize
from spendwright.llm.text import WordBatch, build_translation_table
from spendwright.llm.vocabulary import BROADCAST_BYTES, count_words, sum_word_values
from spendwright.operators.joins import repartition_by_keys, union_all

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
_SPLIT_AT_NON_LETTERS = build_translation_table(rb"[^A-Za-z\x80-\xFF]")
_CHARACTERS_EXPR = "split(concat(' ', string(word), ' '), '') AS characters"


def _extract_letter_words(texts: pa.Array) -> WordBatch:
    """Tokenize into lowercase runs of letters and combining marks. Letterless texts yield none."""
    texts = texts.cast(pa.string())
    texts = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    )
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return WordBatch.of(texts, _SPLIT_AT_NON_LETTERS)


def _prepare_utf8_corpus(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return prepare_corpus(docs, *extra_cols).withColumn(
        "text", F.expr("make_valid_utf8(string(text))")
    )


def _sum_language_counts(num_languages: int) -> Column:
    return F.array(*(F.sum(F.col("counts")[i]) for i in range(num_languages))).alias(
        "counts"
    )


def _counts_to_costs(totals: Sequence[int]) -> Column:
    """Convert ``counts`` to costs, treating unseen items as ten times rarer than any seen item."""
    penalty = math.log10(max(*totals, 1)) + 1
    cost_exprs = (
        f"if(counts[{i}] > 0, log10({total} / counts[{i}]), {penalty}D)"
        for i, total in enumerate(totals)
    )
    return F.array(*map(F.expr, cost_exprs))


def _count_ngrams(words: DataFrame, num_languages: int, max_length: int) -> DataFrame:
    """Count n-grams of space-padded words, deriving shorter n-grams as prefixes of the longest."""
    positions = words.selectExpr("counts", _CHARACTERS_EXPR)
    positions = positions.selectExpr(
        "*", "explode(sequence(1, size(characters))) AS at"
    )
    substrings = positions.selectExpr(
        "counts", f"array_join(slice(characters, at, {max_length}), '') AS tail"
    )
    substrings = substrings.groupBy("tail").agg(_sum_language_counts(num_languages))
    ngrams = substrings.selectExpr("*", "explode(sequence(1, length(tail))) AS n")
    ngrams = ngrams.groupBy("n", F.expr("left(tail, n) AS gram")).agg(
        _sum_language_counts(num_languages)
    )
    return materialize(ngrams, "gram-counts")


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram cost tables, with costs ordered by ``languages`` (most common first)."""

    languages: Sequence[str]
    words: DataFrame
    grams: dict[int, DataFrame]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_ngram_length: int = MAX_NGRAM_LENGTH
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of all documents with a non-null ``lang``."""
        docs = _prepare_utf8_corpus(docs, "string(lang) AS lang").filter(
            "lang IS NOT NULL"
        )
        doc_counts = docs.groupBy("lang").count().collect()
        languages = [
            lang for lang, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
        ]
        num_languages = len(languages := languages or [UNDETERMINED])
        lang_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        words = count_words(
            docs.select("text", lang_index.alias("group")),
            _extract_letter_words,
            num_languages,
        )
        totals = [
            total or 0
            for total in words.agg(_sum_language_counts(num_languages)).first()[0]
        ]
        ngrams = _count_ngrams(words, num_languages, max_ngram_length)
        ngram_costs = {
            n: ngrams.filter(F.col("n") == n).select(
                "gram", _counts_to_costs(ngram_totals).alias("costs")
            )
            for n, ngram_totals in ngrams.groupBy("n")
            .agg(_sum_language_counts(num_languages))
            .collect()
        }
        return cls(
            languages, words.withColumn("values", _counts_to_costs(totals)), ngram_costs
        )

    def _backed_off(self, oov_words: DataFrame) -> DataFrame:
        """Compute costs for out-of-vocabulary words, using a shorter n only for unmatched words."""
        indexed = repartition_by_keys(oov_words, "word").withColumn(
            "id", F.monotonically_increasing_id()
        )
        oov_words = materialize(indexed, "unseen-words")
        mean_costs = F.array(
            *(F.avg(F.col("costs")[i]) for i in range(len(self.languages)))
        )
        cost_dfs = []
        unmatched = oov_words
        num_unmatched = oov_words.count()
        for n in sorted(self.grams, reverse=True):
            positions = unmatched.selectExpr("id", _CHARACTERS_EXPR).filter(
                f"size(characters) >= {n}"
            )
            positions = positions.selectExpr(
                "*", f"explode(sequence({n}, size(characters))) AS at"
            )
            ngram_expr = f"array_join(slice(characters, at - {n - 1}, {n}), '') AS gram"
            matched = positions.selectExpr("id", ngram_expr).join(self.grams[n], "gram")
            cost_dfs.append(
                materialize(
                    matched.groupBy("id").agg(mean_costs.alias("values")), "backed-off"
                )
            )
            if not (num_unmatched := num_unmatched - cost_dfs[-1].count()):
                break
            unmatched = unmatched.join(cost_dfs[-1], "id", "left_anti")
        return oov_words.join(union_all(cost_dfs), "id").select("word", "values")

    def predict(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return each document's ``lang_pred`` and ``score``, based only on its text.

        The score is the predicted language's normalized likelihood for an average word, from 0 to
        1. Ties go to the language with more training documents, then to the first by name. Null
        texts and texts without letters get ``und`` and score 0, as do all if the model is empty.
        """
        backoff = self._backed_off if self.grams else None
        doc_costs = sum_word_values(
            _prepare_utf8_corpus(docs),
            _extract_letter_words,
            self.words,
            len(self.languages),
            backoff,
            broadcast_bytes,
        )
        doc_costs = doc_costs.withColumn("least", F.array_min("sums"))
        best_language = F.lit(list(self.languages))[
            F.expr("int(array_position(sums, least)) - 1")
        ]
        predictions = doc_costs.withColumn(
            "lang_pred",
            F.when(F.col("n_words") > 0, best_language).otherwise(UNDETERMINED),
        )
        confidence_expr = "1 / aggregate(sums, 0D, (all, cost) -> all + pow(10, (least - cost) / n_words))"
        score_expr = f"if(n_words = 0 OR lang_pred = '{UNDETERMINED}', 0D, {confidence_expr}) AS score"
        return predictions.selectExpr("doc_id", "lang_pred", score_expr)
