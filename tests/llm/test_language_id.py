"""Test language identification against a reference implementation and on held-out documents."""

import math
from collections import Counter
from statistics import fmean

import pytest
import regex

from spendwright.llm import queries
from spendwright.llm.language_id import LanguageModel
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    edge_case_texts,
    random_text,
    read_sample_table,
    with_null_and_duplicate_ids,
)

# Synthetic languages. Ties resolve to the first because it has more documents.
TRAINING = [
    ("zz", random_text(1, 300)),
    ("zz", None),
    ("aa", "The cat, ÉLAN; 7 cats sat"),
    (None, "dog"),
]


def letter_words(text: str | None) -> list[str]:
    return regex.findall(r"[\pL\pM]+", (text or "").replace("İ", "i").lower())


def grams(word: str, n: int) -> list[str]:
    return [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]


def reference_predictions(texts) -> dict:
    words_by_lang = {
        lang: letter_words(text) for lang, text in TRAINING if lang and text
    }
    backoff_levels = {
        n: [
            Counter(gram for word in words for gram in grams(word, n))
            for words in words_by_lang.values()
        ]
        for n in (0, 4, 3, 2, 1)
    }
    totals = {
        n: [counts.total() for counts in level] for n, level in backoff_levels.items()
    }

    def compute_costs(word: str) -> list[float]:
        for n, level in backoff_levels.items():
            if known_grams := [
                gram for gram in grams(word, n) if any(gram in vocab for vocab in level)
            ]:
                penalty = math.log10(max(totals[n])) + 1
                return [
                    fmean(
                        math.log10(total / counts[g]) if counts[g] else penalty
                        for g in known_grams
                    )
                    for counts, total in zip(level, totals[n])
                ]

    def predict(text: str | None) -> tuple:
        if not (
            mean_costs := list(map(fmean, zip(*map(compute_costs, letter_words(text)))))
        ):
            return "und", 0
        confidence = 1 / sum(10 ** (min(mean_costs) - cost) for cost in mean_costs)
        return list(words_by_lang)[mean_costs.index(min(mean_costs))], pytest.approx(
            confidence
        )

    return {doc_id: predict(text) for doc_id, text in texts.items()}


def fit_model(spark, training_rows) -> LanguageModel:
    texts = {doc_id: text for doc_id, (_, text) in enumerate(training_rows)}
    return LanguageModel.fit(
        make_documents(spark, texts, lang=[lang for lang, _ in training_rows])
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_predict_prefers_known_words_and_backs_off_to_ngrams(spark, broadcast_bytes):
    texts = edge_case_texts() | {
        10: "élan",
        11: "scats",
        12: "dog",
        13: "Жук",
        14: "12 — ³ ?",
    }
    predictions = fit_model(spark, TRAINING).predict(
        make_documents(spark, with_null_and_duplicate_ids(texts)), broadcast_bytes
    )
    predictions = index_by_id(predictions, "lang_pred", "score")
    assert predictions == reference_predictions(texts)
    assert [predictions[doc_id][0] for doc_id in (-3, 7, 10, 11, 14)] == [
        "und",
        "zz",
        "aa",
        "aa",
        "und",
    ]


def test_ties_resolve_to_most_frequent_language_and_untrained_model_predicts_und(spark):
    docs_df = make_documents(spark, {1: "same"})
    tied_model = fit_model(spark, [("aa", "same"), ("zz", "same"), ("zz", "same")])
    assert index_by_id(tied_model.predict(docs_df), "lang_pred", "score") == {
        1: ("zz", 0.5)
    }
    assert index_by_id(fit_model(spark, []).predict(docs_df), "lang_pred", "score") == {
        1: ("und", 0)
    }


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    predictions = index_by_id(
        queries.predicted_languages(spark, sample_data), "held_out", "lang_pred"
    )
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(sample_data, "documents")
    }
    is_correct = [
        lang == labels[doc_id]
        for doc_id, (held_out, lang) in predictions.items()
        if held_out
    ]
    assert (
        predictions.keys() == labels.keys()
        and len(is_correct) > 200
        and fmean(is_correct) > 0.98
    )
