"""Test unigram scores against reference counts, and context-mixing probabilities and held-out scores."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendwright.llm import context_mixing, lm_scoring, queries
from spendwright.llm.lm_scoring import ContextMixingModel, compute_unigram_scores
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    edge_case_texts,
    reference_words,
    random_text,
    read_sample_texts,
    with_null_and_duplicate_ids,
)

BASE_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


def reference_base_scores(texts, training_texts) -> dict:
    counts = Counter(
        token for text in training_texts for token in [*reference_words(text), None]
    )
    total, scores = counts.total(), {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*reference_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(score, rel=1e-10),
        )
    return scores


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    return ContextMixingModel.fit(
        make_documents(spark, with_null_and_duplicate_ids(edge_case_texts()))
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_unigram_scores_are_independent_of_broadcast_limit(spark, broadcast_bytes):
    texts = edge_case_texts()
    training_texts = {1: random_text(5, 4000), 2: None, 3: "x" * 3000}
    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts))
    result_df = compute_unigram_scores(
        docs_df, make_documents(spark, training_texts), broadcast_bytes
    )
    assert index_by_id(result_df, *BASE_COLUMNS) == reference_base_scores(
        texts, training_texts.values()
    )


def test_extract_grams_pairs_each_byte_with_context_from_same_text():
    grams, offsets = context_mixing.extract_grams(pa.array([b"", b" A\n\nb", b"c"]))
    padded_texts = [b"\xff" * 5 + words + b"\xff" for words in (b"", b"a b ", b"c ")]
    expected = [text[i : i + 6] for text in padded_texts for i in range(len(text) - 5)]
    assert [gram.to_bytes(6, "little") for gram in grams.tolist()] == expected
    assert offsets.tolist() == [0, 1, 6, 9]


@pytest.mark.parametrize("context", [b"\xff" * 5, b" kalo", b"#####"])
def test_next_byte_probabilities_sum_to_one(model, context):
    mixer = context_mixing.Mixer.changed_by(model.changes)
    grams = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    bit_model = context_mixing.BitModel(model.odds, model.levels, mixer)
    logits = bit_model.predictions(np.array(grams, np.uint64))[..., -1]
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def make_bit_model(model: ContextMixingModel) -> context_mixing.BitModel:
    mixer = context_mixing.Mixer.changed_by(model.changes)
    return context_mixing.BitModel(model.odds, model.levels, mixer)


def reference_bits(model: context_mixing.BitModel, text: str) -> float:
    predictions = model.predictions(
        context_mixing.extract_grams(pa.array([text]))[0]
    ).reshape(-1, 7)
    weights = np.array([0, 0, 0, 0, 0, 0, 1.0])
    nats = 0
    for block in np.split(predictions, range(8 * 256, len(predictions), 8 * 256)):
        logits = block @ weights
        nats += np.logaddexp(0, -logits).sum()
        weights[:6] += 0.0002 * (1 / (1 + np.exp(logits))) @ block[:, :6]
    return nats / math.log(2)


def test_each_gram_is_predicted_once_across_batches(model, monkeypatch):
    predicted_grams = []
    original_predict = context_mixing.BitModel.predictions
    monkeypatch.setattr(
        context_mixing.BitModel,
        "predictions",
        lambda self, grams: predicted_grams.extend(grams.tolist())
        or original_predict(self, grams),
    )
    scorer = context_mixing.Scorer(make_bit_model(model))
    texts = [random_text(seed, 3000) for seed in range(4)]
    for text in texts:
        scorer.bits(pa.array([text]))
    assert (
        sorted(predicted_grams)
        == np.unique(context_mixing.extract_grams(pa.array(texts))[0]).tolist()
    )


@pytest.mark.parametrize("capacity", [0, 1500, 100_000])
def test_scores_are_independent_of_prediction_cache_capacity(model, capacity):
    bit_model = make_bit_model(model)
    scorer = context_mixing.Scorer(bit_model, capacity)
    for seed, num_words in enumerate([50, 150, 150, 20, 150, 900, 150]):
        texts = [
            random_text(seed, num_words),
            "",
            "\x00" * 9,
            random_text(seed % 2, 30),
        ]
        actual = scorer.bits(pa.array(texts))[0].tolist()
        uncached = [
            context_mixing.Scorer(bit_model, 0).bits(pa.array([text]))[0][0]
            for text in texts
        ]
        assert actual == uncached
        assert actual == pytest.approx(
            [reference_bits(bit_model, text) for text in texts], rel=1e-5
        )


@pytest.mark.parametrize("most, tallies", [(10**6, 1), (100, 5)])
def test_task_aggregates_gram_counts_across_batches_in_bounded_memory(
    monkeypatch, most, tallies
):
    monkeypatch.setattr(lm_scoring, "_TALLIED_GRAMS", most)
    texts = [*(random_text(seed, 200) for seed in range(4)), ""]
    partial_counts = list(
        lm_scoring._iter_partial_counts(
            pa.record_batch({"text": [text]}) for text in texts
        )
    )
    actual = sum(
        (
            Counter(dict(zip(grams.tolist(), counts)))
            for grams, counts in partial_counts
        ),
        Counter(),
    )
    assert actual == Counter(context_mixing.extract_grams(pa.array(texts))[0].tolist())
    assert len(partial_counts) == tallies


def test_in_distribution_text_needs_fewer_bits_and_duplicates_score_equally(
    spark, model
):
    texts = edge_case_texts() | {
        10: random_text(77, 300),
        11: random_text(77, 300)[::-1],
    }
    scores = index_by_id(
        model.score(make_documents(spark, with_null_and_duplicate_ids(texts))),
        "n_bytes",
        "bits_per_byte",
    )
    assert scores.keys() == texts.keys() and all(
        0 < bits_per_byte < 30 for _, bits_per_byte in scores.values()
    )
    assert scores[10][1] < 1.8 < 4 < scores[11][1]
    assert scores[7] == scores[-(2**63)]
    assert scores[-3] == scores[0] == scores[1] and scores[0][0] == 1


def test_trained_mixer_outperforms_context_averaging(spark, model):
    untrained_model = ContextMixingModel(model.odds, model.levels, 0 * model.changes)
    docs_df = make_documents(
        spark, {seed: random_text(seed, 30) for seed in range(50, 150)}
    )
    trained_bits, untrained_bits = (
        sum(index_by_id(lm.score(docs_df), "bits").values())
        for lm in (model, untrained_model)
    )
    assert trained_bits < untrained_bits


def test_empty_training_set_produces_uniform_bit_probabilities(spark):
    empty_df = make_documents(spark, {})
    docs_df = make_documents(spark, {1: "ab"})
    assert ContextMixingModel.fit(empty_df).score(
        docs_df
    ).first().bits == pytest.approx(32)
    assert index_by_id(compute_unigram_scores(docs_df, empty_df), *BASE_COLUMNS) == {
        1: (2, 0, 0, 0)
    }


def test_held_out_sample_text_compresses_well(spark, sample_data):
    texts = read_sample_texts(sample_data)
    scores_df = queries.context_mixing_scores(spark, sample_data)
    scores = index_by_id(scores_df, "held_out", "bits_per_byte", *BASE_COLUMNS)
    training_texts = [texts[doc_id] for doc_id, row in scores.items() if not row[0]]
    assert {doc_id: row[2:] for doc_id, row in scores.items()} == reference_base_scores(
        texts, training_texts
    )
    assert 0.8 < len(training_texts) / len(texts) < 0.9
    assert np.median([row[1] for row in scores.values() if row[0]]) < 2.5
