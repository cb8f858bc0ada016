"""Test that token files and their grammar compression round-trip token IDs losslessly."""

import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from spendwright.llm import queries, token_files, tokens
from spendwright.llm.grammar import Grammar, _find_frequent_codes
from tests.compare import values
from tests.llm.corpora import (
    make_documents,
    edge_case_texts,
    random_text,
    read_sample_texts,
    with_null_and_duplicate_ids,
)
from tests.llm.test_packing import as_bytes, reference_token_ids


def reference_token_stream(texts) -> list[tuple]:
    sorted_docs = sorted(reference_token_ids(queries.byte_vocabulary(), texts).items())
    offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    return [
        (doc_id, offset, len(ids), as_bytes(ids))
        for (doc_id, ids), offset in zip(sorted_docs, offsets)
    ]


@pytest.mark.parametrize("seed", range(30))
def test_grammar_expands_any_range_to_original_ids(seed):
    rng = np.random.default_rng(seed)
    ids = np.tile(rng.integers(rng.integers(1, 9), size=seed**2), rng.integers(1, 7))
    grammar = Grammar.of(ids, min_uses=2 + seed % 3, min_saving=0)
    assert grammar.ids().tolist() == ids.tolist()
    for start, stop in rng.integers(len(ids) + 3, size=(20, 2)):
        assert grammar.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_prefers_most_frequent_pair_and_nests_rules():
    grammar = Grammar.of(np.array([1, 2, 3, 7, 1, 2, 3, 8, 2, 3]), min_uses=2)
    assert grammar.rules.tolist() == [[2, 3], [1, 9]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.symbols.tolist() == [10, 7, 10, 8, 9]


def test_repeated_passages_and_runs_compress_well():
    passage = np.random.default_rng(1).integers(50_000, size=1000)
    for ids in (np.tile(passage, 100), np.zeros(100_000, int)):
        grammar = Grammar.of(ids)
        assert len(grammar.symbols) + 3 * len(grammar.rules) < 4000


def test_large_shard_is_compressed_with_bounded_peak_memory():
    ids = np.random.default_rng(2).zipf(1.3, 500_000) % 50_000
    tracemalloc.start()
    try:
        grammar = Grammar.of(ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(grammar.ids(), ids)
    assert len(grammar.symbols) < 0.6 * len(ids)
    assert peak_bytes < 45 * len(ids)


@pytest.mark.parametrize("large", [9, 2**63])
def test_frequent_pairs_are_indexed_at_given_positions(large):
    codes = np.array([large, 3, 5, large, 3], np.uint64)
    positions = np.array([1, 2, 4, 5, 7])
    assert _find_frequent_codes(codes, 2, positions)[2].tolist() == [
        -1,
        1,
        0,
        -1,
        -1,
        1,
        -1,
        0,
    ]


@pytest.mark.parametrize("large", [9, 2**63])
def test_frequent_pairs_are_counted_for_small_and_large_codes(large):
    codes, counts, indices = _find_frequent_codes(
        np.array([large, 3, 5, large, 3, large], np.uint64), 2
    )
    assert (codes.tolist(), counts.tolist()) == ([3, large], [2, 3])
    assert indices.tolist() == [1, 0, -1, 1, 0, 1]


def test_word_cache_handles_hash_collisions(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        tokens, "hash", lambda word: hashed_words.append(word) or 0, raising=False
    )
    encoder = tokens._CachingEncoder(
        Path(queries.byte_vocabulary().path).read_text("utf-8")
    )
    for text in (b"alder birch cedar", b"", b"cedar birch"):
        hashed_words.clear()
        texts = pa.array([text])
        assert encoder.by_word(texts)[0].tolist() == encoder.whole(texts)[0].tolist()
    assert hashed_words == [b"cedar", b" birch"]


def test_uncached_words_are_concatenated_before_tokenizing(monkeypatch):
    encoder = tokens._CachingEncoder(
        Path(queries.byte_vocabulary().path).read_text("utf-8")
    )
    texts = [random_text(4, 40_000), "", random_text(5, 30_000)]
    batch = pa.array(texts, pa.binary())
    encode_full_text = encoder.whole
    tokenizer_inputs = []
    monkeypatch.setattr(
        encoder,
        "whole",
        lambda inputs: tokenizer_inputs.extend(inputs) or encode_full_text(inputs),
    )
    assert all(map(np.array_equal, encoder.by_word(batch), encode_full_text(batch)))
    assert len(tokenizer_inputs) < len(set(" ".join(texts).split())) / 5


def test_per_word_encoding_handles_invalid_utf8():
    encoder = tokens._CachingEncoder(
        Path(queries.byte_vocabulary().path).read_text("utf-8")
    )
    # Synthetic text with deliberately invalid UTF-8.
    batch = pa.array([b"alder bi\xffrch cedar \xe6\x97 elm", b"elm cedar bi\xffrch"])
    assert all(map(np.array_equal, encoder.by_word(batch), encoder.whole(batch)))


def test_edge_case_documents_round_trip_with_full_and_range_reads(spark, tmp_path):
    texts = edge_case_texts()
    path = str(tmp_path / "tokens")
    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts))
    token_files.write_token_files(
        docs_df, queries.byte_vocabulary(), path, shard_bytes=1000
    )
    expected = reference_token_stream(texts)
    assert values(token_files.read_token_files(spark, path)) == expected

    stream = b"".join(row[3] for row in expected)
    for start, stop in [(0, 1), (150, 2000), (len(stream), len(stream) + 9)]:
        chunks = values(token_files.read_token_range(spark, path, start, stop))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(docs_df, queries.byte_vocabulary(), path)


def test_sample_data_round_trips_in_order(spark, sample_data):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_stream(read_sample_texts(sample_data))
    ]
    assert values(queries.compressed_token_files(spark, sample_data)) == expected
