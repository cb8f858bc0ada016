"""Test winnowing-based benchmark matching against a brute-force n-gram lookup."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from spendwright.llm import queries
from spendwright.llm.decontamination import compute_benchmark_overlap
from tests.builders import make_df
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    edge_case_texts,
    reference_words,
    random_text,
    read_sample_table,
    read_sample_texts,
    with_null_and_duplicate_ids,
)

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def reference_overlap(texts, items) -> dict[int, tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if (words := reference_words(text, WORD_PATTERN)) and item_id is not None:
            for start in range(max(len(words) - 9, 1)):
                ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    overlaps = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = reference_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        overlaps[doc_id] = len(words), sorted(hit_positions), sorted(matched_ids)
    return overlaps


@pytest.mark.parametrize(("gram_words", "broadcast_bytes"), [(5, 10**8), (3, 0)])
def test_overlap_handles_edge_cases_short_items_and_repetitive_text(
    spark, gram_words, broadcast_bytes
):
    rng = Random(gram_words)

    def make_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["Aa", "aa,", "b"], k=num_words))

    texts = edge_case_texts() | {
        doc_id: make_repetitive_text(doc_id % 40) for doc_id in range(10, 150)
    }
    items = [(size, make_repetitive_text(size)) for size in range(7, 25)]
    items += [(1, "one"), (2, None), (3, "?!"), (None, "ab")]
    items += [(7, random_text(2, 12)), (100, "AB-ab ab")] * 2
    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts))
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    result_df = compute_benchmark_overlap(
        docs_df, benchmark_df, 10, gram_words, broadcast_bytes
    )
    assert index_by_id(
        result_df, "n_words", "hit_words", "item_ids"
    ) == reference_overlap(texts, items)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = compute_benchmark_overlap(
        make_documents(spark, {1: "a b", 2: None}), make_df(spark, ITEM_SCHEMA, [])
    )
    assert index_by_id(result_df, "n_words", "hit_words", "item_ids") == {
        1: (2, [], []),
        2: (0, [], []),
    }


def test_contamination_matches_reference_on_sample_data(spark, sample_data):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_table(sample_data, "benchmark")
    ]
    expected = {
        doc_id: (
            num_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (num_words, hits, item_ids) in reference_overlap(
            read_sample_texts(sample_data), items
        ).items()
    }
    result_df = queries.benchmark_contamination(spark, sample_data)
    assert index_by_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())
