"""Test repeated passage detection against a brute-force sliding-window reference."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from spendwright.llm import queries, repeats
from spendwright.llm.frames import prepare_corpus
from spendwright.llm.suffix_array import longest_previous_factors
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    edge_case_texts,
    random_text,
    read_sample_texts,
    with_null_and_duplicate_ids,
)


def reference_split(texts, min_length: int = 100) -> dict[int, tuple[list, bytes]]:
    """Return the repeated spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = list(map(tuple, spans.tolist())), remaining_bytes
    return results


@pytest.mark.parametrize("seed", range(10))
def test_longest_previous_factors(seed):
    data = bytes(Random(seed).choices([0, 0, 1, 255][: 2 + seed % 3], k=150))
    depth = 1 + 2 * seed
    starts = sorted(Random(seed).sample(range(130), 100))
    prefixes = [data[start : start + depth] for start in starts]
    expected = [
        max(
            (len(commonprefix([prefix, previous])) for previous in prefixes[:i]),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.array(starts), depth
    )
    assert actual.tolist() == expected


def test_split_repeats_handles_edge_cases_and_min_length_boundary(spark):
    passage = random_text(9, 60).encode("ascii", "ignore").decode()
    excerpts = [
        passage[:50],
        passage[50:100],
        passage,
        "<" + passage[:99],
        f"[{passage[7:107]}]",
    ]
    texts = edge_case_texts() | dict(enumerate(excerpts, 20)) | {30: "z" * 50_000}
    actual = index_by_id(
        repeats.split_repeats(
            make_documents(spark, with_null_and_duplicate_ids(texts))
        ),
        "spans",
        "kept",
    )
    assert actual == reference_split(texts)
    assert [actual[doc_id][0] for doc_id in (5, 22, 23, 24)] == [
        [(1, 3000)],
        [],
        [],
        [(1, 101)],
    ]


@pytest.mark.parametrize(("length", "bucket_fragments"), [(100, 3), (12, 1), (1, 2000)])
def test_oversized_buckets_are_split_without_missing_repeats(
    spark, length, bucket_fragments
):
    rng = Random(length)
    lines = [random_text(seed, 2 + seed) for seed in range(14)]
    texts = {
        doc_id: "\n".join(
            rng.choice([*lines, random_text(rng.random(), 5)]) for _ in range(8)
        )
        for doc_id in range(200)
    }
    result_df = repeats.repeated_spans(
        make_documents(spark, texts), length, bucket_fragments
    )
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in reference_split(texts, length).items()
        if spans
    }
    assert index_by_id(result_df, "spans") == expected


def test_task_emits_at_most_two_runs_per_anchor_across_batches(spark):
    docs_df = prepare_corpus(
        make_documents(spark, dict.fromkeys(range(3000), random_text(5, 200)))
    ).coalesce(1)
    runs_df = repeats._extract_anchored_runs(docs_df, 100, 64)
    assert runs_df.groupBy("anchor").count().agg({"count": "max"}).first()[0] == 2


@pytest.mark.parametrize("remembered", [1, 64])
def test_anchor_cache_eviction_does_not_miss_repeats(spark, monkeypatch, remembered):
    monkeypatch.setattr(repeats, "_REMEMBERED_ANCHORS", remembered)
    monkeypatch.setattr(repeats, "MEGABYTE", 2000)
    texts = {
        i: f"{random_text(i % 97, 30)} {random_text(100 + i % 3, 30)}"
        for i in range(150)
    }
    texts |= {200: "\x00" * 100, 201: "\x00" * 100}
    actual = index_by_id(
        repeats.split_repeats(make_documents(spark, texts)), "spans", "kept"
    )
    assert actual == reference_split(texts)


def test_remove_repeats_keeps_utf8_valid_and_drops_fully_duplicated_documents(spark):
    # These two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    texts = {1: "0123456789é", 2: "ab0123456789èc", 3: "0123456789é", 4: None, 5: ""}
    docs_df = make_documents(spark, texts)
    deduplicated_df = repeats.remove_repeats(docs_df, 10)
    assert deduplicated_df.columns == docs_df.columns
    assert index_by_id(deduplicated_df.select("doc_id", "text"), "text") == {
        1: texts[1],
        2: "abc",
        4: None,
        5: "",
    }


def test_repeated_passages_match_reference_on_sample_data(spark, sample_data):
    texts = read_sample_texts(sample_data)
    expected = {
        doc_id: (
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in reference_split(texts).items()
        for size in [len((texts[doc_id] or "").encode())]
    }
    result_df = queries.repeated_passages(spark, sample_data)
    assert (
        index_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
