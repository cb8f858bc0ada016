"""Test SimHash clustering against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from spendwright.llm import queries, simhash
from spendwright.llm.components import find_connected_components
from tests.builders import make_df
from tests.llm.corpora import (
    index_by_id,
    make_documents,
    reference_connected_components,
    edge_case_texts,
    reference_words,
    read_sample_texts,
    with_null_and_duplicate_ids,
)


def reference_fingerprint(text: str | None) -> int:
    words = reference_words(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, similar_pairs)


def test_fingerprints_and_clusters_match_reference_on_edge_cases(spark):
    texts = edge_case_texts() | {8: "two even votes on each", 9: "ONE"}
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters_df = simhash.cluster_near_duplicates(
        make_documents(spark, with_null_and_duplicate_ids(texts))
    )
    actual = index_by_id(clusters_df, "fingerprint", "component_id")
    assert {doc_id: row[0] % 2**64 for doc_id, row in actual.items()} == fingerprints
    assert {doc_id: row[1] for doc_id, row in actual.items()} == reference_groups(
        fingerprints
    )
    assert (actual[1], actual[9][1]) == ((0, -3), 2)


@pytest.mark.parametrize(
    ("distance", "segments", "tile"), [(4, None, 40), (4, 2, 9999), (1, 3, 9999)]
)
def test_finds_all_similar_pairs_regardless_of_partitioning(
    spark, distance, segments, tile
):
    rng, fingerprints = Random(distance), []

    def flip_random_bits(center: int, num_flips: int) -> int:
        return center ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    for num_flips in [distance, distance + 1] * 300:
        fingerprints += [
            center := rng.getrandbits(64),
            flip_random_bits(center, num_flips),
        ]
    fingerprints += [flip_random_bits(2**64 - 1, rng.randrange(6)) for _ in range(600)]
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    fingerprints_df = make_df(spark, "doc_id long, fingerprint long", rows)
    actual = index_by_id(
        simhash.cluster_by_hamming_distance(fingerprints_df, distance, segments, tile),
        "component_id",
    )
    assert actual == reference_groups(dict(enumerate(fingerprints)), distance)


def test_components_match_reference_when_edges_span_multiple_tasks(spark):
    rng = Random(3)
    edges = [(i, i + 1) for i in range(-200, 200)] + [
        (900, leaf) for leaf in range(500, 900)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    actual = index_by_id(
        find_connected_components(make_df(spark, "a long, b long", edges), 100),
        "component_id",
    )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_clusters_match_reference_on_sample_data(spark, sample_data):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_sample_texts(sample_data).items()
    }
    components = reference_groups(fingerprints)
    actual = index_by_id(
        queries.simhash_groups(spark, sample_data), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    }
