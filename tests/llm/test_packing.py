"""Test token IDs against the underlying tokenizer, and packing against reference bin packing."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendwright.llm import packing, queries
from tests.builders import make_df
from tests.compare import values
from tests.llm.corpora import (
    make_documents,
    edge_case_texts,
    read_sample_texts,
    with_null_and_duplicate_ids,
)


def reference_token_ids(vocabulary, texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    inputs = [text or "" for text in texts.values()]
    encodings = tokenizer.encode_batch(inputs, add_special_tokens=False)
    return {
        doc_id: [*encoding.ids, vocabulary.end_id]
        for doc_id, encoding in zip(texts, encodings)
    }


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_chunks(texts, capacity: int) -> list[tuple]:
    return sorted(
        (doc_id, start // capacity, start, len(chunk), as_bytes(chunk))
        for doc_id, ids in reference_token_ids(queries.word_vocabulary(), texts).items()
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    )


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    token_counts: dict[int, int] = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    return sorted(token_counts.values())


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append(large_items.pop())
        if candidates := [
            length for length in large_items if bins[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            bins[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [used for used in bins if used + length <= capacity]:
            bins[bins.index(max(candidates))] += length
        else:
            bins.append(length)
    return sorted(bins)


@pytest.mark.parametrize("make", [queries.word_vocabulary, queries.byte_vocabulary])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, make):
    monkeypatch.setattr("spendwright.llm.tokens._REMEMBERED_BYTES", 60_000)
    rng, vocabulary = Random(1), make()
    fragments = [*"   \n\n\t\r.,,!'aZ9é́Σ日—\x1c\x85\xa0  　", "'s", "<|endoftext|>"]
    encode_by_word = vocabulary.encoder(spark)
    encode_full_text = replace(vocabulary, word_local=False).encoder(spark)
    for _ in range(4):
        texts = {
            doc_id: "".join(rng.choices(fragments, k=rng.randrange(30)))
            for doc_id in range(1000)
        }
        for encode in (encode_by_word, encode_full_text):
            ids, offsets = encode(pa.array(texts.values(), pa.binary()))
            actual = [
                doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
            ]
            assert actual == list(reference_token_ids(vocabulary, texts).values())


@pytest.mark.parametrize("seed", range(40))
def test_packing_plan_matches_reference_bin_packing(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 3, 12, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=9), k=rng.randrange(150)
    )
    counts = Counter(lengths)
    placements = []
    ranks = []
    for (
        size,
        rank,
        num_chunks,
        first_seq,
        chunks_per_seq,
        offset,
    ) in packing.plan_sequences(counts, capacity):
        placements += [
            (first_seq + i // chunks_per_seq, offset + i % chunks_per_seq * size, size)
            for i in range(num_chunks)
        ]
        ranks += [(size, rank + i) for i in range(num_chunks)]
    assert sequence_lengths(placements) == reference_bin_packing(lengths, capacity)
    assert sorted(ranks) == sorted(
        (size, i) for size, n in counts.items() for i in range(n)
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = Random(2)
    histogram = {length: rng.randrange(10**10) for length in range(1, 4097)}
    assert len(packing.plan_sequences(histogram, 4096)) < 4 * 4096


def test_edge_case_documents_are_chunked_and_packed_without_losing_tokens(spark):
    texts = edge_case_texts()
    docs_df = make_documents(spark, with_null_and_duplicate_ids(texts))
    packed_df = packing.pack(
        packing.tokenize_into_pieces(docs_df, queries.word_vocabulary(), 64), 64, 50
    )
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == reference_chunks(texts, 64)
    placements = values(packed_df, "sequence_id", "offset", "length", "ids")
    assert sequence_lengths([row[:3] for row in placements]) == reference_bin_packing(
        [row[2] for row in placements], 64
    )
    token_stream = b"".join(
        ids
        for _, ids in values(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert token_stream == b"".join(row[3] for row in placements)


def test_pack_preserves_extra_columns_and_duplicate_chunks(spark):
    schema = "doc_id long, piece int, length long, rank string, offset string"
    packed_df = packing.pack(
        make_df(spark, schema, [(None, 0, 2, "mine", "old")] * 3), 4
    )
    assert values(packed_df, "sequence_id", "offset", "rank") == [
        (0, 0, "mine"),
        (0, 2, "mine"),
        (1, 0, "mine"),
    ]
    with pytest.raises(ValueError, match="from 1 to 4"):
        packing.plan_sequences({5: 1}, 4)


def test_packing_is_near_optimal_on_sample_data(spark, sample_data):
    packed_rows = queries.best_fit_packing(spark, sample_data).toArrow().to_pylist()
    chunks = reference_chunks(read_sample_texts(sample_data), 4096)
    expected = [(*row[:4], zlib.crc32(row[4])) for row in chunks]
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == expected
    lengths = sequence_lengths(
        [(row["sequence_id"], row["offset"], row["length"]) for row in packed_rows]
    )
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2
