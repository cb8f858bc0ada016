"""Utilities for flattening text batches into byte arrays and splitting them into words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendwright.llm.arrays import run_starts

SPACE = ord(" ")
MEGABYTE = 1 << 20


def build_translation_table(separator_pattern: bytes, *, lower: bool = True) -> bytes:
    """Build a byte table mapping a regex character class to spaces, optionally lowercasing A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower else table


SPLIT_AT_WHITESPACE = build_translation_table(rb"[\x20\x09-\x0D]")
SPLIT_AT_PUNCTUATION = build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]")


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, up to about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
        if len(ends):
            chunk_ids = (ends - 1) * (ends[-1] // target_bytes + 1) // ends[-1]
            for start, stop in pairwise([*run_starts(chunk_ids), len(batch)]):
                yield batch.slice(start, stop - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one element per segment of ``values``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow array with one list of structs per segment."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(offsets, structs)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts tokenized into words.

    ``data`` holds every word followed by one space. Word ``w`` starts at byte ``bounds[w]``, and
    text ``t`` contains the words from ``first[t]`` up to but excluding ``first[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = SPLIT_AT_WHITESPACE) -> WordBatch:
        raw, offsets = flatten_texts(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        in_word = data != SPACE
        is_word_end = np.roll(in_word, 1) > in_word
        first_word_idx = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        data = data[in_word | is_word_end]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            first_word_idx,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = to_binary_array(self.data, self.bounds).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        distinct, indices = self.distinct()
        digests = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(distinct))[indices]
