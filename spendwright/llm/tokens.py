"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendwright.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges
from spendwright.llm.text import SPACE, to_binary_array, flatten_texts

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ID_TYPE = np.dtype("<u4")
_REMEMBERED_BYTES = 96 << 20
_STRINGS_PER_CALL = 512
_WORDS_PER_STRING = 32
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the end-of-document token ID.

    Set ``word_local`` for a tokenizer that splits its input before whitespace and between a
    letter and a period or comma, and adds no prefix, as the usual byte-level BPE patterns do.
    The token IDs are unchanged, but each worker encodes a distinct word only once.
    """

    path: str
    end_id: int
    word_local: bool = False

    def encoder(self, spark: SparkSession) -> Encode:
        """Return an executor-side function that maps texts to flat token IDs and per-text offsets.

        The file is read on the driver and broadcast, so executors do not need a local copy.
        """
        tokenizer_broadcast = spark.sparkContext.broadcast(
            {"json": Path(self.path).read_text("utf-8")}
        )
        end_id, word_local = self.end_id, self.word_local

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # Workers reuse broadcast values across tasks, so cache the encoder in the value.
            state = tokenizer_broadcast.value
            if "encoder" not in state:
                state["encoder"] = _CachingEncoder(state["json"])
            ids, offsets = (
                state["encoder"].by_word if word_local else state["encoder"].whole
            )(texts)
            return np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no word-local token can span, including text boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_offsets[_IS_ALPHANUMERIC[data[punct_offsets - 1]]]] = True
    # Do not split whitespace runs. Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    space_offsets = np.flatnonzero((data[3:] == SPACE) | (data[3:] == ord("\n"))) + 3
    may_follow_space = (data[space_offsets - 1] <= SPACE) | (
        data[space_offsets - 2] == 0xC2
    )
    may_follow_space |= data[space_offsets - 3] - np.uint8(0xE1) < 3
    is_boundary[space_offsets[~may_follow_space]] = True
    return np.flatnonzero(is_boundary)


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token ID, or None if the tokenizer normalizes or is not byte-level."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    token_to_id = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(token_to_id.values(), default=0) + 1, np.int64)
    byte_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    return byte_lengths


def _append_to_buffer(values: np.ndarray, new_values: np.ndarray) -> np.ndarray:
    """Append ``new_values`` to ``values``, over-allocating the buffer for later appends."""
    buffer = values if values.base is None else values.base
    size = len(values) + len(new_values)
    if size > len(buffer):
        buffer = np.empty(2 * size, values.dtype)
        buffer[: len(values)] = values
    buffer[len(values) : size] = new_values
    return buffer[:size]


class _CachingEncoder:
    """A tokenizer with a size-limited cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = _get_token_byte_lengths(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._bytes, self._bounds = np.empty(0, np.uint8), np.zeros(1, np.int64)
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)
        # Lookup index: word hashes in ascending order, and the cache row for each hash.
        self._hashes, self._rows = np.empty(0, np.int64), np.empty(0, np.int32)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, ID_TYPE)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts.slice(start, _STRINGS_PER_CALL).to_numpy(zero_copy_only=False)
            strings = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_texts(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_rows = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[cache_rows]
        lengths = self._offsets[cache_rows + 1] - starts
        id_chunks = [np.empty(0, ID_TYPE)]
        id_offsets = np.zeros(len(word_offsets), np.int64)
        for chunk in chunk_slices(len(word_indices)):
            counts = lengths.take(word_indices[chunk])
            id_chunks.append(
                self._ids.take(concat_ranges(starts.take(word_indices[chunk]), counts))
            )
            id_offsets[1:][chunk] = id_offsets[chunk.start] + np.cumsum(counts)
        return (
            np.concatenate(id_chunks),
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``whole``, but concatenate words to reduce per-string tokenizer overhead.

        Words are concatenated only where no token can span the boundary, and the IDs are split
        back into words using token byte lengths. If the lengths do not align, as with invalid
        UTF-8, fall back to encoding each word separately.
        """
        if self._sizes is None:
            return self.whole(words)
        data, word_offsets = flatten_texts(words)
        is_split = ~np.isin(
            word_offsets, _find_word_boundaries(data, word_offsets[:1]), kind="table"
        )
        is_split[::_WORDS_PER_STRING] = True
        ids, _ = self.whole(to_binary_array(data, word_offsets[is_split]))
        byte_offsets = lengths_to_offsets(self._sizes.take(ids))
        id_offsets = np.searchsorted(byte_offsets, word_offsets)
        if byte_offsets[-1] == len(data) and np.array_equal(
            byte_offsets[id_offsets], word_offsets
        ):
            return ids, id_offsets
        return self.whole(words)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache row for each of the distinct ``words``, encoding and caching any misses.

        Each word is looked up by hash and then compared in full, so no other cached word is read.
        """
        cache_arrays = (
            self._bytes,
            self._bounds,
            self._ids,
            self._offsets,
            self._hashes,
            self._rows,
        )
        if sum(array.nbytes for array in cache_arrays) > _REMEMBERED_BYTES:
            self._forget()
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_rows = np.full(len(words), -1)
        if len(self._rows):
            cache_rows[order] = self._rows.take(positions, mode="clip")
            candidates = to_binary_array(self._bytes, self._bounds).take(cache_rows)
            cache_rows[
                pc.not_equal(candidates, words).to_numpy(zero_copy_only=False)
            ] = -1
        is_miss = cache_rows[order] < 0
        miss_indices = order[is_miss]
        positions = positions[is_miss]
        cache_rows[miss_indices] = len(self._rows) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._rows = np.insert(self._rows, positions, cache_rows[miss_indices])
        ids, id_offsets = self._joined(new_words := words.take(miss_indices))
        data, word_offsets = flatten_texts(new_words)
        self._bounds = _append_to_buffer(
            self._bounds, word_offsets[1:] + len(self._bytes)
        )
        self._bytes = _append_to_buffer(self._bytes, data)
        self._offsets = _append_to_buffer(
            self._offsets, id_offsets[1:] + len(self._ids)
        )
        self._ids = _append_to_buffer(self._ids, ids)
        return cache_rows
