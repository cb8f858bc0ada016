"""Logistic context mixing routines (Mahoney, "Adaptive weighing of context models", 2005).

Text is predicted bit by bit. For each order from 0 to 5, the preceding bytes and the known bits
of the current byte are hashed to a slot that counts zeros and ones. Each slot's log odds is an
input to a logistic mixer, whose weight set is selected by a *gate*: the evidence levels of the two
longest contexts. An adaptive map then refines the mixer's output.

A *gram* is a byte and its five preceding bytes, packed into an integer with the last byte most
significant. A byte's prediction depends only on its gram, so each distinct gram is computed once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    chunk_slices,
    hash64,
)
from spendwright.llm.text import WordBatch

NUM_ORDERS = 6
END_MARKER = 0xFF  # This byte never occurs in valid UTF-8.
GRAMS_PER_BATCH = 2048

_PSEUDO_COUNT = np.float32(0.2)
_NUM_LEVELS = 8
_NUM_GATES = _NUM_LEVELS * _NUM_LEVELS
_MAP_BINS = 24
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.08
_BLOCK_BYTES = 256
_TEXTS_PER_BATCH = 8
_ONLINE_LEARNING_RATE = np.float32(0.0002)
_GRAM_CACHE_SIZE = 400_000
_SENTINEL_GRAM = 1 << 8 * NUM_ORDERS

_SHIFTS = np.arange(7, -1, -1)
_BITS = np.arange(256)[:, None] >> _SHIFTS & 1
_SIGNS = (2 * _BITS - 1).astype(np.float32)
# For each byte and bit, a leading 1 followed by the preceding bits of the byte or of the nibble.
_BYTE_NODES = (np.arange(256)[:, None] | 256) >> _SHIFTS + 1
_HALF_NODES = (np.arange(256)[:, None] >> _SHIFTS // 4 * 4 & 15 | 16) >> _SHIFTS % 4 + 1


def extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the grams of all texts as a flat array, and each text's offsets into it.

    Each text is normalized to its words with A-Z lowercased, each followed by a space, and is
    terminated by an end marker.
    """
    words = WordBatch.of(texts)
    context_len = NUM_ORDERS - 1
    starts = words.bounds[words.first]
    stream = np.pad(
        np.insert(words.data, np.repeat(starts, context_len), END_MARKER), (0, 8)
    )
    windows = np.ndarray(len(stream) - 7 - 2 * context_len, "<u8", stream, strides=(1,))
    # Only the first marker between two texts is predicted. The rest pad the next text's context.
    padding_starts = starts[1:-1] + context_len * np.arange(len(starts) - 2) + 1
    grams = np.delete(
        windows, (padding_starts[:, None] + np.arange(context_len - 1)).ravel()
    )
    grams &= (1 << 8 * NUM_ORDERS) - 1
    return grams, lengths_to_offsets(np.diff(starts) + 1)


def _get_last_byte(grams: np.ndarray) -> np.ndarray:
    return (grams >> 8 * (NUM_ORDERS - 1)).astype(np.intp)


def compute_slots(grams: np.ndarray, table_size: int) -> np.ndarray:
    """Return the hash table slot per gram, order and bit. A nibble's four slots are colocated."""
    last_bytes = _get_last_byte(grams)
    shifts = 8 * np.arange(NUM_ORDERS - 1, -1, -1, dtype=np.uint64)
    contexts = hash64(
        (grams[:, None] & (1 << 8 * (NUM_ORDERS - 1)) - 1) >> shifts << 8 | shifts
    )
    nibble_hashes = np.stack(
        [contexts, (contexts ^ (grams >> 8 * NUM_ORDERS - 4)[:, None]) * GOLDEN_GAMMA],
        axis=2,
    )
    bucket_offsets = (nibble_hashes >> 69 - table_size.bit_length() << 4).view(np.int64)
    return np.repeat(bucket_offsets, 4, axis=2) + _HALF_NODES[last_bytes][:, None]


def count_bits(counts: np.ndarray, grams: np.ndarray, frequencies: np.ndarray) -> None:
    """Add grams, weighted by ``frequencies``, to a flat table of zero and one counts per slot."""
    indices = (
        2 * compute_slots(grams, len(counts) // 2)
        + _BITS[_get_last_byte(grams)][:, None]
    )
    np.add.at(
        counts,
        indices.ravel(),
        np.repeat(frequencies.astype(counts.dtype), 8 * NUM_ORDERS),
    )


def compute_evidence(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of a 1 bit and the evidence level (0 if unseen, +1 as counts triple)."""
    level = np.minimum(np.log1p(2 * (zeros + ones)) * np.float32(0.92), _NUM_LEVELS - 1)
    return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)), level.astype(
        np.uint8
    )


def _select_gates(levels: np.ndarray) -> np.ndarray:
    return levels[:, -1].astype(np.intp) * _NUM_LEVELS + levels[:, -2]


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability of the wrong bit, given the log odds of the true bit."""
    return 1 / (1 + np.exp(np.minimum(log_odds, 60)))


@dataclass(frozen=True)
class Mixer:
    """Logistic mixer with per-gate ``weights`` and adaptive map ``corrections`` to the log odds."""

    weights: np.ndarray
    corrections: np.ndarray

    SIZE = _NUM_GATES * NUM_ORDERS + 256 * _MAP_BINS

    @classmethod
    def changed_by(cls, deltas: np.ndarray) -> Mixer:
        """Build a mixer by adding ``SIZE`` parameter deltas to a baseline that averages its inputs."""
        weights, corrections = np.split(
            deltas.astype(np.float32), [_NUM_GATES * NUM_ORDERS]
        )
        return cls(
            weights.reshape(_NUM_GATES, NUM_ORDERS) + np.float32(1 / NUM_ORDERS),
            corrections,
        )

    def mix(self, inputs: np.ndarray, gates: np.ndarray, last_bytes: np.ndarray):
        """Return the mixed log odds of a 1 bit and the adaptive map index, per gram and bit."""
        log_odds = np.einsum("gob,gbo->gb", inputs, self.weights.take(gates, axis=0))
        bins = np.clip(log_odds + _MAP_BINS / 2, 0, _MAP_BINS - 1).astype(np.intp)
        return log_odds, _BYTE_NODES[last_bytes] * _MAP_BINS + bins


def train_mixer(counts: np.ndarray, batches: Iterable[tuple[np.ndarray, np.ndarray]]):
    """Train the mixer with one online AdaGrad pass over grams and their frequencies.

    Each bit is first subtracted from its own counts (leave-one-out), so the mixer learns how
    reliable a context is on unseen text. Returns the parameter deltas and the number of training
    bits that contributed to each.
    """
    deltas, squared_grad_sums, bit_counts = np.zeros((3, Mixer.SIZE))
    for batch_grams, batch_frequencies in batches:
        for start in range(0, len(batch_grams), _TRAINING_BATCH_SIZE):
            grams = batch_grams[start : start + _TRAINING_BATCH_SIZE]
            frequencies = np.repeat(
                batch_frequencies[start : start + _TRAINING_BATCH_SIZE, None], 8, axis=1
            )
            last_bytes = _get_last_byte(grams)
            mixer = Mixer.changed_by(deltas)
            signs = _SIGNS[last_bytes]
            is_one = _BITS[last_bytes][:, None] == 1
            slot_counts = counts.take(compute_slots(grams, len(counts)), axis=0)
            inputs, levels = compute_evidence(
                slot_counts[..., 0] - ~is_one, slot_counts[..., 1] - is_one
            )
            log_odds, map_indices = mixer.mix(
                inputs, gates := _select_gates(levels), last_bytes
            )
            errors = frequencies * signs * _error_probability(signs * log_odds)
            map_errors = (
                frequencies
                * signs
                * _error_probability(
                    signs * (log_odds + mixer.corrections[map_indices])
                )
            )
            weight_indices = (
                gates[:, None] * NUM_ORDERS + np.arange(NUM_ORDERS)[:, None]
            )
            param_indices = np.append(
                weight_indices, _NUM_GATES * NUM_ORDERS + map_indices
            )
            gradient_terms = np.append(inputs * errors[:, None], map_errors)
            bit_frequencies = np.append(
                np.repeat(frequencies, NUM_ORDERS, axis=0), frequencies
            )
            gradient = np.bincount(param_indices, gradient_terms, Mixer.SIZE)
            bit_counts += np.bincount(param_indices, bit_frequencies, Mixer.SIZE)
            squared_grad_sums += gradient**2
            deltas += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums + 1)
    return deltas, bit_counts


@dataclass(frozen=True)
class BitModel:
    """Trained model used for scoring: per-slot log ``odds`` and evidence ``levels``, and a mixer."""

    odds: np.ndarray
    levels: np.ndarray
    mixer: Mixer

    def predictions(self, grams: np.ndarray) -> np.ndarray:
        """Return the true bit's log odds per gram and bit: each input, then the refined output."""
        predictions = np.empty((len(grams), 8, NUM_ORDERS + 1), np.float32)
        for start in range(0, len(grams), GRAMS_PER_BATCH):
            chunk, out = (
                array[start : start + GRAMS_PER_BATCH] for array in (grams, predictions)
            )
            last_bytes = _get_last_byte(chunk)
            slots = compute_slots(chunk, len(self.odds))
            inputs = self.odds.take(slots).astype(np.float32)
            log_odds, map_indices = self.mixer.mix(
                inputs, _select_gates(self.levels.take(slots[:, -2:])), last_bytes
            )
            out[..., :NUM_ORDERS] = inputs.transpose(0, 2, 1)
            out[..., NUM_ORDERS] = log_odds + self.mixer.corrections.take(map_indices)
            out *= _SIGNS[last_bytes][..., None]
        return predictions


class Scorer:
    """Scores batches of text, keeping the model's per-gram predictions in an LRU cache.

    Predictions take 224 bytes per gram. The cache grows if a batch has more distinct grams than
    ``capacity``. Cache contents never affect scores.
    """

    def __init__(self, model: BitModel, capacity: int = _GRAM_CACHE_SIZE) -> None:
        self._model, self._batches = model, 0
        self._start_over(capacity)

    def _start_over(self, capacity: int) -> None:
        # Row 0 stays empty and serves as the sentinel for a cache miss.
        self._predictions = np.empty((capacity + 1, 8, NUM_ORDERS + 1), np.float32)
        self._grams = np.full(capacity + 1, _SENTINEL_GRAM, np.uint64)
        self._last_used = np.zeros(capacity + 1, np.int32)
        self._rows = np.zeros(4 << capacity.bit_length(), np.int32)

    def _hashes(self, grams: np.ndarray) -> np.ndarray:
        return (grams * GOLDEN_GAMMA >> 65 - len(self._rows).bit_length()).view(
            np.int64
        )

    def _remember(self, grams: np.ndarray) -> np.ndarray:
        """Cache predictions for any uncached ``grams`` and return the cache row of each gram.

        Grams are looked up by hash and then compared by value. Hash collisions fall back to a
        full scan of the cache. New grams evict the least recently used rows.
        """
        self._batches += 1
        rows = np.empty(len(grams), np.int32)
        for chunk in chunk_slices(len(grams)):
            cache_rows = self._rows.take(self._hashes(grams[chunk])).astype(np.intp)
            cache_rows *= self._grams.take(cache_rows) == grams[chunk]
            rows[chunk], self._last_used[cache_rows] = cache_rows, self._batches
        misses = np.flatnonzero(rows == 0)
        encoded_misses = pa.array(grams[misses]).dictionary_encode()
        distinct_grams = encoded_misses.dictionary.to_numpy()
        matches = (
            pc.index_in(self._grams, encoded_misses.dictionary).fill_null(-1).to_numpy()
        )
        hit_rows = np.flatnonzero(matches >= 0)
        cache_rows = np.zeros(len(distinct_grams), np.int32)
        cache_rows[matches[hit_rows]], self._last_used[hit_rows] = (
            hit_rows,
            self._batches,
        )

        uncached = np.flatnonzero(cache_rows == 0)
        evictable = np.flatnonzero(self._last_used[1:] < self._batches) + 1
        if len(evictable) < len(uncached):
            self._start_over(
                (len(self._grams) - len(evictable) + len(uncached)) * 17 // 16
            )
            return self._remember(grams)
        cache_rows[uncached] = evictable[
            np.argsort(self._last_used[evictable], kind="stable")[: len(uncached)]
        ]
        for start in range(0, len(uncached), GRAMS_PER_BATCH):
            chunk = uncached[start : start + GRAMS_PER_BATCH]
            self._predictions[cache_rows[chunk]] = self._model.predictions(
                distinct_grams[chunk]
            )
            self._grams[cache_rows[chunk]], self._last_used[cache_rows[chunk]] = (
                distinct_grams[chunk],
                self._batches,
            )
        self._rows[self._hashes(distinct_grams)], rows[misses] = (
            cache_rows,
            cache_rows[encoded_misses.indices.to_numpy()],
        )
        return rows

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits, and its byte count including the end marker.

        Mixing adapts online: each text starts from the trained weights and takes a gradient step
        after each block of bytes. Texts are processed in lockstep but share no state.
        """
        grams, offsets = extract_grams(texts)
        rows = self._remember(grams)
        lengths = np.diff(offsets)
        nats = np.zeros(len(texts))
        for bucket in np.array_split(
            np.argsort(lengths), -(-len(texts) // _TEXTS_PER_BATCH)
        ):
            nats[bucket] = _compute_online_loss(
                self._predictions, rows, offsets[bucket], lengths[bucket]
            )
        return nats / np.log(2), lengths


def _compute_online_loss(
    predictions: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each text's loss in nats.

    ``lengths`` must be ascending, and ``rows`` maps each byte to its row in ``predictions``.
    """
    nats = np.zeros(len(lengths))
    weights = np.zeros((len(lengths), NUM_ORDERS + 1), np.float32)
    # The weights are stored negated so that they give the log odds against the true bit.
    weights[:, NUM_ORDERS] = -1
    block_buffer = np.empty((len(lengths), _BLOCK_BYTES, 8, NUM_ORDERS + 1), np.float32)
    positions = starts[:, None] + np.arange(_BLOCK_BYTES)
    max_log_odds = np.full(8 * _BLOCK_BYTES, 60, "f4")
    ends = lengths.tolist()
    for start in range(0, ends[-1], _BLOCK_BYTES):
        first_active = bisect_left(ends, start + 1)
        first_full = bisect_left(ends, start + _BLOCK_BYTES)
        block_rows = rows[start:].take(positions[first_active:], mode="clip")
        inputs = predictions.take(
            block_rows, axis=0, out=block_buffer[first_active:], mode="clip"
        )
        inputs = inputs.reshape(len(block_rows), -1, NUM_ORDERS + 1)
        errors = (inputs @ weights[first_active:, :, None])[..., 0]
        np.exp(np.minimum(errors, max_log_odds, out=errors), out=errors)
        for text_index in range(first_active, first_full):
            errors[text_index - first_active, 8 * (ends[text_index] - start) :] = 0
        normalizer = 1 + errors
        errors /= normalizer
        nats[first_active:] += np.log(normalizer, out=normalizer).sum(axis=1)
        weights[first_active:, :NUM_ORDERS] -= (
            _ONLINE_LEARNING_RATE * (errors[:, None] @ inputs)[:, 0, :NUM_ORDERS]
        )
    return nats
