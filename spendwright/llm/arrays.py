"""Small NumPy building blocks for the work inside a task."""

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_CHUNK_SIZE = 1 << 15


def chunk_slices(length: int) -> list[slice]:
    """Slices that cover an array, so short that temporary results stay in the CPU's cache."""
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    ]


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread, one-to-one unsigned 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, 0 for an empty one. It doesn't depend on the other segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions whose value differs from the one before, the first position included."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return np.flatnonzero(differs)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, in about log2(size) passes."""
    hashes = values.astype(np.uint64) * GOLDEN_GAMMA
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        multiplier = hash64(np.array([covered]))[0] << 3 | 3
        hashes = hashes[:-step] * multiplier + hashes[step:]
        covered += step
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the least; the leftmost on a tie."""
    least = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _LOW_32_MASK).view(np.int64)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union-find in bulk: label each node with the smallest one that it is now connected to.

    Start from ``np.arange(nodes)``, and pass the result back in to add more links.
    """
    while (apart := labels[left] != labels[right]).any():
        left = labels[left[apart]]
        right = labels[right[apart]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
    return labels
