"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendwright.llm.arrays import lengths_to_offsets, chunk_slices, run_starts, hash64
from spendwright.llm.tokens import ID_TYPE

# Storing a rule takes three integers, so it only saves space if used at least four times.
MIN_PAIR_COUNT = 4
MIN_SAVING = 0.005


def _sort_with_positions(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sort ``codes`` in place and return ``positions`` (initially ascending) reordered to match."""
    position_bits = int(positions[-1]).bit_length()
    if int(codes.max()).bit_length() + position_bits > 64 or position_bits > 31:
        order = np.argsort(codes)
        codes[:] = codes[order]
        return positions[order]
    # Sorting packed integers is several times faster than an argsort or a hash table.
    codes <<= position_bits
    codes |= positions.view(np.uint64)
    codes.sort()
    order = codes.astype(np.int32)
    order &= (1 << position_bits) - 1
    codes >>= position_bits
    return order


def _find_frequent_codes(
    codes: np.ndarray, min_uses: int, positions: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codes that occur at least ``min_uses`` times, their counts and an index array.

    The index array maps each position to its frequent code, or to -1 for rare codes and unlisted
    positions. ``positions`` must be ascending. Sorts ``codes`` in place.
    """
    positions = np.arange(len(codes)) if positions is None else positions
    order = _sort_with_positions(codes, positions)
    shifted = codes[max(min_uses, 1) - 1 :]
    has_min_run = shifted == codes[: len(shifted)]
    is_boundary = np.ones(len(codes) + 1, bool)
    np.not_equal(codes[1:], codes[:-1], out=is_boundary[1:-1])
    min_run_length = len(is_boundary) - len(has_min_run)
    starts = np.flatnonzero(has_min_run & is_boundary[:-min_run_length])
    stops = np.flatnonzero(has_min_run & is_boundary[min_run_length:]) + min_run_length
    # In sorted order, ranges of rare codes alternate with runs of frequent codes.
    labels = np.full(2 * len(starts) + 1, -1, np.int32)
    labels[1::2] = np.arange(len(starts))
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(codes)
    )
    indices = np.full(positions[-1] + 1, -1, np.int32)
    indices[order] = np.repeat(labels, lengths)
    return codes[starts], stops - starts, indices


def _encode_pairs(symbols: np.ndarray, positions: np.ndarray, base: int) -> np.ndarray:
    """Encode the symbol pairs starting at ``positions`` as ``left * base + right``."""
    codes = np.empty(len(positions), np.uint64)
    for chunk in chunk_slices(len(positions)):
        codes[chunk] = symbols.take(positions[chunk]) * np.uint64(base) + symbols[
            1:
        ].take(positions[chunk])
    return codes


def _select_non_overlapping_pairs(
    pair_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the positions of frequent pairs that do not overlap a higher-priority pair."""
    tiebreak = (hash64(np.arange(len(counts))) >> 33).view(np.int64)
    # Rare pairs have index -1, which selects the last entry, so leave its rank at 0.
    ranks = np.zeros(len(counts) + 1, np.int32)
    ranks[np.argsort(counts << 31 | tiebreak)] = np.arange(1, len(ranks))
    priority = np.empty(len(pair_ids), np.int32)
    for chunk in chunk_slices(len(pair_ids)):
        priority[chunk] = ranks.take(pair_ids[chunk])
    is_selected = priority > 0
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    is_selected[1:] &= priority[1:] >= priority[:-1]
    # Adjacent pairs are both selected only on a tie, as in a run of one symbol. Keep alternate ones.
    tied = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    tie_indices = np.arange(len(tied))
    starts = run_starts(tied - tie_indices)
    index_in_run = tie_indices - np.repeat(starts, np.diff(starts, append=len(tied)))
    is_selected[tied[index_in_run % 2 == 0]] = False
    return np.flatnonzero(is_selected)


def _compact_arrays(drop_indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Compact equal-length arrays in place, removing the elements at ``drop_indices``."""
    keep_mask, end = np.ones(len(arrays[0]), bool), 0
    keep_mask[drop_indices] = False
    for chunk in chunk_slices(len(keep_mask)):
        keep_indices = np.flatnonzero(keep_mask[chunk])
        for values in arrays:
            values[end : end + len(keep_indices)] = values[chunk].take(keep_indices)
        end += len(keep_indices)
    return [values[:end] for values in arrays]


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols``, where values >= ``first_rule`` are nonterminals.

    Symbol ``first_rule + r`` expands to the pair ``rules[r]`` and decodes to ``lengths[r]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        min_uses: int = MIN_PAIR_COUNT,
        min_saving: float = MIN_SAVING,
    ) -> Grammar:
        """Compress ``ids`` by replacing frequent pairs with new symbols, many pairs per pass.

        Stops when no pair can be replaced ``min_uses`` times, or when a pass shortens the sequence
        by less than the fraction ``min_saving``. Compression is lossless in either case.
        """
        symbols = ids.astype(ID_TYPE)
        first_rule = int(ids.max(initial=0)) + 1
        grammar = cls(
            first_rule, np.empty((0, 2), ID_TYPE), np.empty(0, ID_TYPE), symbols
        )
        candidates = np.arange(len(symbols) - 1)
        while len(candidates):
            previous_length = len(grammar.symbols)
            grammar, candidates = grammar._with_more_rules(candidates, min_uses)
            if len(grammar.symbols) >= previous_length * (1 - min_saving):
                break
        return grammar

    def _with_more_rules(
        self, candidates: np.ndarray, min_uses: int
    ) -> tuple[Grammar, np.ndarray]:
        """Run one replacement pass over the pairs starting at ``candidates``.

        Returns the new grammar and the candidate positions for the next pass. A pair of existing
        symbols never becomes more frequent, so rare pairs are not recounted. The new grammar reuses
        this grammar's symbol array and mutates it in place.
        """
        symbols = self.symbols
        base = self.first_rule + len(self.rules)
        codes, counts, pair_ids = _find_frequent_codes(
            _encode_pairs(symbols, candidates, base), min_uses, candidates
        )

        positions = _select_non_overlapping_pairs(pair_ids, counts)
        selected_ids = pair_ids.take(positions).astype(np.intp)
        is_rule = np.bincount(selected_ids, minlength=len(counts)) >= min_uses
        replaced = np.flatnonzero(is_rule.take(selected_ids))
        positions = positions.take(replaced)
        new_symbols = (base + np.cumsum(is_rule) - 1).astype(ID_TYPE)
        symbols[positions] = new_symbols.take(selected_ids).take(replaced)
        rules = np.column_stack(np.divmod(codes[is_rule], base)).astype(ID_TYPE)

        is_candidate = np.zeros(len(symbols), bool)
        is_candidate[: len(pair_ids)], is_candidate[positions - 1] = pair_ids >= 0, True
        symbols, is_candidate = _compact_arrays(positions + 1, symbols, is_candidate)
        grammar = Grammar(
            self.first_rule,
            np.concatenate([self.rules, rules]),
            np.concatenate(
                [self.lengths, self._spans(rules).sum(axis=1, dtype=ID_TYPE)]
            ),
            symbols,
        )
        return grammar, np.flatnonzero(is_candidate[:-1])

    def _spans(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of token ids that each symbol expands to."""
        length_indices = symbols.astype(np.int64) - (self.first_rule - 1)
        return np.insert(self.lengths, 0, 1).take(length_indices, mode="clip")

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        offsets = lengths_to_offsets(self._spans(self.symbols))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        if start >= stop:
            return np.empty(0, ID_TYPE)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], ID_TYPE)
        for chunk in chunk_slices(len(symbols)):
            self._expand(symbols[chunk], positions[chunk], ids)
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expand(
        self, symbols: np.ndarray, positions: np.ndarray, ids: np.ndarray
    ) -> None:
        """Write each symbol's expansion into ``ids``, starting at its position."""
        while len(symbols):
            # Nonterminals are overwritten by their left child in the next iteration.
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminals] - self.first_rule, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = positions[nonterminals]
            positions = np.concatenate([positions, positions + self._spans(left)])
