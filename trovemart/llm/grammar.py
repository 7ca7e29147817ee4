"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard's token ids.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. In this implementation, each
pass replaces every pair that is more frequent than both pairs it overlaps. These replacements cannot conflict, so a
pass takes only a few vectorised operations and a few dozen passes are enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from trovemart.llm.words import GOLDEN_RATIO, sizes_to_offsets, mix64, run_start_mask

# A rule takes three integers to store and saves one per use.
MIN_USES = 4


@dataclass
class Grammar:
    """Re-Pair production rules. Symbols below ``first_rule`` are token ids. Symbol ``first_rule + i`` expands to
    ``left[i]`` followed by ``right[i]``, for a total of ``lengths[i]`` token ids."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    @cached_property
    def symbol_lengths(self) -> np.ndarray:
        """The number of token ids that each symbol expands to."""
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode ``symbols`` to the token ids in ``[start, stop)``, without expanding rules outside that range."""
        offsets = sizes_to_offsets(self.symbol_lengths[symbols])
        size = max(0, min(offsets[-1], offsets[-1] if stop is None else stop) - start)
        ids = np.empty(size, np.uint32)
        positions = offsets[:-1] - start
        while size and len(symbols):
            if size < offsets[-1]:
                in_range = (positions < size) & (
                    positions + self.symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # Rule symbols are written as placeholders and overwritten once their first token id is known.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminal_idx] - self.first_rule
            positions = positions[nonterminal_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self.symbol_lengths[left]]
            )
        return ids


def compress(
    ids: np.ndarray, doc_lengths: np.ndarray, min_uses: int = MIN_USES
) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Compress concatenated documents and return the grammar, the compressed symbols and the symbol count per document.

    Rules never span document boundaries, so each document can be expanded independently. ``doc_lengths`` gives the
    number of token ids in each document, which must be at least one.
    """
    symbols = ids.astype(np.int64)
    offsets = sizes_to_offsets(doc_lengths)
    first_rule = int(symbols.max(initial=0)) + 1
    lengths = np.ones(first_rule, np.int64)
    left_symbols = [symbols[:0]]
    right_symbols = [symbols[:0]]
    keep_mask = np.ones(len(ids), bool)
    # Positions of the left and right symbol of each candidate pair. Infrequent pairs are pruned permanently, since
    # any later pair that contains them cannot be more frequent.
    left_pos = np.delete(np.arange(len(ids)), offsets[1:] - 1)
    right_pos = left_pos + 1
    while len(left_pos):
        symbol_bits = len(lengths).bit_length()
        pairs, frequent_idx, pair_ids = _find_frequent_values(
            symbols[left_pos] << symbol_bits | symbols[right_pos], min_uses
        )
        left_pos = left_pos[frequent_idx]
        right_pos = right_pos[frequent_idx]
        overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
        selected_idx = _select_non_overlapping_pairs(
            pairs, pair_ids, overlaps_next[:-1]
        )
        is_rule = np.bincount(pair_ids[selected_idx], minlength=len(pairs)) >= min_uses
        if not is_rule.any():
            break
        selected_idx = selected_idx[is_rule[pair_ids[selected_idx]]]
        symbols[left_pos[selected_idx]] = (np.cumsum(is_rule) + len(lengths) - 1)[
            pair_ids[selected_idx]
        ]
        keep_mask[right_pos[selected_idx]] = False
        left_symbols.append(pairs[is_rule] >> symbol_bits)
        right_symbols.append(pairs[is_rule] & (1 << symbol_bits) - 1)
        lengths = np.concatenate(
            [lengths, lengths[left_symbols[-1]] + lengths[right_symbols[-1]]]
        )
        overlapping_idx = selected_idx[overlaps_next[selected_idx]]
        left_pos[overlapping_idx + 1] = left_pos[overlapping_idx]
        is_candidate = np.ones(len(left_pos), bool)
        is_candidate[selected_idx] = False
        remaining_idx = np.flatnonzero(is_candidate)
        left_pos = left_pos[remaining_idx]
        right_pos = right_pos[remaining_idx]
    positions = np.flatnonzero(keep_mask)
    grammar = Grammar(
        first_rule,
        np.concatenate(left_symbols),
        np.concatenate(right_symbols),
        lengths[first_rule:],
    )
    return grammar, symbols[positions], np.diff(np.searchsorted(positions, offsets))


def _select_non_overlapping_pairs(
    pairs: np.ndarray, pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of pair occurrences that outrank those they overlap, by frequency with a hash tie-breaker."""
    # In a run of identical symbols, only every other pair counts.
    repeat_idx = np.flatnonzero(overlaps_next & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(repeat_idx - np.arange(len(repeat_idx))), repeat_idx, 0)
    )
    skipped_idx = repeat_idx[(repeat_idx - run_starts) % 2 == 0]
    counts = np.bincount(pair_ids, minlength=len(pairs)) - np.bincount(
        pair_ids[skipped_idx], minlength=len(pairs)
    )
    priorities = (counts << 31 | (mix64(pairs.view(np.uint64)) >> 33).view(np.int64))[
        pair_ids
    ]
    priorities[skipped_idx] = -1
    is_selected = priorities >= 0
    outranks_next = priorities[:-1] >= priorities[1:]
    is_selected[:-1] &= ~overlaps_next | outranks_next
    is_selected[1:] &= ~overlaps_next | ~outranks_next
    return np.flatnonzero(is_selected)


def _find_frequent_values(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values seen at least ``min_count`` times, their input positions and inverse indices."""
    table, slots = _build_hash_table(values)
    is_frequent = np.bincount(slots) >= min_count
    frequent_slots = np.flatnonzero(is_frequent)
    positions = np.flatnonzero(is_frequent[slots])
    frequent_slots = frequent_slots[np.argsort(table[frequent_slots])]
    slot_to_index = np.empty(len(table), np.int64)
    slot_to_index[frequent_slots] = np.arange(len(frequent_slots))
    return table[frequent_slots], positions, slot_to_index[slots[positions]]


def _build_hash_table(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash table that gives each distinct value its own slot, and each value's slot. This avoids a sort.

    Values overwritten in a hash collision go into a smaller overflow table, which is appended.
    """
    bits = max(1, len(values).bit_length() - 1)
    slots = (values.view(np.uint64) * GOLDEN_RATIO >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.int64)
    table[slots] = values
    collision_idx = np.flatnonzero(table[slots] != values)
    if not len(collision_idx):
        return table, slots
    overflow, overflow_slots = _build_hash_table(values[collision_idx])
    slots[collision_idx] = overflow_slots + len(table)
    return np.concatenate([table, overflow]), slots
