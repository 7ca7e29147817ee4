"""Weighted shingles, and a bounded-size prefilter that finds texts that may contain any of an unbounded set of items.

Items are bucketed into eight size classes by shingle count. The prefilter has one Bloom filter per class, each using
one bit of every byte. A window similar to an item shares much of the item's weight, so their first common shingle is
a *leading* shingle: it passes the filter, and starts an item-length span whose filter hits total at least that weight.

The prefilter has no false negatives for leading shingles. Beyond roughly ten million item shingles, only its false
positive rate increases.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.words import Words, sizes_to_offsets, coverage_mask

# Maximum filter size in bytes, which bounds the broadcast size. Must be a power of two.
MAX_SLOTS = 1 << 26
_SLOTS_PER_SHINGLE = 16
_MAX_WORD_WEIGHT = 12
_SIZE_CLASS = "least(length(bin(size)) - 1, 7)"


class Shingles:
    """The weighted shingles of a batch of texts. A span is a range of shingles, indexed by their first words."""

    def __init__(self, words: Words, size: int):
        self.words = words
        self.hashes = self.words.grams(size)
        word_weights = np.minimum(self.words.ends - self.words.starts, _MAX_WORD_WEIGHT)
        self.weights = sum(np.roll(word_weights, -offset) for offset in range(size))
        self.weight_before = sizes_to_offsets(self.weights)
        self.places = self.words.gram_starts(size)
        self.starts = self.words.bounds[:-1]
        self.ends = np.maximum(self.words.bounds[1:] - size + 1, self.starts)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each span."""
        base = starts.min()
        covered = (
            np.flatnonzero(coverage_mask(ends.max() - base, starts - base, ends - base))
            + base
        )
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        sums = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[covered, None].astype(np.int32),
            axis=0,
            out=sums[1:],
        )
        return np.packbits(
            sums[np.searchsorted(covered, ends)]
            > sums[np.searchsorted(covered, starts)]
        ).view(np.uint64)

    def multiset(self, start: int, end: int) -> dict[int, int]:
        """Return the total weight of each distinct shingle in a span."""
        weights: dict[int, int] = defaultdict(int)
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            weights[shingle] += weight
        return weights

    def leading(self, hits: np.ndarray, size: int, min_weight: float) -> np.ndarray:
        """Filter sorted ``hits`` to those starting a span of ``size`` whose hits total at least ``min_weight``."""
        prefix_sums = sizes_to_offsets(self.weights[hits])
        ends = np.minimum(hits + size, self.ends[self.words.owners[hits]])
        return hits[
            prefix_sums[np.searchsorted(hits, ends)] - prefix_sums[:-1]
            >= min_weight - 1e-9
        ]


class _SizeClass(NamedTuple):
    bit: int
    longest: int
    lightest: int


@dataclass(frozen=True)
class ShingleFilter:
    """Bloom filters packed into ``slots``, with the size classes present for each shingle width."""

    slots: np.ndarray
    classes: dict[int, list[_SizeClass]]

    @classmethod
    def build(cls, item_shingles: DataFrame, n_shingles: int) -> ShingleFilter:
        """Build from materialized rows of ``shingle``, ``width`` in words, and the item's ``size`` and ``weight``."""
        classes = defaultdict(list)
        class_stats = item_shingles.groupBy("width", F.expr(_SIZE_CLASS)).agg(
            F.max("size"), F.min("weight")
        )
        for width, *size_class in class_stats.collect():
            classes[width].append(_SizeClass(*size_class))

        n_slots = min(_SLOTS_PER_SHINGLE << n_shingles.bit_length(), MAX_SLOTS)
        slots = (
            F.shiftright("shingle", shift).bitwiseAND(n_slots - 1) for shift in (0, 32)
        )
        shingle_slots = item_shingles.select(
            "size", F.explode(F.array(*slots)).alias("slot")
        )
        bits = F.expr(
            f"bit_or(shiftleft(1L, int(slot % 8) * 8 + {_SIZE_CLASS})) AS bits"
        )
        nonzero_words = (
            shingle_slots.groupBy(F.expr("int(slot div 8) AS word")).agg(bits).toArrow()
        )
        bitmap = np.zeros(n_slots // 8, "<i8")
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bitmap.view(np.uint8), dict(classes))

    def leading(
        self, words: Words, min_overlap: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and hashes of candidate leading shingles, deduplicated and sorted by text.

        A candidate may start a span that shares at least the fraction ``min_overlap`` of an item's weight.
        """
        candidates = [np.empty((2, 0), np.int64)]
        mask = len(self.slots) - 1
        for width, classes in self.classes.items():
            shingles = Shingles(words, width)
            hits = shingles.places[
                self.slots[shingles.hashes[shingles.places] & mask] > 0
            ]
            class_bits = (
                self.slots[shingles.hashes[hits] & mask]
                & self.slots[shingles.hashes[hits] >> 32 & mask]
            )
            for bit, max_size, min_weight in classes:
                starts = shingles.leading(
                    hits[class_bits >> bit & 1 > 0], max_size, min_overlap * min_weight
                )
                candidates.append(
                    [words.owners[starts], shingles.hashes[starts].view(np.int64)]
                )
        return tuple(np.unique(np.hstack(candidates), axis=1).copy())
