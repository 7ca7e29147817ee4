"""Tokenize small batches of text into words and word n-grams, represented as NumPy arrays of 64-bit hashes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

# A word is a run of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
SPACES = b" \t\n\v\f\r"
_IS_WORD_BYTE = np.array([byte not in SPACES for byte in range(256)])
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorized, eight bytes at a time, for words up to this length. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
# The Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes or small integers into one hash."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO
        + second.astype(np.uint64)
        + 1
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_matching_indices(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``keys`` of every pair of equal values. ``keys`` must be sorted."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.searchsorted(keys, queries)
    matched = np.flatnonzero(keys[np.minimum(starts, len(keys) - 1)] == queries)
    counts = np.searchsorted(keys, queries[matched], "right") - starts[matched]
    return np.repeat(matched, counts), expand_ranges(starts[matched], counts)


def read_prefix_uint64(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a uint64. ``data`` must extend eight bytes past every start."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each span of ``data``, which must be padded as required by :func:`read_prefix_uint64`."""
    hashes = combine_hashes(lengths + seed, read_prefix_uint64(data, starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            read_prefix_uint64(data, starts[pending] + offset, remaining),
        )
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]], seed
        )
    return hashes


@dataclass
class Words:
    """A tokenized batch of texts. Words are indexed across the batch: text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Tokenize UTF-8 texts on whitespace, without normalization."""
        data, text_starts = _concat_texts(texts)
        return cls._split(
            data, text_starts, _IS_WORD_BYTE.take(np.frombuffer(data, np.uint8))
        )

    @classmethod
    def folded(cls, texts: Sequence[bytes], split_unspaced: bool = False) -> Words:
        """Tokenize texts into alphanumeric runs after NFKC normalization and case folding, dropping punctuation.

        With ``split_unspaced``, each character of a script written without spaces is a separate word.
        """
        normalized = (
            unicodedata.normalize("NFKC", text.decode(errors="replace"))
            for text in texts
        )
        if split_unspaced:
            normalized = (
                (
                    text
                    if text.isascii()
                    else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
                )
                for text in normalized
            )
        data, text_starts = _concat_texts(
            [text.casefold().encode() for text in normalized]
        )
        octets = np.frombuffer(data, np.uint8)
        in_word = _IS_LETTER_BYTE.take(octets)
        # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80, and CJK punctuation with E3 80.
        symbol_starts = np.flatnonzero(octets == 0xC2)
        punct_starts = np.flatnonzero((octets | 1) == 0xE3)
        in_word[symbol_starts[:, None] + np.arange(2)] = False
        in_word[
            punct_starts[octets[punct_starts + 1] == 0x80][:, None] + np.arange(3)
        ] = False
        return cls._split(data, text_starts, in_word)

    @classmethod
    def _split(cls, data: bytes, text_starts: np.ndarray, in_word: np.ndarray) -> Words:
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Only the hashes at :meth:`gram_starts` are valid."""
        hashes, width = self.hashes, 1
        while width < size:
            step = min(width, size - width)
            hashes = combine_hashes(hashes, np.roll(hashes, -step))
            width = width + step
        return hashes

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``size`` words that lie within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def passage(self, start: int, end: int) -> bytes:
        """Return the text spanning the word indices ``[start, end)``."""
        return self.data[self.starts[start] : self.ends[end - 1]]


def _concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return a buffer of the newline-prefixed texts, padded for eight-byte reads, and each text's start offset."""
    return (
        b"\n".join([b"", *texts, b"\n" * 8]),
        sizes_to_offsets([len(text) + 1 for text in texts]) + 1,
    )
