"""Text statistics used by both the quality rules and the quality ranker."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from trovemart.llm.words import SPACES, Words, combine_hashes, coverage_mask

# N-gram size, in words, used to detect repetition.
REPEAT_WINDOW = 5

# Character-count measures. Characters are classified by their leading UTF-8 byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in SPACES and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_letters": string.ascii_letters.encode()
    + bytes(byte for byte in range(0xC3, 0xEE) if byte != 0xE2),
    "n_wide_chars": bytes(range(0xE0, 0x100)),
    "n_controls": bytes(byte for byte in [*range(0x20), 0x7F] if byte not in SPACES),
}

MEASURES = {
    "n_words": "words, that is, runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before them",
    "n_exclamations": "exclamation marks",
    "n_digits": "digits 0-9",
    "n_capitals": "letters A-Z",
    "n_letters": "ASCII letters, and characters from the Unicode ranges that hold scripts",
    "n_wide_chars": "characters from U+0800 on, where the scripts without spaces are",
    "n_controls": "ASCII control characters other than white space",
}
MEASURE_SCHEMA = ", ".join(f"{name} long" for name in MEASURES)


def measure(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute all :data:`MEASURES` for each text. Every measure is 0 for a text with no words."""
    words = Words.of(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    stats = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip(SPACES)] for text in texts
    ]
    stats["n_lines"] = np.array([len(lines) for lines in lines_per_text])
    stats["n_dup_lines"] = stats["n_lines"] - [
        len(set(lines)) for lines in lines_per_text
    ]

    word_keys = combine_hashes(words.hashes, words.owners)
    term_freqs = _occurrence_counts(word_keys)
    stats["n_words"] = words.counts
    stats["n_distinct_words"] = (
        np.bincount(words.owners, 1 / term_freqs, len(texts)).round().astype(np.int64)
    )
    stats["top_word_count"] = np.zeros(len(texts), np.int64)
    np.maximum.at(stats["top_word_count"], words.owners, term_freqs)
    stats["n_stutters"] = np.bincount(
        words.owners[1:][word_keys[1:] == word_keys[:-1]], minlength=len(texts)
    )

    ngram_starts = words.gram_starts(REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        _occurrence_counts(
            combine_hashes(words.grams(REPEAT_WINDOW), words.owners)[ngram_starts]
        )
        > 1
    ]
    stats["n_repeat_words"] = words.totals(
        coverage_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)
    )
    return stats


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
