"""Encodes texts to token ids using a ``tokenizers`` file.

Encoding is by far the most expensive step of writing token files, and nearly all of that time is spent on recently
seen words. A byte-level BPE never merges across the boundaries of its pre-tokenizer pattern, so texts are split at
guaranteed pattern boundaries, and each distinct fragment is tokenized once and cached. The ids are identical to
those from encoding the whole text. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import secrets
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trovemart.llm.words import sizes_to_offsets, hash_spans, expand_ranges
from trovemart.sources.filesystem import read_text

# Token ids are stored and returned as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Number of hash table slots and token id capacity of each Python worker's fragment cache: 56 MB in total.
_SLOTS = 1 << 21
_REMEMBERED_IDS = 6 << 20
# A slot's fields are contiguous, so a lookup needs only one memory fetch.
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
)


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _byte_class(string.punctuation.encode())
# The UTF-8 lead bytes of all Unicode whitespace characters.
_MAYBE_SPACE = _byte_class(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
# A fragment that the pre-tokenizer never splits: an optional space, then UTF-8 Latin letters up to U+017F.
_SINGLE_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4\xC5][\x80-\xBF])++"
)
# A byte-level vocabulary maps printable bytes to themselves and all others to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, by default from ``$TOKENIZER_DIR``. Its size is bounded by the vocabulary."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return spark.sparkContext.broadcast(
        read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")
    )


def encode(
    tokenizer: Broadcast, texts: Sequence[bytes], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text.

    Invalid UTF-8 bytes are decoded as replacement characters.
    """
    ids, counts = _encoder(tokenizer.value).encode(
        [text.decode(errors="replace").encode() for text in texts]
    )
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


class _Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.is_byte_level = _is_plain_byte_level(json.loads(definition))
        self.added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        # The cache is keyed by fragment hash alone, so use a secret seed to prevent crafted collisions.
        self.seed = secrets.randbits(62)
        self.slots = np.zeros(_SLOTS, _CACHE_SLOT_DTYPE)
        self.ids = np.empty(_REMEMBERED_IDS, TOKEN_ID_DTYPE)
        self.used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        bypass_cache = [
            not self.is_byte_level or any(token in text for token in self.added)
            for text in texts
        ]
        ids, bounds = self._by_fragments(
            [b"" if bypass else text for text, bypass in zip(texts, bypass_cache)]
        )
        if not any(bypass_cache):
            return ids, np.diff(bounds)
        ids_per_text = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(bypass_cache):
            ids_per_text[i] = np.array(
                self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
        return np.concatenate(ids_per_text), np.array(
            [len(chunk) for chunk in ids_per_text]
        )

    def _by_fragments(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join([*texts, bytes(8)])
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        self._make_room(len(data))
        splits = _find_safe_split_points(
            np.frombuffer(data, np.uint8, text_bounds[-1]), text_bounds
        )
        fragment_starts = splits[:-1]
        lengths = np.diff(splits)
        hashes = hash_spans(data, fragment_starts, lengths, self.seed)
        slots = (hashes & (_SLOTS - 1)).view(np.int64)
        entries = self.slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        uncached = misses[first_indices]
        ids, counts = self._tokenize(data, splits[uncached], splits[uncached + 1])
        new_entries = np.rec.fromarrays(
            [hashes[uncached], sizes_to_offsets(counts)[:-1] + self.used, counts],
            _CACHE_SLOT_DTYPE,
        )
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.slots.put(slots[uncached], new_entries)
        entries.put(misses, new_entries.take(inverse))
        starts = entries["start"].astype(np.int64)
        sizes = entries["size"].astype(np.int64)
        return (
            self.ids[expand_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(splits, text_bounds)],
        )

    def _tokenize(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count per fragment. Single words skip pre-tokenization."""
        mapped_text = codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]
        ids = []
        bounds = [0]
        for start, end in zip(starts.tolist(), ends.tolist()):
            if _SINGLE_WORD_PATTERN.fullmatch(data, start, end):
                ids += [token.id for token in self.merge(mapped_text[start:end])]
            else:
                ids += self.tokenizer.encode(
                    data[start:end].decode(), add_special_tokens=False
                ).ids
            bounds.append(len(ids))
        return ids, np.diff(bounds)

    def _make_room(self, ids: int) -> None:
        """Clear the cache if adding ``ids`` more token ids would exceed its capacity."""
        if self.used + ids > len(self.ids):
            self.slots["hash"] = 0
            self.ids, self.used = np.empty(max(ids, _REMEMBERED_IDS), TOKEN_ID_DTYPE), 0


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether text is split only by the standard byte-level pattern and each byte ends up in one token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


def _find_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer always splits, regardless of the surrounding context."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_bounds] = True
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    previous = data[candidates - 1]
    current = data[candidates]
    following = data[candidates + 1]
    space_before_word = (current == ord(" ")) & ~_MAYBE_SPACE[following]
    punctuation_after_word = _ALPHANUMERIC[previous] & _PUNCTUATION[current]
    end_of_line = (_ALPHANUMERIC | _PUNCTUATION)[previous] & (current == ord("\n"))
    is_split[candidates[space_before_word | punctuation_after_word | end_of_line]] = (
        True
    )
    is_split[candidates[end_of_line & ~_MAYBE_SPACE[following]] + 1] = True
    return np.flatnonzero(is_split)
