"""Detect exact and near-duplicate benchmark items in documents using SimHash (Charikar, 2002).

Each item is compared with sliding document windows of the same word count. Words are runs of letters and digits, so
matching ignores case and punctuation. In scripts without spaces, each character is a word. An item shorter than the
shingle size is treated as a single shingle. Shingles are weighted by the length of their words, which downweights
sequences of short function words.

1. A window's fingerprint is the per-bit sign of its weighted shingle hashes, computed from prefix sums.
2. Fingerprints are split into blocks for multi-index hashing (Norouzi et al., 2012). Two within Hamming distance
   ``radius`` differ by at most ``radius // blocks`` bits in some block, so probing that far finds every match.
3. Candidates are verified using the exact weighted Jaccard similarity of the two shingle multisets.

A window cannot pass verification if too little of its weight occurs in items of its size, so such windows are pruned
before fingerprinting. This does not affect the results and skips nearly all clean text.

The corpus is scanned once, regardless of benchmark size. The scan keeps documents that pass the prefilter in
:mod:`trovemart.llm.shingle_screen`. A join on their leading shingles assigns each candidate to the benchmark
partitions it may match. Each task then indexes one partition and searches a subset of its candidates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trovemart.llm.batches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    annotate,
    to_record_batch,
    expand,
    take_row_keys,
    iter_batch_slices,
    text_bytes,
    with_row_key,
)
from trovemart.llm.key_filter import split_by_keys
from trovemart.llm.shingle_screen import ShingleFilter, Shingles
from trovemart.llm.words import (
    Words,
    sizes_to_offsets,
    find_matching_indices,
    expand_ranges,
)
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, materialize_with_metrics, release

# Approximate bytes of benchmark text indexed per task.
PART_BYTES = 8 << 20
# Each task searches about twice as many document bytes as it indexes, with this as the minimum target.
_MIN_CHUNK_BYTES = 1 << 18
_WINDOW_BATCH_SIZE = 256
_LEAK_COLUMNS = ("item_id", "start_word", "end_word", "hamming", "similarity")
_LEAK_SCHEMA = "doc_id long, item_id long, start_word long, end_word long, hamming int, similarity double"
_POSTING_SCHEMA = "part long, shingle long, width long, size long, weight long"
_CANDIDATE_SCHEMA = f"{ROW_KEY_SCHEMA}, doc_id long, text binary, shingles array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Even at the minimum similarity, the default radius has about 95% recall."""

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 20
    blocks: int = 7

    def __post_init__(self):
        if (
            not 2 <= self.blocks <= 64
            or self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "Take 2 to 64 blocks, shingles of at least one word, and a similarity in (0, 1]."
            )

    def block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one key per fingerprint and block: the block's bits, with the block index in the high bits."""
        blocks = enumerate(pairwise(self._edges))
        return np.column_stack(
            [
                fingerprints >> low & (1 << high - low) - 1 | i << 32
                for i, (low, high) in blocks
            ]
        )

    @cached_property
    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Block indices and XOR masks to probe. Every item within the radius matches at least one probe."""
        flips = [
            (block, sum(1 << bit for bit in bits))
            for block, (low, high) in enumerate(pairwise(self._edges))
            for n_bits in range(self.radius // self.blocks + 1)
            for bits in combinations(range(high - low), n_bits)
        ]
        return np.array(flips)[:, 0], np.array(flips, np.uint64)[:, 1]

    @property
    def _edges(self) -> list[int]:
        return [64 * block // self.blocks for block in range(self.blocks + 1)]


class HammingIndex:
    """Multi-index hashing lookup for all fingerprints within the Hamming radius of a query."""

    def __init__(self, fingerprints: np.ndarray, matching: MatchConfig):
        keys = matching.block_keys(fingerprints).ravel()
        order = np.argsort(keys)
        self.fingerprints = fingerprints
        self.matching = matching
        self.keys = keys[order]
        self.owners = order // matching.blocks

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and Hamming distance of each match."""
        blocks, masks = self.matching.probes
        probes, entries = find_matching_indices(
            self.keys, (self.matching.block_keys(queries)[:, blocks] ^ masks).ravel()
        )
        n_stored = len(self.fingerprints)
        query_idx, stored_idx = np.divmod(
            np.unique(probes // len(masks) * n_stored + self.owners[entries]), n_stored
        )
        distances = np.bitwise_count(queries[query_idx] ^ self.fingerprints[stored_idx])
        in_radius = distances <= self.matching.radius
        return query_idx[in_radius], stored_idx[in_radius], distances[in_radius]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the best match per document and item as ``doc_id, item_id, start_word, end_word, hamming, similarity``.

    ``benchmark`` has columns ``item_id, text``. Both inputs are deduplicated, and texts without words never match.
    Ties are broken by the earliest window. A document shorter than an item is treated as a single window.
    """
    return _Benchmark.store(benchmark, matching, part_bytes).leaks(docs).drop(*ROW_KEY)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the leaked item count ``n_items``, and the best match's ``item_id`` and ``similarity``.

    The last two are null for clean documents, including those without words. Ties are broken by lowest ``item_id``.
    """
    best_item = F.expr("min_by(item_id, struct(-similarity, item_id)) AS item_id")
    leaks = (
        _Benchmark.store(benchmark, matching).leaks(docs).distinct().groupBy(*ROW_KEY)
    )
    stats = leaks.agg(
        F.count("*").alias("n_items"),
        best_item,
        F.max("similarity").alias("similarity"),
    )
    joined = (
        with_row_key(docs)
        .drop("n_items", "item_id", "similarity")
        .join(stats, ROW_KEY, "left")
        .drop(*ROW_KEY)
    )
    return joined.withColumns(
        {
            "contaminated": F.expr("n_items IS NOT NULL"),
            "n_items": F.expr("nvl(n_items, 0)"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that match a benchmark item and return the remaining rows unchanged.

    Removing passages upstream can leave too little of an item to detect. If a document in ``originals`` contains
    an item, the row with the same id is therefore also dropped when it still shares any shingle with that item.
    """
    indexed_benchmark = _Benchmark.store(benchmark, matching)
    leaks = indexed_benchmark.leaks(docs).select(*ROW_KEY)
    if originals is not None:
        leaks = leaks.unionByName(
            materialize(_find_residual_leaks(docs, originals, indexed_benchmark))
        )
    candidates, clean_docs = split_by_keys(with_row_key(docs), leaks)
    return (
        candidates.join(leaks, ROW_KEY, "left_anti")
        .unionByName(clean_docs)
        .drop(*ROW_KEY)
    )


@dataclass(frozen=True)
class _Benchmark:
    """Materialized ``items`` partitioned by ``part``, with a shingle-to-partition inverted index and a prefilter."""

    matching: MatchConfig
    items: DataFrame
    parts_by_shingle: DataFrame
    screen: ShingleFilter
    piece_bytes: int

    @classmethod
    def store(
        cls, benchmark: DataFrame, matching: MatchConfig, part_bytes: int = PART_BYTES
    ) -> _Benchmark:
        """Hash distinct items into partitions of about ``part_bytes``. The driver collects only the prefilter."""
        items = benchmark.select(
            F.col("item_id").cast("long"), text_bytes().alias("text")
        ).distinct()
        items, n_bytes = materialize_with_metrics(
            items, F.expr("nvl(sum(length(text) + 1), 0)")
        )
        items = items.withColumn(
            "part",
            F.expr(f"pmod(xxhash64(item_id, text), {n_bytes // part_bytes + 1})"),
        )
        postings = expand(
            items, partial(_build_postings, matching.shingle_words), _POSTING_SCHEMA
        )
        postings, n_postings = materialize_with_metrics(postings, F.count("*"))
        parts_by_shingle = materialize(
            postings.groupBy("shingle").agg(F.collect_set("part").alias("parts"))
        )
        prefilter = ShingleFilter.build(postings, n_postings)
        release(postings)
        return cls(
            matching,
            items,
            parts_by_shingle,
            prefilter,
            max(2 * min(n_bytes, part_bytes), _MIN_CHUNK_BYTES),
        )

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return materialized leaks with their row keys. Hot benchmark partitions are replicated to handle skew."""
        candidates = self._suspects(docs)
        probes = candidates.selectExpr(
            *ROW_KEY, "length(text) AS size", "explode(shingles) AS shingle"
        )
        doc_parts = lookup_join(probes, self.parts_by_shingle, "shingle")
        doc_parts = materialize(
            doc_parts.selectExpr(*ROW_KEY, "size", "explode(parts) AS part").distinct()
        )
        fanout = materialize(
            doc_parts.groupBy("part").agg(
                F.expr(f"sum(size) div {self.piece_bytes} + 1 AS pieces")
            )
        )

        texts = (
            candidates.drop("shingles")
            .dropDuplicates(ROW_KEY)
            .join(lookup_join(doc_parts, fanout, "part"), ROW_KEY)
        )
        texts = texts.select(
            *ROW_KEY,
            "doc_id",
            "text",
            "part",
            F.pmod(F.xxhash64(*ROW_KEY), "pieces").alias("piece"),
        )
        items = lookup_join(self.items, fanout, "part")
        items = items.selectExpr(
            "item_id", "text", "part", "explode(sequence(0L, pieces - 1)) AS piece"
        )
        schema = StructType.fromDDL(f"{ROW_KEY_SCHEMA}, {_LEAK_SCHEMA}")
        search = partial(_search_part, self.matching, to_arrow_schema(schema))
        cogrouped = texts.groupBy("part", "piece").cogroup(
            items.groupBy("part", "piece")
        )
        matches = materialize(
            cogrouped.applyInArrow(
                lambda doc_rows, item_rows: search(doc_rows, item_rows), schema
            )
        )
        release(candidates, doc_parts, fanout)
        return matches

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Materialize the documents that pass the prefilter, along with their leading ``shingles``."""
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(self.screen)
        apply_filter = partial(
            _prefilter_candidates, broadcast_filter, self.matching.min_similarity
        )
        candidates = materialize(
            expand(
                with_row_key(docs.select("doc_id", "text")),
                apply_filter,
                _CANDIDATE_SCHEMA,
            )
        )
        broadcast_filter.unpersist()
        return candidates


def _find_residual_leaks(
    docs: DataFrame, originals: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """Return the row keys of documents that still share a shingle with an item found in their original version."""
    matching = benchmark.matching
    item_key = F.expr("nvl(string(item_id), '') AS item_key")
    original_leaks = (
        benchmark.leaks(originals).select("doc_id", item_key).dropna().distinct()
    )
    items = benchmark.items.select(item_key, F.col("text").alias("item"))
    leaked_items = materialize(
        lookup_join(original_leaks, items, "item_key").select("doc_id", "item")
    )
    id_key = dict(zip(ROW_KEY, (F.col("doc_id").cast("long"), F.lit(0))))
    candidates, _ = split_by_keys(
        docs.select("doc_id", "text").withColumns(id_key),
        leaked_items.withColumns(id_key),
    )
    pairs = with_row_key(candidates.drop(*ROW_KEY).join(leaked_items, "doc_id"))
    flagged = annotate(
        pairs,
        partial(_check_shingle_overlap, matching.shingle_words),
        "is_left boolean",
        F.col("item"),
    )
    return flagged.filter("is_left").select(*ROW_KEY)


def _check_shingle_overlap(size: int, texts: list[bytes], items: pa.Array) -> Columns:
    def hash_shingles(text: bytes) -> np.ndarray:
        words = _tokenize([text])
        return words.grams(size)[words.gram_starts(size)]

    return {
        "is_left": [
            np.isin(hash_shingles(item), hash_shingles(text)).any()
            for text, item in zip(texts, items.to_pylist())
        ]
    }


def _tokenize(texts: list[bytes]) -> Words:
    return Words.folded(texts, split_unspaced=True)


def _build_indexes(
    items: list[tuple[int | None, bytes]], matching: MatchConfig
) -> list[_ItemIndex]:
    """Build one index for items with at least one full shingle, and one for each shorter word count."""
    by_size = defaultdict(list)
    for item, n_words in zip(
        items, _tokenize([text for _, text in items]).counts.tolist()
    ):
        by_size[min(n_words, matching.shingle_words)].append(item)
    return [
        _ItemIndex(group, replace(matching, shingle_words=size))
        for size, group in by_size.items()
        if size
    ]


def _build_postings(
    shingle_words: int, texts: list[bytes], rows: pa.RecordBatch
) -> Columns:
    """Return one posting per item shingle, with the item's partition, shingle count and total weight."""
    words = _tokenize(texts)
    parts = rows["part"].to_numpy()
    postings = []
    for width in range(1, shingle_words + 1):
        shingles = Shingles(words, width)
        positions = shingles.places[
            np.minimum(words.counts, shingle_words)[words.owners[shingles.places]]
            == width
        ]
        item_idx = words.owners[positions]
        hashes = shingles.hashes[positions].view(np.int64)
        starts = shingles.starts[item_idx]
        ends = shingles.ends[item_idx]
        weights = shingles.weight_before[ends] - shingles.weight_before[starts]
        postings.append(
            [
                parts[item_idx],
                hashes,
                np.full(len(positions), width),
                ends - starts,
                weights,
            ]
        )
    return dict(
        zip(("part", "shingle", "width", "size", "weight"), np.hstack(postings))
    )


def _prefilter_candidates(
    screen: Broadcast, share: float, texts: list[bytes], rows: pa.RecordBatch
) -> Columns:
    doc_idx, shingles = screen.value.leading(_tokenize(texts), share)
    candidates, counts = np.unique(doc_idx, return_counts=True)
    columns = {
        name: rows[name].take(candidates) for name in (*ROW_KEY, "doc_id", "text")
    }
    return {
        **columns,
        "shingles": pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), shingles
        ),
    }


class _ItemIndex:
    """Index of one benchmark partition: a Hamming index per item size, plus a shingle-to-item-size lookup."""

    def __init__(self, items: list[tuple[int | None, bytes]], matching: MatchConfig):
        self.matching = matching
        self.item_ids = [item_id for item_id, _ in items]
        self.shingles = shingles = Shingles(
            _tokenize([text for _, text in items]), matching.shingle_words
        )
        sizes = shingles.ends - shingles.starts
        self.by_size: dict[int, tuple[np.ndarray, HammingIndex]] = {}
        self.lightest = np.zeros(sizes.max(initial=0) + 1, np.int64)
        for size in np.unique(sizes).tolist():
            item_idx = np.flatnonzero(sizes == size)
            starts, ends = shingles.starts[item_idx], shingles.ends[item_idx]
            simhashes = [
                shingles.fingerprints(starts[chunk], ends[chunk])
                for chunk in _iter_window_batches(len(item_idx))
            ]
            self.by_size[size] = item_idx, HammingIndex(
                np.concatenate(simhashes), matching
            )
            self.lightest[size] = (
                shingles.weight_before[ends] - shingles.weight_before[starts]
            ).min()
        postings = [
            shingles.hashes[expand_ranges(shingles.starts, sizes)],
            np.repeat(sizes, sizes).astype(np.uint64),
        ]
        self.known, known_sizes = np.unique(postings, axis=1).copy()
        self.known_sizes = known_sizes.astype(np.int64)
        self.may_be_known = np.zeros(8 << len(self.known).bit_length(), bool)
        self.may_be_known[self.known & len(self.may_be_known) - 1] = True
        del shingles.words, shingles.places, shingles.weight_before

    def windows(self, docs: Shingles) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, starts, ends)`` for candidate windows with enough weighted overlap with items of that size."""
        positions = docs.places[
            self.may_be_known[docs.hashes[docs.places] & len(self.may_be_known) - 1]
        ]
        matched, entries = find_matching_indices(self.known, docs.hashes[positions])
        positions = positions[matched]
        sizes = self.known_sizes[entries]
        min_overlap = self.matching.min_similarity * self.lightest - 1e-9
        totals = np.bincount(sizes, docs.weights[positions], len(min_overlap))
        for size in np.flatnonzero((totals > 0) & (totals >= min_overlap)).tolist():
            hits = positions[sizes == size]
            prefix_sums = sizes_to_offsets(docs.weights[hits])
            leading = docs.leading(hits, size, min_overlap[size])
            # Enumerate windows containing a leading hit. Assign each to its first such hit to avoid duplicates.
            min_starts = np.maximum(
                leading - size + 1, docs.starts[docs.words.owners[leading]]
            )
            min_starts[1:] = np.maximum(min_starts[1:], leading[:-1] + 1)
            starts = expand_ranges(min_starts, leading - min_starts + 1)
            doc_idx = docs.words.owners[starts]
            ends = np.minimum(starts + size, docs.ends[doc_idx])
            is_window = (ends - starts == size) | (starts == docs.starts[doc_idx])
            overlap = (
                prefix_sums[np.searchsorted(hits, ends)]
                - prefix_sums[np.searchsorted(hits, starts)]
            )
            candidates = np.flatnonzero(is_window & (overlap >= min_overlap[size]))
            yield from (
                (size, starts[candidates[chunk]], ends[candidates[chunk]])
                for chunk in _iter_window_batches(len(candidates))
            )

    def similarity(self, item_idx: int, window: dict[int, int]) -> float:
        """Return the weighted Jaccard similarity between an item and a window."""
        item = self.shingles.multiset(
            self.shingles.starts[item_idx], self.shingles.ends[item_idx]
        )
        intersection = sum(
            min(item[shingle], window[shingle])
            for shingle in item.keys() & window.keys()
        )
        return intersection / (sum(item.values()) + sum(window.values()) - intersection)


def _iter_window_batches(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, count, _WINDOW_BATCH_SIZE)
    )


def _search_part(
    matching: MatchConfig, fields: pa.Schema, texts: pa.Table, items: pa.Table
) -> pa.Table:
    """Search ``texts`` for leaks of the items in one benchmark partition."""
    indexes = _build_indexes(
        list(zip(items["item_id"].to_pylist(), items["text"].to_pylist())), matching
    )
    batches = (
        batch[chunk]
        for batch in texts.to_batches()
        for chunk in iter_batch_slices(batch["text"])
    )
    return pa.Table.from_batches(
        [to_record_batch(_find_batch_leaks(rows, indexes), fields) for rows in batches],
        fields,
    )


def _find_batch_leaks(rows: pa.RecordBatch, indexes: list[_ItemIndex]) -> Columns:
    words = _tokenize(rows["text"].to_pylist())
    matches = [leak for index in indexes for leak in _find_best_windows(index, words)]
    doc_indices = np.array([doc_idx for doc_idx, _ in matches], np.int64)
    leaks = {
        name: [leak[i] for _, leak in matches] for i, name in enumerate(_LEAK_COLUMNS)
    }
    return {
        **take_row_keys(rows, doc_indices),
        "doc_id": rows["doc_id"].take(doc_indices),
        **leaks,
    }


def _find_best_windows(index: _ItemIndex, words: Words) -> list[tuple[int, tuple]]:
    """Return ``(document index, leak values)`` for the best window of each matching document-item pair."""
    shingles = Shingles(words, index.matching.shingle_words)
    end_offset = index.matching.shingle_words - 1
    best: dict[tuple[int, int], tuple] = {}
    for size, starts, ends in index.windows(shingles):
        item_indices, hamming_index = index.by_size[size]
        candidates = hamming_index.search(shingles.fingerprints(starts, ends))
        for window_idx, stored_idx, distance in zip(
            *(column.tolist() for column in candidates)
        ):
            start = starts[window_idx]
            end = ends[window_idx]
            item = item_indices[stored_idx]
            doc = shingles.words.owners[start]
            best_similarity = best[doc, item][-1] if (doc, item) in best else 0
            similarity = (
                index.similarity(item, shingles.multiset(start, end))
                if best_similarity < 1
                else 0
            )
            if (
                similarity >= index.matching.min_similarity
                and similarity > best_similarity
            ):
                doc_start = shingles.starts[doc]
                best[doc, item] = (
                    index.item_ids[item],
                    start - doc_start,
                    end - doc_start + end_offset,
                    distance,
                    similarity,
                )
    return [(doc, leak) for (doc, _), leak in best.items()]
