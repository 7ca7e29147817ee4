"""Removes passages that occur more than once in the corpus, using seed-and-extend matching.

Seed
    Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash as the anchor of each
    window of the threshold length. Identical windows select the same anchor, and adjacent windows usually do too, so
    only about one position in twelve is shuffled. Documents are joined on their anchors.
Extend
    Each match is extended left and right to the threshold length, once for every window of its seed. An anchor in a
    boilerplate passage has millions of occurrences, so they are not compared pairwise: each occurrence emits the
    hashes of its extensions, and matches are found by a grouped count. If all occurrences match over their whole
    span, as in the middle of a long repeat, a single hash confirms all extensions.
Merge
    Matching extensions are merged into maximal repeats, which are removed from the text.

Anchors and extensions are partially aggregated before each shuffle, and the only join on anchors salts hot keys. Words
are compared by hash: a false match requires 64-bit collisions in both the anchors and the extensions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Columns,
    annotate,
    expand,
    take_row_keys,
    short_lived_shuffles,
    with_row_key,
)
from trovemart.llm.words import (
    Words,
    combine_hashes,
    coverage_mask,
    expand_ranges,
    run_start_mask,
)
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, release

MIN_WORDS = 35
_SEEDS = "_trovemart_seeds"
_FAILED = "_trovemart_failed"
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start_word: long, end_word: long>>, kept_text string"


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the maximal ``repeats`` as word ranges, and ``kept_text`` with them removed.

    A word is removed if it lies in a window of ``min_words`` words that also occurs elsewhere in the input, including
    the same document. All occurrences are removed, so two copies of a long text both end up empty, even if they share
    an id. Words are compared without normalization, and whitespace between retained words is preserved. A null text
    has an empty ``kept_text``.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    keyed_docs = with_row_key(docs)
    matches = _find_matching_seeds(keyed_docs.select(*ROW_KEY, "text"), min_words)
    markers = matches.unionByName(
        _find_failed_extensions(keyed_docs, matches, min_words),
        allowMissingColumns=True,
    )
    doc_markers = markers.groupBy(*ROW_KEY).agg(
        F.expr(
            f"collect_set(if(windows IS NULL, NULL, shiftleft(bigint(start), 32) | windows)) AS {_SEEDS}"
        ),
        F.expr(f"collect_list(if(windows IS NULL, start, NULL)) AS {_FAILED}"),
    )
    joined = keyed_docs.join(doc_markers, ROW_KEY, "left")
    deduped = annotate(
        joined,
        partial(_remove_repeated_spans, min_words),
        _RESULT_SCHEMA,
        F.col(_SEEDS),
        F.col(_FAILED),
    )
    return deduped.drop(*ROW_KEY, _SEEDS, _FAILED)


def _find_matching_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the seeds whose anchor occurs more than once.

    A seed is a run of ``windows`` consecutive windows, beginning at word ``start``, that select the same anchor. Its
    ``reach`` is a hash of all their words. ``is_settled`` is true if all seeds of the anchor have the same ``reach``.
    """
    with short_lived_shuffles(texts.sparkSession):
        schema = f"{ROW_KEY_SCHEMA}, start int, windows int, anchor long, reach long"
        seeds = materialize(expand(texts, partial(_extract_seeds, min_words), schema))
        anchors = seeds.groupBy("anchor").agg(
            F.expr("if(count(*) > 1, min(reach) = max(reach), NULL) AS is_settled")
        )
        repeated_anchors = materialize(anchors.dropna())
        matches = materialize(lookup_join(seeds, repeated_anchors, "anchor"))
    release(seeds, repeated_anchors)
    return matches


def _find_failed_extensions(
    keyed_docs: DataFrame, matches: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``start`` of each window of a matched seed that no other occurrence of its anchor extends to."""
    location = F.struct(*ROW_KEY, "start", "windows")
    # Seeds with the same reach hash have identical extensions, so extend one representative per group.
    seeds = matches.filter("NOT is_settled").groupBy("anchor", "reach")
    seeds = seeds.agg(
        F.min(location).alias("place"), F.count("*").alias("copies")
    ).select("place.*", "*")
    doc_seeds = seeds.groupBy(*ROW_KEY).agg(
        F.expr(f"collect_list(struct(start, windows, anchor, copies)) {_SEEDS}")
    )
    # This join reads the same document columns as the final join, so Spark reuses the shuffle.
    schema = f"{ROW_KEY_SCHEMA}, start int, anchor long, extension long, copies long"
    extensions = expand(
        keyed_docs.join(doc_seeds, ROW_KEY), partial(_extend_seeds, min_words), schema
    )
    # The location is only used for single-row groups, so its columns can be aggregated independently.
    location_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    extension_counts = extensions.groupBy("anchor", "extension").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return extension_counts.filter("copies = 1").select(*ROW_KEY, "start")


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost index.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima, np.roll(minima, -step))
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_seeds(min_words: int, texts: list[bytes], rows: pa.RecordBatch) -> Columns:
    words = Words.of(texts)
    anchor_words = (min_words + 2) // 3
    anchors = words.grams(anchor_words)
    windows = words.grams(min_words)
    starts = words.gram_starts(min_words)
    anchor_positions = winnow(anchors, min_words - anchor_words + 1)[starts]
    run_starts = np.flatnonzero(run_start_mask(anchor_positions))
    seed_starts = starts[run_starts]
    counts = np.diff(run_starts, append=len(starts))
    row_indices = words.owners[seed_starts]
    return {
        **take_row_keys(rows, row_indices),
        "start": seed_starts - words.bounds[row_indices],
        "windows": counts,
        "anchor": anchors[anchor_positions[run_starts]],
        "reach": combine_hashes(
            combine_hashes(windows[seed_starts], windows[seed_starts + counts - 1]),
            counts,
        ),
    }


def _extend_seeds(min_words: int, texts: list[bytes], rows: pa.RecordBatch) -> Columns:
    words, (row_indices, seeds) = Words.of(texts), _flatten(rows[_SEEDS])
    start, windows, anchor, copies = (field.to_numpy() for field in seeds.flatten())
    row_indices = np.repeat(row_indices, windows)
    starts = expand_ranges(start, windows)
    return {
        **take_row_keys(rows, row_indices),
        "start": starts,
        "anchor": np.repeat(anchor, windows),
        "extension": words.grams(min_words)[words.bounds[row_indices] + starts],
        "copies": np.repeat(copies, windows),
    }


def _remove_repeated_spans(
    min_words: int, texts: list[bytes], seed_lists: pa.Array, failed_lists: pa.Array
) -> Columns:
    words = Words.of(texts)
    (seed_rows, seeds), (failed_rows, failed_starts) = _flatten(seed_lists), _flatten(
        failed_lists
    )
    start, windows = np.divmod(seeds.to_numpy(), 1 << 32)
    is_repeat_start = np.zeros(len(words), bool)
    is_repeat_start[expand_ranges(words.bounds[seed_rows] + start, windows)] = True
    is_repeat_start[words.bounds[failed_rows] + failed_starts.to_numpy()] = False
    starts = np.flatnonzero(is_repeat_start)
    is_removed = coverage_mask(len(words), starts, starts + min_words)

    repeats = [[] for _ in texts]
    kept_parts = [[] for _ in texts]
    cursors = words.text_starts[:-1].tolist()
    run_starts = np.flatnonzero(run_start_mask(2 * words.owners + is_removed)).tolist()
    for first, end in zip(run_starts, [*run_starts[1:], len(words)]):
        if is_removed[first]:
            row = words.owners[first]
            repeats[row].append((first - words.bounds[row], end - words.bounds[row]))
            # Also remove the whitespace after a repeat, or the whitespace before it if the repeat ends the text.
            prefix = words.data[cursors[row] : words.starts[first]]
            is_last = end == words.bounds[row + 1]
            kept_parts[row].append(prefix.rstrip() if is_last else prefix)
            cursors[row] = words.text_starts[row + 1] if is_last else words.starts[end]
    tails = (
        words.data[cursor : end - 1]
        for cursor, end in zip(cursors, words.text_starts[1:])
    )
    kept_text = [
        b"".join([*parts, tail]).decode(errors="replace")
        for parts, tail in zip(kept_parts, tails)
    ]
    return {
        "n_words": words.counts,
        "n_removed": words.totals(is_removed),
        "repeats": repeats,
        "kept_text": kept_text,
    }


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's row index and the flattened elements. Null lists are treated as empty."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
