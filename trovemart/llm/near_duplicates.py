"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

Links (similar pairs) come from the pivot-based similarity join in :mod:`trovemart.llm.voronoi`. Pivots partition sets
by distance, but unrelated texts are at distance 1 from each other and from every pivot, so on a raw corpus that join
would compare nearly all pairs. Four lossless preprocessing steps therefore build its initial regions:

1. Deduplicate identical sets into a single node.
2. Prune sets with more unshared shingles than the distance threshold allows, since they cannot match anything. Sampling
   a fixed fraction of the hash range proves this for most sets; the rest pass through to the next step.
3. Apply prefix filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik, 2006). Sets
   not transitively connected by such shingles start in different regions. Boilerplate is too frequent to connect sets.
4. Collapse sets of the same size that differ only in unshared shingles, such as pages generated from one template.
   They are equally similar to any other set, so only one representative is joined.

Shingles are compared by a 64-bit hash, and whole sets by a 128-bit hash.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.llm.batches import (
    ROW_KEY,
    Columns,
    annotate,
    expand,
    short_lived_shuffles,
    with_row_key,
)
from trovemart.llm.key_filter import split_by_keys
from trovemart.llm.regions import assign_regions_by_key
from trovemart.llm.voronoi import SETS_PER_TASK, similarity_join
from trovemart.llm.words import Words, sizes_to_offsets, run_start_mask
from trovemart.operators.components import connected_components
from trovemart.operators.keys import with_unique_id
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, release

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fraction of the hash range, on top of the distance threshold, that is sampled for unshared shingles.
_SCREEN_MARGIN = Fraction(1, 10)
_DIGEST_COLUMNS = ["digest", "digest_rest"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    task_sets: int = SETS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row. Extra input columns are ignored.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter text is a
    single shingle; a text that is null or has no words has no shingles and matches nothing. ``component_id`` is the
    lowest id in the connected component, and is null only if all of its ids are null. ``n_links`` counts the other
    rows with similarity of at least ``min_similarity``, including exact copies and duplicate rows. Counting requires
    all pairs at the boundary of a dense cluster, so the column is omitted when ``count_links`` is false.
    """
    clustered = _cluster_documents(
        docs, shingle_words, min_similarity, task_sets, count_links
    )
    count_columns = ["n_links"] if count_links else []
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, unchanged. Rows with the same id and text are deduplicated."""
    linked = materialize(
        _cluster_documents(
            docs, shingle_words, min_similarity, SETS_PER_TASK, False
        ).filter("n_links > 0")
    )
    candidate_docs, unique_docs = split_by_keys(with_row_key(docs), linked)
    duplicates = linked.filter(
        F.struct(*ROW_KEY) != F.struct(*(f"first.{name}" for name in ROW_KEY))
    )
    return (
        candidate_docs.join(duplicates, ROW_KEY, "left_anti")
        .dropDuplicates(ROW_KEY)
        .unionByName(unique_docs)
        .drop(*ROW_KEY)
    )


def compute_shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of([text.lower() for text in texts])
    ngrams, sets = words.grams(size), []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            sorted_hashes = np.sort(ngrams[start : end - size + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end])] * (end > start),
                    np.uint64,
                )
            )
    return sets


def _cluster_documents(
    docs: DataFrame, size: int, min_similarity: float, task_sets: int, count_links: bool
) -> DataFrame:
    """Return ``doc_id, n_shingles, n_links`` per row, plus ``first``: the id and row key of its cluster's first row."""
    if size < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle has at least one word, and the similarity is above 0 and up to 1."
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    texts = with_row_key(docs.select("doc_id", "text"))
    row_ref = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY)
    with short_lived_shuffles(docs.sparkSession):
        fingerprinted = annotate(
            texts,
            partial(_fingerprint_batch, size),
            "digest long, digest_rest long, n_shingles long",
        )
        rows = materialize(fingerprinted.drop("text"))
        by_digest = rows.filter("n_shingles > 0").groupBy(
            *_DIGEST_COLUMNS, "n_shingles"
        )
        nodes = with_unique_id(
            by_digest.agg(F.count("*").alias("copies"), F.min(row_ref).alias("first")),
            "node",
        )

        candidates = materialize(
            _drop_isolated_nodes(texts, nodes, size, threshold).select(
                "node", "copies", "first.*"
            )
        )
        candidate_texts, _ = split_by_keys(texts.drop("doc_id"), candidates)
        with_text = (
            candidate_texts.join(candidates, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .select("node", "copies", "text")
        )
        sets = materialize(
            annotate(
                with_text, partial(_list_shingles, size), "shingles array<long>"
            ).drop("text")
        )
        link_counts = _link(sets, threshold, task_sets, count_links)
        clusters = materialize(_label_clusters(nodes, link_counts))
    release(nodes, candidates, sets, link_counts)
    labelled = lookup_join(rows, clusters, _DIGEST_COLUMNS, "left")
    return labelled.withColumns(
        {"first": F.coalesce("first", row_ref), "n_links": F.expr("nvl(n_links, 0)")}
    )


def _max_unshared_shingles(n_shingles: str, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return F.expr(
        f"bigint({n_shingles}) * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _drop_isolated_nodes(
    texts: DataFrame, nodes: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Drop nodes that provably have too many unshared shingles to match any other set."""
    highest = int(min(1, 1 - threshold + _SCREEN_MARGIN) * (2**64 - 1))
    occurrences = expand(
        texts.select("text"),
        partial(_sample_shingles, size, highest),
        "shingle long, digest long",
    )
    owners = occurrences.groupBy("shingle").agg(
        F.expr("if(min(digest) = max(digest), min(digest), NULL) AS digest")
    )
    with_counts = nodes.join(
        owners.dropna().groupBy("digest").agg(F.count("*").alias("own")),
        "digest",
        "left",
    )
    # The count is keyed on half of the digest, so ignore it when two sets collide on that half.
    n_unshared = F.when(
        F.count("*").over(Window.partitionBy("digest")) == 1, F.col("own")
    )
    with_counts = with_counts.withColumn("own", F.coalesce(n_unshared, F.lit(0)))
    return with_counts.filter(
        F.col("own") <= _max_unshared_shingles("n_shingles", threshold)
    )


def _link(
    sets: DataFrame, threshold: Fraction, task_sets: int, count_links: bool
) -> DataFrame:
    """Run :func:`~trovemart.llm.voronoi.similarity_join` on representatives and propagate link counts to all sets."""
    prefixes = _select_prefix_shingles(sets, threshold)
    members = (
        prefixes.select("node", "shape")
        .distinct()
        .join(assign_regions_by_key(prefixes, "shingle"), "node")
    )
    members = materialize(members.join(sets.select("node", "copies"), "node"))
    aggregates = (
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.expr("count(*) > 1 AS has_twins"),
    )
    representatives = materialize(
        members.groupBy("shape", "region")
        .agg(*aggregates)
        .join(sets.drop("copies"), "node")
    )
    matches = similarity_join(
        representatives.drop("shape", "has_twins"), threshold, task_sets, count_links
    )

    shape_groups = representatives.filter("has_twins").selectExpr(
        "shape", "node AS proxy", "copies AS all_copies"
    )
    match_counts = matches.groupBy(F.col("node").alias("proxy")).agg(
        F.sum("n_links").alias("reached")
    )
    shape_groups = materialize_lookup(shape_groups.join(match_counts, "proxy", "left"))
    group_members = lookup_join(members, shape_groups, "shape")
    intersection_size = F.col("shape.n_shared")
    union_size = 2 * F.col("shape.n_shingles") - F.col("shape.n_shared")
    are_linked = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).cast("int")
    n_links = F.expr("if(node = proxy, 0, nvl(reached, 0))") + are_linked * F.expr(
        "all_copies - copies"
    )
    propagated = group_members.select(
        "node", F.col("proxy").alias("leader"), n_links.alias("n_links")
    )
    link_counts = materialize(matches.unionByName(propagated.filter("n_links > 0")))
    release(prefixes, members, representatives, shape_groups, matches)
    return link_counts


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node, shingle, shape`` for each set's shared prefix shingles. Equivalent sets have the same shape."""
    occurrences = sets.selectExpr(
        "node", "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared = materialize(
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    # The join drops unshared shingles, which are a set's rarest, so derive ranks from descending frequency order.
    rank_window = Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle"))
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "n_shared": F.count("*"),
        "half": F.bit_xor("shingle"),
        "rest": F.bit_xor(F.xxhash64("shingle")),
    }
    ranked = lookup_join(occurrences, shared, "shingle").withColumns(
        {
            "rarer": F.col("n_shingles") - F.row_number().over(rank_window),
            "shape": F.struct(
                "n_shingles",
                *(
                    agg.over(node_window).alias(name)
                    for name, agg in aggregates.items()
                ),
            ),
        }
    )
    in_prefix = F.col("rarer") <= _max_unshared_shingles("n_shingles", threshold)
    prefixes = materialize(ranked.filter(in_prefix).select("node", "shingle", "shape"))
    release(shared)
    return prefixes


def _label_clusters(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each linked set's digest, its ``n_links`` per copy and the ``first`` row of its cluster."""
    components = connected_components(
        link_counts.filter("node != leader").selectExpr("node AS src", "leader AS dst")
    )
    linked = (
        link_counts.groupBy("node")
        .agg(F.sum("n_links").alias("others"))
        .join(nodes, "node")
    )
    linked = materialize(linked.join(components.toDF("node", "component"), "node"))
    first_rows = linked.groupBy("component").agg(F.min("first").alias("earliest"))
    labelled = lookup_join(
        linked.select("node", "others", "component"), first_rows, "component"
    )
    return (
        nodes.join(labelled, "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "copies - 1 + nvl(others, 0) AS n_links",
            "nvl(earliest, first) AS first",
        )
        .filter("n_links > 0")
    )


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), np.int64
    ).reshape(-1, 2)


def _fingerprint_batch(size: int, texts: list[bytes]) -> Columns:
    sets = compute_shingle_sets(texts, size)
    return {
        **dict(zip(_DIGEST_COLUMNS, _hash_shingle_sets(sets).T)),
        "n_shingles": [len(shingles) for shingles in sets],
    }


def _sample_shingles(
    size: int, highest: int, texts: list[bytes], _: pa.RecordBatch
) -> Columns:
    sets = compute_shingle_sets(texts, size)
    samples = [
        shingles[: shingles.searchsorted(np.uint64(highest), "right")]
        for shingles in sets
    ]
    return {
        "shingle": np.concatenate(samples),
        "digest": np.repeat(
            _hash_shingle_sets(sets)[:, 0], [len(sample) for sample in samples]
        ),
    }


def _list_shingles(size: int, texts: list[bytes]) -> Columns:
    sets = compute_shingle_sets(texts, size)
    offsets = sizes_to_offsets([len(shingles) for shingles in sets]).astype(np.int32)
    return {
        "shingles": pa.ListArray.from_arrays(
            offsets, np.concatenate(sets).view(np.int64)
        )
    }
