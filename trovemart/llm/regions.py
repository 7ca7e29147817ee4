"""Blocking for the similarity join. Similar sets always share a region, so joining within regions misses no links.

Sets are first connected by their rarest shingles. In a large corpus even those recur, merging unrelated texts into one
giant region that pivots cannot partition. Such a region is split by *bands*: the hash range is divided into more bands
than the number of shingles on which similar sets can differ, so they match exactly on at least one of their rarest
bands (Arasu, Ganti and Kaushik, 2006). Unrelated texts share individual shingles, but rarely a whole band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemart.llm.words import combine_hashes
from trovemart.operators.components import connected_components
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize, release

# Number of bands per differing shingle. The surplus lets a set skip its sparsest and most frequent bands.
_BANDS_PER_DIFFERENCE = Fraction(5, 4)


def assign_regions_by_key(node_keys: DataFrame, key_col: str) -> DataFrame:
    """Return ``node, region``, placing nodes that share a key in the same region. Isolated nodes are omitted."""
    hubs = node_keys.groupBy(key_col).agg(F.min("node").alias("hub"))
    edges = lookup_join(node_keys.select("node", key_col), hubs, key_col).filter(
        "node != hub"
    )
    return connected_components(
        edges.selectExpr("node AS src", "hub AS dst").distinct()
    ).toDF("node", "region")


def split_by_bands(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Split ``region, node, shingles`` rows into subregions, dropping sets that cannot match within their region."""
    schema = "node long, n_bands long, n_rare long, band long"
    sets = sets.withColumn("member", F.xxhash64("region", "node"))
    bands = materialize(
        sets.select("region", "member", "shingles").mapInArrow(
            partial(_explode_bands, threshold), schema
        )
    )
    shared = materialize(bands.groupBy("band").count().filter("count > 1"))
    # The join drops unshared bands, which are a set's rarest, so derive ranks from descending frequency order.
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", "n_bands").orderBy(F.desc("count"), F.desc("band"))
    )
    ranked = lookup_join(bands, shared, "band").withColumn(
        "rarer", F.col("n_bands") - frequency_rank
    )
    prefixes = materialize(ranked.filter("rarer < n_rare").select("node", "band"))
    subregions = assign_regions_by_key(prefixes, "band").toDF("member", "region")
    release(bands, shared, prefixes)
    return sets.drop("region").join(subregions, "member").drop("member")


def compute_bands(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the prefix length and all band hashes for each banding level of a set.

    The prefix length is the number of rarest bands needed to guarantee one in common with a similar set. Two sets are
    compared at the smaller one's level, so levels extend down to that of the smallest possible match.
    """

    def max_differences(size: int) -> int:
        return math.floor(size / threshold) - size

    def band_bits(size: int) -> int:
        return (
            math.ceil((max_differences(size) + 1) * _BANDS_PER_DIFFERENCE) - 1
        ).bit_length()

    for level in range(
        band_bits(math.ceil(len(shingles) * threshold)), band_bits(len(shingles)) + 1
    ):
        band_sums = np.zeros(1 << level, np.uint64)
        np.add.at(band_sums, shingles >> 64 - level, shingles)
        prefix_length = min(
            max_differences(len(shingles)) + 1,
            math.floor(len(band_sums) / _BANDS_PER_DIFFERENCE),
        )
        yield prefix_length, combine_hashes(
            band_sums, np.arange(len(band_sums), 2 * len(band_sums))
        )


def _explode_bands(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for region, member, shingles in zip(
            batch["region"].to_numpy(), batch["member"].to_numpy(), batch["shingles"]
        ):
            for prefix_length, bands in compute_bands(
                shingles.values.to_numpy().view(np.uint64), threshold
            ):
                constant_columns = (
                    np.full(len(bands), value)
                    for value in (member, len(bands), prefix_length)
                )
                yield pa.record_batch(
                    [*constant_columns, bands.view(np.int64) ^ region],
                    ["node", "n_bands", "n_rare", "band"],
                )
