"""An exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Two sets that share at least ``n`` items must share one outside the ``n - 1`` most frequent items of each.
Candidate pairs are therefore generated only from the rarer items, and an item found in nearly every set produces
none. The frequent items are then looked up only for the candidates, which makes the overlap counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.ordered import OrderedGroups
from trovemart.operators.skew import block_join, lookup_join
from trovemart.sources.scratch import materialize

# Prevents floating-point error from raising a bound above the overlap of a qualifying pair.
_EPSILON = 1e-9
_PAGE_SIZE = 64


def find_overlapping_sets(
    members_df: DataFrame,
    min_shared: int,
    min_similarity: float = 0.0,
    min_size: int = 1,
) -> DataFrame:
    """Return ``set_a, set_b, shared, similarity`` for all pairs ``set_a < set_b`` that meet the three thresholds.

    ``members_df`` must contain distinct ``set_id, item`` rows and is read several times. ``similarity`` is the
    Jaccard index: the intersection size divided by the union size.
    """
    ranked_df = _rank_items(members_df, min_shared, min_similarity, min_size)
    candidates_df = materialize(
        _pair_by_rare_items(ranked_df, min_shared, min_similarity)
    )

    # Very large sets have many frequent items, so split the lookup into pages.
    frequent_df = ranked_df.filter("rank < needed").selectExpr(
        "set_id AS first", f"rank div {_PAGE_SIZE} AS page", "item"
    )
    pages_df = candidates_df.selectExpr(
        "first",
        "second",
        f"explode(sequence(0, (needed - 1) div {_PAGE_SIZE})) AS page",
    )
    probes_df = lookup_join(pages_df, frequent_df, ["first", "page"])
    second_items_df = members_df.selectExpr("set_id AS second", "item")
    frequent_overlap_df = (
        lookup_join(probes_df, second_items_df, ["second", "item"], "left_semi")
        .groupBy("first", "second")
        .count()
    )

    overlap = F.col("shared") + F.coalesce("count", F.lit(0))
    pairs_df = candidates_df.join(
        frequent_overlap_df, ["first", "second"], "left"
    ).select(
        F.least("first", "second").alias("set_a"),
        F.greatest("first", "second").alias("set_b"),
        overlap.alias("shared"),
        (overlap / (F.col("sizes") - overlap)).alias("similarity"),
    )
    return pairs_df.filter(
        (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
    )


def _rank_items(
    members_df: DataFrame, min_shared: int, min_similarity: float, min_size: int
) -> DataFrame:
    """Rank each set's items by descending frequency and add ``needed``, the minimum overlap required for a match."""
    effective_min_size = max(min_size, min_shared)
    size = F.col("size")
    required_overlap = F.greatest(
        F.lit(max(min_shared, 1)),
        F.ceil(size * min_similarity - _EPSILON),
        F.ceil(
            (size + effective_min_size) * (min_similarity / (1 + min_similarity))
            - _EPSILON
        ),
    )
    sizes_df = (
        members_df.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(size >= effective_min_size)
    )
    item_counts_df = members_df.groupBy("item").agg(F.count("*").alias("holders"))
    with_size_df = lookup_join(
        members_df, sizes_df.withColumn("needed", required_overlap), "set_id"
    )
    with_rarity_df = lookup_join(
        with_size_df, item_counts_df, "item", census=members_df
    ).withColumn("rarity", -F.col("holders"))
    return (
        OrderedGroups.of(with_rarity_df, ["set_id"], ["rarity", "item"])
        .with_number("rank")
        .rows()
    )


def _pair_by_rare_items(
    ranked_df: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Generate candidates ``first, second, sizes, shared``, counting the shared items in the prefix of ``first``.

    A set's prefix is its rare items, and ``first`` is the set whose prefix boundary is rarer. Any item in its prefix
    that ``second`` contains is also in the prefix of ``second`` and is counted here, so only the frequent items
    of ``first`` remain to be checked.
    """
    boundaries_df = ranked_df.filter("rank = needed").select(
        "set_id", F.struct("rarity", "item", "set_id").alias("border")
    )
    prefix_df = materialize(
        lookup_join(ranked_df.filter("rank >= needed"), boundaries_df, "set_id")
    )
    first_df = prefix_df.selectExpr(
        "item", "holders", "set_id AS first", "border", "size", "needed"
    )
    second_df = prefix_df.selectExpr(
        "item", "holders", "set_id AS second", "border AS border_2", "size AS size_2"
    )
    size_filter = (
        F.least("size", "size_2")
        >= F.greatest("size", "size_2") * min_similarity - _EPSILON
    )
    joined_df = block_join(first_df, second_df, "item", "holders").filter(
        (F.col("border") > F.col("border_2")) & size_filter
    )
    overlap_df = joined_df.groupBy(
        "first", "second", "needed", F.expr("size + size_2").alias("sizes")
    ).agg(F.count("*").alias("shared"))
    max_overlap = F.col("shared") + F.col("needed") - 1
    required_overlap = F.greatest(
        F.lit(min_shared),
        F.col("sizes") * (min_similarity / (1 + min_similarity)) - _EPSILON,
    )
    return overlap_df.filter(max_overlap >= required_overlap)
