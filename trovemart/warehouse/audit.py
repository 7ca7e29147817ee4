"""Audit a user dimension for overlapping or inverted validity intervals and their impact on a fact load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.skew import distinct_lookup_join
from trovemart.sources.scratch import materialize
from trovemart.warehouse.logs import get_qualifying_finds

_BEFORE_END = "({0} < {1}.end_date OR {1}.end_date IS NULL)"


def audit_versions(user_dim: DataFrame, logs: DataFrame) -> DataFrame:
    """Count ``versions, backward_versions, overlapping_pairs, finds, lost_finds, doubled_finds`` per user.

    A find is lost if no version strictly contains it, and doubled if several do. A load adds at most three
    versions per user, so each user's versions are collected into a small array and each find is joined only once.
    """
    is_inverted = "end_date <= valid_from"
    valid_intervals = f"sort_array(collect_list(if({is_inverted}, NULL, struct(valid_from, end_date))))"
    version_aggs = (
        "int(count(*)) AS versions",
        f"int(count_if({is_inverted})) AS backward_versions",
        f"{valid_intervals} AS spans",
    )
    users = materialize(
        user_dim.groupBy(F.col("user_id").alias("hunter_id")).agg(
            *map(F.expr, version_aggs)
        )
    )

    match_count = f"size(filter(spans, s -> s.valid_from < log_time AND {_BEFORE_END.format('log_time', 's')})) AS holders"
    user_intervals = users.select("hunter_id", "spans")
    output_columns = ["log_id", "hunter_id", match_count]
    finds = distinct_lookup_join(
        get_qualifying_finds(logs),
        user_intervals,
        "hunter_id",
        output_columns,
        census=logs,
    )
    find_aggs = (
        "count(*) AS finds",
        "count_if(holders = 0) AS lost_finds",
        "count_if(holders > 1) AS doubled_finds",
    )
    joined = users.join(
        finds.groupBy("hunter_id").agg(*map(F.expr, find_aggs)), "hunter_id", "left"
    ).fillna(0)

    # Intervals are sorted by start, so one overlaps an earlier one if and only if it starts before that one ends.
    overlap_count = f"size(filter(slice(spans, 1, i), earlier -> {_BEFORE_END.format('s.valid_from', 'earlier')}))"
    overlapping_pairs = f"aggregate(transform(spans, (s, i) -> {overlap_count}), 0, (a, b) -> a + b) AS overlapping_pairs"
    return joined.selectExpr(
        "hunter_id AS user_id",
        "versions",
        "backward_versions",
        overlapping_pairs,
        "finds",
        "lost_finds",
        "doubled_finds",
    )
