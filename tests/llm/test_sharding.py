"""Test that shards are balanced, contiguous and independent of input partitioning."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, column, documents
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries
from trovemart.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(sharded_df, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    rows = collect_rows(sharded_df.select("size", "shard", "slot"))
    for size, shard, slot in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        0 <= shard < n_shards and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / n_shards) <= max(rows)[0]
        for shard in range(n_shards)
    )


def test_shard_assignment_matches_cumulative_sum_over_duplicate_groups(spark):
    docs = documents(spark, [(i, f"{i // 3:0100d}") for i in range(3_003)])
    sorted_rows = collect_rows(docs.orderBy(F.xxhash64("text"), "doc_id"))
    total_size = 101 * len(sorted_rows)
    cumulative_size = 0
    next_slot = Counter()
    expected = []
    for _, (*duplicates,) in groupby(sorted_rows, lambda row: row[1]):
        shard = int((cumulative_size + 101 * len(duplicates) / 2) * 8 / total_size)
        cumulative_size = cumulative_size + 101 * len(duplicates)
        for doc_id, _ in duplicates:
            expected.append((doc_id, shard, next_slot[shard]))
            next_slot[shard] += 1
    assert_rows(assign_shards(docs, 8).select("doc_id", "shard", "slot"), expected)


@pytest.mark.parametrize("n_shards", [1, 8, 50])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_ROWS), n_shards)
    assert_rows(
        sharded_df.drop("shard", "slot"),
        [(*row, len((row[1] or "").encode()) + 1) for row in EDGE_CASE_ROWS],
    )
    assert_balanced_and_contiguous(sharded_df, n_shards)


def test_only_oversized_groups_are_split_across_shards(spark, as_if_large):
    texts = ["hot text"] * 900 + [f"t{i}" for i in range(300)] * 6 + ["x" * 40]
    sharded_df, multi_partition_df = (
        assign_shards(documents(spark, enumerate(texts), n_partitions), 12)
        for n_partitions in (1, 7)
    )
    assert_balanced_and_contiguous(sharded_df, 12)
    assert_rows(multi_partition_df, collect_rows(sharded_df))
    shard_counts_df = sharded_df.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert_rows(shard_counts_df.filter("shards > 1").select("text"), [("hot text",)])
    assignments = collect_rows(
        sharded_df.orderBy(F.xxhash64("text"), "doc_id").select("shard", "slot")
    )
    assert assignments == sorted(assignments)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [(i, f"{i:03d}") for i in range(90)]), str(tmp_path / "out"), 3
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / "out" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(30))


def test_sample_is_balanced_across_eight_shards(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(sharded_df, 8)
