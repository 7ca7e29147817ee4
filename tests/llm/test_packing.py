"""Test that sequence packing preserves all token IDs, follows the sum-of-squares heuristic and wastes little capacity."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, column, documents, plain_ids
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries
from trovemart.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    pack_by_sum_of_squares,
)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def check_contiguous_fills(packed_df, capacity: int) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps: dict[int, int] = {}

    def placement_cost(sequence_id: int, length: int) -> int:
        updated_gaps = {**gaps, sequence_id: gaps[sequence_id] - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for piece_index, (length, assigned_sequence, offset) in enumerate(
        zip(lengths, *pack_by_sum_of_squares(lengths, 12))
    ):
        costs = [
            placement_cost(sequence_id, length)
            for sequence_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            placement_cost(assigned_sequence, length) == min(costs)
            if costs
            else assigned_sequence == piece_index
        )
        assert offset == 12 - gaps.setdefault(assigned_sequence, 12)
        gaps[assigned_sequence] -= length


def test_prefers_frequent_gap_size_over_best_fit():
    assert pack_by_sum_of_squares([7, 6, 6, 6, 2], 10)[1][-1] == 6


def test_edge_case_rows_round_trip_through_splitting_and_packing(spark):
    rows = [*EDGE_CASE_ROWS, *((length, " a" * length) for length in range(200, 400))]
    packed_df = pack_pieces(
        split_documents(documents(spark, rows), 64, end_id=2), 64, group_pieces=50
    )
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        expected_pieces(rows, 64),
    )
    check_contiguous_fills(packed_df, 64)
    sequences = {
        sequence_id: fields
        for sequence_id, *fields in collect_rows(assemble_sequences(packed_df))
    }
    for doc_id, sequence_id, offset, ids in collect_rows(
        packed_df.select("doc_id", "sequence_id", "offset", "ids")
    ):
        sequence_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            sequence_bytes[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(6).selectExpr("id AS doc_id", "id AS length"), 4)


def test_sample_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = expected_pieces(column(sample_dir, "documents", "text").items(), 1024)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    sequence_lengths = check_contiguous_fills(packed_df, 1024)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 1024)
