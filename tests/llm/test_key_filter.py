"""Tests that the pre-join key filter has no false negatives."""

from __future__ import annotations

import pytest

from tests.support.compare import collect_rows
from trovemart.llm.batches import with_row_key
from trovemart.llm.key_filter import MAX_WORDS, split_by_keys


@pytest.mark.parametrize(
    ("max_words", "most_let_through"), [(MAX_WORDS, 1_200), (3, 10_000)]
)
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_let_through
):
    docs = with_row_key(
        spark.range(10_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    splits = split_by_keys(docs, docs.filter("doc_id % 10 = 0"), max_words)
    candidate_ids, unmatched_ids = (
        [row[0] for row in collect_rows(split)] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000)) and all(
        doc_id % 10 for doc_id in unmatched_ids
    )
    assert len(candidate_ids) <= most_let_through
