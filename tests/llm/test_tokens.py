"""Test tokenization, grammar compression and token files with exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    column,
    documents,
    plain_ids,
    generate_words,
    text_of,
    tokenizer,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, tokens
from trovemart.llm.grammar import MIN_USES, _find_frequent_values, compress
from trovemart.llm.token_files import read_token_files, write_token_files

# Synthetic text fragments covering every special case in the tokenizer's split pattern.
TEXT_FRAGMENTS = [
    *"aZ9 .'!\n\t\r\x1c\x85\xa0\u2003\u3000é×ſ漢😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "\u0301",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    min_size=1,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def shared(request):
    return SimpleNamespace(
        name=request.param,
        value=Path(os.environ["TOKENIZER_DIR"], request.param).read_text(),
    )


def assert_matches_whole_text_encoding(tokenizer_broadcast, texts: list[str]) -> None:
    ids, token_counts = tokens.encode(
        tokenizer_broadcast, [text.encode() for text in texts], 7
    )
    expected = [
        [
            *tokenizer(tokenizer_broadcast.name)
            .encode(text, add_special_tokens=False)
            .ids,
            7,
        ]
        for text in texts
    ]
    assert [
        doc_tokens.tolist()
        for doc_tokens in np.split(ids, np.cumsum(token_counts)[:-1])
    ] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_fragment_encoding_matches_whole_text_encoding(shared, texts):
    assert_matches_whole_text_encoding(shared, texts)


def test_latin_characters_inside_words_match_whole_text_encoding(shared):
    assert_matches_whole_text_encoding(
        shared,
        [f"a the{chr(codepoint)}re {chr(codepoint)}s" for codepoint in range(0x250)],
    )


def test_hash_collisions_do_not_affect_token_ids(shared):
    assert_matches_whole_text_encoding(shared, ["jntxbqdvzzzzazaz", "uyyqpfygyxrcfbaf"])


def test_small_fragment_cache_does_not_affect_token_ids(shared, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 8)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 3_000)
    small_cache_encoder = tokens._Encoder(shared.value)
    monkeypatch.setattr(tokens, "_encoder", lambda _: small_cache_encoder)
    for length in [200] * 12 + [2_000, 200]:
        assert_matches_whole_text_encoding(
            shared, [text_of(generate_words(length, length)), *EDGE_CASE_TEXTS[1:9]]
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=90), min_size=1),
    st.integers(1, 5),
    st.integers(0, 200),
    st.integers(0, 50),
)
def test_grammar_decompresses_any_range_and_document(docs, n_copies, start, length):
    docs = docs * n_copies
    ids = np.concatenate(docs)
    grammar, symbols, symbol_counts = compress(
        ids, np.array([len(doc) for doc in docs])
    )
    assert (
        grammar.expand(symbols, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )
    symbols_by_doc = np.split(symbols, np.cumsum(symbol_counts)[:-1])
    assert [
        grammar.expand(doc_symbols).tolist() for doc_symbols in symbols_by_doc
    ] == docs
    remaining_pair_counts = Counter(
        (a, b)
        for doc_symbols in symbols_by_doc
        for a, b in pairwise(doc_symbols.tolist())
        if a != b
    )
    assert max(remaining_pair_counts.values(), default=0) < MIN_USES


@pytest.mark.parametrize("n_values", [1, 2, 3, 1_000, 50_000])
def test_pair_counts_are_exact_despite_hash_collisions(n_values):
    rng = np.random.default_rng(n_values)
    values = rng.choice(rng.integers(0, 1 << 62, n_values), n_values)
    frequent_values, positions, inverse_indices = _find_frequent_values(values, 2)
    assert frequent_values.tolist() == sorted(
        value for value, count in Counter(values.tolist()).items() if count >= 2
    )
    assert (
        positions.tolist() == np.flatnonzero(np.isin(values, frequent_values)).tolist()
    )
    assert frequent_values[inverse_indices].tolist() == values[positions].tolist()


def test_long_runs_and_duplicates_compress_to_few_symbols():
    grammar, symbols, _ = compress(np.zeros(100_000, np.uint32), np.array([100_000]))
    assert len(grammar.left) + len(symbols) < 40
    _, symbols, _ = compress(np.tile(np.arange(500), 10), np.full(10, 500))
    assert len(symbols) == 10


def test_token_files_store_edge_case_rows_in_order_and_support_range_reads(
    spark, as_if_large, tmp_path
):
    write_token_files(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path), end_id=9, shard_bytes=300
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    expected, stream = [], b""
    for doc_id, text in sorted_rows:
        ids = np.array([*plain_ids(text), 9], "<u4")
        expected.append((doc_id, len(stream) // 4, len(ids), ids.tobytes()))
        stream += ids.tobytes()
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    for start, stop in (
        (0, 1),
        (5, 900),
        (200_000, 200_003),
        (len(stream) // 4 - 400, 1 << 40),
    ):
        chunks = sorted(
            collect_rows(
                read_token_files(spark, str(tmp_path), start, stop).select(
                    "start", "ids"
                )
            )
        )
        assert (
            chunks[0][0] == start
            and b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]
        )


def test_sample_round_trips_with_under_twelve_bits_per_token(
    spark, sample_dir, tmp_path
):
    expected, start = [], 0
    for doc_id, text in sorted(column(sample_dir, "documents", "text").items()):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(
        queries.compressed_token_files(spark, sample_dir, str(tmp_path)), expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1.5 * start
    )
