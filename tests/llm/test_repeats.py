"""Test seed-and-extend repeat removal against a brute-force count of every sliding window."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    replace_random_words,
    generate_words,
    text_of,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, queries_sql
from trovemart.llm.repeats import remove_repeats


def assert_matches_window_count_reference(spark, rows: list[tuple], size: int) -> None:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        ]

    window_counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text))
    )
    actual = collect_rows(remove_repeats(documents(spark, rows), size))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, text, n_words, n_removed, repeats, kept_text in actual:
        words = split_words(text)
        repeated_positions = {
            start + offset
            for start, window in enumerate(sliding_windows(words))
            if window_counts[window] > 1
            for offset in range(size)
        }
        assert (n_words, n_removed) == (len(words), len(repeated_positions))
        assert split_words(kept_text) == [
            word for pos, word in enumerate(words) if pos not in repeated_positions
        ]
        assert [
            boundary for repeat in repeats for boundary in repeat.values()
        ] == sorted(repeated_positions ^ {pos + 1 for pos in repeated_positions})
        assert repeated_positions or kept_text == (text or "")


@pytest.mark.parametrize(("size", "alphabet"), [(1, 3_000), (2, 60), (7, 3), (13, 2)])
def test_removes_random_repeats_with_small_vocabulary(spark, size, alphabet):
    rng = Random(size)
    rows = [
        (n, text_of(str(rng.randrange(alphabet)) for _ in range(rng.randrange(60))))
        for n in range(50)
    ]
    assert_matches_window_count_reference(spark, rows, size)


def test_handles_edge_case_rows_duplicates_and_high_frequency_passage(
    spark, as_if_large
):
    frequent_passage = generate_words("hot", 50)
    base_words = generate_words("base", 200)
    texts = [
        text_of(
            generate_words(n, n % 7),
            frequent_passage * (n % 3 == 0),
            generate_words(-n, n % 5),
        )
        for n in range(600)
    ]
    texts += [text_of(replace_random_words(base_words, n % 4, n)) for n in range(30)]
    texts += [
        text_of(
            generate_words((n, variant), 9),
            generate_words(n + 0.5, n),
            [f"{n}{variant}"],
        )
        for n in (34, 35, 36)
        for variant in "ab"
    ]
    texts += ["ha " * 35, "ho " * 36, text_of(generate_words("loop", 20) * 3)]
    assert_matches_window_count_reference(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 1_000)], 35
    )


def test_preserves_whitespace_between_remaining_words(spark):
    texts = [" one\ttwo\n\nr1 r2\nr3  three \n", "r1  r2 r3\nfour\nfive\n\nr1 r2 r3\n"]
    result_df = remove_repeats(documents(spark, enumerate(texts)), 3).select(
        "kept_text"
    )
    assert_rows(result_df, [(" one\ttwo\n\nthree \n",), ("four\nfive",)])


def test_sample_matches_reference_sql_and_reuses_text_shuffle(
    spark, as_if_large, sample_dir, capsys
):
    result_df = queries.repeated_passage_removal(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.WORDS_OUTSIDE_REPEATS)
    result_df.explain()
    assert "ReusedExchange [doc_id" in capsys.readouterr().out
