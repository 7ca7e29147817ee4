"""Test quality metrics against reference SQL, and policies and ablations against filtering from scratch."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    column,
    documents,
    generate_words,
    text_of,
    split_words,
    write_corpus,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, queries_sql, rules

WORDS = generate_words("rules", 80)
# For each rule, a synthetic text that fails it.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": text_of(WORDS[:9]),
    "repeated_passages": text_of(WORDS, WORDS[:10]),
    "many_symbols": " | ".join(WORDS),
    "mostly_duplicate_lines": text_of(WORDS) + "\nhome\nhome\nhome\nhome",
    "stuttering": text_of(*zip(WORDS, WORDS)),
    "one_word_dominates": "so " + " so ".join(WORDS) + " so",
    "shouting": text_of(WORDS).upper(),
    "few_letters": "........... ".join(WORDS),
    "odd_word_lengths": text_of(word * 9 for word in WORDS),
    "control_characters": "\x07 ".join(WORDS),
    "short": text_of(WORDS[:10]),
    "many_duplicate_lines": text_of(WORDS) + "\nhome\nhome",
    "many_digits": "12 ".join(WORDS),
    "many_exclamations": "! ".join(WORDS),
}
TEXTS = [
    *FAILING_TEXTS_BY_RULE.values(),
    text_of(WORDS),
    " # ".join(WORDS).upper(),
    None,
]


@pytest.fixture(scope="module")
def ledger(spark):
    return rules.build_ledger(documents(spark, enumerate(TEXTS)))


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_base_metrics_match_reference_sql(spark, sample_dir, tmp_path, corpus):
    boundary_texts = [text_of(WORDS[:length], WORDS[:5]) for length in (44, 45)]
    corpus_dir = (
        sample_dir
        if corpus == "sample"
        else write_corpus(tmp_path, enumerate(EDGE_CASE_TEXTS + TEXTS + boundary_texts))
    )
    verdicts_df = queries.quality_rule_verdicts(spark, corpus_dir)
    assert_matches_sql(
        verdicts_df.select(*verdicts_df.columns[:7]),
        corpus_dir,
        queries_sql.BASE_MEASURES,
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_base_metrics_match_python_reference_regardless_of_doc_ids(spark, tmp_path):
    expected = []
    for doc_id, text in (rows := [*EDGE_CASE_ROWS, *enumerate(TEXTS)]):
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        window_counts, n_symbols = Counter(windows), sum(
            map((text or "").count, "#*$%&|<>")
        )
        repeated_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                len(words) < 10 or 5 * len(repeated_positions) > len(words),
            )
        )
    verdicts_df = queries.quality_rule_verdicts(
        spark, corpus_dir := write_corpus(tmp_path, rows)
    )
    assert_rows(verdicts_df.select(*verdicts_df.columns[:7]), expected)
    ablation_df = queries.quality_rule_ablation(spark, corpus_dir).filter(
        "rule = 'too_few_words'"
    )
    n_short = sum(row[1] < 10 for row in expected)
    assert_rows(
        ablation_df.select("policy", "docs_failed"),
        [(version, n_short) for version in rules.POLICIES],
    )


def test_each_rule_sets_its_own_failure_bit(ledger):
    failure_bits = dict(collect_rows(ledger.select("doc_id", "failure_bits")))
    assert list(FAILING_TEXTS_BY_RULE) == list(rules.RULES)
    assert (
        all(failure_bits[i] >> i & 1 for i in range(len(FAILING_TEXTS_BY_RULE)))
        and failure_bits[len(FAILING_TEXTS_BY_RULE)] == 0
    )
    reasons = dict(collect_rows(rules.apply_policy(ledger).select("doc_id", "reasons")))
    assert [reasons[len(FAILING_TEXTS_BY_RULE) + i] for i in range(3)] == [
        "",
        "many_symbols,shouting",
        "too_few_words",
    ]


@pytest.mark.parametrize("policy", rules.POLICIES.values(), ids=rules.POLICIES)
def test_ablation_reports_effect_of_toggling_each_rule(ledger, policy):
    entries = collect_rows(ledger.select("doc_id", "failure_bits", "n_words"))

    def filter_by_rules(rule_names: set[str]) -> set[tuple]:
        return {
            entry
            for entry in entries
            if not any(entry[1] & rules.RULE_BITS[name] for name in rule_names)
        }

    baseline_rows = filter_by_rules({*policy.rules})
    expected = []
    for rule in rules.RULES:
        affected_rows = baseline_rows ^ filter_by_rules({*policy.rules} ^ {rule})
        n_failed = len(entries) - len(filter_by_rules({rule}))
        expected.append(
            (
                rule,
                rule in policy.rules,
                n_failed,
                len(affected_rows),
                sum(n_words for *_, n_words in affected_rows),
            )
        )
    assert_rows(rules.compute_rule_ablation(ledger, policy), expected)
    assert_rows(
        rules.apply_policy(ledger, policy)
        .filter("kept")
        .select("doc_id", "failure_bits", "n_words"),
        baseline_rows,
    )


def test_verdicts_agree_with_quality_labels(spark, large_sample_dir):
    quality_labels = column(large_sample_dir, "labels", "quality")
    verdicts_df = (
        queries.quality_rule_verdicts(spark, large_sample_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    pairs = [
        (kept, quality_labels[doc_id])
        for doc_id, kept in collect_rows(verdicts_df)
        if doc_id in quality_labels
    ]
    assert sum(kept == label for kept, label in pairs) > 0.995 * len(pairs)
