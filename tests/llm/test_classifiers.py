"""Tests for the quality ranker and toxicity model, using held-out accuracy and brute-force references."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    column,
    documents,
    replace_random_words,
    generate_words,
    text_of,
    write_corpus,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, ranking, toxicity
from trovemart.llm.learning import (
    fit_logistic_regression,
    sample_labelled_docs,
    sigmoid,
)
from trovemart.llm.measures import measure
from trovemart.operators.frames import create_small_df

CLASSIFIERS = pytest.mark.parametrize(
    ("job", "label", "folds", "held_out_fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
    ids=["quality", "toxicity"],
)


@CLASSIFIERS
def test_predicts_held_out_labels(
    spark, large_sample_dir, job, label, folds, held_out_fold
):
    labels, outcomes = column(large_sample_dir, "labels", label), []
    for doc_id, held_out, score, predicted, *_ in collect_rows(
        job(spark, large_sample_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out_fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
        outcomes += (
            [(labels[doc_id], predicted)] if held_out and doc_id in labels else []
        )
    errors = sum(true_label != predicted for true_label, predicted in outcomes)
    assert all(
        2
        * (true_positives := outcomes.count((cls, cls)))
        / (2 * true_positives + errors)
        > 0.94
        for cls in (0, 1)
    )


@CLASSIFIERS
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, job, label, folds, held_out_fold
):
    flipped_labels = [
        (
            doc_id,
            *[value ^ (zlib.crc32(str(doc_id).encode()) % folds == held_out_fold)] * 2,
        )
        for doc_id, value in column(sample_dir, "labels", label).items()
    ]
    flipped_dir = write_corpus(
        tmp_path,
        reversed(column(sample_dir, "documents", "text").items()),
        flipped_labels,
    )
    assert_rows(job(spark, flipped_dir), collect_rows(job(spark, sample_dir)))


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in [*range(50), None]])
    invalid_labels = [(0, None), (1, 7), (2, 0), (2, 1), (None, 1)]
    labels = create_small_df(
        spark,
        invalid_labels + [(doc_id, 1) for doc_id in range(3, 50)] * 2,
        "doc_id long, label int",
    )
    assert_rows(sample_labelled_docs(docs, labels).select("doc_id"), zip(range(3, 50)))
    assert sample_labelled_docs(docs, labels, 10).count() == 10


def test_logistic_regression_recovers_true_weights():
    inputs = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2, -1, 0.5])
    assert fit_logistic_regression(
        inputs, sigmoid(inputs @ weights), 1e-9
    ) == pytest.approx(weights, abs=1e-4)


def test_ranker_trained_on_preferences_generalises_to_unseen_documents(spark):
    # Synthetic texts: the higher the id, the more words contain a symbol.
    texts = [
        text_of(
            word + "#" * (pos < n) for pos, word in enumerate(generate_words(n, 200))
        )
        for n in range(200)
    ]
    pairs = [
        tuple(sorted(Random(n).sample(range(0, 200, 2), 2))) for n in range(600)
    ] + [(1, None), (999, 0)]
    docs = documents(spark, enumerate(texts))
    ranker = ranking.train_on_preferences(
        docs, create_small_df(spark, pairs, "winner_id long, loser_id long")
    )
    scores = [
        score
        for _, score in sorted(
            collect_rows(
                ranking.score_quality(docs, ranker).select("doc_id", "strength")
            )
        )
    ]
    assert all(scores[n] > scores[n + 20] for n in range(1, 180, 2))


def test_ranker_minimises_pairwise_loss_and_scores_edge_case_rows(spark):
    texts = [
        text_of(
            word + "#" * (pos < n) for pos, word in enumerate(generate_words(n, 60))
        )
        for n in range(40)
    ]
    pairs = {
        tuple(sorted(Random(n).sample(range(40), 2), reverse=n % 9 == 0))
        for n in range(300)
    }
    docs = documents(spark, [*enumerate(texts, 1_000), *EDGE_CASE_ROWS])
    preferences = create_small_df(
        spark,
        [(1_000 + a, 1_000 + b) for a, b in pairs],
        "winner_id long, loser_id long",
    )
    ranker = ranking.train_on_preferences(docs, preferences)

    features = np.vstack(
        [ranking._build_features(measure([text.encode()])) for text in texts]
    )
    inputs = ranking._add_hinge_features(features, ranker.bends)
    scales = np.tile(features.std(axis=0) + 0.05, 4)
    strengths = [float(row @ ranker.weights) for row in inputs]
    neg_gradient = sum(
        (inputs[a] - inputs[b]) / (1 + math.exp(strengths[a] - strengths[b]))
        for a, b in pairs
    )
    assert neg_gradient == pytest.approx(
        1e-4 * len(pairs) * ranker.weights * scales**2, abs=1e-4
    )
    scored = ranking.score_quality(docs, ranker)
    actual = [
        strength
        for _, strength in sorted(
            collect_rows(scored.filter("doc_id >= 1000").select("doc_id", "strength"))
        )
    ]
    assert actual == pytest.approx(strengths, abs=1e-8)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(texts) + len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("quantile", "kept"),
    [(0, 10), (0.2, 8), (0.4, 8), (0.5, 5), (0.9, 1), (1, 0), (None, 4)],
)
def test_quantile_threshold_drops_lowest_ranked_rows_and_keeps_ties(
    spark, quantile, kept
):
    rows = [(strength, 0.4) for strength in (-500, 1, 2, 2, 2, 2.0001, 4, 5, 400, 500)]
    scored = ranking.threshold_by_quantile(
        create_small_df(spark, rows, "strength double, score double"), quantile
    )
    assert_rows(scored.filter("kept").drop("kept"), rows[10 - kept :])


def find_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by brute force: pick the highest-scoring one (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_maximal_segments(scores, start, a),
            (a, b, total),
            *find_maximal_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([-4, -1, -1, -1, -1, 0, 1, 2, 5]), max_size=45))
def test_maximal_segments_match_brute_force(scores):
    assert toxicity.maximal_segments(scores) == find_maximal_segments(
        scores, 0, len(scores)
    )


def reference_log_odds(texts: list[list[str]], labels: list[int]) -> dict[str, int]:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    counts = [
        Counter(
            w for text, label in zip(texts, labels) if label == cls for w in set(text)
        )
        for cls in (0, 1)
    ]
    base_rate = (counts[1].total() + 1) / (counts[0].total() + counts[1].total() + 2)
    scores = {}
    for word in counts[0] + counts[1]:
        n_clean = counts[0][word]
        n_toxic = counts[1][word]
        null_log_likelihood = n_clean * math.log(1 - base_rate) + n_toxic * math.log(
            base_rate
        )
        odds = 0.005 * math.exp(
            log_beta(n_clean + 0.3, n_toxic + 0.3)
            - log_beta(0.3, 0.3)
            - null_log_likelihood
        )
        scores[word] = round(
            1_000
            * odds
            / (1 + odds)
            * math.log((n_toxic / base_rate + 1) / (n_clean / (1 - base_rate) + 1))
        )
    return scores


def test_toxicity_scores_match_brute_force_with_edge_case_rows(spark):
    # The insults and the polite word are synthetic.
    labels = [int(n % 3 == 0) for n in range(90)]
    phrases = [
        ["grobble", "you", "quux"][n % 2 :] if label else ["kindlish"]
        for n, label in enumerate(labels)
    ]
    texts = [
        generate_words(n, 20) + phrase + generate_words(-n - 1, 20)
        for n, phrase in enumerate(phrases)
    ]
    rows = list(enumerate(map(text_of, texts), 1_000))
    labels_df = create_small_df(
        spark, enumerate(labels, 1_000), "doc_id long, label int"
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    model = toxicity.train_toxicity(docs, labels_df)
    log_odds = reference_log_odds(texts, labels)
    expected = []
    assert log_odds["kindlish"] < -1_000
    for doc_id, text in enumerate(texts, 1_000):
        segments = find_maximal_segments(
            [log_odds[word] - 200 for word in text], 0, len(text)
        )
        excesses = [
            model.law.decay * (total / 1_000 - model.law.threshold)
            for *_, total in segments
        ]
        surprisals = [
            -math.log(-math.expm1(-model.law.rate * len(text) * math.exp(-excess)))
            for excess in excesses
        ]
        evidence = sum(
            surprisal for surprisal in surprisals if surprisal >= math.log(100)
        ) or max(surprisals, default=0.0)
        expected.append((doc_id, evidence, float(model.calibration(evidence))))
    scored = toxicity.score_toxicity(docs, model).select("doc_id", "evidence", "score")
    assert_rows(scored.filter("doc_id >= 1000"), expected)
    assert scored.filter("score BETWEEN 0 AND 0.3").count() == len(
        EDGE_CASE_ROWS
    ) + labels.count(0)


def test_p_values_are_calibrated_for_short_and_long_clean_texts():
    rng = np.random.default_rng(1)
    samples = [
        (rng.exponential(3, rng.poisson(n_words / 500)), n_words)
        for n_words in [200, 5_000] * 3_000
    ]
    distribution = toxicity.ExtremeValueLaw.fit(
        np.concatenate([scores for scores, _ in samples]), sum(n for _, n in samples)
    )
    false_positives = [
        distribution.surprises(scores, n_words).max(initial=0) > -np.log(0.05)
        for scores, n_words in samples
    ]
    assert (
        np.mean(false_positives[::2]),
        np.mean(false_positives[1::2]),
    ) == pytest.approx((0.05, 0.05), abs=0.015)
    assert np.isfinite(distribution.surprises([1e6], 10)).all()


def test_finds_all_toxic_passages_in_long_text_without_overfitting_to_near_duplicates(
    spark,
):
    # The insults are synthetic.
    insults = ["grobble", "snarfwit", "quux"]
    spam = generate_words("spam", 150)
    rows = [
        (
            n,
            text_of(
                generate_words(n, 80),
                insults * (n % 8 == 0),
                generate_words(-n - 1, 80),
            ),
        )
        for n in range(400)
    ]
    rows += [
        (8 * n, text_of(replace_random_words(spam, 1, n), insults))
        for n in range(50, 250)
    ]
    labels = create_small_df(
        spark, [(n, int(n % 8 == 0)) for n, _ in rows], "doc_id long, label int"
    )
    model = toxicity.train_toxicity(documents(spark, rows), labels)

    long_text = text_of(
        generate_words("a", 9_000),
        ["GROBBLE,", "you", "“quux”"],
        generate_words("b", 9_000),
        ["snarfwit"] * 3,
    )
    scored = toxicity.score_toxicity(
        documents(spark, enumerate([long_text, text_of(spam), None])), model
    )
    predictions = scored.selectExpr("doc_id", "score > 0.5", "size(passages)")
    assert_rows(predictions, [(0, True, 2), (1, False, 0), (2, False, 0)])
    # A spurious lexicon word can extend a passage, as long as its score offsets the per-word penalty.
    expected_passages = [
        (9_000, "grobble, you “quux"),
        (18_003, "snarfwit snarfwit snarfwit"),
    ]
    for (start, end, _, p_value, text), (pos, insult) in zip(
        collect_rows(scored.selectExpr("inline(passages)")), expected_passages
    ):
        assert (
            start <= pos <= end - 3
            and end - start < 20
            and insult in text
            and p_value <= toxicity.SIGNIFICANCE_LEVEL
        )
