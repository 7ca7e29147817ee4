"""Learn document quality from pairwise preferences using the Bradley-Terry model.

Each document has a strength that is linear in its text features, and document A is preferred to B with probability
``sigmoid(strength_a - strength_b)``. The weights therefore minimise a logistic loss on feature differences. Strengths
are only relative, so a corpus is filtered at a quantile of its own scores.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import Columns, annotate
from trovemart.llm.learning import (
    MAX_LABELS,
    Calibration,
    fit_logistic_regression,
    sample_labelled_docs,
)
from trovemart.llm.measures import MEASURE_SCHEMA, measure
from trovemart.llm.prefix_sums import with_running_totals

# Maximum number of preference pairs used for training.
MAX_PAIRS = 60_000
# Ratio features, as (numerator, denominator) pairs of measures.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_controls", "word_chars"),
    ("n_words", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_dup_lines", "n_lines"),
    ("n_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("top_word_count", "n_words"),
    ("n_stutters", "n_words"),
)
# Feature effects are piecewise linear with knots at these quantiles, since both extremes can indicate low quality.
_KNOT_QUANTILES = (0.05, 0.5, 0.95)
_PENALTY_PER_PAIR = 1e-4

Measures = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model. Its calibration maps strengths to scores from 0 to 1, preserving order."""

    bends: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def strengths(self, measures: Measures) -> np.ndarray:
        """Compute each text's strength from its measures."""
        return _add_hinge_features(_build_features(measures), self.bends) @ self.weights


def train_on_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct ``winner_id, loser_id`` pairs, sampled by hash.

    Pairs that reference a missing document are dropped. A score is the probability of being preferred to a median
    document.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna().distinct()
    pairs = pairs.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs)
    referenced_ids = pairs.selectExpr("explode(array(winner_id, loser_id)) AS doc_id")
    measures = _collect_measures(
        docs.select("doc_id", "text").join(
            F.broadcast(referenced_ids), "doc_id", "left_semi"
        )
    )
    pair_ids = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    pair_indices = np.searchsorted(
        measures["doc_id"], pair_ids[np.isin(pair_ids, measures["doc_id"]).all(axis=1)]
    )
    return _fit_ranker(measures, pair_indices[:, 0], pair_indices[:, 1])


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_pairs: int = MAX_PAIRS,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` random pairs from ``max_labels`` documents, preferring label 1 to label 0.

    A score is the probability of label 1. If either class is missing, all texts get the same score.
    """
    measures = _collect_measures(sample_labelled_docs(docs, labels, max_labels))
    positives, negatives = (
        np.flatnonzero(measures["label"] == label) for label in (1, 0)
    )
    n_pairs = min(max_pairs, 4 * len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    ranker = _fit_ranker(
        measures,
        *(
            rng.permutation(np.resize(indices, n_pairs))
            for indices in (positives, negatives)
        ),
    )
    return replace(
        ranker,
        calibration=Calibration.fit(ranker.strengths(measures), measures["label"]),
    )


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``strength`` and ``score``, which depend only on the text. Null text is scored as an empty string."""
    return annotate(
        docs, partial(_score_batch, ranker), "strength double, score double"
    )


def threshold_by_quantile(
    scored: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Add ``kept``, which is false for the bottom ``quantile`` of rows by strength. Ties at the threshold are kept.

    Defaults to the fraction of low-quality documents predicted by the scores. ``scored`` is evaluated multiple times.
    """
    n_rows, n_low_quality = scored.agg(F.count("*"), F.sum(1 - F.col("score"))).first()
    n_dropped = round((n_low_quality or 0) if quantile is None else quantile * n_rows)
    ranked = with_running_totals(
        scored.groupBy("strength").count(), ["strength"], "count", "position", "weaker"
    )
    (cutoff,) = (
        ranked.filter(f"weaker + count <= {n_dropped}").agg(F.max("strength")).first()
    )
    return scored.withColumn(
        "kept", F.lit(True) if cutoff is None else F.col("strength") > cutoff
    )


def _collect_measures(sample: DataFrame) -> Measures:
    """Collect the measures of a bounded sample to the driver, deduplicated and sorted by ``doc_id``."""
    measured = annotate(sample, measure, MEASURE_SCHEMA).drop("text")
    table = (
        measured.groupBy("doc_id")
        .agg(F.max(F.struct("*")).alias("row"))
        .select("row.*")
        .toArrow()
    )
    return {
        name: column.to_numpy()
        for name, column in zip(table.column_names, table.sort_by("doc_id").columns)
    }


def _fit_ranker(measures: Measures, winners: np.ndarray, losers: np.ndarray) -> Ranker:
    features = _build_features(measures)
    if not len(winners):
        knots = np.zeros((len(_KNOT_QUANTILES), features.shape[1]))
        return Ranker(knots, np.zeros(knots.size + features.shape[1]), Calibration())
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    inputs = _add_hinge_features(features, knots)
    scales = np.tile(features.std(axis=0) + 0.05, len(_KNOT_QUANTILES) + 1)
    differences = (inputs[winners] - inputs[losers]) / scales
    weights = (
        fit_logistic_regression(
            differences, np.ones(len(winners)), _PENALTY_PER_PAIR * len(winners)
        )
        / scales
    )
    return Ranker(
        knots, weights, Calibration(intercept=-float(np.median(inputs @ weights)))
    )


def _build_features(measures: Measures) -> np.ndarray:
    """Build ratio features, square-root transformed to spread out small values, and a bounded log-length feature."""
    sqrt_ratios = [
        np.sqrt(measures[numerator] / np.maximum(measures[denominator], 1))
        for numerator, denominator in _RATIO_FEATURES
    ]
    log_length = np.log1p(measures["n_words"])
    return np.column_stack([*sqrt_ratios, log_length / (log_length + 4)])


def _add_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


def _score_batch(ranker: Ranker, texts: list[bytes]) -> Columns:
    # Round off floating-point noise that depends on a text's position in its batch.
    strengths = ranker.strengths(measure(texts)).round(9)
    return {"strength": strengths, "score": ranker.calibration(strengths)}
