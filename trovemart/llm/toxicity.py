"""Detect toxic passages using maximal scoring segment search.

1. Score each word by its log-odds of appearing in a toxic versus a clean document, under a Dirichlet prior (Monroe,
   Colaresi and Quinn, 2008). Most words are uninformative, so the log-odds are weighted by the probability that the
   word is informative. A per-word penalty makes neutral text score negatively, so passages end with the toxic words.
2. Find all maximal scoring segments in one linear scan (Ruzzo and Tompa, 1999). This keeps a short toxic passage
   from being diluted by a long document.
3. The best segment in ``n`` clean words reaches ``s`` with probability ``1 - exp(-K n exp(-lambda s))`` (Karlin and
   Altschul, 1990). Fitting this extreme value distribution to clean documents gives each segment a p-value adjusted
   for document length. A document's evidence is the total surprisal (negative log p-value) of its passages.

The distribution and the probability calibration are both fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import (
    Columns,
    annotate,
    expand,
    short_lived_shuffles,
    text_bytes,
)
from trovemart.llm.learning import (
    MAX_LABELS,
    Calibration,
    sample_labelled_docs,
    sigmoid,
)
from trovemart.llm.near_duplicates import SHINGLE_WORDS, compute_shingle_sets
from trovemart.llm.words import (
    Words,
    sizes_to_offsets,
    combine_hashes,
    find_matching_indices,
)
from trovemart.sources.scratch import materialize, release

# Pseudo-count of documents per term, split between the classes in proportion to their sizes.
PRIOR_DOCUMENTS = 1.0
# Prior odds that a term is informative, and the symmetric Dirichlet concentration for such a term's class split.
TELLING_ODDS, TELLING_WEIGHT = 0.005, 0.3
PENALTY_PER_WORD = 0.2
SIGNIFICANCE_LEVEL = 0.01
N_FOLDS = 5

_N_BANDS = 8
_ALL_WORDS = 0
# Scores use integer thousandths so that sums are exact. The tail fit uses one peak per _WORDS_PER_PEAK words.
_STEPS, _WORDS_PER_PEAK = 1_000, 2_000
_PASSAGE_TYPE = "struct<start_word: long, end_word: long, score: double, p_value: double, text: string>"


class Segment(NamedTuple):
    """A word range from ``start`` (inclusive) to ``end`` (exclusive) and its total score."""

    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes from the labelled texts and their log-odds in thousandths. Unseen words have log-odds 0."""

    terms: np.ndarray
    log_odds: np.ndarray

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text, with positions indexing into ``words``."""
        scores = np.full(len(words), -round(PENALTY_PER_WORD * _STEPS))
        word_indices, term_indices = find_matching_indices(self.terms, words.hashes)
        scores[word_indices] += self.log_odds[term_indices]
        return [
            [
                Segment(offset + start, offset + end, score / _STEPS)
                for start, end, score in maximal_segments(doc_scores)
            ]
            for offset, doc_scores in zip(
                words.bounds.tolist()[:-1], np.split(scores, words.bounds[1:-1])
            )
        ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Tail model for clean text: ``rate`` segments per word exceed ``threshold``, with exponential ``decay`` above."""

    threshold: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: Sequence[float], n_words: int) -> ExtremeValueLaw:
        """Fit to the highest scores. Smoothing gives one peak above 2 per 1,000 words when there is no data."""
        peaks = np.sort(scores)[len(scores) // 2 :][
            -(n_words // _WORDS_PER_PEAK + 10) :
        ]
        threshold = float(peaks[0]) if len(peaks) else 2.0
        return cls(
            threshold,
            (len(peaks) + 1) / (n_words + 1000),
            (len(peaks) + 1) / ((peaks - threshold).sum() + 1),
        )

    def surprises(self, scores: Sequence[float], n_words: int) -> np.ndarray:
        """Return the negative log probability that a clean text of ``n_words`` has a segment reaching each score."""
        log_expected = np.log(self.rate * max(n_words, 1)) - self.decay * (
            np.asarray(scores, float) - self.threshold
        )
        # In the far tail the probability equals the expected count, so use its logarithm to avoid underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring. Model size is bounded by the vocabulary of the labelled sample."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Train a model on at most ``max_labels`` rows of ``doc_id, label``, where 1 means toxic.

    Exact and near duplicates are removed, since otherwise every word of a heavily duplicated toxic text would look
    toxic. If either class is missing, no word is informative and all texts get the same score.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        sample = _deduplicate_sample(sample_labelled_docs(docs, labels, max_labels))
        *fold_lexicons, lexicon = _build_fold_lexicons(sample)
    lexicons = spark.sparkContext.broadcast(fold_lexicons)
    scored = annotate(
        sample,
        partial(_score_out_of_fold, lexicons),
        "n_words long, scores array<double>",
        F.col("fold"),
    )
    rows = (
        scored.drop("text")
        .toArrow()
        .sort_by([("rank", "ascending"), ("label", "ascending")])
        .to_pylist()
    )
    release(sample)

    clean_rows = [row for row in rows if row["label"] == 0]
    tail_model = ExtremeValueLaw.fit(
        [score for row in clean_rows for score in row["scores"]],
        sum(row["n_words"] for row in clean_rows),
    )
    evidence = np.array(
        [
            _compute_evidence(tail_model.surprises(row["scores"], row["n_words"]))
            for row in rows
        ]
    )
    calibration = Calibration.fit(evidence, np.array([row["label"] for row in rows]))
    return ToxicityModel(lexicon, tail_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability ``score``, its uncalibrated ``evidence`` and all significant ``passages``.

    Each passage has its lowercased ``text`` and word range, where a word is a run of letters and digits. Null or
    empty texts have no passages and zero evidence, so they get the lowest score. No shuffle is required.
    """
    score_fn = partial(_score_batch, docs.sparkSession.sparkContext.broadcast(model))
    return annotate(
        docs,
        score_fn,
        f"score double, evidence double, passages array<{_PASSAGE_TYPE}>",
    )


def shrunk_log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute shrunk log-odds from per-term (clean, toxic) document ``counts`` and their ``totals`` over all terms."""

    def log_rising_factorial(base: float, n: np.ndarray) -> np.ndarray:
        return np.cumsum(np.log(np.r_[1, base + np.arange(n.max(initial=0))]))[n]

    class_priors = (totals + 1) / (totals + 1).sum()
    log_likelihood = log_rising_factorial(TELLING_WEIGHT, counts).sum(
        axis=1
    ) - log_rising_factorial(2 * TELLING_WEIGHT, counts.sum(axis=1))
    p_informative = (
        sigmoid(np.log(TELLING_ODDS) + log_likelihood - counts @ np.log(class_priors))
        * totals.all()
    )
    return (
        p_informative * np.diff(np.log(counts / class_priors + PRIOR_DOCUMENTS)).ravel()
    )


def maximal_segments(scores: Sequence[int] | np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo-Tompa).

    Each candidate stores the prefix sums at its start and end, and the index of the nearest earlier candidate with a
    lower starting sum. A new candidate merges with all candidates back to that one if its ending sum is also higher.
    """
    candidates: list[tuple[int, int, int, int, int]] = []
    prefix_sums = sizes_to_offsets(scores)
    positions = np.flatnonzero(np.diff(prefix_sums) > 0)
    for position, low, high in zip(
        positions.tolist(),
        prefix_sums[positions].tolist(),
        prefix_sums[positions + 1].tolist(),
    ):
        start, prev_idx = position, len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, position + 1, low, high, prev_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Return ``rank, label, text, fold`` for texts with the lowest rank per label in all of their LSH buckets."""
    ranked = sample.select(F.xxhash64(text_bytes()).alias("rank"), "label", "text")
    banded = materialize(annotate(ranked, _minhash_bands, "bands array<long>"))
    min_ranks = (
        banded.select("*", F.explode("bands"))
        .groupBy("col", "label")
        .agg(F.min("rank").alias("rank"))
    )
    representatives = (
        min_ranks.groupBy("rank", "label").count().filter(F.col("count") == _N_BANDS)
    )
    deduplicated = (
        banded.join(F.broadcast(representatives), ["rank", "label"], "left_semi")
        .drop("bands")
        .distinct()
    )
    result = materialize(
        deduplicated.withColumn("fold", F.pmod("rank", F.lit(N_FOLDS)))
    )
    release(banded)
    return result


def _minhash_bands(texts: list[bytes]) -> Columns:
    """Compute LSH bands of two MinHash values each.

    Near duplicates almost always share a band, while texts with only a line in common rarely do.
    """
    seeds = np.arange(2 * _N_BANDS)[:, None]
    signatures = [
        combine_hashes(seeds, shingles).min(axis=1, initial=2**64 - 1)
        for shingles in compute_shingle_sets(texts, SHINGLE_WORDS)
    ]
    bands = combine_hashes(
        combine_hashes(*np.split(np.array(signatures), 2, axis=1)), np.arange(_N_BANDS)
    )
    return {"bands": bands.view(np.int64).tolist()}


def _build_fold_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    cells = sample.selectExpr("text", "2 * fold + label AS cell")
    cell_sums = F.array(
        *(F.expr(f"sum(if(cell = {cell}, docs, 0))") for cell in range(2 * N_FOLDS))
    ).alias("docs")
    term_counts = materialize(
        expand(cells, _term_counts, "term long, cell int, docs long")
        .groupBy("term")
        .agg(cell_sums)
    )
    is_total = F.col("term") == _ALL_WORDS
    totals = _out_of_fold_counts(
        np.array([row.docs for row in term_counts.filter(is_total).collect()])
    ).sum(axis=0)

    def score_terms(doc_counts: pa.Array) -> pa.Array:
        counts = _out_of_fold_counts(doc_counts.flatten().to_numpy())
        scores = np.column_stack(
            [
                shrunk_log_odds(counts[:, fold], fold_totals)
                for fold, fold_totals in enumerate(totals)
            ]
        )
        scaled_scores = np.rint(scores * _STEPS).astype(np.int32)
        return pa.FixedSizeListArray.from_arrays(
            scaled_scores.ravel(), N_FOLDS + 1
        ).cast(pa.list_(pa.int32()))

    scored = (
        term_counts.filter(~is_total)
        .select("term", F.arrow_udf(score_terms, "array<int>")("docs").alias("steps"))
        .toArrow()
    )
    release(term_counts)
    terms, scaled_scores = (
        scored["term"].to_numpy().view(np.uint64),
        scored["steps"].combine_chunks().flatten().to_numpy(),
    )
    order = np.argsort(terms)
    terms = terms[order]
    return [
        Lexicon(terms, log_odds)
        for log_odds in scaled_scores.reshape(-1, N_FOLDS + 1)[order].T
    ]


def _out_of_fold_counts(counts: np.ndarray) -> np.ndarray:
    """Sum the counts per term and label with each fold held out in turn, and finally over all folds."""
    folds = np.pad(counts.reshape(-1, N_FOLDS, 2), [(0, 0), (0, 1), (0, 0)])
    return folds.sum(axis=1, keepdims=True) - folds


def _term_counts(texts: list[bytes], rows: pa.RecordBatch) -> Columns:
    words = Words.folded(texts)
    _, unique_indices = np.unique(
        combine_hashes(words.hashes, words.owners), return_index=True
    )
    # Each distinct word in a text increments both its own document frequency and the overall total.
    terms = np.concatenate(
        [
            words.hashes[unique_indices].view(np.int64),
            np.full(len(unique_indices), _ALL_WORDS),
        ]
    )
    occurrences = pa.table(
        {
            "term": terms,
            "cell": np.tile(rows["cell"].to_numpy()[words.owners[unique_indices]], 2),
        }
    )
    counts = occurrences.group_by(["term", "cell"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return dict(
        zip(
            ("term", "cell", "docs"),
            (counts[name].to_numpy() for name in ("term", "cell", "count_all")),
        )
    )


def _score_out_of_fold(
    lexicons: Broadcast, texts: list[bytes], folds: pa.Array
) -> Columns:
    """Score the segments of each text using the lexicon trained without its fold."""
    n_words = np.zeros(len(texts), np.int64)
    scores = [[] for _ in texts]
    for fold, lexicon in enumerate(lexicons.value):
        doc_indices = np.flatnonzero(folds.to_numpy() == fold)
        words = Words.folded([texts[doc_idx] for doc_idx in doc_indices])
        n_words[doc_indices] = words.counts
        for doc_idx, segments in zip(doc_indices, lexicon.segments(words)):
            scores[doc_idx] = [segment.score for segment in segments]
    return {"n_words": n_words, "scores": scores}


def _compute_evidence(surprisals: np.ndarray) -> float:
    """Return the total surprisal of the significant segments, or the maximum surprisal if none is significant."""
    return max(
        surprisals[surprisals >= -np.log(SIGNIFICANCE_LEVEL)].sum(),
        surprisals.max(initial=0),
    )


def _score_batch(shared: Broadcast, texts: list[bytes]) -> Columns:
    model, words = shared.value, Words.folded(texts)
    evidence = np.zeros(len(texts))
    passages = [[] for _ in texts]
    for doc_idx, segments in enumerate(model.lexicon.segments(words)):
        if not segments:
            continue
        surprisals = model.law.surprises(
            [segment.score for segment in segments], words.counts[doc_idx]
        )
        evidence[doc_idx], offset = _compute_evidence(surprisals), words.bounds[doc_idx]
        passages[doc_idx] = [
            (
                start - offset,
                end - offset,
                score,
                p_value,
                words.passage(start, end).decode(),
            )
            for (start, end, score), p_value in zip(segments, np.exp(-surprisals))
            if p_value <= SIGNIFICANCE_LEVEL
        ]
    return {
        "score": model.calibration(evidence),
        "evidence": evidence,
        "passages": passages,
    }
