"""Tests for model quality, absence of leakage from held-out data, and reproducibility."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.tables import (
    day,
    hex_id,
    binary_id,
    make_log_row,
    read_rows,
    make_minimal_tables,
    write_sources,
)
from trovemart.models.scores import MODEL_SCORES
from trovemart.plans import models, models_sql
from trovemart.sources.store import Store


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def read_model_scores(store) -> tuple[float, float]:
    return tuple(
        Store(store.spark, store.root)
        .read(MODEL_SCORES)
        .select("model", "baseline")
        .first()
    )


def write_flipped_outcomes(output_dir, since: datetime) -> str:
    """Write the edge-case tables with finds and misses swapped from ``since`` onward."""
    source_tables = generate_edge_case_tables()
    source_tables["treasure_log"] = [
        (
            (*log[:3], 0 if log[3] == 2 else 2, *log[4:])
            if None not in (log[3], log[5]) and log[5] >= since
            else log
        )
        for log in source_tables["treasure_log"]
    ]
    return write_sources(output_dir, **source_tables)


@pytest.mark.parametrize(
    "job",
    [
        models.search_time_regression,
        models.find_probability_model,
        models.treasure_recommender,
        models.hunter_segments,
        models.city_finds_forecast,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_regression_matches_least_squares_fit(spark, source_dir):
    design_matrix = (
        run_sql(source_dir, models_sql.SEARCH_TIME_TERMS).to_pandas().astype(float)
    )
    target = design_matrix.pop("log_search_time")
    fit_by_term = {
        term: rest
        for term, *rest in collect_rows(
            models.search_time_regression(spark, source_dir)
        )
    }
    coefficients, counts = zip(*(fit_by_term[term] for term in design_matrix.columns))
    expected_coefficients, *_ = np.linalg.lstsq(design_matrix, target)
    assert len(fit_by_term) == len(expected_coefficients) and set(counts) == {
        len(design_matrix)
    }
    assert np.allclose(
        design_matrix @ np.array(coefficients),
        design_matrix @ expected_coefficients,
        atol=1e-7,
    )


def test_find_probability_model_beats_per_difficulty_baseline(
    spark, large_sample_dir, store
):
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(
            models.find_probability_model(spark, large_sample_dir, store.root)
        )
    }
    baseline = {
        row[0]: row[1:]
        for row in collect_rows(
            run_sql(large_sample_dir, models_sql.BASELINE_PROBABILITIES)
        )
    }
    assert {log_id: found for log_id, (found, _) in predictions.items()} == {
        log_id: found for log_id, (found, _) in baseline.items()
    }
    log_losses = [
        np.mean([-math.log(p if found else 1 - p) for found, p in rows.values()])
        for rows in (predictions, baseline)
    ]
    assert log_losses[0] < log_losses[1]
    assert read_model_scores(store) == pytest.approx(log_losses)


def test_held_out_outcomes_do_not_leak_into_probabilities(spark, awkward_dir, tmp_path):
    predictions = collect_rows(
        models.find_probability_model(spark, awkward_dir).drop("found")
    )
    assert (
        len(predictions)
        == run_sql(awkward_dir, models_sql.BASELINE_PROBABILITIES).num_rows
    )
    assert all(0 < probability < 1 for _, probability in predictions)
    flipped_df = models.find_probability_model(
        spark, write_flipped_outcomes(tmp_path, datetime(2021, 7, 1))
    )
    assert sorted(collect_rows(flipped_df.drop("found"))) == sorted(predictions)


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, source_dir, store
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for _, export_date, line in read_rows(source_dir, "graph_csv"):
        if len(fields := next(csv.reader([line]))) == 6:
            (train_items if export_date < date(2021, 12, 1) else test_items)[
                fields[0]
            ].add(fields[3])
    hunter_counts = Counter(
        treasure for items in train_items.values() for treasure in items
    )
    popularity_ranking = sorted(
        hunter_counts, key=lambda treasure: (-hunter_counts[treasure], treasure)
    )
    recommendations_by_hunter = defaultdict(list)
    for hunter, *recommendation in sorted(
        collect_rows(models.treasure_recommender(spark, source_dir, store.root))
    ):
        recommendations_by_hunter[hunter].append(recommendation)

    assert recommendations_by_hunter.keys() == {
        hunter
        for hunter, items in train_items.items()
        if 3 <= len(items) < len(popularity_ranking)
    }
    hits = baseline_hits = 0
    for hunter, recommendations in recommendations_by_hunter.items():
        positions, treasures, scores = map(list, zip(*recommendations))
        baseline = list(
            islice(
                (
                    treasure
                    for treasure in popularity_ranking
                    if treasure not in train_items[hunter]
                ),
                10,
            )
        )
        assert positions == list(range(1, len(baseline) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(
            {treasure for treasure in treasures if treasure in hunter_counts}
            - train_items[hunter]
        ) == len(treasures)
        hits += len(test_items[hunter].intersection(treasures))
        baseline_hits += len(test_items[hunter].intersection(baseline))
    assert read_model_scores(store) == (hits, baseline_hits)
    assert hits > baseline_hits or len(recommendations_by_hunter) < 100


def test_segments_are_compact_and_reproducible(spark, large_sample_dir):
    segments_df = models.hunter_segments(spark, large_sample_dir)
    assert_matches_sql(
        segments_df.drop("segment"), large_sample_dir, models_sql.HUNTER_BEHAVIOUR
    )
    rows = np.array(
        [(math.log(visits), *rest) for _, visits, *rest in collect_rows(segments_df)]
    )
    features = (rows[:, :4] - rows[:, :4].mean(0)) / rows[:, :4].std(0)
    segments = rows[:, 4].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()
    assert_rows(
        models.hunter_segments(spark, large_sample_dir), collect_rows(segments_df)
    )


def test_segmentation_handles_small_edge_case_dataset(spark, awkward_dir):
    segments_df = models.hunter_segments(spark, awkward_dir).filter(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(
        segments_df.drop("segment"), awkward_dir, models_sql.HUNTER_BEHAVIOUR
    )


def test_forecast_beats_previous_month_mean_baseline(spark, large_sample_dir, store):
    forecasts = sorted(
        collect_rows(models.city_finds_forecast(spark, large_sample_dir, store.root))
    )
    baseline = sorted(
        collect_rows(run_sql(large_sample_dir, models_sql.BASELINE_FORECASTS))
    )
    assert [row[:3] for row in forecasts] == [row[:3] for row in baseline]
    squared_errors = [
        sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
        for rows in (forecasts, baseline)
    ]
    assert squared_errors[0] < squared_errors[1]
    assert read_model_scores(store) == pytest.approx(squared_errors)


def test_held_out_logs_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    forecasts = collect_rows(
        models.city_finds_forecast(spark, awkward_dir).drop("actual")
    )
    assert forecasts and all(0 <= forecast < math.inf for _, _, forecast in forecasts)
    flipped_df = models.city_finds_forecast(
        spark, write_flipped_outcomes(tmp_path, datetime(2021, 12, 1))
    )
    assert sorted(collect_rows(flipped_df.drop("actual"))) == sorted(forecasts)


def test_forecast_uses_full_find_history(spark, tmp_path):
    def get_forecast_totals(num_old_finds: int) -> dict:
        old_logs = [
            make_log_row(1_000 + i, day(-2_000 - i), treasure=2)
            for i in range(num_old_finds)
        ]
        source_tables = make_minimal_tables(
            treasure_log=[make_log_row(i, day(270 + i)) for i in range(60)] + old_logs
        )
        source_tables["treasure"].append((binary_id(2), 1, 1, binary_id(2), None))
        result_df = models.city_finds_forecast(
            spark, write_sources(tmp_path / str(num_old_finds), **source_tables)
        )
        return dict(collect_rows(result_df.groupBy("city_id").sum("forecast")))

    assert 0 < get_forecast_totals(50)[hex_id(2)] < get_forecast_totals(100)[hex_id(2)]
