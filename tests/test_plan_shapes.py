"""Tests for the physical plans of jobs when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from tests.support.compare import assert_matches_sql
from tests.test_statements import STATEMENTS
from trovemart.plans import documents, reports, warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_log_shuffles(plan: str) -> int:
    """Count the Exchange nodes that shuffle individual log rows, identified by an ID or session_start input column."""
    return len(
        re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(?:[^\]]*, )?(?:log_id|id|session_start)#",
            plan,
        )
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reports.search_time_by_experience, 2),
        (reports.find_rate_home_vs_away, 2),
        (reports.dedicator_summary, 1),
        (reports.possibly_missing_treasures, 1),
        (warehouse.top_city_rain_requests, 1),
        (reports.approx_busiest_cities, 0),
        (reports.hunter_cohort_retention, 0),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_logs_are_shuffled_once_per_large_join_and_not_for_deduplication(
    spark, as_if_large, sample_dir, plan_of, job, shuffles
):
    result_df = job(spark, sample_dir)
    plan = plan_of(result_df)
    assert count_log_shuffles(plan) == shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    assert_matches_sql(result_df, sample_dir, STATEMENTS[job])


def test_report_pushes_down_log_type_filter_and_prunes_columns(
    spark, as_if_large, sample_dir, plan_of
):
    plan = plan_of(reports.finds_by_weekday(spark, sample_dir))
    assert "EqualTo(log_type,2)" in plan and "received_at" not in plan


def test_bounding_box_filter_is_pushed_down_to_file_scan(spark, sample_dir, plan_of):
    plan = plan_of(documents.stage_documents_in_box(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(lon,9.95)" in plan and "LessThanOrEqual(lat,47.35)" in plan
    )
    assert "Exchange" not in plan
