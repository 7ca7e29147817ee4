"""Approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import collect_rows, run_sql
from tests.support.tables import day, binary_id, make_log_row, write_sources
from trovemart.plans import reports, reports_sql
from trovemart.reports.sketches import QUANTILES


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write source tables for three countries, two of which have more distinct hunters than a sketch can retain."""
    hunters = {0: range(60_000), 1: range(40_000, 90_000), 2: range(90_000, 90_003)}
    visits = [(hunter, country) for country in hunters for hunter in hunters[country]]
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        country=[(f"X{n}", None, None) for n in hunters],
        city=[(binary_id(n), None, None, None, None, f"X{n}") for n in hunters],
        treasure=[(binary_id(n), 0, 0, binary_id(n), None) for n in hunters],
        treasure_log=[
            make_log_row(log_id, day(log_id % 70), *visit)
            for log_id, visit in enumerate(visits)
        ],
    )


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"]
)
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (reports.approx_distinct_hunters, reports_sql.EXACT_DISTINCT_HUNTERS),
        (reports.approx_country_overlap, reports_sql.EXACT_COUNTRY_OVERLAP),
    ],
    ids=["distinct hunters", "country overlap"],
)
def test_approx_counts_are_within_tolerance(request, spark, tables, job, statement):
    source_dir = request.getfixturevalue(tables)
    estimated, exact = (
        sorted(collect_rows(result))
        for result in (job(spark, source_dir), run_sql(source_dir, statement))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    times_by_group = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(source_dir, reports_sql.SORTED_SEARCH_TIMES))
    }
    estimates = collect_rows(reports.approx_search_time_quantiles(spark, source_dir))
    assert sorted(row[:2] for row in estimates) == sorted(times_by_group)
    for level, difficulty, find_count, *values in estimates:
        search_times = times_by_group[level, difficulty]
        assert find_count == len(search_times) and values == sorted(values)
        for quantile, value in zip(QUANTILES.values(), values):
            min_rank = bisect_left(search_times, value) + 1
            max_rank = bisect_right(search_times, value)
            tolerance = 0.005 * find_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * find_count
                <= max_rank + tolerance
            )
