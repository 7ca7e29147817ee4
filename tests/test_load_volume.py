"""Tests for the shuffle volume of loads when no table is small enough to broadcast."""

from __future__ import annotations

from datetime import UTC, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import (
    day,
    hex_id,
    binary_id,
    make_log_row,
    make_minimal_tables,
    write_sources,
)
from tests.support.work import work_done
from trovemart.functions.text import hex_encode_ids
from trovemart.geography import duplicates
from trovemart.operators import constraints, screens
from trovemart.operators.frames import create_small_df
from trovemart.plans import warehouse, warehouse_sql
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.warehouse import tables

NUM_FINDS = 6_000


def make_high_volume_tables() -> dict[str, list[tuple]]:
    """Build source tables with a find every few minutes from day 1 to day 11, assigned round-robin to five hunters."""
    logs = [
        make_log_row(log_id, day(1 + 10 * log_id / NUM_FINDS), hunter=log_id % 5)
        for log_id in range(NUM_FINDS)
    ]
    return make_minimal_tables(
        user_table=[
            (binary_id(user_id), None, None, binary_id(1)) for user_id in range(5)
        ],
        treasure_log=logs,
    )


def assert_matches_full_build(store: Store, source_dir: str) -> None:
    facts_df = hex_encode_ids(
        store.read(tables.FOUND_FACT).drop("fact_key", "user_key")
    )
    assert_matches_sql(facts_df, source_dir, warehouse_sql.FOUND_FACTS)
    assert_matches_sql(
        hex_encode_ids(store.read(tables.FOUND_FACT_REJECTS)),
        source_dir,
        warehouse_sql.REJECTED_FINDS,
    )


@pytest.mark.parametrize("words", [4, screens.SCREEN_WORDS])
def test_prefilter_has_no_false_negatives_even_when_undersized(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(screens, "SCREEN_WORDS", words)
    df = spark.range(2_000)
    keys_df = spark.range(0, 2_000, 20).selectExpr("int(id) AS id")
    results = (
        screens.prefilter_by_keys(df, keys_df, "id", how).collect()
        for how in ("left_semi", "left_anti")
    )
    candidate_ids, excluded_ids = ([row.id for row in rows] for rows in results)
    assert set(range(0, 2_000, 20)) <= set(candidate_ids) and len(candidate_ids) < 1_000
    assert sorted(candidate_ids + excluded_ids) == list(range(2_000))


@pytest.mark.parametrize("copies", [0, 2])
def test_unique_constraint_with_step_detects_all_duplicates(spark, as_if_large, copies):
    timestamps = [day(-20_000) + timedelta(minutes=30 * i) for i in range(300)]
    df = create_small_df(
        spark,
        [(1, timestamp) for timestamp in timestamps + timestamps[127:128] * copies],
        "place int, time timestamp_ntz",
    )
    violations_df = constraints.unique("place", "time", step=3_600).offenders(df, None)
    assert_rows(violations_df, [(1, timestamps[127], copies)] if copies else [])


def test_backfill_shuffles_days_instead_of_individual_readings(
    spark, tmp_path, store, configure
):
    warehouse.warehouse_build(
        spark, write_sources(tmp_path / "dry", **make_minimal_tables()), store.root
    )
    start = int(day(0.5).replace(tzinfo=UTC).timestamp())
    hours = 48_000
    series = (
        start,
        start + 3_600 * hours,
        3_600,
        [hour % 24 / 4 for hour in range(hours)],
    )
    revision = 3, 1.0, 1.0, start + 86_400, start + 2 * 86_400, 3_600, [0.0] * 24
    source_tables = make_minimal_tables(
        rain_response=[(1, 1.0, 1.0, *series), (2, 2.0, 2.0, *series), revision]
    )
    expected_rain_rows = [
        (hex_id(log_id), Decimal(3), 0, True) for log_id in (3, 5, 6, 7, 8, 9, 10, 12)
    ]

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with work_done(spark) as metrics:
        result_df = warehouse.weather_backfill_load(
            spark, write_sources(tmp_path / "wet", **source_tables), store.root
        )
        assert_rows(result_df, [(hex_id(2), Decimal(0), 1, True), *expected_rain_rows])
    assert metrics.rows_shuffled < 2 * hours
    history_df = Store(spark, store.root).read(tables.WEATHER_HISTORY)
    assert_rows(
        history_df.groupBy("city_id").count(),
        [(binary_id(1), hours), (binary_id(2), hours)],
    )
    assert_rows(
        history_df.selectExpr("count(DISTINCT id)", "min(id)", "max(id)"),
        [(2 * hours, 1, 2 * hours)],
    )


def test_neighbour_search_skips_cities_with_unique_names(spark, as_if_large):
    num_cities = 5_000
    name_exprs = "if(id < 2, 'Twin', string(id)) AS city_name", "'XA' AS country_code"
    cities_df = spark.range(num_cities).selectExpr(
        "id AS city_id", *name_exprs, "id / 13 % 80 AS latitude", "0d AS longitude"
    )
    with work_done(spark) as metrics:
        groups_df = duplicates.find_duplicate_groups(cities_df)
        assert_rows(
            groups_df,
            [
                (0, 0, 2),
                (1, 0, 2),
                *((city_id, city_id, 1) for city_id in range(2, num_cities)),
            ],
        )
    assert metrics.rows_shuffled < 5 * num_cities


def test_nearby_cell_search_avoids_hash_join(spark, capsys):
    columns = (
        "'XA' AS country_code",
        "'a' AS name",
        "id AS x",
        "id AS y",
        "id AS z",
        "id AS cell",
    )
    pairs_df = duplicates._find_nearby_cell_pairs(
        materialize(spark.range(100).selectExpr(*columns))
    )
    assert len(pairs_df.collect()) == 99 + 98
    pairs_df.explain()
    assert "HashJoin" not in capsys.readouterr().out
