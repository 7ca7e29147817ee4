"""Tests for repeated loads into a persistent store as logs arrive, users move and rain data is revised."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    day,
    hex_id,
    binary_id,
    make_log_row,
    make_minimal_tables,
    write_sources,
)
from tests.support.work import work_done
from tests.test_statements import GENERATED_KEYS, STATEMENTS
from trovemart.plans import reports, warehouse
from trovemart.sources.store import Store
from trovemart.warehouse import tables

TICK = timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def early_dir(tmp_path_factory):
    """Write an earlier snapshot of the edge-case tables, with fewer logs, no moves and different rain amounts."""
    source_tables = generate_edge_case_tables()
    source_tables["treasure_log"] = [
        row for row in source_tables["treasure_log"] if row[-1] < datetime(2021, 6, 1)
    ]
    source_tables["rain_response"] = [
        (*row[:-1], row[-1] and [0.5] * len(row[-1]))
        for row in source_tables["rain_response"]
    ]
    return write_sources(
        tmp_path_factory.mktemp("early"), **{**source_tables, "user_move": []}
    )


def stored(spark, store, table, *columns) -> list[tuple]:
    return sorted(collect_rows(Store(spark, store.root).read(table).select(*columns)))


@pytest.mark.parametrize(
    ("job", "table", "key", "identity"),
    [
        (warehouse.found_fact_all_finds, tables.ALL_FINDS_FACT, "fact_key", ["log_id"]),
        (warehouse.found_fact_load, tables.FOUND_FACT, "fact_key", ["log_id"]),
        (
            warehouse.user_dim_load,
            tables.USER_DIM,
            "user_key",
            ["user_id", "experience_level"],
        ),
        (
            warehouse.weather_history_load,
            tables.WEATHER_HISTORY,
            "id",
            ["city_id", "log_time"],
        ),
    ],
    ids=["all finds", "facts", "users", "weather"],
)
def test_reload_matches_fresh_load_and_preserves_surrogate_keys(
    spark, early_dir, awkward_dir, store, job, table, key, identity
):
    def read_surrogate_keys() -> dict:
        return {
            tuple(natural_key): surrogate_key
            for surrogate_key, *natural_key in stored(
                spark, store, table, key, *identity
            )
        }

    job(spark, early_dir, store.root)
    keys_before = read_surrogate_keys()
    assert_matches_sql(
        job(spark, awkward_dir, store.root).drop(*GENERATED_KEYS),
        awkward_dir,
        STATEMENTS[job],
    )
    keys_after = read_surrogate_keys()
    previous_max_key = max(keys_before.values())
    assert keys_before.keys() & keys_after.keys()
    assert all(
        (
            surrogate_key == keys_before[natural_key]
            if natural_key in keys_before
            else surrogate_key > previous_max_key
        )
        for natural_key, surrogate_key in keys_after.items()
    )


@pytest.mark.parametrize("name", [(), ("Ann", "Lee")], ids=["everyone", "one name"])
def test_manual_move_propagates_to_dimension_and_facts(spark, tmp_path, store, name):
    def merge_user_dim() -> list[tuple]:
        warehouse.user_dim_merge(
            spark, source_dir, store.root, "2021-01-01", str(day(11.5)), *name
        )
        return stored(
            spark, store, tables.USER_DIM, "user_key", "city", "valid_from", "end_date"
        )

    source_tables = make_minimal_tables()
    source_dir = write_sources(tmp_path, **source_tables)
    warehouse.warehouse_build(spark, source_dir, store.root)
    warehouse.user_table_move_named(
        spark, source_dir, store.root, "Ann", "Lee", "B", "XA"
    )
    assert [city for _, city, _, _ in merge_user_dim()] == ["A", "A", "A", "B"]

    source_tables["treasure_log"] += [
        make_log_row(13, day(13)),
        make_log_row(14, day(3.5), received=day(13)),
    ]
    warehouse.found_fact_increment(
        spark, write_sources(tmp_path, **source_tables), store.root
    )
    expected_versions = [
        (1, "A", day(1), day(3.5)),
        (2, "A", day(3.5), day(10)),
        (3, "A", day(10), day(11.5)),
    ]
    expected_versions.append((4, "B", day(11.5), None))
    assert (
        stored(
            spark, store, tables.USER_DIM, "user_key", "city", "valid_from", "end_date"
        )
        == expected_versions
        == merge_user_dim()
    )
    user_key_by_log_id = {
        2: 1,
        3: 1,
        **dict.fromkeys(range(4, 10), 2),
        11: 3,
        12: 4,
        13: 4,
    }
    facts = stored(spark, store, tables.FOUND_FACT, "log_id", "user_key")
    assert facts == [
        (binary_id(log_id), user_key) for log_id, user_key in user_key_by_log_id.items()
    ]


def test_refresh_resolves_overlapping_replayed_versions(spark, tmp_path, store):
    source_dir = write_sources(tmp_path, **make_minimal_tables())
    warehouse.warehouse_build(spark, source_dir, store.root)
    for _ in range(2):
        assert (
            warehouse.user_dim_named_rerun(
                spark, source_dir, store.root, "Ann", "Lee", "B"
            ).count()
            == 6
        )
    assert_rows(
        warehouse.user_dim_audit(spark, source_dir, store.root),
        [(hex_id(1), 6, 1, 2, 12, 3, 8)],
    )
    warehouse.found_fact_increment(spark, source_dir, store.root)
    assert_rows(
        warehouse.user_dim_audit(spark, source_dir, store.root),
        [(hex_id(1), 4, 0, 0, 12, 3, 0)],
    )
    assert [
        city for _, city in stored(spark, store, tables.USER_DIM, "valid_from", "city")
    ] == ["A", "A", "A", "B"]


def test_late_arriving_first_find_restores_address_missing_from_dimension(
    spark, tmp_path, store, monkeypatch
):
    def refresh(as_of: datetime) -> list[tuple]:
        result_df = warehouse.warehouse_refresh(
            spark, write_sources(tmp_path, **source_tables), store.root, str(as_of), ""
        )
        return sorted(
            collect_rows(result_df.select("valid_from", "end_date", "city", "facts"))
        )

    source_tables = make_minimal_tables(
        treasure_log=[make_log_row(1, day(20), received=day(1))],
        user_move=[(1, binary_id(1), binary_id(2), day(3))],
    )
    assert refresh(day(2)) == [(day(20), None, "A", 0)]
    assert refresh(day(4)) == [(day(20), None, "B", 0)]

    source_tables["treasure_log"].append(make_log_row(2, day(1), received=day(5)))
    original_publish = Store._publish
    folders_before = [
        Store(spark, store.root).folders(table) for table in tables.STAR_TABLES
    ]

    def fail_on_fact_publish(self, entries, notes):
        if tables.FOUND_FACT.name in entries:
            raise InterruptedError
        original_publish(self, entries, notes)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "_publish", fail_on_fact_publish)
        refresh(day(6))
    assert [
        Store(spark, store.root).folders(table) for table in tables.STAR_TABLES
    ] == folders_before
    for _ in range(2):
        assert refresh(day(6)) == [
            (day(1), day(4) - TICK, "A", 0),
            (day(4), None, "B", 1),
        ]
        assert stored(spark, store, tables.USER_DIM, "user_key") == [(1,), (2,)]


def test_weather_backfill_is_idempotent_and_preserved_by_refresh(
    spark, tmp_path, store
):
    noon = int(day(2).replace(tzinfo=UTC).timestamp())
    ids = range(1, 12)
    visits = [
        make_log_row(100 * n + i, day(5), hunter=9, treasure=n, kind=0)
        for n in ids[1:]
        for i in range(13)
    ]
    source_tables = make_minimal_tables(
        city=[(binary_id(n), f"C{n}", float(n), 1.0, None, "XA") for n in ids],
        treasure=[(binary_id(n), 1, 2, binary_id(n), None) for n in ids],
        rain_response=[(1, 1.0, 1.0, noon, noon + 3_600, 3_600, [0.5])],
    )
    source_dir = write_sources(
        tmp_path,
        **{**source_tables, "treasure_log": source_tables["treasure_log"] + visits},
    )
    warehouse.warehouse_build(spark, source_dir, store.root)
    keys_before = stored(spark, store, tables.FOUND_FACT, "log_id", "fact_key")
    for _ in range(2):
        changed_df = warehouse.weather_backfill_load(
            spark, source_dir, store.root
        ).filter("changed")
        assert_rows(changed_df, [(hex_id(2), 0.5, 0, True)])
    assert warehouse.found_fact_increment(spark, source_dir, store.root).isEmpty()
    assert stored(spark, store, tables.FOUND_FACT, "log_id", "fact_key") == keys_before
    assert stored(spark, store, tables.WEATHER_HISTORY, "id", "city_id") == [
        (1, binary_id(1))
    ]


def test_log_table_scan_count_is_bounded(spark, as_if_large, tmp_path, store):
    num_logs = 400_000
    misses = [make_log_row(100, day(1), kind=0)] * (num_logs - 12)
    source_dir = write_sources(
        tmp_path,
        **make_minimal_tables(
            treasure_log=make_minimal_tables()["treasure_log"] + misses
        ),
    )
    for job, store_root, max_scans in (
        (reports.finds_by_weekday, None, 3),
        (warehouse.warehouse_build, store.root, 5),
        (warehouse.found_fact_increment, store.root, 3),
        (warehouse.found_fact_increment, store.root, 2),
    ):
        with work_done(spark) as metrics:
            job(spark, source_dir, store_root).collect()
        assert metrics.rows_read // num_logs <= max_scans, job.__name__
