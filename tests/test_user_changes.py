"""Slowly changing dimension tests for a user who finds twelve treasures, moves from A to B, and moves back."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    day,
    hex_id,
    binary_id,
    make_minimal_tables,
    write_sources,
)
from trovemart.operators.constraints import ConstraintViolation
from trovemart.plans import warehouse
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.history import build_user_history
from trovemart.warehouse.moves import with_latest_addresses
from trovemart.warehouse.tables import MOVE_REJECTS, USER_DIM, USER_HISTORY
from trovemart.warehouse.user_changes import (
    merge_user_dimension,
    overwrite_addresses,
    replay_user_dimension,
)
from trovemart.warehouse.users import load_user_dimension

TICK = timedelta(milliseconds=1)
FIRST_LOAD = [
    (1, "A", "Amateur", day(1), day(4) - TICK),
    (2, "A", "Professional", day(4), day(11) - TICK),
    (3, "A", "Pirate", day(11), None),
]


@pytest.fixture
def sources(spark, tmp_path):
    return Sources.parquet(
        spark,
        write_sources(
            tmp_path,
            **make_minimal_tables(user_move=[(1, binary_id(1), binary_id(2), day(4))]),
        ),
    )


@pytest.fixture
def loaded(sources, store):
    load_user_dimension(sources, store)
    assert versions(store) == FIRST_LOAD
    return store


def versions(store) -> list[tuple]:
    user_dim_df = store.read(USER_DIM)
    return sorted(
        collect_rows(
            user_dim_df.select(
                "user_key", "city", "experience_level", "valid_from", "end_date"
            )
        )
    )


def test_merge_adds_one_version_per_move(sources, loaded):
    moved_at = datetime(2022, 4, 1)
    moved_back_at = datetime(2022, 7, 1)
    city_a_versions = [
        (1, "A", "Amateur", day(1), day(4)),
        (2, "A", "Professional", day(4), day(11)),
    ]
    city_a_versions.append((3, "A", "Pirate", day(11), moved_at))
    for _ in range(2):
        merge_user_dimension(with_latest_addresses(sources), loaded, str(moved_at))
        assert versions(loaded) == [
            *city_a_versions,
            (4, "B", "Pirate", moved_at, None),
        ]
    merge_user_dimension(sources, loaded, str(moved_back_at))
    assert versions(loaded) == [
        *city_a_versions,
        (4, "B", "Pirate", moved_at, moved_back_at),
        (5, "A", "Pirate", moved_back_at, None),
    ]


def test_replay_reinserts_level_versions_once_and_ignores_move_back(sources, loaded):
    replayed_versions = [(key + 3, "B", *rest) for key, _, *rest in FIRST_LOAD]
    for snapshot in (
        with_latest_addresses(sources),
        with_latest_addresses(sources),
        sources,
    ):
        replay_user_dimension(snapshot, loaded)
        assert versions(loaded) == [
            *FIRST_LOAD[:2],
            (3, "A", "Pirate", day(11), day(1) - TICK),
            *replayed_versions,
        ]


def test_overwrite_updates_only_active_version(sources, loaded):
    for _ in range(2):
        overwrite_addresses(with_latest_addresses(sources), loaded)
        assert versions(loaded) == [*FIRST_LOAD[:2], (3, "B", "Pirate", day(11), None)]


def test_commit_rejects_second_active_version(spark, loaded):
    reactivated_df = (
        loaded.read(USER_DIM)
        .filter("user_key = 1")
        .selectExpr("* EXCEPT (is_active)", "true AS is_active")
    )
    with pytest.raises(ConstraintViolation, match="one_per_user"):
        loaded.commit(USER_DIM.upsert(reactivated_df))
    assert versions(Store(spark, loaded.root)) == FIRST_LOAD


def test_simultaneous_move_and_promotion_create_one_version(sources):
    assert_rows(
        build_user_history(sources).select(
            "valid_from", "end_date", "city", "experience_level"
        ),
        [
            (datetime(1900, 1, 1), day(1), "A", "Starter"),
            (day(1), day(4), "A", "Amateur"),
            (day(4), day(11), "B", "Professional"),
            (day(11), None, "B", "Pirate"),
        ],
    )


def test_commit_rejects_history_with_gap(sources, store):
    with pytest.raises(ConstraintViolation, match="gap_or_overlap"):
        store.commit(
            USER_HISTORY.replace(
                build_user_history(sources).filter("experience_level != 'Amateur'")
            )
        )


def test_applies_latest_valid_move_and_quarantines_invalid_moves(
    spark, tmp_path, store
):
    move_specs = [(1, 1, 5), (1, 2, 5), (1, 1, 3), (1, 9, 6), (1, None, 7), (9, 1, 8)]
    moves = [
        (n, binary_id(user), city and binary_id(city), day(move_day))
        for n, (user, city, move_day) in enumerate(move_specs)
    ]
    source_dir = write_sources(tmp_path, **make_minimal_tables(user_move=moves * 2))
    for _ in range(2):
        users_df = warehouse.user_table_apply_moves(spark, source_dir, store.root)
        assert_rows(users_df, [(hex_id(1), "Ann", "Lee", hex_id(2), True)])
    rejects_df = Store(spark, store.root).read(MOVE_REJECTS).select("move_id", "reason")
    assert_rows(rejects_df, [(3, "unknown_city"), (4, "no_city"), (5, "unknown_user")])
