"""Store commits are atomic across tables, and scratch tables are written to the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows
from trovemart.operators.constraints import ConstraintViolation, foreign_key, in_range
from trovemart.operators.frames import create_small_df
from trovemart.sources import store as store_module
from trovemart.sources.operational import SchemaMismatch
from trovemart.sources.scratch import materialize, scratch_scope, shared_folder
from trovemart.sources.store import Store, Table

TOWNS = Table("towns", "town int, name string NOT NULL", key=("town",))
PEOPLE = Table(
    "people",
    "person int, town int",
    key=("person",),
    rules=(foreign_key("town", TOWNS), in_range("person", 0, 99)),
)


@pytest.fixture
def towns(spark):
    return lambda *rows: create_small_df(spark, rows, "town int, name string")


@pytest.fixture
def people(spark):
    return lambda *rows: create_small_df(spark, rows, PEOPLE.columns)


def test_create_preserves_existing_table(store, towns):
    store.commit(TOWNS.append(towns((1, "A"))))
    store.create(TOWNS, PEOPLE)
    assert_rows(store.read(TOWNS), [(1, "A")])
    assert_rows(store.read(PEOPLE), [])
    assert store.read(PEOPLE).dtypes == [("person", "int"), ("town", "int")]


def test_upserts_deletes_and_appends_apply_in_order(spark, store, towns, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 4)
    steps = [
        (
            TOWNS.upsert(towns((1, "A"), (2, "B")), removed=towns((9, "-"))),
            [(1, "A"), (2, "B")],
        ),
        (TOWNS.upsert(towns((2, "C")), removed=towns((1, "-"), (2, "-"))), [(2, "C")]),
        (TOWNS.append(towns((1, "D"))), [(1, "D"), (2, "C")]),
        (TOWNS.upsert(towns((1, "E")), removed=towns((1, "-"), (2, "-"))), [(1, "E")]),
        (TOWNS.upsert(towns((3, "F"))), [(1, "E"), (3, "F")]),
    ]
    for change, expected in steps:
        assert_rows(store.preview(change), expected)
        store.commit(change)
        assert_rows(Store(spark, store.root).read(TOWNS), expected)
    assert len(store.folders(TOWNS)) == 1


@pytest.mark.parametrize(
    ("town", "person", "problem"),
    [
        ((1, "again"), (1, 1), r"towns\(town\): 1 x repeat"),
        ((2, None), (1, 1), r"towns\(name\): 1 x null"),
        ((2, "B"), (1, 3), r"people\(town\): 1 x dangling"),
        ((2, "B"), (100, None), r"people\(person\): 1 x range"),
    ],
)
def test_constraint_violation_aborts_entire_commit(
    spark, store, towns, people, town, person, problem
):
    store.commit(TOWNS.append(towns((1, "A"))))
    with pytest.raises(ConstraintViolation, match=problem):
        store.commit(
            TOWNS.append(towns(town)),
            PEOPLE.append(people(person)),
            notes={"loaded": True},
        )
    reopened_store = Store(spark, store.root)
    assert_rows(reopened_store.read(TOWNS), [(1, "A")])
    assert not reopened_store.has(PEOPLE) and reopened_store.note("loaded") is None


def test_upsert_enforces_constraints(store, towns, people):
    store.commit(TOWNS.append(towns((1, "A"))), PEOPLE.append(people((1, 1))))
    with pytest.raises(ConstraintViolation, match="dangling"):
        store.commit(PEOPLE.upsert(people((1, 2))))


def test_small_batch_lookup_in_large_table_finds_matching_and_new_rows(
    spark, store, towns, configure
):
    store.commit(
        TOWNS.replace(spark.range(5_000).selectExpr("id AS town", "'old' AS name"))
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    batch_df = towns((7, "again"), (-1, "new"))
    assert_rows(store.read_for(TOWNS, batch_df), [(7, "old")])
    assert_rows(store.unseen(TOWNS, batch_df), [(-1, "new")])


def test_reader_keeps_snapshot_when_table_is_replaced(store, towns):
    store.commit(TOWNS.replace(towns((1, "A"))))
    snapshot_df = store.read(TOWNS)
    store.commit(TOWNS.replace(snapshot_df.selectExpr("town + 1 AS town", "name")))
    assert_rows(snapshot_df, [(1, "A")])
    assert_rows(store.read(TOWNS), [(2, "A")])


def test_unused_folders_lists_superseded_and_uncommitted_data(store, towns):
    store.commit(TOWNS.replace(towns((1, "A"))))
    store.stage(TOWNS, towns((2, "abandoned")))
    store.commit(TOWNS.replace(towns((3, "C"))))
    store.commit(store.stage(TOWNS, towns((4, "D"))))
    unused_df = store.spark.read.schema(TOWNS.columns).parquet(*store.unused_folders())
    assert_rows(unused_df, [(1, "A"), (2, "abandoned")])
    assert_rows(store.read(TOWNS), [(3, "C"), (4, "D")])


def test_second_concurrent_writer_fails_to_commit(spark, store, towns):
    concurrent_store = Store(spark, store.root)
    store.commit(TOWNS.append(towns((1, "A"))))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(TOWNS.append(towns((2, "B"))))
    assert_rows(Store(spark, store.root).read(TOWNS), [(1, "A")])


def test_read_rejects_changed_schema(store):
    store.create(TOWNS)
    with pytest.raises(SchemaMismatch):
        store.read(Table("towns", "town bigint, name string"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(3)))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
