"""Test publishing tables to the catalog and querying the published star schema."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from trovemart.sources.catalog import Catalog, Publication
from trovemart.sources.store import Store
from trovemart.warehouse import by_user
from trovemart.warehouse.publish import open_catalog
from trovemart.warehouse.tables import FOUND_FACT, USER_DIM


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "Ann's tables"))


def numbers(spark, *ids: int, **layout) -> Publication:
    df = (
        spark.range(40)
        .filter(F.col("id").isin(*ids))
        .selectExpr("id", "int(id div 10) AS tens")
    )
    return Publication("numbers", df, ids, **layout)


def read_ids_in_new_session(catalog: Catalog) -> list[int]:
    return sorted(
        row.id
        for row in catalog.spark.newSession()
        .table(catalog.name_of("numbers"))
        .collect()
    )


def test_only_changed_partitions_are_written_and_old_files_stay_readable(
    spark, catalog
):
    catalog.publish(numbers(spark, 1, 2, 11, 21, partition_by="tens"))
    initial_files = set(catalog.read("numbers").inputFiles())
    catalog.publish(numbers(spark, 1, 2, 12, 31, partition_by="tens"))
    assert read_ids_in_new_session(catalog) == [1, 2, 12, 31]
    assert [
        file.split("/")[-2]
        for file in initial_files & set(catalog.read("numbers").inputFiles())
    ] == ["tens=0"]
    assert catalog.unused_folders() == []

    catalog.publish(numbers(spark, 3, 21, partition_by="tens"))
    assert read_ids_in_new_session(catalog) == [3, 21]
    assert sorted(
        spark.read.parquet(folder).count() for folder in catalog.unused_folders()
    ) == [2, 4]


def test_republish_updates_rows_and_layout(spark, catalog):
    for i, layout in enumerate(
        [
            {},
            {},
            {"bucket_by": ("id",), "buckets": 2},
            {"bucket_by": ("id",), "buckets": 4},
        ]
    ):
        catalog.publish(numbers(spark, i, 30, **layout))
        assert read_ids_in_new_session(catalog) == [i, 30]
    assert [
        table.name
        for table in spark.catalog.listTables(catalog.database)
        if not table.isTemporary
    ] == ["numbers"]


def test_failed_write_leaves_tables_unchanged_and_interrupted_swap_recovers(
    spark, catalog, monkeypatch
):
    catalog.publish(initial_publication := numbers(spark, 1, 11, partition_by="tens"))
    failing_publication = Publication(
        "failing", spark.range(1).selectExpr("int(raise_error('made up')) AS id"), []
    )
    with pytest.raises(Exception, match="made up"):
        catalog.publish(numbers(spark, 2, 12, partition_by="tens"), failing_publication)
    assert read_ids_in_new_session(catalog) == [1, 11] and not catalog.has("failing")

    with monkeypatch.context() as patch:
        patch.setattr(
            catalog, "_prepare", lambda table: Catalog._prepare(catalog, table)[:-1]
        )
        catalog.publish(numbers(spark, 2, 12, partition_by="tens"))
    assert read_ids_in_new_session(catalog) == [2, 12]
    catalog.publish(initial_publication)
    assert read_ids_in_new_session(catalog) == [1, 11]


def test_dynamic_partition_overwrite_preserves_other_partitions(spark, catalog):
    partial_publication = numbers(
        spark, 12, 21, partition_by="tens", keeps_other_partitions=True
    )
    with pytest.raises(ValueError, match="to keep"):
        catalog.publish(partial_publication)
    catalog.publish(numbers(spark, 1, 11, partition_by="tens"))
    catalog.publish(partial_publication)
    assert read_ids_in_new_session(catalog) == [1, 12, 21]


def simulate_restart(catalog: Catalog) -> Catalog:
    """Reopen the catalog folder under an unregistered database name, simulating a new application with no metastore."""
    return Catalog(catalog.spark, f"test_{uuid.uuid4().hex}", catalog.folder)


@pytest.mark.parametrize(
    "layout",
    [{}, {"partition_by": "tens"}, {"bucket_by": ("id",), "buckets": 2}],
    ids=str,
)
def test_attach_after_restart_registers_tables_without_writing_files(
    spark, catalog, tmp_path, layout
):
    for ids in ((), (1, 11, 21), (1, 12)):
        catalog.publish(numbers(spark, *ids, **layout))
        files, catalog = set(tmp_path.rglob("*.*")), simulate_restart(catalog)
        catalog.attach()
        assert read_ids_in_new_session(catalog) == list(ids)
        catalog.publish(numbers(spark, *ids, **layout))
        assert set(tmp_path.rglob("*.*")) == files
    version_dirs = {
        file.split("/numbers/")[1].split("/")[0]
        for file in catalog.read("numbers").inputFiles()
    }
    assert (
        len(version_dirs)
        == 1 + ("partition_by" in layout)
        == 3 - len(catalog.unused_folders())
    )


def test_table_published_from_another_location_is_fully_rewritten(
    spark, catalog, tmp_path
):
    catalog.publish(numbers(spark, 1, 11, partition_by="tens"))
    other_catalog = Catalog(spark, catalog.database, str(tmp_path / "other"))
    other_catalog.publish(numbers(spark, 1, 12, partition_by="tens"))
    (restarted_catalog := simulate_restart(other_catalog)).attach()
    assert read_ids_in_new_session(restarted_catalog) == [1, 12]


def test_rejects_externally_created_tables_and_invalid_names(spark, catalog):
    catalog.publish()
    spark.range(1).write.saveAsTable(catalog.name_of("numbers"))
    with pytest.raises(ValueError, match="exists already"):
        catalog.publish(numbers(spark, 5))
    with pytest.raises(ValueError, match="no name"):
        Catalog(spark, "a`; DROP", catalog.folder)


def make_facts(
    spark,
    start_key: int,
    end_key: int,
    date: int = 20200101,
    user: str = "if(id < 200, 0, id % 50)",
):
    """Build fact rows with keys in ``[start_key, end_key)``. By default, keys below 200 share one user to create skew."""
    id_exprs = (
        "id AS fact_key",
        "string(id) AS log_id",
        f"{user} AS user_key",
        f"string({user}) AS user_id",
    )
    measure_exprs = (
        f"1 AS {name}"
        for name in ("type_key", "weather_key", "description_length", "total_stages")
    )
    other_exprs = (
        "'Pirate' AS experience_level",
        f"{date} AS date_key",
        f"{end_key} AS search_time",
    )
    return FOUND_FACT.conform(
        spark.range(start_key, end_key, numPartitions=1).selectExpr(
            *id_exprs, *measure_exprs, *other_exprs
        )
    )


@pytest.fixture
def layered(spark, store):
    null_columns = (
        "first_name",
        "last_name",
        "city",
        "country",
        "is_dedicator",
        "valid_from",
        "end_date",
        "load_no",
    )
    exprs = (
        "id AS user_key",
        "string(id) AS user_id",
        "'Pirate' AS experience_level",
        "true AS is_active",
    )
    user_dim_df = spark.range(50, numPartitions=1).selectExpr(
        *exprs, *(f"NULL AS {name}" for name in null_columns)
    )
    store.commit(
        USER_DIM.replace(user_dim_df),
        FOUND_FACT.replace(make_facts(spark, 0, 500)),
        check=False,
    )
    by_user.publish_by_user(store, catalog := open_catalog(store), buckets=2)
    return catalog


def assert_published(store: Store, catalog: Catalog) -> None:
    joined_df = catalog.spark.newSession().table(catalog.name_of(by_user.JOINED))
    assert_rows(
        joined_df.select(*FOUND_FACT.schema.names), collect_rows(store.read(FOUND_FACT))
    )


def test_changed_facts_are_published_as_layers_without_rewriting_files(
    spark, as_if_large, store, layered, capsys
):
    initial_files = set(layered.read(by_user.FACT_LAYERS_TABLE).inputFiles())
    changed_date_df = make_facts(spark, 0, 5, date=20200202)
    changed_user_df = make_facts(spark, 300, 305, user="7")
    store.commit(
        FOUND_FACT.upsert(
            changed_date_df.union(changed_user_df), removed=make_facts(spark, 10, 20)
        ),
        check=False,
    )
    by_user.publish_by_user(store, layered, buckets=2)
    assert_published(store, layered)
    assert (
        layered.read(by_user.FACT_LAYERS_TABLE).filter("layer > 0").count()
        == 2 * 10 + 10
    )

    # Reinsert deleted facts, revert or delete facts whose date changed, and make another user a hot key.
    store.commit(
        FOUND_FACT.upsert(make_facts(spark, 3, 15), removed=make_facts(spark, 0, 2)),
        check=False,
    )
    store.commit(FOUND_FACT.append(make_facts(spark, 500, 600, user="7")), check=False)
    (restarted_catalog := simulate_restart(layered)).attach()
    by_user.publish_by_user(store, restarted_catalog, buckets=2)
    assert_published(store, restarted_catalog)
    assert initial_files < set(
        restarted_catalog.read(by_user.FACT_LAYERS_TABLE).inputFiles()
    )

    restarted_catalog.read(by_user.JOINED).filter("date_key = 20200202").explain(
        "formatted"
    )
    assert (
        "Exchange" not in (plan := capsys.readouterr().out)
        and "EqualTo(date_key,20200202)" in plan
    )


def test_layers_are_merged_after_interrupted_swap_or_compaction(
    spark, store, layered, monkeypatch
):
    def publish_and_assert_single_layer() -> None:
        by_user.publish_by_user(store, layered, buckets=2)
        assert_published(store, layered)
        assert (
            layered.read(by_user.FACT_LAYERS_TABLE).count()
            == store.read(FOUND_FACT).count()
        )

    store.commit(FOUND_FACT.upsert(make_facts(spark, 0, 5)), check=False)
    with monkeypatch.context() as patch:
        patch.setattr(
            layered, "_prepare", lambda table: Catalog._prepare(layered, table)[:-1]
        )
        by_user.publish_by_user(store, layered, buckets=2)
    publish_and_assert_single_layer()

    store.commit(
        FOUND_FACT.upsert(make_facts(spark, 5, 9), removed=make_facts(spark, 0, 2)),
        check=False,
    )
    by_user.publish_by_user(store, layered, buckets=2)
    store.compact(FOUND_FACT)
    publish_and_assert_single_layer()
