"""Test JDBC extraction and publishing against the in-process Derby database bundled with Spark."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import day, binary_id, make_log_row, make_minimal_tables
from trovemart.plans.operations import database_sync
from trovemart.sources.database import Database, IncompleteWriteError
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.store import Store
from trovemart.warehouse.tables import STAR_TABLES

SQL_TYPES = {
    "binary": "CHAR(16) FOR BIT DATA",
    "string": "VARCHAR(255)",
    "timestamp_ntz": "TIMESTAMP",
}


@pytest.fixture
def database(spark):
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )


def create(database: Database, table_name: str) -> None:
    column_defs = (
        f"{column} {SQL_TYPES.get(dtype, dtype)}"
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    database.execute([f"CREATE TABLE {table_name} ({', '.join(column_defs)})"])


def insert_rows(database: Database, table_name: str, rows: list[tuple]) -> None:
    def to_sql_literal(value) -> str:
        if isinstance(value, bytes):
            return f"X'{value.hex()}'"
        return (
            "NULL"
            if value is None
            else f"'{value}'" if isinstance(value, str | datetime) else str(value)
        )

    database.execute(
        f"INSERT INTO {table_name} VALUES ({', '.join(map(to_sql_literal, row))})"
        for row in rows
    )


def test_read_is_partitioned_by_id_range(database):
    rows = [(binary_id(0), binary_id(number)) for number in range(0, 256, 16)] + [
        (binary_id(0), None)
    ]
    rows += [
        (binary_id(0), bytes([first_byte]) + bytes(15)) for first_byte in (64, 128, 192)
    ]
    create(database, "treasure_stages")
    insert_rows(database, "treasure_stages", rows)
    extracted_df = database.read("treasure_stages", split_by="stages_id")
    assert_rows(extracted_df, rows)
    assert_rows(
        extracted_df.groupBy(F.spark_partition_id()).count(),
        [(partition_id, 5) for partition_id in range(4)],
    )


def test_credentials_are_read_from_spark_conf(spark, database):
    # This is a dummy user. Derby puts each user's tables in a schema named after the user.
    spark.conf.set("spark.trovemart.jdbc.user", "keeper")
    try:
        database.replace({"numbers": spark.range(2)})
    finally:
        spark.conf.unset("spark.trovemart.jdbc.user")
    assert database.count("keeper.numbers") == 2


def test_failed_publish_preserves_existing_tables_and_drops_staging_tables(
    spark, database
):
    database.execute(["CREATE TABLE children (id BIGINT PRIMARY KEY)"])
    database.replace({"parents": spark.range(2), "children": spark.range(3)})
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace(
            {
                "parents": spark.range(5),
                "children": spark.range(1).union(spark.range(1)),
            }
        )
    assert (database.count("parents"), database.count("children")) == (2, 3)
    assert database.count("sys.systables WHERE tabletype = 'T'") == 2


@pytest.mark.parametrize("repeats", [1, 3])
def test_duplicates_from_task_retries_are_not_published(
    spark, database, monkeypatch, repeats
):
    original_write = Database._write
    pending_retries = list(range(repeats))

    def write_with_duplicates(self, df, table, mode):
        original_write(self, df, table, mode)
        if mode == "append" and pending_retries:
            original_write(self, df.limit(1 + pending_retries.pop()), table, mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    if repeats == 1:
        database.replace({"numbers": spark.range(5)})
    else:
        with pytest.raises(IncompleteWriteError):
            database.replace({"numbers": spark.range(5)})
    assert database.count("numbers") == (5 if repeats == 1 else 0)


def test_sync_is_incremental_and_preserves_address_history(spark, database, store):
    def sync() -> dict:
        row_counts_df = database_sync(
            spark,
            database.url,
            database.url,
            store.root,
            connections=2,
            weather_table="rain",
        )
        return dict(collect_rows(row_counts_df.drop("step")))

    for table_name, rows in make_minimal_tables().items():
        create(database, table_name)
        insert_rows(database, table_name, rows)
    column_defs = f"id INT, city_id {SQL_TYPES['binary']}, log_time TIMESTAMP, amount_of_rain DECIMAL(5, 2)"
    database.execute([f"CREATE TABLE rain ({column_defs})"])
    insert_rows(
        database,
        "rain",
        [(1, binary_id(1), day(2), 0.1), (2, binary_id(1), day(3), 0.09)],
    )
    counts = sync()
    assert (counts["treasure_log"], counts["user_dim"], counts["found_fact"]) == (
        12,
        3,
        9,
    )
    assert_rows(
        database.read("found_fact").groupBy("weather_key").count(),
        [(0, 1), (1, 1), (2, 7)],
    )

    insert_rows(database, "treasure_log", [make_log_row(13, day(13))])
    counts = sync()
    assert [
        counts[table_name]
        for table_name in ("treasure_log", "found_fact", "user_dim", "date_dim")
    ] == [1, 1, 0, 0]
    new_facts_df = (
        database.read("found_fact")
        .filter("fact_key >= 10")
        .select("log_id", "experience_level", "search_time")
    )
    assert_rows(new_facts_df, [(binary_id(13), "Pirate", 600)])
    assert database.read("user_dim").agg(F.min("end_date")).first()[0] == datetime(
        2021, 1, 4, 11, 59, 59, 999_000
    )

    insert_rows(
        database, "treasure_log", [make_log_row(14, day(3.5), received=day(13))]
    )
    database.execute([f"UPDATE user_table SET city_city_id = X'{binary_id(2).hex()}'"])
    assert sync()["treasure_log"] == 1
    assert_rows(
        database.read("user_dim").select("city", "is_active"),
        [("A", False)] * 3 + [("B", True)],
    )
    for table in STAR_TABLES:
        stored_df = Store(spark, store.root).read(table)
        assert_rows(
            database.read(table.name).select(*stored_df.columns),
            collect_rows(stored_df),
        )
