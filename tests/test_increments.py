"""Tests for the log archive, rain ledger, materialized answers and live user table across multiple runs on one store."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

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
from trovemart.functions.text import hex_encode_ids
from trovemart.operators.frames import create_small_df
from trovemart.plans import (
    increments,
    operations,
    published_sql,
    warehouse,
    warehouse_sql,
)
from trovemart.sources import rain_providers
from trovemart.sources.operational import SCHEMAS, Sources, table_path
from trovemart.sources.store import Store
from trovemart.warehouse import answers, tables, weather
from trovemart.warehouse.archive import LogArchive
from trovemart.warehouse.loads import iter_pending_loads
from trovemart.warehouse.moves import apply_moves
from trovemart.warehouse.rain_ledger import find_missing_spans
from trovemart.warehouse.source_users import build_user_table_changes


def make_logs_df(spark, rows: list[tuple]):
    return create_small_df(spark, rows, SCHEMAS["treasure_log"])


def stored(spark, store, table, *columns) -> list[tuple]:
    return sorted(
        collect_rows(Store(spark, store.root).read(table).select(*columns or "*"))
    )


def test_delivery_overwrites_only_its_own_date_partitions(spark, store, monkeypatch):
    first_batch = [
        make_log_row(1, day(1)),
        make_log_row(2, day(2)),
        make_log_row(3, day(2)),
        (binary_id(4), None, None, None, None, None, day(4)),
    ]
    second_batch = [
        make_log_row(3, day(2)),
        make_log_row(5, day(2.2)),
        make_log_row(6, day(3)),
    ]
    archive = LogArchive(store)
    archive.deliver(make_logs_df(spark, first_batch * 2))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Store, "_publish", lambda *_: 1 / 0)
        archive.deliver(make_logs_df(spark, second_batch))
    assert_rows(
        LogArchive(Store(spark, store.root)).read().drop("load_no", "received_date"),
        first_batch,
    )

    expected = [
        (*row, load_no, row[-1].date())
        for load_no, rows in ((1, first_batch[::3]), (2, second_batch))
        for row in rows
    ]
    for _ in range(2):
        archive.deliver(make_logs_df(spark, second_batch))
        assert_rows(LogArchive(Store(spark, store.root)).read(), expected)
    input_files = archive.read(["2021-01-02", "1999-01-01"]).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {
        "received_date=2021-01-02"
    }
    assert len(archive.unused_folders()) == 5


def test_logs_since_prunes_earlier_received_date_partitions(spark, tmp_path):
    logs_df = make_logs_df(spark, make_minimal_tables()["treasure_log"]).withColumn(
        "received_date", F.to_date("received_at")
    )
    logs_df.write.partitionBy("received_date").parquet(
        table_path(str(tmp_path), "treasure_log")
    )
    with work_done(spark) as metrics:
        assert (
            Sources.parquet(spark, str(tmp_path)).logs_since(str(day(11.1))).count()
            == 1
        )
    assert metrics.rows_read == 2


def test_late_log_in_already_loaded_partition_updates_facts(spark, tmp_path, store):
    source_tables = make_minimal_tables()
    increments.archived_fact_increment(
        spark, write_sources(tmp_path, **source_tables), store.root, "2021-01-10"
    )
    source_tables["treasure_log"] = [
        *source_tables["treasure_log"][7:],
        make_log_row(13, day(8.2)),
    ]
    changes_df = increments.archived_fact_increment(
        spark, write_sources(tmp_path, **source_tables), store.root, "2021-01-08"
    )
    expected = [(hex_id(13), "insert"), (hex_id(10), "delete"), (hex_id(11), "insert")]
    assert set(expected) <= set(collect_rows(changes_df.select("log_id", "action")))
    assert stored(spark, store, tables.FOUND_FACT_REJECTS, "log_id") == [
        (binary_id(log_id),) for log_id in (1, 4, 10)
    ]


def test_withdraw_rewrites_only_affected_partitions_and_drops_empty_ones(spark, store):
    rows = [
        make_log_row(1, day(1)),
        make_log_row(2, day(2)),
        make_log_row(3, day(2)),
        make_log_row(4, day(4)),
        make_log_row(5, day(5)),
    ]
    archive = LogArchive(store)
    archive.deliver(make_logs_df(spark, rows))
    for log_id in (2, 4, 5, 99):
        archive.withdraw(
            create_small_df(spark, [(binary_id(log_id),)] * 2, "log_id binary")
        )
    assert_rows(
        archive.read().select("id", "load_no"), [(binary_id(1), 1), (binary_id(3), 2)]
    )
    assert (archive.days(), archive.deliveries) == (["2021-01-01", "2021-01-02"], 4)


def test_incremental_facts_and_answers_match_full_load(spark, tmp_path, store):
    rng = Random(4)
    start = int(day(0.5).replace(tzinfo=UTC).timestamp())
    # Most of hunter 0's finds share one timestamp, and every load includes finds that predate those already loaded.
    hunters = [min(rng.randrange(12), rng.randrange(12)) for _ in range(400)]
    timestamps = [
        day(9 if not hunter and rng.random() < 0.8 else rng.randint(1, 30))
        for hunter in hunters
    ]
    visits = [
        make_log_row(
            n, timestamps[n], hunters[n], rng.randrange(12), received=day(40 + n % 3)
        )
        for n in range(400)
    ]
    source_tables = make_minimal_tables(
        city=[(binary_id(n), f"C{n}", float(n), 1.0, None, "XA") for n in range(12)],
        user_table=[(binary_id(n), None, None, binary_id(n)) for n in range(12)],
        treasure=[
            (binary_id(n), n % 5, n % 3, binary_id(n // 2), None) for n in range(12)
        ],
        treasure_stages=[(binary_id(n), binary_id(1)) for n in range(12)],
        rain_response=[
            (n, float(n), 1.0, start, start + 86_400 * 30, 43_200, [0, n % 2] * 30)
            for n in range(4)
        ],
        treasure_log=[
            *visits,
            *(
                make_log_row(500 + n, day(2), hunter=0, received=day(42))
                for n in range(11)
            ),
        ],
    )
    source_dir = write_sources(tmp_path, **source_tables)
    history_df = increments.question_answers_refresh(
        spark, source_dir, store.root, f"{day(40.5)},{day(41.5)}"
    )
    refreshed_store = Store(spark, store.root)
    facts_df = hex_encode_ids(
        refreshed_store.read(tables.FOUND_FACT).drop("fact_key", "user_key")
    )
    assert_matches_sql(facts_df, source_dir, warehouse_sql.FOUND_FACTS)
    rejects_df = hex_encode_ids(refreshed_store.read(tables.FOUND_FACT_REJECTS))
    assert_matches_sql(rejects_df, source_dir, warehouse_sql.REJECTED_FINDS)

    assert_rows(
        increments.question_answers_refresh(spark, source_dir, store.root),
        collect_rows(history_df),
    )
    answers_df = operations.stored_answers(spark, store.root)
    assert_matches_sql(answers_df, source_dir, published_sql.ALL_ANSWERS)
    assert {Path(file).parent.parent.name for file in answers_df.inputFiles()} == {
        tables.QUESTION_TOTALS.name
    }


def test_build_and_backfill_maintain_answers_and_drop_empty_groups(
    spark, tmp_path, store
):
    def read_finds_by_weather() -> list[tuple]:
        answers_df = answers.current_answers(Store(spark, store.root))
        return collect_rows(
            answers_df.filter("question = 'finds_by_weather'").select(
                "group_value", "facts"
            )
        )

    answers.enable_answer_maintenance(store)
    warehouse.warehouse_build(
        spark, write_sources(tmp_path, **make_minimal_tables()), store.root
    )
    assert read_finds_by_weather() == [("Unknown", 9)]
    noon = int(day(1).replace(tzinfo=UTC).timestamp())
    tables_with_rain = make_minimal_tables(
        rain_response=[(1, 1.0, 1.0, noon, noon + 12 * 86_400, 86_400, [0.5] * 12)]
    )
    warehouse.weather_backfill_load(
        spark, write_sources(tmp_path, **tables_with_rain), store.root
    )
    assert read_finds_by_weather() == [("Rain", 9)]


def test_catch_up_loads_run_once_and_are_numbered_sequentially(spark, store, empty_dir):
    def get_pending_loads(watermark: str | None = None) -> list:
        return list(
            iter_pending_loads(
                Sources.parquet(spark, empty_dir),
                store,
                "job",
                "2021-02-01,2021-01-01",
                watermark,
            )
        )

    assert [load.notes["job"] for load in get_pending_loads("2021-01-15")] == [
        (1, "2021-02-01"),
        (2, "now"),
    ]
    for load_numbers in ([1, 2, 3], [2, 3], [3], [4]):
        assert [(load.number, load.is_rerun) for load in get_pending_loads()] == [
            (number, number > 3) for number in load_numbers
        ]
        store.commit(notes=get_pending_loads()[0].notes)


def test_find_missing_spans_groups_consecutive_missing_days(spark):
    def make_random_spans(seed: int) -> list[tuple]:
        rng = Random(seed)
        starts = [
            (rng.randrange(6), date(2021, 1, 1) + timedelta(rng.randrange(60)))
            for _ in range(40)
        ]
        return [
            (
                binary_id(n),
                None if n == 5 else 1.0,
                2.0,
                start,
                start + timedelta(rng.randrange(9)),
            )
            for n, start in starts
        ]

    def expand_to_city_days(rows: list[tuple]) -> set[tuple]:
        return {
            (row[0], n)
            for row in rows
            if row[1]
            for n in range(row[3].toordinal(), row[4].toordinal() + 1)
        }

    missing_days = enumerate(
        sorted(
            expand_to_city_days(make_random_spans(1))
            - expand_to_city_days(make_random_spans(2))
        )
    )
    runs = [
        [city_day for _, city_day in run]
        for _, run in groupby(
            missing_days, lambda item: (item[1][0], item[1][1] - item[0])
        )
    ]
    missing_spans_df = find_missing_spans(
        *(
            create_small_df(
                spark, make_random_spans(seed), rain_providers.REQUEST_SCHEMA
            )
            for seed in (1, 2)
        )
    )
    assert_rows(
        missing_spans_df,
        [
            (run[0][0], 1.0, 2.0, *map(date.fromordinal, (run[0][1], run[-1][1])))
            for run in runs
        ],
    )


def test_fetched_days_are_not_requested_again_after_empty_response_or_failure(
    spark, tmp_path, store, monkeypatch
):
    def fake_provider(requests):
        requested_spans.extend(
            (row.city_id[0], row.start_date.day, row.end_date.day)
            for row in requests.collect()
        )
        responses_df = rain_providers.stored_response_provider(sources.rain_response)(
            requests.filter(~should_fail)
        )
        failed_df = requests.filter(should_fail).withColumn(
            "error", F.lit("made up for the test")
        )
        return responses_df.unionByName(failed_df, allowMissingColumns=True)

    def run_weather_loads(catch_up_cutoffs: str = "") -> None:
        for load in iter_pending_loads(
            sources, store, "weather", catch_up_cutoffs, None
        ):
            weather.extend_weather(load, store, fake_provider)

    noon, requested_spans = int(day(1).replace(tzinfo=UTC).timestamp()), []
    source_tables = make_minimal_tables(
        rain_response=[(1, 1.0, 1.0, noon, noon + 20 * 86_400, 86_400, [0.5] * 20)]
    )
    source_tables["treasure"].append((binary_id(2), 1, 2, binary_id(2), None))
    source_tables["treasure_log"].append(make_log_row(20, day(9), treasure=2))
    sources, should_fail = (
        Sources.parquet(spark, write_sources(tmp_path, **source_tables)),
        F.col("latitude") == 2,
    )
    monkeypatch.setattr(rain_providers.time, "sleep", lambda seconds: None)
    with pytest.raises(rain_providers.RainUnavailableError):
        run_weather_loads(str(day(5.5)))
    assert sorted(requested_spans) == [(1, 1, 5), (1, 6, 12), *[(2, 9, 9)] * 6]

    requested_spans, should_fail = [], F.lit(False)
    run_weather_loads(str(day(5.5)))
    readings = stored(spark, store, tables.WEATHER_HISTORY, "id", "log_time")
    assert [reading_id for reading_id, _ in readings] == list(range(1, 13))
    assert max(log_time for _, log_time in readings[:5]) == day(5)
    updated_sources = sources.replacing(
        treasure_log=make_logs_df(
            spark, [make_log_row(1, day(3)), make_log_row(2, day(14))]
        )
    )
    weather.load_weather(updated_sources, store, fake_provider)
    assert requested_spans == [(2, 9, 9), (1, 13, 14)]
    assert (
        stored(spark, store, tables.WEATHER_HISTORY, "id", "log_time")[:12] == readings
    )


def test_refresh_applies_source_user_changes_and_preserves_manual_move(
    spark, tmp_path, store
):
    def refresh(as_of: datetime) -> list[tuple]:
        result_df = warehouse.warehouse_refresh(
            spark, write_sources(tmp_path, **source_tables), store.root, str(as_of), ""
        )
        return sorted(
            collect_rows(result_df.select("user_id", "valid_from", "city", "facts"))
        )

    finds = [
        make_log_row(10 * hunter + n, day(n), hunter)
        for hunter in (1, 2)
        for n in (1, 2)
    ]
    finds += [make_log_row(100 + n, day(n), hunter=3) for n in range(1, 21)]
    users = [
        (binary_id(1), "Ann", "Lee", binary_id(1)),
        (binary_id(2), "Bo", "Ek", binary_id(1)),
        (binary_id(9), "Gone", None, binary_id(1)),
    ]
    source_tables = make_minimal_tables(user_table=users, treasure_log=finds)
    initial_versions = refresh(day(30))
    warehouse.user_table_move_named(
        spark, str(tmp_path), store.root, "Bo", "Ek", "B", "XA"
    )

    source_tables["user_table"] = [
        (binary_id(1), "Ann", "Lee", binary_id(2)),
        (binary_id(2), "Bob", "Ek", binary_id(1)),
    ]
    source_tables["user_table"].append((binary_id(3), "New", None, binary_id(1)))
    new_versions = [(hex_id(1), day(31), "B", 0), (hex_id(2), day(31), "B", 0)]
    new_versions += [
        (hex_id(3), day(start_day), "A", fact_count)
        for start_day, fact_count in ((1, 2), (4, 6), (11, 9))
    ]
    assert refresh(day(31)) == sorted(initial_versions + new_versions)
    assert stored(spark, store, tables.USER_TABLE, "first_name", "city_city_id")[1] == (
        "Bob",
        binary_id(2),
    )
    assert len(stored(spark, store, tables.RELEASED_FINDS)) == 17
    star_snapshot = [stored(spark, store, table) for table in tables.STAR_TABLES]
    assert increments.source_user_changes(
        spark, str(tmp_path), store.root, str(day(32))
    ).isEmpty()
    assert star_snapshot == [
        stored(spark, store, table) for table in tables.STAR_TABLES
    ]
    assert (
        warehouse.user_table_apply_moves(spark, str(tmp_path), store.root).count() == 3
    )


def test_source_city_change_overrides_earlier_move(spark, tmp_path, store):
    source_tables = make_minimal_tables(
        user_move=[(1, binary_id(1), binary_id(2), day(3))]
    )
    apply_moves(Sources.parquet(spark, write_sources(tmp_path, **source_tables)), store)
    for name, source_city, expected_city in (("Anna", 1, 2), ("Anna", 3, 3)):
        source_dir = write_sources(
            tmp_path, user_table=[(binary_id(1), name, "Lee", binary_id(source_city))]
        )
        store.commit(
            *build_user_table_changes(
                Sources.parquet(spark, source_dir), store, seen_at=str(day(source_city))
            )
        )
        assert_rows(
            store.read(tables.USER_TABLE),
            [(binary_id(1), name, "Lee", binary_id(expected_city))],
        )
    assert_rows(
        store.read(tables.USER_JOURNAL),
        [(binary_id(1), "rename", day(1)), (binary_id(1), "update", day(3))],
    )


def test_rejects_from_existing_store_match_fresh_run(spark, tmp_path, store):
    source_tables = make_minimal_tables()
    warehouse.warehouse_build(
        spark, write_sources(tmp_path, **source_tables), store.root
    )
    source_tables["treasure_log"] += [
        make_log_row(13, day(13), treasure=9),
        make_log_row(14, day(3.5), received=day(13)),
    ]
    source_dir = write_sources(tmp_path, **source_tables)
    rejects_df = warehouse.found_fact_rejects(spark, source_dir, store.root)
    assert_matches_sql(rejects_df, source_dir, warehouse_sql.REJECTED_FINDS)
