"""Streaming jobs process each record exactly once across restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import (
    day,
    binary_id,
    make_log_row,
    make_minimal_tables,
    write_sources,
    write_table,
)
from tests.support.work import work_done
from tests.test_statements import STATEMENTS
from trovemart.graph import load
from trovemart.operators.frames import create_small_df
from trovemart.plans import streams, warehouse
from trovemart.sources.operational import SCHEMAS, Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.streaming import addresses, logs, rain, trips
from trovemart.streaming.runtime import union_feeds, read_feed_stream, start


@pytest.fixture
def sources(spark, tmp_path):
    return Sources.parquet(
        spark, write_sources(tmp_path / "sources", **make_minimal_tables())
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new file in a source table's feed and returns the feed stream."""

    def add_file(table_name: str, *rows: tuple):
        feed_dir = tmp_path / table_name
        feed_dir.mkdir(exist_ok=True)
        write_table(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
            table_name,
            list(rows),
        )
        return read_feed_stream(spark, table_name, str(feed_dir))

    return add_file


def run_stream_to_completion(feed_df, store, job) -> None:
    start(feed_df, store, "test", job).awaitTermination()


STREAMING_JOBS = [job for job in STATEMENTS if job.__module__ == streams.__name__]


@pytest.fixture(scope="module")
def stopped_and_resumed(spark, sample_dir, tmp_path_factory):
    """Run all streams concurrently, interrupting each once before and once just after it commits its second batch."""
    original_commit = Store.commit
    interrupt_counts = Counter()

    def commit_with_interrupt(self, *changes, notes=None, **kwargs):
        is_second_batch = any(
            name.endswith("_progress") and note["batch"] == 1
            for name, note in (notes or {}).items()
        )
        interrupt_counts[self.root] += is_second_batch
        if not is_second_batch or interrupt_counts[self.root] > 1:
            original_commit(self, *changes, notes=notes, **kwargs)
        if is_second_batch:
            raise InterruptedError

    def run_with_restarts(job, store_root: str):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, sample_dir, store_root)
        return job(spark, sample_dir, store_root)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        monkeypatch.setattr(Store, "commit", commit_with_interrupt)
        return {
            job: pool.submit(
                run_with_restarts, job, str(tmp_path_factory.mktemp("store"))
            )
            for job in STREAMING_JOBS
        }


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_restart_before_or_after_commit_is_exactly_once(
    stopped_and_resumed, sample_dir, job
):
    assert_matches_sql(stopped_and_resumed[job].result(), sample_dir, STATEMENTS[job])


def test_redelivered_logs_are_deduplicated(store, deliver):
    ends_before_start_log = (*make_log_row(2, day(2))[:4], day(3), day(2), day(2))
    null_hunter_log = (binary_id(3), None, *make_log_row(3, day(3))[2:])
    for rows in (
        [make_log_row(1, day(1)), ends_before_start_log],
        [make_log_row(4, day(400))],
        [
            make_log_row(1, day(1)),
            ends_before_start_log,
            null_hunter_log,
            null_hunter_log,
        ],
    ):
        run_stream_to_completion(
            deliver("treasure_log", *rows), store, partial(logs.ingest_changes, store)
        )
    assert_rows(
        store.read(logs.ACCEPTED_LOGS).select("id"), [(binary_id(1),), (binary_id(4),)]
    )
    assert_rows(
        store.read(logs.QUARANTINED_LOGS).select("reason"),
        [("ends_before_start",), ("no_hunter_id",)],
    )


def test_store_restored_without_checkpoint_loses_no_rows(
    spark, tmp_path, store, deliver
):
    run_stream_to_completion(
        deliver("treasure_log", make_log_row(1, day(1))),
        store,
        partial(logs.ingest_changes, store),
    )
    restored_dir = shutil.copytree(
        store.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoints")
    )
    restored_store = Store(spark, str(restored_dir))
    run_stream_to_completion(
        deliver("treasure_log", make_log_row(2, day(2))),
        restored_store,
        partial(logs.ingest_changes, restored_store),
    )
    assert_rows(
        restored_store.read(logs.ACCEPTED_LOGS).select("id"),
        [(binary_id(1),), (binary_id(2),)],
    )


def test_rerun_ingests_new_source_rows(spark, tmp_path, store):
    for row_count in (3, 5):
        source_dir = write_sources(
            tmp_path, treasure_log=[make_log_row(n, day(n)) for n in range(row_count)]
        )
        assert_rows(
            streams.stream_hunter_levels(
                spark, source_dir, store.root, batches=1
            ).select("finds"),
            [(row_count,)],
        )


def test_replaced_source_with_same_row_count_is_fully_ingested(spark, tmp_path, store):
    for first_id, expected_total in ((0, 5), (5, 10), (5, 10)):
        source_dir = write_sources(
            tmp_path,
            treasure_log=[
                make_log_row(first_id + offset, day(1)) for offset in range(5)
            ],
        )
        assert_rows(
            streams.stream_log_ingest(spark, source_dir, store.root, batches=1).select(
                "accepted"
            ),
            [(expected_total,)],
        )


def test_only_new_source_files_are_added_to_feed(spark, tmp_path, store):
    (tmp_path / "treasure_log.parquet").mkdir()
    for n in (1, 2, 3):
        write_table(
            tmp_path / "treasure_log.parquet" / f"{n}.parquet",
            "treasure_log",
            [make_log_row(n, day(1))],
        )
        summary_df = streams.stream_log_ingest(
            spark, str(tmp_path), store.root, batches=2
        )
        assert_rows(summary_df.select("accepted"), [(n,)])
    assert spark.read.parquet(f"{store.root}/treasure_log_feed").count() == 3


def test_hunter_name_uses_lowest_line_number_regardless_of_arrival_order(
    store, deliver
):
    for line_no in (3, 1, 2):
        feed_df = deliver(
            "graph_csv", (line_no, day(1).date(), f"h,Name {line_no},l,t,c,k")
        )
        run_stream_to_completion(
            feed_df, store, partial(load.streamed_graph_changes, store)
        )
    assert_rows(store.read(load.HUNTERS), [("h", "Name 1", 1)])


@pytest.mark.parametrize("kind", ["trips", "rain"])
def test_single_day_batch_avoids_full_state_scan(spark, sources, store, kind):
    def make_batch(log_ids: range, days: float):
        rows = [
            make_log_row(n, day(days * n / len(log_ids)), hunter=n % 200)
            for n in log_ids
        ]
        epochs = [
            int(day(day_number).replace(tzinfo=UTC).timestamp())
            for day_number in range(int(days) + 1)
        ]
        responses = [
            (log_ids[0] + n, 1.0, 1.0, epoch, epoch + 86_400, 3_600, [0.2] * 24)
            for n, epoch in enumerate(epochs)
        ]
        feed_dfs = create_small_df(
            spark, rows, SCHEMAS["treasure_log"]
        ), create_small_df(spark, responses, SCHEMAS["rain_response"])
        return materialize(union_feeds(*feed_dfs))

    rain_job = partial(rain.rain_match_changes, store, rain.treasure_positions(sources))
    job = rain_job if kind == "rain" else partial(trips.trip_changes, store)
    store.commit(*job(make_batch(range(100, 60_100), 365)), check=False)
    single_day_df = make_batch(range(20), 0.4)
    with work_done(spark) as metrics:
        store.commit(*job(single_day_df), check=False)
    assert metrics.rows_read < 20_000


def test_only_logs_over_two_days_late_go_to_late_logs_table(sources, store, deliver):
    feed_df = deliver(
        "treasure_log",
        make_log_row(1, day(1), received=day(3)),
        make_log_row(2, day(1), received=day(3.0001)),
    )
    run_stream_to_completion(
        feed_df, store, partial(logs.daily_city_changes, sources, store)
    )
    assert_rows(
        store.read(logs.DAILY_CITY_FINDS), [(binary_id(1), day(1).date(), 1, 1)]
    )
    assert_rows(store.read(logs.LATE_LOGS).select("id"), [(binary_id(2),)])


def test_late_find_backdates_promotion(store, deliver):
    for days, log_type, expected in [
        ([1], 0, (0, "Starter", None, None)),
        ([5, 6, 7, 8], 2, (4, "Professional", day(8), day(8))),
        ([2, 8], 2, (5, "Professional", day(7), day(8))),
    ]:
        feed_df = deliver(
            "treasure_log", *(make_log_row(n, day(n), kind=log_type) for n in days)
        )
        run_stream_to_completion(
            feed_df, store, partial(logs.hunter_level_changes, store)
        )
        assert_rows(
            store.read(logs.HUNTER_LEVELS).drop("hunter_id", "first_finds"), [expected]
        )


def test_late_log_merges_two_trips(store, deliver):
    def at_hour(hour: int):
        return day(1) + timedelta(hours=hour)

    for hours, expected in [
        (
            [3, 9],
            [(at_hour(3), at_hour(3), 1, 1, 1), (at_hour(9), at_hour(9), 1, 1, 1)],
        ),
        (
            [0, 6, 13],
            [(at_hour(0), at_hour(9), 4, 4, 2), (at_hour(13), at_hour(13), 1, 1, 1)],
        ),
    ]:
        feed_df = deliver(
            "treasure_log",
            *(make_log_row(hour, at_hour(hour), treasure=hour % 2) for hour in hours),
        )
        run_stream_to_completion(feed_df, store, partial(trips.trip_changes, store))
        assert_rows(
            store.read(trips.TRIPS).drop("hunter_id", "first_date", "last_date"),
            expected,
        )


def test_late_move_supersedes_stored_address_version(sources, store, deliver):
    for moves, expected in [
        ([(1, 1, 2), (2, 2, 9)], [(day(9), None, binary_id(2), True)]),
        ([(3, 2, 5), (4, 7, 6)], [(day(5), None, binary_id(2), True)]),
    ]:
        feed_df = deliver(
            "user_move",
            *(
                (move_id, binary_id(1), binary_id(city), day(move_day))
                for move_id, city, move_day in moves
            ),
        )
        run_stream_to_completion(
            feed_df, store, partial(addresses.address_changes, sources, store)
        )
        assert_rows(store.read(addresses.ADDRESS_HISTORY).drop("user_id"), expected)
    assert_rows(
        store.read(addresses.MOVE_REJECTS).select("move_id", "reason"),
        [(4, "unknown_city")],
    )


def test_rain_match_is_updated_only_by_newer_response(sources, store, deliver):
    def make_response_rows(response_id: int, amount: float | None) -> list[tuple]:
        return [(response_id, 1.0, 1.0, 1_609_502_400, 1_609_506_000, 3_600, [amount])]

    job = partial(rain.rain_match_changes, store, rain.treasure_positions(sources))
    matches = []
    for new_logs, responses in [
        ([make_log_row(1, day(1.01))], make_response_rows(5, 0.3)),
        ([], make_response_rows(8, None)),
        ([], make_response_rows(6, 0.0)),
    ]:
        run_stream_to_completion(
            union_feeds(
                deliver("treasure_log", *new_logs), deliver("rain_response", *responses)
            ),
            store,
            job,
        )
        matches += collect_rows(
            store.read(rain.RAIN_MATCHES).select("response_id", "weather")
        )
    assert matches == [(5, "Rain"), (8, "Unknown"), (8, "Unknown")]


def test_streaming_into_batch_loaded_fact_table_fails(spark, tmp_path, store):
    source_dir = write_sources(tmp_path, **make_minimal_tables())
    warehouse.warehouse_build(spark, source_dir, store.root)
    with pytest.raises(StreamingQueryException, match="loaded in a batch"):
        streams.stream_found_facts(spark, source_dir, store.root)
