"""Tests for rainfall time series and rain data providers."""

from __future__ import annotations

import io
import json
import urllib.parse
import urllib.request
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    day,
    binary_id,
    read_rows,
    make_minimal_tables,
    write_sources,
)
from trovemart.operators.frames import create_small_df
from trovemart.sources.operational import Sources
from trovemart.sources.rain_providers import (
    REQUEST_SCHEMA,
    RainUnavailableError,
    fetch_with_retries,
    json_archive_fetcher,
    remote_provider,
)
from trovemart.warehouse.readings import (
    LOCATION_KEY,
    extract_all_readings,
    split_into_daily_slices,
    lookup_readings_at,
)
from trovemart.warehouse.tables import RAIN_DIM, WEATHER_HISTORY
from trovemart.warehouse.weather import build_backfill_requests, load_weather


def reference_readings(source_dir: str) -> list[tuple]:
    readings = {}
    for response_id, latitude, longitude, start, end, step, rain in sorted(
        read_rows(source_dir, "rain_response")
    ):
        if None in (start, end, step, rain) or step < 1:
            continue
        for epoch, value in zip(range(start, end, step), rain):
            is_in_range = value is not None and abs(value) < 999.995
            amount = (
                Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_in_range
                else None
            )
            readings[
                latitude, longitude, datetime(1970, 1, 1) + timedelta(seconds=epoch)
            ] = (response_id, amount)
    return [(*key, *reading) for key, reading in readings.items()]


def make_flaky_service(call_log_dir, failures: int):
    """Return a provider that reports 0.5 mm every hour but fails the first ``failures`` calls for latitude 1.

    Each call appends one character to a per-latitude file in ``call_log_dir``.
    """

    def fetch(latitude, longitude, start_date, end_date):
        with open(call_log_dir / str(latitude), "a") as call_log:
            call_log.write("x")
            if latitude == 1 and call_log.tell() <= failures:
                raise TimeoutError("made up for the test")
        start_epoch = int(datetime(*start_date.timetuple()[:3], tzinfo=UTC).timestamp())
        hours = 24 * ((end_date - start_date).days + 1)
        return start_epoch, start_epoch + 3_600 * hours, 3_600, [0.5] * hours

    return remote_provider(fetch, connections=2)


@pytest.fixture
def requests(spark):
    return create_small_df(
        spark,
        [
            (binary_id(n), float(n), 0.0, date(2021, 1, 1), date(2021, 1, 2))
            for n in (1, 2)
        ],
        REQUEST_SCHEMA,
    )


def test_extracted_readings_match_reference_implementation(spark, awkward_dir):
    readings_df = extract_all_readings(
        Sources.parquet(spark, awkward_dir).rain_response
    )
    assert_rows(
        readings_df.select(*LOCATION_KEY, "log_time", "response_id", "amount_of_rain"),
        reference_readings(awkward_dir),
    )
    assert readings_df.filter("date != date(log_time)").isEmpty()


def test_reading_lookup_matches_only_exact_timestamps(spark, awkward_dir):
    expected = reference_readings(awkward_dir)
    lookup_keys = [
        (*location, time + timedelta(seconds=offset))
        for *location, time, _, _ in expected
        for offset in (-1, 0, 0, 1)
    ]
    lookup_keys_df = create_small_df(
        spark, lookup_keys, "latitude double, longitude double, log_time timestamp_ntz"
    )
    assert_rows(
        lookup_readings_at(
            lookup_keys_df,
            split_into_daily_slices(Sources.parquet(spark, awkward_dir).rain_response),
        ),
        expected,
    )


def test_only_failed_requests_are_retried(requests, tmp_path):
    responses_df = fetch_with_retries(
        make_flaky_service(tmp_path, failures=5), requests, backoff=0
    )
    assert responses_df.count() == responses_df.filter("size(rain) = 48").count() == 2
    assert [len((tmp_path / latitude).read_text()) for latitude in ("1.0", "2.0")] == [
        6,
        1,
    ]


def test_fetch_fails_after_five_retries(requests, tmp_path):
    with pytest.raises(RainUnavailableError, match="1 requests failed 6 times"):
        fetch_with_retries(
            make_flaky_service(tmp_path, failures=6), requests, backoff=0
        )


def test_backfill_adds_only_missing_hours(spark, tmp_path, store):
    noon_epoch = int(day(1).replace(tzinfo=UTC).timestamp())
    source_tables = make_minimal_tables(
        rain_response=[
            (1, 1.0, 1.0, noon_epoch, noon_epoch + 24 * 3_600, 3_600, [0.0] * 24)
        ]
    )
    sources = Sources.parquet(spark, write_sources(tmp_path, **source_tables))
    for _ in range(2):
        load_weather(sources, store)
    initial_rows = collect_rows(store.read(WEATHER_HISTORY))
    rain_dim_folders = store.folders(RAIN_DIM)
    assert len(initial_rows) == 24

    load_weather(
        sources,
        store,
        make_flaky_service(tmp_path, failures=1),
        build_backfill_requests(sources),
    )
    assert_rows(store.read(WEATHER_HISTORY).filter("id <= 24"), initial_rows)
    # The first day's log was already covered, so that day only has its 12 hours from noon; the other 11 days have all 24.
    assert store.read(WEATHER_HISTORY).count() == 12 + 11 * 24
    assert store.folders(RAIN_DIM) == rain_dim_folders
    assert_rows(store.read(RAIN_DIM), [(0, "Rain"), (1, "No rain"), (2, "Unknown")])


def test_archive_fetcher_requests_hourly_rain(monkeypatch):
    query_params = []

    def fake_urlopen(url, timeout):
        query_params.append(
            dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        )
        return io.StringIO(
            json.dumps({"hourly": {"time": [0, 3_600], "rain": [0.2, None]}})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    series = json_archive_fetcher("https://weather.invalid/archive")(
        1.5, -2.0, date(1970, 1, 1), date(1970, 1, 2)
    )
    assert series == (0, 7_200, 3_600, [0.2, None])
    assert (
        query_params[0].items()
        >= {"latitude": "1.5", "end_date": "1970-01-02", "hourly": "rain"}.items()
    )
