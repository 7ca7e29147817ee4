"""Exchangeable suppliers of rain series.

A provider maps a frame of requests (:data:`REQUEST`) to a frame of answers (:data:`ANSWER`). A request may get
several series or none. A failed request gets one row with an ``error``, and :func:`ask` tries it again.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trovemart.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_HOUR
from trovemart.operators.frames import union_all
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize_with_metrics

REQUEST_SCHEMA = (
    "city_id binary, latitude double, longitude double, start_date date, end_date date"
)
RESPONSE_SCHEMA = (
    f"{REQUEST_SCHEMA}, response_id bigint, start_epoch bigint, end_epoch bigint, step_seconds int, "
    "rain array<float>, error string"
)
RETRIES = 5
BACKOFF_SECONDS = 0.2

RainProvider = Callable[[DataFrame], DataFrame]
# (latitude, longitude, first date, last date) -> (start epoch, exclusive end epoch, step in seconds, values)
Fetch = Callable[
    [float, float, date, date], tuple[int, int, int, Sequence[float | None]]
]


class RainUnavailableError(RuntimeError):
    """Some ``requests`` still failed after their last retry. The others got these ``answers``."""

    def __init__(self, message: str, requests: DataFrame, answers: DataFrame):
        super().__init__(message)
        self.requests, self.answers = requests, answers


def stored_response_provider(responses: DataFrame) -> RainProvider:
    """Answer from a table of earlier responses: those for exactly the coordinates that touch the dates."""

    def answer(requests: DataFrame) -> DataFrame:
        first, last = (
            F.unix_date(name).cast("long") * SECONDS_PER_DAY
            for name in ("start_date", "end_date")
        )
        touches = (F.col("end_epoch") > first) & (
            F.col("start_epoch") < last + SECONDS_PER_DAY
        )
        answers = lookup_join(
            responses, requests, ["latitude", "longitude"], where=touches
        )
        return answers.withColumn("error", F.lit(None).cast("string"))

    return answer


def remote_provider(fetch: Fetch, connections: int = 4) -> RainProvider:
    """Call ``fetch`` on the executors, once per request and at most ``connections`` at a time."""

    def answer(requests: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    try:
                        series = fetch(
                            row["latitude"],
                            row["longitude"],
                            row["start_date"],
                            row["end_date"],
                        )
                        (
                            row["start_epoch"],
                            row["end_epoch"],
                            row["step_seconds"],
                            row["rain"],
                        ) = series
                        row["response_id"] = time.time_ns()
                    except (OSError, ValueError) as error:
                        row["error"] = repr(error)
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

        located = requests.select(*StructType.fromDDL(REQUEST_SCHEMA).names).dropna(
            subset=["latitude", "longitude"]
        )
        return located.repartition(connections, "city_id", "start_date").mapInArrow(
            call, schema
        )

    return answer


def json_archive_fetcher(url: str, timeout_seconds: float = 60) -> Fetch:
    """Fetch from a web archive that answers ``{"hourly": {"time": [epoch, ...], "rain": [mm, ...]}}``."""

    def fetch(latitude: float, longitude: float, start_date: date, end_date: date):
        place = {"latitude": latitude, "longitude": longitude}
        span = {"start_date": start_date, "end_date": end_date}
        query = urllib.parse.urlencode(
            {**place, **span, "hourly": "rain", "timeformat": "unixtime"}
        )
        with urllib.request.urlopen(
            f"{url}?{query}", timeout=timeout_seconds
        ) as response:
            hourly = json.load(response).get("hourly") or {}
        if not hourly.get("time"):
            raise ValueError("The answer holds no hourly series.")
        return (
            hourly["time"][0],
            hourly["time"][-1] + SECONDS_PER_HOUR,
            SECONDS_PER_HOUR,
            hourly["rain"],
        )

    return fetch


def web_provider(url: str | None) -> RainProvider | None:
    """The provider for a :func:`json_archive` at ``url``, if one is given."""
    return remote_provider(json_archive_fetcher(url)) if url else None


def fetch_with_retries(
    provider: RainProvider,
    requests: DataFrame,
    retries: int = RETRIES,
    backoff: float = BACKOFF_SECONDS,
) -> DataFrame:
    """All answers to the requests. Failed ones are repeated up to ``retries`` times, with doubling pauses.

    Answers are written out as they come, so neither a retry nor a later action asks for a series again.
    """
    answered = []
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        answers, failures, example = materialize_with_metrics(
            provider(requests), F.count("error"), F.min("error")
        )
        answered.append(answers.filter("error IS NULL").drop("error"))
        if not failures:
            return union_all(answered)
        requests = answers.filter("error IS NOT NULL").select(
            *StructType.fromDDL(REQUEST_SCHEMA).names
        )
    message = f"{failures} requests failed {retries + 1} times, one with {example}"
    raise RainUnavailableError(message, requests, union_all(answered))
