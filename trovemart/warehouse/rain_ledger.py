"""Cache rain provider responses in the store so that each city and date is requested only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trovemart.operators.skew import lookup_join
from trovemart.sources.rain_providers import (
    RainProvider,
    RainUnavailableError,
    fetch_with_retries,
)
from trovemart.sources.scratch import materialize_with_metrics
from trovemart.sources.store import Store
from trovemart.warehouse.readings import LOCATION_KEY
from trovemart.warehouse.tables import ANSWERED_SPANS, RAIN_ANSWERS, WEATHER_HISTORY


def find_missing_spans(requests: DataFrame, cached_spans: DataFrame) -> DataFrame:
    """Return each city's maximal date ranges that are requested but not cached. Skip cities without coordinates.

    Only span boundaries are processed, so there is at most one row per city and day.
    """

    def to_boundaries(
        spans: DataFrame, delta_column: str, *extra_columns: str
    ) -> DataFrame:
        deltas = f"stack(2, start_date, 1, date_add(end_date, 1), -1) AS (start_date, {delta_column})"
        return spans.selectExpr("city_id", deltas, *extra_columns)

    geocoded = requests.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    boundaries = to_boundaries(geocoded, "wanted", *LOCATION_KEY).unionByName(
        to_boundaries(cached_spans, "known"), allowMissingColumns=True
    )
    sums = (F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ("wanted", "known"))
    daily_deltas = boundaries.groupBy("city_id", "start_date").agg(
        *sums, *(F.max(name).alias(name) for name in LOCATION_KEY)
    )

    window = Window.partitionBy("city_id").orderBy("start_date")
    is_missing = (F.sum("wanted").over(window) > 0) & (F.sum("known").over(window) == 0)
    states = daily_deltas.withColumns(
        {
            "is_open": is_missing,
            **{name: F.max(name).over(window) for name in LOCATION_KEY},
        }
    )
    transitions = states.withColumn(
        "was_open", F.lag("is_open", default=False).over(window)
    ).filter("is_open != was_open")
    missing_spans = transitions.withColumn(
        "end_date", F.date_sub(F.lead("start_date").over(window), 1)
    ).filter("is_open")
    return missing_spans.select("city_id", *LOCATION_KEY, "start_date", "end_date")


def fetch_with_cache(
    store: Store,
    provider: RainProvider,
    requests: DataFrame,
    load_no: int | None = None,
) -> DataFrame:
    """Return responses for the requests, calling ``provider`` only for spans from :func:`find_missing_spans`.

    Responses, including empty ones, are committed immediately, even if another request fails permanently.
    """

    def cache_responses(spans: DataFrame, responses: DataFrame) -> None:
        store.commit(
            ANSWERED_SPANS.append(spans.withColumn("load_no", F.lit(load_no))),
            RAIN_ANSWERS.append(responses),
        )

    missing, missing_count = materialize_with_metrics(
        find_missing_spans(requests, store.read(ANSWERED_SPANS)), F.count("*")
    )
    if missing_count:
        try:
            cache_responses(missing, fetch_with_retries(provider, missing))
        except RainUnavailableError as error:
            cache_responses(
                missing.join(error.requests, ["city_id", "start_date"], "left_anti"),
                error.answers,
            )
            raise
    requested_spans = requests.selectExpr(
        "city_id", "start_date AS first", "end_date AS last"
    )
    overlaps = F.expr("start_date <= last AND first <= end_date")
    clipped_bounds = {
        "start_date": F.greatest("start_date", "first"),
        "end_date": F.least("end_date", "last"),
    }
    return lookup_join(
        store.read(RAIN_ANSWERS), requested_spans, "city_id", where=overlaps
    ).withColumns(clipped_bounds)


def compute_span_totals(store: Store) -> DataFrame:
    """Return the stored reading count and total rainfall for each requested span that has a ``load_no``."""
    spans = store.read(ANSWERED_SPANS).filter("load_no IS NOT NULL")
    daily = store.read(WEATHER_HISTORY).groupBy(
        F.col("city_id").alias("city"), F.expr("date(log_time) AS date")
    )
    daily = daily.agg(
        F.count("*").alias("readings"), F.sum("amount_of_rain").alias("rain")
    )
    joined = spans.join(
        daily, F.expr("city = city_id AND date BETWEEN start_date AND end_date"), "left"
    )
    totals = (
        "nvl(sum(readings), 0) AS readings",
        "CAST(nvl(sum(rain), 0) AS decimal(18,2)) AS rain_total",
    )
    return joined.groupBy(*spans.columns).agg(*map(F.expr, totals))
