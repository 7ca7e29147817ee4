"""Forecast each active city's daily finds.

Most cities have too few finds to estimate their own weekly or yearly seasonality, so the forecast is top-down. The
total across all cities is forecast from its recent level, day-of-week effects and the same weeks in all previous
years, then allocated by each city's share. Shares use the full history, with recent finds weighted more heavily.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_date
from trovemart.models.scores import log_model_score
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize, materialize_with_metrics
from trovemart.sources.store import Store, Table
from trovemart.warehouse.logs import (
    filter_found_logs,
    get_logs_with_treasure,
    filter_timestamped_logs,
)

# The seasonal period is 52 weeks and the level window is four, so both contain every weekday equally often.
SEASONAL_PERIOD_DAYS = 364
LEVEL_DAYS = 28
# Half-life in days, and lower bound, of a find's exponentially decaying weight in its city's share.
SHARE_HALF_LIFE, SHARE_FLOOR = 120, 0.01
BASELINE_DAYS = 30
# Pseudo-count that shrinks the weekday and seasonal factors towards 1 when data is sparse.
PRIOR_FINDS = 50
SEASONAL_BOUNDS = (0.5, 2.0)

CITY_FORECASTS = Table(
    "city_forecasts", "city_id binary, date date, actual bigint, forecast double"
)


def count_daily_finds(sources: Sources, start_date: str) -> DataFrame:
    """Return daily counts as ``city_id, day, finds``, where day 0 is ``start_date``."""
    day = F.datediff(calendar_date(F.col("log_time")), F.lit(start_date))
    finds = filter_found_logs(filter_timestamped_logs(sources.treasure_log)).withColumn(
        "day", day
    )
    with_city = get_logs_with_treasure(finds, sources, "city_id", "day").filter(
        "city_id IS NOT NULL"
    )
    return with_city.groupBy("city_id", "day").agg(F.count("*").alias("finds"))


def forecast_daily_totals(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` daily totals. ``history`` must cover a whole number of weeks, at least four."""
    weekday_totals = history.reshape(-1, 7).sum(axis=0) + PRIOR_FINDS
    forecast = history[-LEVEL_DAYS:].mean() * np.resize(
        weekday_totals / weekday_totals.mean(), horizon
    )
    # Element i is the four-week total starting at day i of the history. The last one gives the current level.
    rolling_sums = np.convolve(history, np.ones(LEVEL_DAYS), "valid")
    lag_indices = np.arange(
        len(rolling_sums) - 1 - SEASONAL_PERIOD_DAYS, -1, -SEASONAL_PERIOD_DAYS
    )
    lag_indices = lag_indices[rolling_sums[lag_indices] > 0]
    seasonal_sums = rolling_sums.take(
        lag_indices[:, None] + np.arange(horizon) + LEVEL_DAYS // 2, mode="clip"
    ).sum(axis=0)
    return forecast * np.clip(
        (seasonal_sums + PRIOR_FINDS) / (rolling_sums[lag_indices].sum() + PRIOR_FINDS),
        *SEASONAL_BOUNDS,
    )


def forecast_cities(
    sources: Sources,
    store: Store,
    start_date: str,
    horizon: int = 28,
    min_finds: int = 50,
) -> None:
    """Forecast ``horizon`` days from ``start_date`` using only earlier finds, and store the forecasts with actuals."""
    daily_finds = materialize(count_daily_finds(sources, start_date))
    day, finds = F.col("day"), F.col("finds")
    # Safe to collect: there is one row per day, regardless of the number of logs.
    totals_by_day = dict(
        daily_finds.filter(day < 0).groupBy("day").sum("finds").collect()
    )
    history = np.zeros(-7 * (min([*totals_by_day, -LEVEL_DAYS]) // 7))
    history[list(totals_by_day)] = list(totals_by_day.values())
    weights = np.maximum(
        2 ** (np.arange(-len(history), 0) / SHARE_HALF_LIFE), SHARE_FLOOR
    )
    weighted_total = float(history @ weights) or 1.0

    # Decimal sums are independent of row order, so reruns produce identical forecasts.
    weighted_finds = (
        finds * F.greatest(F.pow(2, day / SHARE_HALF_LIFE), F.lit(SHARE_FLOOR))
    ).cast("decimal(28,8)")
    city_stats = (
        daily_finds.filter(day < 0)
        .groupBy("city_id")
        .agg(
            F.sum(finds).alias("finds"),
            (F.sum(weighted_finds) / weighted_total).alias("share"),
            (F.sum(F.when(day >= -BASELINE_DAYS, finds)) / BASELINE_DAYS).alias(
                "baseline"
            ),
        )
        .filter(finds >= min_finds)
    )
    totals = F.posexplode(
        F.lit(forecast_daily_totals(history, horizon).tolist())
    ).alias("day", "total")
    city_days = (
        city_stats.select("city_id", "share", "baseline", totals)
        .join(daily_finds, ["city_id", "day"], "left")
        .fillna(0)
    )
    forecasts = city_days.withColumns(
        {
            "date": F.date_add(F.lit(start_date), day),
            "actual": finds,
            "forecast": F.expr("share * total"),
        }
    )

    squared_errors = (
        F.sum((F.col(name) - F.col("actual")) ** 2) for name in ("forecast", "baseline")
    )
    forecasts, *scores = materialize_with_metrics(forecasts, *squared_errors)
    score_upsert = log_model_score(
        store.spark, "city_finds_forecast", "squared_error", *scores
    )
    store.commit(CITY_FORECASTS.replace(forecasts), score_upsert, check=False)
