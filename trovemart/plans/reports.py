"""Report jobs that answer business questions.

Reports on the fact table accept the ``store_dir`` of an existing warehouse. If it is omitted, they derive the facts
from the source tables on the fly without persisting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trovemart.functions.text import hex_encode_ids
from trovemart.reports import hunters, questions, rain, sketches, treasures
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.history import build_user_history
from trovemart.warehouse.star import open_star
from trovemart.warehouse.tables import CITY_DAILY_RAIN
from trovemart.warehouse.weather import build_weather_history


def finds_by_weekday(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count finds per day of the week."""
    return questions.finds_by_calendar(
        open_star(spark, source_dir, store_dir), "day_of_week"
    )


def finds_by_week(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count finds per ISO week of the year."""
    return questions.finds_by_calendar(open_star(spark, source_dir, store_dir), "week")


def finds_by_month(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count finds per month of the year."""
    return questions.finds_by_calendar(open_star(spark, source_dir, store_dir), "month")


def finds_by_season(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count finds per season."""
    return questions.finds_by_calendar(
        open_star(spark, source_dir, store_dir), "season"
    )


def finds_by_weather(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count finds per weather condition (rain, no rain or unknown)."""
    return questions.finds_by_weather(open_star(spark, source_dir, store_dir))


def search_time_by_experience(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average search time per experience level."""
    return questions.search_time_by_experience(open_star(spark, source_dir, store_dir))


def search_time_by_weather(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average search time per weather condition."""
    return questions.search_time_by_weather(open_star(spark, source_dir, store_dir))


def search_time_by_description(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average search time per description length bucket."""
    return questions.search_time_by_description(open_star(spark, source_dir, store_dir))


def stages_by_experience(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average stage count of found treasures per experience level."""
    return questions.stages_by_experience(open_star(spark, source_dir, store_dir))


def stages_by_difficulty(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average stage count of found treasures per difficulty rating."""
    return questions.stages_by_difficulty(open_star(spark, source_dir, store_dir))


def rain_share_by_terrain(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the share of finds made in the rain per terrain rating."""
    return questions.rain_share_by_terrain(open_star(spark, source_dir, store_dir))


def difficulty_by_weekday(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average difficulty of found treasures per day of the week."""
    return questions.difficulty_by_weekday(open_star(spark, source_dir, store_dir))


def difficulty_by_container(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the average difficulty of found treasures per container size."""
    return questions.difficulty_by_container(open_star(spark, source_dir, store_dir))


def finds_calendar_rollup(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report finds, hunters and search time by year, season, month and weekday, with subtotals."""
    return questions.calendar_rollup(open_star(spark, source_dir, store_dir))


def question_margins(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Answer all business questions that compare means in a single pass, with 95% margins of error."""
    return questions.means_with_margins(open_star(spark, source_dir, store_dir))


def approx_search_time_quantiles(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate search time quantiles per experience level and difficulty rating."""
    return sketches.search_time_quantiles(open_star(spark, source_dir, store_dir))


def find_rate_home_vs_away(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare find rates inside and outside the hunter's home city."""
    return hunters.home_and_away_rates(Sources.parquet(spark, source_dir))


def travel_distance_by_experience(
    spark: SparkSession, source_dir: str, far_km: float = 100.0
) -> DataFrame:
    """Report travel distance per experience level, measured from the hunter's home at the time of each find."""
    return hunters.travel_distances(Sources.parquet(spark, source_dir), far_km)


def country_leaderboard(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top hunters per country and year by the number of distinct treasures found in that country."""
    return hex_encode_ids(
        hunters.leaderboard(Sources.parquet(spark, source_dir), places)
    )


def hunter_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly hunter retention, with cohorts defined by the month of the first find."""
    return hunters.cohort_retention(Sources.parquet(spark, source_dir).treasure_log)


def level_population_by_month(
    spark: SparkSession,
    source_dir: str,
    first_month: str = "2020-01-01",
    last_month: str = "2022-01-01",
) -> DataFrame:
    """Count users per home country and experience level at the start of each month."""
    return hunters.level_population(
        build_user_history(Sources.parquet(spark, source_dir)), first_month, last_month
    )


def dedicator_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate visits and finds per treasure owner, excluding the owner's own logs."""
    return hex_encode_ids(treasures.owner_summary(Sources.parquet(spark, source_dir)))


def possibly_missing_treasures(
    spark: SparkSession, source_dir: str, min_hunters: int = 3
) -> DataFrame:
    """Flag treasures with unsuccessful visits from at least ``min_hunters`` hunters since the last find."""
    return hex_encode_ids(
        treasures.possibly_missing(Sources.parquet(spark, source_dir), min_hunters)
    )


def find_rate_by_rainfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the find rate per rainfall amount in the busiest cities."""
    sources = Sources.parquet(spark, source_dir)
    return rain.find_rate_by_rainfall(sources, build_weather_history(sources))


def finds_per_rain_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the finds per wet hour with those per dry hour in the busiest cities."""
    sources = Sources.parquet(spark, source_dir)
    return hex_encode_ids(rain.finds_per_hour(sources, build_weather_history(sources)))


def city_daily_rain(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate all stored weather series into daily rainfall per city and save the result."""
    store = Store(spark, store_dir)
    store.commit(
        CITY_DAILY_RAIN.replace(rain.daily_rain(Sources.parquet(spark, source_dir))),
        check=False,
    )
    return hex_encode_ids(store.read(CITY_DAILY_RAIN))


def approx_distinct_hunters(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save a distinct-count sketch of hunters per country and month, then merge the sketches to estimate all totals."""
    store = Store(spark, store_dir)
    store.commit(
        sketches.HUNTER_SKETCHES.replace(
            sketches.hunter_sketches(Sources.parquet(spark, source_dir))
        )
    )
    return sketches.distinct_hunters(store.read(sketches.HUNTER_SKETCHES))


def approx_country_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of hunters shared by each pair of countries."""
    return sketches.country_overlap(Sources.parquet(spark, source_dir))


def approx_busiest_cities(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Identify heavy-hitter cities by estimated share of raw log rows, as candidates for weather coverage."""
    return hex_encode_ids(
        sketches.heavy_cities(Sources.parquet(spark, source_dir), min_share)
    )
