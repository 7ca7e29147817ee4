"""Standard reports on when, how quickly and under what conditions treasures are found.

Each report takes a stored or derived star schema. Groups with no facts are omitted, and treasures are weighted by
their number of finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_labels
from trovemart.functions.classes import RAIN, description_bucket
from trovemart.warehouse.star import Star

# Questions that compare a mean across groups, mapped to (grouping column, measure column).
COMPARISONS = {
    "search_time_by_experience": ("experience_level", "search_time"),
    "search_time_by_weather": ("weather", "search_time"),
    "search_time_by_description": ("bucket", "search_time"),
    "stages_by_experience": ("experience_level", "total_stages"),
    "stages_by_difficulty": ("difficulty", "total_stages"),
    "rain_share_by_terrain": ("terrain", "in_rain"),
    "difficulty_by_weekday": ("day_of_week", "difficulty"),
    "difficulty_by_container": ("size", "difficulty"),
}
# Z-score for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def finds_by_calendar(star: Star, date_part: str) -> DataFrame:
    """Count finds across all years, grouped and sorted by ``day_of_week``, ``week``, ``month`` or ``season``."""
    return _count_finds_by(star, date_part).orderBy(date_part)


def finds_by_weather(star: Star) -> DataFrame:
    """Count finds per weather category: rain, dry or unknown."""
    return _count_finds_by(star, "weather")


def search_time_by_experience(star: Star) -> DataFrame:
    """Return the mean search time in seconds per experience level at the time of the find, slowest first."""
    return _mean_by(star, "experience_level", "search_time", "avg_search_time").orderBy(
        F.desc("avg_search_time")
    )


def search_time_by_weather(star: Star) -> DataFrame:
    """Return the mean search time in seconds per weather category."""
    return _mean_by(star, "weather", "search_time", "avg_search_time")


def search_time_by_description(star: Star) -> DataFrame:
    """Return the mean search time in seconds, to six decimal places, for short, medium and long descriptions."""
    bucket = description_bucket(F.col("description_length")).alias("bucket")
    # Spark averages low-precision decimals in floating point; sum / count keeps exact decimal arithmetic.
    mean = (F.sum("search_time") / F.count("*")).cast("decimal(14,6)")
    return (
        star.facts("description_length", "search_time")
        .groupBy(bucket)
        .agg(mean.alias("avg_search_time"))
    )


def stages_by_experience(star: Star) -> DataFrame:
    """Return the mean number of stages per experience level at the time of the find."""
    return _mean_by(star, "experience_level", "total_stages", "avg_stages")


def stages_by_difficulty(star: Star) -> DataFrame:
    """Return the mean number of stages per difficulty."""
    return _mean_by(star, "difficulty", "total_stages", "avg_stages")


def rain_share_by_terrain(star: Star) -> DataFrame:
    """Return the share of finds made in rain per terrain. Unknown weather counts as no rain."""
    share = F.count_if(F.col("weather_key") == RAIN) / F.count("*")
    return (
        star.facts("terrain", "weather_key")
        .groupBy("terrain")
        .agg(share.alias("rain_share"))
    )


def difficulty_by_weekday(star: Star) -> DataFrame:
    """Return the mean difficulty per weekday, starting with Monday (0)."""
    return _mean_by(star, "day_of_week", "difficulty", "avg_difficulty").orderBy(
        "day_of_week"
    )


def difficulty_by_container(star: Star) -> DataFrame:
    """Return the mean difficulty per final container size."""
    return _mean_by(star, "size", "difficulty", "avg_difficulty")


def calendar_rollup(star: Star) -> DataFrame:
    """Finds, distinct hunters and mean search time by year, season, month and weekday, with subtotals."""
    labels = calendar_labels(F.col("date"))
    grain_cols = ("year", "month", "day_of_week", "user_id")
    # Pre-aggregate per hunter so that fewer rows are labeled and expanded to the five rollup levels.
    per_hunter = (
        star.facts(*grain_cols, "date", "search_time")
        .groupBy(*grain_cols)
        .agg(
            F.count("*").alias("finds"),
            F.sum("search_time").alias("seconds"),
            F.min("date").alias("date"),
        )
    )
    totals = (
        per_hunter.withColumns(labels)
        .rollup(*labels)
        .agg(
            F.sum("finds").alias("finds"),
            F.count_distinct("user_id").alias("hunters"),
            (F.sum("seconds").cast("double") / F.sum("finds")).alias("avg_search_time"),
        )
    )
    return totals.filter("finds > 0").fillna("All", list(labels))


def means_with_margins(star: Star) -> DataFrame:
    """Return ``question, answer, finds, mean, margin`` for every group in :data:`COMPARISONS`, in a single pass.

    The margin of error assumes independent finds, so it is a lower bound. It is null for groups with one find.
    """
    group_cols, measures = (
        sorted(set(columns)) for columns in zip(*COMPARISONS.values())
    )
    derived = {
        "bucket": description_bucket(F.col("description_length")),
        "in_rain": F.col("weather_key") == RAIN,
    }
    facts = star.facts(
        *sorted({*group_cols, *measures} - derived.keys()),
        "description_length",
        "weather_key",
    )
    # Pre-aggregate on all grouping columns (under 20,000 combinations), so only those rows are expanded per question.
    sums = map(
        "struct(sum(double({0})) AS total, sum(pow(double({0}), 2)) AS squares) AS {0}_sums".format,
        measures,
    )
    pre_agg = (
        facts.withColumns(derived)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("finds"), *map(F.expr, sums))
    )

    stack_args = ", ".join(
        f"'{question}', string({key}), {col}_sums"
        for question, (key, col) in COMPARISONS.items()
    )
    totals = (
        pre_agg.selectExpr(
            f"stack({len(COMPARISONS)}, {stack_args}) AS (question, answer, sums)",
            "finds",
        )
        .groupBy("question", "answer")
        .agg(
            F.sum("finds").alias("finds"),
            F.sum("sums.total").alias("total"),
            F.sum("sums.squares").alias("squares"),
        )
    )
    variance = "try_divide(greatest(squares - total * total / finds, 0), finds - 1)"
    margin = f"{Z_SCORE_95} * sqrt({variance} / finds) AS margin"
    return totals.selectExpr(
        "question", "answer", "finds", "total / finds AS mean", margin
    ).sort("question", "answer")


def _count_finds_by(star: Star, group_col: str) -> DataFrame:
    return star.facts(group_col).groupBy(group_col).agg(F.count("*").alias("finds"))


def _mean_by(star: Star, group_col: str, measure: str, alias: str) -> DataFrame:
    return (
        star.facts(group_col, measure)
        .groupBy(group_col)
        .agg(F.avg(F.col(measure).cast("double")).alias(alias))
    )
