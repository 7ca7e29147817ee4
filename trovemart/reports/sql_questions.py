"""The thirteen standard questions as Spark SQL queries over the star schema.

``{found_fact}``, ``{date_dim}``, ``{type_dim}`` and ``{rain_dim}`` are placeholders for its tables. The user's
experience level is denormalized onto the fact table, so no query has to join the only large dimension.
"""

from __future__ import annotations

from typing import NamedTuple

from trovemart.functions.classes import MEDIUM_DESCRIPTION, RAIN


class Question(NamedTuple):
    """An aggregation by ``group``: the mean of ``measure`` if set, otherwise a count, aliased as ``answer``."""

    group: str
    measure: str | None = None
    answer: str = "finds"


QUESTIONS = {
    "finds_by_weekday": Question("day_of_week"),
    "finds_by_week": Question("week"),
    "finds_by_month": Question("month"),
    "finds_by_season": Question("season"),
    "finds_by_weather": Question("weather"),
    "search_time_by_experience": Question(
        "experience_level", "search_time", "avg_search_time"
    ),
    "search_time_by_weather": Question("weather", "search_time", "avg_search_time"),
    "search_time_by_description": Question("bucket", "search_time", "avg_search_time"),
    "stages_by_experience": Question("experience_level", "total_stages", "avg_stages"),
    "stages_by_difficulty": Question("difficulty", "total_stages", "avg_stages"),
    "rain_share_by_terrain": Question("terrain", "in_rain", "rain_share"),
    "difficulty_by_weekday": Question("day_of_week", "difficulty", "avg_difficulty"),
    "difficulty_by_container": Question("size", "difficulty", "avg_difficulty"),
}
# This question's mean is a decimal. Spark rounds division of maximum-precision decimals to six places.
_ROUNDED = "search_time_by_description"
TOTAL_TYPE = "decimal(38,2)"
_CALENDAR_PARTS = ("week", "month", "season")

# Facts joined to three dimensions that are small enough to broadcast: one row per day, 300 rows and 3 rows.
FINDS = f"""
    SELECT /*+ BROADCAST(d, t, r) */ *, int(weather_key = {RAIN}) AS in_rain,
           CASE WHEN description_length < {MEDIUM_DESCRIPTION[0]} THEN 'Short'
                WHEN description_length <= {MEDIUM_DESCRIPTION[1]} THEN 'Medium' ELSE 'Long' END AS bucket
    FROM {{found_fact}} f
    JOIN {{date_dim}} d USING (date_key)
    JOIN {{type_dim}} t USING (type_key)
    JOIN {{rain_dim}} r USING (weather_key)"""


def question_sql(name: str) -> str:
    """Build the query for a single question, selecting its grouping column and answer."""
    group, measure, alias = QUESTIONS[name]
    agg_expr = _answer_sql(name, "count(*)", f"CAST(sum({measure}) AS {TOTAL_TYPE})")
    return f"SELECT {group}, {agg_expr} AS {alias} FROM ({FINDS}) GROUP BY {group}"


def totals_sql(weight: str = "1") -> str:
    """Build a single-scan query that returns ``question, group_value, facts, total`` for all questions.

    Facts are weighted by ``weight`` and pre-aggregated to under 20,000 rows before being expanded per question.
    """
    other_cols = sorted(
        {question.group for question in QUESTIONS.values()} - {*_CALENDAR_PARTS}
    )
    measures = sorted({question.measure for question in QUESTIONS.values()} - {None})
    sums = ", ".join(
        f"CAST(sum({weight} * {name}) AS {TOTAL_TYPE}) AS sum_{name}"
        for name in measures
    )
    stack_args = ", ".join(
        f"'{name}', string({group}), CAST({f'sum_{measure}' if measure else 0} AS {TOTAL_TYPE})"
        for name, (group, measure, _) in QUESTIONS.items()
    )
    return f"""
    SELECT question, group_value, sum(facts) AS facts, sum(total) AS total
    FROM (SELECT facts, stack({len(QUESTIONS)}, {stack_args}) AS (question, group_value, total)
          FROM (SELECT {", ".join([*_CALENDAR_PARTS, *other_cols])}, sum({weight}) AS facts, {sums}
                FROM ({FINDS})
                GROUP BY GROUPING SETS (({", ".join(_CALENDAR_PARTS)}), ({", ".join(other_cols)}))))
    WHERE group_value IS NOT NULL
    GROUP BY question, group_value"""


def _answer_sql(name: str, count: str, total: str) -> str:
    if QUESTIONS[name].measure is None:
        return count
    return (
        f"CAST({total} / {count} AS decimal(14,6))"
        if name == _ROUNDED
        else f"double({total}) / {count}"
    )


# SQL expression that computes the answer from a row of the totals query.
ANSWER = "CASE question {} END".format(
    " ".join(
        f"WHEN '{name}' THEN double({_answer_sql(name, 'facts', 'total')})"
        for name in QUESTIONS
    )
)
ALL_ANSWERS = (
    f"SELECT question, group_value, facts, {ANSWER} AS answer FROM ({totals_sql()})"
)
