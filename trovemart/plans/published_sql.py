"""DuckDB reference queries that compute the expected results of the published-table jobs from the source tables."""

from __future__ import annotations

from trovemart.plans.reports_sql import enriched_facts
from trovemart.plans.warehouse_sql import LOGS, facts, versions


def answers(logs: str = "treasure_log") -> str:
    """Return SQL that answers all thirteen business questions for ``logs``.

    The ``search_time_by_description`` mean is rounded to six decimal places using integer arithmetic.
    """
    return f"""
    SELECT question, group_value, facts,
           CASE WHEN question LIKE 'finds%' THEN facts
                WHEN question LIKE '%description'
                THEN sign(total) * ((2000000 * abs(total) + facts) // (2 * facts)) / 1e6
                ELSE total / facts END::DOUBLE AS answer
    FROM (SELECT q.name AS question, q.key AS group_value, count(*) AS facts, sum(q.value) AS total
          FROM (SELECT unnest([{", ".join(map(_entry, _QUESTIONS))}]) AS q FROM {enriched_facts(logs)})
          GROUP BY ALL)"""


def _entry(question: tuple[str, str, str]) -> str:
    return "{{name: '{}', key: {}::VARCHAR, value: ({})::BIGINT}}".format(*question)


_QUESTIONS = (
    ("finds_by_weekday", "day_of_week", "1"),
    *(
        (f"finds_by_{group_col}", group_col, "1")
        for group_col in ("week", "month", "season", "weather")
    ),
    ("search_time_by_experience", "experience_level", "search_time"),
    ("search_time_by_weather", "weather", "search_time"),
    ("search_time_by_description", "bucket", "search_time"),
    ("stages_by_experience", "experience_level", "total_stages"),
    ("stages_by_difficulty", "difficulty", "total_stages"),
    ("rain_share_by_terrain", "terrain", "weather = 'Rain'"),
    ("difficulty_by_weekday", "day_of_week", "difficulty"),
    ("difficulty_by_container", "container_size", "difficulty"),
)

ALL_ANSWERS = answers()

FINDS_BY_HOME = f"""
    SELECT country, is_dedicator, experience_level, count(*) AS finds, avg(search_time::DOUBLE) AS avg_search_time
    FROM {facts()} f JOIN {versions()} v USING (user_id, experience_level) GROUP BY ALL"""

FIND_RATE_BY_EXPERIENCE = f"""
    SELECT experience_level, count(*) AS logs, count(*) FILTER (log_type = 2) AS finds, finds / logs AS find_rate
    FROM {LOGS} l JOIN {versions()} v
      ON v.user_id = l.hunter_id AND valid_from <= session_start AND session_start < coalesce(end_date, 'infinity')
    GROUP BY 1"""
