"""DuckDB reference queries over the source tables for the incremental jobs' expected results on an empty store."""

from __future__ import annotations

from trovemart.plans.published_sql import answers
from trovemart.plans.warehouse_sql import (
    LOGS,
    READINGS,
    DUPLICATE_LOGS,
    top_cities,
    facts,
    received_before,
)


def _enumerate_loads(*cutoffs: str) -> enumerate[str]:
    return enumerate([*map(received_before, cutoffs), "treasure_log"], 1)


ARCHIVED_DAYS = f"""
    SELECT received_at::DATE AS received_date, if(received_at < DATE '2021-12-01', 1, 2) AS load_no, count(*) AS logs,
           count(found_at) AS finds, count(DISTINCT hunter_id) FILTER (found_at IS NOT NULL) AS hunters,
           count(DISTINCT found_at::DATE) AS find_dates, min(found_at) AS earliest_find
    FROM (SELECT *, if(log_type = 2, log_time, NULL) AS found_at FROM {LOGS}) GROUP BY 1, 2"""

# The extra row holds only the earliest session start of all logs, because the calendar keeps its original start date.
_DEDUPLICATED_LOGS = f"""(
    SELECT * FROM treasure_log WHERE hex(id) NOT IN (SELECT log_id FROM ({DUPLICATE_LOGS}))
    UNION ALL BY NAME SELECT min(session_start) AS session_start FROM treasure_log)"""

FACT_CHANGES_AFTER_DEDUP = f"""
    SELECT hex(log_id) AS log_id,
           CASE WHEN s.user_id IS NULL THEN 'insert' WHEN t.user_id IS NULL THEN 'delete' ELSE 'update' END AS action,
           s.experience_level AS old_level, t.experience_level AS new_level,
           s.weather_key AS old_weather_key, t.weather_key AS new_weather_key
    FROM {facts()} s FULL JOIN {facts(_DEDUPLICATED_LOGS)} t USING (log_id)
    WHERE s.experience_level IS DISTINCT FROM t.experience_level OR s.weather_key IS DISTINCT FROM t.weather_key"""

ANSWERS_PER_LOAD = " UNION ALL ".join(
    f"SELECT {load_no} AS load_no, * FROM ({answers(logs)})"
    for load_no, logs in _enumerate_loads("2021-01-01", "2021-12-01")
)

_REQUIRED_DAYS = " UNION ALL ".join(
    f"""SELECT {load_no} AS load_no, city_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM {top_cities(logs)} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""
    for load_no, logs in _enumerate_loads("2020-04-01", "2021-01-01")
)

REQUESTED_SPANS = f"""
    WITH asked AS (SELECT city_id, day, min(load_no) AS load_no FROM ({_REQUIRED_DAYS}) GROUP BY ALL),
    runs AS (SELECT *, day - row_number() OVER (PARTITION BY city_id, load_no ORDER BY day)::INT AS run FROM asked)
    SELECT load_no, hex(d.city_id) AS city_id, min(day) AS start_date, max(day) AS end_date,
           count(log_time) AS readings, coalesce(sum(amount_of_rain), 0)::DECIMAL(18, 2) AS rain_total
    FROM runs d LEFT JOIN {READINGS} r ON r.city_id = d.city_id AND log_time::DATE = day
    GROUP BY load_no, d.city_id, run"""
