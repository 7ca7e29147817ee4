"""DuckDB reference queries that compute model features and baseline predictions from the source tables."""

from __future__ import annotations

from trovemart.plans.reports_sql import FACTS, LOGS_WITH_CITY

SEARCH_TIME_TERMS = f"""
    SELECT ln(search_time) AS log_search_time, 1 AS intercept, difficulty, terrain, container_size AS size,
           total_stages, ln(1 + description_length) AS log_description, weather_key = 0 AS rain,
           experience_level = 'Professional' AS professional, experience_level = 'Pirate' AS pirate
    FROM {FACTS} WHERE search_time > 0"""

BASELINE_PROBABILITIES = f"""
    WITH examples AS (
        SELECT hex(id) AS log_id, difficulty, log_type = 2 AS found, log_time < TIMESTAMP '2021-07-01' AS is_training
        FROM {LOGS_WITH_CITY} WHERE log_type IS NOT NULL AND log_time IS NOT NULL)
    SELECT log_id, found, (count(*) FILTER (is_training AND found) OVER alike + 1)
                          / (count(*) FILTER (is_training) OVER alike + 2) AS probability
    FROM examples WINDOW alike AS (PARTITION BY difficulty) QUALIFY NOT is_training"""

HUNTER_BEHAVIOUR = f"""
    SELECT hex(hunter_id) AS hunter_id, count(*) AS visits, count(*) FILTER (log_type = 2) / count(*) AS find_rate,
           avg(difficulty) AS avg_difficulty, avg((isodow(log_time) >= 6)::INT) AS weekend_share
    FROM {LOGS_WITH_CITY} WHERE hunter_id IS NOT NULL AND log_time IS NOT NULL AND difficulty BETWEEN 0 AND 4
    GROUP BY hunter_id HAVING visits >= 5"""

BASELINE_FORECASTS = f"""
    WITH daily AS (
        SELECT city_id, log_time::DATE AS date, count(*) AS finds
        FROM {LOGS_WITH_CITY} WHERE log_type = 2 AND city_id IS NOT NULL GROUP BY 1, 2),
    cities AS (
        SELECT city_id, coalesce(sum(finds) FILTER (date >= DATE '2021-11-01'), 0) / 30 AS forecast,
               DATE '2021-12-01' + unnest(range(28))::INT AS date
        FROM daily WHERE daily.date < DATE '2021-12-01' GROUP BY city_id HAVING sum(finds) >= 50)
    SELECT hex(city_id) AS city_id, date, coalesce(finds, 0) AS actual, forecast
    FROM cities LEFT JOIN daily USING (city_id, date)"""
