"""DuckDB reference queries that compute the expected final results of the streaming jobs from full source tables."""

from __future__ import annotations

from trovemart.plans.graph_sql import GRAPH_ELEMENTS
from trovemart.plans.reports_sql import LOGS_WITH_CITY
from trovemart.plans.warehouse_sql import (
    LOGS,
    MOVES,
    NUMBERED_FINDS,
    READINGS,
    level_of,
)

INGEST_SUMMARY = f"""
    SELECT received_at::DATE AS received_date, count(*) FILTER (is_valid) AS accepted,
           count(*) FILTER (is_valid IS NOT TRUE) AS quarantined,
           count(*) FILTER (is_valid AND received_at > log_time + INTERVAL 24 HOUR) AS late
    FROM (SELECT *, hunter_id IS NOT NULL AND treasure_id IS NOT NULL AND log_type IS NOT NULL
                    AND session_start <= log_time AS is_valid FROM {LOGS})
    GROUP BY 1"""

DAILY_CITY_FINDS = f"""
    SELECT hex(city_id) AS city_id, log_time::DATE AS date, count(*) AS visits,
           count(*) FILTER (log_type = 2) AS finds
    FROM {LOGS_WITH_CITY} WHERE city_id IS NOT NULL AND received_at <= log_time + INTERVAL 48 HOUR GROUP BY 1, 2"""

HUNTER_LEVELS = f"""
    SELECT hex(hunter_id) AS hunter_id, count(id) AS finds, {level_of("count(id)")} AS experience_level,
           max(log_time) FILTER (total_found IN (1, 4, 11)) AS level_since, max(log_time) AS last_find
    FROM (SELECT DISTINCT hunter_id FROM treasure_log WHERE hunter_id IS NOT NULL)
    LEFT JOIN {NUMBERED_FINDS} USING (hunter_id)
    GROUP BY 1"""

HUNTING_TRIPS = f"""
    SELECT hex(hunter_id) AS hunter_id, min(log_time) AS trip_start, max(log_time) AS trip_end, count(*) AS visits,
           count(*) FILTER (log_type = 2) AS finds, count(DISTINCT treasure_id) AS treasures
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY hunter_id ORDER BY log_time) AS trip
          FROM (SELECT *, log_time > lag(log_time) OVER (PARTITION BY hunter_id ORDER BY log_time)
                                     + INTERVAL 3 HOUR AS after_pause
                FROM {LOGS} WHERE hunter_id IS NOT NULL AND log_time IS NOT NULL))
    GROUP BY hunter_id, trip"""

# Materialize the logs with their city first; otherwise DuckDB joins them to the readings on the hour alone.
RAIN_MATCHES = f"""
    WITH placed AS MATERIALIZED {LOGS_WITH_CITY}
    SELECT hex(l.id) AS log_id, response_id, amount_of_rain,
           CASE WHEN amount_of_rain IS NULL THEN 'Unknown' WHEN amount_of_rain >= 0.1 THEN 'Rain'
                ELSE 'No rain' END AS weather
    FROM placed l JOIN {READINGS} r ON r.city_id = l.city_id AND r.log_time = date_trunc('hour', l.log_time)"""

ADDRESS_HISTORY = f"""
    SELECT hex(user_id) AS user_id, moved_at AS valid_from, lead(moved_at) OVER later AS end_date,
           hex(city_id) AS city_id, lead(moved_at) OVER later IS NULL AS is_active
    FROM (SELECT m.* FROM {MOVES} m JOIN user_table u ON u.id = m.user_id
          QUALIFY city_id IS DISTINCT FROM
                  coalesce(lag(city_id) OVER (PARTITION BY user_id ORDER BY moved_at), u.city_city_id))
    WINDOW later AS (PARTITION BY user_id ORDER BY moved_at)"""

CITY_REACH = f"""
    WITH elements AS ({GRAPH_ELEMENTS})
    SELECT l.dst AS city, count(DISTINCT l.src) AS treasures, count(DISTINCT s.src) AS hunters,
           count(DISTINCT c.dst) AS countries
    FROM elements l JOIN elements s ON s.dst = l.src JOIN elements c ON c.src = l.dst
    WHERE l.kind = 'LOCATED_IN' AND s.kind = 'SEEKS' AND c.kind = 'IN_COUNTRY'
    GROUP BY 1"""
