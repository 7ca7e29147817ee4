"""DuckDB reference queries that compute the expected results of the report jobs from the source tables."""

from __future__ import annotations

from trovemart.plans.warehouse_sql import (
    HISTORY,
    LOGS,
    MOVES,
    NUMBERED_FINDS,
    READINGS,
    facts,
    level_of,
    weather,
)


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between two table aliases with ``latitude`` and ``longitude``."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def enriched_facts(logs: str = "treasure_log") -> str:
    """Return a subquery of the facts derived from ``logs``, with the grouping columns used by the reports."""
    return f"""(
    SELECT *, (isodow(log_time) - 1)::INT AS day_of_week, (month(log_time) % 12 // 3 + 1)::INT AS season,
           weekofyear(log_time) AS week, month(log_time) AS month,
           ['Rain', 'No rain', 'Unknown'][weather_key + 1] AS weather,
           if(description_length < 20, 'Short', if(description_length > 40, 'Long', 'Medium')) AS bucket
    FROM {facts(logs)})"""


# isfinite is needed because file statistics exclude NaN, so DuckDB may skip the range checks and return NaN rows.
CITIES_WITH_COORDINATES = "(FROM city WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude))"
FACTS = enriched_facts()
LOGS_WITH_CITY = f"""(
    SELECT l.*, t.city_city_id AS city_id, t.owner_id, t.difficulty
    FROM {LOGS} l JOIN treasure t ON t.id = l.treasure_id)"""
_SEARCH_TIME = "avg(search_time::DOUBLE) AS avg_search_time"
_RATES = """count(*) AS logs, count(*) FILTER (log_type = 2) AS finds,
    count(*) FILTER (log_type = 2) / count(*) AS find_rate"""

FINDS_BY_WEEKDAY = (
    f"SELECT day_of_week, count(*) AS finds FROM {FACTS} GROUP BY 1 ORDER BY 1"
)
FINDS_BY_WEEK = f"SELECT weekofyear(log_time)::INT AS week, count(*) AS finds FROM {FACTS} GROUP BY 1 ORDER BY 1"
FINDS_BY_MONTH = f"SELECT month(log_time)::INT AS month, count(*) AS finds FROM {FACTS} GROUP BY 1 ORDER BY 1"
FINDS_BY_SEASON = f"SELECT season, count(*) AS finds FROM {FACTS} GROUP BY 1 ORDER BY 1"
FINDS_BY_WEATHER = f"SELECT weather, count(*) AS finds FROM {FACTS} GROUP BY 1"
SEARCH_TIME_BY_EXPERIENCE = (
    f"SELECT experience_level, {_SEARCH_TIME} FROM {FACTS} GROUP BY 1 ORDER BY 2 DESC"
)
SEARCH_TIME_BY_WEATHER = f"SELECT weather, {_SEARCH_TIME} FROM {FACTS} GROUP BY 1"
STAGES_BY_EXPERIENCE = (
    f"SELECT experience_level, avg(total_stages) AS avg_stages FROM {FACTS} GROUP BY 1"
)
STAGES_BY_DIFFICULTY = (
    f"SELECT difficulty, avg(total_stages) AS avg_stages FROM {FACTS} GROUP BY 1"
)
RAIN_SHARE_BY_TERRAIN = f"SELECT terrain, avg((weather = 'Rain')::INT) AS rain_share FROM {FACTS} GROUP BY 1"

DIFFICULTY_BY_WEEKDAY = f"""
    SELECT day_of_week, avg(difficulty) AS avg_difficulty FROM {FACTS} GROUP BY 1 ORDER BY 1"""

DIFFICULTY_BY_CONTAINER = f"""
    SELECT container_size AS size, avg(difficulty) AS avg_difficulty FROM {FACTS} GROUP BY 1"""

# Round the mean to six decimal places with integer arithmetic, because DuckDB divides decimals as floating point.
SEARCH_TIME_BY_DESCRIPTION = f"""
    SELECT bucket, ((sign(total) * ((2000000 * abs(total) + n) // (2 * n)))::BIGINT * 0.000001)::DECIMAL(14, 6)
           AS avg_search_time
    FROM (SELECT bucket, sum(search_time)::HUGEINT AS total, count(*) AS n FROM {FACTS} GROUP BY 1)"""

MEANS_WITH_MARGINS = f"""
    SELECT question, answer, count(*) AS finds, avg(value) AS mean, 1.96 * stddev_samp(value) / sqrt(count(*)) AS margin
    FROM {FACTS}, LATERAL (VALUES
        ('search_time_by_experience', experience_level, search_time::DOUBLE),
        ('search_time_by_weather', weather, search_time),
        ('search_time_by_description', bucket, search_time),
        ('stages_by_experience', experience_level, total_stages),
        ('stages_by_difficulty', difficulty::VARCHAR, total_stages),
        ('rain_share_by_terrain', terrain::VARCHAR, (weather = 'Rain')::INT),
        ('difficulty_by_weekday', day_of_week::VARCHAR, difficulty),
        ('difficulty_by_container', container_size::VARCHAR, difficulty)) q(question, answer, value)
    GROUP BY 1, 2"""

CALENDAR_ROLLUP = f"""
    SELECT coalesce(y, 'All') AS year, coalesce(s, 'All') AS season, coalesce(m, 'All') AS month,
           coalesce(d, 'All') AS weekday, count(*) AS finds, count(DISTINCT user_id) AS hunters, {_SEARCH_TIME}
    FROM (SELECT year(log_time)::VARCHAR AS y, ['Winter', 'Spring', 'Summer', 'Autumn'][season] AS s,
                 monthname(log_time) AS m, dayname(log_time) AS d, user_id, search_time FROM {FACTS})
    GROUP BY ROLLUP (y, s, m, d) HAVING count(*) > 0"""

HOME_AND_AWAY_RATES = f"""
    SELECT l.city_id = u.city_city_id AS is_home, {_RATES}
    FROM {LOGS_WITH_CITY} l JOIN user_table u ON u.id = l.hunter_id
    WHERE l.city_id IS NOT NULL AND u.city_city_id IS NOT NULL GROUP BY 1"""

TRAVEL_DISTANCES = f"""
    SELECT experience_level, count(*) AS finds, avg(km) AS avg_km, count(*) FILTER (km > 100) AS far_finds
    FROM (SELECT {level_of("total_found")} AS experience_level, {great_circle_km("h", "c")} AS km
          FROM {NUMBERED_FINDS} f
          ASOF LEFT JOIN {MOVES} m ON m.user_id = f.hunter_id AND m.moved_at <= f.log_time
          JOIN user_table u ON u.id = f.hunter_id JOIN treasure t ON t.id = f.treasure_id
          JOIN {CITIES_WITH_COORDINATES} h ON h.city_id = coalesce(m.city_id, u.city_city_id)
          JOIN {CITIES_WITH_COORDINATES} c ON c.city_id = t.city_city_id)
    GROUP BY 1"""

COUNTRY_LEADERBOARD = f"""
    SELECT country_code, year,
           row_number() OVER (PARTITION BY country_code, year ORDER BY treasures_found DESC, hunter_id)::INT
           AS position, hunter_id, treasures_found
    FROM (SELECT country_code, year(log_time)::INT AS year, hex(hunter_id) AS hunter_id,
                 count(DISTINCT treasure_id) AS treasures_found
          FROM {LOGS_WITH_CITY} l JOIN city USING (city_id) JOIN country ON code = country_code
          JOIN user_table u ON u.id = l.hunter_id
          WHERE log_type = 2 AND log_time IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10"""

COHORT_RETENTION = f"""
    WITH months AS (
        SELECT hunter_id, date_trunc('month', log_time)::DATE AS month,
               date_trunc('month', min(log_time) OVER (PARTITION BY hunter_id))::DATE AS cohort
        FROM {NUMBERED_FINDS})
    SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
           count(DISTINCT hunter_id) AS active_hunters, cohort_size,
           count(DISTINCT hunter_id) / cohort_size AS retention
    FROM months JOIN (SELECT cohort, count(DISTINCT hunter_id) AS cohort_size FROM months GROUP BY 1) USING (cohort)
    GROUP BY cohort, month, cohort_size"""

LEVEL_POPULATION = f"""
    SELECT day::DATE AS snapshot_date, coalesce(h.country, 'Unknown') AS country, experience_level, count(*) AS users
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) s(day)
    JOIN {HISTORY} h ON valid_from <= day AND (end_date IS NULL OR day < end_date)
    GROUP BY 1, 2, 3"""

OWNER_SUMMARY = f"""
    SELECT hex(t.owner_id) AS owner_id, count(DISTINCT t.id) AS owned, count(l.id) AS visits,
           count(*) FILTER (log_type = 2) AS finds, count(DISTINCT hunter_id) FILTER (log_type = 2) AS finders,
           count(DISTINCT t.id) - count(DISTINCT t.id) FILTER (log_type = 2) AS never_found,
           max(log_time) FILTER (log_type = 2) AS last_found
    FROM treasure t JOIN user_table u ON u.id = t.owner_id
    LEFT JOIN {LOGS} l ON l.treasure_id = t.id AND l.hunter_id <> t.owner_id
    GROUP BY t.owner_id"""

POSSIBLY_MISSING_TREASURES = f"""
    SELECT hex(treasure_id) AS treasure_id, hex(owner_id) AS owner_id, last_found, count(*) AS vain_visits,
           count(DISTINCT hunter_id) AS hunters, max(log_time) AS last_visit
    FROM (SELECT *, max(log_time) FILTER (log_type = 2) OVER (PARTITION BY treasure_id) AS last_found
          FROM {LOGS_WITH_CITY} WHERE log_time IS NOT NULL)
    WHERE log_type <> 2 AND (last_found IS NULL OR log_time > last_found)
    GROUP BY ALL HAVING hunters >= 3"""

FIND_RATE_BY_RAINFALL = f"""
    SELECT amount_of_rain, {_RATES}
    FROM {LOGS_WITH_CITY} l JOIN {weather()} w ON w.city_id = l.city_id AND w.log_time = date_trunc('hour', l.log_time)
    WHERE amount_of_rain IS NOT NULL GROUP BY 1"""

FINDS_PER_RAIN_HOUR = f"""
    SELECT hex(w.city_id) AS city_id, if(amount_of_rain >= 0.1, 'Rain', 'No rain') AS weather,
           count(DISTINCT w.log_time) AS hours, count(l.id) AS finds,
           count(l.id) / count(DISTINCT w.log_time) AS finds_per_hour
    FROM {weather()} w
    LEFT JOIN (FROM {LOGS_WITH_CITY} WHERE log_type = 2) l
           ON l.city_id = w.city_id AND date_trunc('hour', l.log_time) = w.log_time
    WHERE amount_of_rain IS NOT NULL AND w.log_time = date_trunc('hour', w.log_time) GROUP BY 1, 2"""

CITY_DAILY_RAIN = f"""
    SELECT hex(city_id) AS city_id, log_time::DATE AS date, count(*)::INT AS readings,
           (count(*) - count(amount_of_rain))::INT AS missing, count(*) FILTER (amount_of_rain >= 0.1)::INT AS wet,
           sum(amount_of_rain)::DECIMAL(12, 2) AS total_rain, max(amount_of_rain) AS peak_rain
    FROM {READINGS} GROUP BY 1, 2"""

# Exact reference results for the approximate reports.
EXACT_DISTINCT_HUNTERS = f"""
    SELECT coalesce(c, 'All') AS country_code, coalesce(m, 'All') AS month, count(DISTINCT hunter_id) AS hunters
    FROM (SELECT country_code AS c, strftime(log_time, '%Y-%m') AS m, hunter_id
          FROM {LOGS_WITH_CITY} JOIN city USING (city_id))
    WHERE c IS NOT NULL AND m IS NOT NULL AND hunter_id IS NOT NULL GROUP BY CUBE (c, m) HAVING count(*) > 0"""

EXACT_COUNTRY_OVERLAP = f"""
    WITH hunters AS (
        SELECT code, list(DISTINCT hunter_id) AS ids
        FROM {LOGS_WITH_CITY} JOIN city USING (city_id) JOIN country ON code = country_code
        WHERE hunter_id IS NOT NULL GROUP BY code)
    SELECT a.code AS country_a, b.code AS country_b, len(list_intersect(a.ids, b.ids)) AS shared_hunters
    FROM hunters a JOIN hunters b ON a.code < b.code"""

SORTED_SEARCH_TIMES = f"""
    SELECT experience_level, difficulty, list(search_time::DOUBLE ORDER BY search_time) AS times
    FROM {FACTS} GROUP BY 1, 2"""

HEAVY_CITIES = """
    SELECT hex(city_city_id) AS city_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM treasure_log l JOIN treasure t ON t.id = l.treasure_id WHERE city_city_id IS NOT NULL
    GROUP BY city_city_id QUALIFY estimated_rows >= 0.002 * total_rows"""
