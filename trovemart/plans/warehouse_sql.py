"""DuckDB reference queries that compute each warehouse job's expected output from the source tables."""

from __future__ import annotations


def versions(logs: str = "treasure_log", users: str = "user_table") -> str:
    """Return SQL for the user dimension. ``n`` is the ordinal of the find that starts each version."""
    return f"""(
    SELECT u.id AS user_id, u.first_name, u.last_name, c.city_name AS city, k.name AS country,
           CASE n WHEN 1 THEN 'Amateur' WHEN 4 THEN 'Professional' ELSE 'Pirate' END AS experience_level,
           EXISTS (FROM treasure t WHERE t.owner_id = u.id) AS is_dedicator,
           log_time AS valid_from,
           lead(log_time) OVER later - INTERVAL 1 MILLISECOND AS end_date,
           lead(n) OVER later IS NULL AS is_active, n
    FROM (SELECT hunter_id, log_time, row_number() OVER (PARTITION BY hunter_id ORDER BY log_time) AS n
          FROM (SELECT DISTINCT * FROM {logs}) WHERE log_type = 2 AND log_time IS NOT NULL) f
    JOIN {users} u ON u.id = f.hunter_id
    JOIN city c ON c.city_id = u.city_city_id
    JOIN country k ON k.code = c.country_code
    WHERE n IN (1, 4, 11)
    WINDOW later AS (PARTITION BY u.id ORDER BY n))"""


def top_cities(logs: str = "treasure_log") -> str:
    """Return SQL for the top ten cities by log count."""
    return f"""(
    SELECT c.city_id, count(DISTINCT l.id) AS logs, c.latitude, c.longitude,
           min(log_time)::DATE AS start_date, max(log_time)::DATE AS end_date
    FROM {logs} l JOIN treasure t ON t.id = l.treasure_id JOIN city c ON c.city_id = t.city_city_id
    WHERE log_time IS NOT NULL
    GROUP BY c.city_id, c.latitude, c.longitude ORDER BY logs DESC, c.city_id LIMIT 10)"""


READINGS = """(
    SELECT c.city_id, make_timestamp(second * 1000000) AS log_time, response_id,
           TRY_CAST(value::DOUBLE AS DECIMAL(5, 2)) AS amount_of_rain
    FROM (SELECT *, start_epoch + (generate_subscripts(rain, 1) - 1) * step_seconds AS second,
                 unnest(rain) AS value
          FROM rain_response WHERE step_seconds >= 1) r
    JOIN city c USING (latitude, longitude)
    WHERE second < end_epoch
    QUALIFY row_number() OVER (PARTITION BY c.city_id, second ORDER BY response_id DESC) = 1)"""


def weather(logs: str = "treasure_log") -> str:
    """Return SQL for the weather history of the top cities in ``logs``."""
    return f"""(
    SELECT city_id, log_time, amount_of_rain FROM {READINGS} r JOIN {top_cities(logs)} b USING (city_id)
    WHERE log_time::DATE BETWEEN start_date AND end_date)"""


LOGS = "(SELECT DISTINCT * FROM treasure_log)"
LINKED_STAGES = "(SELECT DISTINCT b.treasure_id, s.* FROM treasure_stages b JOIN stage s ON s.id = b.stages_id)"
TYPED_TREASURES = f"""(
    SELECT t.*, s.id AS stage_id, s.container_size, length(rtrim(s.description, ' '))::INT AS description_length,
           TRY_CAST(s.sequence_number::BIGINT + 1 AS INT) AS total_stages,
           CASE WHEN difficulty BETWEEN 0 AND 4 AND terrain BETWEEN 0 AND 4
                 AND container_size BETWEEN 0 AND 3 AND visibility BETWEEN 0 AND 2
                THEN 1 + 60 * difficulty + 12 * terrain + 3 * container_size + visibility END AS type_key
    FROM treasure t
    LEFT JOIN (FROM {LINKED_STAGES}
               QUALIFY row_number() OVER (PARTITION BY treasure_id ORDER BY sequence_number DESC NULLS LAST, id) = 1
              ) s ON s.treasure_id = t.id)"""


def finds_with_measures(logs: str = "treasure_log") -> str:
    """Return SQL for every find in ``logs``, with all fact columns except the user attributes."""
    return f"""(
    SELECT l.id AS log_id, l.hunter_id, l.log_time, t.id AS treasure_id, t.stage_id, t.difficulty, t.terrain,
           t.container_size, t.type_key, t.description_length, t.total_stages,
           CASE WHEN w.amount_of_rain >= 0.1 THEN 0 WHEN w.amount_of_rain < 0.1 THEN 1 ELSE 2 END AS weather_key,
           CASE WHEN l.log_time::DATE BETWEEN (SELECT min(session_start)::DATE FROM {logs}) AND DATE '2040-01-01'
                THEN strftime(l.log_time, '%Y%m%d')::INT END AS date_key,
           TRY_CAST(date_diff('second', date_trunc('second', session_start), date_trunc('second', l.log_time))
                    AS DECIMAL(10, 2)) AS search_time
    FROM (SELECT DISTINCT * FROM {logs}) l
    LEFT JOIN {TYPED_TREASURES} t ON t.id = l.treasure_id
    LEFT JOIN {weather(logs)} w ON w.city_id = t.city_city_id AND w.log_time = date_trunc('hour', l.log_time)
    WHERE log_type = 2)"""


_COMPLETE = """date_key IS NOT NULL AND type_key IS NOT NULL AND search_time IS NOT NULL
    AND description_length IS NOT NULL AND total_stages IS NOT NULL"""
_STRICTLY_INSIDE = """v.user_id = f.hunter_id AND v.valid_from < f.log_time
    AND (v.end_date IS NULL OR f.log_time < v.end_date)"""
_FACT_COLUMNS = """hex(log_id) AS log_id, hex(user_id) AS user_id, experience_level, type_key, weather_key,
    date_key, search_time, description_length, total_stages"""


def facts(logs: str = "treasure_log") -> str:
    """Return SQL for the facts derived from ``logs``, including treasure attributes."""
    return f"""(
    SELECT f.*, v.user_id, v.experience_level
    FROM {finds_with_measures(logs)} f JOIN {versions(logs)} v ON {_STRICTLY_INSIDE} WHERE {_COMPLETE})"""


def received_before(day: str) -> str:
    """Return SQL for the logs received before ``day``."""
    return f"(FROM treasure_log WHERE received_at < TIMESTAMP '{day}')"


def level_of(find_count: str) -> str:
    """Return a SQL expression that maps a find count to an experience level."""
    return f"""CASE WHEN {find_count} >= 11 THEN 'Pirate' WHEN {find_count} >= 4 THEN 'Professional'
                    WHEN {find_count} >= 1 THEN 'Amateur' ELSE 'Starter' END"""


MOVES = """(
    SELECT user_id, moved_at, arg_max(city_city_id, move_id) AS city_id FROM user_move
    WHERE user_id IN (SELECT id FROM user_table) AND city_city_id IN (SELECT city_id FROM city)
    GROUP BY user_id, moved_at)"""
MOVED_USERS = f"""(
    SELECT u.id, first_name, last_name, coalesce(m.city_id, u.city_city_id) AS city_city_id,
           u.city_city_id AS original
    FROM user_table u
    LEFT JOIN (SELECT user_id, arg_max(city_id, moved_at) AS city_id FROM {MOVES} GROUP BY user_id) m
           ON m.user_id = u.id)"""
NUMBERED_FINDS = f"""(
    SELECT *, row_number() OVER (PARTITION BY hunter_id ORDER BY log_time, id) AS total_found
    FROM {LOGS} WHERE log_type = 2 AND log_time IS NOT NULL AND hunter_id IS NOT NULL)"""
HISTORY = f"""(
    WITH instants AS (
        SELECT user_id, greatest(moment, TIMESTAMP '1900-01-01') AS valid_from, u.city_city_id AS original
        FROM (SELECT id AS user_id, NULL::TIMESTAMP AS moment FROM user_table
              UNION SELECT user_id, moved_at FROM {MOVES}
              UNION SELECT hunter_id, log_time FROM {NUMBERED_FINDS})
        JOIN user_table u ON u.id = user_id
        JOIN city c ON c.city_id = u.city_city_id JOIN country k ON k.code = c.country_code
        GROUP BY ALL),
    totals AS (SELECT hunter_id, log_time, max(total_found) AS total FROM {NUMBERED_FINDS} GROUP BY ALL),
    states AS (
        SELECT i.user_id, valid_from, c.city_name AS city, k.name AS country, {level_of("total")} AS experience_level
        FROM instants i
        ASOF LEFT JOIN {MOVES} m ON m.user_id = i.user_id AND m.moved_at <= i.valid_from
        ASOF LEFT JOIN totals f ON f.hunter_id = i.user_id AND f.log_time <= i.valid_from
        JOIN city c ON c.city_id = coalesce(m.city_id, original)
        LEFT JOIN country k ON k.code = c.country_code),
    changes AS (
        FROM states QUALIFY [city, country, experience_level] IS DISTINCT FROM
            lag([city, country, experience_level]) OVER (PARTITION BY user_id ORDER BY valid_from))
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS end_date FROM changes)"""

DATE_DIM = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, day(d)::INT AS day_of_month,
           month(d)::INT AS month, year(d)::INT AS year, (isodow(d) - 1)::INT AS day_of_week,
           weekofyear(d)::INT AS week, (month(d) % 12 // 3 + 1)::INT AS season
    FROM (SELECT unnest(generate_series(min(session_start)::DATE, DATE '2040-01-01', INTERVAL 1 DAY)) AS d
          FROM treasure_log)"""

TREASURES_PER_TYPE = f"""
    SELECT (i + 1)::INT AS type_key, (i // 60)::INT AS difficulty, (i // 12 % 5)::INT AS terrain,
           (i // 3 % 4)::INT AS size, (i % 3)::INT AS visibility,
           (SELECT count(*) FROM {TYPED_TREASURES} t WHERE t.type_key = i + 1) AS treasures
    FROM range(300) r(i)"""

TREASURE_DIM = f"""
    SELECT hex(t.id) AS treasure_id, difficulty, terrain, c.city_name AS city, c.country_code, container_size,
           coalesce(n, 0)::INT AS stage_count, numbers IS NOT DISTINCT FROM range(coalesce(n, 1)) AS regular
    FROM {TYPED_TREASURES} t
    LEFT JOIN city c ON c.city_id = t.city_city_id
    LEFT JOIN (SELECT treasure_id, count(*) AS n, list(sequence_number::BIGINT ORDER BY sequence_number) AS numbers
               FROM {LINKED_STAGES} GROUP BY treasure_id) s ON s.treasure_id = t.id"""

TOP_CITY_REQUESTS = f"""
    SELECT hex(city_id) AS city_id, row_number() OVER (ORDER BY logs DESC, b.city_id)::INT AS position, logs,
           latitude, longitude, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date
    FROM {top_cities()} b"""

WEATHER_HISTORY = (
    f"SELECT hex(city_id) AS city_id, log_time, amount_of_rain FROM {weather()}"
)

BACKFILL_REQUESTS = f"""
    WITH days AS (
        SELECT c.city_id, l.log_time::DATE AS day, count(*) AS logs
        FROM {LOGS} l JOIN treasure t ON t.id = l.treasure_id JOIN city c ON c.city_id = t.city_city_id
        LEFT JOIN {READINGS} r ON r.city_id = c.city_id AND r.log_time = date_trunc('hour', l.log_time)
        WHERE l.log_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND amount_of_rain IS NULL
        GROUP BY ALL)
    SELECT hex(city_id) AS city_id, min(day) AS start_date, max(day) AS end_date, sum(logs)::BIGINT AS uncovered_logs
    FROM (SELECT *, day - row_number() OVER (PARTITION BY city_id ORDER BY day)::INT AS run FROM days)
    GROUP BY city_id, run"""

# Surrogate keys are assigned in no guaranteed order, so the queries exclude them.
USER_VERSIONS = (
    f"SELECT * EXCLUDE (n) REPLACE (hex(user_id) AS user_id) FROM {versions()}"
)

NAMED_USER_VERSIONS = (
    f"{USER_VERSIONS} WHERE first_name = 'Ilvane' AND last_name = 'Torquessith'"
)


def replayed_user_versions(users: str) -> str:
    """Return SQL for the user dimension after a second load of ``users``."""
    return f"""
    WITH stored AS {versions()},
    unknown AS (
        SELECT c.*, c.n = min(c.n) OVER (PARTITION BY c.user_id) AS is_first
        FROM {versions(users=users)} c
        ANTI JOIN stored USING (user_id, first_name, last_name, city, country, experience_level, is_dedicator)),
    added AS (
        SELECT * EXCLUDE (is_first) FROM unknown c
        WHERE NOT (is_first AND EXISTS (
            FROM stored s WHERE s.user_id = c.user_id AND s.is_active AND s.n = c.n
             AND s.city IS NOT DISTINCT FROM c.city AND s.country IS NOT DISTINCT FROM c.country)))
    SELECT hex(user_id) AS user_id, load_no, first_name, last_name, city, country, experience_level, is_dedicator,
           valid_from, lead(valid_from) OVER later - INTERVAL 1 MILLISECOND AS end_date,
           lead(n) OVER later IS NULL AS is_active
    FROM (SELECT *, 1 AS load_no FROM stored UNION ALL SELECT *, 2 FROM added)
    WINDOW later AS (PARTITION BY user_id ORDER BY load_no, n)"""


REPLAYED_USER_VERSIONS = replayed_user_versions(MOVED_USERS)

REPLAYED_NAMED_VERSIONS = replayed_user_versions(f"""(
    SELECT * REPLACE (coalesce((SELECT min(city_id) FROM city WHERE city_name = 'Tessukai'), city_city_id)
                      AS city_city_id)
    FROM {MOVED_USERS} WHERE first_name = 'Ilvane' AND last_name = 'Torquessith')""")

VERSION_AUDIT = f"""
    WITH v AS (SELECT *, coalesce(end_date, 'infinity') AS until FROM ({REPLAYED_USER_VERSIONS})),
    held AS (
        SELECT user_id, count(*) FILTER (valid_from < log_time AND log_time < until) AS holders
        FROM {NUMBERED_FINDS} f JOIN v ON v.user_id = hex(f.hunter_id) GROUP BY user_id, id)
    SELECT user_id, count(*)::INT AS versions, count(*) FILTER (until <= valid_from)::INT AS backward_versions,
           (SELECT count(*)::INT FROM v a JOIN v b USING (user_id)
            WHERE a.user_id = v.user_id AND greatest(a.valid_from, b.valid_from) < least(a.until, b.until)
              AND (a.load_no, a.experience_level) < (b.load_no, b.experience_level)) AS overlapping_pairs,
           (SELECT count(*) FROM held h WHERE h.user_id = v.user_id) AS finds,
           (SELECT count(*) FROM held h WHERE h.user_id = v.user_id AND holders = 0) AS lost_finds,
           (SELECT count(*) FROM held h WHERE h.user_id = v.user_id AND holders > 1) AS doubled_finds
    FROM v GROUP BY user_id"""


def observed_addresses(day: str, logs: str) -> str:
    """Return SQL for the addresses observed by a run on ``day``, for users with a find in ``logs``."""
    users = f"""(
        SELECT u.* REPLACE (coalesce(m.city_id, u.city_city_id) AS city_city_id) FROM user_table u
        LEFT JOIN (SELECT user_id, arg_max(city_id, moved_at) AS city_id FROM {MOVES}
                   WHERE moved_at < TIMESTAMP '{day}' GROUP BY user_id) m ON m.user_id = u.id)"""
    return f"""SELECT user_id, TIMESTAMP '{day}' AS seen_at, [city, country] AS address
               FROM {versions(logs, users)} WHERE is_active"""


def refreshed_facts(address_snapshots: str) -> str:
    """Return SQL for user versions given per-run address snapshots, with ``log_id, weather_key`` of any facts."""
    return f"""
    WITH seen AS ({address_snapshots}),
    levels AS (
        SELECT hunter_id AS user_id, total_found AS n, log_time AS valid_from FROM {NUMBERED_FINDS}
        WHERE total_found IN (1, 4, 11)),
    moves AS (FROM seen QUALIFY address IS DISTINCT FROM
              coalesce(lag(address) OVER (PARTITION BY user_id ORDER BY seen_at), address)),
    starts AS (
        FROM levels UNION SELECT user_id, max(n), seen_at FROM moves JOIN levels USING (user_id)
        WHERE valid_from <= seen_at GROUP BY user_id, seen_at),
    housed AS (
        SELECT user_id, n, valid_from,
               coalesce(arg_max(address, seen_at) FILTER (seen_at <= valid_from), arg_min(address, seen_at)) AS address
        FROM starts JOIN seen USING (user_id) GROUP BY ALL),
    chains AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, n) - INTERVAL 1 MILLISECOND
                  AS end_date FROM housed)
    SELECT user_id, {level_of("n")} AS experience_level, valid_from, end_date, address[1] AS city,
           address[2] AS country, end_date IS NULL AS is_active, log_id, weather_key
    FROM chains v LEFT JOIN (FROM {finds_with_measures()} WHERE {_COMPLETE}) f ON {_STRICTLY_INSIDE}"""


_ADDRESSES_FROM_THREE_RUNS = f"""
    {observed_addresses("2021-01-01", received_before("2021-01-01"))}
    UNION ALL {observed_addresses("2021-07-01", received_before("2021-07-01"))}
    UNION ALL {observed_addresses("2022-04-01", "treasure_log")}"""

REFRESHED_VERSIONS = f"""
    SELECT hex(user_id) AS user_id, experience_level, valid_from, end_date, city, country, is_active,
           count(log_id) AS facts, count(*) FILTER (weather_key = 0) AS rain_facts
    FROM ({refreshed_facts(_ADDRESSES_FROM_THREE_RUNS)}) GROUP BY ALL"""

BACKFILLED_WEATHER = f"""
    SELECT * EXCLUDE (loaded), weather_key != loaded AS changed
    FROM (SELECT hex(log_id) AS log_id, amount_of_rain, f.weather_key AS loaded,
                 CASE WHEN amount_of_rain >= 0.1 THEN 0 WHEN amount_of_rain < 0.1 THEN 1 ELSE 2 END AS weather_key
          FROM {facts()} f JOIN treasure t ON t.id = f.treasure_id
          LEFT JOIN {READINGS} r ON r.city_id = t.city_city_id AND r.log_time = date_trunc('hour', f.log_time))"""

MERGED_USER_VERSIONS = f"""
    WITH stored AS {versions(received_before("2021-01-01"))},
    candidates AS {versions(users=MOVED_USERS)},
    merged AS (
        SELECT user_id, n, city, country, experience_level, valid_from FROM stored
        UNION ALL
        SELECT user_id, n, city, country, experience_level, valid_from FROM candidates ANTI JOIN stored USING (user_id)
        UNION ALL
        SELECT user_id, c.n, s.city, s.country, c.experience_level, c.valid_from
        FROM candidates c JOIN stored s USING (user_id) WHERE s.is_active AND c.n > s.n
        UNION ALL
        SELECT user_id, 99, c.city, c.country, {level_of("greatest(c.n, s.n)")}, TIMESTAMP '2022-04-01'
        FROM candidates c JOIN stored s USING (user_id)
        WHERE s.is_active AND c.is_active AND [c.city, c.country] IS DISTINCT FROM [s.city, s.country]),
    ordered AS (
        SELECT user_id, row_number() OVER so_far::INT AS version_no, city, country, experience_level,
               max(valid_from) OVER so_far AS valid_from
        FROM merged WINDOW so_far AS (PARTITION BY user_id ORDER BY n))
    SELECT * REPLACE (hex(user_id) AS user_id), lead(valid_from) OVER later AS end_date,
           lead(version_no) OVER later IS NULL AS is_active
    FROM ordered WINDOW later AS (PARTITION BY user_id ORDER BY version_no)"""

OVERWRITTEN_USER_VERSIONS = f"""
    SELECT hex(user_id) AS user_id, experience_level,
           if(p.id IS NULL, v.city, p.city_name) AS city, if(p.id IS NULL, v.country, p.name) AS country,
           valid_from, end_date, is_active,
           p.id IS NOT NULL AND [v.city, v.country] IS DISTINCT FROM [p.city_name, p.name] AS overwritten
    FROM {versions()} v
    LEFT JOIN (SELECT u.id, c.city_name, k.name FROM {MOVED_USERS} u
               JOIN city c ON c.city_id = u.city_city_id JOIN country k ON k.code = c.country_code
              ) p ON p.id = v.user_id AND v.is_active"""

USER_HISTORY = f"""
    SELECT hex(user_id) AS user_id, valid_from, end_date, city, country, experience_level,
           end_date IS NULL AS is_active
    FROM {HISTORY}"""

USERS_AFTER_MOVES = f"""
    SELECT hex(id) AS user_id, first_name, last_name, hex(city_city_id) AS city_id,
           city_city_id IS DISTINCT FROM original AS changed
    FROM {MOVED_USERS}"""

USERS_AFTER_NAMED_MOVE = """
    SELECT hex(id) AS user_id, first_name, last_name, hex(coalesce(target, city_city_id)) AS city_id,
           coalesce(target, city_city_id) IS DISTINCT FROM city_city_id AS changed
    FROM user_table
    LEFT JOIN (SELECT min(city_id) AS target FROM city WHERE city_name = 'Velmorath' AND country_code = 'XA')
           ON first_name = 'Ilvane' AND last_name = 'Torquessith'"""

DUPLICATE_LOGS = f"""
    SELECT hex(a.id) AS log_id, hex(min(b.id)) AS original_id, hex(hunter_id) AS hunter_id,
           hex(treasure_id) AS treasure_id, log_type, log_time
    FROM {LOGS} a JOIN {LOGS} b USING (hunter_id, treasure_id, log_type, log_time) WHERE b.id < a.id GROUP BY ALL"""

RUNNING_FIND_COUNT = f"""
    SELECT hex(id) AS log_id, hex(hunter_id) AS hunter_id, log_time, total_found,
           {level_of("total_found")} AS experience_level
    FROM {NUMBERED_FINDS}"""

FOUND_FACTS = f"SELECT {_FACT_COLUMNS} FROM {facts()}"

REJECTED_FINDS = f"""
    SELECT hex(log_id) AS log_id,
           CASE WHEN date_key IS NULL THEN 'no_date'
                WHEN NOT EXISTS (FROM {versions()} a WHERE a.user_id = f.hunter_id) THEN 'no_user'
                WHEN v.user_id IS NULL THEN 'version_boundary'
                WHEN treasure_id IS NULL THEN 'no_treasure'
                WHEN stage_id IS NULL THEN 'no_stage'
                WHEN type_key IS NULL THEN 'bad_type'
                ELSE 'bad_measure' END AS reason
    FROM {finds_with_measures()} f LEFT JOIN {versions()} v ON {_STRICTLY_INSIDE}
    WHERE v.user_id IS NULL OR NOT ({_COMPLETE})"""

FACT_CHANGES = f"""
    SELECT log_id,
           CASE WHEN s.user_id IS NULL THEN 'insert' WHEN t.user_id IS NULL THEN 'delete' ELSE 'update' END AS action,
           s.experience_level AS old_level, t.experience_level AS new_level,
           s.weather_key AS old_weather_key, t.weather_key AS new_weather_key
    FROM (SELECT {_FACT_COLUMNS} FROM {facts(received_before("2021-12-01"))}) s
    FULL JOIN ({FOUND_FACTS}) t USING (log_id)
    WHERE s IS DISTINCT FROM t"""

ALL_FINDS_FACTS = f"""
    SELECT {_FACT_COLUMNS}, city AS home_city, country AS home_country
    FROM {finds_with_measures()} f JOIN {HISTORY} v
      ON v.user_id = f.hunter_id AND v.valid_from <= f.log_time AND (v.end_date IS NULL OR f.log_time < v.end_date)
    WHERE {_COMPLETE}"""

WAREHOUSE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "date_dim": DATE_DIM,
        "type_dim": "FROM range(300)",
        "rain_dim": "FROM range(3)",
        "user_dim": USER_VERSIONS,
        "weather_history": WEATHER_HISTORY,
        "found_fact": FOUND_FACTS,
        "found_fact_rejects": REJECTED_FINDS,
    }.items()
)

_FOREIGN_KEYS = (
    ("city", "country_code", "code FROM country"),
    ("user_table", "city_city_id", "city_id FROM city"),
    ("treasure", "city_city_id", "city_id FROM city"),
    ("treasure", "owner_id", "id FROM user_table"),
    ("treasure_stages", "treasure_id", "id FROM treasure"),
    ("treasure_stages", "stages_id", "id FROM stage"),
    ("treasure_log", "hunter_id", "id FROM user_table"),
    ("treasure_log", "treasure_id", "id FROM treasure"),
)
_RANGES = (
    ("treasure", "difficulty", 4),
    ("treasure", "terrain", 4),
    ("stage", "container_size", 3),
    ("stage", "visibility", 2),
)
_TIMES = (("treasure_log", "session_start", None), ("treasure_log", "log_time", None))
_VIOLATION_COUNTS = (
    *(
        (t, c, "null", f"count(*) - count({c})")
        for t, c, _ in _FOREIGN_KEYS + _RANGES + _TIMES
    ),
    *(
        (t, c, "dangling", f"count({c}) FILTER ({c} NOT IN (SELECT {keys}))")
        for t, c, keys in _FOREIGN_KEYS
    ),
    *(
        (t, c, "range", f"count(*) FILTER ({c} NOT BETWEEN 0 AND {max_value})")
        for t, c, max_value in _RANGES
    ),
    ("treasure_log", "id", "repeat", "count(*) - count(DISTINCT id)"),
)
SOURCE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {count_expr} AS violations,
               count(*) AS checked_rows FROM {table}"""
    for table, column, rule, count_expr in _VIOLATION_COUNTS
)
