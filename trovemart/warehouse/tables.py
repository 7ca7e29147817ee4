"""Warehouse table definitions and their constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.operators.constraints import (
    ReadTable,
    RowRule,
    TableRule,
    foreign_key,
    unique,
)
from trovemart.reports.sql_questions import TOTAL_TYPE
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.store import Table

# Start date of every user's first version in the gapless history.
HISTORY_START = "1900-01-01"

# Store metadata keys (notes) used to share state between jobs.
# Arrival time of the latest loaded log, and when user addresses were last compared with the stored ones.
RECEIVED_THROUGH = "logs_received_through"
USERS_SEEN_AT = "users_seen_at"
# Whether a dimension was updated independently, so the next refresh must recheck all facts.
FACTS_OUTDATED = "facts_outdated"
# Whether a delivery may have replaced withdrawn logs, which also requires rechecking all facts.
LOGS_REVISED = "logs_revised"
# Whether each version ends exactly when the next starts, as after a merge, rather than a millisecond earlier.
VERSIONS_TOUCH = "versions_touch"
# Whether weather history extends beyond the busiest cities, and so is retained when a city drops out of that set.
WEATHER_EXTENDED = "weather_extended"
# Arrival time of the latest log covered by the extended weather history.
WEATHER_THROUGH = "weather_through"
# A previously assigned fact key. The search for the maximum key can skip files with no higher keys.
FACT_KEY_HIGH_WATERMARK = "fact_key_reached"


def _find_active_version_violations(versions: DataFrame, _: ReadTable) -> DataFrame:
    return (
        versions.groupBy("user_id")
        .agg(F.count_if("is_active").alias("active"))
        .filter("active != 1")
    )


def _find_gaps_and_overlaps(versions: DataFrame, _: ReadTable) -> DataFrame:
    """Find boundaries where version starts and ends do not pair up, allowing for the history start and the open end."""
    boundaries = versions.selectExpr(
        "user_id", "stack(2, valid_from, 1, end_date, -1) AS (border, step)"
    )
    expected = F.when(F.col("border").isNull(), -1).when(
        F.col("border") == timestamp_ntz_literal(HISTORY_START), 1
    )
    net_deltas = boundaries.groupBy("user_id", "border").agg(
        F.sum("step").alias("balance")
    )
    return net_deltas.filter(F.col("balance") != expected.otherwise(0))


ONE_ACTIVE_VERSION = TableRule(
    "is_active", "one_per_user", _find_active_version_violations, needs_all_rows=True
)

DATE_DIM = Table(
    "date_dim",
    "date_key int, date date NOT NULL, day_of_month int, month int, year int, day_of_week int, week int, "
    "season int",
    key=("date_key",),
)
TYPE_DIM = Table(
    "type_dim",
    "type_key int, difficulty int NOT NULL, terrain int NOT NULL, size int NOT NULL, visibility int NOT NULL",
    key=("type_key",),
)
RAIN_DIM = Table(
    "rain_dim", "weather_key int, weather string NOT NULL", key=("weather_key",)
)
# A user's surrogate keys increase in insertion order. load_no identifies the load that added the version.
USER_DIM = Table(
    "user_dim",
    "user_key bigint, user_id binary NOT NULL, first_name string, last_name string, city string, "
    "country string, experience_level string NOT NULL, is_dedicator boolean, "
    "valid_from timestamp_ntz NOT NULL, end_date timestamp_ntz, is_active boolean NOT NULL, load_no int",
    key=("user_key",),
    rules=(ONE_ACTIVE_VERSION,),
)
# Addresses of users who have moved, each effective from when a load observed it. A user's first address has a null
# seen_at. For observations with the same seen_at, the one recorded later takes precedence.
ADDRESSES_SEEN = Table(
    "addresses_seen",
    "user_id binary, seen_at timestamp_ntz, city string, country string, noted bigint",
)
WEATHER_HISTORY = Table(
    "weather_history",
    "id bigint NOT NULL, city_id binary, log_time timestamp_ntz, amount_of_rain decimal(5,2)",
    key=("city_id", "log_time"),
    key_step=3600,
    rules=(unique("id", step=1),),
    # Parquet v2 uses delta encoding, so sequential IDs take almost no space.
    options={"parquet.writer.version": "v2"},
)

# User ID and level are denormalized into the facts so that most reports avoid joining the only large dimension.
_FACT_COLUMNS = (
    "fact_key bigint NOT NULL, log_id binary, user_id binary NOT NULL, experience_level string NOT NULL, "
    "type_key int NOT NULL, weather_key int NOT NULL, date_key int NOT NULL, "
    "search_time decimal(10,2) NOT NULL, description_length int NOT NULL, total_stages int NOT NULL"
)
_FACT_RULES = (
    unique("fact_key", step=1),
    foreign_key("type_key", TYPE_DIM),
    foreign_key("weather_key", RAIN_DIM),
    foreign_key("date_key", DATE_DIM),
)
FOUND_FACT = Table(
    "found_fact",
    f"{_FACT_COLUMNS}, user_key bigint NOT NULL",
    key=("log_id",),
    rules=(*_FACT_RULES, foreign_key("user_key", USER_DIM)),
)
FOUND_FACT_REJECTS = Table(
    "found_fact_rejects", "log_id binary, reason string NOT NULL", key=("log_id",)
)
STAR_TABLES = (
    DATE_DIM,
    TYPE_DIM,
    RAIN_DIM,
    USER_DIM,
    WEATHER_HISTORY,
    FOUND_FACT,
    FOUND_FACT_REJECTS,
)

EXPECTED_REJECTS = Table(
    "expected_rejects", FOUND_FACT_REJECTS.columns, key=("log_id",)
)
FOUND_FACT_CHANGES = Table(
    "found_fact_changes",
    "log_id binary, action string, old_level string, new_level string, old_weather_key int, "
    "new_weather_key int, received_through timestamp_ntz",
)
# Each fact's original weather key, before a backfill first changed it.
WEATHER_CORRECTIONS = Table(
    "weather_corrections", "log_id binary, old_weather_key int", key=("log_id",)
)
# Counts persisted between refreshes. Counts for the most recent logs are provisional and get recomputed.
CITY_ACTIVITY = Table(
    "city_activity",
    "city_id binary, is_final boolean, logs bigint, start_date date, end_date date",
)
WEATHER_ACTIVITY = Table("weather_activity", CITY_ACTIVITY.columns)
FIRST_FINDS = Table(
    "first_finds",
    "hunter_id binary, last_find timestamp_ntz, finds array<struct<log_time: timestamp_ntz, id: binary, "
    "treasure_id: binary, session_start: timestamp_ntz, received_at: timestamp_ntz>>",
    key=("hunter_id",),
)
# Loaded logs that were later deleted or corrected in the archive, kept until a refresh retracts them.
WITHDRAWN_LOGS = Table("withdrawn_logs", "log_id binary, hunter_id binary")
# Finds released from quarantine, with the as-of time of the refresh that released them.
RELEASED_FINDS = Table("released_finds", "log_id binary, released_at timestamp_ntz")
# Rain provider cache: the requested date spans and the time series returned.
ANSWERED_SPANS = Table(
    "answered_spans", "load_no int, city_id binary, start_date date, end_date date"
)
RAIN_ANSWERS = Table(
    "rain_answers",
    "city_id binary, start_date date, end_date date, response_id bigint, start_epoch bigint, end_epoch bigint, "
    "step_seconds int, rain array<float>",
)
QUESTION_TOTALS = Table(
    "question_totals",
    f"question string, group_value string, facts bigint NOT NULL, total {TOTAL_TYPE} NOT NULL",
    key=("question", "group_value"),
    rules=(RowRule("facts", "not_positive", "facts <= 0"),),
)
ANSWER_HISTORY = Table(
    "answer_history",
    "load_no int, question string, group_value string, facts bigint, answer double",
)
USER_HISTORY = Table(
    "user_history",
    "user_id binary, valid_from timestamp_ntz, end_date timestamp_ntz, city string, country string, "
    "experience_level string NOT NULL, is_active boolean NOT NULL",
    key=("user_id", "valid_from"),
    rules=(
        RowRule("end_date", "not_after_start", "end_date <= valid_from"),
        TableRule(
            "valid_from", "gap_or_overlap", _find_gaps_and_overlaps, needs_all_rows=True
        ),
    ),
)
ALL_FINDS_FACT = Table(
    "all_finds_fact",
    f"{_FACT_COLUMNS}, home_city string, home_country string",
    key=("log_id",),
    rules=_FACT_RULES,
)
ALL_FINDS_REJECTS = Table(
    "all_finds_rejects", FOUND_FACT_REJECTS.columns, key=("log_id",)
)
TREASURE_DIM = Table(
    "treasure_dim",
    "treasure_id binary, difficulty int, terrain int, city string, country_code string, container_size int, "
    "stage_count int NOT NULL, regular boolean NOT NULL",
    key=("treasure_id",),
)
CITY_DAILY_RAIN = Table(
    "city_daily_rain",
    "city_id binary, date date, readings int, missing int, wet int, total_rain decimal(12,2), "
    "peak_rain decimal(5,2)",
    key=("city_id", "date"),
)
USER_TABLE = Table("user_table", SCHEMAS["user_table"], key=("id",))
# The last run's snapshot of source users, with each user's latest move destination, and their change log.
SOURCE_USERS = Table(
    "source_users", f"{SCHEMAS['user_table']}, moved_to binary", key=("id",)
)
USER_JOURNAL = Table(
    "user_journal", "user_id binary, action string, seen_at timestamp_ntz"
)
MOVE_REJECTS = Table(
    "move_rejects", f"{SCHEMAS['user_move']}, reason string", key=("move_id",)
)
SOURCE_VIOLATIONS = Table(
    "source_violations",
    "table_name string, column_name string, rule string, occurrences bigint, record string",
)
