"""Jobs that load, validate and maintain the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.functions.text import hex_encode_ids
from trovemart.plans.defaults import (
    CITY_NAME,
    COUNTRY_CODE,
    FIRST_NAME,
    LAST_NAME,
    OTHER_CITY_NAME,
)
from trovemart.sources.operational import Sources
from trovemart.sources.rain_providers import web_provider
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.warehouse import (
    audit,
    backfill,
    build,
    chains,
    dimensions,
    facts,
    history,
    moves,
    quality,
    refresh,
    tables,
    user_changes,
    users,
    weather,
)

_VALIDITY = ("valid_from", "end_date", "is_active")


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    weather_url: str | None = None,
) -> DataFrame:
    """Build the star schema, or resume an interrupted build, and return the row count of each table.

    Rainfall is fetched from ``weather_url`` if given, and read from the stored responses otherwise.
    """
    store = Store(spark, store_dir)
    build.build_warehouse(
        Sources.parquet(spark, source_dir), store, web_provider(weather_url)
    )
    return build.row_counts(
        {table.name: store.read(table) for table in tables.STAR_TABLES}
    )


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    as_of: str = "2022-04-01",
    catch_up: str = "2021-01-01,2021-07-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Refresh dates, weather, users and facts as of ``as_of``, and return fact counts per user version.

    Address history is preserved. ``catch_up`` is a comma-separated list of earlier run times. Those after the store's
    high-water mark are backfilled first, each using only the logs and moves known at that time.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    watermark = max(
        store.note(tables.RECEIVED_THROUGH) or "",
        store.note(tables.USERS_SEEN_AT) or "",
    )
    runs = [
        (ts, sources.received_before(ts))
        for ts in sorted(catch_up.split(","))
        if watermark < ts < as_of
    ]
    measures = refresh.shared_measures(sources)
    for ts, inputs in [*runs, (as_of, sources)]:
        snapshot = inputs.replacing(
            user_move=inputs.user_move.filter(
                F.col("moved_at") < timestamp_ntz_literal(ts)
            )
        )
        updated_sources = moves.apply_moves(snapshot, store)
        refresh.refresh_warehouse(
            updated_sources, store, web_provider(weather_url), ts, measures=measures
        )
    count_exprs = F.count("*").alias("facts"), F.count_if(
        F.col("weather_key") == 0
    ).alias("rain_facts")
    fact_counts = store.read(tables.FOUND_FACT).groupBy("user_key").agg(*count_exprs)
    versions = (
        store.read(tables.USER_DIM).join(fact_counts, "user_key", "left").fillna(0)
    )
    columns = (
        "experience_level",
        "valid_from",
        "end_date",
        "city",
        "country",
        "is_active",
        "facts",
        "rain_facts",
    )
    return hex_encode_ids(versions.select("user_id", *columns))


def date_dim_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    end: str = dimensions.CALENDAR_END,
) -> DataFrame:
    """Load the date dimension, from the first recorded session through ``end``."""
    store = Store(spark, store_dir)
    logs = Sources.parquet(spark, source_dir).treasure_log
    dimensions.load_date_dimension(store, dimensions.build_date_dimension(logs, end))
    return store.read(tables.DATE_DIM)


def type_dim_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the 300 treasure types and return the treasure count per type."""
    store = Store(spark, store_dir)
    dimensions.load_type_dimension(store)
    return dimensions.count_treasures_per_type(
        Sources.parquet(spark, source_dir), store.read(tables.TYPE_DIM)
    )


def treasure_dim_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one row per treasure, with its location and final container, flagging irregular stage numbers."""
    store = Store(spark, store_dir)
    dimensions.load_treasure_dimension(Sources.parquet(spark, source_dir), store)
    return hex_encode_ids(store.read(tables.TREASURE_DIM))


def top_city_rain_requests(
    spark: SparkSession, source_dir: str, count: int = weather.WEATHER_CITY_LIMIT
) -> DataFrame:
    """Return the top cities by log count, with the coordinates and date ranges for their rainfall requests."""
    return hex_encode_ids(
        weather.build_ranked_requests(Sources.parquet(spark, source_dir), count)
    )


def weather_history_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    weather_url: str | None = None,
) -> DataFrame:
    """Fetch and store rainfall for the top ten cities by log count, over each city's active date range."""
    store = Store(spark, store_dir)
    weather.load_weather(
        Sources.parquet(spark, source_dir), store, web_provider(weather_url)
    )
    return hex_encode_ids(store.read(tables.WEATHER_HISTORY).drop("id"))


def weather_backfill_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weather requests needed to cover logs with missing rainfall data, across all cities."""
    return hex_encode_ids(
        weather.build_backfill_requests(Sources.parquet(spark, source_dir)).drop(
            *weather.LOCATION_KEY
        )
    )


def weather_backfill_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill weather history for all cities and update the weather keys of existing facts."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    build.build_warehouse(sources, store)
    return hex_encode_ids(backfill.backfill_weather(sources, store))


def user_dim_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the user dimension, with a version for each experience level that a hunter reached."""
    store = Store(spark, store_dir)
    chains.restate_user_dimension(Sources.parquet(spark, source_dir), store)
    return hex_encode_ids(store.read(tables.USER_DIM).drop("load_no"))


def user_dim_named_users(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_name: str = FIRST_NAME,
    last_name: str = LAST_NAME,
) -> DataFrame:
    """Load the user dimension only for users with the given name, as a quick targeted run."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    chains.restate_user_dimension(
        users.filter_by_user_name(sources, first_name, last_name), store
    )
    versions = store.read(tables.USER_DIM).filter(users.is_named(first_name, last_name))
    return hex_encode_ids(versions.drop("user_key", "load_no"))


def user_dim_reload(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reload the user dimension after address changes, replaying level history with the new address."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    _load_and_replay(sources, store)
    return _versions_by_load(store)


def user_dim_named_rerun(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_name: str = FIRST_NAME,
    last_name: str = LAST_NAME,
    city_name: str = OTHER_CITY_NAME,
) -> DataFrame:
    """Update the city of users with the given name and reload only those users, preserving address history."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    users.load_user_dimension(sources, store)
    moves.apply_moves(sources, store)
    moves.move_users(
        sources,
        store,
        users.is_named(first_name, last_name),
        F.col("city_name") == city_name,
    )
    filtered = users.filter_by_user_name(
        sources.replacing(user_table=store.read(tables.USER_TABLE)),
        first_name,
        last_name,
    )
    user_changes.replay_user_dimension(filtered, store)
    return _versions_by_load(store)


def user_dim_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each user's overlapping and inverted validity ranges, and the finds a fact load would drop or duplicate.

    If the user dimension does not exist, it is first built as in ``user_dim_reload``.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    if not store.has(tables.USER_DIM):
        _load_and_replay(sources, store)
    return hex_encode_ids(
        audit.audit_versions(store.read(tables.USER_DIM), sources.treasure_log)
    )


def user_dim_merge(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_load_before: str = "2021-01-01",
    as_of: str = "2022-04-01",
    first_name: str | None = None,
    last_name: str | None = None,
) -> DataFrame:
    """Merge new finds, and moves as of ``as_of``, into the user dimension as non-overlapping SCD Type 2 versions.

    If both names are given, only matching users are merged. An empty store is first initialized from the logs received
    before ``first_load_before``.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    if (first_name is None) != (last_name is None):
        raise ValueError("Give both names or neither.")
    users.load_user_dimension(sources.received_before(first_load_before), store)
    current = moves.resolve_current_users(sources, store)
    merge_sources = (
        current
        if first_name is None
        else users.filter_by_user_name(current, first_name, last_name)
    )
    user_changes.merge_user_dimension(merge_sources, store, as_of)
    versions = user_changes.with_version_numbers(store.read(tables.USER_DIM))
    return hex_encode_ids(
        versions.select(
            "user_id", "version_no", "city", "country", "experience_level", *_VALIDITY
        )
    )


def user_dim_overwrite_address(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the address on each user's active version (SCD Type 1) and flag the versions that changed."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    users.load_user_dimension(sources, store)
    address = F.struct(*user_changes.ADDRESS_COLUMNS)
    previous_addresses = store.read(tables.USER_DIM).select(
        "user_key", address.alias("before")
    )
    user_changes.overwrite_addresses(moves.resolve_current_users(sources, store), store)
    versions = store.read(tables.USER_DIM).join(previous_addresses, "user_key")
    overwritten = (address != F.col("before")).alias("overwritten")
    return hex_encode_ids(
        versions.select(
            "user_id", "experience_level", "city", "country", *_VALIDITY, overwritten
        )
    )


def user_dim_full_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a gapless history of every user's level and address, starting before their first find."""
    store = Store(spark, store_dir)
    history.load_user_history(Sources.parquet(spark, source_dir), store)
    return hex_encode_ids(store.read(tables.USER_HISTORY))


def user_table_apply_moves(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply each user's latest move to a stored copy of the user table and flag users whose city changed."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    moves.apply_moves(sources, store)
    return _stored_user_addresses(sources, store)


def user_table_move_named(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_name: str = FIRST_NAME,
    last_name: str = LAST_NAME,
    city_name: str = CITY_NAME,
    country_code: str = COUNTRY_CODE,
) -> DataFrame:
    """Manually set the city of users with the given name in the stored user table, and flag changed cities."""
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    is_target_city = (F.col("city_name") == city_name) & (
        F.col("country_code") == country_code
    )
    moves.move_users(
        sources, store, users.is_named(first_name, last_name), is_target_city
    )
    return _stored_user_addresses(sources, store)


def running_find_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each find with the hunter's running find count and the corresponding experience level."""
    return hex_encode_ids(
        users.compute_running_find_counts(
            Sources.parquet(spark, source_dir).treasure_log
        )
    )


def found_fact_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the referenced dimensions, then one fact per valid find, and quarantine the rejected finds.

    If the store contains earlier loads, all finds are reprocessed and only the changes are written.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    if store.version:
        refresh.refresh_warehouse(sources, store, in_full=True)
    else:
        build.build_warehouse(sources, store)
    return hex_encode_ids(store.read(tables.FOUND_FACT).drop("fact_key", "user_key"))


def found_fact_rejects(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every find excluded from the fact table, with its rejection reason.

    An existing warehouse is refreshed first, so that each find is either a fact or a reject.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    if store.has(tables.FOUND_FACT):
        refresh.refresh_warehouse(sources, store, in_full=True)
        return hex_encode_ids(store.read(tables.FOUND_FACT_REJECTS))
    facts.quarantine_finds(sources, store)
    return hex_encode_ids(store.read(tables.EXPECTED_REJECTS))


def found_fact_increment(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_load_before: str = "2021-12-01",
    weather_url: str | None = None,
) -> DataFrame:
    """Incrementally load new and late-arriving logs, and return the resulting fact changes.

    An empty store is first initialized from the logs received before ``first_load_before``.
    """
    sources = Sources.parquet(spark, source_dir)
    store = Store(spark, store_dir)
    initial_sources = (
        sources
        if store.note(tables.RECEIVED_THROUGH)
        else sources.received_before(first_load_before)
    )
    build.build_warehouse(initial_sources, store, web_provider(weather_url))
    refresh.refresh_warehouse(sources, store, web_provider(weather_url))
    return hex_encode_ids(refresh.latest_fact_changes(store))


def found_fact_all_finds(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a fact table that also includes level-changing finds, with the hunter's address as of each find."""
    store = Store(spark, store_dir)
    build.build_all_finds(Sources.parquet(spark, source_dir), store)
    return hex_encode_ids(store.read(tables.ALL_FINDS_FACT))


def source_constraint_report(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate source schemas, keys and ranges, store the invalid rows, and return violation counts per rule."""
    return quality.check_sources(
        Sources.checked_parquet(spark, source_dir), Store(spark, store_dir)
    )


def double_logged_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return logs that duplicate a visit under a different ID, inflating find counts and experience levels."""
    return hex_encode_ids(
        quality.find_duplicate_logs(Sources.parquet(spark, source_dir).treasure_log)
    )


def _stored_user_addresses(sources: Sources, store: Store) -> DataFrame:
    joined = store.read(tables.USER_TABLE).join(
        sources.user_table.selectExpr("id", "city_city_id AS before"), "id"
    )
    changed = "city_city_id IS DISTINCT FROM before AS changed"
    return hex_encode_ids(
        joined.selectExpr(
            "id AS user_id",
            "first_name",
            "last_name",
            "city_city_id AS city_id",
            changed,
        )
    )


def _load_and_replay(sources: Sources, store: Store) -> None:
    level_versions = materialize(users.build_level_versions(sources.treasure_log))
    users.load_user_dimension(sources, store, level_versions)
    user_changes.replay_user_dimension(
        moves.resolve_current_users(sources, store), store, level_versions
    )


def _versions_by_load(store: Store) -> DataFrame:
    versions = store.read(tables.USER_DIM)
    return hex_encode_ids(
        versions.select(
            "user_id",
            "load_no",
            *versions.drop("user_key", "user_id", "load_no").columns,
        )
    )
