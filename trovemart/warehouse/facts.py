"""Build and load the fact tables, at a grain of one row per find, and their reject tables.

Finds are first *resolved*: outer joins attach any matching dimension rows. A resolved find with all required keys
and measures becomes a fact. Any other is rejected, with the first failed check as the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_date, seconds_between
from trovemart.functions.classes import weather_key
from trovemart.operators.differences import diff_by_key, with_surrogate_keys
from trovemart.operators.frames import run_concurrently
from trovemart.operators.keys import assign_key_range, assign_keys
from trovemart.operators.ordered import as_of_join
from trovemart.operators.screens import prefilter_by_keys
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import distinct_lookup_join, lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store, Table
from trovemart.warehouse import tables
from trovemart.warehouse.answers import answer_changes, answer_changes_from_diff
from trovemart.warehouse.dimensions import build_calendar, compute_treasure_measures
from trovemart.warehouse.logs import FIRST_DAY, filter_found_logs, profile_logs
from trovemart.warehouse.users import build_user_versions
from trovemart.warehouse.weather import build_weather_history, join_rainfall

# Optional column that flags logs not processed by any earlier load. It is preserved when finds are resolved.
IS_NEW = "is_new"
_REQUIRED_COLUMNS = (
    "date_key",
    "experience_level",
    "type_key",
    "search_time",
    "description_length",
    "total_stages",
)
_VERSION_COLUMNS = (
    "user_id",
    "experience_level",
    "valid_from",
    "end_date",
    "is_active",
)
_VALID_FACT_CONDITION = " AND ".join(
    f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS
)
_REJECT_REASON_SQL = """CASE
    WHEN date_key IS NULL THEN 'no_date'
    WHEN known_user IS NULL THEN 'no_user'
    WHEN experience_level IS NULL THEN 'version_boundary'
    WHEN has_stage IS NULL THEN 'no_treasure'
    WHEN NOT has_stage THEN 'no_stage'
    WHEN type_key IS NULL THEN 'bad_type'
    ELSE 'bad_measure'
END"""


@dataclass(frozen=True)
class FactLookups:
    """Lookup tables for resolving finds. If ``weather`` is None, no ``weather_key`` is added."""

    date_dim: DataFrame
    versions: DataFrame
    treasures: DataFrame
    weather: DataFrame | None

    @classmethod
    def derived(cls, sources: Sources, with_weather: bool = True) -> FactLookups:
        """Compute the lookups directly from the source tables."""
        spark = sources.treasure_log.sparkSession
        date_dim = build_calendar(spark, *profile_logs(sources.treasure_log, FIRST_DAY))
        versions, treasures, weather = run_concurrently(
            spark,
            lambda: materialize_lookup(
                build_user_versions(sources).select(*_VERSION_COLUMNS)
            ),
            lambda: materialize_lookup(compute_treasure_measures(sources)),
            lambda: build_weather_history(sources) if with_weather else None,
        )
        return cls(date_dim, versions, treasures, weather)

    @classmethod
    def stored(
        cls, sources: Sources, store: Store, version_table: Table = tables.USER_DIM
    ) -> FactLookups:
        """Build the lookups from a warehouse whose dimensions are already loaded."""
        weather = store.read(tables.WEATHER_HISTORY)
        return cls(
            store.read(tables.DATE_DIM),
            store.read(version_table),
            materialize_lookup(compute_treasure_measures(sources)),
            weather,
        )


def resolve_finds(
    logs: DataFrame, lookups: FactLookups, keep_copies: bool = False
) -> DataFrame:
    """Resolve each find against the user version whose validity interval strictly contains its log time.

    A version starts at the find that triggered it, so a hunter's 1st, 4th and 11th finds match no version.
    Set ``keep_copies`` to skip deduplication, which is cheaper to do later if few rows or columns are needed.
    """
    finds = _select_finds(logs)
    versions = lookups.versions.withColumnRenamed("user_id", "hunter_id")
    columns = [
        *finds.columns,
        *(
            name
            for name in ("experience_level", "user_key")
            if name in versions.columns
        ),
    ]
    within_version = F.expr(
        "valid_from < log_time AND (end_date IS NULL OR log_time < end_date)"
    )
    if keep_copies:
        versioned = lookup_join(
            finds, versions, "hunter_id", "left", where=within_version, census=logs
        ).select(*columns)
    else:
        versioned = distinct_lookup_join(
            finds,
            versions,
            "hunter_id",
            columns,
            "left",
            where=within_version,
            census=logs,
        )
    return _add_keys_and_measures(versioned, logs, lookups)


def resolve_all_finds(logs: DataFrame, lookups: FactLookups) -> DataFrame:
    """Resolve each find with an as-of join to the gapless user history, adding the hunter's address at that time."""
    history = lookups.versions.selectExpr(
        "user_id AS hunter_id",
        "valid_from",
        "experience_level",
        "city AS home_city",
        "country AS home_country",
    )
    versioned = as_of_join(
        _select_finds(logs),
        history,
        "hunter_id",
        at="log_time",
        since="valid_from",
        census=logs,
    )
    return _add_keys_and_measures(versioned, logs, lookups)


def get_accepted_facts(resolved: DataFrame) -> DataFrame:
    """Return the resolved finds that have all required keys and measures."""
    return resolved.filter(_VALID_FACT_CONDITION).drop("has_stage")


def get_rejected_finds(
    resolved: DataFrame, versions: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Return ``log_id, reason`` for the resolved finds that are missing a required key or measure."""
    users = versions.filter("is_active").selectExpr("user_id", "true AS known_user")
    incomplete = lookup_join(
        resolved.filter(f"NOT ({_VALID_FACT_CONDITION})"),
        users,
        "user_id",
        "left",
        census=census,
    )
    return incomplete.selectExpr("log_id", f"{_REJECT_REASON_SQL} AS reason")


def build_fact_appends(
    store: Store,
    resolved: DataFrame,
    versions: DataFrame,
    fact_table: Table,
    reject_table: Table,
) -> list[Change]:
    """Build the changes that append accepted finds, with new surrogate keys, and quarantine the rest.

    Each fact file is sorted by date to enable data skipping for date filters.
    """
    keyed = assign_keys(
        resolved,
        "fact_key",
        store.highest(fact_table, "fact_key"),
        where=_VALID_FACT_CONDITION,
        order=["date_key"],
    )
    answer_updates = (
        answer_changes(store, get_accepted_facts(keyed))
        if fact_table is tables.FOUND_FACT
        else []
    )
    return [
        fact_table.append(get_accepted_facts(keyed)),
        reject_table.append(get_rejected_finds(keyed, versions)),
        *answer_updates,
    ]


def diff_facts(
    store: Store,
    resolved: DataFrame,
    versions: DataFrame,
    fact_table: Table,
    reject_table: Table,
    last_key: int,
    date_keys: Sequence[int] | None = None,
    retracted_logs: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Diff resolved finds against the store, returning the fact changes (with fact keys) and the reject changes.

    If the ``date_keys`` of the previously loaded finds are given, only facts for those dates are read. Stored rows
    for ``retracted_logs`` are deleted unless the log reappears in ``resolved``. Facts flagged :data:`IS_NEW` skip
    the comparison and are assigned keys in the same pass that resolves them.
    """
    is_incremental = IS_NEW in resolved.columns
    flagged = (
        resolved
        if is_incremental
        else resolved.withColumn(IS_NEW, F.lit(not store.has(fact_table)))
    )
    keyed, last_key = assign_key_range(
        flagged,
        "fact_key",
        last_key,
        f"{IS_NEW} AND {_VALID_FACT_CONDITION}",
        ["date_key"],
    )
    reprocessed = keyed.filter(
        f"NOT {IS_NEW}" if store.has(fact_table) or is_incremental else "false"
    ).drop("fact_key", IS_NEW)

    def get_affected_ids(finds: DataFrame) -> DataFrame:
        return (
            finds.select("log_id")
            if retracted_logs is None
            else finds.select("log_id").union(retracted_logs.select("log_id"))
        )

    def diff_for_ids(
        stored: DataFrame, log_ids: DataFrame, target: DataFrame
    ) -> DataFrame:
        return diff_by_key(
            stored.join(log_ids, "log_id", "left_semi"), target, ["log_id"]
        )

    stored_facts = store.read(
        fact_table, get_affected_ids(reprocessed) if is_incremental else None
    )
    stored_rejects = store.read(reject_table)
    if date_keys is not None:
        stored_facts = stored_facts.filter(
            f"date_key IN ({', '.join(map(str, date_keys))})" if date_keys else "false"
        )
    fact_diff = diff_for_ids(
        stored_facts, get_affected_ids(reprocessed), get_accepted_facts(reprocessed)
    )
    retried_ids = prefilter_by_keys(get_affected_ids(keyed), stored_rejects, "log_id")
    corrections, reject_changes = run_concurrently(
        store.spark,
        lambda: with_surrogate_keys(fact_diff, "fact_key", last_key, ["new.date_key"]),
        lambda: materialize(
            diff_for_ids(
                stored_rejects, retried_ids, get_rejected_finds(keyed, versions)
            )
        ),
    )
    new_values = F.struct(*corrections.schema["new"].dataType.names).alias("new")
    inserts = get_accepted_facts(keyed.filter(IS_NEW)).select(
        "fact_key", "log_id", new_values, F.lit("insert").alias("action")
    )
    return corrections.unionByName(inserts, allowMissingColumns=True), reject_changes


def load_found_facts(sources: Sources, store: Store) -> None:
    """Load every find as a fact or a reject, correcting existing rows. The dimensions must be loaded first."""
    lookups = FactLookups.stored(sources, store)
    resolved = resolve_finds(sources.treasure_log, lookups)
    changes = _build_fact_changes(
        store, resolved, lookups.versions, tables.FOUND_FACT, tables.FOUND_FACT_REJECTS
    )
    # A reload may include logs past the store's watermark, so the next refresh must treat the facts as outdated.
    store.commit(*changes, notes={tables.FACTS_OUTDATED: store.has(tables.FOUND_FACT)})


def load_all_finds_facts(sources: Sources, store: Store) -> None:
    """Load facts like :func:`load_found_facts`, but use the user history so that no find falls between versions."""
    lookups = FactLookups.stored(sources, store, tables.USER_HISTORY)
    resolved = resolve_all_finds(sources.treasure_log, lookups)
    store.commit(
        *_build_fact_changes(
            store,
            resolved,
            lookups.versions,
            tables.ALL_FINDS_FACT,
            tables.ALL_FINDS_REJECTS,
        )
    )


def quarantine_finds(sources: Sources, store: Store) -> None:
    """Write only the rejects, as a dry run showing which finds a load would exclude."""
    logs = sources.treasure_log
    lookups = FactLookups.derived(sources, with_weather=False)
    resolved = resolve_finds(logs, lookups, keep_copies=True)
    rejects = get_rejected_finds(
        resolved, lookups.versions, census=logs.selectExpr("hunter_id AS user_id")
    )
    store.commit(tables.EXPECTED_REJECTS.replace(rejects.distinct()), check=False)


def _select_finds(logs: DataFrame) -> DataFrame:
    flag_columns = [IS_NEW] if IS_NEW in logs.columns else []
    return filter_found_logs(logs).selectExpr(
        "id AS log_id",
        "hunter_id",
        "treasure_id",
        "session_start",
        "log_time",
        *flag_columns,
    )


def _add_keys_and_measures(
    finds: DataFrame, logs: DataFrame, lookups: FactLookups
) -> DataFrame:
    session_start = F.col("session_start")
    log_time = F.col("log_time")
    enriched = lookup_join(finds, lookups.treasures, "treasure_id", "left", census=logs)
    if lookups.weather is not None:
        enriched = join_rainfall(enriched, lookups.weather).withColumn(
            "weather_key", weather_key(F.col("amount_of_rain"))
        )
    search_time = seconds_between(session_start, log_time).try_cast("decimal(10,2)")
    enriched = enriched.withColumns(
        {"search_time": search_time, "date": calendar_date(log_time)}
    )
    # The date dimension is safe to broadcast: it has one row per day regardless of log volume.
    with_date_key = enriched.join(
        F.broadcast(lookups.date_dim.select("date", "date_key")), "date", "left"
    )
    columns_to_drop = (
        "treasure_id",
        "session_start",
        "log_time",
        "date",
        "city_id",
        "amount_of_rain",
    )
    return with_date_key.drop(*columns_to_drop).withColumnRenamed(
        "hunter_id", "user_id"
    )


def _build_fact_changes(
    store: Store,
    resolved: DataFrame,
    versions: DataFrame,
    fact_table: Table,
    reject_table: Table,
) -> list[Change]:
    if not store.has(fact_table):
        return build_fact_appends(store, resolved, versions, fact_table, reject_table)
    last_key = store.highest(fact_table, "fact_key")
    fact_changes, reject_changes = diff_facts(
        store, resolved, versions, fact_table, reject_table, last_key
    )
    answer_updates = (
        answer_changes_from_diff(store, fact_changes)
        if fact_table is tables.FOUND_FACT
        else []
    )
    return [
        fact_table.apply(fact_changes),
        reject_table.apply(reject_changes),
        *answer_updates,
    ]
