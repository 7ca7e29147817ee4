"""Pre-load data quality checks on the source tables: key constraints, value ranges and duplicate visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.functions.classes import TYPE_ATTRIBUTES
from trovemart.operators.constraints import (
    Rule,
    foreign_key,
    in_range,
    not_null,
    unique,
    violations,
)
from trovemart.operators.frames import create_small_df, union_all
from trovemart.operators.screens import prefilter_by_keys
from trovemart.operators.sizes import materialize_lookup
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.warehouse.build import row_counts
from trovemart.warehouse.logs import deduplicate_logs
from trovemart.warehouse.tables import SOURCE_VIOLATIONS


def _required_foreign_key_rules(
    column: str, parent: str, parent_key: str
) -> list[Rule]:
    return [not_null(column), foreign_key(column, parent, parent_key, whole_rows=True)]


def _type_attribute_rules(column: str, attribute: str) -> list[Rule]:
    return [not_null(column), in_range(column, 0, TYPE_ATTRIBUTES[attribute])]


# Natural key of a visit. Logs that match on all of these columns, with no nulls, describe the same visit.
VISIT_KEY = ("hunter_id", "treasure_id", "log_type", "log_time")
SOURCE_RULES = {
    "city": _required_foreign_key_rules("country_code", "country", "code"),
    "user_table": _required_foreign_key_rules("city_city_id", "city", "city_id"),
    "treasure": [
        *_required_foreign_key_rules("city_city_id", "city", "city_id"),
        *_required_foreign_key_rules("owner_id", "user_table", "id"),
        *_type_attribute_rules("difficulty", "difficulty"),
        *_type_attribute_rules("terrain", "terrain"),
    ],
    "stage": [
        *_type_attribute_rules("container_size", "size"),
        *_type_attribute_rules("visibility", "visibility"),
    ],
    "treasure_stages": [
        *_required_foreign_key_rules("treasure_id", "treasure", "id"),
        *_required_foreign_key_rules("stages_id", "stage", "id"),
    ],
    "treasure_log": [
        *_required_foreign_key_rules("hunter_id", "user_table", "id"),
        *_required_foreign_key_rules("treasure_id", "treasure", "id"),
        not_null("session_start"),
        not_null("log_time"),
        unique("id"),
    ],
}


def check_sources(sources: Sources, store: Store) -> DataFrame:
    """Store the rule violations and return the ``violations`` and ``checked_rows`` counts for each rule."""
    violation_dfs = (
        violations(name, sources.table(name), rules, sources.table)
        for name, rules in SOURCE_RULES.items()
    )
    store.commit(SOURCE_VIOLATIONS.replace(union_all(violation_dfs)))

    rule_key = ["table_name", "column_name", "rule"]
    rule_rows = [
        (name, rule.column, rule.name)
        for name, rules in SOURCE_RULES.items()
        for rule in rules
    ]
    all_rules = create_small_df(
        store.spark, rule_rows, "table_name string, column_name string, rule string"
    )
    violation_counts = (
        store.read(SOURCE_VIOLATIONS)
        .groupBy(*rule_key)
        .agg(F.sum("occurrences").alias("violations"))
    )
    table_row_counts = row_counts({name: sources.table(name) for name in SOURCE_RULES})
    report = (
        all_rules.join(violation_counts, rule_key, "left")
        .join(table_row_counts, "table_name")
        .fillna({"violations": 0})
    )
    return report.select(
        *rule_key, "violations", F.col("row_count").alias("checked_rows")
    )


def find_duplicate_logs(logs: DataFrame) -> DataFrame:
    """Return the logs that duplicate a visit logged under a lower id, with the lowest id as ``original_id``.

    For most logs, only a hash of the visit key is shuffled. Logs with matching hashes are then compared on the full key.
    """
    visits = logs.dropna(subset=VISIT_KEY).select(
        "id", *VISIT_KEY, F.xxhash64(*VISIT_KEY).alias("visit")
    )
    duplicate_hashes = materialize(
        visits.groupBy("visit").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        prefilter_by_keys(visits, duplicate_hashes, "visit").drop("visit")
    )
    id_ranges = candidates.groupBy(*VISIT_KEY).agg(
        F.min("id").alias("original_id"), F.max("id").alias("last_id")
    )
    duplicate_visits = materialize_lookup(
        id_ranges.filter("original_id != last_id").drop("last_id")
    )
    return deduplicate_logs(
        lookup_join(candidates, duplicate_visits, VISIT_KEY).filter(
            "id != original_id"
        ),
        "original_id",
        *VISIT_KEY,
    )
