"""Materialized answers to the standard questions, maintained incrementally from fact changes.

Every answer is a count or a mean, so each group needs only a fact count and an exact sum. Inserts are added to their
groups, deletes are subtracted, and updates do both. Every load commits the new totals atomically with the facts, so
the totals cannot go stale or double-count a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.differences import diff_by_key
from trovemart.reports.sql_questions import ANSWER, totals_sql
from trovemart.sources.store import Change, Store
from trovemart.warehouse.dimensions import build_rain_dimension, build_type_dimension
from trovemart.warehouse.loads import IncrementalLoad
from trovemart.warehouse.tables import (
    ANSWER_HISTORY,
    DATE_DIM,
    FOUND_FACT,
    QUESTION_TOTALS,
)

_INPUT_COLUMNS = "date_key type_key weather_key experience_level search_time description_length total_stages".split()


def enable_answer_maintenance(store: Store) -> None:
    """Enable incremental answer maintenance, initializing the totals with a one-time scan of the existing facts."""
    if not store.has(QUESTION_TOTALS):
        facts = store.read(FOUND_FACT).withColumn("weight", F.lit(1))
        store.commit(QUESTION_TOTALS.replace(_totals(facts, store.read(DATE_DIM))))


def answer_changes(
    store: Store,
    added: DataFrame,
    removed: DataFrame | None = None,
    date_dim: DataFrame | None = None,
) -> list[Change]:
    """Return the change to the totals for added and removed facts, or an empty list if maintenance is disabled."""
    if not store.has(QUESTION_TOTALS):
        return []
    facts = added.select(*_INPUT_COLUMNS, F.lit(1).alias("weight"))
    if removed is not None:
        facts = facts.unionByName(
            removed.select(*_INPUT_COLUMNS, F.lit(-1).alias("weight"))
        )
    deltas = _totals(facts, store.read(DATE_DIM) if date_dim is None else date_dim)
    groups = (
        store.read(QUESTION_TOTALS).unionByName(deltas).groupBy(*QUESTION_TOTALS.key)
    )
    totals = groups.agg(F.sum("facts").alias("facts"), F.sum("total").alias("total"))
    return [QUESTION_TOTALS.replace(totals.filter("facts != 0 OR total != 0"))]


def answer_changes_from_diff(
    store: Store, fact_diff: DataFrame, date_dim: DataFrame | None = None
) -> list[Change]:
    """Return the :func:`answer_changes` for a fact diff produced by ``diff_by_key``."""
    added, removed = (
        fact_diff.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("new", "old")
    )
    return answer_changes(store, added, removed, date_dim)


def current_answers(store: Store) -> DataFrame:
    """Return ``question, group_value, facts, answer`` for each non-empty group, without scanning the fact table."""
    return store.read(QUESTION_TOTALS).selectExpr(
        "question", "group_value", "facts", f"{ANSWER} AS answer"
    )


def record_answers(store: Store, load: IncrementalLoad) -> None:
    """Append a snapshot of the current answers to the history table, unless a rerun left them unchanged."""
    answers = current_answers(store)
    previous = store.read(ANSWER_HISTORY).filter(F.col("load_no") == load.number - 1)
    if (
        not load.is_rerun
        or not diff_by_key(previous, answers, QUESTION_TOTALS.key).isEmpty()
    ):
        snapshot = answers.withColumn("load_no", F.lit(load.number))
        store.commit(ANSWER_HISTORY.append(snapshot), notes=load.notes)


def _totals(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    spark = facts.sparkSession
    dimensions = {
        "date_dim": date_dim,
        "type_dim": build_type_dimension(spark),
        "rain_dim": build_rain_dimension(spark),
    }
    return spark.sql(totals_sql("weight"), found_fact=facts, **dimensions)
