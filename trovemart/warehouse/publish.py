"""Publish the star schema as catalog tables and views for SQL clients."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.reports.sql_questions import ALL_ANSWERS, FINDS, QUESTIONS, question_sql
from trovemart.sources import filesystem
from trovemart.sources.catalog import Catalog, Publication
from trovemart.sources.store import Store
from trovemart.warehouse.tables import (
    DATE_DIM,
    FOUND_FACT,
    RAIN_DIM,
    TYPE_DIM,
    USER_DIM,
)

DIMENSIONS = (DATE_DIM, TYPE_DIM, RAIN_DIM, USER_DIM)
PUBLISHED_TABLES = (*DIMENSIONS, FOUND_FACT)


def open_catalog(store: Store, database: str | None = None) -> Catalog:
    """Open the store's catalog database and attach its previously published tables.

    The database files are located under the store's root. The default database name is derived from that path.
    """
    root = filesystem.qualify_path(store.spark, store.root)
    database = database or f"trovemart_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"
    catalog = Catalog(store.spark, database, f"{root}/published/{database}")
    catalog.attach()
    return catalog


def publish_star(store: Store, catalog: Catalog) -> None:
    """Publish the four dimensions, then the fact table partitioned by a derived ``month_key`` column.

    Also define the views: ``finds`` (denormalized facts), one per question, and ``answers`` for all questions.
    """
    dimensions = (
        Publication(table.name, store.read(table), store.folders(table))
        for table in DIMENSIONS
    )
    facts_with_month = store.read(FOUND_FACT).withColumn(
        "month_key", F.expr("int(date_key div 100)")
    )
    facts = Publication(
        FOUND_FACT.name,
        facts_with_month,
        store.folders(FOUND_FACT),
        "month_key",
        sort_by=("date_key",),
    )
    catalog.publish(*dimensions, facts)

    views = {
        "finds": FINDS,
        "answers": ALL_ANSWERS,
        **{name: question_sql(name) for name in QUESTIONS},
    }
    catalog.define_views(
        {
            name: _qualify_table_names(statement, catalog.database)
            for name, statement in views.items()
        }
    )


def query_all_questions(spark: SparkSession, database: str) -> DataFrame:
    """Return ``question, group_value, facts, answer`` from a single scan of the facts published in ``database``."""
    return spark.sql(_qualify_table_names(ALL_ANSWERS, database))


def _qualify_table_names(statement: str, database: str) -> str:
    return statement.format(
        **{table.name: f"`{database}`.{table.name}" for table in PUBLISHED_TABLES}
    )
