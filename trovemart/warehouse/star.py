"""Star schema access for reports: return one row per fact, joined to the requested dimension columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.operators.sizes import fits_broadcast
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store, Table
from trovemart.warehouse.dimensions import build_rain_dimension, build_type_dimension
from trovemart.warehouse.facts import FactLookups, get_accepted_facts, resolve_finds
from trovemart.warehouse.tables import DATE_DIM, FOUND_FACT, RAIN_DIM, TYPE_DIM


@dataclass(frozen=True)
class StoredStar:
    """Star schema read from a built warehouse."""

    store: Store

    def facts(self, *columns: str) -> DataFrame:
        """Select columns from the fact table and its date, type and rain dimensions."""
        return _join_dimensions(self.store.read(FOUND_FACT), columns, self.store.read)


@dataclass(frozen=True)
class DerivedStar:
    """Star schema computed from the sources on the fly, for ad hoc queries without a warehouse build."""

    sources: Sources

    def facts(self, *columns: str) -> DataFrame:
        """Like :meth:`StoredStar.facts`, but without surrogate keys. Weather is computed only if requested."""
        logs = self.sources.treasure_log
        required_columns = {
            *columns,
            *(table.key[0] for table in _get_required_dimensions(columns)),
        }
        lookups = FactLookups.derived(
            self.sources, with_weather="weather_key" in required_columns
        )
        # Deduplicate after column pruning, unless the user join requires a shuffle anyway.
        defer_dedup = fits_broadcast(lookups.versions)
        facts = get_accepted_facts(resolve_finds(logs, lookups, defer_dedup))
        if defer_dedup:
            facts = facts.select(
                *(
                    name
                    for name in facts.columns
                    if name in required_columns or name == "log_id"
                )
            ).distinct()

        def derive_dimension(table: Table) -> DataFrame:
            if table is DATE_DIM:
                return lookups.date_dim
            return (
                build_type_dimension(logs.sparkSession)
                if table is TYPE_DIM
                else build_rain_dimension(logs.sparkSession)
            )

        return _join_dimensions(facts, columns, derive_dimension)


Star = StoredStar | DerivedStar


def open_star(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> Star:
    """Open the star schema in ``store_dir`` if given; otherwise derive it from the tables in ``source_dir``."""
    if store_dir is None:
        return DerivedStar(Sources.parquet(spark, source_dir))
    store = Store(spark, store_dir)
    if not store.has(FOUND_FACT):
        raise FileNotFoundError(f"No warehouse has been built in {store_dir}")
    return StoredStar(store)


def _get_required_dimensions(columns: Sequence[str]) -> list[Table]:
    attributes = set(columns) - set(FOUND_FACT.schema.names)
    return [
        table
        for table in (DATE_DIM, TYPE_DIM, RAIN_DIM)
        if attributes.intersection(table.schema.names)
    ]


def _join_dimensions(
    facts: DataFrame, columns: Sequence[str], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Broadcast join the required dimensions, which stay small: 300 types, 3 weather classes, one row per day."""
    for table in _get_required_dimensions(columns):
        facts = facts.join(F.broadcast(read_table(table)), list(table.key))
    return facts.select(*columns)
