"""Define the graph's four vertex and three edge tables, and merge incoming CSV batches into them.

Hunters and treasures are keyed by id. Cities and countries are keyed by name, so identical names share a vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.graph.lines import parse_lines
from trovemart.operators.frames import union_all
from trovemart.sources.operational import SCHEMAS
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store, Table

# line_no identifies the source line of full_name.
HUNTERS = Table(
    "hunters", "hunter_id string, full_name string, line_no bigint", key=("hunter_id",)
)
TREASURES = Table("treasures", "treasure_id string", key=("treasure_id",))
CITIES = Table("cities", "city string", key=("city",))
COUNTRIES = Table("countries", "country string", key=("country",))
SEEKS = Table(
    "seeks", "hunter_id string, treasure_id string", key=("hunter_id", "treasure_id")
)
LOCATED_IN = Table(
    "located_in", "treasure_id string, city string", key=("treasure_id", "city")
)
IN_COUNTRY = Table("in_country", "city string, country string", key=("city", "country"))
MALFORMED_LINES = Table(
    "malformed_lines", SCHEMAS["graph_csv"], key=("export_date", "line_no")
)

VERTICES = {
    "Hunter": HUNTERS,
    "Treasure": TREASURES,
    "City": CITIES,
    "Country": COUNTRIES,
}
EDGES = {"SEEKS": SEEKS, "LOCATED_IN": LOCATED_IN, "IN_COUNTRY": IN_COUNTRY}
GRAPH_TABLES = VERTICES | EDGES


@dataclass(frozen=True)
class Graph:
    """The graph's vertex and edge DataFrames, each named after its table."""

    hunters: DataFrame
    treasures: DataFrame
    cities: DataFrame
    countries: DataFrame
    seeks: DataFrame
    located_in: DataFrame
    in_country: DataFrame

    @classmethod
    def of(cls, visits: DataFrame, repeat_seeks: bool = False) -> Graph:
        """Build a graph from visits, taking each hunter's name from their earliest line.

        Analyses that tolerate duplicate edges can set ``repeat_seeks`` to skip deduplicating ``seeks``, which avoids
        the largest shuffle.
        """
        first_line_aggs = F.min_by("full_name", "line_no").alias("full_name"), F.min(
            "line_no"
        ).alias("line_no")
        hunters = visits.groupBy("hunter_id").agg(*first_line_aggs)
        other_dfs = {
            t.name: visits.select(*t.key).distinct()
            for t in GRAPH_TABLES.values()
            if t is not HUNTERS
        }
        if repeat_seeks:
            other_dfs[SEEKS.name] = visits.select(*SEEKS.key)
        return cls(hunters, **other_dfs)

    @classmethod
    def stored(cls, store: Store) -> Graph:
        """Read the graph from ``store``."""
        return cls(**{table.name: store.read(table) for table in GRAPH_TABLES.values()})

    def elements(self) -> DataFrame:
        """Return all vertices and edges as ``kind, src, dst, full_name``. Vertices have an empty ``dst``."""
        return union_all(
            getattr(self, table.name).select(
                F.lit(kind).alias("kind"),
                F.col(table.key[0]).alias("src"),
                (F.col(table.key[1]) if kind in EDGES else F.lit("")).alias("dst"),
                (
                    F.col("full_name")
                    if table is HUNTERS
                    else F.lit(None).cast("string")
                ).alias("full_name"),
            )
            for kind, table in GRAPH_TABLES.items()
        )


def build_graph_changes(
    store: Store, lines: DataFrame, replace: bool = False
) -> list[Change]:
    """Build changes that append new rows to the stored graph, or overwrite it if ``replace`` is set."""
    return [
        t.replace(df) if replace else t.append(store.unseen(t, df))
        for t, df in _build_table_dfs(lines).items()
    ]


def streamed_graph_changes(store: Store, lines: DataFrame) -> list[Change]:
    """Build incremental changes for out-of-order lines, updating a hunter's name when an earlier line arrives."""
    table_dfs = _build_table_dfs(lines)
    hunters = table_dfs.pop(HUNTERS)
    stored_hunters = store.read_for(HUNTERS, hunters).selectExpr(
        "hunter_id", "line_no AS stored_line"
    )
    hunter_upserts = hunters.join(stored_hunters, "hunter_id", "left").filter(
        "stored_line IS NULL OR line_no < stored_line"
    )
    return [
        HUNTERS.upsert(hunter_upserts),
        *(table.append(store.unseen(table, df)) for table, df in table_dfs.items()),
    ]


def load_graph(store: Store, lines: DataFrame, replace: bool = False) -> None:
    """Merge lines into the stored graph, or overwrite it if ``replace`` is set. Merging keeps existing hunter names.

    All tables are committed atomically, so readers never see an edge without its vertices.
    """
    changes = build_graph_changes(store, lines, replace)
    store.commit(
        *changes, check=False, verify=lambda staged: staged.check(*VERTICES.values())
    )


def _build_table_dfs(lines: DataFrame) -> dict[Table, DataFrame]:
    parsed = parse_lines(lines).withColumn(
        "line_text", F.when(~F.col("well_formed"), F.col("line_text"))
    )
    parsed = materialize(parsed.drop("log_id"))
    graph = Graph.of(parsed.filter("well_formed"))
    table_dfs = {table: getattr(graph, table.name) for table in GRAPH_TABLES.values()}
    return table_dfs | {MALFORMED_LINES: parsed.filter("NOT well_formed")}
