"""Jobs that load, export and analyse the graph.

Analysis jobs take the ``store_dir`` of a loaded graph. If it is omitted, they build the graph from the CSV lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.graph import cities, communities, fellows, lines, network, partners
from trovemart.graph.load import SEEKS, Graph, load_graph
from trovemart.graph.network import Network
from trovemart.plans.defaults import CITY_NAME, FULL_NAME
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store


def graph_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load the CSV lines into the graph, overwriting it if ``replace`` is set, and return its vertices and edges."""
    store = Store(spark, store_dir)
    load_graph(store, Sources.parquet(spark, source_dir).graph_csv, replace)
    return Graph.stored(store).elements()


def graph_merge(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    delivered_from: str = "2021-12-01",
) -> DataFrame:
    """Merge the lines exported on or after ``delivered_from`` into the graph, and flag new vertices and edges.

    An empty store is first initialized from the earlier exports.
    """
    store = Store(spark, store_dir)
    lines_df = Sources.parquet(spark, source_dir).graph_csv
    is_recent = F.col("export_date") >= F.lit(delivered_from).cast("date")
    if not store.has(SEEKS):
        load_graph(store, lines_df.filter(~is_recent))
    existing_df = (
        Graph.stored(store)
        .elements()
        .select("kind", "src", "dst", F.lit(False).alias("is_new"))
    )
    load_graph(store, lines_df.filter(is_recent))
    return (
        Graph.stored(store)
        .elements()
        .join(existing_df, ["kind", "src", "dst"], "left")
        .fillna({"is_new": True})
    )


def graph_source_reconcile(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile every input CSV line against the log table, and store the mismatches."""
    return lines.reconcile_lines(
        Sources.parquet(spark, source_dir), Store(spark, store_dir)
    )


def graph_csv_export(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export all visits in the graph loader's six-field CSV format, with a manifest per month."""
    return lines.export_visits(
        Sources.parquet(spark, source_dir), Store(spark, store_dir)
    )


def linked_city(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    city: str = CITY_NAME,
    count: int = 1,
) -> DataFrame:
    """Find the ``count`` cities that share the most hunters with a given city."""
    return cities.find_top_linked_cities(
        _load_graph(spark, source_dir, store_dir), city, count
    )


def linked_city_for_all(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each city, find the other city that shares the most hunters with it."""
    return partners.find_top_link_per_city(_load_graph(spark, source_dir, store_dir))


def fellow_hunters(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    name: str = FULL_NAME,
) -> DataFrame:
    """List the hunters who seek the same treasures as the named hunter, by descending shared treasure count."""
    return fellows.find_hunters_sharing_treasures(
        _load_graph(spark, source_dir, store_dir), name
    )


def fellow_hunter_pairs(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_shared: int = 3,
) -> DataFrame:
    """Find all pairs of hunters with at least ``min_shared`` treasures in common."""
    return fellows.find_similar_hunter_pairs(
        _load_seeks(spark, source_dir, store_dir), min_shared
    )


def approx_similar_hunters(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_similarity: float = 0.5,
    min_treasures: int = 5,
) -> DataFrame:
    """Find hunters with similar treasure sets, such as teams or duplicate accounts, with no false negatives."""
    pairs_df = fellows.find_similar_hunter_pairs(
        _load_seeks(spark, source_dir, store_dir), 1, min_similarity, min_treasures
    )
    return pairs_df.drop("shared_treasures")


def treasure_suggestions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend up to ``count`` unvisited treasures to each hunter, based on what similar hunters seek."""
    return fellows.recommend_treasures(_load_seeks(spark, source_dir, store_dir), count)


def graph_components(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find connected components of hunters linked by shared treasures, to identify isolated player groups."""
    return network.find_hunter_components(
        Network.of(_load_seeks(spark, source_dir, store_dir))
    )


def treasure_pagerank(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each treasure's PageRank in the hunter-treasure graph."""
    return network.compute_treasure_pagerank(
        Network.of(_load_seeks(spark, source_dir, store_dir))
    )


def hunter_separation(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    name: str = FULL_NAME,
) -> DataFrame:
    """Compute each hunter's degrees of separation from the named hunter via shared treasures."""
    graph = _load_graph(spark, source_dir, store_dir)
    seeks_df = graph.seeks if store_dir else materialize(graph.seeks.distinct())
    return network.compute_degrees_of_separation(
        Network.of(seeks_df), fellows.find_hunters_by_name(graph, name)
    )


def graph_dense_core(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_degree: int = 3,
) -> DataFrame:
    """Find the k-core of regular hunters and frequently visited treasures, excluding casual players."""
    return network.find_k_core(
        Network.of(_load_seeks(spark, source_dir, store_dir)), min_degree
    )


def hunter_communities(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect communities of hunters who mostly seek the same treasures."""
    return communities.detect_hunter_communities(
        Network.of(_load_seeks(spark, source_dir, store_dir))
    )


def _load_graph(spark: SparkSession, source_dir: str, store_dir: str | None) -> Graph:
    """Return the stored graph or, without ``store_dir``, build it from the CSV with one ``seeks`` row per visit."""
    if store_dir is None:
        return Graph.of(
            materialize(
                lines.parse_visits(Sources.parquet(spark, source_dir).graph_csv)
            ),
            repeat_seeks=True,
        )
    store = Store(spark, store_dir)
    if not store.has(SEEKS):
        raise FileNotFoundError(f"No graph has been loaded in {store_dir}")
    return Graph.stored(store)


def _load_seeks(
    spark: SparkSession, source_dir: str, store_dir: str | None
) -> DataFrame:
    """Return only the distinct ``seeks`` edges, from the store or the CSV lines."""
    if store_dir is None:
        return materialize(
            Graph.of(
                lines.parse_visits(Sources.parquet(spark, source_dir).graph_csv)
            ).seeks
        )
    return _load_graph(spark, source_dir, store_dir).seeks
