"""Jobs that train a model, save it to a store, and apply it. Holdout metrics are written to ``model_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.functions.text import hex_encode_ids
from trovemart.graph.lines import parse_visits
from trovemart.graph.load import Graph
from trovemart.models import (
    find_probability,
    forecast,
    recommender,
    search_time,
    segments,
)
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.warehouse.star import DerivedStar, StoredStar
from trovemart.warehouse.tables import FOUND_FACT


def search_time_regression(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a multiple regression of search time on experience, rain, difficulty and description length."""
    store = Store(spark, store_dir)
    star = (
        StoredStar(store)
        if store.has(FOUND_FACT)
        else DerivedStar(Sources.parquet(spark, source_dir))
    )
    search_time.fit_search_time(star, store)
    return store.read(search_time.SEARCH_TIME_MODEL)


def find_probability_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    train_before: str = "2021-07-01",
) -> DataFrame:
    """Train a find probability model on visits before ``train_before`` and score the later visits."""
    store = Store(spark, store_dir)
    find_probability.train_and_score(
        Sources.parquet(spark, source_dir), store, train_before
    )
    return hex_encode_ids(
        store.read(find_probability.FIND_PROBABILITIES).drop("difficulty")
    )


def treasure_recommender(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    train_before: str = "2021-12-01",
    count: int = 10,
) -> DataFrame:
    """Train a recommender on graph exports before ``train_before`` and recommend new treasures to each hunter."""
    lines = Sources.parquet(spark, source_dir).graph_csv
    is_training = F.col("export_date") < F.lit(train_before).cast("date")
    train_graph = Graph.of(materialize(parse_visits(lines.filter(is_training))))
    test_graph = Graph.of(parse_visits(lines.filter(~is_training)))
    return recommender.train_and_recommend(
        train_graph, test_graph.seeks, Store(spark, store_dir), count
    )


def hunter_segments(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster the hunters by behaviour, as a richer alternative to the fixed experience levels."""
    store = Store(spark, store_dir)
    hunter_features = materialize(
        segments.build_hunter_features(Sources.parquet(spark, source_dir))
    )
    segments.fit_segments(hunter_features, store, count)
    return hex_encode_ids(segments.with_segment(hunter_features, store))


def city_finds_forecast(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    start: str = "2021-12-01",
    days: int = 28,
) -> DataFrame:
    """Forecast every active city's daily finds from weekday and seasonal patterns."""
    store = Store(spark, store_dir)
    forecast.forecast_cities(Sources.parquet(spark, source_dir), store, start, days)
    return hex_encode_ids(store.read(forecast.CITY_FORECASTS))
