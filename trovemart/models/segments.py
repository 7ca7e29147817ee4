"""Behavioural segmentation of hunters using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_date
from trovemart.functions.classes import TYPE_ATTRIBUTES, is_find
from trovemart.operators.frames import create_small_df
from trovemart.session import shuffle_partitions
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store, Table
from trovemart.warehouse.logs import get_logs_with_treasure

SATURDAY = 5
# K-means runs one job per iteration, so avoid splitting a small input across many tasks.
MIN_HUNTERS_PER_TASK = 1_000
# SQL expressions for the clustering features, before standardisation.
FEATURES = ("ln(visits)", "find_rate", "avg_difficulty", "weekend_share")

SEGMENT_SCALING = Table(
    "segment_scaling", "feature string, mean double, deviation double"
)
SEGMENT_CENTRES = Table("segment_centres", "segment int, centre array<double>")


def build_hunter_features(sources: Sources, min_visits: int = 5) -> DataFrame:
    """Compute ``visits, find_rate, avg_difficulty, weekend_share`` per hunter with at least ``min_visits`` visits."""
    logs_df = sources.treasure_log.dropna(subset=["hunter_id", "log_time"])
    logs_df = logs_df.withColumn(
        "on_weekend", F.weekday(calendar_date(F.col("log_time"))) >= SATURDAY
    )
    visits_df = get_logs_with_treasure(
        logs_df, sources, "hunter_id", "log_type", "difficulty", "on_weekend"
    )
    valid_df = visits_df.filter(
        F.col("difficulty").between(0, TYPE_ATTRIBUTES["difficulty"])
    )
    hunters_df = valid_df.groupBy("hunter_id").agg(
        F.count("*").alias("visits"),
        (F.count_if(is_find()) / F.count("*")).alias("find_rate"),
        F.avg("difficulty").alias("avg_difficulty"),
        (F.count_if("on_weekend") / F.count("*")).alias("weekend_share"),
    )
    return hunters_df.filter(F.col("visits") >= min_visits)


def fit_segments(
    hunters_df: DataFrame, store: Store, num_segments: int = 5, seed: int = 0
) -> None:
    """Cluster the hunters and store the scaling parameters and centres. Segments are numbered by ascending visits."""
    # Round away floating-point differences caused by the nondeterministic merge order of partial sums.
    stat_exprs = (
        F.expr(f"struct(round(avg({name}), 9), round(stddev_pop({name}), 9))")
        for name in FEATURES
    )
    count, *feature_stats = hunters_df.agg(F.count("*"), *stat_exprs).first()
    scaling = {name: tuple(stats) for name, stats in zip(FEATURES, feature_stats)}

    centres = []
    if count:
        # Initial centres are sampled by row position, so make the row order deterministic first.
        num_partitions = min(
            count // MIN_HUNTERS_PER_TASK + 1, shuffle_partitions(store.spark)
        )
        sorted_df = hunters_df.repartition(
            num_partitions, "hunter_id"
        ).sortWithinPartitions("hunter_id")
        features_df = sorted_df.select(
            array_to_vector(F.array(*_standardised_features(scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=0.005).fit(
            features_df
        )
        centres = sorted(centre.round(9).tolist() for centre in model.clusterCenters())
    scaling_rows = [(name, *stats) for name, stats in scaling.items()]
    store.commit(
        SEGMENT_SCALING.replace(
            create_small_df(store.spark, scaling_rows, SEGMENT_SCALING.columns)
        ),
        SEGMENT_CENTRES.replace(
            create_small_df(store.spark, enumerate(centres), SEGMENT_CENTRES.columns)
        ),
    )


def with_segment(hunters_df: DataFrame, store: Store) -> DataFrame:
    """Assign each hunter the ``segment`` of the nearest stored cluster centre."""
    features = _standardised_features(
        {
            row.feature: (row.mean, row.deviation)
            for row in store.read(SEGMENT_SCALING).collect()
        }
    )
    distances = [
        sum(
            (feature - coordinate) ** 2 for feature, coordinate in zip(features, centre)
        )
        for _, centre in sorted(store.read(SEGMENT_CENTRES).collect())
    ]
    distances_df = hunters_df.withColumn(
        "distances", F.array(*distances).cast("array<double>")
    )
    return distances_df.selectExpr(
        *hunters_df.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _standardised_features(scaling: dict[str, tuple[float, float]]) -> list[Column]:
    columns = []
    for name in FEATURES:
        mean, stddev = scaling[name]
        columns.append((F.expr(name) - mean) / stddev if stddev else F.lit(0.0))
    return columns
