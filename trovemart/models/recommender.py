"""Recommend treasures based on each hunter's location preferences.

Treasures must be visited in person, so preference depends mostly on location. The model assumes that a hunter picks
a place (one of their cities, one of their countries, or anywhere) and then a treasure in it by popularity. A
treasure's score is the probability of the most likely such path. A place's best unsought treasures are near the top
of its ranking, so the top-N recommendations are exact without scoring every treasure for every hunter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.graph.load import Graph
from trovemart.models.scores import log_model_score
from trovemart.operators.frames import run_concurrently, top_n_per_group, union_all
from trovemart.operators.ordered import OrderedGroups
from trovemart.operators.skew import lookup_join
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store, Table

SCOPES = ("city", "country", "anywhere")
_PLACE_KEY = ("scope", "place")
# The top of each ranking is joined to a hunter in pages of this many treasures.
_PAGE_SIZE = 16

HUNTER_TASTES = Table(
    "hunter_tastes",
    "hunter_id string, scope string, place string, sought bigint, taste double",
)
PLACE_RANKINGS = Table(
    "place_rankings",
    "scope string, place string, rank bigint, treasure_id string, appeal double",
)


def fit_recommender(graph: Graph, store: Store, min_treasures: int = 3) -> None:
    """Store the treasure ranking for each place, and taste scores for hunters who seek at least ``min_treasures``."""
    with_country = lookup_join(graph.located_in, graph.in_country, "city")
    places = materialize(
        union_all(
            [
                graph.located_in.selectExpr(
                    "treasure_id", "'city' AS scope", "city AS place"
                ),
                with_country.selectExpr(
                    "treasure_id", "'country' AS scope", "country AS place"
                ).distinct(),
                graph.treasures.selectExpr(
                    "treasure_id", "'anywhere' AS scope", "'' AS place"
                ),
            ]
        )
    )
    tastes, rankings = run_concurrently(
        store.spark,
        lambda: _compute_hunter_tastes(graph.seeks, places, min_treasures),
        lambda: _build_place_rankings(graph.seeks, places),
    )
    store.commit(HUNTER_TASTES.replace(tastes), PLACE_RANKINGS.replace(rankings))


def recommend(
    tastes: DataFrame, rankings: DataFrame, seeks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each hunter's ``top_n`` unsought treasures as ``hunter_id, position, treasure_id, score``."""
    # This cutoff leaves enough candidates even if the treasures a hunter already seeks in a place all rank highest.
    max_rank = F.col("sought") + top_n
    required_pages = tastes.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.ceil(max_rank / _PAGE_SIZE)))
    )
    paged_rankings = rankings.withColumn("page", F.ceil(F.col("rank") / _PAGE_SIZE))
    scored = (
        lookup_join(
            required_pages,
            paged_rankings,
            [*_PLACE_KEY, "page"],
            where=F.col("rank") <= max_rank,
        )
        .groupBy("hunter_id", "treasure_id")
        .agg(F.max(F.col("taste") * F.col("appeal")).alias("score"))
        .join(seeks, ["hunter_id", "treasure_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        scored, ["hunter_id"], [F.desc("score"), "treasure_id"], top_n, "position"
    )
    return recommendations.select("hunter_id", "position", "treasure_id", "score")


def train_and_recommend(
    train_graph: Graph, holdout_seeks: DataFrame, store: Store, top_n: int = 10
) -> DataFrame:
    """Fit the model and return its recommendations, recording their holdout hits against a popularity baseline."""
    fit_recommender(train_graph, store)
    tastes = store.read(HUNTER_TASTES)
    rankings = store.read(PLACE_RANKINGS)

    def count_hits(predictions: DataFrame) -> float:
        return float(
            predictions.join(
                holdout_seeks, ["hunter_id", "treasure_id"], "left_semi"
            ).count()
        )

    recommendations, baseline_hits = run_concurrently(
        store.spark,
        lambda: materialize(recommend(tastes, rankings, train_graph.seeks, top_n)),
        lambda: count_hits(
            recommend(
                tastes.filter("scope = 'anywhere'"), rankings, train_graph.seeks, top_n
            )
        ),
    )
    score_upsert = log_model_score(
        store.spark,
        "treasure_recommender",
        "hits",
        count_hits(recommendations),
        baseline_hits,
    )
    store.commit(score_upsert, check=False)
    return recommendations


def _build_place_rankings(seeks: DataFrame, places: DataFrame) -> DataFrame:
    seeker_counts = seeks.groupBy("treasure_id").agg(F.count("*").alias("seekers"))
    with_counts = lookup_join(places, seeker_counts, "treasure_id").withColumn(
        "obscurity", -F.col("seekers")
    )
    groups = OrderedGroups.of(with_counts, _PLACE_KEY, ["obscurity", "treasure_id"])
    totals = groups.rows().groupBy(*_PLACE_KEY).agg(F.sum("seekers").alias("total"))
    ranked = lookup_join(
        groups.with_number("rank").rows(), totals, _PLACE_KEY, census=places
    )
    return ranked.withColumn("appeal", F.col("seekers") / F.col("total"))


def _compute_hunter_tastes(
    seeks: DataFrame, places: DataFrame, min_treasures: int
) -> DataFrame:
    """Compute ``taste`` per hunter and place: the share of the hunter's treasures there, times the scope's weight.

    Scope weights are leave-one-out estimates over the edges: each is how often that scope is the narrowest
    one in which the hunter has another treasure.
    """
    place_counts = (
        lookup_join(seeks, places, "treasure_id")
        .groupBy("hunter_id", *_PLACE_KEY)
        .agg(F.count("*").alias("sought"))
    )
    hit_exprs = (
        F.expr(
            f"coalesce(sum(sought) FILTER (WHERE scope = '{scope}' AND sought > 1), 0)"
        )
        for scope in SCOPES
    )
    place_counts = materialize(place_counts)
    scope_hits = list(place_counts.agg(*hit_exprs).first())
    gains = [
        max(wider - narrower, 0) + 1
        for narrower, wider in zip([0, *scope_hits], scope_hits)
    ]
    weight = F.coalesce(
        *(
            F.when(F.col("scope") == scope, gain / sum(gains))
            for scope, gain in zip(SCOPES, gains)
        )
    )

    eligible_hunters = place_counts.filter(
        (F.col("scope") == "anywhere") & (F.col("sought") >= min_treasures)
    )
    with_totals = lookup_join(
        place_counts,
        eligible_hunters.selectExpr("hunter_id", "sought AS total"),
        "hunter_id",
    )
    return with_totals.withColumn("taste", weight * F.col("sought") / F.col("total"))
