"""Predict the probability that a visit ends in a find, using logistic regression.

The features are the treasure's difficulty and terrain, whether it is in the hunter's home city, the weather, and
its streak of failed visits, which signals a missing treasure. All features are categorical, so the examples
aggregate into a bounded number of weighted combinations, and training never rescans the logs.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trovemart.functions.calendar import calendar_date
from trovemart.functions.classes import (
    NO_RAIN,
    RAIN,
    TYPE_ATTRIBUTES,
    is_find,
    weather_key,
)
from trovemart.models.scores import log_model_score
from trovemart.operators.frames import create_small_df
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store, Table
from trovemart.warehouse.logs import get_logs_with_treasure
from trovemart.warehouse.weather import build_weather_history, join_rainfall

FEATURES = (
    *(
        f"{name} = {value}"
        for name in ("difficulty", "terrain")
        for value in range(TYPE_ATTRIBUTES[name] + 1)
    ),
    "is_home",
    f"weather_key = {RAIN}",
    f"weather_key = {NO_RAIN}",
    *(f"failed_run >= {threshold}" for threshold in (1, 2, 4, 8)),
)
# Failure streaks are computed in time steps of STEP_DAYS days and snapshotted every STEPS_PER_PERIOD steps.
STEP_DAYS = 7
STEPS_PER_PERIOD = 26
# L2 regularization strength, expressed as a number of examples. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 20.0
MIN_PROBABILITY = 1e-6
# Key of the store note that holds the path of the saved model.
MODEL_FOLDER = "find_probability_model"

FIND_PROBABILITIES = Table(
    "find_probabilities",
    "log_id binary, found boolean, probability double, difficulty int",
)


def build_examples(sources: Sources, cutoff: str) -> DataFrame:
    """Return each visit with its features, the label ``found``, and ``is_training`` (true before ``cutoff``)."""
    logs = sources.treasure_log
    home_cities = sources.user_table.selectExpr(
        "id AS hunter_id", "city_city_id AS home_id"
    )
    with_home = lookup_join(
        logs.dropna(subset=["log_type", "log_time"]),
        home_cities,
        "hunter_id",
        "left",
        census=logs,
    )
    columns = (
        "treasure_id",
        "log_type",
        "log_time",
        "difficulty",
        "terrain",
        "city_id",
    )
    visits = get_logs_with_treasure(
        with_home, sources, *columns, "home_id = city_id AS is_home"
    )
    # Training visits have negative steps. All later visits share step 0 to prevent label leakage between them.
    step = F.least(
        F.floor(
            F.datediff(calendar_date(F.col("log_time")), F.lit(cutoff)) / STEP_DAYS
        ),
        F.lit(0),
    )
    visits = materialize(
        join_rainfall(visits, build_weather_history(sources)).select(
            "log_id",
            "treasure_id",
            "difficulty",
            "terrain",
            "is_home",
            weather_key(F.col("amount_of_rain")).alias("weather_key"),
            step.alias("step"),
            is_find().alias("found"),
        )
    )
    with_streaks = lookup_join(
        visits, _compute_failure_streaks(visits), ["treasure_id", "step"], "left"
    )
    return with_streaks.withColumn("is_training", F.col("step") < 0)


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one positive and one negative pseudo-example so that it is well defined for any input."""
    combinations = (
        train_df.groupBy(_indicator_features().alias("indicators"), "found")
        .count()
        .collect()
    )
    pseudo_examples = [([0.0] * len(FEATURES), found, 1) for found in (False, True)]
    # Sorting the rows and using a single partition makes the summation order deterministic.
    rows = sorted(map(tuple, combinations)) + pseudo_examples
    weighted = create_small_df(
        train_df.sparkSession,
        rows,
        "indicators array<double>, found boolean, weight bigint",
    )
    labelled = weighted.coalesce(1).withColumns(
        {
            "features": array_to_vector(F.col("indicators")),
            "label": F.col("found").cast("double"),
        }
    )
    reg_param = PRIOR_STRENGTH / sum(weight for *_, weight in rows)
    return LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5).fit(
        labelled
    )


def predict(model: LogisticRegressionModel, visits: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of a find to each visit."""
    scored = model.transform(
        visits.withColumn("features", array_to_vector(_indicator_features()))
    )
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return scored.select(*visits.columns, clipped.alias("probability"))


def train_and_score(sources: Sources, store: Store, cutoff: str) -> None:
    """Train on the visits before ``cutoff``, save the model, and store its scores for the later visits."""
    visits = build_examples(sources, cutoff)
    train_df = visits.filter("is_training")
    model_path = f"{store.root}/{MODEL_FOLDER}/{uuid.uuid4().hex}"
    fit(train_df).save(model_path)
    predictions = predict(
        LogisticRegressionModel.load(model_path), visits.filter("NOT is_training")
    )
    scored = materialize(FIND_PROBABILITIES.conform(predictions))
    score_upsert = log_model_score(
        store.spark,
        "find_probability",
        "log_loss",
        *_compute_log_losses(scored, train_df),
    )
    store.commit(
        FIND_PROBABILITIES.replace(scored),
        score_upsert,
        notes={MODEL_FOLDER: model_path},
        check=False,
    )


def _indicator_features() -> Column:
    return F.expr(
        f"array({', '.join(f'if({feature}, 1d, 0d)' for feature in FEATURES)})"
    )


def _compute_failure_streaks(visits: DataFrame) -> DataFrame:
    """For each treasure and step, count the visits since the last step with a find, as of the start of the period.

    Held-out visits are scored with features as of the cutoff, so training visits use equally stale features.
    """
    steps = visits.groupBy("treasure_id", "step").agg(
        F.count("*").alias("visits"), F.max("found").alias("found")
    )
    treasure_window = Window.partitionBy("treasure_id").orderBy("step")
    preceding_window = treasure_window.rowsBetween(Window.unboundedPreceding, -1)
    visits_at_last_find = F.coalesce(
        F.max(F.when(F.col("found"), F.col("so_far"))).over(preceding_window), F.lit(0)
    )
    period_window = Window.partitionBy(
        "treasure_id", F.floor(F.col("step") / STEPS_PER_PERIOD)
    ).orderBy("step")
    streaks = (
        steps.withColumn("so_far", F.sum("visits").over(treasure_window))
        .withColumn("run", F.col("so_far") - F.col("visits") - visits_at_last_find)
        .select(
            "treasure_id",
            "step",
            F.first("run").over(period_window).alias("failed_run"),
        )
    )
    return streaks.filter("failed_run > 0")


def _compute_log_losses(
    scored: DataFrame, train_df: DataFrame
) -> tuple[float | None, float | None]:
    """Return the mean log loss of the model and of the baseline, which is the smoothed find rate per difficulty."""

    def log_loss(prob_col: str) -> Column:
        return F.avg(
            -F.log(
                F.when(F.col("found"), F.col(prob_col)).otherwise(1 - F.col(prob_col))
            )
        )

    # Wrap difficulty in a struct to make the join null-safe.
    join_key = F.struct("difficulty").alias("kind")
    rates = train_df.groupBy(join_key).agg(
        ((F.count_if("found") + 1) / (F.count("*") + 2)).alias("rate")
    )
    joined = lookup_join(
        scored.select("found", "probability", join_key), rates, "kind", "left"
    ).fillna({"rate": 0.5})
    return tuple(joined.agg(log_loss("probability"), log_loss("rate")).first())
