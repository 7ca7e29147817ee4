"""Evaluation metrics for each model on held-out data, compared with a simple baseline."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from trovemart.operators.frames import create_small_df
from trovemart.sources.store import Change, Table

logger = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    "name string, metric string, model double, baseline double",
    key=("name",),
)


def log_model_score(
    spark: SparkSession,
    name: str,
    metric: str,
    score: float | None,
    baseline: float | None,
) -> Change:
    """Log a model's score and return the uncommitted upsert that records it in ``MODEL_SCORES``."""
    logger.info(
        "%s: %s is %s, against %s for the baseline", name, metric, score, baseline
    )
    return MODEL_SCORES.upsert(
        create_small_df(spark, [(name, metric, score, baseline)], MODEL_SCORES.columns)
    )
