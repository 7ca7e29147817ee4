"""Multiple linear regression of search time on experience, rain, difficulty and hint length."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import functions as F

from trovemart.functions.classes import RAIN
from trovemart.operators.frames import create_small_df
from trovemart.sources.store import Store, Table
from trovemart.warehouse.star import Star

TERMS = {
    "intercept": "1",
    "difficulty": "difficulty",
    "terrain": "terrain",
    "size": "size",
    "total_stages": "total_stages",
    "log_description": "log1p(description_length)",
    "rain": f"weather_key = {RAIN}",
    "professional": "experience_level = 'Professional'",
    "pirate": "experience_level = 'Pirate'",
}
_INPUT_COLUMNS = "search_time difficulty terrain size total_stages description_length weather_key experience_level".split()

SEARCH_TIME_MODEL = Table(
    "search_time_model", "term string, coefficient double, facts bigint"
)


def fit_search_time(star: Star, store: Store) -> None:
    """Fit a least-squares model to the log of the positive search times and store the coefficients.

    A single aggregation sums the pairwise products of the terms, and only those sums are collected to the driver.
    Solving by pseudo-inverse stays exact when terms are constant or collinear, e.g. if no find was made in the rain.
    """
    exprs = [*TERMS.values(), "ln(search_time)"]
    facts_df = star.facts(*_INPUT_COLUMNS).filter("search_time > 0")
    values_df = facts_df.selectExpr(
        *(f"double({expr}) AS v{index}" for index, expr in enumerate(exprs))
    )
    pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    count, *sums = values_df.agg(
        F.count("*"), *(F.expr(f"sum(v{i} * v{j})") for i, j in pairs)
    ).first()

    rows = []
    if count:
        products = np.zeros((len(exprs), len(exprs)))
        for (i, j), total in zip(pairs, sums):
            products[i, j] = products[j, i] = total
        weights = _solve_normal_equations(products[:-1, :-1], products[:-1, -1])
        rows = [(term, float(weight), count) for term, weight in zip(TERMS, weights)]
    store.commit(
        SEARCH_TIME_MODEL.replace(
            create_small_df(store.spark, rows, SEARCH_TIME_MODEL.columns)
        )
    )


def _solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaling each term to unit norm so that large terms do not dominate numerically."""
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1
    scaled_weights, *_ = np.linalg.lstsq(
        gram / np.outer(norms, norms), moments / norms, rcond=1e-12
    )
    return scaled_weights / norms
