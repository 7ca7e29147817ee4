"""PCA whitening of embeddings, fitted with integer arithmetic so that it is independent of partitioning and row order.

Vectors are quantized and deduplicated, so that a heavily duplicated document cannot skew the components. Tasks sum the
outer products of those vectors exactly. The scatter matrix ``n * sum(x x^T) - S S^T`` is then exactly ``n^2`` times the
centred covariance, however far the vectors are from the origin, and :mod:`trovemart.llm.spectrum` decomposes it. Only
that matrix, whose size depends on the embedding dimension, is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.spectrum import leading_eigenpairs
from trovemart.sources import filesystem
from trovemart.sources.scratch import materialize, release
from trovemart.sources.shipping import ship_library

# Each element c is quantized to the integer floor(QUANTIZATION_SCALE * c).
QUANTIZATION_SCALE = 256
# Products of _LIMB_BITS-bit integers, summed over _ROWS_AT_ONCE rows, are exact in float64.
_LIMB_BITS, _ROWS_AT_ONCE = 20, 4096
# Arbitrary-precision sums are split into digits of this many bits for aggregation in Spark.
_DIGIT_BITS = 62
_DEVIATION_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``n`` distinct quantized vectors with exact ``sums``. Rows of ``components`` are unit vectors.

    ``explained`` is each component's explained variance ratio. ``identity_error`` is the maximum absolute difference
    between the measured covariance of the whitened training vectors and the identity matrix.
    """

    scale: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model at full precision to a new file at ``path``, so that later vectors get the same projection."""
        filesystem.create_text(
            spark, path, json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by :meth:`save`."""
        model = cls(**json.loads(filesystem.read_text(spark, path)))
        sums = np.array(model.sums, object)
        variances = np.array(model.variances)
        components = np.reshape(model.components, (len(variances), len(sums)))
        return replace(
            model,
            sums=sums,
            components=components,
            variances=variances,
            explained=np.array(model.explained),
        )


def fit_whitening(
    vectors: DataFrame,
    n_components: int,
    column: str = "embedding",
    scale: int = QUANTIZATION_SCALE,
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components, by descending variance, to all valid vectors in ``column``.

    A vector is valid unless it is null or has a null or non-finite element. If dimensions differ, only the most common
    one is fitted, with ties going to the smallest. Zero-variance components are dropped, so fewer than two distinct
    vectors give a model with no components.
    """
    if n_components < 1:
        raise ValueError("At least one component is needed.")
    ship_library(vectors.sparkSession)
    distinct = materialize(
        vectors.filter(_is_valid_vector(column))
        .select(_quantize(column, scale).alias("x"))
        .distinct()
    )
    size = (
        distinct.agg(
            F.mode(F.nullif(F.size("x"), F.lit(0)), deterministic=True)
        ).first()[0]
        or 0
    )
    train_df = distinct.filter(F.size("x") == size)

    moments = _compute_moments(train_df, size)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        vectors.sparkSession, scatter, n_components
    )
    model = WhiteningModel(
        scale,
        n,
        sums,
        components,
        eigenvalues / float(n) ** 2,
        eigenvalues / float(scatter.trace()),
    )
    error = _identity_error(train_df, model) if len(eigenvalues) else 0.0
    release(distinct)
    return replace(model, identity_error=error)


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, duplicates included, adding ``whitened`` and ``deviation`` without a shuffle.

    ``whitened`` has one value per component. ``deviation`` is exactly ``n^2`` times the squared distance from the mean,
    or null if it exceeds 38 digits. Both are null if the vector's dimension differs from the model's, and both overwrite
    existing columns of the same name. Quantized elements are clamped to the 64-bit integer range.
    """
    ship_library(vectors.sparkSession)
    quantized = F.when(
        F.size(column) == len(model.sums), _quantize(column, model.scale)
    )
    temp_col = "_trovemart_result"
    projected = vectors.filter(_is_valid_vector(column)).withColumn(
        temp_col, _projection_column(quantized, model)
    )
    return (
        projected.drop("whitened", "deviation")
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def _is_valid_vector(column: str) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    return F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))


def _quantize(column: str, scale: int) -> Column:
    return F.transform(column, lambda x: F.floor(scale * x.cast("double")))


def _to_matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), size)


def _compute_moments(train_df: DataFrame, size: int) -> np.ndarray:
    """Compute the exact sum of ``(1, x) (1, x)^T``, which contains the count, the sums and the sums of products."""
    digits = train_df.mapInArrow(
        partial(_partition_moments, size), "cell long, shift int, digit long"
    )
    totals = (
        digits.groupBy("cell", "shift")
        .agg(F.sum(F.col("digit").cast("decimal(28)")))
        .toArrow()
    )
    upper = np.zeros((size + 1, size + 1), object)
    for cell, shift, total in zip(*totals.to_pydict().values()):
        upper.flat[cell] += int(total) << shift
    return upper + np.triu(upper, 1).T


def _partition_moments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((size + 1, size + 1), object)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            rows = np.insert(
                _to_matrix(batch["x"].slice(start, _ROWS_AT_ONCE), size), 0, 1, axis=1
            )
            limbs = [
                (shift, limb.astype(float))
                for shift, limb in _split_digits(rows, _LIMB_BITS)
            ]
            for (left_shift, left), (right_shift, right) in product(limbs, limbs):
                moments += (left.T @ right).astype(np.int64).astype(
                    object
                ) << left_shift + right_shift
    for shift, digits in _split_digits(np.triu(moments).ravel(), _DIGIT_BITS):
        cells = np.flatnonzero(digits)
        shifts = np.full(len(cells), shift, np.int32)
        yield pa.record_batch(
            {"cell": cells, "shift": shifts, "digit": digits[cells].astype(np.int64)}
        )


def _split_digits(numbers: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split integers into base ``2 ** bits`` digits, yielding ``(shift, digits)``. Only the last digit is signed."""
    shift = 0
    while numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits:
        yield shift, numbers & (1 << bits) - 1
        numbers, shift = numbers >> bits, shift + bits
    yield shift, numbers


def _projection_column(quantized: Column, model: WhiteningModel) -> Column:
    project_udf = F.arrow_udf(
        lambda vectors: _project_batch(vectors, model),
        "whitened array<double>, deviation decimal(38)",
    )
    return project_udf.asNondeterministic()(quantized)


def _project_batch(vectors: pa.ListArray, model: WhiteningModel) -> pa.StructArray:
    """Whiten a batch. The integer part of the mean is subtracted exactly, so that only small values are rounded."""
    n = max(model.n, 1)
    rows = _to_matrix(vectors.drop_null(), len(model.sums))
    mean_floor = model.sums // n
    remainder = model.sums % n
    bound = max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(
        map(abs, mean_floor), default=0
    )
    dtype = np.int64 if len(mean_floor) * bound * max(bound, n) < 1 << 63 else object
    centred = rows.astype(dtype) - mean_floor.astype(dtype)

    whitened = (centred.astype(float) - (remainder / n).astype(float)) @ (
        model.components.T / np.sqrt(model.variances)
    )
    squared_norms = (centred * centred).sum(axis=1).astype(object)
    cross_terms = (centred @ remainder.astype(dtype)).astype(object)
    deviations = (
        n * n * squared_norms - 2 * n * cross_terms + sum(remainder * remainder)
    )
    columns = (
        pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1],
            whitened.ravel(),
        ),
        pa.array(
            [
                value if value < 10**_DEVIATION_TYPE.precision else None
                for value in deviations
            ],
            _DEVIATION_TYPE,
        ),
    )
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    return pa.StructArray.from_arrays(
        [values.take(indices) for values in columns], ["whitened", "deviation"]
    )


def _identity_error(train_df: DataFrame, model: WhiteningModel) -> float:
    whitened = train_df.select(
        _projection_column(F.col("x"), model)["whitened"].alias("all")
    )
    exploded = whitened.selectExpr("all", "posexplode(all) AS (axis, value)")
    error_exprs = (
        f"abs(covar_pop(value, all[{j}]) - int(axis = {j}))"
        for j in range(len(model.variances))
    )
    return max(
        max(row[1:])
        for row in exploded.groupBy("axis").agg(*map(F.expr, error_exprs)).collect()
    )
