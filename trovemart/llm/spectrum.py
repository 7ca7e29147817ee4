"""Computes the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

1. Modulo each of many primes, a task reduces the matrix to Hessenberg form, whose polynomial follows from a recurrence
   (Cohen, A Course in Computational Algebraic Number Theory, 1993). The Chinese remainder theorem then recovers the
   integer coefficients.
2. All roots are real, so Descartes' rule of signs counts exactly how many lie above a point. One task per root
   isolates it by bisection and refines it to :data:`ROOT_BITS` bits.
3. Shifting by that root makes the matrix nearly singular, and inverse iteration finds its null space.

The rank is therefore exact, and eigenvalues that are indistinguishable in floating point get distinct eigenvectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from trovemart.llm.batches import flat_map

ROOT_BITS = 160
_WORKING_DIGITS = 80
_ITERATIONS = 3
# The product of two residues below this limit fits in a signed 64-bit integer.
_PRIME_LIMIT = 1 << 31


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(xI - scatter)``, highest degree first, for a positive semidefinite matrix."""
    size = len(scatter)
    # The coefficients' magnitudes sum to the product of all (1 + eigenvalue), which is largest for equal eigenvalues.
    primes = _select_primes(2 * (2 + int(scatter.trace()) // max(size, 1)) ** size)
    scatter_bc = spark.sparkContext.broadcast(scatter)
    images = flat_map(
        _parallel_range(spark, len(primes)),
        partial(_compute_modular_image, scatter_bc, primes),
        "prime long, residues array<long>",
    )
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residues in images.collect():
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    scatter_bc.unpersist()
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. A repeated eigenvalue gets orthogonal eigenvectors, which
    are deterministic across runs.
    """
    polynomial = characteristic_polynomial(spark, scatter)
    while not polynomial[-1]:
        polynomial.pop()
    count = min(count, len(polynomial) - 1)
    if not count:
        return np.zeros(0), np.zeros((0, len(scatter)))
    inputs_bc = spark.sparkContext.broadcast((scatter, polynomial))
    schema = "rank int, value double, vector array<double>"
    eigenpairs = flat_map(
        _parallel_range(spark, count), partial(_compute_eigenpair, inputs_bc), schema
    )
    _, values, vectors = zip(*sorted(eigenpairs.collect()))
    inputs_bc.unpersist()
    basis = np.linalg.qr(np.array(vectors).T).Q.T
    return (
        np.array(values),
        basis * np.sign(basis[np.arange(count), np.abs(basis).argmax(axis=1)])[:, None],
    )


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial of any square matrix modulo a prime, highest degree first."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k holds the characteristic polynomial of the leading k-by-k submatrix, constant term first.
    minors = np.eye(size + 1, dtype=np.int64)
    subdiag_products = np.ones(size, np.int64)
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = subdiag_products[: k + 1] * hessenberg[: k + 1, k] % prime
        minors[k + 1] = (
            np.roll(minors[k], 1)
            - (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)
        ) % prime
    return minors[size, ::-1]


def isolate_root(polynomial: Sequence[int], rank: int) -> Fraction:
    """Find the root at ``rank`` (0 is the largest) of a monic polynomial whose roots are all positive."""
    low = Fraction(0)
    high = Fraction(1 << abs(polynomial[1]).bit_length())
    n_above_low, n_above_high = len(polynomial) - 1, 0
    while (high - low) * 2**ROOT_BITS > low:
        middle = (low + high) / 2
        scaled = [
            value << power * (middle.denominator.bit_length() - 1)
            for power, value in enumerate(polynomial)
        ]
        if n_above_low - n_above_high == 1:
            # The interval contains exactly one root, so the sign at the midpoint determines which half it is in.
            value = reduce(partial(_horner_step, middle.numerator), scaled)
            n_above = n_above_high + (value * (-1) ** n_above_high < 0)
        else:
            n_above = _count_roots_above(scaled, middle.numerator)
        if n_above > rank:
            low, n_above_low = middle, n_above
        else:
            high, n_above_high = middle, n_above
    return high


def null_vector(scatter: np.ndarray, root: Fraction, seed: int) -> list[float]:
    """Find a unit null vector of ``scatter - root * I`` by inverse iteration from a seeded random vector."""
    with localcontext(
        prec=_WORKING_DIGITS + math.ceil(scatter.trace() / root).bit_length() // 3
    ):
        shift = Decimal(root.numerator) / root.denominator
        shifted = scatter * Decimal(1) - np.eye(len(scatter), dtype=object) * shift
        factors, permutation = _lu_factorize(
            shifted, least_pivot=shift.scaleb(-_WORKING_DIGITS)
        )
        vector = np.array(
            [
                Decimal(entry)
                for entry in np.random.default_rng(seed).normal(size=len(scatter))
            ]
        )
        for _ in range(_ITERATIONS):
            vector = vector[permutation]
            for row in range(len(vector)):
                vector[row + 1 :] -= factors[row + 1 :, row] * vector[row]
            for row in reversed(range(len(vector))):
                vector[row] /= factors[row, row]
                vector[:row] -= factors[:row, row] * vector[row]
            vector /= (vector @ vector).sqrt()
        return [float(entry) for entry in vector]


def _parallel_range(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    ).toDF("number")


def _select_primes(bound: int) -> list[int]:
    """Select the largest primes below ``_PRIME_LIMIT`` until their product exceeds ``bound``."""
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    primes = []
    product = 1
    candidates = iter(range(_PRIME_LIMIT - 1, 0, -2))
    while product <= bound:
        primes.append(
            next(
                n for n in candidates if pow(2, n - 1, n) == 1 and (n % divisors).all()
            )
        )
        product *= primes[-1]
    return primes


def _compute_modular_image(
    scatter: Broadcast, primes: list[int], number: int
) -> Iterator[tuple]:
    yield primes[number], characteristic_polynomial_mod(
        scatter.value, primes[number]
    ).tolist()


def _compute_eigenpair(shared: Broadcast, number: int) -> Iterator[tuple]:
    scatter, polynomial = shared.value
    root = isolate_root(polynomial, number)
    # Perturb the shift so that a repeated eigenvalue's eigenvectors are amplified equally, regardless of rounding.
    yield number, float(root), null_vector(
        scatter, root + root / 2**ROOT_BITS, seed=number
    )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the subdiagonal in place, using similarity transforms to preserve the polynomial."""
    for column in range(len(matrix) - 2):
        pivot, rest = column + 1, slice(column + 2, None)
        if not len(nonzero := np.flatnonzero(matrix[pivot:, column])):
            continue
        swap = [pivot, pivot + nonzero[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        multipliers = (
            matrix[rest, column] * pow(int(matrix[pivot, column]), -1, prime) % prime
        )
        matrix[rest, column:] = (
            matrix[rest, column:] - multipliers[:, None] * matrix[pivot, column:]
        ) % prime
        matrix[:, pivot] = (
            matrix[:, pivot] + (matrix[:, rest] * multipliers % prime).sum(axis=1)
        ) % prime
    return matrix


def _horner_step(point: int, total: int, coefficient: int) -> int:
    return total * point + coefficient


def _count_roots_above(polynomial: list[int], point: int) -> int:
    """Count sign changes in the Taylor coefficients at ``point``, computed by repeated synthetic division."""
    signs = []
    while polynomial:
        *polynomial, remainder = accumulate(polynomial, partial(_horner_step, point))
        signs += [remainder > 0] if remainder else []
    return sum(first != second for first, second in pairwise(signs))


def _lu_factorize(
    matrix: np.ndarray, least_pivot: Decimal
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an in-place LU factorization with partial pivoting, and return the factors and row permutation."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix)):
        swap = [row, row + np.abs(matrix[row:, row]).argmax()]
        rest = slice(row + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[row, row] = matrix[row, row] or least_pivot
        matrix[rest, row] /= matrix[row, row]
        matrix[rest, rest] -= np.outer(matrix[rest, row], matrix[row, rest])
    return matrix, permutation
