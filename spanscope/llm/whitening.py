"""Whitening of embeddings by principal components that are found exactly.

Entries are scaled to integers, so the scatter matrix of all vectors is a matrix of integers
and nothing is lost when its parts are summed.  Its characteristic polynomial is computed
modulo many primes, from a Hessenberg form, and put together by Chinese remaindering.  As
all its roots are real, Descartes' rule tells exactly how many exceed a bound, which isolates
the largest roots to any precision.  Each component then spans the null space of the matrix
less its root, and inverse iteration finds it in decimals of high precision.  Components of
nearly equal variance are told apart where floating-point methods mix them up.

The vectors themselves never leave their partitions: what is collected depends on their
dimension alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import count, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.tables import load, work_dir

SCALE, OFFSET = 1024, 100_000
#: Entries from this size on are left out like infinite ones; squares of smaller ones can be summed exactly.
TOO_LARGE = float(2**40)
#: Bits of an entry that are multiplied at once, so that products add up exactly in floating point.
LIMB = 15
#: Vectors whose products are summed at once.
ROWS = 1 << 16
#: Bits to which roots are found, and decimal digits of inverse iteration.
ROOT_BITS, DIGITS = 200, 140


# ---------------------------------------------------------------- sums over all vectors


def usable(vector: Column) -> Column:
    """Whether a vector is not null and holds neither nulls nor entries that are not finite or too large."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))


def integers(vectors: pa.Array) -> np.ndarray:
    """The scaled entries of vectors of equal length, without the offset."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(vectors), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of the products of all pairs of columns, as Python integers."""
    limbs, sign, rest = [], np.sign(rows), np.abs(rows)
    while rest.any() or not limbs:
        limbs.append((sign * (rest & ((1 << LIMB) - 1))).astype(np.float64))
        rest = rest >> LIMB
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            total += (left.T @ right).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors, the sums of products of their columns, a column of ones before them."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column(0)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            rows = integers(vectors.filter(pa.array(lengths == length)))
            for first in range(0, len(rows), ROWS):
                some = rows[first : first + ROWS]
                some = np.hstack([np.ones((len(some), 1), np.int64), some])
                sums[length] = sums.get(length, 0) + products(some)
    for length, total in sums.items():
        i, j = np.triu_indices(length + 1)
        values = pa.array(total[i, j].tolist(), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array([length] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["length", "i", "j", "value"])


# ---------------------------------------------------------------- characteristic polynomial


def primes() -> Iterator[int]:
    """Primes below 2**31, the largest first."""
    limit = isqrt(2**31) + 1
    sieve = np.ones(limit, bool)
    sieve[:2] = False
    for i in range(2, isqrt(limit) + 1):
        sieve[i * i :: i] = False
    small = np.flatnonzero(sieve)
    return (p for p in count(2**31 - 1, -2) if np.all(p % small))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, the constant one first."""
    h, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - int(h[k, k]) * found[k]) % p
        path = 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % p
            if not path:
                break
            found[k + 1] = (found[k + 1] - path * int(h[i, k]) % p * found[i]) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), the constant one first, for a symmetric matrix without negative roots.

    Each prime is the work of one task row; what comes back is one number for each coefficient and prime.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # Coefficients are sums of products of roots, and so at most (1 + trace / size) ** size.
    bits = size * (trace // size + 2).bit_length() + 2
    chosen = list(islice(primes(), bits // 30 + 1))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            some = batch.column(0).to_pylist()
            found = [polynomial_modulo((exact % p).astype(np.int64), p).tolist() for p in some]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found, pa.list_(pa.int64()))], ["prime", "found"])

    table = spark.createDataFrame([(p,) for p in chosen], "prime long")
    rows = table.mapInArrow(residues, "prime long, found array<long>").collect()
    modulus, coefficients = 1, [0] * (size + 1)
    for p, found in rows:
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, found)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


# ---------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, for a polynomial with real roots only.

    They are as many as the changes of sign among the coefficients once ``bound`` is moved to zero.
    """
    moved = polynomial[:]
    for first in range(len(moved) - 1):
        for i in range(len(moved) - 2, first - 1, -1):
            moved[i] += bound * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> tuple[list[int], int]:
    """The largest roots that are not zero, falling, as whole parts of 2**shift, and this shift.

    A root is the largest whole number below it; equal roots are equal there.
    """
    degree = len(polynomial) - 1
    top = abs(polynomial[-2]) + 1
    shift = max(ROOT_BITS - top.bit_length(), 0)
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]
    wanted = min(wanted, roots_above(polynomial, 0))
    above = {0: degree, top << shift: 0}  # roots above each bound tried
    found = []
    for rank in range(1, wanted + 1):
        low = max(bound for bound, n in above.items() if n >= rank)
        high = min(bound for bound, n in above.items() if n < rank)
        while high - low > 1 and above[low] - above[high] > 1:
            middle = (low + high) // 2
            above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= rank else (low, middle)
        # One root is left between the bounds: the polynomial changes its sign there.
        rising = above[high] % 2 == 0
        while high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(scaled):
                value = value * middle + c
            low, high = (low, middle) if value == 0 or (value > 0) == rising else (middle, high)
        found.append(low)
    return found, shift


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], start: np.ndarray) -> np.ndarray:
    """A unit vector that ``matrix`` multiplies by about ``root``, at right angles to ``others``."""
    size = len(matrix)
    lower = matrix - root * np.identity(size, int)
    tiny = (abs(root) + 1).scaleb(-DIGITS)
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(lower[k:, k])))
        lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
        lower[k, k] = lower[k, k] or tiny
        lower[k + 1 :, k] /= lower[k, k]
        lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :])
    vector = start
    for _ in range(3):
        vector = vector[order]
        for k in range(size):
            vector[k] -= lower[k, :k] @ vector[:k]
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] - lower[k, k + 1 :] @ vector[k + 1 :]) / lower[k, k]
        vector = vector / max(np.abs(vector))
        for other in others:
            vector = vector - (other @ vector) * other
        vector = vector / (vector @ vector).sqrt()
    return vector


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of ``len(sums)`` entries: sums of their integers, components as columns, and variances."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    total_variance: float


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """The principal components of all usable vectors, by falling variance.

    If vectors differ in length, those of the most frequent length count.  Components without
    variance are left out, as nothing can be whitened along them.
    """
    spark = vectors.sparkSession
    partial = vectors.where(usable(F.col(column))).select(column).mapInArrow(
        partial_sums, "length int, i int, j int, value decimal(38,0)"
    )
    sums = partial.groupBy("length", "i", "j").agg(F.sum("value").alias("value")).collect()
    rows, length = max(((int(row.value), row.length) for row in sums if row.i == row.j == 0), default=(0, 0))
    moments = [[0] * (length + 1) for _ in range(length + 1)]
    for row in sums:
        if row.length == length:
            moments[row.i][row.j] = moments[row.j][row.i] = int(row.value)
    first = moments[0][1:]
    scatter = [[rows * moments[i + 1][j + 1] - first[i] * first[j] for j in range(length)] for i in range(length)]
    trace = sum(scatter[i][i] for i in range(length))
    if not trace:
        return Whitening(rows, first, np.zeros((length, 0)), [], 0.0)
    roots, shift = largest_roots(characteristic_polynomial(spark, scatter), components)
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(x) for x in row] for row in scatter], object)
        for root in roots:
            start = np.array([Decimal(i * i % 101 + 1 + len(found) * i % 7) for i in range(length)], object)
            found.append(null_vector(exact, Decimal(root) / (1 << shift), found, start))
    variances = [root / (rows * rows << shift) for root in roots]
    return Whitening(rows, first, np.array(found, float).T, variances, trace / (rows * rows))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str, column: str) -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` of every usable vector of the fitted length.

    ``whitened`` holds one value for each component; over the fitted vectors these have the
    variance 1 and don't correlate.  ``deviation`` is the squared distance of the integer
    vector from the mean, times the square of the number of fitted vectors, exactly.
    """
    rows, length = fitted.rows, len(fitted.sums)
    base = [total // max(rows, 1) for total in fitted.sums]
    rest = [total - rows * part for total, part in zip(fitted.sums, base)]
    axes = fitted.components / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = integers(batch.column(1)) - np.array(base, np.int64)
            values = (apart - np.array(rest, np.float64) / rows) @ axes
            # The square of rows * apart - rest, summed over the entries.
            squares, mixed = (apart.astype(object) ** 2).sum(axis=1), apart.astype(object) @ np.array(rest, object)
            deviation = rows * rows * squares - 2 * rows * mixed + sum(r * r for r in rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation.tolist(), pa.decimal128(38, 0)), pa.array(values.tolist(), pa.list_(pa.float64()))],
                [id_col, "deviation", "whitened"],
            )

    chosen = vectors.where(usable(F.col(column)) & (F.size(column) == length)).select(id_col, column)
    kind = vectors.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest entry by which the covariance of ``whitened`` departs from the identity; null without components."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = lambda i: F.get("whitened", i)
    errors = [F.abs(F.covar_pop(value(i), value(j)) - int(i == j)) for i, j in pairs]
    return max(whitened.agg(*errors).first()) if pairs else None


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first eight components, one row for each."""
    table, path = load(spark, data_dir, "embeddings"), f"{work_dir(spark, 'whitening')}/whitened"
    fitted = fit_whitening(table, "embedding")
    whiten(table, fitted, "vec_id", "embedding").write.parquet(path)
    found, explained = spark.read.parquet(path), [v / fitted.total_variance for v in fitted.variances]
    error = identity_error(found, len(explained))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        F.col("deviation").cast("long"),
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
