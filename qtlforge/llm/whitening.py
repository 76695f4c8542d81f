"""Whitening of whole-number vectors by the exact characteristic polynomial.

The scatter matrix of whole numbers is a matrix of whole numbers, so its
characteristic polynomial can be had without any rounding: Spark tasks bring the matrix
to Hessenberg form modulo one prime each, and the remainders together give the
coefficients.  All its roots are real, so the signs of the shifted coefficients count the
roots above a value.  That isolates the largest ones to any precision, however close they
lie.  Their eigenvectors span null spaces, found by inverse iteration in long decimals.

Work that grows with the rows is one pass for the sums, one for the check and one for the
result.  The rest depends on the number of dimensions only, and suits up to a few hundred.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtlforge.llm.storage import Workspace

LIMB = 20  # Products of numbers of so many bits add up exactly in doubles ...
ROWS = 4096  # ... over so many rows.
ROOT_BITS = 160  # Roots are found to within 2 ** -ROOT_BITS.
DIGITS = 80
TURNS = 3  # of inverse iteration; each gains far more digits than a double has


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Numbers as sums of ``limb[k] << (k * LIMB)``, each limb below ``2 ** LIMB``."""
    out = []
    while np.abs(values).max(initial=0) >= 1 << LIMB:
        out.append((values & ((1 << LIMB) - 1)).astype(float))
        values = values >> LIMB
    return [*out, values.astype(float)]


def scatter(vectors: DataFrame, near: list[int]) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums and the sums of products, all exact, less ``near`` each.

    ``vectors`` has one column of long arrays, each as long as ``near``.
    """
    size = len(near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(lambda: np.zeros((size + 1, size + 1), object))
        for batch in batches:
            values = _matrix(batch.column(0), size) - np.array(near)
            for k in range(0, len(values), ROWS):
                limbs = _limbs(np.insert(values[k : k + ROWS], 0, 1, axis=1))
                for a, left in enumerate(limbs):
                    for b, right in enumerate(limbs):
                        total[a + b] += (left.T @ right).astype(np.int64)
        rows = [(power, i, j, str(t[i, j])) for power, t in total.items() for i in range(size + 1) for j in range(i, size + 1)]
        power, i, j, value = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch({"power": pa.array(power, pa.int32()), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "value": pa.array(value, pa.string())})

    parts = vectors.mapInArrow(run, "power int, i int, j int, value string")
    sums = np.zeros((size + 1, size + 1), object)
    for r in parts.groupBy("power", "i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        sums[r.i, r.j] += int(r.value) << (LIMB * r.power)
    sums = np.triu(sums) + np.triu(sums, 1).T
    return int(sums[0, 0]), [int(x) for x in sums[0, 1:]], sums[1:, 1:]


def _primes(bits: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product has more than ``bits`` bits."""
    found, n = [], 1 << 31
    while sum(p.bit_length() - 1 for p in found) <= bits:
        n -= 1
        # Fermat's test for these bases and Miller's refinement have no exception below 2 ** 31.
        d = ((n - 1) & -(n - 1)).bit_length() - 1
        if n % 2 and all(pow(a, (n - 1) >> d, n) == 1 or any(pow(a, (n - 1) >> k, n) == n - 1 for k in range(1, d + 1)) for a in (2, 3, 5, 7)):
            found.append(n)
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, the constant one first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        i = m + int(pivots[0])
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k rows and columns.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for m in range(size):
        weights, below = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = h[i, m] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        found[m + 1, 1:] = found[m, :-1]
        found[m + 1] = (found[m + 1] - (weights[:, None] * found[: m + 1] % p).sum(axis=0)) % p
    return found[size].tolist()


def characteristic_polynomial(work: Workspace, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), the constant one first, for a scatter matrix.

    The eigenvalues are not negative and add up to the trace, which bounds every coefficient.
    """
    size, trace = len(matrix), int(matrix.trace())
    bits = max(math.comb(size, k).bit_length() + k * (trace // size + 1).bit_length() for k in range(size + 1))
    context = work.spark.sparkContext
    shared = context.broadcast(matrix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            found = [polynomial_modulo(shared.value, p) for p in primes]
            yield pa.record_batch({"p": pa.array(primes, pa.int64()), "found": pa.array(found, pa.list_(pa.int64()))})

    primes = work.spark.createDataFrame([(p,) for p in _primes(bits + 1)], "p long").repartition(context.defaultParallelism)
    product, out = 1, [0] * (size + 1)
    for r in primes.mapInArrow(run, "p long, found array<long>").collect():
        inverse = pow(product, -1, r.p)
        out = [x + product * ((y - x) * inverse % r.p) for x, y in zip(out, r.found)]
        product *= r.p
    return [x - product if 2 * x > product else x for x in out]


def _roots_above(coefficients: list[int], at: int) -> int:
    """Roots above ``at`` of a polynomial with real roots only: sign changes once ``at`` is moved to 0."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots times 2 ** ROOT_BITS, rounded down, falling.

    All roots must be real.  A multiple root comes as often as it is one.
    """
    size = len(coefficients) - 1
    c = [x << (ROOT_BITS * (size - k)) for k, x in enumerate(coefficients)]
    positive = _roots_above(c, 0)
    top = 1 << max(1, (abs(c[size - 1]) + 1).bit_length())  # the sum of all roots
    found: list[int] = []
    spans = [(0, top, positive, 0)]  # ends, and how many roots lie above each; the highest last
    while spans and len(found) < count:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:  # a single root: the polynomial's sign tells its side
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for x in reversed(c):
                    value = value * middle + x
                # Above an even number of roots the polynomial is positive.
                low, high = (low, middle) if value == 0 or (value > 0) == (above_high % 2 == 0) else (middle, high)
            found.append(low)
        elif high - low == 1:
            found += [low] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = _roots_above(c, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def _factored(matrix: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """A nearly singular matrix of Decimals as lower and upper triangle, with its order of rows."""
    a, order = matrix.copy(), list(range(len(matrix)))
    for k in range(len(a)):
        i = k + int(np.argmax(np.abs(a[k:, k])))
        a[[i, k]] = a[[k, i]]
        order[i], order[k] = order[k], order[i]
        if not a[k, k]:
            a[k, k] = Decimal(10) ** -DIGITS
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= a[k + 1 :, k, None] * a[k, k + 1 :]
    return a, order


def _solved(a: np.ndarray, order: list[int], right: np.ndarray) -> np.ndarray:
    out = right[order]
    for k in range(len(a)):
        out[k + 1 :] -= a[k + 1 :, k, None] * out[k]
    for k in range(len(a) - 1, -1, -1):
        out[k] /= a[k, k]
        out[:k] -= a[:k, k, None] * out[k]
    return out


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector (column) for each root; those of equal roots are at right angles."""
    size, found = len(matrix), np.zeros((len(matrix), len(roots)), object)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object).reshape(size, size)
        for first in sorted({roots.index(r) for r in roots}):
            many = roots.count(roots[first])
            shifted = exact - np.diag([(Decimal(roots[first]) + Decimal("0.5")) / (1 << ROOT_BITS)] * size)
            factors = _factored(shifted)
            # Any start will do that no eigenvector is at right angles to.
            block = np.array([[Decimal(math.cos((i + 1) * (k + 1.5))) for k in range(many)] for i in range(size)], object)
            for _ in range(TURNS):
                block = _solved(*factors, block)
                for k in range(many):
                    for _ in range(2):
                        block[:, k] -= block[:, :k] @ (block[:, :k].T @ block[:, k]) if k else 0
                    block[:, k] /= (block[:, k] @ block[:, k]).sqrt()
            found[:, first : first + many] = block
    return found.astype(float)


@dataclass
class Whitening:
    """A fitted transformation: ``(x - near - sums / n) @ components / deviations``."""

    n: int
    near: list[int]
    sums: list[int]
    components: np.ndarray  # a unit vector in each column, by falling variance
    deviations: np.ndarray  # the standard deviation along each
    explained: np.ndarray  # its share of the total variance

    def centred(self, values: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each vector from the mean, exact."""
        far = int(np.abs(values).max(initial=0)) + max(map(abs, self.near), default=0)
        wide = self.n * far + max(map(abs, self.sums), default=0) >= 1 << 62
        kind = object if wide else np.int64
        return (values.astype(kind) - np.array(self.near, kind)) * self.n - np.array(self.sums, kind)

    def scores(self, centred: np.ndarray) -> np.ndarray:
        return (centred.astype(float) / self.n) @ (self.components / self.deviations)


def fit_whitening(vectors: DataFrame, work: Workspace, count: int = 16) -> Whitening | None:
    """Fit to ``vectors`` (one column of long arrays of one length); None without a vector."""
    one = vectors.first()
    if one is None:
        return None
    near = list(one[0])
    n, sums, products = scatter(vectors, near)
    # The covariance times n ** 2.
    matrix = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    roots = largest_roots(characteristic_polynomial(work, matrix), count) if near and matrix.trace() else []
    trace = int(matrix.trace()) if near else 0
    explained = np.array([r / (trace << ROOT_BITS) for r in roots])
    deviations = np.array([math.sqrt(r / (n * n << ROOT_BITS)) for r in roots])
    return Whitening(n, near, sums, eigenvectors(matrix, roots), deviations, explained)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size, count = len(model.near), len(model.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            scores = model.scores(model.centred(_matrix(batch.column(0), size)))
            total += scores.T @ scores
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    sums = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return max((abs(r.value / model.n - (r.i == r.j)) for r in sums.collect()), default=0.0)


def whitened(rows: DataFrame, key: str = "vec_id", vector: str = "vector", count: int = 16) -> DataFrame:
    """Every vector along the ``count`` strongest components, each scaled to variance 1.

    ``vector`` is an array of longs.  The model is fitted to each distinct vector once.
    Returns for each row and component (numbered from 1 by falling variance): the key,
    ``component``, ``n`` (distinct vectors), ``deviation`` (the sum over all dimensions of
    the squared entries of n * x - S, S being the distinct vectors' sum), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (largest
    difference between the whitened vectors' covariance and the identity).

    Left out are vectors that are null, hold a null, or differ in length from
    most others.  Components without variance are left out too, so equal vectors, or a
    single one, give no rows.  Entries must lie within 2 ** 61; a deviation of over 38 digits is null.  Repeated rows and null
    keys come back as they are; other columns are not read.
    """
    work = Workspace(rows.sparkSession, "whitening")
    used = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(~F.exists("vector", lambda x: x.isNull()))
    distinct = work.save(used.select("vector").distinct())
    common = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    fitted = distinct.where(F.size("vector") == size)
    model = fit_whitening(fitted, work, count)
    error = identity_error(fitted, model) if model and len(model.deviations) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches if model and len(model.deviations) else ():
            for k in range(0, len(whole), ROWS):
                batch = whole.slice(k, ROWS)
                centred = model.centred(_matrix(batch.column(1), size))
                scores = model.scores(centred)
                exact = [str(x) for x in (centred.astype(object) ** 2).sum(axis=1)]
                again = np.repeat(np.arange(len(scores)), scores.shape[1])
                yield pa.record_batch(
                    {
                        "key": batch.column(0).take(pa.array(again)),
                        "component": np.tile(np.arange(1, scores.shape[1] + 1, dtype=np.int32), len(scores)),
                        "n": np.full(len(again), model.n),
                        "deviation": pa.array(exact, pa.string()).take(pa.array(again)),
                        "whitened": scores.ravel(),
                        "explained": np.tile(model.explained, len(scores)),
                    }
                )

    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation string, whitened double, explained double"
    out = used.where(F.size("vector") == size).mapInArrow(run, schema)
    return out.select(
        F.col("key").alias(key), "component", "n", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error")
    )
