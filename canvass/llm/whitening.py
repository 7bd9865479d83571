"""Whitening of embeddings with principal components found by exact arithmetic.

Entries are rounded down to a fixed-point grid, so sums and products over all
vectors are whole numbers and do not depend on how the rows are spread. The
components come from the characteristic polynomial of the scatter matrix:

1. its coefficients are computed modulo many primes, by reducing the matrix to
   Hessenberg form, and put together by the Chinese remainder theorem;
2. all its roots are real, so the sign changes after a shift count exactly the
   roots above a point, which isolates each root and shows repeated ones;
3. a few steps of inverse iteration with many digits give the vectors.

Everything that reaches the driver has the size of a matrix of the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 64
COMPONENTS = 32
# Entries from this size on do not fit the grid's whole numbers.
TOO_LARGE = 2.0**50
BLOCK_ROWS = 4096
DIGIT_BITS = 20
PRIMES_PER_TASK = 16
ROOT_BITS = 64
DIGITS = 60
STEPS = 3
SMALL = 1 << 62


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` fitted vectors on the grid; all sizes are those of the scatter matrix n * n * covariance."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    explained: tuple[float, ...]

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n times the distance of every entry from its mean, exactly."""
        if self.n * (int(np.abs(grid).max(initial=0)) + 1) * 2 >= SMALL:
            grid = grid.astype(object)
        return grid * self.n - np.array(self.sums, dtype=grid.dtype)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """Centred rows along the components, in units of their spread; equal rows give equal results in any block."""
        return np.einsum("ij,jk->ik", centred.astype(float), self.vectors / np.sqrt(self.values))


def is_usable(vector: Column, dimensions: int | None = None) -> Column:
    """Whether a vector has entries, all of them finite and small enough for the grid, and as many as asked for."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    long_enough = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    return F.coalesce(vector.isNotNull() & long_enough & fits, F.lit(False))


def on_grid(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of whole numbers: entries times the grid's fineness, rounded down."""
    return np.floor(GRID * vectors.flatten().to_numpy(zero_copy_only=False)).astype(np.int64).reshape(-1, dimensions)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns as Python integers.

    Entries are split into digits so small that doubles hold the sums over ``BLOCK_ROWS`` rows exactly.
    """
    digits, half = [], 1 << (DIGIT_BITS - 1)
    while rows.any():
        low = ((rows + half) & ((1 << DIGIT_BITS) - 1)) - half
        digits.append(low.astype(float))
        rows = (rows - low) >> DIGIT_BITS
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def column_products(rows: DataFrame, matrix: Callable[[pa.Array], np.ndarray], products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Products of every two columns, summed over the vectors of all rows; the last row holds the columns' sums and the number of rows.

    Every task adds up its own rows, and the partial sums are added cell by cell.
    """
    as_cell = Decimal if kind.startswith("decimal") else float

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = matrix(batch.column(0).slice(start, BLOCK_ROWS))
                own = products(np.hstack([block, np.ones((len(block), 1), dtype=block.dtype)]))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.tril_indices(len(total))
            cells = pa.array([as_cell(x) for x in total[i, j]], pa.decimal128(38, 0) if as_cell is Decimal else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), cells], ["i", "j", "total"])

    cells = rows.mapInArrow(partial, f"i int, j int, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((c.i for c in cells), default=-1) + 1
    summed = np.zeros((size, size), dtype=object if as_cell is Decimal else float)
    for c in cells:
        summed[c.i, c.j] = summed[c.j, c.i] = int(c.total) if as_cell is Decimal else c.total
    return summed


def is_prime(n: int) -> bool:
    """Exact for odd numbers from 62 to 2 ** 32: no composite one passes the test for these three bases."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    return all(pow(a, (n - 1) >> twos, n) == 1 or any(pow(a, (n - 1) >> s, n) == n - 1 for s in range(1, twos + 1)) for a in (2, 7, 61))


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2 ** 31, largest first, whose product exceeds a bound."""
    primes, product, n = [], 1, (1 << 31) + 1
    while product <= bound:
        n -= 2
        if is_prime(n):
            primes.append(n)
            product *= n
    return primes


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of a matrix of integers modulo every prime, highest power first."""
    p, size = primes.astype(np.int64), len(matrix)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    each, q1, q2 = np.arange(len(p)), p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, k + 1, k], p)])
        factor = h[:, k + 2:, k] * inverse[:, None] % q1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1] % q2) % q2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None, :] % q2).sum(axis=2)) % q1

    leading = np.zeros((size + 1, len(p), size + 1), dtype=np.int64)
    leading[0, :, 0] = 1
    for m in range(size):
        own = np.roll(leading[m], 1, axis=1) - h[:, m, m, None] * leading[m] % q1
        chain = np.ones(len(p), dtype=np.int64)
        for i in range(m - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % p
            own -= (chain * h[:, i, m] % p)[:, None] * leading[i] % q1
        leading[m + 1] = own % q1
    return leading[size][:, ::-1]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semidefinite matrix of integers, highest power first; groups of primes are spread over tasks.

    The coefficients are sums of products of eigenvalues, so none exceeds (1 + trace / size) ** size.
    """
    size = len(matrix)
    primes = primes_beyond(2 * (2 + int(np.trace(matrix)) // size) ** size)
    groups = [primes[i::-(-len(primes) // PRIMES_PER_TASK)] for i in range(-(-len(primes) // PRIMES_PER_TASK))]

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own in frame["primes"]:
                yield pd.DataFrame({"prime": own, "coefficients": list(polynomials_modulo(matrix, np.array(own)))})

    tasks = spark.createDataFrame([(g,) for g in groups], "primes array<long>").repartition(len(groups))
    whole, total = prod(primes), [0] * (size + 1)
    for row in tasks.mapInPandas(residues, "prime long, coefficients array<long>").collect():
        rest = whole // row.prime
        rest *= pow(rest, -1, row.prime)
        total = [t + c * rest for t, c in zip(total, row.coefficients)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, repeated ones as often as they count, for a polynomial with real roots only."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots as (root times 2 ** ROOT_BITS, how often it counts), largest first, at least ``wanted`` in all if there are."""
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(polynomial)]
    top = -scaled[1]
    found, stretches = [], [(0, top, roots_above(scaled, 0), 0)]
    while stretches and sum(times for _, times in found) < wanted:
        low, high, above_low, above_high = stretches.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            found.append((_single_root(scaled, low, high, above_high), 1))
        elif high - low <= 1:
            found.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            stretches += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _single_root(polynomial: list[int], low: int, high: int, above: int) -> int:
    """The only root between ``low`` (exclusive) and ``high``: the sign at a point tells whether an odd number of roots lies above it."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in polynomial:
            value = value * middle + c
        if value == 0:
            return middle
        if (value < 0) == (above % 2 == 0):
            low = middle
        else:
            high = middle
    return high


def null_vectors(matrix: np.ndarray, root: int, times: int) -> np.ndarray:
    """Orthonormal vectors, one per row, that the matrix stretches by a root counting ``times`` times."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        left = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        left[np.diag_indices(size)] -= Decimal(root) / (1 << ROOT_BITS)
        tiny = max(abs(left).max(), Decimal(1)).scaleb(-DIGITS)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(abs(left[k:, k])))
            left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
            left[k, k] = left[k, k] if abs(left[k, k]) > tiny else tiny
            left[k + 1:, k] /= left[k, k]
            left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])

        start = np.random.default_rng(1).integers(1, 1_000, (times, size))
        vectors = [np.array([Decimal(int(x)) for x in row], dtype=object) for row in start]
        for _ in range(STEPS):
            solved: list[np.ndarray] = []
            for vector in vectors:
                x = vector[order]
                for k in range(1, size):
                    x[k] -= left[k, :k] @ x[:k]
                for k in range(size - 1, -1, -1):
                    x[k] = (x[k] - (left[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / left[k, k]
                for _ in range(2):
                    x = x / (x @ x).sqrt()
                    for other in solved:
                        x = x - (x @ other) * other
                solved.append(x / (x @ x).sqrt())
            vectors = solved
    found = np.array(vectors).astype(float)
    strongest = found[np.arange(times), np.abs(found).argmax(axis=1)]
    return found * np.sign(strongest)[:, None]


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Principal components of all usable vectors, by falling variance.

    Vectors that are null, empty, hold null or non-finite entries or ones too large for the grid (2 ** 50), or have another length
    than most take no part. Directions without any variance have no component, so equal vectors, and an empty table, give none.
    """
    spark = df.sparkSession
    vectors = df.select(F.col(vector_col).cast("array<double>").alias("vector"))
    usual = vectors.where(is_usable(F.col("vector"))).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), ())
    size = usual["size"]
    sums = column_products(vectors.where(is_usable(F.col("vector"), size)), lambda v: on_grid(v, size), exact_products, "decimal(38,0)")
    n, totals = int(sums[-1, -1]), sums[-1, :-1]
    scatter = n * sums[:-1, :-1] - np.outer(totals, totals)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), min(components, size)) if trace else []

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place, root, times in frame.itertuples(index=False):
                yield pd.DataFrame({"place": place, "vector": list(null_vectors(scatter, int(root), times))})

    tasks = [(i, str(root), times) for i, (root, times) in enumerate(roots)]
    found = []
    if tasks:
        each = spark.createDataFrame(tasks, "place int, root string, times int").repartition(len(tasks))
        found = sorted(each.mapInPandas(solve, "place int, vector array<double>").collect(), key=lambda r: r.place)[:components]
    values = np.array([roots[r.place][0] / (1 << ROOT_BITS) for r in found])
    columns = np.array([r.vector for r in found]).reshape(-1, size).T
    return Whitening(n, tuple(map(int, totals)), values, columns, tuple((values / max(trace, 1)).tolist()))


def with_whitened(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (one number per component) and ``deviation`` added.

    ``deviation`` is the squared distance from the mean on the grid, times n * n; null beyond 38 digits. Existing columns with
    these names are replaced. Rows that the fit left out are left out here too.
    """
    size = len(model.sums)
    vector = F.col(vector_col).cast("array<double>")

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def whiten(vectors: pa.Array) -> pa.Array:
        centred = model.centred(on_grid(vectors, size))
        if int(np.abs(centred).max(initial=0)) ** 2 * size >= SMALL:
            centred = centred.astype(object)
        squares = [Decimal(int(s)) for s in (centred * centred).sum(axis=1)]
        deviation = pa.array([s if s.adjusted() < 38 else None for s in squares], pa.decimal128(38, 0))
        whitened = model.whiten(centred)
        ends = pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32())
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["deviation", "whitened"])

    rows = df.select(F.struct("*").alias("row"), vector.alias("vector")).where(is_usable(F.col("vector"), size) if size else F.lit(False))
    kept = [F.col("row")[name].alias(name) for name in df.columns if name not in ("deviation", "whitened")]
    return rows.select("row", whiten("vector").alias("found")).select(*kept, "found.deviation", "found.whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry, in size, of the covariance of ``whitened`` minus the identity; zero without rows or components."""
    if not components:
        return 0.0
    sums = column_products(whitened.select("whitened"), lambda v: v.flatten().to_numpy().reshape(-1, components), lambda m: m.T @ m, "double")
    if not len(sums):
        return 0.0
    means = sums[-1, :-1] / sums[-1, -1]
    return float(np.abs(sums[:-1, :-1] / sums[-1, -1] - np.outer(means, means) - np.eye(components)).max())
