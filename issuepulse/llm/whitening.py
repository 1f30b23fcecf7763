"""Whiten embeddings: project them on their main components at unit variance.

The components are eigenvectors of the covariance matrix, found by contour integration. For
an interval of eigenvalues, a quadrature over complex shifted solves projects random vectors
onto the eigenvectors that belong to it, and a Rayleigh-Ritz step takes them apart. Inertia
counts, the numbers of eigenvalues below a value, place the intervals beforehand and show
afterwards that no eigenvector is missing.

Spark sums the moments over all vectors as exact integers, so the covariance has no rounding
error before its last step. Only the matrix, of the size of a vector squared, is on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuepulse.sources.tables import read_table

# Entries are kept as whole numbers of this fraction, with an offset.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
# Eigenvalues below this share of the largest are rounding errors of zero.
SMALLEST_SHARE = 1e-12
# Eigenvalues closer than this share of the largest entry count as equal.
SMALLEST_GAP = 1e-12
NODES, PASSES = 8, 12
EIGENVALUES_AT_ONCE = 12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if size == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = -np.copysign(size, a[k + 1, k])
        a[k + 2:, k] = 0
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """Inertia count: the negative pivots of the tridiagonal matrix less ``shift``."""
    below, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for d, b in zip(diagonal - shift, np.append(0.0, beside)):
        pivot = d - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def contour_eigenvectors(a: np.ndarray, low: float, high: float, count: int) -> np.ndarray | None:
    """The ``count`` unit eigenvectors with eigenvalues in ``low`` to ``high``.

    None if they don't emerge in a few passes, because others lie too close to the interval's
    ends for its width.
    """
    n = len(a)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    angle = np.pi * (points + 1) / 2
    size = min(n, count + max(4, count // 2))
    vectors = np.random.default_rng(n).standard_normal((n, size))
    for _ in range(PASSES):
        projected = np.zeros_like(vectors)
        for t, w in zip(angle, weights):
            turn = radius * np.exp(1j * t)
            projected += w / 2 * np.real(turn * np.linalg.solve((centre + turn) * np.eye(n) - a, vectors))
        basis = np.linalg.svd(projected, full_matrices=False)[0]
        values, inner = np.linalg.eigh(basis.T @ a @ basis)
        vectors = basis @ inner
        error = np.linalg.norm(a @ vectors - vectors * values, axis=0)
        # Mixtures of vectors from outside may seem to lie inside, but they solve nothing.
        found = (values >= low) & (values <= high) & (error <= 1e-14 * n * np.abs(values).max())
        if found.sum() == count:
            return vectors[:, found]
    return None


def main_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    n = len(covariance)
    scale = np.abs(covariance).max(initial=0.0)
    if scale == 0:
        return np.zeros(0), np.zeros((n, 0))
    a = covariance / scale
    diagonal, beside = tridiagonal(a)
    top = np.abs(a).sum(axis=1).max() * 1.01

    def above(value: float) -> int:
        return n - eigenvalues_below(value, diagonal, beside)

    def last_with(wanted: int, low: float, high: float) -> float:
        """The largest value with at least ``wanted`` eigenvalues above it; ``low`` has as many."""
        for _ in range(70):
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= wanted else (low, middle)
        return low

    def gap(wanted: int, high: float) -> float:
        """The middle of the first gap between eigenvalues with at least ``wanted`` above it."""
        while wanted < above(least):
            upper = last_with(wanted, least, high)
            lower = last_with(above(upper) + 1, least, upper) if above(least) > above(upper) else least
            if upper - lower > SMALLEST_GAP:
                return (upper + lower) / 2
            wanted = above(lower)
        return least

    least = last_with(1, 0.0, top) * SMALLEST_SHARE
    wanted = min(most, above(least))
    found, low, high = [], None, top
    while (have := above(high)) < wanted:
        low = low or gap(min(have + EIGENVALUES_AT_ONCE, wanted), high)
        vectors = contour_eigenvectors(a, low, high, above(low) - have)
        if vectors is not None:
            found.append(vectors)
            low, high = None, low
        elif above((low + high) / 2) == have:  # the upper half is empty
            high = (low + high) / 2
        else:
            narrower = gap(above((low + high) / 2), high)
            if narrower <= low:
                raise ArithmeticError(f"{above(low) - have} eigenvalues lie too close together to part them")
            low = narrower
    basis = np.linalg.qr(np.hstack(found))[0]
    values, inner = np.linalg.eigh(basis.T @ a @ basis)
    order = np.argsort(-values)[:most]
    return values[order] * scale, (basis @ inner)[:, order]


def _steps(vectors: pd.Series) -> np.ndarray:
    """Whole steps of every entry, without the offset, which cancels in all differences."""
    return np.floor(np.vstack(vectors.to_numpy()).astype(float) * STEPS)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the entries and of their products over a partition, for each length of vector."""
    sums: dict[int, list[int]] = {}
    for batch in batches:
        for size, vectors in batch.groupby(batch["vector"].map(len))["vector"]:
            rows = np.hstack([np.ones((len(vectors), 1)), _steps(vectors)])
            # Products of moderate numbers stay exact in doubles; others are summed as Python integers.
            exact = len(rows) * np.abs(rows).max() ** 2 < 2**53
            product = rows.T @ rows if exact else (r := np.vectorize(int, otypes=[object])(rows)).T @ r
            flat = [int(x) for x in product[np.triu_indices(size + 1)]]
            sums[size] = [a + b for a, b in zip(sums[size], flat)] if size in sums else flat
    for size, flat in sums.items():
        yield pd.DataFrame({"size": size, "cell": np.arange(len(flat)), "total": [str(x) for x in flat]})


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(F.col("vector"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & finite))


def exact_moments(usable: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number, sums and summed products of the vectors of the commonest length (of these, the longest)."""
    totals = (usable.select("vector").mapInPandas(_moments, "size int, cell long, total string")
              .groupBy("size", "cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    cells: dict[int, dict[int, int]] = {}
    for r in totals.collect():
        cells.setdefault(r["size"], {})[r.cell] = int(r.total)
    if not cells:
        return 0, [], []
    size = max(cells, key=lambda s: (cells[s][0], s))
    table = [[0] * (size + 1) for _ in range(size + 1)]
    for cell, (i, j) in enumerate(zip(*np.triu_indices(size + 1))):
        table[i][j] = table[j][i] = cells[size][cell]
    return table[0][0], table[0][1:], [row[1:] for row in table[1:]]


def _whiten(mean: np.ndarray, projection: np.ndarray) -> Callable[[pd.Series], np.ndarray]:
    return lambda vectors: (_steps(vectors) - mean) @ projection


def _whitened_moments(whiten: Callable) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            rows = whiten(batch["vector"])
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total = total + rows.T @ rows
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})
    return moments


def _rows(whiten: Callable, n: int, sums: list[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):  # each vector becomes many rows
                part = batch.iloc[start:start + 2000]
                values = whiten(part["vector"])
                steps = _steps(part["vector"])
                if n * np.abs(steps).max() + max(map(abs, sums)) < 2**30:
                    distance = ((n * steps.astype(np.int64) - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
                else:
                    distance = [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in steps]
                distance = [d if d < 2**63 else None for d in distance]
                k = values.shape[1]
                yield pd.DataFrame({
                    "vec_id": part["vec_id"].repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(part)),
                    "deviation": pd.array(distance, dtype="Int64").repeat(k), "whitened": values.ravel()})
    return rows


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Entries count in whole steps of a 64th, rounded down. ``deviation`` is the squared distance
    from the mean, times the square of ``n``, the number of vectors; it is null where it exceeds
    a long. ``explained`` is the component's share of the variance and ``identity_error`` how far
    the covariance of all whitened rows is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those
    whose length isn't the commonest one. Components without variance are left out, so a
    table of equal vectors gives no rows. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    usable = _usable(vectors, id_col, vector_col)
    n, sums, products = exact_moments(usable)
    size = len(sums)
    covariance = np.array([[float(Fraction(n * products[i][j] - sums[i] * sums[j], n * n)) for j in range(size)]
                           for i in range(size)]).reshape(size, size)
    values, directions = main_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    usable = usable.where(F.size("vector") == size)
    project = _whiten(np.array([float(Fraction(s, n)) for s in sums]), directions / np.sqrt(values))
    table = np.zeros((len(values) + 1) ** 2)
    for r in usable.select("vector").mapInPandas(_whitened_moments(project), "cell long, total double").groupBy(
            "cell").agg(F.sum("total").alias("total")).collect():
        table[r.cell] = r.total
    table = table.reshape(len(values) + 1, -1) / n
    error = np.abs(table[1:, 1:] - np.outer(table[0, 1:], table[0, 1:]) - np.eye(len(values))).max()
    share = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    out = usable.mapInPandas(_rows(project, n, sums), f"vec_id {id_type}, component int, deviation long, whitened double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(share, F.col("component") - 1).alias("explained"), F.lit(float(error)).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened main components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
