"""Whitening of embeddings onto their leading principal components.

Vectors are taken on a grid of whole numbers, so their sums are exact in any
order.  The components are found by Chebyshev-filtered subspace iteration: the
table is only ever multiplied with a narrow matrix Q, as X'XQ over centred
vectors, and never turned into a full covariance matrix.  A polynomial of these
products damps the part of the spectrum that is not wanted; QR and a
Rayleigh-Ritz step then sharpen the directions, until the residuals certify
them.  Each product is one pass over the stored table, which returns a matrix
of the size of Q.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored

BLOCK_BYTES = 1 << 20
DEGREE = 8  # products between two Rayleigh-Ritz steps
TOLERANCE = 2e-14  # residual of a certified component, in units of the largest eigenvalue
ROUNDS = 60
STEPS = 8  # products with a single vector that find the lower end of the spectrum
NO_VARIANCE = 1e-11  # share of the largest eigenvalue below which a component only holds rounding errors
LARGEST = 2.0**31  # grid places lie within this distance of 0


def on_grid(vector: Column, scale: float, largest: float = LARGEST) -> Column:
    """The vector's components times ``scale``, rounded down; null if one is missing, not finite or too large for the grid.

    An empty vector gives null, too.
    """
    scaled = F.transform(vector.cast("array<double>"), lambda c: F.floor(c * F.lit(float(scale))))
    fits = F.forall(vector.cast("array<double>"), lambda c: c.isNotNull() & (F.abs(c) < largest / scale))
    return F.when(fits & (F.size(vector) > 0), scaled)


@dataclass
class Whitening:
    """Centre and components of the vectors of one length, found from ``count`` rows.

    ``directions`` holds a unit vector per column, ``eigenvalues`` the variances
    along them, ``explained`` their shares of the total variance.
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity, at its worst entry.
    """

    count: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float
    products: int = 0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of a grid matrix."""
        return centred(vectors, self.count, self.sums) @ (self.directions / np.sqrt(self.eigenvalues))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distances from the mean times the square of ``count``; null where a long cannot hold them."""
        moved, rest = vectors - np.array([s // self.count for s in self.sums]), np.array([s % self.count for s in self.sums])
        fits = ((moved * float(self.count) - rest)**2).sum(axis=1) < 2.0**63
        return pa.array(((moved[fits.nonzero()] * self.count - rest)**2).sum(axis=1)).take(pa.array(np.where(fits, fits.cumsum() - 1, 0), mask=~fits))


def centred(vectors: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """Grid vectors less their mean; the whole part of the mean is taken off exactly."""
    whole = np.array([s // count for s in sums], dtype=np.int64)
    rest = np.array([s % count / count for s in sums])
    return (vectors - whole).astype(np.float64) - rest


def _blocks(length: int):
    """Pack vectors into rows that each hold a matrix of bounded size."""
    rows = max(1, BLOCK_BYTES // (8 * length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _grid(batch.column(0))
            blocks = [vectors[i:i + rows].tobytes() for i in range(0, len(vectors), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    return run


def _grid(column: pa.Array) -> np.ndarray:
    """Grid vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1), np.int64)


def _unpack(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for block in batch.column(0):
        yield np.frombuffer(block.as_buffer(), dtype=np.int64).reshape(-1, length)


def exact_sums(blocks: DataFrame, length: int) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _unpack(batch, length):
                yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array([len(block)] * length, pa.int64()), pa.array(block.sum(axis=0))],
                                                 names=["place", "n", "s"])

    total = blocks.mapInArrow(run, "place int, n long, s long").groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    rows = sorted(total.collect(), key=lambda r: r.place)
    return (rows[0].n, [int(r.s) for r in rows]) if rows else (0, [])


def covariance_product(blocks: DataFrame, count: int, sums: list[int], q: np.ndarray) -> np.ndarray:
    """Covariance times ``q`` in one pass: every task adds up X'(XQ) over its own centred vectors."""
    length, width = q.shape
    shared = blocks.sparkSession.sparkContext.broadcast((sums, q))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, q = shared.value
        total = np.zeros((length, width))
        for batch in batches:
            for block in _unpack(batch, length):
                x = centred(block, count, sums)
                total += x.T @ (x @ q)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])

    cells = blocks.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(length * width)
    out[cells["place"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(length, width) / count


def total_variance(blocks: DataFrame, count: int, sums: list[int]) -> float:
    """Trace of the covariance matrix."""
    length = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float((centred(block, count, sums)**2).sum()) for batch in batches for block in _unpack(batch, length))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], names=["v"])

    return blocks.mapInArrow(run, "v double").agg(F.sum("v")).first()[0] / count


def least_eigenvalue(product, length: int, steps: int = STEPS) -> float:
    """A value that the spectrum of a positive semi-definite matrix hardly goes below, from a few Lanczos steps.

    It lies under the smallest value that the steps find by the size of the part
    that they have not explored.
    """
    basis, left = np.zeros((length, 0)), np.random.default_rng(2).normal(size=(length, 1))
    small = np.zeros((0, 0))
    while True:
        norm = np.linalg.norm(left)
        if basis.shape[1] == min(steps, length) or norm <= 1e-12 * np.abs(small).max(initial=0):
            return max(0.0, np.linalg.eigvalsh(small)[0] - norm)
        basis = np.hstack([basis, left / norm])
        left = product(basis[:, -1:])
        small = np.pad(small, (0, 1))
        small[:, -1:] = basis.T @ left
        small[-1] = small[:, -1]
        for _ in range(2):
            left = left - basis @ (basis.T @ left)


def leading_components(product, length: int, wanted: int, degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``wanted`` largest eigenvalues, their unit vectors as columns, and the number of products with wide matrices.

    ``product(Q)`` multiplies a positive semi-definite matrix of ``length`` rows
    with Q.  The search keeps half as many further directions, since the filter
    separates the wanted ones from all that lies below the last of those.
    """
    width = min(length, wanted + max(8, wanted // 2))
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(length, width)))[0]
    vq, products, least = product(q), 1, None
    for _ in range(ROUNDS):
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0)
        if width == length or not values[0] > 0 or residual.max() <= TOLERANCE * values[0]:
            return values[:wanted], q[:, :wanted], products
        # Chebyshev polynomial of the matrix, mapped so that the unwanted values, up to the last one kept, lie between -1 and 1
        least = least_eigenvalue(product, length) if least is None else least
        middle, half = (values[-1] + least) / 2, max(values[-1] - least, 1e-3 * values[0]) / 2
        before, now = q, (vq - middle * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (product(now) - middle * now) / half - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
        vq, products = product(q), products + degree
    raise ArithmeticError(f"no certified components after {products} products; largest residual {residual.max() / values[0]:.1e}")


def fit_whitening(rows: DataFrame, components: int, grid_col: str = "grid") -> dict[int, Whitening]:
    """Fit one ``Whitening`` for each length of vector that occurs in ``grid_col`` (see ``on_grid``); null vectors are left out.

    Fewer than ``components`` are found where the vectors vary in fewer
    directions, and none where all are equal.
    """
    rows = rows.where(F.col(grid_col).isNotNull()).select(F.col(grid_col).alias("grid"))
    lengths = sorted(r[0] for r in rows.select(F.size("grid")).distinct().collect())
    return {length: _fit(rows.where(F.size("grid") == length), length, components) for length in lengths}


def _fit(rows: DataFrame, length: int, components: int) -> Whitening:
    blocks = stored(rows.mapInArrow(_blocks(length), "block binary"), "vector-blocks")
    count, sums = exact_sums(blocks, length)
    trace = total_variance(blocks, count, sums)
    product = lambda q: covariance_product(blocks, count, sums, q)
    values, directions, products = leading_components(product, length, min(components, length))
    varied = values > NO_VARIANCE * max(values[0], 0)
    values, directions = values[varied], directions[:, varied]
    if not len(values):
        return Whitening(count, sums, directions, values, values, 0.0, products)
    whitened = directions / np.sqrt(values)
    error = np.abs(whitened.T @ product(whitened) - np.eye(len(values))).max()
    return Whitening(count, sums, directions, values, values / trace, float(error), products + 1)


def whitened_vectors(rows: DataFrame, fitted: dict[int, Whitening], id_col: str, grid_col: str = "grid") -> DataFrame:
    """One row per vector and component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    Components are numbered from 1, the one with the largest variance first;
    ``n`` is the number of vectors fitted together.  ``deviation`` is n * n times
    the squared distance from the mean, exactly, or null where a long cannot
    hold it.  Null vectors give no rows.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1))
            for length, model in shared.value.items():
                some = batch.filter(pc.equal(sizes, length))
                if some.num_rows and len(model.eigenvalues):
                    vectors = _grid(some.column(1))
                    whitened = pa.FixedSizeListArray.from_arrays(pa.array(model.apply(vectors).ravel()), len(model.eigenvalues))
                    yield pa.RecordBatch.from_arrays([some.column(0), pa.array([length] * len(vectors), pa.int32()), model.deviations(vectors), whitened.cast(pa.list_(pa.float64()))],
                                                     names=["id", "length", "deviation", "whitened"])

    spread = rows.where(F.col(grid_col).isNotNull()).select(id_col, grid_col).mapInArrow(run, f"id {id_type}, length int, deviation long, whitened array<double>")
    spread = spread.select("*", F.posexplode("whitened").alias("place", "value"))
    figures = F.create_map(*chain.from_iterable((F.lit(length), F.struct(
        F.lit(m.count).cast("long").alias("n"), F.array(*map(F.lit, m.explained.tolist())).cast("array<double>").alias("explained"), F.lit(m.identity_error).alias("error")))
        for length, m in (fitted or {0: Whitening(0, [], *[np.empty(0)] * 3, 0.0)}).items()))
    spread = spread.withColumn("figures", figures[F.col("length")])
    return spread.select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.col("figures.n").alias("n"), "deviation", F.col("value").alias("whitened"),
                         F.get("figures.explained", F.col("place")).alias("explained"), F.col("figures.error").alias("identity_error"))
