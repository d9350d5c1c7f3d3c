"""Whitening of vectors: projection on the leading eigenvectors of their covariance, scaled to unit variance.

The covariance matrix is never built.  A Jacobi-Davidson iteration asks only for its product with a few columns at a time, and Spark
computes each product as a sum over all centred vectors.  Rayleigh-Ritz on the search space gives approximate pairs; a pair whose
residual is down at rounding level is locked, and for the others the projected correction equation, solved by MINRES, enlarges the space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipworks.llm.storage import stored

COMPONENTS = 32
#: Steps of one inner solution, and how far it lowers the residual at most.
INNER_STEPS = 8
INNER_TOLERANCE = 0.1
#: Eigenvalues below this share of the largest are rounding errors of zero.
RANK_TOLERANCE = 1e-12
_LARGEST = 2**63 - 1

Product = Callable[[np.ndarray], np.ndarray]


def _ratio(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.divide(above, below, out=np.zeros(np.broadcast(above, below).shape), where=below != 0)


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, tolerance: float = INNER_TOLERANCE) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, advanced together so that a step needs one product."""
    size = np.linalg.norm(right, axis=0)
    beta, left = np.zeros(len(size)), size.copy()
    v, v_old = _ratio(right, size), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_old, sin, sin_old = np.ones(len(size)), np.ones(len(size)), np.zeros(len(size)), np.zeros(len(size))
    for _ in range(steps):
        next_v = product(v)
        alpha = np.einsum("ij,ij->j", v, next_v)
        next_v = next_v - alpha * v - beta * v_old
        grown = np.linalg.norm(next_v, axis=0)
        grown[grown <= 1e-13 * np.abs(alpha)] = 0
        turned = cos * alpha - cos_old * sin * beta
        diagonal, above, far = np.hypot(turned, grown), sin * alpha + cos_old * cos * beta, sin_old * beta
        cos_old, sin_old, cos, sin = cos, sin, _ratio(turned, diagonal), _ratio(grown, diagonal)
        w, w_old = _ratio(v - far * w_old - above * w, diagonal), w
        x += cos * left * w
        left = -sin * left
        if (np.abs(left) <= tolerance * size).all():
            break
        v_old, v, beta = v, _ratio(next_v, grown), grown
    return x


def _new_directions(found: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal bases ``known``."""
    for _ in range(2):
        for basis in known:
            found = found - basis @ (basis.T @ found)
    found = _ratio(found, np.linalg.norm(found, axis=0))
    basis, sizes, _ = np.linalg.svd(found, full_matrices=False)
    basis = basis[:, sizes > 1e-8]
    for other in known:
        basis = basis - other @ (other.T @ basis)
    return np.linalg.qr(basis)[0]


def leading_pairs(product: Product, width: int, count: int, seed: int = 0, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric non-negative operator.

    ``product`` multiplies the operator with a ``width`` x m block.  A pair counts as found once its residual is below a few roundings of
    the largest eigenvalue.  ``ArithmeticError`` if that fails within ``rounds``.
    """
    count = min(count, width)
    values, locked = np.zeros(0), np.zeros((width, 0))
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, count + 8))))[0]
    image = product(space)
    for _ in range(rounds):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image, wanted = space @ turn, image @ turn, count - len(values)
        residual = image[:, :wanted] - ritz[:wanted] * space[:, :wanted]
        residual = residual - locked @ (locked.T @ residual)
        limit = 4 * np.sqrt(width) * np.finfo(float).eps * max(ritz[0], values.max(initial=0), 0)
        done = int(np.argmin(np.append(np.linalg.norm(residual, axis=0) <= limit, False)))
        values, locked = np.append(values, ritz[:done]), np.column_stack([locked, space[:, :done]])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        wanted -= done
        if space.shape[1] + wanted > 3 * count + 8:
            space, image = space[:, : wanted + 8], image[:, : wanted + 8]
        near = np.column_stack([locked, space[:, :wanted]])

        def outside(block: np.ndarray) -> np.ndarray:
            return block - near @ (near.T @ block)

        correction = minres(lambda block: outside(product(outside(block)) - ritz[:wanted] * outside(block)), -outside(residual))
        added = _new_directions(correction, locked, space)
        if not added.shape[1]:
            added = _new_directions(residual, locked, space)
        if not added.shape[1]:
            break
        space, image = np.column_stack([space, added]), np.column_stack([image, product(added)])
    raise ArithmeticError(f"only {len(values)} of {count} eigenvectors reached double precision")


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))), F.lit(False))


def whole_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    """A vector in whole steps of ``1 / steps``, rounded down, plus ``shift``: sums of such vectors are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + shift)


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Whitening:
    """Count and sums of the fitted vectors, the leading eigenvalues and eigenvectors of their covariance, and its trace."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.values / self.trace


def _distances(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * x - sums``, which is ``count`` times the centred vector without any rounding."""
    return count * x - sums


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], width: int, size: int, kind: str) -> np.ndarray:
    """Sum of ``partial`` over all batches of vectors: added up in each task, then by place; only ``size`` numbers reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if len(batch):
                total += partial(_rows(batch, width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    parts = vectors.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    found = np.zeros(size, np.int64 if kind == "long" else np.float64)
    found[parts["place"].to_numpy()] = parts["value"].to_numpy()
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every row of ``vectors``, whose column ``x`` holds whole numbers, the same count in each row.  None if there are no rows.

    Directions without variance are left out, so there can be fewer than ``components``.
    """
    first = vectors.select(F.size("x").alias("width")).first()
    if first is None:
        return None
    width = first["width"]
    totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), width, width + 1, "long")
    sums, count = totals[:-1], int(totals[-1])

    def product(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            centred = _distances(x, count, sums) / count
            return centred.T @ (centred @ block)

        return _summed(vectors, partial, width, block.size, "double").reshape(block.shape) / count

    trace = float(_summed(vectors, lambda x: np.square(_distances(x, count, sums) / count).sum(keepdims=True), width, 1, "double")[0]) / count
    values, found = leading_pairs(product, width, components) if trace > 0 else (np.zeros(0), np.zeros((width, 0)))
    varied = values > RANK_TOLERANCE * trace
    values, found = values[varied], found[:, varied]
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(count, sums, values, found, trace, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (one number for each component) in place of ``x``, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times the squared count of fitted vectors: an exact whole number.  Both names
    are replaced if they exist.
    """
    vectors = vectors.drop("whitened", "deviation")
    others = [c for c in vectors.columns if c != "x"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fitted.vectors / np.sqrt(fitted.values) if len(fitted.values) else fitted.vectors
        for batch in batches:
            if not len(batch):
                continue
            away = _distances(_rows(batch, len(fitted.sums)), fitted.count, fitted.sums)
            if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < _LARGEST:
                squares = np.square(away).sum(axis=1).tolist()
            else:
                squares = [sum(int(a) ** 2 for a in row) for row in away]
            whitened = (away / fitted.count) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(away) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            deviation = pa.array([str(s) for s in squares])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists, deviation], [*others, "whitened", "deviation"])

    kept = [f for f in vectors.schema.fields if f.name != "x"]
    schema = T.StructType([*kept, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.StringType())])
    return vectors.mapInArrow(project, schema).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def usable_vectors(embeddings: DataFrame, steps: int, shift: int = 0) -> DataFrame:
    """The rows of ``embeddings`` with usable vectors, in whole steps as column ``x`` in place of ``embedding``, written once for the passes.

    Null and empty vectors and those with a null or non-finite entry are left out.  Of vectors with different lengths only those
    of the most frequent length can be compared (of equally frequent ones the longest).
    """
    kept = embeddings.where(usable(F.col("embedding"))).withColumn("x", whole_steps(F.col("embedding"), steps, shift)).drop("embedding")
    kept = stored(kept, "whole-vectors")
    lengths = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).take(2)
    return kept.where(F.size("x") == lengths[0]["width"]) if len(lengths) > 1 else kept
