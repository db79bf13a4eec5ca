"""Whitening of embeddings along the leading principal components, without ever forming a covariance matrix.

The components come from Jacobi-Davidson iteration.  All that it asks of the
data are products of the covariance with a few vectors, and each is one Spark
job in which a task centres its rows, multiplies, and returns a few numbers.
The driver holds a few dozen vectors of the embedding's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.storage import stored
from quantfold.llm.text import slices

STEPS = 256  # entries are rounded down to this fraction of one
LARGEST = 2**15  # entries beyond it count as non-finite, so that all integer sums are exact
Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Components:
    """What fitting found: ``vectors`` has a unit eigenvector per column, by falling variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    error: float


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rounded_vectors(embeddings: DataFrame) -> DataFrame:
    """Usable rows with ``x``, the vector in whole steps.

    Unusable are vectors that are null, empty, or hold null or non-finite
    entries, and those of another length than most (of the longest such, in a tie).
    """
    entries = F.col("embedding").cast("array<double>")
    sound = F.forall(entries, lambda e: F.coalesce(F.abs(e) < LARGEST, F.lit(False)))
    rows = embeddings.where(sound & (F.size("embedding") > 0))
    width = rows.groupBy(F.size("embedding").alias("width")).count().agg(F.max_by("width", F.struct("count", "width"))).first()[0]
    x = F.transform(entries, lambda e: F.floor(e * STEPS).cast("int"))
    return rows.where(F.size("embedding") == F.lit(width)).select("vec_id", x.alias("x"))


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(x)`` over all rows; each task returns one array of its shape, and Spark adds them up."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches, rows=8192):
            total = total + part(matrix(batch.column("x")))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    totals = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(totals.collect(), key=lambda r: r["place"])])


def fit_components(rows: DataFrame, most: int = 4) -> Components:
    """The leading components of the distinct vectors ``x``; fewer than ``most`` where no more have any variance."""
    fit = stored(rows.select("x").distinct(), "fit")
    n = fit.count()
    if not n:
        return Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    sums = summed(fit, lambda x: x.sum(axis=0, dtype=np.int64), "long")
    mean = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return summed(fit, part, "double").reshape(block.shape) / n

    total = float(summed(fit, lambda x: ((x - mean) ** 2).sum(axis=0), "double").sum()) / n
    variances, vectors = leading_eigenpairs(product, len(mean), min(most, len(mean))) if total else (np.zeros(0), np.zeros((len(mean), 0)))
    there = variances > 1e-12 * total
    variances, vectors = variances[there], vectors[:, there]
    error = 0.0
    if len(variances):
        scaled = vectors / np.sqrt(variances)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max())
    return Components(n, sums, vectors, variances, total, error)


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit vectors for the part of a block's columns that is new to ``against`` and to each other."""
    out = against
    for column in block.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - out @ (out.T @ column)
        if np.linalg.norm(column) > 1e-10 * size:
            column = column / np.linalg.norm(column)
            out = np.column_stack([out, column - out @ (out.T @ column)])
    return out[:, against.shape[1]:]


def leading_eigenpairs(product: Product, width: int, wanted: int, inner: int = 6, most: int = 32,
                       outer: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their vectors, by Jacobi-Davidson.

    ``product`` multiplies the matrix with a block of columns.  The subspace
    grows by the solutions of the projected correction equations of all pairs
    not yet found.  A pair whose residual is down to rounding is locked; a
    subspace beyond ``most`` columns restarts from its best ones.
    """
    space = orthonormal(np.random.default_rng(0).standard_normal((width, min(width, 2 * wanted))), np.zeros((width, 0)))
    image = product(space)
    for _ in range(outer):
        values, mixes = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        order = np.argsort(-values)
        values, mixes = values[order], mixes[:, order]
        ritz, ritz_image = space @ mixes, image @ mixes
        residuals = ritz_image[:, :wanted] - ritz[:, :wanted] * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > 64 * np.finfo(float).eps * abs(values[0])
        if not open_.any():
            return values[:wanted], ritz[:, :wanted]
        if space.shape[1] + open_.sum() > most:
            ritz, ritz_image = ritz[:, :2 * wanted], ritz_image[:, :2 * wanted]
        # Locked pairs stay in the subspace, but no more corrections are sought for them.
        space, image = ritz, ritz_image
        found = corrections(product, ritz[:, :wanted], values[:wanted][open_], residuals[:, open_], inner)
        new = orthonormal(found, space)
        if not new.shape[1]:  # the subspace can't grow: what is left is rounding
            return values[:wanted], ritz[:, :wanted]
        space, image = np.column_stack([space, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"no eigenpairs to double precision after {outer} corrections")


def corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve (I - QQ')(A - value I)(I - QQ') t = -residual for each pair, a few MINRES steps for all at once."""
    def outside(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    start = outside(-residuals)
    sizes = np.linalg.norm(start, axis=0)
    sizes[sizes == 0] = 1
    bases = [start / sizes]
    table = np.zeros((start.shape[1], steps + 1, steps))
    for step in range(steps):
        ahead = outside(product(bases[step])) - bases[step] * values
        for _ in range(2):
            for back, base in enumerate(bases):
                along = (base * ahead).sum(axis=0)
                table[:, back, step] += along
                ahead = ahead - base * along
        length = np.linalg.norm(ahead, axis=0)
        table[:, step + 1, step] = length
        bases.append(ahead / np.where(length > 0, length, 1))
    out = np.empty_like(start)
    for i, size in enumerate(sizes):
        weights = np.linalg.lstsq(table[i], size * np.eye(steps + 1)[0], rcond=None)[0]
        out[:, i] = sum(w * base[:, i] for w, base in zip(weights, bases))
    return outside(out)


def whiten(embeddings: DataFrame, most: int = 4) -> DataFrame:
    """Each usable vector of ``embedding`` along the leading components, scaled to unit variance.

    Entries are rounded down to a 256th, and the components are those of the
    distinct vectors, so that copies don't bend them; every row is whitened,
    copies too.  Returns per row and component ``vec_id``, ``component`` (from
    1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact
    squared distance from the mean, times n squared; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).

    Vectors that are null, empty, or hold null, non-finite or enormous entries
    (32,768 and more) are left out, as are those of another length than most.
    Components without variance give no rows, so fewer than three alike or a
    single vector may give none.
    """
    rows = rounded_vectors(embeddings)
    fitted = fit_components(rows, most)
    n, sums = fitted.n, fitted.sums
    mean, scaled = sums / max(n, 1), fitted.vectors / np.sqrt(fitted.variances)
    explained = fitted.variances / fitted.total if fitted.total else fitted.variances
    squares = sum(s * s for s in sums.tolist())
    high, low = sums >> 20, sums & (2**20 - 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=8192):
            x = matrix(batch.column("x")).astype(np.int64)
            # Whole numbers of any size: |n x - S|^2 = n^2 |x|^2 - 2 n x.S + |S|^2.
            own, shared = (x * x).sum(axis=1).tolist(), zip((x @ high).tolist(), (x @ low).tolist())
            far = [n * n * a - 2 * n * ((b << 20) + c) + squares for a, (b, c) in zip(own, shared)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([d if d < 2**63 else None for d in far], pa.int64()),
                 pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))], ["vec_id", "deviation", "along"])

    placed = rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation long, along array<double>")
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("along").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.error).alias("identity_error"))
