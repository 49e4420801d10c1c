"""Whitening embeddings: projections on the leading components, with variance 1.

The eigenvectors of the covariance are found by subspace iteration. Each pass
over the vectors multiplies a block of directions by the covariance; Spark adds
up the parts, so only matrices of the vectors' dimension reach the driver. A
few Lanczos steps estimate the smallest variance. A Chebyshev polynomial of the
covariance then damps all directions from there up to the wanted ones, QR and a
Rayleigh-Ritz step turn what is left into components, and this goes on until the
wanted ones are certified by their residuals.

Entries are cut to steps of 1 / ``scale``. Sums over whole numbers are exact, so
means and deviations do not depend on the order in which Spark adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

COMPONENTS = 32
SCALE = 64
# Directions carried along beyond the wanted ones; the more, the fewer passes.
SPARE = 16
# Passes over the vectors between two Rayleigh-Ritz steps.
DEGREE = 12
MAX_STEPS = 60
LANCZOS_STEPS = 8
# A component is certified when its residual is below this share of the largest variance.
TOLERANCE = 2e-14
# Components with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


def whole_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """vec_id and ``x``, the entries times ``scale`` rounded down, of every usable row.

    Rows go whose vector is null or empty, holds a null or non-finite entry,
    or has another length than most vectors.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    usable = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    whole = written(usable.select("vec_id", F.transform(entries, lambda c: F.floor(c * scale).cast("long")).alias("x")), "whole-vectors")
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part_of, height: int, width: int, kind: str) -> np.ndarray:
    """The sum over all batches of vectors of the matrices that ``part_of`` makes of them."""
    names = [f"c{j}" for j in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part_of(_matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(height)), *map(pa.array, total.T)], ["i", *names])

    parts = vectors.select("x").mapInArrow(run, f"i long, {', '.join(f'{n} {kind}' for n in names)}")
    out = np.zeros((height, width), np.int64 if kind == "long" else np.float64)
    for i, *row in parts.groupBy("i").agg(*(F.sum(n) for n in names)).collect():  # as many rows as dimensions
        out[i] = row
    return out


@dataclass
class Whitening:
    """Components of ``n`` vectors. Their mean is ``centre`` + ``rest`` / n, both whole numbers."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / self.n

    @property
    def directions(self) -> np.ndarray:
        """Columns that turn a centred vector into whitened values."""
        return self.vectors / np.sqrt(self.variances)


def _moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors there are, their mean in two parts (see ``Whitening``) and the sums of squares around ``centre``."""
    first = vectors.select(F.size("x")).first()
    dims = first[0] if first else 0
    if not dims:
        return 0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = _summed(vectors, lambda x: np.column_stack([np.full(dims, len(x)), x.sum(axis=0)]), dims, 2, "long")
    n, total = int(sums[0, 0]), sums[:, 1]
    centre = total // n
    squares = _summed(vectors, lambda x: ((x - centre) ** 2).sum(axis=0)[:, None], dims, 1, "long")[:, 0]
    return n, centre, total - n * centre, squares


def least_eigenvalue(product, dims: int, steps: int = LANCZOS_STEPS) -> float:
    """About the smallest eigenvalue of a matrix without negative ones, rather less than more.

    ``product`` multiplies by the matrix. An estimate that is too large costs
    passes, not exactness.
    """
    basis, images = np.zeros((dims, 0)), np.zeros((dims, 0))
    direction = np.random.default_rng(12).normal(size=(dims, 1))
    for _ in range(min(steps, dims)):
        basis = np.column_stack([basis, direction / np.linalg.norm(direction)])
        image = product(basis[:, -1:])
        images = np.column_stack([images, image])
        direction = image - basis @ (basis.T @ image)
        direction -= basis @ (basis.T @ direction)
        if np.linalg.norm(direction) <= 1e-9 * np.linalg.norm(image):
            break
    core = basis.T @ images
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    return max(0.0, values[0] - np.linalg.norm(direction) * abs(vectors[-1, 0]))


def filtered(product, block: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """``block`` times a Chebyshev polynomial of a matrix, small for eigenvalues from ``low`` to ``high`` and about 1 at ``top``.

    ``product`` multiplies by the matrix. The recurrence is scaled at every
    step, so nothing overflows.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    ratio = first = half / (top - middle)
    before, now = block, (product(block) - middle * block) * (ratio / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - ratio * following * before
        ratio = following
    return now


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of ``vectors`` (see ``whole_vectors``), by falling variance.

    There are fewer than ``components`` where the vectors vary in fewer
    directions, and none for equal vectors or an empty table.
    """
    n, centre, rest, squares = _moments(vectors)
    model = Whitening(n, centre, rest, np.zeros((len(centre), 0)), np.zeros(0), np.zeros(0))
    # The total variance from exact whole numbers.
    total = sum(n * int(s) - int(r) ** 2 for s, r in zip(squares, rest)) / n**2 if n else 0.0
    if not total:
        return model
    dims, size = len(centre), min(len(centre), components + SPARE)

    def product(block: np.ndarray) -> np.ndarray:
        def part_of(x: np.ndarray) -> np.ndarray:
            c = model.centred(x)
            return c.T @ (c @ block)

        return _summed(vectors, part_of, dims, block.shape[1], "double") / n

    least = least_eigenvalue(product, dims) if size < dims else 0.0
    block = np.linalg.qr(np.random.default_rng(11).normal(size=(dims, size)))[0]
    for _ in range(MAX_STEPS):
        image = product(block)
        core = block.T @ image
        values, turn = np.linalg.eigh((core + core.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = min(components, int((values > LEAST_VARIANCE * values[0]).sum()))
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * values[0] * np.sqrt(dims):
            break
        high = max(values[-1], 1e-6 * values[0])
        low = least if least < 0.99 * high else 0.0
        block = np.linalg.qr(filtered(product, block, low, high, values[0], DEGREE))[0]
    else:
        raise ArithmeticError(f"no certified components after {MAX_STEPS} steps; the largest residual is {residuals.max()}")
    model.vectors, model.variances, model.explained = block[:, :wanted], values[:wanted], values[:wanted] / total
    covariance = model.directions.T @ product(model.directions)
    model.identity_error = float(np.abs(covariance - np.eye(wanted)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, ``deviation`` and ``whitened`` (a value per component) of every row of ``vectors``.

    ``deviation`` is the exact squared distance from the mean, times n².
    """
    centre, rest, n = model.centre, model.rest, model.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            values = model.centred(x) @ model.directions
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            squares, crossed = ((x - centre) ** 2).sum(axis=1), (x - centre) @ rest
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(squares), pa.array(crossed), lists], ["vec_id", "squares", "crossed", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = vectors.mapInArrow(run, f"vec_id {id_type}, squares long, crossed long, whitened array<double>")
    # The products of whole numbers can outgrow a long, so they are decimals.
    whole, constant = "decimal(38,0)", sum(int(r) ** 2 for r in rest)
    deviation = F.expr(f"CAST({n * n}BD * squares - {2 * n}BD * crossed + {constant}BD AS {whole})")
    return found.select("vec_id", deviation.alias("deviation"), "whitened")
