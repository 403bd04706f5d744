"""Whiten vectors along their principal components.

The components are the leading eigenvectors of the vectors' covariance, which
is never formed. A block of trial vectors Q is multiplied by it in passes over
the rows: every task adds up XᵀXQ of its centred rows, and the sums are added up
in turn. A Chebyshev polynomial of such products damps the part of the spectrum
that is not wanted; QR and a small eigenproblem (Rayleigh-Ritz) then give better
trial vectors, until the covariance is seen to scale them and do no more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table, written

#: Vectors are measured in steps of 1 / SCALE and moved by SHIFT, so that their sums are exact.
SCALE, SHIFT = 1_024, 100_000
COMPONENTS = 8
#: Trial vectors for each wanted component.
TRIALS = 4
DEGREE = 8
#: By how much more (as a logarithm) the largest wanted value may grow in a round than the smallest.
MOST_GROWTH = 18
#: What the covariance may do to a component besides scaling it, relative to the largest eigenvalue.
TOLERANCE = 1e-13
MOST_ROUNDS = 60
FINITE = "not exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
#: Sums of tasks are added up in so many groups before they reach the driver.
SUM_GROUPS = 32


@dataclass
class Centre:
    """The number of rows and their exact sum, given as whole means and remainders."""

    n: int
    means: np.ndarray
    rests: np.ndarray

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean, rounded only once."""
        return (rows - self.means).astype(np.float64) - self.rests / self.n


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def added_up(rows: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of rows."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column(0), dims)) for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def of_group(totals: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"total": [sum(map(np.frombuffer, totals["total"])).tobytes()]})

    found = (rows.select("x").mapInArrow(of_task, "total binary").groupBy(F.spark_partition_id() % SUM_GROUPS)
             .applyInPandas(of_group, "total binary").collect())
    return sum(np.frombuffer(row["total"]) for row in found)


def leading_components(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, their eigenvectors, and the covariance times these.

    ``product`` multiplies the covariance with a block of vectors.
    """
    size = min(dims, TRIALS * count)
    trial = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, size)))[0]
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = product(trial)
        values, turn = np.linalg.eigh((trial.T @ image + image.T @ trial) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        trial, image = trial @ turn, image @ turn
        rest = np.linalg.norm((image - trial * values)[:, :count], axis=0).max()
        # Rounding ends progress at some point; what is left then is far below any use of the result.
        if rest <= tolerance * values[0] or (rest >= best / 2 and rest <= 100 * tolerance * values[0]):
            return values[:count], trial[:, :count], image[:, :count]
        best = min(best, rest)
        # Chebyshev polynomials stay small from 0 to the smallest trial value, and grow fast above it.
        half = max(values[-1], 1e-12 * values[0]) / 2
        growth = np.arccosh(np.maximum(values[[0, count - 1]] / half - 1, 1))
        # Where the largest values would drown the others within a round, rounds are shorter.
        degree = int(np.clip(MOST_GROWTH / max(growth[0] - growth[1], 1e-9), 1, DEGREE))
        earlier, current = trial, image / half - trial
        for _ in range(degree - 1):
            earlier, current = current, 2 * (product(current) / half - current) - earlier
        trial = np.linalg.qr(current)[0]
    raise ArithmeticError(f"the components are uncertain by {rest / values[0]:.1e} after {MOST_ROUNDS} rounds")


def exact_deviations(rows: np.ndarray, centre: Centre) -> list[int | None]:
    """The sum of (n * x - S)^2 of each row, as whole numbers; null beyond 64 bits."""
    apart = rows - centre.means
    most = centre.n * (int(np.abs(apart).max(initial=0)) + 1)
    if most**2 * rows.shape[1] < 2**63:
        return ((centre.n * apart - centre.rests)**2).sum(axis=1).tolist()
    found = ((centre.n * apart.astype(object) - centre.rests.astype(object))**2).sum(axis=1)
    return [value if value < 2**63 else None for value in found]


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """The coordinates of each vector (vec_id, embedding) along the ``count`` leading components, with variance 1.

    Each value c counts as floor(SCALE * c) + SHIFT. Returns a row for each vector and component: vec_id,
    component (from 1), n (vectors), deviation (squared distance from the mean, times n squared),
    whitened, explained (the component's share of the variance) and identity_error (the largest
    difference between the covariance of the results and the identity matrix).

    Vectors that are null or hold a null or a value that is not finite are left out, as are those that
    differ in length from most. Repeated rows count each time. Along a component without variance,
    all coordinates are 0, and identity_error is 1.
    """
    rows = embeddings.select("vec_id", "embedding").where(F.size("embedding") > 0).where(FINITE).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x"))
    rows = written(rows, "whitening-rows")
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = (common["dims"], common["count"]) if common else (1, 0)
    rows = rows.where(F.size("x") == dims)
    sums = rows.agg(*[F.sum(F.get("x", F.lit(i)).cast("decimal(20,0)")).alias(f"s{i}") for i in range(dims)]).first()
    sums = [int(s or 0) for s in sums]
    centre = Centre(n, np.array([s // max(n, 1) for s in sums]), np.array([s % max(n, 1) for s in sums]))

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            apart = centre.deviations(x)
            return (apart.T @ (apart @ block)).ravel()
        return added_up(rows, dims, part).reshape(block.shape) / n

    if n:
        trace = float(added_up(rows, dims, lambda x: np.array([(centre.deviations(x)**2).sum()]))[0]) / n
        values, vectors, image = leading_components(product, dims, min(count, dims))
        scale = np.where(values > 1e-12 * values[0], 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
        error = float(np.abs(scale[:, None] * (vectors.T @ image) * scale - np.eye(len(values))).max())
        shares = values / trace if trace else np.zeros(len(values))
        directions = vectors * scale

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            size, each = len(x), len(shares)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(size), each))),
                "component": pa.array(np.tile(np.arange(1, each + 1), size), pa.int32()),
                "n": pa.array(np.full(size * each, n)),
                "deviation": pa.array(exact_deviations(x, centre), pa.int64()).take(
                    pa.array(np.repeat(np.arange(size), each))),
                "whitened": (centre.deviations(x) @ directions).ravel(),
                "explained": np.tile(shares, size),
                "identity_error": np.full(size * each, error)})

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all vectors of a folder."""
    return whiten(table(spark, data_dir, "embeddings"))
