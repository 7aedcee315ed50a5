"""Whitening of embeddings along their principal components.

Whitened components have variance 1 and no correlation, so distances are no longer ruled by
the few directions that all embeddings share.

1. Entries are read in fixed point, so that their sums over any number of rows are exact.
2. The covariance is summed up from centred vectors, task by task.
3. Its eigenvectors come from spectral divide-and-conquer. The polar factor of the
   covariance less a shift, by QDWH iterations (QR decompositions with dynamic weights), gives the
   projection onto the eigenvectors above the shift. The matrix is split into that subspace and
   the rest, and each part is split on.
4. The components, a small matrix, are sent to all tasks, which project the vectors.

Only sums of the size of the covariance reach the session's machine.

Odd rows: vectors that are NULL or hold a NULL, a NaN or an infinity are left out, and so are
vectors whose length is not the most frequent one. Repeated rows count as often as they occur.
A component without variance, as of fewer rows than components, has no whitened values (NULL).
``deviation`` is NULL where it exceeds a long. An empty table gives no rows. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.store import settled

COMPONENTS = 8
#: An entry c is read as floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become their signs."""
    x, one = a / np.linalg.norm(a), np.eye(len(a))
    low = EPS  # lower bound of the singular values of x, which each step pushes towards 1
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if 1 - low < 8 * EPS:
            break
    return x


def split(a: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of a symmetric matrix, the one with the larger
    eigenvalues first; nothing if all eigenvalues are equal up to rounding of ``size``."""
    n = len(a)
    middle = np.trace(a) / n
    if np.linalg.norm(a - middle * np.eye(n)) <= 4 * n * EPS * size:
        return None
    rng = np.random.default_rng(n)
    best = None
    # The mean always lies between two eigenvalues; the others serve if one of them is too close to it.
    for shift in (np.median(np.diag(a)), middle, *(middle + rng.normal(size=6) * np.linalg.norm(a - middle * np.eye(n)) / n)):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(projector))
        if not 0 < k < n:
            continue
        basis = rng.normal(size=(n, k))
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis)
        basis, _ = np.linalg.qr(basis, mode="complete")
        upper, lower = basis[:, :k], basis[:, k:]
        error = np.linalg.norm(lower.T @ a @ upper)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= 4 * n * EPS * size:
            break
    return None if best is None else best[1:]


def principal_components(a: np.ndarray, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns."""
    size = size or np.linalg.norm(a)
    parts = split(a, size) if len(a) > 1 else None
    if parts is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    values, vectors = [], []
    for basis in parts:
        part = basis.T @ a @ basis
        found, inner = principal_components((part + part.T) / 2, size)
        values.append(found)
        vectors.append(basis @ inner)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fixed_point(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, one a row."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(entries * SCALE) + OFFSET).astype(np.int64).reshape(len(column), -1)


def summed(vectors: DataFrame, kind: str, of_batch: Callable[[pa.Array], np.ndarray]) -> list:
    """What ``of_batch`` makes of each batch's last column, summed over the table place by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch.columns[-1]).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "total"])

    sums = vectors.mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [r.total for r in sums.orderBy("place").collect()]


def usable(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """vec_id and embedding of the rows that count, and how many they are."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))  # NaN is above all numbers
    rows = embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.where(F.size("embedding") == most["size"]), most["count"]) if most else (rows, 0)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``embeddings`` (vec_id, embedding) and component, numbered by falling
    variance: ``n`` usable rows, ``deviation`` (the sum over dimensions of (n * x - sum of x) squared),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of all whitened values is from the identity at most)."""
    spark = embeddings.sparkSession
    vectors, n = usable(embeddings)
    if not n:
        return spark.createDataFrame([], RESULT)
    sums = np.array(summed(vectors, "long", lambda v: fixed_point(v).sum(axis=0)), np.int64)

    def centred(column: pa.Array) -> np.ndarray:
        return (fixed_point(column) * n - sums) / n

    covariance = np.array(summed(vectors, "double", lambda v: centred(v).T @ centred(v))).reshape(len(sums), -1) / n
    values, directions = principal_components(covariance)
    k = min(components, len(values))
    spread = values[:k] > 4 * len(values) * EPS * max(values[0], 0)
    projection = directions[:, :k] / np.sqrt(np.where(spread, values[:k], np.nan))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = fixed_point(batch.column(1)) * n - sums
            far = (apart.astype(np.float64) ** 2).sum(axis=1) > 9e18
            white = (apart / n) @ projection
            flat = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
            lists = pa.FixedSizeListArray.from_arrays(flat, k).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((apart**2).sum(axis=1), mask=far), lists], names=["vec_id", "deviation", "whitened"]
            )

    white = settled(vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    held = int(spread.sum())  # the components with variance come first

    def products(column: pa.Array) -> np.ndarray:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, k)[:, :held]
        return np.vstack([rows.sum(axis=0), rows.T @ rows])

    error = 0.0
    if held:
        sums_and_products = np.array(summed(white, "double", products)).reshape(held + 1, held) / n
        mean = sums_and_products[0]
        error = float(np.abs(sums_and_products[1:] - np.outer(mean, mean) - np.eye(held)).max())
    shares = values[:k] / np.trace(covariance) if held else np.zeros(k)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(s)) for s in shares))[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first components of each embedding, whitened."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
