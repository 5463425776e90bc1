"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is added up by the tasks; only it, whose size depends on the
number of dimensions alone, comes to Spark's driver. There its eigenvectors are
found in single precision and then corrected by the iteration of Ogita and
Aishima, which needs matrix products in a higher precision only and about doubles
the correct digits each time. Where eigenvalues lie too close to tell their
vectors apart, the eigenvectors of the small matrix between those vectors turn
them into place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtrail.llm import tables, topk
from labtrail.sources import stage

# The next correction would be about the square of the last one.
ROUNDS, CONVERGED = 10, 1e-10


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: list[int]  # of each dimension, exact
    components: np.ndarray  # one line each, by falling variance
    variances: np.ndarray
    total_variance: float


def clusters(values: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Positions of values that lie within ``width`` of the next one, by value."""
    order = np.argsort(values)
    for part in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(part) > 1:
            yield part


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    norm = lambda m: np.sqrt((m * m).sum())
    for _ in range(ROUNDS):
        away = one - vectors.T @ vectors
        inner = vectors.T @ a @ vectors
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(away))
        width = 2 * (norm(inner - np.diag(values)) + norm(a) * norm(away))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= width
        # The first part makes the vectors orthogonal again, the second turns them.
        turn = (inner + (values[None, :] + values[:, None]) / 2 * away) / np.where(close, 1, gaps)
        change = away / 2 + np.where(close, 0, turn)
        vectors = vectors + vectors @ change
        if norm(change) < CONVERGED:
            break
        for part in clusters(values, width):
            own = vectors[:, part]
            small = own.T @ (a @ own - values[part].mean() * own)
            vectors[:, part] = own @ np.linalg.eigh((small / (norm(small) or 1)).astype(np.float64))[1]
    values = ((a @ vectors) * vectors).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64) * scale, vectors[:, order].astype(np.float64)


def batches_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(vectors: DataFrame, work_dir: str, components: int | None = None) -> tuple[Whitening, DataFrame]:
    """The whitening of the distinct ``x`` of ``vectors``, and these vectors.

    ``x`` are arrays of whole numbers without NULLs; NULL and empty ones take no
    part. If they differ in length, those of the most frequent length count (the
    greater one, if two are as frequent). Components without variance are left
    out, so equal vectors have none.
    """
    every = stage.stage_and_reload(vectors.select("x").where(F.size("x") > 0).distinct(), f"{work_dir}/distinct")
    sizes = every.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0), every
    size, n = most
    distinct = every.where(F.size("x") == size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            x = batches_of(batch.column("x"))
            # Halves of the numbers, as sums of whole ones may not fit 64 bits.
            total += (x >> 32).sum(0).astype(object) * 2**32 + (x & (2**32 - 1)).sum(0).astype(object)
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "total": pa.array(list(total), pa.decimal128(38, 0))})

    sums = {at: int(total) for at, total in distinct.mapInArrow(add_up, "at long, total decimal(38,0)")
            .groupBy("at").agg(F.sum("total")).collect()}
    sums = [sums[i] for i in range(size)]
    mean = np.array([s / n for s in sums])
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = batches_of(batch.column("x")) - mean
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "total": total[upper]})

    cells = distinct.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total")).toPandas()
    covariance = np.zeros((size, size))
    covariance[upper] = cells.sort_values("cell").iloc[:, 1] / n
    covariance += np.triu(covariance, 1).T
    values, found = eigenvectors(covariance)
    kept = np.flatnonzero(values > np.trace(covariance) * size * np.finfo(float).eps)[:components]
    return Whitening(n, sums, found.T[kept], values[kept], float(np.trace(covariance))), distinct


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array of one number for each component,
    and ``deviation``, the exact sum over all dimensions of ``(n * x - sum)**2``
    (NULL beyond 38 digits). Both replace columns of that name. Rows whose ``x``
    is NULL or has another length than the model go."""
    n, sums, components, variances, _ = model
    mean = np.array([s / n for s in sums]) if n else np.zeros(0)
    exact = np.array(sums, object)
    projection = components.T / np.sqrt(variances)
    rest = [c for c in vectors.columns if c not in ("whitened", "deviation")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batches_of(batch.column("x"))
            away = ((x.astype(object) * n - exact) ** 2).sum(1) if len(x) else []
            found = (x - mean) @ projection
            bounds = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.ListArray.from_arrays(bounds, pa.array(found.ravel())),
                 pa.array([v if v < 10**38 else None for v in away], pa.decimal128(38, 0))],
                [*rest, "whitened", "deviation"])

    fitting = vectors.select(*[F.col(f"`{c}`") for c in rest]).where(F.size("x") == (len(sums) or -1))
    schema = T.StructType([*fitting.schema, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.DecimalType(38, 0))])
    return fitting.mapInArrow(work, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at most."""
    at = [F.col("whitened")[i] for i in range(components)]
    pairs = [F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max(whitened.agg(*pairs).first(), default=0.0) if pairs else 0.0


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """The first components of every embedding, whitened, one row each."""
    vectors = tables.read(spark, tables_dir, "embeddings").select("vec_id", topk.whole_numbers("embedding").alias("x"))
    model, distinct = fit(vectors, stage.new_work_dir(spark, "whitening"), components)
    error = identity_error(whiten(distinct, model), len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
