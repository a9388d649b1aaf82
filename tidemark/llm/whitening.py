"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the vectors, then the products of the centred vectors. What the
driver receives depends on the dimension alone: one sum per dimension and one
covariance per pair. There, a pivoted Cholesky factor of the covariance is
rotated by one-sided Jacobi steps until its columns are orthogonal: their
squared norms are the eigenvalues and their directions the components. The
covariance is never multiplied again, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def cholesky_factor(covariance: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == covariance``: one column per rank, largest remaining variance first."""
    left = covariance.astype(float).copy()
    floor = len(left) * np.finfo(float).eps * max(left.diagonal().max(initial=0.0), 0.0)
    columns = []
    while len(columns) < len(left):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= floor:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot], left[:, pivot] = 0.0, 0.0
    return np.array(columns).T.reshape(len(left), len(columns))


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Pairs without a common column are rotated together."""
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    count = turned.shape[1]
    seats = np.arange(count)
    for _ in range(most_sweeps):
        rotated = False
        for _ in range(count - 1):
            a, b = seats[: count // 2], seats[count // 2 :][::-1]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            open_pairs = np.abs(xy) > np.finfo(float).eps * np.sqrt(xx * yy)
            if open_pairs.any():
                rotated = True
                ratio = np.where(open_pairs, (yy - xx) / np.where(open_pairs, 2 * xy, 1.0), 0.0)
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
                tangent = np.where(open_pairs, tangent, 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not rotated:
            break
    return turned[:, : factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with ``sums`` per dimension; ``components`` (one a row) by falling ``variances``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has entries, all of them finite numbers, and the commonest length (ties: the longest)."""
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    whole = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    sizes = whole.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size(vector) == (sizes["n"] if sizes else 0))


def fit_whitening(vectors: DataFrame, most: int = 8) -> Whitening:
    """Fit on all rows of ``vectors``, whose single column holds arrays of one length.

    Components without variance are left out, so equal vectors have none.
    Sums of whole numbers are exact up to 2**53, whatever their order.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch.column(0)).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(np.full(len(total), batch.num_rows)), pa.array(total)], ["i", "n", "total"])

    found = vectors.mapInArrow(sums, "i long, n long, total double").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sorted(found.collect())
    if not found:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows, total = found[0]["n"], np.array([r["total"] for r in found])
    size, centre = len(total), np.round(total / rows)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - centre
                scatter += centred.T @ centred
        a, b = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(scatter[a, b])], ["a", "b", "total"])

    pairs = vectors.mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    covariance = np.zeros((size, size))
    for a, b, value in pairs:
        covariance[a, b] = covariance[b, a] = value / rows
    # The centre was rounded to whole numbers, which kept the sums exact.
    rest = total / rows - centre
    covariance -= np.outer(rest, rest)
    turned = orthogonal_columns(cholesky_factor(covariance))
    variances = (turned * turned).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    order = order[variances[order] > 0]
    components = (turned[:, order] / np.sqrt(variances[order])).T
    return Whitening(rows, total, components, variances[order], float(covariance.trace()))


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred vector along each component, in units of its standard deviation."""
    scale = model.components.T / np.sqrt(model.variances)
    mean = model.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix(batch.column(vector)) - mean) @ scale if batch.num_rows else np.zeros((0, scale.shape[1]))
            offsets = np.arange(0, values.size + 1, max(scale.shape[1], 1), dtype=np.int32)
            offsets = offsets if scale.shape[1] else np.zeros(batch.num_rows + 1, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, values.ravel())], [*batch.schema.names, "whitened"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(project, f"{fields}, whitened array<double>")


def identity_error(whitened: DataFrame, count: int) -> float | None:
    """Largest difference between the covariance of the column ``whitened`` and the identity matrix."""
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    if not pairs:
        return None
    value = [F.get("whitened", F.lit(k)) for k in range(count)]
    errors = [F.abs(F.covar_pop(value[a], value[b]) - float(a == b)) for a, b in pairs]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0]


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector of the ``embeddings`` table along its eight strongest components, on a grid of 1/1024.

    Vectors that are missing, empty, of another length than most, or hold
    missing or endless entries are left out. ``deviation`` is the squared
    distance from the mean times ``n`` squared; where that exceeds 64 bits, it is NULL.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").cast("long"), "embedding")
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    scratch = Scratch(spark, "whitening")
    vectors = scratch.keep(usable_vectors(table, "embedding").select("vec_id", grid.alias("x")), "vectors")
    model = fit_whitening(vectors.select("x"))
    if not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    distance = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.rows)), s))
    deviation = F.aggregate(distance, F.lit(0).cast("long"), lambda done, d: F.try_add(done, F.try_multiply(d, d)))
    whitened = whiten(vectors.select("vec_id", "x", deviation.alias("deviation")), "x", model).drop("x")
    whitened = scratch.keep(whitened, "whitened")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"))
