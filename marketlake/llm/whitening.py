"""Whitening of embeddings from an exact integer covariance.

Entries become whole numbers on a fixed grid. Each task writes the numbers of
a dimension as bit planes, packed across rows into 64-bit words. The product
sum of two dimensions is then the number of common bits of their planes,
weighted by the planes' places. Sums are whole numbers from first to last, so
the covariance is centred without loss and does not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Entries beyond this many steps of the grid count as this far out.
FARTHEST = 1 << 40
# Rows whose planes are held at once; a multiple of 64.
PACKED_ROWS = 4096


def grid_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and whole-numbered entries of the vectors of ``length`` entries
    that are neither null nor hold a null or a non-finite entry."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(sizes == length)
    entries = column.take(pa.array(places)).flatten().cast(pa.float64())
    vectors = entries.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(places), length)
    whole = np.isfinite(vectors).all(axis=1)
    steps = np.clip(np.floor(SCALE * vectors[whole]), -FARTHEST, FARTHEST)
    return places[whole], steps.astype(np.int64) + OFFSET


def product_sums(numbers: np.ndarray) -> np.ndarray:
    """Exact sum over rows of the product of every two columns, as Python integers.

    Entry ``[a, b]`` is filled for ``a <= b``.
    """
    low = int(numbers.min())
    shifted = (numbers - low).astype(np.uint64)
    planes = int(shifted.max()).bit_length()
    rows, width = shifted.shape
    shifted = np.pad(shifted, ((0, -rows % 64), (0, 0)))
    bits = [np.packbits((shifted >> np.uint64(p)).astype(np.uint8) & 1, axis=0).T for p in range(planes)]
    # words[a, p]: plane p of column a.
    words = np.ascontiguousarray(np.stack(bits, axis=1)).view(np.uint64) if bits else np.zeros((width, 0, 1), np.uint64)
    kind = np.int64 if 2 * planes + rows.bit_length() < 63 else object
    weights = np.array([1 << p for p in range(planes)], kind)
    out = np.zeros((width, width), object)
    for a in range(width):
        for p in range(planes):
            common = np.bitwise_count(words[a, p] & words[a:]).sum(axis=2, dtype=np.int64).astype(kind)
            out[a, a:] += common @ weights * (1 << p)
    # The shift taken back: (y + low)(z + low) = yz + low (y + z) + low * low.
    sums = shifted.astype(object).sum(axis=0)
    return out + low * (sums[:, None] + sums[None, :]) + rows * low * low


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row count (at -1, -1), sums (at -1, b) and product sums (at a, b) per vector length."""
    totals: dict[int, list] = {}
    for batch in batches:
        column = batch.column(0)
        for length in set(column.value_lengths().drop_null().to_pylist()) - {0}:
            vectors = grid_vectors(column, length)[1]
            for start in range(0, len(vectors), PACKED_ROWS):
                part = vectors[start : start + PACKED_ROWS]
                total = totals.setdefault(length, [0, 0, 0])
                total[0] += len(part)
                total[1] += part.astype(object).sum(axis=0)
                total[2] += product_sums(part)
    for length, (count, sums, products) in totals.items():
        a, b = np.triu_indices(length)
        values = [count, *sums, *products[a, b]]
        a, b = np.r_[-1, np.full(length, -1), a], np.r_[-1, np.arange(length), b]
        arrays = [pa.array(np.full(len(a), length)), pa.array(a), pa.array(b), pa.array(map(Decimal, values), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(arrays, ["length", "a", "b", "total"])


class Whitening(NamedTuple):
    """Moments of the vectors fitted on, and their leading components."""

    n: int
    sums: list[int]
    axes: np.ndarray  # a unit eigenvector per column, by falling variance
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Components of all vectors of the commonest length; None without any vector.

    Of equally common lengths the greatest counts. A component without
    variance beyond rounding is left out, as it can't be scaled to one.
    """
    cells = vectors.select(column).mapInArrow(_scatter, "length long, a long, b long, total decimal(38,0)")
    rows = cells.groupBy("length", "a", "b").agg(F.sum("total").alias("total")).collect()  # about length ** 2 / 2 rows
    if not rows:
        return None
    n, length = max((int(r.total), r.length) for r in rows if r.a == r.b == -1)
    sums, products = np.zeros(length, object), np.zeros((length, length), object)
    for r in rows:
        if r.length == length and r.b >= 0:
            if r.a < 0:
                sums[r.b] = int(r.total)
            else:
                products[r.a, r.b] = products[r.b, r.a] = int(r.total)
    covariance = ((n * products - np.outer(sums, sums)) / n**2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > length * np.finfo(float).eps * max(variances.max(), 0)]
    return Whitening(n, sums.tolist(), axes[:, order], variances[order], variances[order] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, fitted: Whitening, key: str, column: str) -> DataFrame:
    """The key, ``deviation`` and ``whitened`` (an entry per component) of every vector.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum) ** 2``.
    Vectors that are null, of another length than those fitted, or hold a null
    or non-finite entry are dropped; repeated rows give repeated results.
    """
    n, length = fitted.n, len(fitted.sums)
    whole = np.array([s // n for s in fitted.sums], np.int64)
    rest = np.array([s % n for s in fitted.sums], np.int64)
    rest_squares = sum(int(r) ** 2 for r in rest)
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, numbers = grid_vectors(batch.column(1), length)
            off = numbers - whole
            wide = off.astype(object) if len(off) and int(np.abs(off).max()) > 1 << 20 else off
            squares, mixed = (wide * wide).sum(axis=1).tolist(), (wide * rest).sum(axis=1).tolist()
            deviation = [Decimal(n * n * s - 2 * n * m + rest_squares) for s, m in zip(squares, mixed, strict=True)]
            projected = (off - rest / n) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(off) + 1) * projected.shape[1], pa.int32()), pa.array(projected.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(deviation, pa.decimal128(38, 0)), lists], ["id", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), F.col(column).alias("vector"))
    return rows.mapInArrow(apply, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", key)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry by which the covariance of ``whitened`` is off the identity."""
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    entries = [F.abs(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - float(a == b)) for a, b in pairs]
    return max(whitened.agg(*entries).first())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to eight whitened components of every embedding, a row each.

    ``deviation`` is null where it exceeds the range of a long. Without a
    valid vector, or without any variance, there are no rows.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    fitted = fit_whitening(vectors, "embedding")
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = whiten(vectors, fitted, "vec_id", "embedding")
    error = identity_error(found, len(fitted.variances))
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    rows = found.select("vec_id", F.expr("try_cast(deviation AS LONG)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
