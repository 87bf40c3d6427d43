"""Whitening of integer vectors, from exact cross-products of bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.sources.tables import read_table


def cross_products(values: np.ndarray) -> np.ndarray:
    """The exact sums over rows of ``values[:, i] * values[:, j]``, as Python integers.

    Each dimension is shifted so that its smallest value is 0 and cut into bit
    planes. A plane packs one bit of every row into words of 64 rows, so that
    the rows where bit a of one dimension meets bit b of another are counted by
    AND and popcount; the count weighs 2**(a + b). The shifts are put back at the end.
    """
    rows, dims = values.shape
    least = values.min(axis=0)
    shifted = (values - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((dims, -(-rows // 64) * 64), np.uint64)
    padded[:, :rows] = shifted.T
    planes = np.stack(
        [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1).view(np.uint64) for b in range(bits)],
        axis=1,
    )
    # Sums of small values fit 64 bits; wide ones are added up as Python integers.
    kind = np.int64 if 2 * bits + rows.bit_length() < 62 else object
    weights = np.array([1 << b for b in range(bits)], dtype=kind)
    sums = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        for a in range(bits):
            if planes[i, a].any():
                met = np.bitwise_count(planes[i:] & planes[i, a]).sum(axis=2, dtype=np.int64)
                sums[i, i:] += (met.astype(kind) @ weights).astype(object) * (1 << a)
    sums = np.triu(sums) + np.triu(sums, 1).T
    low, total = least.astype(object), shifted.astype(object if kind is object else np.int64).sum(axis=0).astype(object)
    return sums + np.outer(low, total) + np.outer(total, low) + rows * np.outer(low, low)


def _summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cross-products of a task's rows, one row for each pair of dimensions ``i <= j``.

    A leading dimension of ones makes the number of rows and the sums cross-products too.
    """
    sums = 0
    for frame in frames:
        if len(frame):
            own = np.stack(frame["vector"].to_numpy()).astype(np.int64)
            sums = sums + cross_products(np.column_stack([np.ones(len(own), np.int64), own]))
    if isinstance(sums, np.ndarray):
        i, j = np.triu_indices(len(sums))
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in sums[i, j]]})


def _components(sums: list[Row], most: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """Rows, sums per dimension, the first eigenvalues and eigenvectors of the covariance, and its trace."""
    dims = max(r["j"] for r in sums)
    exact = np.zeros((dims + 1, dims + 1), dtype=object)
    for r in sums:
        exact[r["i"], r["j"]] = exact[r["j"], r["i"]] = int(r["total"])
    n, totals = exact[0, 0], exact[0, 1:]
    # Centred as integers, n * n times the covariance; each division is rounded once.
    centred = n * exact[1:, 1:] - np.outer(totals, totals)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], dtype=float)
    values, vectors = np.linalg.eigh(covariance)
    first = np.argsort(-values, kind="stable")[:most]
    return n, totals, values[first], vectors[:, first], int(np.trace(centred)) / (n * n)


def _projected(n: int, totals: np.ndarray, scaled: np.ndarray):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            own = np.stack(frame["vector"].to_numpy()).astype(np.int64)
            reach = n * max(abs(int(own.max())), abs(int(own.min()))) + max(abs(t) for t in totals)
            kind = np.int64 if reach < 2**62 else object
            centred = n * own.astype(kind) - totals.astype(kind)
            furthest = int(np.abs(centred).max())
            squares = centred if len(totals) * furthest * furthest < 2**63 else centred.astype(object)
            yield pd.DataFrame({
                "id": frame["id"].to_numpy(),
                "deviation": [Decimal(int(v)) for v in (squares * squares).sum(axis=1)],
                "whitened": list((centred / n).astype(float) @ scaled),
            })

    return rows


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: the vectors in directions without correlation and of variance 1.

    ``vectors`` holds ``(id long, vector array<long>)`` without NULL vectors or
    entries; all vectors have one length, and entries stay below 2**40 in size.
    The result has ``id``, ``component`` (from 1, by falling variance), ``n`` (all
    vectors), ``deviation`` (the exact sum of squares of n times the vector less
    the sum of all, as decimal(38,0)), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (the largest difference between the
    covariance of the results, measured on all of them, and the identity).

    Sums of products are exact integers: tasks count them on bit planes, see
    ``cross_products``, and send one number for each pair of dimensions. So what
    reaches the driver depends on the length of the vectors only.

    Repeated ids and vectors count as often as they occur. A component without
    variance, as when all vectors are equal, has NULL in ``whitened`` and takes no part in
    ``identity_error``. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long"), "vector")
    sums = (
        vectors.select("vector").mapInPandas(_summed, "i int, j int, total decimal(38,0)")
        .groupBy("i", "j").agg(F.sum("total").alias("total"))
    ).collect()
    kind = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], kind)
    n, totals, values, directions, trace = _components(sums, components)
    varied = values > 1e-12 * trace
    scaled = np.divide(directions, np.sqrt(np.where(varied, values, 1.0)))
    table = written(
        vectors.mapInPandas(_projected(n, totals, scaled), "id long, deviation decimal(38,0), whitened array<double>")
    )

    used = [int(c) for c in np.flatnonzero(varied)]
    pairs = [(a, b) for a in used for b in used if a <= b]
    error = 0.0
    if pairs:
        value = F.col("whitened").getItem
        measured = table.agg(*[F.covar_pop(value(a), value(b)) for a, b in pairs]).first()
        error = max(abs(found - (a == b)) for found, (a, b) in zip(measured, pairs, strict=True))
    parts = F.array(*[
        F.struct(
            F.lit(c + 1).alias("component"),
            (F.col("whitened")[c] if varied[c] else F.lit(None).cast("double")).alias("whitened"),
            F.lit(float(values[c]) / trace if trace else 0.0).alias("explained"),
        )
        for c in range(len(values))
    ])
    return table.select("id", "deviation", F.explode(parts).alias("part")).select(
        "id", "part.component", F.lit(n).cast("long").alias("n"), "deviation",
        "part.whitened", "part.explained", F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8 whitened components of every embedding, in steps of 1/1024.

    Embeddings that are NULL or hold a NULL, infinite or undefined number take
    no part. ``deviation`` is NULL where it needs more than 64 bits.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(number) > 0)
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").alias("id"), F.transform(number, lambda x: F.floor(x * 1024) + 100_000).alias("vector"))
    )
    return whiten(vectors).withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as long)"))
