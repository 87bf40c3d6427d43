"""Exact search for the vectors with the largest inner products, by two cover trees."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.sources.tables import read_table

LEAF = 64


class CoverTree:
    """A node that covers its points within a radius; its children cover them within half of it.

    Children's centres are points of the node that lie more than half its
    radius apart; the first child keeps its parent's centre. Nodes of up to
    ``LEAF`` points, or of equal points, are not divided.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(points)) if members is None else members
        own = points[self.members]
        squares = (own**2).sum(axis=1)

        def distances(to: int) -> np.ndarray:
            return np.sqrt(np.maximum(squares - 2 * (own @ own[to]) + squares[to], 0))

        near = distances(0)
        self.centre, self.norm, self.radius = own[0], np.sqrt(squares[0]), near.max()
        self.children: list[CoverTree] = []
        if self.radius and len(own) > LEAF:
            nearest, count = np.zeros(len(own), int), 1
            while near.max() > self.radius / 2:
                far = distances(near.argmax())
                nearest[far < near] = count
                near = np.minimum(near, far)
                count += 1
            order = np.argsort(nearest, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
            self.children = [CoverTree(points, self.members[g]) for g in groups if len(g) > 1]
            # Children of one point share leaves, as each would cost a step of its own.
            single = np.array([g[0] for g in groups if len(g) == 1], dtype=int)
            for at in range(0, len(single), LEAF):
                self.children.append(CoverTree(points, self.members[single[at : at + LEAF]]))


def search(queries: tuple, rows: tuple, worst: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best rows of a block that reach its ``worst``: queries, ids, scores, new worst.

    ``queries`` and ``rows`` are ``(tree, vectors, ids)``.

    A pair of nodes is left out if no inner product of their points can reach
    the worst k-th score in the query node: with centres p, q and radii a, b
    it is at most pq + a|q| + b|p| + ab.
    """
    (left, queries, query_ids), (right, rows, ids) = queries, rows
    worst = worst.copy()
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    pairs = [(left, right)]
    while pairs:
        left, right = pairs.pop()
        bound = left.centre @ right.centre + left.radius * right.norm + right.radius * left.norm
        if bound + left.radius * right.radius < worst[left.members].min() - 1e-6:
            continue
        if left.children and (not right.children or left.radius > right.radius):
            pairs += [(child, right) for child in left.children]
        elif right.children:
            # The most promising child comes last, and so is searched first.
            ordered = sorted(right.children, key=lambda c: left.centre @ c.centre + c.radius * left.norm)
            pairs += [(left, child) for child in ordered]
        else:
            own = left.members
            scores = np.concatenate([best[own], queries[own] @ rows[right.members].T], axis=1)
            names = np.concatenate([best_ids[own], np.broadcast_to(ids[right.members], (len(own), len(right.members)))], axis=1)
            scores[:, k:][names[:, k:] == query_ids[own][:, None]] = -np.inf
            order = np.lexsort((names, -scores))[:, :k]
            best[own] = np.take_along_axis(scores, order, 1)
            best_ids[own] = np.take_along_axis(names, order, 1)
            worst[own] = np.maximum(worst[own], best[own, -1])
    query, place = np.nonzero((best > -np.inf) & (best >= worst[:, None]))
    return query_ids[query], best_ids[query, place], best[query, place].astype(np.int64), worst


def _blocks(vectors: DataFrame, rows: int, cells: int) -> DataFrame:
    """Vectors in blocks of about ``rows`` neighbours, each packed with its cover tree."""
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(max(1, min(cells, count // rows))).collect()
    centres = np.array([r["vector"] for r in sample], dtype=float)

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = np.stack(frame["vector"].to_numpy()).astype(float)
            yield frame.assign(cell=((centres**2).sum(axis=1) - 2 * own @ centres.T).argmin(axis=1))

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(frame["vector"].to_numpy()).astype(float)
        tree = CoverTree(own)
        data = pickle.dumps((tree, own, frame["id"].to_numpy(np.int64)))
        return pd.DataFrame({"data": [data], "centre": [tree.centre], "radius": [tree.radius]})

    near = written(vectors.mapInPandas(placed, "id long, vector array<long>, cell long")) if count else vectors.withColumn("cell", F.lit(0))
    sizes = near.groupBy("cell").agg(F.count("*").alias("size"))
    blocks = (
        near.join(F.broadcast(sizes), "cell")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / rows)))
        .groupBy("cell", "part")
        .applyInPandas(packed, "data binary, centre array<double>, radius double")
    )
    return written(blocks.withColumn("block", F.monotonically_increasing_id()))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, block_rows: int = 2048,
                    cells: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` rows with the largest inner products.

    Both tables hold ``(id long, vector array<long>)`` without NULLs; all
    vectors have the same length and scores stay below 2**53. A row is never
    its own query's result. Equal scores go to the smaller id. With fewer than
    ``k`` other rows all are returned; empty tables give no rows.

    Rows are placed near one of at most ``cells`` sample vectors and packed into
    blocks of about ``block_rows``, so that a cell with many rows, equal ones
    too, becomes many blocks. Every block of queries first searches its most
    promising block of rows. The scores found there prune whole pairs of blocks
    by their covering radii, and then pairs of nodes in the cover trees of the
    pairs that remain.
    """
    left = _blocks(queries, block_rows, cells).select(F.col("block").alias("q"), *[F.col(c).alias(f"q_{c}") for c in ("data", "centre", "radius")])
    right = _blocks(vectors, block_rows, cells).select(F.col("block").alias("r"), *[F.col(c).alias(f"r_{c}") for c in ("data", "centre", "radius")])

    def found(pairs: DataFrame) -> DataFrame:
        def one(frame: pd.DataFrame) -> pd.DataFrame:
            row = frame.iloc[0]
            own, others = pickle.loads(row["q_data"]), pickle.loads(row["r_data"])
            worst = np.frombuffer(row["worst"]) if row["worst"] else np.full(len(own[2]), -np.inf)
            *rows, worst = search(own, others, worst, k)
            names = ("query_id", "vec_id", "score")
            return pd.DataFrame({"q": [row["q"]], "r": [row["r"]], "worst": [worst.tobytes()]} | {n: [x] for n, x in zip(names, rows, strict=True)})

        joined = pairs.join(left.select("q", "q_data"), "q").join(right.select("r", "r_data"), "r")
        kind = "q long, r long, worst binary, query_id array<long>, vec_id array<long>, score array<long>"
        return written(joined.groupBy("q", "r").applyInPandas(one, kind))

    bound = (
        _dot("q_centre", "r_centre") + F.col("q_radius") * F.sqrt(_dot("r_centre", "r_centre"))
        + F.col("r_radius") * F.sqrt(_dot("q_centre", "q_centre")) + F.col("q_radius") * F.col("r_radius")
    )
    pairs = written(left.drop("q_data").crossJoin(right.drop("r_data")).select("q", "r", bound.alias("bound")))
    first = pairs.groupBy("q").agg(F.max_by("r", "bound").alias("r"))
    seeds = found(first.withColumn("worst", F.lit(None).cast("binary")))

    def least(worst: pd.Series) -> pd.Series:
        return worst.map(lambda data: np.frombuffer(data).min())

    reached = seeds.select("q", F.col("r").alias("done"), "worst", F.pandas_udf(least, "double")("worst").alias("least"))
    rest = found(pairs.join(reached, "q").where("r != done and bound >= least - 0.001").select("q", "r", "worst"))
    best = seeds.union(rest).select(F.explode(F.arrays_zip("query_id", "vec_id", "score")).alias("x")).select("x.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, in steps of 1/64.

    Embeddings that are NULL or hold a NULL, infinite or undefined number take no part.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").alias("id"), F.transform(number, lambda x: F.floor(x * 64)).alias("vector"))
    )
    return nearest_vectors(vectors.where("id % 20 = 0"), vectors)
