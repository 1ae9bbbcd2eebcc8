"""Exact search for the highest inner products: a nearest-neighbour join over Voronoi cells.

A few pivots divide the space into cells, and queries are grouped by their cell.  A
group's summary is its pivot and its radius, the largest distance of a query from the
pivot.  For any vector x and query q of a group with pivot u and radius r,

    u.x - r|x|  <=  q.x  <=  u.x + r|x|

so the k-th highest lower bound over all vectors is a score that every query of the group
reaches, and only vectors whose upper bound comes up to it are sent to the group.
There they are searched in slices, whose best k are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import hash_fraction, stored, table

#: Up to this size sums of products are exact as floating-point numbers.
EXACT = float(1 << 53)


def _matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten()).reshape(len(flat), dimension)


def top_of(queries: np.ndarray, data: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[list, list, list]:
    """The ``k`` best (query_id, vec_id, score) of each query; ties go to smaller ids.  ``ids`` ascend."""
    reach = np.abs(queries).max(initial=0).astype(float) * np.abs(data).max(initial=0) * max(1, data.shape[1])
    found: tuple[list, list, list] = [], [], []
    data = data.astype(float).T if reach < EXACT else data.T
    for at in range(0, len(queries), 256):
        scores = (queries[at : at + 256].astype(data.dtype) @ data).astype(np.int64)
        for query_id, row in zip(query_ids[at : at + 256], scores, strict=True):
            other = ids != query_id
            row, other_ids = row[other], ids[other]
            if len(row) > k:
                best = np.flatnonzero(row >= np.partition(row, -k)[-k])
                row, other_ids = row[best], other_ids[best]
            order = np.argsort(-row, kind="stable")[:k]
            for column, values in zip(found, ([query_id] * len(order), other_ids[order], row[order]), strict=True):
                column.extend(values)
    return found


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 16, slice_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner product, or all if there are fewer.

    ``vectors`` has vec_id and vector, an array of long; ``is_query`` is a condition on vec_id.
    Returns (query_id, rank from 1, vec_id, score); ties go to the smaller vec_id.  Null ids and
    vectors, and vectors with null components, take no part.  Rows that repeat a vec_id count
    once, with the smallest vector.  Shorter vectors are as if filled up with zeros.

    A task holds ``query_rows`` queries and ``slice_rows`` vectors on average.
    """
    whole = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    dimension, n, n_queries = whole.agg(
        F.max(F.size("vector")), F.count("*"), F.count_if(is_query)
    ).first()
    dimension = max(1, dimension or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dimension) - F.size("vector")))
    data = stored(whole.groupBy("vec_id").agg(F.min(filled).alias("vector")), "vectors")

    share = 4 * pivots / max(1, n)
    drawn = data.where(hash_fraction("vec_id", seed=5) < share).orderBy(hash_fraction("vec_id", seed=5)).limit(pivots).collect()
    centres = np.array([r["vector"] for r in drawn] or [[0] * dimension], float)

    @F.arrow_udf("struct<cell: int, distance: double>")
    def nearest(v: pa.Array) -> pa.Array:
        x = _matrix(v, dimension).astype(float)
        apart = ((x[:, None, :] - centres) ** 2).sum(axis=2)
        cell = apart.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(cell.astype(np.int32)), pa.array(np.sqrt(apart[np.arange(len(x)), cell]))], ["cell", "distance"]
        )

    queries = data.where(is_query).withColumn("near", nearest("vector"))
    groups = {r["cell"]: r for r in queries.groupBy("near.cell").agg(F.max("near.distance").alias("radius"), F.count("*").alias("n")).collect()}
    cells = np.array(sorted(groups), np.int32)
    if not len(cells):
        return data.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    radius = np.array([groups[c]["radius"] for c in cells])
    own = centres[cells]

    def bounds(v: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = _matrix(v, dimension).astype(float)
        middle, spread = x @ own.T, np.sqrt((x**2).sum(axis=1))[:, None] * radius
        slack = 1e-9 * (1 + np.abs(middle) + spread)  # for rounding
        return middle - spread - slack, middle + spread + slack

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, len(cells)))
        for batch in batches:
            best = np.sort(np.vstack((best, bounds(batch.column(0))[0])), axis=0)[-(k + 1) :]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(np.arange(len(cells)), len(best))), pa.array(best.ravel())], ["place", "low"]
        )

    # One more than k, since a query may itself be among them.
    ranked = Window.partitionBy("place").orderBy(F.desc("low"))
    reached = np.full(len(cells), -np.inf)
    lows = data.select("vector").mapInArrow(lowest, "place long, low double")
    for row in lows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k + 1).collect():
        reached[row["place"]] = row["low"]

    @F.arrow_udf("array<int>")
    def wanted(v: pa.Array) -> pa.Array:
        return pa.array([cells[row] for row in bounds(v)[1] >= reached], pa.list_(pa.int32()))

    slices, blocks = -(-n // slice_rows), -(-n_queries // query_rows)
    part = lambda count, seed: F.floor(hash_fraction("vec_id", seed=seed) * count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.select("vec_id", "vector", F.col("near.cell").alias("cell"), part(blocks, 6).alias("block")).withColumn("slice", every(slices))
    sent = data.select("vec_id", "vector", F.explode(wanted("vector")).alias("cell"), part(slices, 7).alias("slice")).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("vec_id")
        ids = [np.asarray(t["vec_id"]) for t in (left, right)]
        found = top_of(_matrix(left["vector"], dimension), _matrix(right["vector"], dimension), *ids, k)
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "slice"]
    partial = asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, by components in steps of 1/64."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    embeddings = table(spark, folder, "embeddings").where(finite)
    return top_inner_products(embeddings.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
