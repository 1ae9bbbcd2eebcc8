"""Near-duplicate embeddings: sign hashes of random hyperplanes, checked by exact cosine.

Equal vectors are taken as one, with a count.  Each table hashes a vector to the signs of its
products with some random hyperplanes, so close vectors often share a bucket.  All vectors of
a bucket are compared in double precision.  A pair that meets in several tables counts in the
first of them, so links are counted without listing pairs; what goes on are a number of links
for each vector and enough links to connect its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import stored, table
from ledgerline.llm.components import component_roots
from ledgerline.llm.simhash import _unite

#: Mean number of vectors in a bucket, and the most that are held as one cell of a bucket.
BUCKET, CELL = 512, 8_192
#: Cosines that are computed at once, which bounds a task's memory.
AT_ONCE = 1 << 22


def packed(vectors: Column, kind: str) -> Column:
    """Vectors as bytes; null where a vector can't be compared (null, zero, empty, or not all components finite)."""

    @F.arrow_udf("binary")
    def pack(arrays: pa.Array) -> pa.Array:
        sizes = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        # Null components become NaN; adding 0 turns -0 into 0.
        values = arrays.flatten().to_numpy(zero_copy_only=False).astype(kind) + 0
        rows = np.split(values, np.cumsum(sizes))[: len(arrays)]
        return pa.array([v.tobytes() if np.isfinite(v).all() and v.any() else None for v in rows], pa.binary())

    return pack(vectors)


def hash_sizes(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes of a table and number of tables that find a pair at the threshold with chance ``recall``."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


@lru_cache(256)
def _planes(size: int, bits: int, tables: int) -> np.ndarray:
    """Hyperplanes of all tables as columns; those of a table stay the same when more tables follow."""
    return np.random.default_rng(11).standard_normal((tables * bits, size)).T


def buckets(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table."""
    signs = units @ _planes(units.shape[1], bits, tables) > 0
    return signs.reshape(len(units), tables, bits) @ (1 << np.arange(bits))


def _units(values: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Comparison:
    """Links between the vectors of one bucket, or between two cells of a large one."""

    def __init__(self, threshold: float, bits: int):
        self.threshold, self.bits = threshold, bits

    def links(self, number: int, units: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare rows ``first`` with rows ``second`` in table ``number``.

        Returns each row's links to vectors, copies counted, that no earlier table has found,
        and a row of its component.  If both are the same rows, each pair is compared once.
        """
        total, label = np.zeros(len(units)), np.arange(len(units))
        step = max(1, AT_ONCE // max(1, len(second)))
        for k in range(0, len(first), step):
            a, b = first[k : k + step], second
            near = units[a] @ units[b].T >= self.threshold
            if first is second:
                near &= a[:, None] < b
            rows, columns = near.any(axis=1), near.any(axis=0)
            if not rows.any():
                continue
            a, b, near = a[rows], b[columns], near[np.ix_(rows, columns)]
            if number:
                one, other = (buckets(units[x], self.bits, number) for x in (a, b))
                for t in range(number):
                    near &= one[:, t][:, None] != other[:, t]
            total[a] += near @ copies[b]
            total[b] += copies[a] @ near
            # One link a row joins nearly all of them; then few pairs lie in different components.
            some = near.any(axis=1)
            _unite(label, a[some], b[near.argmax(axis=1)[some]])
            x, y = np.nonzero(near & (label[a][:, None] != label[b]))
            _unite(label, a[x], b[y])
        return total, label


def counted_links(distinct: DataFrame, kind: str, threshold: float, bits: int, tables: int) -> DataFrame:
    """Links of distinct vectors (node, vector, copies): rows (node, other, links).

    ``links`` add up to a node's links with other vectors; ``other`` is a node of its component.
    Large buckets are cut into cells, and each pair of cells is compared by itself.
    """
    ids = F.sequence(F.lit(0), F.lit(tables - 1))

    @F.arrow_udf("array<long>")
    def hashed(values: pa.Array) -> pa.Array:
        every = values.to_pylist()
        found = np.zeros((len(every), tables), np.int64)
        sizes = np.array([len(v) for v in every])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            found[own] = buckets(_units([every[k] for k in own], kind), bits, tables)
        return pa.ListArray.from_arrays(np.arange(len(every) + 1, dtype=np.int32) * tables, found.ravel())

    key = ["size", "number", "bucket"]
    placed = distinct.withColumns({"size": F.length("vector"), "hashes": hashed("vector")})
    rows = placed.select("*", F.explode(ids).alias("number")).withColumn("bucket", F.get("hashes", "number")).drop("hashes")
    # Few buckets are large; written, they are known to be few, and the vectors needn't be shuffled for the join.
    large = stored(rows.groupBy(*key).agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells")).where("cells > 1"), "large-buckets")
    cells = (
        rows.join(large, key, "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )
    group = [*key, "low", "high"]
    compare = Comparison(threshold, bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            """Compare all whole groups in ``rows``, which lie side by side."""
            keys = np.stack([rows[c].to_numpy() for c in group], 1)
            begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(keys)], strict=True):
                if end - begin < 2:
                    continue
                _, number, _, low, high = keys[begin].tolist()
                part = rows.slice(begin, end - begin)
                node, copies, own = (part[c].to_numpy() for c in ("node", "copies", "own"))
                first = np.flatnonzero(own == low)
                second = first if low == high else np.flatnonzero(own == high)
                total, label = compare.links(number, _units(part["vector"].to_pylist(), kind), copies.astype(float), first, second)
                linked = np.flatnonzero(total)
                if len(linked):
                    columns = [pa.array(node[linked]), pa.array(node[label[linked]]), pa.array(total[linked].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "other", "links"])

        rest: list[pa.RecordBatch] = []
        held = None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in group], 1)
            # The last group may go on in the next batch.
            whole = int(np.argmax((keys == keys[-1]).all(axis=1)))
            if whole or held != keys[0].tolist():
                yield from found(pa.Table.from_batches([*rest, batch.slice(0, whole)]))
                rest = []
            rest.append(batch.slice(whole))
            held = keys[-1].tolist()
        if rest:
            yield from found(pa.Table.from_batches(rest))

    return (
        cells.select(*group, "own", "node", "copies", "vector").repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(search, "node long, other long, links long")
    )


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Each row's links and component: (vec_id, n_links, component_id, kept).

    Rows are linked if their cosine is at least ``threshold``.  No pair below it is linked; one
    right at it is found with the chance ``recall``, closer ones more surely, and equal vectors
    always.  ``component_id`` is the smallest id that links reach, and ``kept`` marks its row.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing,
    and neither do vectors of different length.  Repeated rows each count as a vector.  Rows without
    an id take part; a component of such rows alone has a null id.  An empty table gives no rows.
    """
    element = vectors.schema[column].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    rows = stored(vectors.select(F.col(id_column).alias("vec_id"), packed(F.col(column), kind).alias("vector")), "vectors")
    distinct = stored(
        rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    links = stored(counted_links(distinct, kind, threshold, *hash_sizes(distinct.count(), threshold, recall)), "vector-links")
    roots = component_roots(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = (
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    least = classes.groupBy("root").agg(F.min("least").alias("component"))
    known = classes.join(least, "root").select(
        "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
