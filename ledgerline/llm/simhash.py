"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

The index factors fingerprints by the bits they share.  An upper node is a masked
pattern: the fingerprints that agree on the bits of one mask.  Two fingerprints
that differ in few bits share at least one such node, so nodes are searched on
their own, in parallel.  Below a node, fingerprints sorted by their rank in the
Gray code form small groups, each with the bits all its members share; two
groups whose shared bits already differ too much are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table
from ledgerline.llm.components import component_roots

BITS = 64
FANOUT = 16
#: Pairs that are compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a text's shingles: a bit is 1 if set in over half of their hashes."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(line, 42)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[words - 1 :].tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """SimHash of whole texts as a long; null and blank texts get 0."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t, words) for t in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return run(text.cast("binary"))


def node_masks(distance: int, spare: int = 2) -> list[int]:
    """Masks of the upper nodes: every choice of ``spare`` from ``distance + spare`` bit segments.

    ``distance`` differing bits touch at most that many segments, so two close
    fingerprints agree on all bits of at least one mask.
    """
    edges = np.linspace(0, BITS, distance + spare + 1).round().astype(int).tolist()
    segments = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(c) for c in combinations(segments, spare)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each pattern in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_in_nodes(node: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Search upper nodes that are whole: links that connect all values within ``distance``.

    Returns one link (value, value) for each value that isn't the first of its
    component, instead of all close pairs.
    """
    order = np.lexsort((gray_rank(values), node))
    node, values = node[order], values[order]
    label = np.arange(len(values))
    # Levels from the values up; a group never crosses its upper node's border.
    levels, start = [], np.arange(len(values))
    shared, pattern, owner = np.full(len(values), np.uint64(0xFFFFFFFFFFFFFFFF)), values, node
    while True:
        levels.append((start, shared, pattern, owner))
        firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(firsts) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(firsts, np.diff(np.r_[firsts, len(owner)]))
        start = np.flatnonzero(place % FANOUT == 0)
        every, some = np.bitwise_and.reduceat(pattern, start), np.bitwise_or.reduceat(pattern, start)
        shared = np.bitwise_and.reduceat(shared, start) & ~(every ^ some)
        pattern, owner = every, owner[start]
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top[k : k + PAIRS_AT_ONCE], top[k : k + PAIRS_AT_ONCE]) for k in range(0, len(top), PAIRS_AT_ONCE)]
    while todo:
        level, a, b = todo.pop()
        _, shared, pattern, _ = levels[level]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b])
        near = apart <= distance
        a, b = a[near], b[near]
        if level == 0:
            _unite(label, a, b)
            continue
        start, below = levels[level][0], len(levels[level - 1][0])
        size = np.diff(np.r_[start, below])
        step = max(1, PAIRS_AT_ONCE // FANOUT**2)
        for k in range(0, len(a), step):
            x, y = a[k : k + step], b[k : k + step]
            grid = size[x] * size[y]
            offset = np.arange(grid.sum()) - np.repeat(np.cumsum(grid) - grid, grid)
            i = np.repeat(start[x], grid) + offset // np.repeat(size[y], grid)
            j = np.repeat(start[y], grid) + offset % np.repeat(size[y], grid)
            new = (i < j) | ((i == j) & (level > 1))
            todo.append((level - 1, i[new], j[new]))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return values[moved], values[label[moved]]


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of linked positions in place; a label is the smallest position."""
    while len(a):
        x, y = label[a], label[b]
        split = x != y
        a, b, x, y = a[split], b[split], x[split], y[split]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def close_links(values: DataFrame, distance: int, node_rows: int = 32_768) -> DataFrame:
    """Links (a, b) that connect all distinct longs ``value`` within ``distance`` bits.

    Nodes of more than ``node_rows`` values are cut into cells, and each pair of
    cells is searched by itself, so no task holds a large node.
    """
    masks = F.array(*(F.lit(_signed(m)) for m in node_masks(distance)))
    nodes = values.select("value", F.posexplode(masks).alias("mask", "bits")).select(
        "value", "mask", F.col("value").bitwiseAND(F.col("bits")).alias("pattern")
    )
    sizes = nodes.groupBy("mask", "pattern").agg(F.count("*").alias("size")).where("size > 1")
    cells = F.ceil(F.col("size") / node_rows).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("cells")).cast("int")
    searched = (
        nodes.join(sizes, ["mask", "pattern"]).withColumn("cells", cells).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("value", F.xxhash64("mask", "pattern", F.least("own", "other"), F.greatest("own", "other")).alias("node"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(node: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            found = linked_in_nodes(node, value, distance) if len(node) else (value, value)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

        for batch in batches:
            node = np.concatenate((rest[0], batch.column(0).to_numpy(zero_copy_only=False)))
            value = np.concatenate((rest[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            # The last node may go on in the next batch.
            whole = np.searchsorted(node, node[-1]) if len(node) else 0
            if whole:
                yield links(node[:whole], value[:whole])
            rest = node[whole:], value[whole:]
        yield links(*rest)

    return (
        searched.select("node", "value").repartition("node").sortWithinPartitions("node").mapInArrow(search, "a long, b long")
    )


def _components(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Each row's doc_id, text hash ``copy`` and fingerprint, with its component's ``root`` and smallest doc_id."""
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("copy"), fingerprints(F.col("text"), words).alias("fingerprint")), "fingerprints"
    )
    roots = component_roots(close_links(prints.select(F.col("fingerprint").alias("value")).distinct(), distance))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Each row's ``fingerprint`` (long) and ``component_id``, the smallest doc_id it is linked with.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits, and a component joins all that links reach.  Null, empty and blank
    texts have fingerprint 0 and are linked like others.  Every input row gives a
    row; a component without any doc_id has a null component_id.
    """
    return _components(docs, words, distance).select("doc_id", "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each component, one with its smallest doc_id; all columns stay.

    Different texts that share a doc_id, or have none, are documents of their own.
    """
    found = _components(docs, words, distance).where("doc_id <=> component_id")
    # A struct that holds a null equals another, so one shuffle serves the join and the rows that repeat a document.
    kept = found.groupBy("root").agg(F.min(F.struct("doc_id", "copy")).alias("_document")).select("_document")
    return (
        docs.withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("copy")))
        .join(kept, "_document", "left_semi")
        .dropDuplicates(["_document"])
        .drop("_document")
    )
