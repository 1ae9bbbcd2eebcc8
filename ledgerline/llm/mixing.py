"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and joined to one stream of words, which is
cut into blocks of equal length.  The mix is a row of slots: multiples of the
golden ratio, modulo 1, fall into the sources' shares of the interval from 0 to 1,
so every stretch of slots has close to the wanted proportions.  The k-th slot of a
source takes its k-th block, starting over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import beside_row, hash_fraction, table, with_running_totals

GOLDEN = (5**0.5 - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one source, and slots, that are ordered in one task.
CHUNK = 1000


def water_level(sizes: list[int], weights: list[float], repeats: int) -> list[float]:
    """Share out the sum of ``sizes`` by weight, giving none more than ``repeats`` times its size."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        level = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if repeats * sizes[k] < level * weights[k]]
        for k in full or open_:
            targets[k] = float(repeats * sizes[k]) if full else level * weights[k]
            left -= targets[k]
        open_ = [k for k in open_ if k not in set(full)] if full else []
    return targets


def cycling_weights(sources: list[str | None]) -> list[float]:
    """5, 2, 1 and over again."""
    return [(5.0, 2.0, 1.0)[k % 3] for k in range(len(sources))]


def mix(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]] = cycling_weights,
    repeats: int = 3,
    slots: int = 100_000,
    longest_block: int = 4096,
    whole: bool = False,
) -> DataFrame:
    """Fill the slots of a mix that has as many words as ``docs``.

    ``weights`` gets the sources by code point, null last as a source of its own.
    Returns (row, size, source_size, target, source_no, position, slot, first_word,
    words): the part of a document that a slot takes, or one row with a null slot
    and no words for each part that no slot takes.  ``row`` holds the document's columns
    without its text, which would otherwise be repeated for each part.  (source_no,
    position) identifies an input row, also among repeated ones.  No block is used more than
    ``repeats`` times.  Documents without words never count towards the target.

    With ``whole``, documents are not cut: each goes to the slots that take its
    first word, with all its words, and ``row`` has the text.

    Blocks hold a ``slots``-th of all words each, at most ``longest_block``.  The
    driver holds one row per source.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*(["*"] if whole else [docs[f"`{c}`"] for c in docs.columns if c != "text"])).alias("row"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        hash_fraction("doc_id", "text", seed=8).alias("shuffled"),
    )
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    total = sum(sizes)
    block = min(longest_block, max(1, total // slots))
    targets = water_level(sizes, weights([r["source"] for r in found]), repeats) if total else [0.0] * len(found)
    blocks = [-(-s // block) for s in sizes]
    sources = spark.createDataFrame(
        [(r["source"], k, r["size"], targets[k], blocks[k]) for k, r in enumerate(found)],
        "source string, source_no int, source_size long, target double, blocks long",
    )
    if len(found) <= 100_000:
        sources = F.broadcast(sources)
    chunks = sum(r["rows"] for r in found) // CHUNK + 1
    placed = with_running_totals(
        rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop("source")
        .withColumn("chunk", F.floor(F.col("shuffled") * chunks)),
        ["source_no"], "chunk", ["shuffled", "size"], {"size": "start"}, "position",
    )
    first = F.least(F.floor(F.col("start") / block), F.greatest(F.col("blocks") - 1, F.lit(0)))
    last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block)
    parts = placed.withColumn("block", first if whole else F.explode(F.sequence(first, F.greatest(first, last))))
    begin = F.lit(0).cast("long") if whole else F.greatest(F.col("block") * block, F.col("start")) - F.col("start")
    end = F.col("size") if whole else F.least((F.col("block") + 1) * block - F.col("start"), "size")

    edges, counts = np.cumsum(targets) / max(total, 1), np.array(blocks, np.int64)

    @F.arrow_udf("int")
    def drawn(slot: pa.Array) -> pa.Array:
        points = (slot.to_numpy(zero_copy_only=False) + 0.5) * GOLDEN % 1
        return pa.array(np.minimum(np.searchsorted(edges, points, side="right"), len(edges) - 1).astype(np.int32))

    @F.arrow_udf("long")
    def block_of(source: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = counts[source.to_numpy(zero_copy_only=False)], rank.to_numpy(zero_copy_only=False)
        return pa.array(np.where(r < repeats * n, r % np.maximum(n, 1), -1))

    schedule = spark.range(-(-total // block)).select(F.col("id").alias("slot"), drawn("id").alias("source_no"))
    ranked = with_running_totals(
        schedule.withColumn("chunk", F.floor(F.col("slot") / (CHUNK * 10))), ["source_no"], "chunk", ["slot"], {}, "rank"
    ).select("slot", "source_no", block_of("source_no", "rank").alias("block"))
    taken = F.col("slot").isNotNull()
    return parts.join(ranked, ["source_no", "block"], "left").select(
        "row", "size", "source_size", "target", "source_no", "position", "slot",
        begin.alias("first_word"), F.when(taken, F.greatest(end - begin, F.lit(0))).otherwise(0).alias("words"),
    )


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    mixed = mix(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return (
        mixed.groupBy("source_no", "position")
        .agg(
            F.first("row.doc_id").alias("doc_id"),
            *(F.first(c).alias(c) for c in ("size", "source_size", "target")),
            F.sum("words").alias("taken"),
        )
        .drop("source_no", "position")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The whole documents that the mix takes, once for each slot that takes them."""
    return beside_row(mix(docs, whole=True).where("slot IS NOT NULL"))
