"""Shards of near-equal size, cut along sampled splitters.

Records are ordered by a hash of their text, so copies lie side by side.  Keys
drawn with a probability in proportion to record size give quantile boundaries
that cut the order into ranges of similar size.  A range that is still too full,
as when one text has very many copies, is divided further by document.  Exact
sizes of all ranges then say where each shard begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import beside_row, hash_fraction, stored, table, with_running_totals


def _ranges(keys: DataFrame, range_bytes: int, least_ranges: int, samples: int) -> tuple[Column, int]:
    """A column that numbers ranges in key order, and the size of all records."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    n = max(least_ranges, total // range_bytes)
    share = F.col("size") * F.lit(n * samples / max(total, 1))
    drawn = np.sort([r[0] for r in keys.where(hash_fraction("key", "tie", seed=3) < share).select("key").collect()])
    bounds = np.unique(drawn[samples::samples]).astype(np.int64)

    @F.arrow_udf("int")
    def of(key: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, key.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    sizes = np.zeros(len(bounds) + 1)
    for row in keys.groupBy(of("key").alias("range")).agg(F.sum("size").alias("size")).collect():
        sizes[row["range"]] = row["size"]
    parts = np.maximum(1, np.ceil(sizes * n / max(total, 1))).astype(np.int64)
    first = np.cumsum(parts) - parts

    @F.arrow_udf("long")
    def divided(key: pa.Array, fraction: pa.Array) -> pa.Array:
        k = np.searchsorted(bounds, key.to_numpy(zero_copy_only=False), side="right")
        return pa.array(first[k] + (fraction.to_numpy(zero_copy_only=False) * parts[k]).astype(np.int64))

    return divided("key", hash_fraction("tie", seed=4)), total


def shard_documents(
    docs: DataFrame, shards: int, range_bytes: int = 256 << 20, least_ranges: int = 256, samples: int = 8
) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (without gaps, from 0) to every record.

    A record's size is the UTF-8 bytes of its text, none if null, and 8 more.
    Shards differ by about one record.  Repeated rows are records of their own.
    Result columns replace input columns of the same name.

    The driver holds ``samples`` keys for each range of ``range_bytes`` (or for
    each of ``least_ranges``), a few hundred bytes per 256 MiB of input.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.xxhash64("text").alias("key"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    keys = stored(rows.select("size", "key", "tie"), "shard-keys")
    in_range, total = _ranges(keys, range_bytes, least_ranges, samples)

    def placed(records: DataFrame) -> DataFrame:
        records = with_running_totals(
            records.withColumn("range", in_range), [], "range", ["key", "tie", "size"], {"size": "before"}, "position"
        )
        # Whole numbers up to 10^18 bytes times shards fit the decimal exactly.
        shard = F.floor(F.col("before").cast("decimal(28,0)") * shards / F.lit(max(total, 1)).cast("decimal(28,0)"))
        return records.withColumn("shard", shard.cast("int"))

    begins = placed(keys).groupBy("shard").agg(F.min("position").alias("begin"))
    found = placed(rows).join(F.broadcast(begins), "shard")  # a row for each shard
    return beside_row(found.withColumn("slot", F.col("position") - F.col("begin")), "size", "shard", "slot")


def shards_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs, 24).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
