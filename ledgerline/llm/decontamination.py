"""Benchmark decontamination: find benchmark passages inside whole documents.

A benchmark item is cut into windows of consecutive words.  This is a set join
between windows and documents with a prefix filter: the shingles of a window are
ordered by how rare they are in the corpus, and since a document must contain all
of them, it is enough to look up the rarest one.  Where it occurs, its place in
the window fixes where the window must start and end; windows that would leave the
document are skipped, and the words of the others are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table

#: Words hold digits, letters in lower case and all characters beyond ASCII.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
SHINGLE = 3
FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)

Window = tuple[bytes, ...]


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _shingles(words: list[bytes] | Window, size: int) -> Iterator[Window]:
    return zip(*(words[k:] for k in range(size)), strict=False)


def item_windows(text: bytes | None, window: int) -> set[Window]:
    words = words_of(text)
    return {tuple(words[k : k + window]) for k in range(max(1, len(words) - window + 1))} if words else set()


def _blocks(benchmark: DataFrame, window: int, most: int) -> Iterator[dict[Window, set[str]]]:
    """The items of each distinct window, in blocks of about ``most`` windows."""
    block: dict[Window, set[str]] = defaultdict(set)
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        for found in item_windows(bytes(text) if text else None, window):
            block[found].update([item] if item is not None else [])
        if len(block) >= most:
            yield dict(block)
            block.clear()
    if block:
        yield dict(block)


def _by_size(shingles: set[Window]) -> dict[int, set[Window]]:
    sizes = defaultdict(set)
    for s in shingles:
        sizes[len(s)].add(s)
    return dict(sizes)


def shingle_counts(docs: DataFrame, shingles: set[Window]) -> Counter[Window]:
    """How often each of the given shingles occurs in all documents."""
    sizes = _by_size(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[Window] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                for size, known in sizes.items():
                    seen.update(filter(known.__contains__, _shingles(words, size)))
        yield pa.RecordBatch.from_arrays([pa.array(map(b" ".join, seen), pa.binary()), pa.array(seen.values(), pa.int64())], ["s", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "s binary, n long")
    return Counter({tuple(bytes(s).split()): n for s, n in parts.groupBy("s").agg(F.sum("n")).collect()})


def _searcher(block: dict[Window, set[str]], counts: Counter[Window]) -> Column:
    """A function of (text, what earlier blocks found) that searches whole texts for a block's windows."""
    by_rarest: dict[Window, list[tuple[int, Window]]] = defaultdict(list)
    for window in block:
        parts = list(_shingles(window, min(SHINGLE, len(window))))
        place = min(range(len(parts)), key=lambda k: (counts[parts[k]], parts[k]))
        by_rarest[parts[place]].append((place, window))
    sizes = _by_size(set(by_rarest))

    def search(text: bytes | None, before: dict | None) -> dict:
        words = words_of(text)
        spans = {(s["start"], s["end"]) for s in before["spans"]} if before else set()
        items = set(before["items"]) if before else set()
        for size, known in sizes.items():
            for at, shingle in enumerate(_shingles(words, size)):
                if shingle in known:
                    for place, window in by_rarest[shingle]:
                        start = at - place
                        end = start + len(window)
                        if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                            spans.add((start, end))
                            items |= block[window]
        merged: list[dict] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(end, merged[-1]["end"])
            else:
                merged.append({"start": start, "end": end})
        return {"n_words": len(words), "spans": merged, "items": sorted(items)}

    @F.arrow_udf(FOUND)
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array([search(t, b) for t, b in zip(texts.to_pylist(), before.to_pylist(), strict=True)], _FOUND)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_windows: int = 200_000) -> DataFrame:
    """Search each document for windows of ``window`` benchmark words.

    Returns (row, found) for every input row: its columns, and a struct with its
    number of words, the word spans that windows cover (apart, in order) and the
    ids of the items found.  An item shorter than ``window`` is one window; items
    and documents without words match nothing; items without id mark spans only.

    Tasks hold ``block_windows`` windows at a time.  A larger benchmark takes more
    passes, with the rows stored in between.
    """
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    blocks = _blocks(benchmark, window, block_windows)
    block = next(blocks, {})
    while True:
        shingles = {s for w in block for s in _shingles(w, min(SHINGLE, len(w)))}
        search = _searcher(block, shingle_counts(docs, shingles) if shingles else Counter())
        rows = rows.select("row", search(F.col("row.text").cast("binary"), F.col("found")).alias("found"))
        if (block := next(blocks, None)) is None:
            return rows
        rows = stored(rows, "passages")


def _hit_words() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def _contaminated(least_share: float) -> Column:
    return (_hit_words() > 0) & (_hit_words() >= F.col("found.n_words") * F.lit(least_share).cast("decimal(9,6)"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark passages cover; from 5 % on it counts as contaminated."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        _hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        _contaminated(0.05).alias("contaminated"),
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Drop documents of which benchmark passages cover ``least_share`` of the words or more."""
    return find_passages(docs, benchmark).where(~_contaminated(least_share)).select("row.*")
