"""Source divergence: how the wording of each source differs from the others of its language.

Identical texts of a language are grouped first, with the number of copies in each source,
and each distinct text is cut into terms once.  Its counts are then weighted by its copies.
Sources are compared on the terms that both have; terms that one or both lack all have the
same share there, so they are counted together instead of one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table

#: Letters A to Z in lower case; other ASCII characters that aren't letters become spaces.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Shares count in parts of this number.
WHOLE = 1_000_000_000
#: Distinct terms that a task counts, and pairs of sources that it sums, before it hands them on.
HELD = 500_000


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and of characters outside ASCII, with A to Z in lower case."""
    return text.translate(TERM_BYTES).split()


def copies_by_source(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language once, with its copies: (lang, text, copies (source, n)).

    Texts that occur often are combined before the shuffle, and only their digests are counted.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    counted = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = counted.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def weighted_counts(texts: DataFrame) -> DataFrame:
    """Documents that hold each term and its occurrences: (lang, source, term, docs, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (docs, n) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n.keys(), pa.binary()).cast(pa.string()),
                        pa.array([docs[t] for t in n], pa.int64()), pa.array(n.values(), pa.int64()),
                    ],
                    ["lang", "source", "term", "docs", "n"],
                )
            held.clear()

        for batch in batches:
            for lang, text, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = terms_of(text)
                for copy in copies:
                    docs, n = held.setdefault((lang, copy["source"]), (Counter(), Counter()))
                    if copy["n"] == 1:
                        n.update(found)
                        docs.update(set(found))
                    else:
                        own = Counter(found)
                        n.update({t: k * copy["n"] for t, k in own.items()})
                        docs.update(dict.fromkeys(own, copy["n"]))
            if sum(len(n) for _, n in held.values()) > HELD:
                yield from flush()
        yield from flush()

    rows = texts.select("lang", F.col("text").cast("binary"), "copies")
    parts = rows.mapInArrow(count, "lang string, source string, term string, docs long, n long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of ``WHOLE``, exactly and rounded down, plus 1."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (wide(n) + 2), wide(total) + 2 * wide(terms)) + 1


def apart(p: Column, q: Column) -> Column:
    """How far two shares are apart: (p - q)² / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shared_terms(shares: DataFrame) -> DataFrame:
    """Compare sources on the terms that both have, against what counts for terms that one or both lack.

    ``shares`` has lang, term, the source's ``number``, its share ``p`` and its share ``none`` of
    terms that it lacks.  Returns (a, b, value) with a < b, summed within each task, not a row per term.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[int, int]] = Counter()
        rest, last, terms = np.empty((0, 4), np.int64), None, 0

        def flush() -> pa.RecordBatch:
            keys = np.array(list(sums), np.int64).reshape(-1, 2)
            values = pa.array(list(sums.values()), pa.int64())
            sums.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), values], ["a", "b", "value"])

        def add(rows: np.ndarray) -> None:
            """Sum all pairs of rows that have the same term; rows of a term are side by side, by source."""
            for step in range(1, len(rows)):
                one, other = rows[:-step], rows[step:]
                same = one[:, 0] == other[:, 0]
                if not same.any():
                    return
                (_, a, p, none_a), (_, b, q, none_b) = one[same].T, other[same].T
                value = _apart(p, q) - _apart(p, none_b) - _apart(none_a, q) + _apart(none_a, none_b)
                order = np.lexsort((b, a))
                a, b, value = a[order], b[order], value[order]
                firsts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
                for x, y, v in zip(a[firsts].tolist(), b[firsts].tolist(), np.add.reduceat(value, firsts).tolist(), strict=True):
                    sums[x, y] += v

        for batch in batches:
            if not len(batch):
                continue
            names = [batch[c] for c in ("lang", "term")]
            changes = [pc.not_equal(x[1:], x[:-1]).to_numpy(zero_copy_only=False) for x in names]
            number = terms + np.cumsum(np.r_[[x[0].as_py() for x in names] != last, changes[0] | changes[1]])
            last, terms = [x[-1].as_py() for x in names], int(number[-1])
            rows = np.concatenate((rest, np.stack([number, *(batch[c].to_numpy(zero_copy_only=False) for c in ("number", "p", "none"))], 1)))
            # The last term may go on in the next batch.
            whole = int(np.argmax(rows[:, 0] == rows[-1, 0]))
            add(rows[:whole])
            rest = rows[whole:]
            if len(sums) > HELD:
                yield flush()
        add(rest)
        yield flush()

    rows = shares.select("lang", "term", "number", "p", "none").repartition("lang", "term").sortWithinPartitions("lang", "term", "number")
    return rows.mapInArrow(compare, "a long, b long, value long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` ranks all other sources of the language by how far their wording is from the
    source's.  Part ``term`` ranks the ``top_terms`` terms that the source uses more than its
    language does.  Terms count that are in at least ``least_docs`` documents of the language.

    Nulls in text, lang and source count as empty text.  Each row of ``docs`` counts, repeated
    ones too; ties go to the smaller item.  A source without terms is compared as well, and a
    language without kept terms gives pairs of value 0.  An empty table gives an empty result.
    The result has a row for each pair of sources, so their number is taken to be moderate.
    """
    texts = stored(copies_by_source(docs), "distinct-texts")
    of_term = Window.partitionBy("lang", "term")
    counts = weighted_counts(texts).withColumns({"in_docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term)})
    kept = stored(
        counts.where(F.col("in_docs") >= least_docs).select("lang", "source", "term", "n", "in_lang"), "kept-terms"
    )
    vocabulary = kept.groupBy("lang", "term").agg(F.max("in_lang").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total")
    )
    groups = texts.select("lang", F.explode("copies.source").alias("source")).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    # One row per source; numbers are given once, since they are written.
    sources = stored(
        groups.join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.monotonically_increasing_id().alias("number"), zero("terms"), zero("lang_total"), zero("total"))
        .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)),
        "sources",
    )
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", "none",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    one, other = sources.alias("a"), sources.alias("b")
    pairs = one.join(other, F.expr("a.lang = b.lang AND a.number <> b.number"))
    both = lambda value: [F.col("a.number").alias("a"), F.col("b.number").alias("b"), value.alias("value")]
    lacked = apart(F.col("a.none"), F.col("b.none"))
    # A source's terms with equal counts have equal shares, so they meet the sources that lack them together.
    alike = shares.groupBy("number", "p").agg(F.count("*").alias("times"))
    single = pairs.join(alike.alias("s"), F.expr("a.number = s.number")).select(
        *both(F.col("times") * (apart(F.col("s.p"), F.col("b.none")) - lacked))
    )
    shared = shared_terms(shares)
    turned = lambda df: df.select(F.col("b").alias("a"), F.col("a").alias("b"), "value")
    sums = (
        pairs.select(*both(F.col("a.terms") * lacked))
        .unionByName(single).unionByName(turned(single)).unionByName(shared).unionByName(turned(shared))
        .groupBy("a", "b").agg(F.sum("value").alias("value"))
    )
    named = lambda n, *names: sources.select(F.col("number").alias(n), *names)
    ranked = sums.join(named("a", "lang", "source"), "a").join(named("b", F.col("source").alias("item")), "b")
    found = ranked.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return found.unionByName(terms)


def wording_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents with each other and with their languages."""
    return source_divergence(table(spark, folder, "documents"))
