"""The source audit against a plain Python version, over tables and small rows with nulls, copies and ties."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, lang string, source string, rank string"


def expected(rows, least=10):
    """(lang, source, part, item, value, rank) of each row, worked out term by term."""
    docs, inside, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = TERM.findall(lower)
        docs[lang or ""].update(set(found))
        inside[lang or "", source or ""].update(found)
        whole[lang or ""].update(found)
    result = []
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(c) for (x, s), c in inside.items() if x == lang}
        average = shares(whole[lang])
        for source, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(-f(p[t], average[t]), t.encode(), t) for t in kept if inside[lang, source][t] and p[t] > average[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result += [(lang, source, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)]
    return Counter(result)


def found(docs, **options):
    return Counter(map(tuple, divergence.source_divergence(docs, **options).collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_plain_version(spark, data_dir, folder):
    docs = spark.read.parquet(str(data_dir / folder / "documents.parquet"))
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    result = divergence.wording_audit(spark, str(data_dir / folder))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, result.collect())) == expected(rows)


def test_copies_nulls_and_ties(spark):
    rows = [("Red roof, red Ümlaut", "en", "a")] * 30 + [("red roof", "en", "b")] * 12 + [("blue roof É é", "en", None)] * 11
    rows += [(None, "en", "silent"), ("", None, "x"), ("?!", None, "y"), ("solo", "de", "only"), ("long " * 50_000, "en", "a")]
    docs = spark.createDataFrame([(None, *r, "z") for r in rows], DOCS).repartition(5)
    for least in (10, 1, 1000):
        assert found(docs, least_docs=least) == expected(rows, least)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
