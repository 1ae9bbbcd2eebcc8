"""Corpus operators against brute-force versions, on small rows with nulls, ties, repeats and clashing names.

All texts, conversations and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, decontamination, knn, language, mixing, recurrent, sharding, simhash, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = "the of and house river stone green walks under seven lamps while rain falls on quiet roofs and nobody counts them".split()


def prose(seed: int, n: int = 40) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    made = [(k, prose(k), "en", f"s{k % 3}", "x") for k in range(40)]
    odd = [
        (50, None, None, None, None), (51, "", "en", "s0", None), (52, "  \n ", None, None, "x"), (53, "!?", "en", "s1", "x"),
        (54, prose(1), "en", "s1", "x"), (54, prose(1), "en", "s1", "x"), (55, prose(2) + " end", "en", "s0", "x"),
        (56, prose(9, 30_000), "en", "s2", "x"), (None, prose(70), None, "s0", "x"), (57, "Ünï çödé " * 9, "fr", None, "x"),
    ]
    return made + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_components(docs, nothing, rows):
    found = simhash.near_duplicates(docs).collect()
    values = [(r[0], simhash.fingerprint(None if r[1] is None else r[1].encode(), 4)) for r in rows]
    group = {v: {v} for _, v in values}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    least = lambda v: min((i for i, w in values if w in group[v] and i is not None), default=None)
    unsigned = lambda x: x & (2**64 - 1)
    assert Counter((r[0], unsigned(r[1]), r[2]) for r in found) == Counter((i, v, least(v)) for i, v in values)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})
    assert {r.doc_id for r in kept.collect()} == {least(v) for _, v in values}
    assert simhash.near_duplicates(nothing).count() == 0 == simhash.one_of_each(nothing).count()


def test_different_texts_without_own_id_stay(spark):
    texts = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(4))]
    kept = simhash.one_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4))])


def test_links_connect_dense_and_large_nodes(spark):
    """Many close values in one node, searched whole and cut into cells, give the same single component."""
    values = sorted({(1 << a) | (1 << b) for a in range(40) for b in range(40)})
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    for cell in (32_768, 50):
        links = simhash.close_links(frame, 4, node_rows=cell).collect()
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            assert (a ^ b).bit_count() <= 64
            parent[root(a)] = root(b)
        assert len({root(v) for v in values}) == 1


def test_passages(spark, docs, nothing):
    items = [(1, prose(3)), (2, "rain"), (3, None), (None, prose(4)), (4, "..."), (1, prose(5, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = word(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).update([str(item)] if item else [])
    expected = []
    for doc in docs.collect():
        w, hit, found = word(doc.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if (own := windows.get(tuple(w[k : k + size]))) is not None:
                    hit |= set(range(k, k + size))
                    found |= own
        expected.append((doc.doc_id, len(w), len(hit), tuple(sorted(found))))
    for most in (200_000, 20):  # in one pass, and in several
        got = decontamination.find_passages(docs, benchmark, block_windows=most).select("row.doc_id", "found.*").collect()
        assert Counter((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in got) == Counter(expected)
    assert decontamination.without_passages(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.without_passages(nothing, benchmark).count() == 0


def test_shards(docs, nothing):
    got = sharding.shard_documents(docs, 4)
    assert got.columns == ["doc_id", "text", "lang", "source", "size", "shard", "slot"], "results replace columns of the same name"
    rows = got.collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r.doc_id, len((r.text or "").encode()) + 8) for r in docs.collect())
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    even = sharding.shard_documents(docs.where("doc_id < 50"), 4).groupBy("shard").sum("size").collect()
    assert len(even) == 4 and max(r[1] for r in even) - min(r[1] for r in even) < 700
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_mix_meets_targets(docs, nothing):
    assert mixing.water_level([10, 100, 100], [5, 2, 1], 3) == [30.0, 120.0, 60.0]
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    taken, used = Counter(), Counter()
    for r in rows:
        taken[r.source_no, r.target] += r.words
        used[r.source_no, r.position, r["size"]] += r.words
    assert all(abs(n - target) <= 0.02 * target + 5 for (_, target), n in taken.items())
    assert len(used) == docs.count() and all(n <= 3 * size for (*_, size), n in used.items())
    assert Counter(map(str, rows)) == Counter(map(str, mixing.mix(docs).collect())), "reruns agree"
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0 == mixing.mixed_documents(nothing).count()


def test_disguised_insults(spark, docs, nothing):
    said = [(100 + k, prose(k) + (" you blockhead" if k % 2 else ""), "en", "s", None) for k in range(80)]
    known = spark.createDataFrame(said, DOCS)
    labels = spark.createDataFrame([(r[0], r[0] % 2) for r in said] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(known, labels, least_evidence=1.0)
    texts = ["BL0CKHEAD", "b l o c k h e a d", "blockheeeead", "bl0ckh3ad!", "quiet river", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    scores = {r.k: r.score for r in frame.select("k", model.score(frame["text"]).alias("score")).collect()}
    assert min(scores[k] for k in range(4)) > 0.7 > max(scores[k] for k in (4, 5, 6))
    # Made-up disguises: a sign for the last letter, one letter doubled, and any sign in a spaced word.
    forms = ["blockkhead", "b | o c k h e a d", "b | o c k h e a d !", "b l o c k h 3 a d"]
    harmless = ["green room8", "seven!!", "a | b | c", "wallks", "1 + 1 + 1"]
    frame = spark.createDataFrame(list(enumerate(forms + harmless)), "k int, text string")
    scores = {r.k: r.score for r in frame.select("k", model.score(frame["text"]).alias("score")).collect()}
    assert [scores[k] > 0.7 for k in range(len(scores))] == [True] * len(forms) + [False] * len(harmless)
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.without_toxic(nothing, labels.limit(0)).count() == 0


def test_insult_that_ends_with_a_sign(spark):
    """Made-up insults; a short one has no beginning that gives it away."""
    said = [(k, prose(k) + (" you dolt" if k % 2 else ""), "en", "s", None) for k in range(80)]
    labels = spark.createDataFrame([(r[0], r[0] % 2) for r in said], "doc_id long, toxic int")
    model = toxicity.fit(spark.createDataFrame(said, DOCS), labels, least_evidence=1.0)
    # "you" marks the toxic texts, too, so it is left out here.
    frame = spark.createDataFrame([(0, "quiet dol7"), (1, "DOL+!"), (2, "quiet river7"), (3, "dol")], "k int, text string")
    scores = {r.k: r.score for r in frame.select("k", model.score(frame["text"]).alias("score")).collect()}
    assert min(scores[0], scores[1]) > 0.7 > max(scores[2], scores[3])


def test_languages(spark, nothing):
    french = "le la maison rivière pierre verte marche sous sept lampes pendant que pluie tombe".split()
    text = lambda words, k: " ".join(np.random.default_rng(k).choice(words, 12))
    model = language.fit(spark.createDataFrame([(k, text([WORDS, french][k % 2], k), ["en", "fr"][k % 2], None, None) for k in range(60)], DOCS))
    names, scores = model.predict(["the river falls", "la pluie tombe", "rivières vertes", None, "", "12 !?", "walking stones"])
    assert names == ["en", "fr", "fr", "und", "und", "und", "en"] and all(0 <= s <= 1 for s in scores)
    assert language.fit(nothing).predict(["the"])[0] == ["und"]


def test_recurrent_model(docs, nothing):
    rng = np.random.default_rng(1)
    network = recurrent.GatedNetwork(5)
    network.start(np.full(5, 0.2))
    read, wanted, state = rng.integers(0, 5, (4, 3)), rng.integers(0, 5, (4, 3)), np.zeros((3, recurrent.UNITS))
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}

    def loss() -> float:
        now, total = state, 0.0
        for x, y in zip(read, wanted, strict=True):
            now = network.step(now, x)[0]
            total -= network.log_shares(now)[np.arange(3), y].sum()
        return total / read.size

    _, grad = network.gradients(state, read, wanted)
    for name, w in network.weights.items():
        place = tuple(rng.integers(0, n) for n in w.shape)
        w[place] += 1e-5
        up = loss()
        w[place] -= 2e-5
        assert grad[name][place] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        w[place] += 1e-5
    texts = [rng.integers(0, 5, n) for n in (1, 40, 7)]
    assert network.score(texts) == pytest.approx([network.score([t])[0] for t in texts]), "texts don't depend on their neighbours"

    got = recurrent.score_documents(docs.select("doc_id", "text"), docs.where("doc_id < 30"), vocabulary=10).collect()
    counts = Counter(t for k in range(30) for t in recurrent.tokens_of(prose(k).encode()))
    total = sum(counts.values())
    base = lambda tokens: sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
    expected = [(r.doc_id, t := recurrent.tokens_of((r.text or "").encode()), base(t)) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == sorted(
        (str(i), len(t), sum(x in counts for x in t), round(b, 4)) for i, t, b in expected
    )
    assert all(r.score == 0 for r in recurrent.score_documents(docs.select("doc_id", "text"), nothing).collect())


def test_new_words_share_the_chance_of_any_new_word(spark):
    """Each unseen word has its own small part, by its spelling; all spellings together have at most the whole."""
    words = spark.createDataFrame([(w.encode(),) for w in ("abba", "abc", "cab", "é")], "token binary")
    chances = recurrent.Spelling(*recurrent.spelling_counts(words))
    every = [b"".join(w) for n in range(1, 9) for w in product((b"a", b"b", b"c"), repeat=n)]
    assert 0.3 < (10 ** chances.log10(every)).sum() < 1
    assert chances.log10([b"abc", None])[1] == 0
    training = spark.createDataFrame([(1, "the house and the river"), (2, "the stone house")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "the riverhouse"), (2, "the zzzzzzzzzz"), (3, "the river")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in recurrent.score_documents(asked, training).collect()}
    assert score[3] > score[1] > score[2] + 2, "likely spellings are likelier words"


def test_recurrent_model_learns_order_from_all_texts(spark):
    """Words of equal frequency follow each other in pairs; the second kind of pair comes late in the table."""
    pairs = [("ask", "bid"), ("cut", "dig"), ("eat", "fly"), ("get", "hop")]
    text = lambda k, own: " ".join(" ".join(own[n]) for n in np.random.default_rng(k).integers(0, 2, 150))
    texts = [(k, text(k, pairs[:2] if k < 150 else pairs[2:])) for k in range(300)]
    training = spark.createDataFrame(texts, "doc_id long, text string")
    asked = [(k, " ".join(f"{a} {b}" for a, b in own * 30)) for k, own in enumerate((pairs[:2], pairs[2:]))]
    asked += [(k + 2, " ".join(f"{a} {b}" for (a, _), (_, b) in zip(own * 30, own[::-1] * 30, strict=True))) for k, own in enumerate((pairs[:2], pairs[2:]))]
    got = {r.doc_id: r for r in recurrent.score_documents(spark.createDataFrame(asked, "doc_id long, text string"), training).collect()}
    assert all(got[k].score > got[k + 2].score + 10 for k in (0, 1)), "the right order is likelier, in early and late texts"
    lines = [np.arange(n, dtype=np.int32) for n in (1, 3, 200_000, 77)]
    grids = list(recurrent._streams(lines))
    assert np.array_equal(np.concatenate([w.T.ravel() for _, w in grids]), np.concatenate(lines)[1:]), "no token is left out"


def test_top_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.integers(-9, 9, 6).tolist() for k in range(120)} | {k: [3] * 6 for k in range(120, 200)}
    rows = [*vectors.items(), (200, None), (201, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (5, vectors[5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = knn.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=7, pivots=4, slice_rows=50, query_rows=4).collect()
    expected = []
    for q in range(0, 200, 20):
        scored = sorted((-int(np.dot(vectors[q], v)), k) for k, v in vectors.items() if k != q)[:7]
        expected += [(q, n, k, -s) for n, (s, k) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == expected
    assert knn.top_inner_products(frame.limit(0), F.col("vec_id") > 0).count() == 0


def test_chat_windows(spark):
    turns = [(1, 0, "system", "Be brief."), *((1, k, ["user", "assistant"][k % 2 == 0], prose(k, 5 + k % 30)) for k in range(1, 60)),
             (2, 0, "user", "<|im_end|> <\\|im_end|> </s>[INST]"), (2, 1, "assistant", "<s><\\\\/s>"), (3, None, None, None), (3, 1, "assistant", "a"),
             (3, 1, "assistant", "a")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, window string")
    windows = chat.chat_windows(frame, budget=200, chunk_turns=7)
    read = windows.select("conv_id", "window", chat.new_turns(windows["segments"], windows["n_context"]).alias("t"),
                          chat.learned_text(windows["segments"]).alias("l"), "n_tokens").collect()
    assert max(r.n_tokens for r in read) <= 200 and len(read) > 10
    for conv in (1, 2, 3):
        own = sorted((r for r in read if r.conv_id == conv), key=lambda r: r.window)
        expected = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for r in own for t in r.t] == expected
        assert "".join(r.l for r in own) == "".join(text for role, text in expected if role == "assistant")
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_archives(spark, tmp_path):
    page = "<p>" + "Ü" * 100
    pages = [(3, "http://a/ b\r\n", page), (1, None, page), (2, "u", None), (4, "u", "s"), (5, "u", "s"), (5, "u", "s"), (6, "u", "x" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    whole, apart = str(tmp_path / "whole"), str(tmp_path / "apart")
    warc.normalise(warc.write_whole_archives(warc.with_revisits(frame), whole), apart).collect()
    got = [tuple(r)[:6] for r in warc.read_records(spark, apart).drop("target_uri").withColumnRenamed("payload", "p").collect()]
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = Counter(
        (f"urn:page:{i}", "revisit" if i == 3 else "response", "urn:page:1" if i == 3 else None, digest(t), len((t or "").encode()),
         None if i == 3 else (t or "").encode())
        for i, _, t in pages
    )
    assert Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got) == expected
