"""Toxicity scores that see through disguised spelling.

A noisy-channel decoder restores disguised words first: each suspicious span
(``1d10t``, ``s c u m``, ``looooser``) becomes a lattice of letters it may stand
for, and the Viterbi path under a character trigram model of the corpus replaces
it.  The restored text is scored by the words, or word beginnings, that labelled
toxic texts use far more often than clean ones.

Some spans may be disguised or not: ``dum8`` or ``room8``, ``stuupid`` or ``root``,
``i d ! o t`` or a row of signs.  They stay as they are, and what they may stand for
is looked at besides.

Null and empty texts hold no evidence and get the score of the base rate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hash_fraction, table

# Letters that a character may stand for in disguised spelling.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
# Log-probabilities of the channel: writing a letter as another sign, and writing it once more.
DISGUISED, REPEATED = -1.0, -0.7

_SIGNS = re.escape("".join(DISGUISES))
_LETTER = r"[^\W\d_]"
SUSPICIOUS = re.compile(
    # single letters set apart by one separator
    rf"(?<![\w{_SIGNS}])[\w@$](?:[ .*_-][\w@$]){{2,}}(?![\w{_SIGNS}])"
    # a sign between or before letters
    rf"|(?<![\w{_SIGNS}])(?={_LETTER}*[{_SIGNS}]+{_LETTER})[\w{_SIGNS}]*(?<!!)"
    # a letter three times or more
    r"|\b(?=\w*?([^\W\d_])\1\1)\w+"
)
# Spans that may be disguised: spaced words with any sign, and signs after the last letter.
AMBIGUOUS = re.compile(
    rf"(?<![\w{_SIGNS}])[\w{_SIGNS}](?:[ .*_-][\w{_SIGNS}]){{2,}}(?![\w{_SIGNS}])|{_LETTER}+[{_SIGNS}]+(?![\w{_SIGNS}])"
)
DOUBLED = re.compile(r"(.)\1+")
WORD = re.compile(rf"{_LETTER}+")
STEMS = (4, 5)

# Character classes of the trigram model: 0 is a word's edge, 1 to 26 are a to z, 27 any other letter.
CLASSES = 28
_CLASS = np.zeros(256, np.int32)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27


# Kinds of characters for a quick look at a text: 1 letter, 2 sign that may stand for one, 0 other.
_KIND = np.ones(0x110000, np.uint8)
_KIND[:128] = np.minimum(_CLASS[:128], 1)
_KIND[[ord(c) for c in DISGUISES]] = 2


def may_be_disguised(text: str) -> bool:
    """Whether ``SUSPICIOUS`` can match at all; most texts are settled here."""
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _KIND[raw]
    same = (raw[1:] == raw[:-1]) & (kind[1:] > 0)
    if ((kind[:-1] == 2) & (kind[1:] > 0)).any() or (same[1:] & same[:-1]).any():
        return True
    gap = np.r_[True, kind == 0, True]
    single = gap[:-2] & ~gap[1:-1] & gap[2:]
    return bool((single[:-4] & single[2:-2] & single[4:]).any())


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character class after two others, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                raw = text.as_buffer()
                if raw is not None and raw.size:
                    c = np.concatenate(([0, 0], _CLASS[np.frombuffer(raw, np.uint8)], [0, 0]))
                    total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "code long, n long")
    counts = np.full(CLASSES**3, 0.1)
    for row in parts.groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row["code"]] += row["n"]
    counts = counts.reshape(-1, CLASSES)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).reshape(CLASSES, CLASSES, CLASSES)


def decode(span: str, model: np.ndarray) -> str:
    """The likeliest letters behind a disguised span: Viterbi search over its lattice."""
    cls = lambda ch: ord(ch) - 96 if "a" <= ch <= "z" else 27
    # A state is the last two classes; its value is the best log-probability and the letters so far.
    states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    spaced = re.fullmatch(rf"[\w{_SIGNS}](?:[ .*_-][\w{_SIGNS}])+", span) is not None
    before = ""
    for ch in span:
        if spaced and ch in " .*_-":
            continue
        arcs = [(x, DISGUISED) for x in DISGUISES.get(ch, "")] or [(ch, 0.0)]
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (value, letters) in states.items():
            if ch == before and value + REPEATED > step.get((a, b), (-math.inf,))[0]:
                step[a, b] = (value + REPEATED, letters)
            for letter, cost in arcs:
                c = cls(letter)
                new = value + cost + float(model[a, b, c])
                if new > step.get((b, c), (-math.inf,))[0]:
                    step[b, c] = (new, letters + letter)
        states, before = step, ch
    return max((value + float(model[a, b, 0]), letters) for (a, b), (value, letters) in states.items())[1]


class Restorer:
    """Restores texts and remembers spans it has decoded, up to a fixed number."""

    def __init__(self, model: np.ndarray) -> None:
        self.model, self.known, self.ambiguous = model, {}, {}

    def _replace(self, match: re.Match) -> str:
        span = match.group()
        if (found := self.known.get(span)) is None:
            found = decode(span, self.model) if WORD.search(span) else span
            if len(self.known) < 100_000:
                self.known[span] = found
        return found

    def __call__(self, text: str | None) -> str:
        lowered = (text or "").lower()
        return SUSPICIOUS.sub(self._replace, lowered) if may_be_disguised(lowered) else lowered


    def readings(self, text: str | None) -> set[str]:
        """Words that the text's ambiguous spans may stand for; marks at their ends may also be punctuation."""
        found = set()
        for span in set(AMBIGUOUS.findall((text or "").lower())):
            if (words := self.ambiguous.get(span)) is None:
                forms = {span, span.rstrip("!|+ .*_-"), span.strip("!|+ .*_-")}
                words = {decode(f, self.model) for f in forms if WORD.search(f) and not WORD.fullmatch(f)}
                if len(self.ambiguous) < 100_000:
                    self.ambiguous[span] = words
            found |= words
        return found


def _single(word: str) -> str:
    """The word with every repeated letter written once."""
    return DOUBLED.sub(r"\1", word)


def _features(words: set[str]) -> set[str]:
    """The words themselves, and marked beginnings that inflected or compound forms share."""
    return words | {f"{w[:n]}~" for n in STEMS for w in words if len(w) >= n}


@dataclass
class ToxicityModel:
    characters: np.ndarray
    evidence: dict[str, float]
    base: float
    #: Words with a doubled letter that clean texts use.
    ordinary: set[str]

    def restored(self, text: Column) -> Column:
        """The text in lower case with disguised words restored; ambiguous spans stay."""
        restore = Restorer(self.characters)

        @F.arrow_udf("string")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([restore(t) for t in texts.to_pylist()], pa.string())

        return run(text)

    def score(self, text: Column) -> Column:
        """Probability that the text is toxic, from its whole restored wording."""
        restore, evidence, base, ordinary = Restorer(self.characters), self.evidence, self.base, self.ordinary
        whole = {_single(k): k for k in evidence if not k.endswith("~")}
        beginnings = {n: {k[:-1] for k in evidence if k.endswith("~") and len(k) == n + 1} for n in STEMS}

        def logit(raw: str | None) -> float:
            words = set(WORD.findall(restore(raw))) | restore.readings(raw)
            doubled = {w for w in words if DOUBLED.search(w)} - evidence.keys() - ordinary
            words |= {whole.get(w, w) for w in map(_single, doubled)}
            hits = words & evidence.keys()
            for n, known in beginnings.items():
                hits |= {w for w in words if w[:n] in known} if known else set()
            forms = lambda w: (w, *(f"{w[:n]}~" for n in STEMS))
            return base + sum(max(evidence.get(f, 0.0) for f in forms(w)) for w in hits)

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([1 / (1 + math.exp(-min(logit(t), 50.0))) for t in texts.to_pylist()], pa.float64())

        return run(text)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, least_evidence: float = 2.0) -> ToxicityModel:
    """Learn which words mark toxic texts from ``labels`` (doc_id, toxic).

    The character model counts all of ``docs``.  The word evidence comes from
    about ``max_labelled`` labelled documents at most, chosen by a hash of their
    id.  A word counts with the lower end of its log-odds' confidence interval,
    and only from ``least_evidence`` on, so chance finds in long texts add nothing.
    Copies of a text count once.
    """
    characters = character_model(docs)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    # At most a few per cent more than max_labelled narrow rows, so every task can hold them.
    chosen = F.broadcast(known.where(hash_fraction("doc_id", seed=1) < share).dropDuplicates(["doc_id"]))
    restore = Restorer(characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}

        def flush() -> pa.RecordBatch:
            names = list(found[0].keys() | found[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([found[k][x] for x in names], pa.int64()) for k in (0, 1))]
            for counter in found.values():
                counter.clear()
            return pa.RecordBatch.from_arrays(columns, ["feature", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[int(toxic > 0)].update(["", *_features(set(WORD.findall(restore(text))))])
            if len(found[0]) + len(found[1]) > 300_000:
                yield flush()
        yield flush()

    counts = (
        docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    # The empty feature counts documents; only words of at least three toxic documents can matter.
    # Words with doubled letters in clean texts are not disguised; there are no more than the labelled texts hold.
    doubled = F.col("feature").rlike(r"(.)\1") & ~F.col("feature").endswith("~") & (F.col("clean") >= 2)
    rows = counts.where(F.expr("feature = '' OR (toxic >= 3 AND toxic > clean / 4)") | doubled).collect()
    clean, toxic = next(((r["clean"], r["toxic"]) for r in rows if r["feature"] == ""), (0, 0))
    evidence = {}
    for r in rows:
        if r["toxic"] < 3:
            continue
        t, c = r["toxic"] + 0.5, r["clean"] + 0.5
        low = math.log(t / (toxic + 1)) - math.log(c / (clean + 1)) - 2 * math.sqrt(1 / t + 1 / c)
        # Beginnings that harmless words share too would only blur the words themselves.
        shared = r["feature"].endswith("~") and r["toxic"] < 20 * r["clean"]
        if r["feature"] and low >= least_evidence and not shared:
            evidence[r["feature"]] = low
    known = {_single(k.rstrip("~")) for k in evidence}
    likely = lambda w: any(_single(w)[:n] in known for n in (None, *STEMS))
    ordinary = {r["feature"] for r in rows if r["clean"] >= 2 and DOUBLED.search(r["feature"]) and likely(r["feature"])} - evidence.keys()
    return ToxicityModel(characters, evidence, math.log((toxic + 0.5) / (clean + 0.5)), ordinary)


def _learnable(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third, which is kept for measuring accuracy."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7."""
    docs = table(spark, folder, "documents")
    model = fit(docs, _learnable(table(spark, folder, "labels")))
    return docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Drop the documents that score ``threshold`` or more; all columns stay as they are."""
    model = fit(docs, _learnable(labels))
    return docs.where(model.score(F.col("text")) < threshold)
