"""Language identification: known words first, character n-grams for the rest.

A word seen in training counts with its log frequency in each language.  For any other
word, each place of it counts with the longest known character n-gram that starts there,
falling back to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
BUCKETS = 1 << 16
UNKNOWN = "und"
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 400_000
#: Texts that are scored at once.
TEXTS_AT_ONCE = 500


def grams(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The word of each place, and for each length from 1: n-gram buckets and where the word is long enough.

    A word has a space on either side, so n-grams tell beginnings and ends apart.
    """
    line = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words])
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(line))
    found, code = [], np.zeros(len(line), np.uint64)
    for n in range(1, LONGEST + 1):
        after = np.zeros_like(line)
        after[: len(line) - n + 1] = line[n - 1 :]
        code = code * np.uint64(0x100000001B3) + after + np.uint64(n)
        mixed = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        found.append((mixed.astype(np.int64) % BUCKETS, left >= n))
    return word, found


@dataclass
class LanguageModel:
    languages: list[str]
    known: dict[str, int]
    #: Log frequency of each known word (the last row, for unknown words, is zero) and n-gram by language.
    words: np.ndarray
    grams: np.ndarray
    seen: np.ndarray

    def backoff(self, words: list[str]) -> np.ndarray:
        """Scores of unknown words by language: the mean over their places."""
        word, found = grams(words)
        value = np.zeros((len(word), len(self.languages)), np.float32)
        open_ = np.ones(len(word), bool)
        for n in range(LONGEST, 0, -1):
            bucket, fits = found[n - 1]
            hit = np.flatnonzero(open_ & fits & self.seen[n - 1][bucket])
            value[hit] = self.grams[n - 1][bucket[hit]]
            open_[hit] = False
        begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        return np.add.reduceat(value, begins) / np.diff(np.r_[begins, len(word)])[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; ``und`` and 0 where there is no letter."""
        found = [WORD.findall(t.lower()) if t else [] for t in texts]
        letters = np.array([any(c.isalpha() for w in ws for c in w) for ws in found], bool)
        if not self.languages or not letters.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        every = [w for ws in found for w in ws]
        text = np.repeat(np.arange(len(texts)), [len(ws) for ws in found])
        ids = np.fromiter(map(self.known.get, every, repeat(len(self.known))), np.int64, len(every))
        new: dict[str, int] = {}
        places = np.flatnonzero(ids == len(self.known))
        which = np.array([new.setdefault(every[k], len(new)) for k in places.tolist()], np.int64)
        rest = self.backoff(list(new)) if new else np.zeros((0, len(self.languages)))
        total = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(text, self.words[ids, k], len(texts))
            total[:, k] += np.bincount(text[places], rest[which, k], len(texts))
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)], np.where(letters, chance, 0)


def _log_share(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts))).astype(np.float32)


def fit(docs: DataFrame, max_words: int = 50_000) -> LanguageModel:
    """Learn from all texts with a ``lang``; each language keeps its ``max_words`` most frequent words.

    Other words still count through their n-grams.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[str]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(words)), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                    ["lang", "word", "n"],
                )
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
                if len(found[lang]) > HELD_WORDS:
                    yield from flush()
        yield from flush()

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    counts = stored(parts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    number = {lang: k for k, lang in enumerate(languages)}

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((LONGEST, BUCKETS, len(languages)), np.int64)
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            n = batch.column(2).to_numpy()
            if len(n):
                word, found = grams(batch.column(1).to_pylist())
                for k, (bucket, fits) in enumerate(found):
                    cell = (bucket * len(languages) + lang[word])[fits]
                    total[k] += np.bincount(cell, n[word][fits], BUCKETS * len(languages)).astype(np.int64).reshape(BUCKETS, -1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    totals = np.zeros(LONGEST * BUCKETS * len(languages))
    if languages:
        found = counts.mapInArrow(count_grams, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        totals[found["cell"].to_numpy()] = found["n"].to_numpy()
    by_gram = totals.reshape(LONGEST, BUCKETS, len(languages))

    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    frequent = counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= max_words).select("word").distinct()
    known: dict[str, int] = {}
    rows = counts.join(frequent, "word").toArrow()
    ids = np.array([known.setdefault(w, len(known)) for w in rows["word"].to_pylist()], np.int64)
    by_word = np.zeros((len(known), len(languages)))
    np.add.at(by_word, (ids, np.array([number[x] for x in rows["lang"].to_pylist()], np.int64)), rows["n"].to_numpy())
    return LanguageModel(
        languages, known, np.vstack((_log_share(by_word), np.zeros((1, len(languages)), np.float32))),
        np.stack([_log_share(g) for g in by_gram]), by_gram.sum(axis=2) > 0,
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a held-out quarter is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    # Its size is bounded by max_words.  Plain arrays can be read where this package isn't installed.
    fitted = spark.sparkContext.broadcast(vars(fit(docs.where(~held_out))))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, chances = [], []
        model = LanguageModel(**fitted.value)
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            found = model.predict(texts[k : k + TEXTS_AT_ONCE].to_pylist())
            names.extend(found[0])
            chances.extend(found[1])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["lang_pred", "score"])

    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found")).select("doc_id", "held_out", "found.*")
