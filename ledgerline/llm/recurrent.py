"""Score whole documents with a gated recurrent language model.

The output is factored by classes: the state predicts the class of the next token, and
then the token among those of its class.  So a step costs a few hundred values rather
than a whole vocabulary, while every token, even one never seen, has a probability, and
all of them add up to 1.

Classes group tokens of similar frequency: small ones for frequent tokens, large ones for
rare tokens, which keeps the mean cost of a step low.  The weights are trained in numpy by
backpropagation through windows of ``WINDOW`` steps.  Every training text is learned from
once: tasks train on their shares side by side, and their weights are averaged after each
round.  Scoring carries the state through each document from start to end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import hash_fraction, stored, table

#: The end of a text; no token can hold a line break.
END = b"\n"
UNITS, CLASSES, WINDOW = 16, 200, 16
#: Lines of text that a task learns from in parallel, and the steps it takes before it cuts new lines.
STREAMS, STEPS = 512, 256
#: States that are held while scoring before their outputs are computed.
STATES = 16_384
#: The share of the training texts in each round; short rounds come first, while the tasks' weights still differ much.
ROUNDS = (0.125, 0.125, 0.25, 0.5)
#: Distinct tokens that a task counts before it hands them on.
HELD_TOKENS = 500_000
#: Weights that are averaged in one piece.
PART = 65_536
#: Texts of an Arrow batch that are Python objects at a time.
TEXTS = 256


def each_text(texts: pa.Array) -> Iterator[bytes | None]:
    """All texts in order, without a second copy of the whole batch."""
    for at in range(0, len(texts), TEXTS):
        yield from texts.slice(at, TEXTS).to_pylist()


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def token_counts(docs: DataFrame) -> DataFrame:
    """Count every token of all texts: (token, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["token", "n"])

        for batch in batches:
            for text in each_text(batch.column(0)):
                found.update(tokens_of(text))
                if len(found) > HELD_TOKENS:
                    yield flush()
        yield flush()

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "token binary, n long")
    return parts.groupBy("token").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _with_ones(states: np.ndarray) -> np.ndarray:
    return np.hstack((states, np.ones((len(states), 1), states.dtype)))


def _picked(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The log-probability of one wanted column in each row; overwrites ``logits``."""
    own = logits[np.arange(len(logits)), wanted]
    return own - np.log(np.exp(logits, out=logits).sum(axis=1))


def _limit(weights: np.ndarray) -> None:
    """Keep output weights so small that exponentials of their sums over a state stay finite and above 0."""
    np.clip(weights, -3, 3, out=weights)


def _rates(squares: np.ndarray, places: slice | np.ndarray, grad: np.ndarray, rate: float) -> np.ndarray:
    """A learning rate for each token, which falls with the gradients it has had."""
    squares[places] += np.einsum("ij,ij->i", grad, grad)
    return (rate / np.sqrt(squares[places]))[:, None]


class TokenWeights:
    """What the network knows of single tokens, which are numbered class by class.

    ``reading`` goes into the state when the token is read; ``vectors`` predict it within
    its class.  Their last column is a bias, at first the logarithm of its share of the class.
    """

    def __init__(self, mass: np.ndarray, of: np.ndarray) -> None:
        self.of = of.astype(np.int16)
        self.begins = np.searchsorted(of, np.arange(of[-1] + 2))
        self.reading, self.vectors = (np.zeros((len(mass), UNITS + k), np.float32) for k in range(2))
        self.vectors[:, UNITS] = np.log(mass / np.bincount(of, mass)[of])

    def _by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[slice, slice]]]:
        """An order of ``tokens`` by class, and pieces of it with the tokens of their class."""
        of = self.of[tokens]
        order = np.argsort(of, kind="stable")
        ends = np.cumsum(np.bincount(of, minlength=len(self.begins) - 1))

        def pieces() -> Iterator[tuple[slice, slice]]:
            for c in np.flatnonzero((np.diff(ends, prepend=0) > 0) & (np.diff(self.begins) > 1)).tolist():
                own = slice(int(self.begins[c]), int(self.begins[c + 1]))
                first, last, most = int(ends[c - 1]) if c else 0, int(ends[c]), max(1, 262_144 // (own.stop - own.start))
                yield from ((slice(k, min(k + most, last)), own) for k in range(first, last, most))

        return order, pieces()

    def log_shares(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Log-probability of each token within its class."""
        order, pieces = self._by_class(tokens)
        states, tokens, found = _with_ones(states[order]), tokens[order], np.zeros(len(tokens))
        for rows, own in pieces:
            found[rows] = _picked(states[rows] @ self.vectors[own].T, tokens[rows] - own.start)
        result = np.empty_like(found)
        result[order] = found
        return result

    def learn(self, states: np.ndarray, tokens: np.ndarray, squares: dict[str, np.ndarray], rate: float) -> np.ndarray:
        """Adapt the weights within classes; returns the gradient of the summed loss for the states."""
        order, pieces = self._by_class(tokens)
        states, tokens = _with_ones(states[order]), tokens[order]
        back = np.zeros_like(states)
        for rows, own in pieces:
            vectors, given = self.vectors[own], states[rows]
            error = given @ vectors.T
            sums = np.exp(error, out=error).sum(axis=1)
            error[np.arange(len(error)), tokens[rows] - own.start] -= sums
            sums = sums[:, None]
            back[rows] = error @ vectors / sums
            grad = error.T @ (given / sums)
            grad *= _rates(squares["vectors"], own, grad, rate)
            vectors -= grad
            _limit(vectors[:, :UNITS])
        result = np.empty((len(back), UNITS), back.dtype)
        result[order] = back[:, :UNITS]
        return result


#: The arrays of ``TokenWeights`` that are learned.
TABLES = ("reading", "vectors")


def _streams(texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut the joined texts into (steps, streams) tokens to read, and those that follow them; none is left out."""

    def cut(line: np.ndarray, streams: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        size = (len(line) - 1) // streams * streams
        return line[size:], tuple(line[k : k + size].reshape(streams, -1).T for k in (0, 1))

    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > STREAMS * STEPS:
            rest, grid = cut(np.concatenate(held), STREAMS)
            yield grid
            held, size = [rest], len(rest)
    line = np.concatenate(held) if held else np.empty(0, np.int32)
    while len(line) > 1:
        line, grid = cut(line, min(STREAMS, max(1, len(line) // (4 * WINDOW))))
        yield grid


@dataclass
class GatedNetwork:
    """A GRU that predicts the class of the next token; with ``tokens``, it reads and predicts single tokens, too."""

    classes: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    tokens: TokenWeights | None = None

    def start(self, shares: np.ndarray) -> None:
        """Small random weights; the output starts at the classes' overall shares."""
        rng = np.random.default_rng(7)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "input": small(self.classes, 3 * UNITS), "gates": small(UNITS, 2 * UNITS), "candidate": small(UNITS, UNITS),
            "output": small(UNITS, self.classes), "bias": np.log(shares + 1e-7).astype(np.float32),
        }

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the way back needs: update gate, reset gate and candidate."""
        w = self.weights
        given = w["input"][read if self.tokens is None else self.tokens.of[read]]
        gates = _sigmoid(given[:, : 2 * UNITS] + state @ w["gates"])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        inner = given[:, 2 * UNITS :] + (reset * state) @ w["candidate"]
        candidate = np.tanh(inner if self.tokens is None else inner + self.tokens.reading[read])
        return state + update * (candidate - state), update, reset, candidate

    def log_shares(self, states: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
        """Log-probabilities of all classes, or of one wanted class for each state."""
        logits = states @ self.weights["output"] + self.weights["bias"]
        if wanted is None:
            return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return _picked(logits, wanted)

    def gradients(
        self, state: np.ndarray, read: np.ndarray, wanted: np.ndarray, squares: dict[str, np.ndarray] | None = None, rate: float = 0.0
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """One window of truncated backpropagation; ``read`` and ``wanted`` are (steps, streams).

        The weights of single tokens are adapted on the way, by ``rate`` and their ``squares`` so far.
        """
        w, kept, tokens = self.weights, [], self.tokens
        for x in read:
            new, *inner = self.step(state, x)
            kept.append((state, *inner))
            state = new
        states = np.concatenate([*(k[0] for k in kept[1:]), state])
        classes = wanted.ravel() if tokens is None else tokens.of[wanted.ravel()]
        error = np.exp(states @ w["output"] + w["bias"])
        sums = error.sum(axis=1)
        error[np.arange(len(classes)), classes] -= sums
        sums = sums[:, None] * read.size
        both = _with_ones(states) / sums
        both = both.T @ error
        grad = {"output": both[:UNITS], "bias": both[UNITS]}
        pull = error @ w["output"].T / sums
        if tokens is not None:
            pull += tokens.learn(states, wanted.ravel(), squares, rate) / read.size
        pull = pull.reshape(*read.shape, UNITS)
        back, given = np.zeros_like(state), np.empty((*read.shape, 3 * UNITS), state.dtype)
        for t in range(len(read) - 1, -1, -1):
            old, update, reset, candidate = kept[t]
            back = back + pull[t]
            d_candidate = back * update * (1 - candidate**2)
            d_reset_state = d_candidate @ w["candidate"].T
            given[t, :, :UNITS] = back * (candidate - old) * update * (1 - update)
            given[t, :, UNITS : 2 * UNITS] = d_reset_state * old * reset * (1 - reset)
            given[t, :, 2 * UNITS :] = d_candidate
            back = back * (1 - update) + d_reset_state * reset + given[t, :, : 2 * UNITS] @ w["gates"].T
        given, before = given.reshape(-1, 3 * UNITS), np.concatenate([k[0] for k in kept])
        grad["gates"] = before.T @ given[:, : 2 * UNITS]
        grad["candidate"] = (np.concatenate([k[2] for k in kept]) * before).T @ given[:, 2 * UNITS :]
        order = np.argsort(read, axis=None, kind="stable")
        x, given = read.ravel()[order], given[order]
        if tokens is not None:
            firsts = np.flatnonzero(np.diff(x, prepend=-1))
            found, own = x[firsts], np.add.reduceat(given[:, 2 * UNITS :], firsts) * read.size
            tokens.reading[found] -= own * _rates(squares["reading"], found, own, rate)
            x = tokens.of[x]
        firsts = np.flatnonzero(np.diff(x, prepend=-1))
        grad["input"] = np.zeros_like(w["input"])
        grad["input"][x[firsts]] = np.add.reduceat(given, firsts)
        return state, grad

    def train(self, texts: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """Learn from all texts, joined and read as parallel streams; returns the number of tokens."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        squares = {k: np.ones(len(self.tokens.of), np.float32) for k in TABLES}
        t = learned = 0
        for read, wanted in _streams(texts):
            state = np.zeros((read.shape[1], UNITS), np.float32)
            learned += read.size
            for at in range(0, len(read), WINDOW):
                t += 1
                state, grad = self.gradients(state, read[at : at + WINDOW], wanted[at : at + WINDOW], squares, 40 * rate)
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
                _limit(self.weights["output"])
        return learned

    def plain(self) -> tuple[int, dict, dict]:
        """Numbers and arrays alone, which tasks can read where this package isn't installed."""
        return self.classes, self.weights, vars(self.tokens)

    @classmethod
    def restored(cls, plain: tuple[int, dict, dict]) -> "GatedNetwork":
        classes, weights, arrays = deepcopy(plain)
        tokens = object.__new__(TokenWeights)
        vars(tokens).update(arrays)
        return cls(classes, weights, tokens)

    def _arrays(self) -> list[np.ndarray]:
        return [*self.weights.values(), *(getattr(self.tokens, k) for k in TABLES)]

    def packed(self) -> np.ndarray:
        """All weights in one line."""
        return np.concatenate([a.ravel() for a in self._arrays()])

    def unpack(self, line: np.ndarray) -> None:
        for a in self._arrays():
            a[...] = line[: a.size].reshape(a.shape)
            line = line[a.size :]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each text's classes; all texts advance together, longest first."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        every = np.concatenate([texts[k] for k in order])
        begins, sizes = np.cumsum(lengths[order]) - lengths[order], lengths[order]
        total, state = np.zeros(len(texts)), np.zeros((len(texts), UNITS), np.float32)
        states, wanted, counts, held = [], [], [], 0
        for t in range(int(sizes[0])):
            n = int(np.searchsorted(-sizes, -t, side="left"))  # texts longer than t
            state = state[:n]
            if t:
                state = self.step(state, every[begins[:n] + t - 1])[0]
            states.append(state)
            wanted.append(every[begins[:n] + t])
            counts.append(n)
            held += n
            if held < STATES and t + 1 < sizes[0]:
                continue
            y, now = np.concatenate(wanted), np.concatenate(states)
            shares = self.log_shares(now, y if self.tokens is None else self.tokens.of[y])
            if self.tokens is not None:
                shares = shares + self.tokens.log_shares(now, y)
            total += np.bincount(np.concatenate([np.arange(n) for n in counts]), shares, len(texts))
            states, wanted, counts, held = [], [], [], 0
        result = np.empty(len(texts))
        result[order] = total
        return result


def letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and every word's end, each with the two bytes before it: (word, triple).

    The line break, which no token holds, stands for a word's start and end.
    """
    line = np.frombuffer(END + b"".join(END + w + END for w in words), np.uint8).astype(np.int64)
    triple = (line[:-2] << 16) + (line[1:-1] << 8) + line[2:]
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])[1:]
    # A line break after another one starts a word; it isn't spelled.
    spelled = (triple & 0xFFFF) != (END[0] << 8) + END[0]
    return word[spelled], triple[spelled]


def spelling_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each triple of bytes occurs in all ``token``s; at most 2**24 sorted triples and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(letters(batch.column(0).to_pylist())[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["triple", "n"])

    found = words.select("token").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    found = found.sort_by("triple")
    return found["triple"].to_numpy(), found["n"].to_numpy().astype(float)


class Spelling:
    """Chances of words by their spelling: a byte depends on the two before it, less so where those are rare."""

    def __init__(self, triples: np.ndarray, counts: np.ndarray):
        self.triples, self.counts = np.append(triples, 1 << 24), np.append(counts, 0.0)
        self.after_two = np.bincount(triples >> 8, counts, 1 << 16)
        pairs = np.bincount(triples & 0xFFFF, counts, 1 << 16).reshape(256, 256) + 1 / 256
        self.after_one = (pairs / pairs.sum(axis=1, keepdims=True)).ravel()

    def log10(self, tokens: list[bytes | None]) -> np.ndarray:
        """Each token's chance; those of all possible tokens add up to 1.  Null tokens get 0."""
        places = [k for k, token in enumerate(tokens) if token is not None]
        result = np.zeros(len(tokens))
        if places:
            word, triple = letters([tokens[k] for k in places])
            at = np.searchsorted(self.triples, triple)
            seen = np.where(self.triples[at] == triple, self.counts[at], 0.0)
            chance = (seen + 2 * self.after_one[triple & 0xFFFF]) / (self.after_two[triple >> 8] + 2)
            result[places] = np.bincount(word, np.log10(chance), len(places))
        return result


def _classes(n: np.ndarray) -> np.ndarray:
    """Classes of tokens in order of falling counts; the mean cost of a step is least if sizes go with 1 / sqrt(count)."""
    roots = np.sqrt(n)
    raw = ((np.cumsum(roots) - roots) * CLASSES / max(1.0, roots.sum())).astype(int)
    return np.unique(raw, return_inverse=True)[1]


def train_on_all(network: GatedNetwork, training: DataFrame, numbered: Callable[[pa.Array], Iterable[np.ndarray]]) -> int:
    """Train on every text once, on all cores; returns the number of tokens learned from.

    Each round deals its texts out evenly, so every task sees all parts of the table.
    """
    context = training.sparkSession.sparkContext
    place, start, learned = hash_fraction("doc_id", "text", seed=9), 0.0, 0
    for k, share in enumerate(ROUNDS):
        now = context.broadcast(network.plain())

        def learn(batches: Iterator[pa.RecordBatch], now=now, rate=0.01 / (k + 1)) -> Iterator[pa.RecordBatch]:
            own = GatedNetwork.restored(now.value)
            before = own.packed()
            tokens = own.train((t for b in batches for t in numbered(b.column(0))), rate)
            # What was learned is small beside the weights, so half the bytes tell it as well.
            line = (own.packed() - before).astype(np.float16) if tokens else np.empty(0, np.float16)
            parts = [line[at : at + PART] for at in range(0, len(line), PART)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array([tokens] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["part", "tokens", "line"],
            )

        def average(rows: pa.Table) -> pa.Table:
            tokens = rows["tokens"].to_numpy()
            total = sum(n * np.frombuffer(x, np.float16).astype(float) for n, x in zip(tokens, rows["line"].to_pylist(), strict=True))
            line = (total / tokens.sum()).astype(np.float32).tobytes()
            return pa.table({"part": rows["part"][:1], "tokens": pa.array([tokens.sum()], pa.int64()), "line": pa.array([line], pa.binary())})

        schema = "part int, tokens long, line binary"
        texts = training.where((place >= start) & (place < start + share)).select(F.col("text").cast("binary"))
        dealt = texts.repartition(context.defaultParallelism).mapInArrow(learn, schema)
        parts = dealt.groupBy("part").applyInArrow(average, schema).toArrow().sort_by("part")
        if len(parts):
            network.unpack(network.packed() + np.frombuffer(b"".join(parts["line"].to_pylist()), np.float32))
            learned += parts["tokens"][0].as_py()
        start += share
    return learned


def score_documents(docs: DataFrame, training: DataFrame, vocabulary: int = 131_072) -> DataFrame:
    """Add to (doc_id, text) rows the log10 probabilities of their whole texts.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (smoothed token frequencies
    alone) and score (the recurrent model's).  Null texts are empty: one end token.
    Repeated rows are scored each.  Without training texts every token is unknown and
    certain, and all scores are 0.

    Token counts and weights come from all training texts.  Tasks hold the ``vocabulary``
    most frequent tokens; the counts of rarer ones are joined.  A word that no training text
    holds has the chance of any new word times that of its spelling, learned from words seen once.
    """
    counts = stored(token_counts(training), "token-counts")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    frequent = counts.orderBy(F.desc("n"), "token").limit(vocabulary).toArrow()
    n = frequent["n"].to_numpy().astype(float)
    ids = {t: k for k, t in enumerate(frequent["token"].to_pylist())}
    rare = len(ids)
    # Tokens seen once tell how often new ones come up: they stand for these in training, too.
    unseen = max(0.5, float(once))
    rare_mass = total - n.sum() + 0.5 * (distinct - rare) + unseen
    mass, of = np.append(n + 0.5, rare_mass), _classes(n)
    # Tokens outside the vocabulary have a class of their own, the last.
    of = np.append(of, of[-1] + 1 if rare else 0)
    everything = total + 0.5 * (distinct + 1)
    alone = np.append(np.log10((n + 0.5) / everything), 0.0)
    shares = np.bincount(of, mass)
    network = GatedNetwork(len(shares), tokens=TokenWeights(mass, of))
    network.start(shares / mass.sum())
    # Bounded by the vocabulary.
    known = docs.sparkSession.sparkContext.broadcast((ids, np.append(np.where(n == 1, rare, np.arange(rare)), rare).astype(np.int32)))

    def numbered(texts: pa.Array) -> Iterator[np.ndarray]:
        ids, learned_as = known.value
        return (learned_as[np.fromiter(map(ids.get, tokens_of(t), repeat(len(ids))), np.int32)] for t in each_text(texts))

    if total:
        train_on_all(network, training, numbered)
    model = docs.sparkSession.sparkContext.broadcast((alone, network.plain()))
    new_words = docs.sparkSession.sparkContext.broadcast(spelling_counts(counts.where("n = 1")))

    @F.arrow_udf("double")
    def spelled(tokens: pa.Array) -> pa.Array:
        return pa.array(Spelling(*new_words.value).log10(tokens.to_pylist()))

    @F.arrow_udf("struct<n_tokens: long, n_frequent: long, base: double, score: double, rare: array<binary>>")
    def run(texts: pa.Array) -> pa.Array:
        ids, (alone, plain) = known.value[0], model.value
        network = GatedNetwork.restored(plain)
        lines, rest, sums = [], [], []
        for text in each_text(texts):
            tokens = tokens_of(text)
            line = np.fromiter(map(ids.get, tokens, repeat(len(ids))), np.int32, len(tokens))
            unknown = np.flatnonzero(line == len(ids))
            rest.append([tokens[k] for k in unknown.tolist()])
            sums.append((len(line), len(line) - len(unknown), alone[line].sum()))
            lines.append(line)
        sizes, frequent, base = np.array(sums, float).reshape(-1, 3).T
        score = network.score(lines) / np.log(10) if lines and ids else base
        return pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int64)), pa.array(frequent.astype(np.int64)), pa.array(base), pa.array(score), pa.array(rest, pa.list_(pa.binary()))],
            ["n_tokens", "n_frequent", "base", "score", "rare"],
        )

    # Rare tokens depend on the text alone, so copies share their sums.
    scored = stored(
        docs.select("doc_id", F.xxhash64("text").alias("copy"), run(F.col("text").cast("binary")).alias("s")).select("doc_id", "copy", "s.*"),
        "scored",
    )
    copies = scored.groupBy("copy").agg(F.count("*").alias("copies"))
    found = (
        scored.select("copy", F.explode("rare").alias("token")).join(counts, "token", "left")
        .withColumn("spelled", spelled(F.when(F.col("n").isNull(), F.col("token"))))
        .groupBy("copy")
        .agg(
            F.coalesce(F.sum(F.log10(F.col("n") + 0.5)), F.lit(0.0)).alias("logs"), F.sum("spelled").alias("spelled"),
            F.count("*").alias("rows"), F.count("n").alias("seen"),
        )
        .join(copies, "copy")
        .select("copy", *((F.col(c) / F.col("copies")).alias(c) for c in ("logs", "spelled", "rows", "seen")))
    )
    new_spelling = F.coalesce("spelled", F.lit(0.0)) if total else F.lit(0.0)
    of_rare = lambda new, whole: F.coalesce(
        F.col("logs") + (F.col("rows") - F.col("seen")) * float(np.log10(new)) - F.col("rows") * float(np.log10(whole)), F.lit(0.0)
    )
    return scored.drop("rare").join(found, "copy", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce(F.round("seen"), F.lit(0.0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + of_rare(0.5, everything)).alias("base_score"), (F.col("score") + of_rare(unseen, rare_mass) + new_spelling).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a held-out fifth is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)
