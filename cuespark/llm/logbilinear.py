"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model knows some 4000 units: the end of a text, the most frequent words,
and units that all other words share by their last two bytes.  A unit's
probability is that of its class times its share of the class, and both are
log-bilinear in the two units before it.  So normalised log-probabilities of
every token take two batched matrix products with 64 columns each.  Within a
shared unit, a word's part comes from counts over all training texts.

Every partition of the training texts trains the model on its own tokens; the
partitions' vectors are then averaged, and the next round starts from the
average.  The texts are dealt among the rounds, so that the model learns from
every token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import map_texts
from .wordhash import chunks, hash_words

SIDE = 64  # classes, and units in each
UNITS = SIDE * SIDE
TAILS = 512  # units that words share
SIZE = 32  # length of a vector
BATCH = 4096  # tokens of the first training steps
BLOCK = 512  # tokens whose choices are weighed at once, in one small table that is used again
STEP = 1 << 14  # tokens scored at once
END = np.uint64(1)  # stands for the end token among word hashes
COMMON = 1 << 17  # words whose counts every task holds


def tokens(texts: list[str | None]):
    """For runs of texts: index of the first, hash and shared unit of each word with an end after each text, and text bounds."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for first, count, raws, sizes in chunks(texts):
        buf = lower[np.frombuffer(b"\n".join(raws), np.uint8)]
        starts, ends, hashes = hash_words(buf)
        bounds = np.searchsorted(starts, np.cumsum(sizes + 1))  # words before the end of each text
        hashes = np.insert(np.where(hashes == END, np.uint64(2), hashes), bounds, END)
        last = np.where(ends - starts > 1, buf[ends - 2], 0).astype(np.int64) * 31 + buf[ends - 1]
        yield first, hashes, np.insert(last % TAILS, bounds, 0), np.r_[0, bounds + np.arange(1, count + 1)]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (hash), ``tail`` and ``n`` of every distinct token of all texts, ends included."""
    def merged(parts):
        words, tails, n = map(np.concatenate, zip(*parts))
        words, at, place = np.unique(words, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails[at].astype(np.int32)),
                                           pa.array(np.bincount(place, n).astype(np.int64))], names=["word", "tail", "n"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for _, hashes, tails, _ in tokens(batch.column(0).to_pylist()):
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((words, tails[at], n))
                size += len(words)
                if size > 1 << 20:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word long, tail int, n long")
            .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))


class Vocabulary:
    """Units and counts of the common words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, ends: int = 0):
        """``words`` in descending order of their counts, without the end token, which occurs ``ends`` times."""
        order = np.argsort(words)
        self.words, self.counts, self.ends = words[order], np.r_[counts[order], -1], ends
        rank = np.arange(len(words))[order]
        self.units = np.r_[np.where(rank < UNITS - TAILS - 1, rank + 1, -1), -1]
        # Where the words with each value of the first 20 bits start; few share one.
        self.starts = np.searchsorted(self.words, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1, where counts and units have a last value for words not found."""
        found = np.full(len(hashes), -1)
        at = self.starts[(hashes >> np.uint64(44)).astype(np.int64)]
        left = np.flatnonzero(at < len(self.words))
        while len(left):
            place = at[left]
            word = self.words[place]
            same = word == hashes[left]
            found[left[same]] = place[same]
            left = left[word < hashes[left]]
            at[left] += 1
            left = left[at[left] < len(self.words)]
        return found

    def look_up(self, hashes: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of each token, and its count where the word is common (else -1)."""
        at, end = self.find(hashes), hashes == END
        units = self.units[at]
        return np.where(end, 0, np.where(units > 0, units, UNITS - TAILS + tails)), np.where(end, self.ends, self.counts[at])


def contexts(units: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second last and the last unit before each token; before a text stand two ends."""
    one, two = np.r_[0, units[:-1]], np.r_[0, 0, units[:-2]][:len(units)]
    starts = bounds[:-1]
    one[starts], two[starts], two[starts[starts + 1 < len(units)] + 1] = 0, 0, 0
    return two, one


class Model:
    """One row a unit, then one a class: vectors for standing second last, last and next, and a bias."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        """Start from the smoothed ``counts`` of all units alone."""
        share = (counts + 0.5).reshape(SIDE, SIDE)
        total = share.sum(axis=1)
        self.noise = np.log(np.r_[(share / total[:, None]).ravel(), total / total.sum()]).astype(np.float32)
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (UNITS + SIDE, 3 * SIZE + 1)).astype(np.float32)
        self.rows[:, 2 * SIZE:3 * SIZE] = 0
        self.rows[:, -1] = self.noise

    def hidden(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """One row a token; the last column goes with the bias."""
        found = np.ones((len(two), SIZE + 1), np.float32)
        np.add(self.rows[:, :SIZE].take(two, axis=0), self.rows[:, SIZE:2 * SIZE].take(one, axis=0), out=found[:, :SIZE])
        return found

    def choices(self, units: np.ndarray):
        """What ``units`` (sorted) are chosen from: tokens, rows of the choices, and the chosen one's place in their flat table."""
        cuts = np.searchsorted(units, np.arange(0, UNITS + 1, SIDE)).tolist()
        places, inside = np.arange(0, BLOCK * SIDE, SIDE), units % SIDE
        for start, stop, first, chosen in [(0, len(units), UNITS, units // SIDE)] + [
                (cuts[c], cuts[c + 1], c * SIDE, inside) for c in range(SIDE) if cuts[c] < cuts[c + 1]]:
            for at in range(start, stop, BLOCK):
                own = slice(at, min(at + BLOCK, stop))
                yield own, slice(first, first + SIDE), places[:own.stop - at] + chosen[own]

    def log_probabilities(self, two: np.ndarray, one: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each unit after the two before it."""
        out, follow = np.zeros(len(units)), np.ascontiguousarray(self.rows[:, 2 * SIZE:])
        table = np.empty((BLOCK, SIDE), np.float32)
        for at in range(0, len(units), STEP):
            order = at + np.argsort(units[at:at + STEP].astype(np.uint16), kind="stable")
            hidden, found = self.hidden(two[order], one[order]), np.zeros(len(order))
            for own, rows, chosen in self.choices(units[order]):
                score = np.matmul(hidden[own], follow[rows].T, out=table[:len(chosen)])
                if max(score.max(), -score.min()) > 60:  # too large for exp
                    score -= score.max(axis=1, keepdims=True)
                found[own] += score.ravel()[chosen]
                found[own] -= np.log(np.exp(score, out=score) @ np.ones(SIDE, np.float32))
            out[order] = found / np.log(10)
        return out

    def learn(self, two: np.ndarray, one: np.ndarray, units: np.ndarray, squares: np.ndarray, noise: int = 64, rate: float = 0.3) -> None:
        """One step of noise-contrastive estimation; ``squares`` sums the squared gradients of each value.

        Each choice is told from ``noise`` draws by frequency.  As there are
        only 64 to draw from, their expected numbers are used, not draws.
        """
        order = np.argsort(units.astype(np.uint16), kind="stable")
        two, one, units = two[order], one[order], units[order]
        hidden = self.hidden(two, one)
        back, gradient = np.zeros_like(hidden), np.zeros_like(self.rows)
        draws = np.exp(self.noise[:, None]) * np.float32(noise)
        follow = np.ascontiguousarray(self.rows[:, 2 * SIZE:])
        against, pull = -follow, follow * draws
        against[:, -1] += np.log(draws[:, 0])
        once, table = 1 / draws[:, 0], np.empty((BLOCK, SIDE), np.float32)
        with np.errstate(over="ignore"):  # such choices are surely noise
            for own, rows, chosen in self.choices(units):
                error = np.matmul(hidden[own], against[rows].T, out=table[:len(chosen)])
                np.exp(error, out=error)
                error += 1
                np.reciprocal(error, out=error)  # taken for data, not noise; counts once a draw
                flat = error.ravel()
                right = flat[chosen]
                flat[chosen] = right + (right - 1) * once[rows].take(chosen & (SIDE - 1))
                back[own] += error @ pull[rows]
                gradient[rows, 2 * SIZE:] += error.T @ hidden[own]
        gradient[:, 2 * SIZE:] *= draws
        back = np.ascontiguousarray(back.T[:SIZE])
        gradient[:UNITS, :2 * SIZE] = np.array([np.bincount(before, values, UNITS) for before in (two, one) for values in back]).T
        squares += gradient * gradient
        gradient /= np.sqrt(squares)
        gradient *= rate
        self.rows -= gradient


def train(docs: DataFrame, vocabulary: Vocabulary, counts: np.ndarray, text_col: str = "text", rounds: int = 2,
          share: float = 0.5) -> Model:
    """A model trained on every token of ``docs``; ``counts`` are those of the units.

    Each round takes a ``share`` of the texts, dealt by their hash: 1, 1/2, 1/3
    and so on, but not so few that a text would have no round.
    """
    model, deals = Model(counts), round(1 / share)
    if deals > rounds:
        raise ValueError(f"{rounds} rounds with a share of {share} each leave out texts")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))

    def run(batches):
        from pyspark import TaskContext

        pick = np.random.default_rng([turn, TaskContext.get().partitionId()])
        own, squares, seen = start.value, np.ones_like(start.value.rows), np.zeros(UNITS, np.int64)
        own.rows = own.rows.copy()
        for batch in batches:
            for _, hashes, tails, bounds in tokens(batch.column(0).to_pylist()):
                units, _ = vocabulary.look_up(hashes, tails)
                two, one = contexts(units, bounds)
                order, size = pick.permutation(len(units)), min(max(BATCH, seen.sum() // 16), 4 * BATCH)
                seen += np.bincount(units, minlength=UNITS)
                for at in range(0, len(order), size):
                    step = order[at:at + size]
                    own.learn(two[step], one[step], units[step], squares)
        weight = np.r_[seen, seen.reshape(SIDE, SIDE).sum(axis=1)]
        at = np.flatnonzero(weight)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight[at].astype(float)), pa.array(list(own.rows[at].astype(float)), pa.list_(pa.float64()))],
                                         names=["place", "weight", "vector"])

    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(model)
        found = (texts.where(F.pmod(F.xxhash64("text"), F.lit(deals)) == turn % deals).mapInArrow(run, "place long, weight double, vector array<double>")
                 .groupBy("place").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"), F.col("weight"))).alias("vector"))
                 .toPandas())  # one row a unit or class at most
        if len(found):
            model.rows[found["place"]] = np.stack(found["vector"])
    return model


@dataclass
class Scorer:
    vocabulary: Vocabulary
    model: Model
    tail_mass: np.ndarray  # log10 of the smoothed count of each unit that words share

    def __call__(self, texts: list[str | None]) -> list:
        """Per text: tokens, known tokens, log10 counts, model score, and the hashes of words whose counts are looked up later."""
        n, known, logs, score = (np.zeros(len(texts)) for _ in range(4))
        rare: list = []
        for first, hashes, tails, bounds in tokens(texts):
            units, counts = self.vocabulary.look_up(hashes, tails)
            at, own = bounds[:-1], slice(first, first + len(bounds) - 1)
            smooth = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0)
            tail = units - (UNITS - TAILS)
            model = self.model.log_probabilities(*contexts(units, bounds), units) + np.where(tail >= 0, smooth - self.tail_mass[np.maximum(tail, 0)], 0)
            n[own] = np.diff(bounds)
            known[own] = np.add.reduceat(counts > 0, at, dtype=np.int64)
            logs[own] = np.add.reduceat(smooth, at)
            score[own] = np.add.reduceat(model, at)
            missing = np.flatnonzero(counts < 0)
            parts = np.searchsorted(missing, bounds)
            words = hashes.view(np.int64)[missing]
            rare.extend(words[a:b] for a, b in zip(parts[:-1], parts[1:]))
        return [n.astype(np.int64), known.astype(np.int64), logs, score, rare]


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                rounds: int = 2, share: float = 0.5) -> DataFrame:
    """Log10 probability of every text under a model learned from all ``training`` texts.

    Returns ``row`` (the ``keep`` columns, by default all), ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed frequencies alone) and ``score`` (the model).
    The model trains on a ``share`` of the texts in each of its ``rounds``, and
    on every text at least once; corpora of a few megabytes gain from more of both.
    Null and empty texts are one end token.  Without training texts every
    token is unknown.
    """
    spark = docs.sparkSession
    words = materialize(count_words(training, text_col), "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()  # bounded by COMMON rows
    hashes, counts = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    ends = counts[hashes == END].sum() if len(counts) else 0
    vocabulary = Vocabulary(hashes[hashes != END], counts[hashes != END], ends)
    named = common[hashes != END][:UNITS - TAILS - 1]
    every = words.where(F.col("word") != int(END)).groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    n, v = np.zeros(TAILS, np.int64), np.zeros(TAILS, np.int64)
    n[every["tail"]], v[every["tail"]] = every["n"], every["v"]
    n -= np.bincount(named["tail"], named["n"], TAILS).astype(np.int64)  # named words don't count for the units that others share
    mass = n + 0.5 * (v - np.bincount(named["tail"], minlength=TAILS) + 1)  # one unseen word a unit
    model = train(training, vocabulary, np.r_[ends, named["n"], np.zeros(UNITS - TAILS - 1 - len(named)), n], text_col, rounds, share)
    scorer = spark.sparkContext.broadcast(Scorer(vocabulary, model, np.log10(mass)))
    parts = materialize(map_texts(docs, lambda texts: scorer.value(texts),
                                  "n_tokens long, n_known long, logs double, score double, rare array<long>", text_col, keep)
                        .withColumn("uid", F.monotonically_increasing_id()), "scores")
    looked_up = (parts.select("uid", F.explode("rare").alias("word")).join(words.select("word", "n"), "word", "left")
                 .groupBy("uid").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("seen")))
    smooth = float(np.log10(totals.n + 0.5 * (totals.v + 1)))
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return parts.drop("rare").join(looked_up, "uid", "left").select(
        "row", "n_tokens", (F.col("n_known") + seen).alias("n_known"), F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * smooth).alias("base_score"), (F.col("score") + more).alias("score"))
