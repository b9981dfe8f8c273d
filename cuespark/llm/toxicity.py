"""Toxicity scores from a weighted lexicon that is matched with an Aho-Corasick automaton.

Texts are folded first: case, compatibility forms, letters of other scripts
that look Latin, and digits or signs that stand for letters.  Weights come from
labelled documents: word stems that toxic documents use far more often than
others.  The summed weight per word, without hits inside exception phrases, is
turned into a probability by a logistic curve fitted to the same labels.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.worker import kept
from ..session import materialize
from .rows import map_texts

# For each Latin letter: letters of other scripts that look like it, and digits or signs written for it.
LOOKALIKES = {"a": "аαɑ4@", "b": "β8", "c": "сϲ", "d": "ԁ", "e": "еε3", "g": "ɡ9", "h": "һ", "i": "іιı1", "j": "ј", "k": "кκ",
              "l": "ӏ", "m": "м", "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ"}
SEED_WORDS = ("idiot", "moron", "stupid", "imbecile", "scumbag", "dumbass", "asshole", "bastard", "bitch", "retard")
EXCEPTIONS = ("trash can", "trash bin", "take out the trash", "sore loser", "clown fish", "circus clown", "idiot proof")
SEED_WEIGHT = 3.0
STEM_LENGTHS = range(4, 8)


class _Fold(dict):
    """Translation table: look-alikes to Latin letters, other letters kept, all else to a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalnum() or unicodedata.combining(chr(code)) else 0x20
        return self[code]


_FOLD = _Fold({ord(c): ord(latin) for latin, like in LOOKALIKES.items() for c in like})


def fold(text: str | None) -> str:
    """Folded words of the text, each with one space before it and one after the last."""
    plain = (text or "").lower()
    if not plain.isascii():
        plain = unicodedata.normalize("NFKC", plain)
    if "!" in plain:
        plain = re.sub(r"!(?=[^\W\d_])", "i", plain)
    return " ".join(["", *plain.translate(_FOLD).split(), ""])


def stems(folded: str) -> set[str]:
    """The beginnings, of each of ``STEM_LENGTHS``, of the text's distinct words."""
    distinct = {w[:STEM_LENGTHS[-1]] for w in folded.split()}
    return {w[:n] for w in distinct for n in STEM_LENGTHS if len(w) >= n}


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, exception phrases and the logistic curve over the weight per hundred words."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    slope: float = 4.0
    offset: float = -2.5

    def matcher(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for stem, weight in self.weights:
            automaton.add_word(" " + stem, (len(stem), weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        automaton.make_automaton()
        return automaton

    def density(self, texts: list[str | None]) -> np.ndarray:
        """Logarithm of one plus the summed weights per hundred words."""
        automaton = kept(("toxicity", self.weights, self.exceptions), self.matcher)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            folded = fold(text)
            hits = list(automaton.iter(folded)) if len(automaton) and len(folded) > 1 else []
            if hits:
                harmless = [(end - size, end) for end, (size, weight) in hits if weight is None]
                total = sum(weight for end, (size, weight) in hits if weight is not None
                            and not any(a <= end - size + 1 and end <= b for a, b in harmless))
                out[i] = np.log1p(100 * total / (folded.count(" ") - 1))
        return out

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * density + self.offset)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps with a small penalty on the slope."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - ridge * beta * [1, 0.01]
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([ridge, 0.01 * ridge])
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20000, min_groups: int = 8, min_ratio: float = 6.0,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon from ``labels`` joined to ``docs``, on a sample of about ``max_labelled`` labelled documents.

    A stem enters when at least ``min_groups`` toxic documents hold it and its
    share of toxic documents is ``min_ratio`` times its share of others.
    Documents that share their smallest hash of two words count once, so copies of one
    toxic text don't lift its ordinary words.  Labels that are null are
    ignored; of several labels of one id the largest counts.  Without labels
    of both kinds the seed words score alone.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("y")))
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                        .join(F.broadcast(sample), "id").select("text", "y"), "labelled")
    size = {r.y: r.n for r in texts.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    seeds = ToxicityModel(tuple((w, SEED_WEIGHT) for w in SEED_WORDS), EXCEPTIONS)
    if not size.get(1) or not size.get(0):
        return seeds

    def words_of(batches):
        import xxhash

        for batch in batches:
            found, groups = [], []
            for text in batch.column(0).to_pylist():
                folded = fold(text)
                own = stems(folded)
                found.extend(own)
                words = folded.split()
                groups.extend([min(map(xxhash.xxh32_intdigest, map(" ".join, zip(words, words[1:]))), default=0)] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(groups, pa.int64())], names=["stem", "grp"])

    toxic = (texts.where("y = 1").select("text").mapInArrow(words_of, "stem string, grp long")
             .groupBy("stem").agg(F.count_distinct("grp").alias("n")).where(F.col("n") >= min_groups))
    candidates = {r.stem: r.n for r in toxic.collect()}  # at most the words of the sample's toxic documents

    def counts(batches):
        from collections import Counter

        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(stems(fold(text)) & candidates.keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["stem", "n"])

    clean = {r.stem: r.n for r in texts.where("y = 0").select("text").mapInArrow(counts, "stem string, n long")
             .groupBy("stem").agg(F.sum("n").alias("n")).collect()}
    ratio = {s: ((n + 0.5) / (size[1] + 1)) / ((clean.get(s, 0) + 0.5) / (size[0] + 1)) for s, n in candidates.items()}
    chosen: dict[str, float] = {w: SEED_WEIGHT for w in SEED_WORDS}
    for stem in sorted(ratio, key=len):
        if ratio[stem] >= min_ratio and not any(stem[:n] in chosen for n in range(1, len(stem))):
            chosen[stem] = float(np.log(ratio[stem]))
    model = ToxicityModel(tuple(sorted(chosen.items())), EXCEPTIONS)
    scored = map_texts(texts, lambda t: [model.density(t)], "density double", keep=["y"]).select("row.y", "density").toPandas()
    slope, offset = _logistic(scored["density"].to_numpy(), scored["y"].to_numpy().astype(float))
    return ToxicityModel(model.weights, EXCEPTIONS, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns, by default all) and ``score`` (0 to 1); null and empty texts score as texts without hits."""
    return map_texts(docs, lambda texts: [model.probability(model.density(texts))], "score double", text_col, keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, whose score is below ``threshold``."""
    return score_toxicity(docs, model, text_col).where(F.col("score") < threshold).select("row.*")
