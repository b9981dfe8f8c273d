"""Language of a document as a mixture: expectation-maximisation over the languages of its words.

Each word has a likelihood under each language, from letter trigrams.  The
mixture weights that explain all words best are the document's language
proportions; the set of languages is chosen by likelihood less a penalty for
each further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.worker import kept
from .rows import map_texts

BUCKETS = 1 << 16
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str | None], limit: int = 1 << 20):
    """For runs of texts: index of the first text, number of texts, hashed trigrams, word starts and word owners."""
    letter = kept("letters", _letters)
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append((text or "").lower())
        size += len(held[-1])
        if size < limit and i < len(texts) - 1:
            continue
        codes = np.frombuffer(("\n" + "\n".join(held) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = letter[codes]
        c = np.where(inside, codes, 0).astype(np.uint32)
        at = np.flatnonzero(inside)
        h = c[at - 1] * np.uint32(0x9E3779B1) ^ c[at] * np.uint32(0x85EBCA77) ^ c[at + 1] * np.uint32(0xC2B2AE3D)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        starts = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else at
        ends = np.cumsum([len(t) + 1 for t in held])
        yield first, len(held), (h >> np.uint32(16)).astype(np.int64), starts, np.searchsorted(ends, at[starts], "left") if len(at) else at
        first, size, held = i + 1, 0, []


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-likelihood of each hashed trigram under each of them."""

    languages: tuple[str, ...]
    table: np.ndarray

    def mixtures(self, texts: list[str | None], rounds: int = 8, penalty: float = 2.0) -> np.ndarray:
        """Language proportions of each text; all zero for texts without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        if not len(self.languages):
            return out
        for first, count, grams, starts, owner in trigrams(texts):
            if len(starts):
                own, at = np.unique(owner, return_index=True)
                likelihood = np.add.reduceat(self.table[grams], starts, axis=0)
                out[first + own] = self._choose(likelihood, at, rounds, penalty)
        return out

    def _choose(self, likelihood, at, rounds, penalty):
        """Weights of the set of each text's likeliest languages whose size explains it best, less the penalty."""
        top = likelihood.max(axis=1, keepdims=True)
        words = np.exp(likelihood - top)
        size = np.diff(np.r_[at, len(words)])

        def fit(weights, n):
            for _ in range(n):
                joint = words * np.repeat(weights, size, axis=0)
                joint /= joint.sum(axis=1, keepdims=True) + 1e-30
                weights = np.add.reduceat(joint, at, axis=0) / size[:, None]
            return weights

        full = fit(np.full((len(at), words.shape[1]), 1 / words.shape[1]), rounds)
        rank = np.argsort(np.argsort(-full, axis=1), axis=1)
        best, value, chosen = np.zeros_like(full), np.full(len(at), -np.inf), np.zeros(len(at), int)
        own = np.arange(len(at))  # texts whose value may still rise
        for n in range(1, words.shape[1] + 1):
            going = n - chosen[own] <= 2 if n > 3 else np.ones(len(own), bool)  # one size that explains less may precede a better one
            if not going.all():
                own, words, size = own[going], words[np.repeat(going, size)], size[going]
                at = np.cumsum(size) - size
            if not len(own):
                break
            weights = np.where(rank[own] < n, full[own] + 1e-9, 0)
            weights = fit(weights / weights.sum(axis=1, keepdims=True), 0 if n == 1 else 3)
            total = np.add.reduceat(np.log((words * np.repeat(weights, size, axis=0)).sum(axis=1) + 1e-30), at)
            total -= penalty * (n - 1) * np.log(size + 1)
            better = total > value[own]
            best[own[better]], value[own[better]], chosen[own[better]] = weights[better], total[better], n
        return best


def fit_languages(docs: DataFrame, max_docs: int = 20000, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Trigram likelihoods from a sample of about ``max_docs`` documents with a known language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, max_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts = [t for t, l in zip(batch.column(0).to_pylist(), langs) if l == lang]
                for _, _, grams, _, _ in trigrams(texts):
                    own += np.bincount(grams, minlength=BUCKETS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], names=["lang", "gram", "n"])

    counts = (sample.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())  # at most 65,536 rows a language
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), 0.2)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns, by default all), ``lang_pred``, its share ``score``, and ``shares`` of all languages found.

    Null texts and texts without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        model = shared.value
        mixed = model.mixtures(texts)
        if not mixed.shape[1]:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [{}] * len(texts)
        best = mixed.argmax(axis=1)
        score = np.clip(mixed[np.arange(len(best)), best], 0, 1)
        names = [model.languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]
        return names, score, [[(model.languages[j], float(m[j])) for j in np.flatnonzero(m > 0.01)] for m in mixed]

    return map_texts(docs, compute, "lang_pred string, score double, shares map<string,double>", text_col, keep)
