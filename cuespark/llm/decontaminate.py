"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are normalised alike: ASCII letters lower-cased, words
taken from runs of letters, digits and non-ASCII characters, one space between
words.  The automaton holds every window of ``window`` words of every item and
scans each document once; hits are mapped back to places in the original text.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.worker import kept
from ..session import materialize
from .rows import map_texts

_WORD_BYTES = [b for b in range(256) if b >= 0x80 or chr(b).isalnum()]
_NORMAL = bytes(ord(chr(b).lower()) if b < 0x80 and b in _WORD_BYTES else b if b in _WORD_BYTES else 0x20 for b in range(256))
# Benchmark text held in one automaton; a larger benchmark is searched for in several passes.
MAX_ITEM_BYTES = 4 << 20


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class PassageFinder:
    """The automaton over the word windows of ``(item id, text)`` pairs."""

    def __init__(self, items: list[tuple], window: int):
        import ahocorasick

        owners: dict[str, tuple[int, set]] = {}
        for item, text in items:
            w = words(text)
            for at in range(max(1, len(w) - window + 1) if w else 0):
                part = w[at:at + window]
                owners.setdefault(b" ".join([b"", *part, b""]).decode("latin-1"), (len(part), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, owner in owners.items():
            self.automaton.add_word(pattern, owner)
        self.automaton.make_automaton()
        self.empty = not owners

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and the merged word ranges of each item found with their places in ``text``."""
        w = words(text)
        if self.empty or not w:
            return len(w), []
        joined = b" ".join([b"", *w, b""])
        hits = list(self.automaton.iter(joined.decode("latin-1")))
        if not hits:
            return len(w), []
        ends = np.searchsorted(np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), [h[0] for h in hits])
        ranges: dict[object, list[list[int]]] = {}
        for end, (_, (size, items)) in zip(ends.tolist(), hits):
            for item in items:
                own = ranges.setdefault(item, [])
                while own and own[-1][1] >= end - size:  # hits come in order of their ends, so earlier ranges may be covered
                    start, _ = own.pop()
                    size = max(size, end - start)
                own.append([end - size, end])
        raw = text.encode("utf-8", "replace")
        inside = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 0x20
        edge = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
        chars = np.r_[0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)]
        return len(w), [{"item_id": item, "first_word": s, "end_word": e, "start": int(chars[edge[2 * s]]),
                         "stop": int(chars[edge[2 * e - 1]])} for item, own in ranges.items() for s, e in own]


def _covered(passages: Column) -> Column:
    """Number of words inside any of the ranges."""
    ordered = F.array_sort(F.transform(passages, lambda p: F.struct(p.first_word.alias("s"), p.end_word.alias("e"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, start, lambda a, p: F.struct(
        F.greatest(a.end, p.e).alias("end"), (a.n + F.greatest(F.lit(0), p.e - F.greatest(a.end, p.s))).alias("n")), lambda a: a.n)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            keep: list[str] | None = None, item_id_col: str = "item_id", item_text_col: str = "text",
                            max_item_bytes: int = MAX_ITEM_BYTES) -> DataFrame:
    """Each document with the benchmark passages it holds.

    Returns ``row`` (the ``keep`` columns, by default all), ``n_words``,
    ``n_hit`` (words inside any passage) and ``passages``: per item and range
    the ``item_id`` (as text), its words and its characters in the original
    text.  An item of fewer than ``window`` words is one window; null and empty
    texts hold no words; items with a null id are searched for but listed
    without an id.  Repeated items count once.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / max_item_bytes))
    fields = ("n_words long, passages array<struct<item_id string, first_word int, end_word int, start int, stop int>>")
    names = list(docs.columns if keep is None else keep)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    lists = []
    for part in range(parts):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()]
        mark = hashlib.sha256(repr(sorted(own, key=repr)).encode()).hexdigest()
        more = part < parts - 1
        found = map_texts(found, _searcher(own, window, mark), fields, keep=["row", *["text"] * more, *lists]).select(
            "row.*", *["n_words"] * (not more), F.col("passages").alias(f"p{part}"))
        lists.append(f"p{part}")
        if more:
            found = materialize(found, "passages")
    return (found.withColumn("passages", F.concat(*lists))
            .select("row", "n_words", _covered(F.col("passages")).alias("n_hit"), "passages"))


def _searcher(items: list[tuple], window: int, mark: str):
    def compute(texts):
        finder = kept(("passages", mark, window), lambda: PassageFinder(items, window))
        return list(zip(*map(finder.find, texts))) or [[], []]
    return compute


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, that hold no passage of the benchmark."""
    return find_benchmark_passages(docs, benchmark, window, text_col).where("n_hit = 0").select("row.*")
