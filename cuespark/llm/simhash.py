"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints that differ in at most ``radius`` bits must meet in some
table.  Each of the 64 bit positions gets a non-zero vector over GF(2) with
``radius + 1`` coordinates; each non-zero vector ``v`` gives a table whose mask
keeps the positions with an odd scalar product with ``v``.  Any ``radius``
vectors leave some ``v`` orthogonal to all of them, so in that table the mask
hides every differing bit and the pair has the same key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import smallest_reachable
from .rows import map_texts

SEED = 42
# A bucket with more fingerprints is split once more over its unmasked bits, which bounds it by construction.
MAX_BUCKET = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of the text's word shingles (ASCII case folded, words split at ASCII white space)."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = (ends - [len(w) for w in words]).tolist()
    ends = ends.tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int, positions: list[int]) -> list[int]:
    """Masks over the bit ``positions`` such that any ``radius`` of them are all hidden by some mask."""
    size = (1 << (radius + 1)) - 1
    masks = [sum(1 << p for i, p in enumerate(positions) if ((i % size + 1) & v).bit_count() % 2) for v in range(1, size + 1)]
    return masks


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly what pairs within ``radius`` bits connect, at most one per code."""
    links, left = [], codes
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= radius
            found = left[near]
            left = left[~near]
            links.extend((int(at), int(x)) for x in found)
            frontier.extend(found)
    return links


def _link_buckets(radius: int, limit: int):
    """Rows ``(key, tab, code)`` sorted by key to links ``(a, b)``; buckets over the limit come out as ``(tab, code)``."""

    def links(rows):
        if not len(rows):
            return
        codes = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
        bounds = np.r_[0, np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1, len(rows)]
        starts, sizes = bounds[:-1], np.diff(bounds)
        two = starts[sizes == 2]
        two = two[np.bitwise_count(codes[two] ^ codes[two + 1]) <= radius]
        found = [np.stack([codes[two], codes[two + 1]], axis=1)]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(np.array(spanning_links(codes[s:s + n], radius), np.uint64).reshape(-1, 2))
        yield batch(-1, *np.concatenate(found).view(np.int64).T)

    def batch(tab, a, b):
        return pa.RecordBatch.from_arrays([pa.array(np.broadcast_to(np.int32(tab), len(a)).copy()), pa.array(a.copy()),
                                           pa.array(b.copy())], names=["tab", "a", "b"])

    def passed_on(rows):
        for tab in np.unique(rows[:, 1]):
            codes = rows[rows[:, 1] == tab, 2]
            yield batch(tab, codes, codes)

    def run(batches: Iterator[pa.RecordBatch]):
        rest, passing = np.empty((0, 3), np.int64), None
        for part in batches:
            rows = np.stack([part.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
            if passing is not None:
                same = int(np.searchsorted(rows[:, 0], passing, "right"))
                yield from passed_on(rows[:same])
                rows = rows[same:]
                if not len(rows):
                    continue
                passing = None
            rows = np.concatenate([rest, rows])
            new = np.flatnonzero(rows[1:, 0] != rows[:-1, 0])
            last = int(new[-1]) + 1 if len(new) else 0
            yield from links(rows[:last])
            rest = rows[last:]
            if len(rest) > limit:
                yield from passed_on(rest)
                passing, rest = rest[0, 0], rest[:0]
        yield from links(rest)

    return run


def _bucketed(codes: DataFrame, tables: Column, radius: int, limit: int) -> DataFrame:
    """Links found in the buckets of ``tables``: an array of ``(tab, mask)`` for each code."""
    keyed = (codes.select("code", F.explode(tables).alias("t"))
             .select(F.xxhash64("t", F.col("code").bitwiseAND(F.col("t.mask"))).alias("key"), F.col("t.tab").alias("tab"), "code"))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_link_buckets(radius, limit), "tab int, a long, b long"))


def link_codes(codes: DataFrame, radius: int = 4, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct 64-bit ``code`` values as all pairs within ``radius`` bits would.

    A bucket's codes are linked by a spanning forest, never by all pairs.  A
    bucket over ``max_bucket`` codes is split by a second family of masks over
    its hidden bits (about 32); what these hide in turn (about 16 bits) bounds
    the new buckets to some 65,536 codes, whatever the data.
    """
    def table(tab, mask):
        return F.struct(F.lit(tab).alias("tab"), F.lit(_signed(mask)).cast("long").alias("mask"))

    masks = covering_masks(radius, list(range(64)))
    found = materialize(_bucketed(codes, F.array(*[table(i, m) for i, m in enumerate(masks)]), radius, max_bucket), "pairs")
    links = found.where("tab < 0").select("a", "b")
    large = found.where("tab >= 0").select("tab", F.col("a").alias("code"))
    if large.isEmpty():
        return links
    finer = F.array(*[F.array(*[table(i, m | extra) for extra in
                                covering_masks(radius, [p for p in range(64) if not m >> p & 1])])
                      for i, m in enumerate(masks)])
    split = _bucketed(large.select("code", finer[F.col("tab")].alias("tables")), F.col("tables"), radius, 1 << 40)
    return links.union(split.select("a", "b"))


def group_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                      text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Returns ``row`` (a struct of the ``keep`` columns, by default all),
    ``fingerprint`` (long), ``root`` (long, equal for all documents of a
    group) and ``component_id`` (smallest id of the group; null ids are
    ignored).  Null and empty texts have fingerprint zero and are linked like
    any other.  Repeated rows stay and share their group.
    """
    prints = materialize(map_texts(docs, lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
                                   "fingerprint long", text_col, keep or docs.columns), "fingerprints")
    roots = smallest_reachable(link_codes(prints.select(F.col("fingerprint").alias("code")).distinct(), radius))
    known = (prints.groupBy("fingerprint").agg(F.min(f"row.{id_col}").alias("least"))
             .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "root", "component_id"), "fingerprint").select(
        "row", "fingerprint", "root", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged: the one with the smallest id.

    Null ids come last; among equal ids the first in fingerprint and content
    order stays, and of rows equal in every column exactly one.
    """
    grouped = group_near_copies(docs, shingle_words, radius, id_col, text_col)
    content = F.xxhash64(*[F.col(f"row.`{c}`") for c, t in docs.dtypes if not t.startswith("map")])
    order = F.struct(F.col(f"row.`{id_col}`").isNull().alias("n"), F.col(f"row.`{id_col}`").alias("i"), content.alias("c"))
    first = grouped.groupBy("root").agg(F.min_by("row", order).alias("row"))
    return first.select("row.*")
