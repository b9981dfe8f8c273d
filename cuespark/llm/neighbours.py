"""Nearest neighbours by cosine with multi-index hashing over learned binary codes.

Vectors are rotated so that their signs lose little (iterative quantisation on
a bounded sample); the signs are the code.  A code is split into substrings and
each substring is indexed.  Two codes within ``radius`` bits agree in some
substring up to ``radius // substrings`` bits, so probing the buckets that
close retrieves every code within the radius; exact cosines order them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

SUBSTRING_BITS = 8


@dataclass(frozen=True)
class BinaryCoder:
    """Mean, rotation and the radius that holds nearly all sampled true neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """One row of ``uint8`` substrings per vector of length one."""
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_coder(sample: np.ndarray, k: int = 5, recall: float = 0.98, rounds: int = 40, probes: int = 400) -> BinaryCoder:
    """Rotation by iterative quantisation, and the radius within which ``recall`` of true neighbours in the sample lie.

    Neighbours only get closer as rows are added, so the radius suits any larger table.
    """
    unit = _unit(sample)
    dim = unit.shape[1]
    bits = math.ceil(dim / SUBSTRING_BITS) * SUBSTRING_BITS
    mean = unit.mean(axis=0)
    centred = unit - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    pick = np.random.default_rng(7)
    projection = np.concatenate([axes, pick.normal(size=(dim, bits - dim))], axis=1)
    rotation = np.linalg.qr(pick.normal(size=(bits, bits)))[0]
    values = centred @ projection
    for _ in range(rounds):
        u, _, v = np.linalg.svd(values.T @ np.where(values @ rotation > 0, 1.0, -1.0))
        rotation = u @ v
    coder = BinaryCoder(mean, projection @ rotation, bits)
    codes = coder.encode(unit)
    step = max(1, len(unit) // probes)
    near = []
    for i in range(0, len(unit), step):
        scores = unit @ unit[i]
        scores[i] = -2
        best = np.argpartition(-scores, min(k, len(scores) - 1))[:k] if len(scores) > 1 else []
        near.extend(np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1).tolist())
    return BinaryCoder(mean, coder.rotation, int(np.quantile(near, recall)) if near else bits)


class MultiIndex:
    """Rows of one block, with a list of row numbers per value of each substring."""

    def __init__(self, coder: BinaryCoder, ids: np.ndarray, vectors: np.ndarray):
        self.coder, self.ids, self.vectors = coder, ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.codes = coder.encode(_unit(vectors))
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        values = np.take_along_axis(self.codes, self.order, axis=0)
        self.starts = np.stack([np.searchsorted(v, np.arange(257)) for v in values.T])

    def within(self, code: np.ndarray, radius: int, flips: np.ndarray) -> np.ndarray:
        """Row numbers of every code within ``radius`` bits of ``code``."""
        seen = np.zeros(len(self.ids), bool)
        for j, value in enumerate(code):
            buckets = flips ^ value
            begin, end = self.starts[j, buckets], self.starts[j, buckets.astype(np.int64) + 1]
            size = end - begin
            at = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
            seen[self.order[at, j]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, radius: int) -> list[tuple]:
        """``(query id, row id, cosine)`` of the ``k`` best rows within the radius, ties to smaller ids."""
        most = radius // len(self.coder.encode(_unit(queries[:1]))[0])
        flips = np.array([sum(1 << b for b in bits) for n in range(min(most, SUBSTRING_BITS) + 1)
                          for bits in combinations(range(SUBSTRING_BITS), n)], np.uint8)
        found = []
        for query, vector, code in zip(query_ids.tolist(), queries, self.coder.encode(_unit(queries))):
            rows = self.within(code, radius, flips)
            rows = rows[self.ids[rows] != query]
            norm = np.sqrt((vector * vector).sum())
            # Summed row by row, so that equal vectors get equal scores.
            scores = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * norm)
            best = np.lexsort((self.ids[rows], -scores))[:k]
            found.extend((query, int(i), float(s)) for i, s in zip(self.ids[rows[best]], scores[best]))
        return found


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            max_sample: int = 20000, rows_per_block: int = 8192, queries_per_block: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds: ``query_id, rank, vec_id, score``.

    Every block of rows is indexed and searched with every block of queries,
    so a task holds one of each, whatever the table's size.  The code is fitted
    on about ``max_sample`` rows.  A query with fewer than ``k`` rows within the
    radius is searched again without a bound.  Null ids take no part, nor do
    vectors that are null, zero, of another length than most, or hold null or
    non-finite components.  Rows with the query's own id are never its neighbours.
    """
    values = F.col(vector_col)
    good = (F.col(id_col).isNotNull() & values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(values, lambda x: x != 0))
    usable = vectors.where(F.coalesce(good, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), values.cast("array<double>").alias("vector"), is_query.alias("is_query"))
    lengths = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not lengths:
        return empty
    usable = usable.where(F.size("vector") == lengths[0].d)
    n = lengths[0]["count"]
    share = min(1.0, max_sample / n)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("vector").toPandas()
    coder = fit_coder(np.stack(sample["vector"]) if len(sample) else np.eye(lengths[0].d), k)
    n_rows, n_queries = max(1, math.ceil(n / rows_per_block)), max(1, math.ceil(n / 20 / queries_per_block))

    def search(queries: DataFrame, radius: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n_rows)).cast("int")
        part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_queries)).cast("int")
        rows = usable.select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("part"))
        asked = queries.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("block"), part.alias("part"))

        def run(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(own) and len(other):
                index = MultiIndex(coder, own["id"].to_numpy(), np.stack(own["vector"]))
                found = index.search(other["id"].to_numpy(), np.stack(other["vector"]), k, radius)
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

        return (rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
                .applyInPandas(run, "query_id long, vec_id long, score double"))

    queries = usable.where("is_query")
    found = materialize(search(queries, coder.radius), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(full, "id", "left_anti"), "short-queries")
    again = materialize(search(short, 8 * coder.rotation.shape[1]), "neighbours") if not short.isEmpty() else found.where("false")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(again)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
