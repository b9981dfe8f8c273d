"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products.  Anchors and rows meet in tiles, each
multiplied by Strassen's recursion on 64-bit integers.  A tile keeps its best
few positives, in a second pass its best few negatives within each positive's
window; such short lists merge over all tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Matrices no larger than this on some side are multiplied directly.
LEAF = 16
# Anchors multiplied at a time with a block of rows.
AT_ONCE = 256


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` for 64-bit integers with seven products of half the size instead of eight.

    Odd sizes are padded with zeros.  Sums may wrap around on the way; the
    result is right whenever the true values fit into 64 bits.
    """
    rows, inner, cols = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, cols) <= leaf:
        return a @ b
    h, m, w = (rows + 1) // 2, (inner + 1) // 2, (cols + 1) // 2
    a = np.pad(a, ((0, 2 * h - rows), (0, 2 * m - inner)))
    b = np.pad(b, ((0, 2 * m - inner), (0, 2 * w - cols)))
    a11, a12, a21, a22 = a[:h, :m], a[:h, m:], a[h:, :m], a[h:, m:]
    b11, b12, b21, b22 = b[:m, :w], b[:m, w:], b[m:, :w], b[m:, w:]
    p1 = multiply(a11 + a22, b11 + b22, leaf)
    p2 = multiply(a21 + a22, b11, leaf)
    p3 = multiply(a11, b12 - b22, leaf)
    p4 = multiply(a22, b21 - b11, leaf)
    p5 = multiply(a11 + a12, b22, leaf)
    p6 = multiply(a21 - a11, b11 + b12, leaf)
    p7 = multiply(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * h, 2 * w), np.int64)
    out[:h, :w] = p1 + p4 - p5 + p7
    out[:h, w:] = p3 + p5
    out[h:, :w] = p2 + p4
    out[h:, w:] = p1 - p2 + p3 + p6
    return out[:rows, :cols]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, ties to the earlier position."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, values in enumerate(column):
        out[i, :len(values)] = values
    return out


def _tiles(anchors: DataFrame, rows: DataFrame, n_anchor: int, n_row: int, width: int, pick, schema: str) -> DataFrame:
    """``pick(anchors, rows, scores)`` for every pair of an anchor block and a row block, rows by ascending id."""
    def block(n, seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.withColumn("ab", block(n_anchor, 1)).withColumn("rb", every(n_row))
    # Named anew, as both sides come from one table.
    right = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector")]).withColumn("rb", block(n_row, 2)).withColumn("ab", every(n_anchor))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(other):
            return pd.DataFrame({name: np.empty(0, np.int64) for name in names})
        other = other.sort_values("id", kind="stable")
        ids, labels, columns = other["id"].to_numpy(), other["label"].to_numpy(), np.ascontiguousarray(_matrix(other["vector"], width).T)
        found = []
        for at in range(0, len(own), AT_ONCE):
            some = own.iloc[at:at + AT_ONCE]
            found.extend(pick(some, ids, labels, multiply(_matrix(some["vector"], width), columns)))
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, len(names)), columns=names)

    return left.groupBy("ab", "rb").cogroup(right.groupBy("ab", "rb")).applyInPandas(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", rows_per_block: int = 8192, anchors_per_block: int = 2048) -> DataFrame:
    """For every row for which ``is_anchor`` holds, its best positives and the hard negatives of each.

    Components become ``floor(scale * x)`` and scores are inner products of
    these.  Positives are the ``positives`` highest-scoring other rows of the
    anchor's label; the negatives of a positive are the ``negatives`` highest
    scoring rows of other labels with ``low_percent`` to ``high_percent``
    percent of its score (none if that is negative).  Ties go to smaller ids.
    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part.  A shorter vector counts as ending in zeros.  A row is never
    partner to itself; of rows with the same id the one with the smallest label
    and vector counts.  Vectors so large that scores may pass 64 bits are refused.
    """
    values = F.col(f"`{vector_col}`")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & F.coalesce(good, F.lit(False)))
              .select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                      F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_anchor.alias("is_anchor")))
    usable = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*"), "scaled-vectors")
    size = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
                      F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("length")).first()
    if (size.length or 0) * max(high_percent, 100) >= 2 ** 62:
        raise ValueError(f"{vector_col}: inner products may pass 64 bits; use a smaller scale")
    n_row, n_anchor = max(1, math.ceil(size.n / rows_per_block)), max(1, math.ceil(size.anchors / anchors_per_block))
    rows, anchors, width = usable.select("id", "label", "vector"), usable.where("is_anchor").select("id", "label", "vector"), size.width or 0

    def nearest_same(own, ids, labels, scores):
        for anchor, label, row in zip(own["id"], own["label"], scores):
            yield from ((anchor, ids[j], row[j]) for j in best(row, (labels == label) & (ids != anchor), positives))

    def nearest_other(own, ids, labels, scores):
        for anchor, label, wanted, row in zip(own["id"], own["label"], own["wanted"], scores):
            other = (labels != label) & (ids != anchor)
            for score in wanted:
                window = other & (row >= -(-low_percent * int(score) // 100)) & (row <= high_percent * int(score) // 100)
                yield from ((anchor, score, ids[j], row[j]) for j in best(row, window, negatives))

    def merged(found, by, score, tie, k):
        order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _tiles(anchors, rows, n_anchor, n_row, width, nearest_same, "anchor_id long, positive_id long, positive_score long")
    chosen = materialize(merged(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    # Positives of equal score share their window, so each score is searched once.
    wanted = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    found = _tiles(anchors.join(wanted, "id"), rows, n_anchor, n_row, width, nearest_other,
                   "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = merged(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return chosen.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
