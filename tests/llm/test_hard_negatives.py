"""Strassen's products against plain ones, and mined negatives against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuespark.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, id int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 17, 200), (5, 100, 3), (40, 40, 40)])
def test_products(shape):
    pick = np.random.default_rng(1)
    a = pick.integers(-2 ** 28, 2 ** 28, shape[:2])
    b = pick.integers(-2 ** 28, 2 ** 28, shape[1:])
    assert np.array_equal(hard.multiply(a, b, leaf=4), a @ b)


def all_pairs(rows, positives, negatives):
    found = []
    for anchor, v, label in rows:
        if anchor % 10 == 0:
            score = {i: int(v @ w) for i, w, _ in rows if i != anchor}
            order = sorted(score, key=lambda i: (-score[i], i))
            labels = {i: x for i, _, x in rows}
            for p in [i for i in order if labels[i] == label][:positives]:
                window = [i for i in order if labels[i] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
                found.extend((anchor, p, r, i, score[p], score[i]) for r, i in enumerate(window, 1))
    return sorted(found)


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard, "AT_ONCE", 4)
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(300, 20)).round(1)
    vectors[40:90] = vectors[10]  # many ties
    labels = np.where(pick.random(300) < 0.4, 0, pick.integers(0, 4, 300))
    rows = [(i, v.tolist(), int(x), "r", 0) for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, "r", 0), (1010, [1.0] * 20, None, "r", 0), (1020, [float("nan")] * 20, 1, "r", 0), (1030, [None], 1, "r", 0),
           (1040, [float("inf")], 1, "r", 0), (None, [1.0], 1, "r", 0), (1050, [], 1, "r", 0), rows[7], rows[10]]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = hard.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4, rows_per_block=90, anchors_per_block=11)
    scaled = [(i, np.floor(256 * v).astype(np.int64), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))] + [(1050, np.zeros(20, np.int64), 1)]
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(scaled, 3, 4)


def test_empty_and_too_large(spark):
    table = spark.createDataFrame([(1, [1e16], 1, "r", 0), (2, [1.0], 2, "r", 0)], SCHEMA)
    assert hard.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard.mine_hard_negatives(table.where("vec_id = 2"), F.lit(False)).count() == 0
    with pytest.raises(ValueError):
        hard.mine_hard_negatives(table, F.lit(True))
