"""Suffix order and passage removal against direct comparison."""

import random

import numpy as np
import pytest

from cuespark.llm.repeats import remove_repeats, suffix_order


@pytest.mark.parametrize("alphabet", [1, 2, 4, 200])
def test_suffix_order_is_right_to_its_depth(alphabet):
    text = np.random.default_rng(alphabet).integers(60, 60 + alphabet, 3000).astype(np.uint8)
    text[100:400] = text[1500:1800]
    order, raw = suffix_order(text, 50), text.tobytes()
    assert sorted(order) == list(range(len(raw)))
    keys = [raw[i:i + 50] for i in order]
    assert keys == sorted(keys)


def removed(rows, length):
    """For every row its kept bytes, judged string by string."""
    out = []
    for own, text in rows:
        raw = (text or "").encode()
        earlier = {b[i:i + length] for o, t in rows if o is not None and (own is None or o < own)
                   for b in [(t or "").encode()] for i in range(len(b) - length + 1)}
        gone = set()
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in earlier:
                gone.update(range(i, i + length))
        out.append((own, len(raw), bytes(b for i, b in enumerate(raw) if i not in gone)))
    return out


def test_removal_with_odd_rows(spark):
    pick = random.Random(4)
    passage = "".join(pick.choice("abcdé ") for _ in range(300))
    rows = [(3, "start " + passage), (1, passage[:120] + " end"), (2, passage[40:]), (2, passage), (None, passage), (7, None), (8, ""),
            (9, "a" * 500), (10, "a" * 49), (11, "b" + "a" * 50), (12, passage[60:109] + "!"), (5, "alone " * 5)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int").repartition(3)
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(removed(rows, 50), key=repr)
    assert remove_repeats(docs.where("false")).count() == 0
